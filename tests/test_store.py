"""Tests for the document store and other persistent tables: layouts, compaction, read efficiency and idempotency."""

import base64
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stopline.jobs import documents as jobs
from stopline.jobs.footage import backfill
from stopline.operators import watch_list
from stopline.operators.documents import lookup_violations, with_decoded_snapshots
from stopline.sources import doc_store, sinks, summaries
from stopline.sources.doc_store import (
    compact_store,
    merge_documents,
    read_documents,
    read_documents_with_merged_schema,
)
from stopline.sources.storage import Location, StageScope, materialize, release
from stopline.sources.tables import read_path
from stopline.streaming.topic import read_feed_sessions, start_feed_watch
from tests.support import scenes
from tests.support.compare import assert_same_rows, rows
from tests.support.tables import CAMERAS, FileStreamHarness, at, table


def make_violation_docs(spark, *ids, **overrides):
    docs = [
        {
            "violation_id": f"{n:024x}",
            "frame_time": at(n % 3 * 86_400).timestamp(),
            **overrides,
        }
        for n in ids
    ]
    return table(spark, "violation_docs", docs)


def make_red_light_messages(spark, first_offset):
    frames = enumerate(
        [scenes.render_scene(), *scenes.render_moving_car(300, [188])], first_offset
    )
    return table(
        spark,
        "frame_messages",
        [scenes.message("still", offset, frame) for offset, frame in frames],
    )


def stage_folders(spark):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/stage-*"))


@pytest.fixture
def flat_store(tiny_dir, tmp_path):
    (tmp_path / "store").mkdir()
    shutil.copy(f"{tiny_dir}/violation_docs.parquet", tmp_path / "store")
    return str(tmp_path / "store")


@pytest.fixture
def eager_summaries(monkeypatch):
    monkeypatch.setattr(summaries, "PARTS_PER_SUMMARY", 2)


def test_backfill_and_fill_plates_preserve_unpartitioned_store_data(
    spark, flat_store, tmp_path
):
    cameras = table(spark, "cameras", CAMERAS)
    before_df = read_documents(spark, flat_store)
    stages = stage_folders(spark)
    assert (
        backfill(
            make_red_light_messages(spark, 0),
            cameras,
            flat_store,
            f"{tmp_path}/rejects",
        )
        == 1
    )
    assert merge_documents(read_documents(spark, flat_store), flat_store) == 0
    assert spark.read.parquet(flat_store).count() == before_df.count() + 1

    violation_id = (
        read_documents(spark, flat_store).filter("msg_offset = 1").first().violation_id
    )
    candidate = {
        "crop_id": violation_id,
        "attempt": 1,
        "pos": 0,
        "raw_text": "KA01",
        "confidence": 0.9,
    }
    jobs.fill_plates(
        read_documents_with_merged_schema(spark, flat_store),
        table(spark, "ocr_candidates", [candidate]),
        f"{tmp_path}/v2",
    )
    filled_path = f"{tmp_path}/v2/violation_docs.parquet"
    assert (
        backfill(
            make_red_light_messages(spark, 0).union(make_red_light_messages(spark, 2)),
            cameras,
            filled_path,
            f"{tmp_path}/rejects",
        )
        == 1
    )
    after_df = read_documents(spark, filled_path)
    assert rows(after_df.filter("hit_no = 0"), "msg_offset", "license_plate") == [
        (1, "KA01"),
        (3, None),
    ]
    assert_same_rows(after_df.filter("hit_no is null"), before_df)
    assert stage_folders(spark) == stages


def test_read_and_merge_include_files_outside_date_partitions(spark, tmp_path):
    store = str(tmp_path)
    merge_documents(make_violation_docs(spark, 1, 2), store)
    make_violation_docs(spark, 3).write.parquet(store, mode="append")
    assert merge_documents(make_violation_docs(spark, 2, 3, 4), store) == 1
    assert (
        read_documents(spark, store).count()
        == read_path(spark, store, "violation_docs").count()
        == 4
    )


def test_merge_rejects_unsupported_layouts_before_writing(spark, flat_store, tmp_path):
    make_violation_docs(spark, 1, camera_id="a").write.parquet(
        f"{tmp_path}/by_camera", partitionBy="camera_id"
    )
    files_before = set(tmp_path.rglob("*"))
    for store in (f"{tmp_path}/by_camera", f"{flat_store}/violation_docs.parquet"):
        with pytest.raises(ValueError):
            merge_documents(make_violation_docs(spark, 2), store)
    assert set(tmp_path.rglob("*")) == files_before
    assert rows(
        read_path(spark, f"{tmp_path}/by_camera", "violation_docs"), "camera_id"
    ) == [("a",)]


def test_compaction_preserves_data_and_merges_later_appends(
    spark, flat_store, tmp_path, monkeypatch
):
    target = f"{tmp_path}/compacted"
    merge_documents(
        make_violation_docs(spark, 1).withColumn("remark", F.lit("kept")), flat_store
    )
    with monkeypatch.context() as patched, pytest.raises(OSError, match="differ"):
        patched.setattr(doc_store, "fingerprint", lambda _: object())
        compact_store(spark, flat_store, target)
    assert not Path(target).exists()

    compact_store(spark, flat_store, target)
    assert_same_rows(
        read_documents_with_merged_schema(spark, target),
        read_documents_with_merged_schema(spark, flat_store),
    )
    assert (
        merge_documents(make_violation_docs(spark, 2), flat_store)
        == merge_documents(make_violation_docs(spark, 1, 3), target)
        == 1
    )
    assert (
        compact_store(spark, flat_store, target).count()
        == read_documents(spark, flat_store).count() + 1
    )


def test_picture_lookup_avoids_full_scan(spark, tmp_path):
    docs_df = spark.range(20_000).selectExpr(
        "left(sha2(string(id), 256), 24) as violation_id",
        "double(id % 20 * 86400) as frame_time",
        "base64(binary(string(id))) as car_snapshot_base64",
    )
    docs_df.write.parquet(f"{tmp_path}/aged")
    compacted_df = compact_store(spark, f"{tmp_path}/aged", f"{tmp_path}/store")
    violation_id = docs_df.collect()[777].violation_id
    assert jobs.fetch_picture(spark, f"{tmp_path}/store", violation_id) == b"777"
    assert jobs.fetch_picture(spark, f"{tmp_path}/store", "unknown") is None

    matched_df = lookup_violations(compacted_df, [violation_id])
    assert len(matched_df.collect()) == 1
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2000


def test_snapshot_decoding_sets_picture_status(spark):
    payloads = [None, "", "QQ", "QQ==\n", base64.b64encode(b"A").decode()]
    decoded_df = with_decoded_snapshots(
        table(
            spark,
            "violation_docs",
            [{"car_snapshot_base64": payload} for payload in payloads],
        )
    )
    assert [(row.picture_status, row.picture) for row in decoded_df.collect()] == [
        *[("no_image", None)] * 2,
        *[("bad_base64", None)] * 2,
        ("ok", b"A"),
    ]


def test_existing_output_is_reused_only_for_identical_requests(spark, tmp_path):
    docs_df, (first_id, second_id) = make_violation_docs(spark, 1, 2), (
        f"{n:024x}" for n in (1, 2)
    )
    for _ in range(2):
        assert rows(
            jobs.issue_notices(docs_df, str(tmp_path), [first_id]), "violation_id"
        ) == [(first_id,)]
    with pytest.raises(FileExistsError, match="another request"):
        jobs.issue_notices(docs_df, str(tmp_path), [second_id])

    sinks.write_table(spark.range(1), str(tmp_path), "first")
    with pytest.raises(FileExistsError):
        sinks.write_tables(str(tmp_path), first=spark.range(2), second=spark.range(2))
    assert (
        sinks.write_tables(str(tmp_path), first=spark.range(1), second=spark.range(3))[
            "second"
        ].count()
        == 3
    )


def test_append_reads_bounded_number_of_files(spark, tmp_path, eager_summaries):
    for batch in range(10):
        keys_df = spark.range(batch + 1, numPartitions=1).withColumn(
            "day", F.lit(date(2025, 3, 1))
        )
        assert sinks.append_new_rows(keys_df, str(tmp_path), ["id"], "day") == 1
    partition = Location(spark, f"{tmp_path}/day=2025-03-01")
    index = summaries.SummarisedFolder(partition, "keys", partition.names("part-"))
    assert (
        len(partition.names("part-")),
        len(index.summary_paths()),
        len(index.loose_paths()),
    ) == (10, 1, 2)
    assert spark.read.parquet(str(tmp_path)).count() == 10


def test_upserted_table_is_read_from_snapshots(spark, tmp_path, eager_summaries):
    table_spec = str(tmp_path), "id bigint, batch int", ["id"]
    for batch in range(7):
        sinks.write_version(
            spark.range(batch, batch + 2, numPartitions=1).withColumn(
                "batch", F.lit(batch)
            ),
            table_spec[0],
        )
        sinks.snapshot_upserts(spark, *table_spec)
    latest_df = sinks.read_upserted(spark, *table_spec)
    assert (
        rows(latest_df) == [(n, min(n, 6)) for n in range(8)]
        and len(latest_df.inputFiles()) == 3
    )


def test_feed_sessions_are_read_from_spans_and_not_split_at_midnight(
    spark, tmp_path, eager_summaries
):
    midnight_offset = (
        at(86_400).replace(hour=0, minute=0, second=0) - at(0)
    ).total_seconds()
    arrival_times = [at(midnight_offset + seconds) for seconds in (-100, -9, -1, 2, -5)]
    inbox = FileStreamHarness(spark, tmp_path, "frame_messages")
    stream = inbox.deliver(
        *(
            [scenes.make_record(n, {"camera_id": "a"}) | {"arrived_at": ts}]
            for n, ts in enumerate(arrival_times)
        )
    )
    start_feed_watch(stream, inbox.target, inbox.checkpoint).awaitTermination()
    sessions_df = read_feed_sessions(
        spark, inbox.target, since=arrival_times[3].date().isoformat()
    )
    assert rows(sessions_df, "n_frames", "silence_us") == [(4, 91_000_000)]
    assert any("_spans" in file for file in sessions_df.inputFiles())


def test_watch_list_raises_when_threshold_needs_more_counters(spark):
    docs_df = table(
        spark,
        "violation_docs",
        [{"license_plate": f"AAA{n // 4 if n < 80 else 'X'}"} for n in range(100)],
    )
    summary_df = watch_list.update_summary(
        spark.createDataFrame([], watch_list.SUMMARY_SCHEMA), docs_df, counters=5
    )
    assert rows(watch_list.find_frequent_plates(summary_df, 0.2), "plate") == [
        ("AAAX",)
    ]
    with pytest.raises(ValueError, match="more counters"):
        watch_list.find_frequent_plates(summary_df, 0.04)


def test_stage_scope_cleans_up_only_its_own_intermediate_tables(spark):
    unscoped_df = materialize(spark.range(1))
    stages_before = stage_folders(spark)
    with StageScope():
        with StageScope() as inner_scope:
            retained_df = inner_scope.keep(materialize(materialize(unscoped_df)))
        assert len(stage_folders(spark) - stages_before) == retained_df.count() == 1
    assert stage_folders(spark) == stages_before
    with pytest.raises(KeyError):
        release(spark.read.parquet(*unscoped_df.inputFiles()))
    assert unscoped_df.count() == 1
