"""Tests that streaming jobs match their batch results despite restarts, crashes and replayed rows."""

import re
import time
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stopline.operators import dashboard
from stopline.plans import documents_sql, plates_sql, shapes_sql
from stopline.sources.archive import read_archive, read_rejects
from stopline.sources.doc_store import read_documents
from stopline.sources.tables import read_table
from stopline.streaming import blobs, documents, topic
from tests.support import scenes
from tests.support.compare import assert_matches_sql, assert_same_rows, rows
from tests.support.tables import (
    CAMERAS,
    FileStreamHarness,
    at,
    load_rows,
    table,
    split_into_thirds,
)


def run_roughly(inbox, start, batches):
    """Run a streaming job with a simulated crash and restart before the final batch, and return its target path."""
    start(
        inbox.deliver(*batches[:-1]),
        target=inbox.target,
        checkpoint=inbox.checkpoint,
        every=None,
    ).awaitTermination()
    inbox.crash_before_last_commit()
    start(
        inbox.deliver(batches[-1]),
        target=inbox.target,
        checkpoint=inbox.checkpoint,
        every=None,
    ).awaitTermination()
    return inbox.target


def list_files(directory):
    return sorted(Path(directory).rglob("*"))


@pytest.fixture
def cameras(spark, awkward_dir):
    return read_table(spark, awkward_dir, "cameras")


@pytest.fixture
def on_docs(spark, awkward_dir, tmp_path):
    batches = split_into_thirds(load_rows(awkward_dir, "violation_docs"))
    return partial(
        run_roughly,
        FileStreamHarness(spark, tmp_path, "violation_docs"),
        batches=batches,
    )


@pytest.fixture
def on_records(spark, awkward_dir, tmp_path):
    batches = split_into_thirds(load_rows(awkward_dir, "frame_messages"))
    return partial(
        run_roughly,
        FileStreamHarness(spark, tmp_path, "frame_messages"),
        batches=batches,
    )


@pytest.fixture
def blob_batches(awkward_dir):
    blob_rows = load_rows(awkward_dir, "blobs")
    return [
        [row for row in blob_rows if row["seq"] in seqs]
        for seqs in split_into_thirds(sorted({row["seq"] for row in blob_rows}))
    ]


def test_live_stats(spark, awkward_dir, on_docs, tmp_path):
    assert rows(documents.read_live_stats(spark, f"{tmp_path}/not started")) == [
        (0, 0, 0, 0)
    ]
    target = on_docs(documents.start_live_stats)
    assert_matches_sql(
        documents.read_live_stats(spark, target),
        documents_sql.VIOLATION_STATS,
        awkward_dir,
    )
    assert rows(spark.read.parquet(target), "version", "total") == [
        (0, 133),
        (1, 266),
        (2, 400),
    ]
    (inbox,) = on_docs.args
    with pytest.raises(FileExistsError, match="another checkpoint"):
        documents.start_live_stats(
            inbox.deliver(), target, f"{tmp_path}/new checkpoint"
        )


def test_processing_time_trigger_keeps_ingesting_new_files(spark, tmp_path):
    inbox = FileStreamHarness(spark, tmp_path, "violation_docs")
    query = documents.start_live_stats(
        inbox.deliver(), inbox.target, inbox.checkpoint, every="200 milliseconds"
    )
    try:
        for total in (1, 2):
            inbox.deliver([{"violation_id": str(total)}])
            deadline = time.monotonic() + 60
            while documents.read_live_stats(spark, inbox.target).first().total != total:
                assert query.isActive and time.monotonic() < deadline
    finally:
        query.stop()


def test_live_feed(spark, awkward_dir, on_docs):
    feed_df = documents.read_live_feed(spark, on_docs(documents.start_live_feed))
    assert_matches_sql(feed_df, documents_sql.RECENT_VIOLATIONS, awkward_dir)


def test_hourly_counts_include_late_documents(spark, awkward_dir, cameras, on_docs):
    target = on_docs(partial(documents.start_hourly_violations, cameras=cameras))
    expected_df = dashboard.count_hourly_violations(
        read_table(spark, awkward_dir, "violation_docs"), cameras
    )
    assert_same_rows(documents.read_hourly_violations(spark, target), expected_df)


def test_frequent_plates(spark, awkward_dir, on_docs):
    exact_counts_sql = (
        f"SELECT plate, n_docs FROM ({plates_sql.PLATE_SHARES}) WHERE share >= 0.01"
    )
    frequent_df = documents.read_frequent_plates(
        spark, on_docs(documents.start_frequent_plates), share=0.01
    )
    assert_matches_sql(frequent_df, exact_counts_sql, awkward_dir)


def test_document_store_deduplicates_replayed_detections(spark, awkward_dir, on_docs):
    first, second, third = split_into_thirds(load_rows(awkward_dir, "violation_docs"))
    stored_df = read_documents(
        spark,
        on_docs(
            documents.start_document_store, batches=[first, second * 2, third + first]
        ),
    )
    columns = (
        "camera_id",
        "frame_time",
        "violation_type",
        "license_plate",
        "snapshot_size",
        "car_snapshot_base64",
    )
    assert_matches_sql(
        stored_df.select(*columns), documents_sql.DISTINCT_DETECTIONS, awkward_dir
    )
    ids = [doc.violation_id for doc in stored_df.collect()]
    assert len(set(ids)) == len(ids) and all(
        re.fullmatch("[0-9a-f]{24}", violation_id) for violation_id in ids
    )


def test_empty_batches_write_no_files(on_docs):
    assert list_files(on_docs(documents.start_document_store, batches=[[], []])) == []


def test_blob_violations(spark, awkward_dir, cameras, blob_batches, tmp_path):
    first, second, third = blob_batches
    start = partial(blobs.start_blob_violations, cameras=cameras)
    target = run_roughly(
        FileStreamHarness(spark, tmp_path, "blobs"),
        start,
        [first, second, third + first],
    )
    assert_matches_sql(
        blobs.read_blob_violations(spark, target),
        shapes_sql.LABEL_VIOLATIONS,
        awkward_dir,
    )
    replayed_keys = {
        (b["camera_id"], b["seq"], b["blob_idx"])
        for b in first
        if re.fullmatch(r"cam_0\d", b["camera_id"])
    }
    assert rows(
        blobs.read_late_blobs(spark, target), "camera_id", "seq", "blob_idx"
    ) == sorted(replayed_keys)


def test_track_table(spark, awkward_dir, cameras, blob_batches, tmp_path):
    (first, second, third), inbox = blob_batches, FileStreamHarness(
        spark, tmp_path, "blobs"
    )
    target = run_roughly(
        inbox,
        partial(blobs.start_track_table, cameras=cameras),
        [first, second + first, third],
    )
    tracks_df = blobs.read_track_table(spark, target)
    assert_matches_sql(
        tracks_df,
        f"SELECT {', '.join(tracks_df.columns)} FROM ({shapes_sql.TRACKS})",
        awkward_dir,
    )
    state_df = (
        spark.read.format("statestore")
        .load(inbox.checkpoint)
        .select(F.explode("value.groupState.tracks"))
    )
    assert state_df.count() == tracks_df.filter("not ended").count()


def test_batch_summary(spark, awkward_dir, cameras, blob_batches, tmp_path):
    start = partial(blobs.start_batch_summary, cameras=cameras)
    summary_df = blobs.read_batch_summary(
        spark,
        run_roughly(FileStreamHarness(spark, tmp_path, "blobs"), start, blob_batches),
    )
    assert_matches_sql(
        summary_df.drop("n_batches"), shapes_sql.FRAME_TALLIES, awkward_dir
    )
    assert set(rows(summary_df, "n_batches")) == {(3,)}


def test_archive_stores_each_record_exactly_once(spark, awkward_dir, on_records):
    archive_path = on_records(topic.start_archive)
    records_df = read_table(spark, awkward_dir, "frame_messages")
    assert_same_rows(
        read_archive(spark, archive_path).select(records_df.columns),
        records_df.distinct(),
    )
    files_before, (inbox,) = list_files(archive_path), on_records.args
    topic.start_archive(
        inbox.deliver(), archive_path, inbox.checkpoint
    ).awaitTermination()
    assert (
        list_files(archive_path) == files_before
        and Path(archive_path, "arrival_date=2025-03-09") in files_before
    )


def test_late_record_merges_adjacent_sessions(spark, on_records):
    arrival_seconds = [[0, 5, 15, 30], [5, 36], [10, 0]]
    batches = [
        [scenes.make_record(second, {"camera_id": "a"}) for second in batch]
        for batch in arrival_seconds
    ]
    sessions = topic.read_feed_sessions(
        spark, on_records(topic.start_feed_watch, batches=batches)
    ).toArrow()
    assert sorted(tuple(session.values()) for session in sessions.to_pylist()) == [
        ("a", at(0), at(15), 4, None),
        ("a", at(30), at(30), 1, 15_000_000),
        ("a", at(36), at(36), 1, 6_000_000),
    ]


def test_quarantine_tags_invalid_records_with_first_failure_reason(spark, tmp_path):
    # The malformed records are synthetic test data.
    frame = scenes.as_text(scenes.encode_png(scenes.render_scene()))
    invalid_frames = map(scenes.as_text, scenes.invalid_pictures())
    cases = [
        (None, "bad_message"),
        (b'[{"camera_id": "still"}]', "bad_message"),
        (b"{'camera_id': 'still'}", "bad_message"),
        (b'{"camera_id": "still"} and more', "bad_message"),
        ({"frame_data": frame}, "unknown_camera"),
        ({"camera_id": "Still", "frame_data": frame}, "unknown_camera"),
        ({"camera_id": "idle"}, "no_detector"),
        ({"camera_id": "still"}, "no_image"),
        ({"camera_id": "still", "frame_data": ""}, "no_image"),
        ({"camera_id": "still", "frame_data": f"{frame}\n"}, "bad_base64"),
        *(
            ({"camera_id": "ramp", "frame_data": payload}, "bad_image")
            for payload in invalid_frames
        ),
        (
            {
                "camera_id": "still",
                "frame_data": frame,
                "timestamp": "noon",
                "light": 7,
            },
            None,
        ),
    ]
    records = [
        scenes.make_record(offset, value) for offset, (value, _) in enumerate(cases)
    ]

    def start(stream, target, **options):
        cameras = table(spark, "cameras", CAMERAS)
        return topic.start_quarantine(
            stream, cameras, f"{target}/accepted", f"{target}/rejects", **options
        )

    target = run_roughly(
        FileStreamHarness(spark, tmp_path, "frame_messages"),
        start,
        [records[::2] * 2, records],
    )
    expected_rejects = [
        (offset, records[offset]["msg_value"], reason)
        for offset, (_, reason) in enumerate(cases)
        if reason
    ]
    assert (
        rows(
            read_rejects(spark, f"{target}/rejects"),
            "msg_offset",
            "msg_value",
            "reason",
        )
        == expected_rejects
    )
    assert rows(read_archive(spark, f"{target}/accepted"), "msg_value") == [
        (records[-1]["msg_value"],)
    ]
