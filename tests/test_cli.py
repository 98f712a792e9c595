"""End-to-end tests that chain CLI commands into typical operator workflows."""

import inspect
import shlex

import pytest

from stopline.cli import batch, live, reports
from stopline.cli.main import OPTIONS, main
from stopline.schemas import REGISTRY_TABLES
from stopline.sources.doc_store import read_documents
from stopline.sources.exports import write_export
from stopline.sources.tables import read_table
from tests.support import scenes
from tests.support.compare import rows
from tests.support.tables import CAMERAS, FileStreamHarness, at, load_rows, save_tables


def load_recognizer():
    return lambda _: [("made up 1", 0.9)]


@pytest.fixture
def stopline(spark, tmp_path):
    """Return a CLI runner that expands ``~`` to the test's temporary directory."""
    return lambda line: main(shlex.split(line.replace("~", str(tmp_path))), spark)


@pytest.fixture
def answer(spark, stopline, tmp_path_factory):
    def run_and_read_output(line):
        output_path = tmp_path_factory.mktemp("answer") / "rows"
        stopline(f"{line} --output {output_path}")
        return spark.read.parquet(str(output_path))

    return run_and_read_output


def test_all_options_are_used_and_all_commands_are_documented(stopline):
    commands = [*batch.COMMANDS, *live.COMMANDS, *reports.COMMANDS]
    assert {
        name for command in commands for name in inspect.signature(command).parameters
    } == {"spark", *OPTIONS}
    assert all(command.__doc__ for command in [*commands, *reports.QUERIES.values()])
    with pytest.raises(SystemExit):
        stopline("purge --registry ~")


def test_pipeline_generates_notices_from_image_files(
    spark, stopline, answer, tmp_path, capsys
):
    red_signal = {
        "change_id": 1,
        "camera_id": "still",
        "changed_at": at(0),
        "signal_action": "red",
    }
    save_tables(
        tmp_path / "city",
        cameras=CAMERAS,
        road_rules=[],
        cars=[],
        violations=[],
        signal_changes=[red_signal],
    )
    (tmp_path / "pictures" / "still").mkdir(parents=True)
    for index, image in enumerate(
        [scenes.render_scene(), *scenes.render_moving_car(300, [120, 188, 260])], 8
    ):
        (tmp_path / "pictures" / "still" / f"{index}.png").write_bytes(
            scenes.encode_png(image)
        )

    topic = "~/topic/frame_messages.parquet"
    recognizer_option = f"--recognizer {__name__}:load_recognizer"
    stopline(
        "publish-frames --footage ~/pictures --pictures --light red --target ~/topic"
    )
    stopline(
        f"detect-frames --source {topic} --registry ~/city --store ~/store --checkpoint ~/1 --batch-limit 2"
    )
    assert rows(
        read_documents(spark, f"{tmp_path}/store"), "camera_id", "msg_offset"
    ) == [("still", 2)]

    stopline(f"archive-frames --source {topic} --archive ~/archive --checkpoint ~/2")
    stopline(
        f"backfill --archive ~/archive --registry ~/city --store ~/again {recognizer_option}"
    )
    (doc,) = answer("feed --store ~/store").collect()
    assert rows(
        answer(f"lookup --store ~/again --ids {doc.violation_id}"), "license_plate"
    ) == [("MADEUP1",)]

    stopline("issue-notices --store ~/store --target ~/out")
    assert rows(spark.read.parquet(f"{tmp_path}/out/notices.parquet"), "fine") == [
        (1000,)
    ]
    stopline("stats --store ~/store")
    assert "cameras_active" in capsys.readouterr().out

    signals_option = "--signals ~/city/signal_changes.parquet"
    stopline(
        f"record-footage --footage ~/pictures --pictures {signals_option} --registry ~/city --target ~/next"
    )
    assert rows(
        read_table(spark, tmp_path / "next", "violations"), "camera", "car"
    ) == [("still", 2)]


def test_registry_versions_apply_incrementally(
    spark, stopline, answer, tiny_dir, tmp_path
):
    for name in REGISTRY_TABLES:
        write_export(read_table(spark, tiny_dir, name), f"{tmp_path}/{name}.csv", "csv")
    stopline("load-registry --exports ~ --dialect csv --target ~/v0")
    stopline(
        f"apply-edits --registry ~/v0 --edits {tiny_dir}/registry_edits.parquet --target ~/v1"
    )
    stopline(
        f"record-documents --store {tiny_dir}/violation_docs.parquet --registry ~/v0 ~/v1 --target ~/v2"
    )
    stopline("refresh-counters --registry ~/v0 ~/v1 ~/v2 --target ~/v3")
    stopline("export-tickets --registry ~/v0 ~/v1 ~/v2 ~/v3 --target ~/tickets")
    stopline("clear-all --registry ~/v0 ~/v1 ~/v2 ~/v3 --target ~/v4")
    registry_option = "--registry ~/v0 ~/v1 ~/v2 ~/v3 ~/v4"
    assert not answer("show --view tickets --table ~/tickets").isEmpty()
    assert (
        not answer(f"cameras {registry_option}").isEmpty()
        and answer(f"open-violations {registry_option}").isEmpty()
    )
    archived_count = answer(
        f"archived-violations {registry_option} --camera cam_01"
    ).count()
    assert (
        answer(f"search {registry_option} --camera cam_01").count()
        == archived_count
        > 0
    )
    stopline(f"purge {registry_option} --target ~/v5")
    assert rows(answer("query --name max_car_id --tables ~/v5")) == [(1,)]


def test_document_jobs_write_non_empty_tables(spark, stopline, tiny_dir, tmp_path):
    store_option = f"--store {tiny_dir}/violation_docs.parquet"
    write_export(read_table(spark, tiny_dir, "violation_docs"), f"{tmp_path}/export")
    stopline("import-documents --export ~/export --target ~/out")
    stopline(f"export-snapshots {store_option} --target ~/out")
    stopline(
        f"fill-plates {store_option} --readings {tiny_dir}/ocr_candidates.parquet --target ~/out"
    )
    stopline(f"train-plate-reader {store_option} --model ~/reader")
    stopline(f"read-plates {store_option} --model ~/reader --target ~/out")
    for name in ("typed_docs", "snapshots", "violation_docs", "plates"):
        assert not spark.read.parquet(f"{tmp_path}/out/{name}.parquet").isEmpty()


@pytest.mark.parametrize(
    ("name", "line", "view"),
    [
        (
            "frame_messages",
            "quarantine-frames --registry {tables} --source",
            "rejects --table ~/out/rejects",
        ),
        ("frame_messages", "watch-feeds --source", "feed-sessions --table ~/out"),
        (
            "blobs",
            "detect-shapes --registry {tables} --source",
            "shape-violations --table ~/out",
        ),
        ("blobs", "track-shapes --registry {tables} --source", "tracks --table ~/out"),
        (
            "blobs",
            "log-shapes --registry {tables} --source",
            "shape-totals --table ~/out",
        ),
        ("violation_docs", "live-stats --every once --store", "stats --table ~/out"),
        ("violation_docs", "live-feed --every once --store", "feed --table ~/out"),
        (
            "violation_docs",
            "count-hours --registry {tables} --store",
            "hours --table ~/out",
        ),
        ("violation_docs", "watch-plates --store", "plates --table ~/out"),
    ],
)
def test_show_reads_streaming_job_output(
    spark, stopline, answer, tiny_dir, tmp_path, name, line, view
):
    FileStreamHarness(spark, tmp_path, name).deliver(load_rows(tiny_dir, name))
    stopline(
        f"{line.format(tables=tiny_dir)} ~/inbox --target ~/out --checkpoint ~/checkpoint"
    )
    assert not answer(f"show --view {view}").isEmpty()


def test_live_stats_match_batch_stats_after_streaming_ingestion(
    spark, stopline, answer, tiny_dir, tmp_path
):
    FileStreamHarness(spark, tmp_path, "violation_docs").deliver(
        load_rows(tiny_dir, "violation_docs")
    )
    stopline("store-detections --source ~/inbox --store ~/store --checkpoint ~/1")
    stopline(
        "live-stats --store ~/store --target ~/stats --checkpoint ~/2 --every once"
    )
    assert (
        rows(answer("show --view stats --table ~/stats"))
        == rows(answer("stats --store ~/store"))
        != [(0, 0, 0, 0)]
    )
