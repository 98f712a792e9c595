"""End-to-end tests from frames to stored documents and registry entries: streaming, backfill and recorded footage."""

import base64
import hashlib
import re
import zlib

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stopline.jobs.footage import backfill, export_hits, publish_frames, record_footage
from stopline.plans.frames import record_footage_violations
from stopline.schemas import RECORD_KEY
from stopline.sources.archive import read_rejects
from stopline.sources.doc_store import read_documents
from stopline.sources.picture_files import read_image_folder
from stopline.sources.tables import read_table
from stopline.streaming import detectors
from stopline.streaming.frames import read_batch_log, start_frame_violations
from tests.support import plain, scenes
from tests.support.compare import assert_same_rows, rows
from tests.support.tables import (
    CAMERAS,
    FileStreamHarness,
    at,
    load_rows,
    save_tables,
    table,
)


def run(harness, *batches, **options):
    paths = {
        name: f"{harness.target}/{name}" for name in ("store", "rejects", "batch_log")
    }
    records = harness.deliver(*batches)
    cameras = table(harness.spark, "cameras", CAMERAS)
    start_frame_violations(
        records, cameras, checkpoint=harness.checkpoint, **paths | options
    ).awaitTermination()
    return read_documents(harness.spark, paths["store"])


def make_red_light_messages():
    return [
        scenes.message("still", n, frame)
        for n, frame in enumerate(
            [scenes.render_scene(), *scenes.render_moving_car(300, [188])]
        )
    ]


@pytest.fixture(scope="module")
def streamed(spark, drawn_dir, tmp_path_factory):
    """Stream the synthetic topic with mid-crossing batch boundaries, redeliveries, a restart and a crash."""
    harness = FileStreamHarness(
        spark, tmp_path_factory.mktemp("live"), "frame_messages"
    )
    records = load_rows(drawn_dir, "frame_messages")
    first, second, third = (
        [r for r in records if low <= r["msg_offset"] < high]
        for low, high in scenes.BAND_BOUNDS
    )
    run(harness, first[::-1], second + first[-30:])
    harness.crash_before_last_commit()
    run(harness, third + first[:30])
    return harness.target, len(records) + 60


def test_stream_stores_each_timestamped_hit_exactly_once_with_evidence(
    spark, drawn_dir, streamed
):
    footage = plain.frames_by_camera(load_rows(drawn_dir, "frame_messages"))
    expected = {
        (*frame["key"], hit_no): (camera, frame, box)
        for camera in CAMERAS
        for frame, hit_no, box in plain.detect_hits(footage[camera["id"]], camera)
    }
    timestamped_hits = {
        key: hit for key, hit in expected.items() if hit[1]["timestamp"] != "noon"
    }
    stored_docs = read_documents(spark, f"{streamed[0]}/store")
    assert (
        rows(stored_docs, *RECORD_KEY, "hit_no")
        == sorted(timestamped_hits)
        != sorted(expected)
    )

    for doc in stored_docs.collect():
        camera, frame, (x, y, w, h) = timestamped_hits[
            doc.msg_partition, doc.msg_offset, doc.hit_no
        ]
        violation_type = "Wrong Direction"
        crop = frame["pixels"][y : y + h, x : x + w]
        if camera["detector"] == "red_light":
            downscaled = plain.resize(frame["pixels"], 500, 375, plain.area_weights)[
                y : y + h, x : x + w
            ]
            violation_type = "Red Light Crossing"
            crop = plain.resize(downscaled, 4 * w, 4 * h, plain.linear_weights)
        assert (doc.camera_id, doc.violation_type, doc.frame_time) == (
            camera["id"],
            violation_type,
            frame["timestamp"],
        )
        assert np.array_equal(
            plain.decode(base64.b64decode(doc.car_snapshot_base64, validate=True)), crop
        )
        assert (doc.snapshot_size, doc.license_plate) == (
            len(doc.car_snapshot_base64),
            None,
        )
        assert (
            re.fullmatch("[0-9a-f]{24}", doc.violation_id)
            and doc.event_date == at(0).date()
        )


def test_batch_log_accounts_for_every_record(spark, streamed):
    target, delivered_count = streamed
    entries = read_batch_log(spark, f"{target}/batch_log").collect()
    assert sorted(entry.batch_id for entry in entries) == [0, 1, 2]
    assert (
        sum(
            entry.n_frames + entry.n_rejected + entry.n_redelivered for entry in entries
        )
        == delivered_count
    )
    assert (
        sum(entry.n_violations for entry in entries)
        == read_documents(spark, f"{target}/store").count()
    )


def test_backfill_matches_stream_and_writes_no_duplicates(
    spark, drawn_dir, streamed, tmp_path
):
    records = read_table(spark, drawn_dir, "frame_messages")
    cameras = read_table(spark, drawn_dir, "cameras")
    stream_docs = read_documents(spark, f"{streamed[0]}/store")
    assert (
        backfill(records, cameras, f"{tmp_path}/store", f"{tmp_path}/rejects")
        == stream_docs.count()
    )
    assert_same_rows(
        read_documents(spark, f"{tmp_path}/store").drop("detected_at"),
        stream_docs.drop("detected_at"),
    )
    assert (
        backfill(records, cameras, f"{streamed[0]}/store", f"{tmp_path}/rejects") == 0
    )
    assert_same_rows(
        read_rejects(spark, f"{tmp_path}/rejects"),
        read_rejects(spark, f"{streamed[0]}/rejects"),
    )


def test_write_failure_fails_batch_and_restart_recovers(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, "frame_messages")
    (tmp_path / "a file").touch()
    with pytest.raises(StreamingQueryException):
        run(
            harness, make_red_light_messages(), store=str(tmp_path / "a file" / "store")
        )
    stored_docs = run(harness, load_recognizer=lambda: lambda _: [("ka 01", 0.9)])
    assert rows(stored_docs, "msg_offset", "license_plate") == [(1, "KA01")]


def test_violation_is_stored_when_recognizer_fails(spark, tmp_path):
    stored_docs = run(
        FileStreamHarness(spark, tmp_path, "frame_messages"),
        [],
        make_red_light_messages(),
        load_recognizer=lambda: 1 / 0,
    )
    assert rows(stored_docs, "msg_offset", "license_plate") == [(1, None)]


def test_recorded_footage_registers_violations_using_signal_log(spark, tmp_path):
    files, expected = [
        {"camera_id": "still", "frame_no": 99},
        {"camera_id": "idle", "frame_no": 1},
    ], []
    for camera in CAMERAS:
        frames = []
        for n, image in enumerate(scenes.make_camera_frames().get(camera["id"], [])):
            wide_png = scenes.encode_png(image.repeat(2, axis=1))
            files.append(
                {
                    "camera_id": camera["id"],
                    "frame_no": n,
                    "captured_at": at(n),
                    "file_bytes": wide_png,
                }
            )
            light = "Red" if camera["id"] == "still" and 4 <= n < 10 else "Green"
            frames.append({"no": n, "pixels": image, "light": light})
        rule_id = 3 if camera.get("detector") == "direction" else 1
        expected += [
            (camera["id"], frame["no"], hit_no, rule_id)
            for frame, hit_no, _ in plain.detect_hits(frames, camera)
        ]
    signal_changes = [
        {
            "change_id": 1,
            "camera_id": "still",
            "changed_at": at(4),
            "signal_action": "red",
        },
        {
            "change_id": 2,
            "camera_id": "still",
            "changed_at": at(10),
            "signal_action": "toggle",
        },
    ]
    inputs = {
        "frame_files": files + files[:9],
        "signal_changes": signal_changes,
        "cameras": CAMERAS,
        "cars": [{"id": 41, "color": "Blue"}],
        "violations": [{"car": 41}, {"car": 42}],
    }
    entries = [
        (*hit[:3], car_id, f"car_{car_id}.png", hit[3], False)
        for car_id, hit in enumerate(sorted(expected), 42)
    ]
    assert {entry[0] for entry in entries} == {"still", "oneway"}

    data_dir = save_tables(tmp_path / "tables", **inputs)
    assert (
        rows(record_footage_violations(spark, data_dir).drop("violation_time"))
        == entries
    )
    for _ in range(2):
        registered = record_footage(
            *(table(spark, *item) for item in inputs.items()), str(tmp_path)
        )
        assert rows(registered.drop("violation_time")) == entries
        assert read_table(spark, tmp_path, "violations").count() == 2 + len(entries)
    skipped = spark.read.parquet(f"{tmp_path}/skipped_files.parquet")
    assert rows(skipped) == [("idle", 1, "no_detector"), ("still", 99, "bad_image")]
    new_cars = [
        (car_id, "", None, "", "", file_name, 0, "")
        for *_, car_id, file_name, _, _ in entries
    ]
    assert rows(read_table(spark, tmp_path, "cars")) == [
        (41, "Blue", *[None] * 6),
        *new_cars,
    ]
    images = dict(
        rows(
            spark.read.parquet(f"{tmp_path}/car_images.parquet"), "file_name", "content"
        )
    )
    assert images.keys() == {car[5] for car in new_cars}
    assert all(plain.decode(image) is not None for image in images.values())


def test_parallelizing_busy_cameras_does_not_change_output(
    spark, drawn_dir, streamed, tmp_path
):
    records = load_rows(drawn_dir, "frame_messages")
    batches = [
        [r for r in records if low <= r["msg_offset"] < high]
        for low, high in scenes.BAND_BOUNDS
    ]
    stored_docs = run(
        FileStreamHarness(spark, tmp_path, "frame_messages"),
        *batches,
        busy_cameras=["still", "oneway"],
    )
    assert_same_rows(
        stored_docs.drop("detected_at"),
        read_documents(spark, f"{streamed[0]}/store").drop("detected_at"),
    )


def test_find_busy_cameras_returns_high_volume_direction_cameras(spark):
    camera_ids = ["oneway"] * 9 + ["ramp"] + ["still", "stranger"] * 20
    messages = [
        scenes.make_record(offset, {"camera_id": camera_id})
        for offset, camera_id in enumerate(camera_ids)
    ]
    records = table(spark, "frame_messages", [*messages, scenes.make_record(99, None)])
    cameras = table(spark, "cameras", CAMERAS)
    assert detectors.find_busy_cameras(records, cameras, cores=4) == ["oneway"]
    assert detectors.find_busy_cameras(records, cameras, cores=12) == ["oneway", "ramp"]
    assert detectors.find_busy_cameras(records.limit(0), cameras) == []


def test_late_frames_are_rejected_and_can_be_backfilled(spark, tmp_path):
    empty_frame = scenes.render_scene()
    hit_frame = scenes.render_moving_car(300, [188])[0]
    harness = FileStreamHarness(spark, tmp_path, "frame_messages")
    first_batch = [scenes.message("still", n, empty_frame) for n in (0, 9)]
    assert run(
        harness,
        first_batch,
        [
            first_batch[0],
            scenes.message("still", 5, hit_frame),
            scenes.message("still", 9, hit_frame),
        ],
    ).isEmpty()
    late = read_rejects(spark, f"{harness.target}/rejects")
    assert rows(late, "msg_offset", "reason") == [(5, "late"), (9, "late")]
    on_time = table(spark, "frame_messages", first_batch[:1])
    records = on_time.union(late.select(on_time.columns))
    cameras = table(spark, "cameras", CAMERAS)
    assert (
        backfill(records, cameras, f"{harness.target}/store", f"{tmp_path}/rejects")
        == 2
    )


def test_detection_and_cropping_partition_by_frame_and_tracking_excludes_images(spark):
    masked = spark.createDataFrame([], detectors._MASKED_PART_SCHEMA)
    vehicles = detectors.find_vehicles(masked)
    tracked = detectors.track_vehicles(
        vehicles, spark.createDataFrame([], detectors.LIVE_TRACKS_SCHEMA)
    )
    assert not {"mask", "picture"} & set(tracked.columns)
    hits = (
        spark.range(1)
        .select([F.lit(1).cast(dtype).alias(name) for name, dtype in vehicles.dtypes])
        .union(vehicles)
    )
    for df in vehicles, detectors.crop_hits(masked, hits, None, None):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert set(re.findall(r"hashpartitioning\((\w+)#\d+, (\w+)", plan)) == {
            tuple(RECORD_KEY)
        }


def test_hits_are_exported_with_exact_crops(spark, drawn_dir, streamed, tmp_path):
    records = read_table(spark, drawn_dir, "frame_messages")
    cameras = read_table(spark, drawn_dir, "cameras")
    hits = export_hits(records, cameras, str(tmp_path))
    stream_docs = read_documents(spark, f"{streamed[0]}/store")
    common_cols = *RECORD_KEY, "hit_no", "camera_id", "violation_type", "frame_time"
    assert rows(hits, *common_cols, "crop") == rows(
        stream_docs.selectExpr(*common_cols, "unbase64(car_snapshot_base64)")
    )
    for hit in hits.collect():
        pixels = plain.decode(bytes(hit.crop))
        assert (hit.crop_height, hit.crop_width, 3) == pixels.shape
        assert (
            hit.crop_sha256
            == hashlib.sha256(pixels[..., ::-1].astype(np.uint8).tobytes()).hexdigest()
        )
    assert set(
        rows(spark.read.parquet(f"{tmp_path}/untimed_hits.parquet"), "reason")
    ) == {("no_time",)}
    invalid = spark.read.parquet(f"{tmp_path}/unusable_records.parquet")
    rejects_path = f"{streamed[0]}/rejects"
    assert rows(invalid, *RECORD_KEY, "reason") == rows(
        read_rejects(spark, rejects_path), *RECORD_KEY, "reason"
    )


def test_custom_image_codec_works_in_stream_backfill_and_footage_jobs(spark, tmp_path):
    # Test-only format: a two-byte width followed by the compressed pixels.
    def encoder(image):
        return image.shape[1].to_bytes(2) + zlib.compress(image.tobytes())

    def decoder(data):
        return np.frombuffer(zlib.decompress(data[2:]), np.uint8).reshape(
            -1, int.from_bytes(data[:2]), 3
        )

    images = [
        encoder(scenes.render_scene()),
        b"broken",
        encoder(scenes.render_moving_car(300, [188])[0]),
    ]
    messages = [scenes.message("still", *frame) for frame in enumerate(images)]
    cameras = table(spark, "cameras", CAMERAS)
    codecs = {"decoder": decoder, "encoder": encoder}
    ocr_options = {"load_recognizer": lambda: lambda _: [("KA01", 0.9)]}
    [doc] = run(
        FileStreamHarness(spark, tmp_path, "frame_messages"),
        messages,
        **ocr_options,
        **codecs,
    ).collect()
    evidence = base64.b64decode(doc.car_snapshot_base64)
    assert decoder(evidence).size and doc.license_plate == "KA01"

    records = table(spark, "frame_messages", messages)
    store = f"{tmp_path}/store"
    assert backfill(records, cameras, store, f"{tmp_path}/unread") == 0
    assert (
        rows(read_rejects(spark, f"{tmp_path}/unread"), "reason")
        == [("bad_image",)] * 3
    )
    assert backfill(records, cameras, store, f"{tmp_path}/rejects", **codecs) == 1
    assert (
        read_documents(spark, store).first().car_snapshot_base64
        == doc.car_snapshot_base64
    )

    files = [
        {"camera_id": "still", "frame_no": n, "captured_at": at(n), "file_bytes": data}
        for n, data in enumerate(images)
    ]
    red_signal = {
        "change_id": 1,
        "camera_id": "still",
        "changed_at": at(0),
        "signal_action": "red",
    }
    inputs = {
        "frame_files": files,
        "signal_changes": [red_signal],
        "cameras": CAMERAS,
        "cars": [],
        "violations": [],
    }
    record_footage(
        *(table(spark, *item) for item in inputs.items()),
        f"{tmp_path}/registry",
        **codecs,
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/registry/car_images.parquet"), "content"
    ) == [(evidence,)]


def test_each_distinct_image_file_is_published_or_reported_by_path(spark, tmp_path):
    names = [
        "take1_0001.png",
        "take2_0001.png",
        "take1_0002.png",
        "first.png",
        "second.png",
        "take3_0001.png",
    ]
    folder = tmp_path / "pictures" / "still"
    folder.mkdir(parents=True)
    for i, name in enumerate(names):
        (folder / name).write_bytes(scenes.encode_png(scenes.noise(8, 6, seed=i % 5)))
    (folder / "notes_0002.txt").write_text("no picture")
    published = publish_frames(
        read_image_folder(spark, str(folder.parent)), str(tmp_path)
    )
    skipped = spark.read.parquet(f"{tmp_path}/skipped_files.parquet").selectExpr(
        "substring_index(path, '/', -1)", "reason"
    )
    assert rows(published, "frame_no") == [(1,), (2,)]
    assert dict(rows(skipped)) == {
        "take2_0001.png": "number_taken",
        "first.png": "no_number",
        "second.png": "no_number",
        "notes_0002.txt": "bad_image",
    }
