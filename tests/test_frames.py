"""Tests for frame operators against naive reference implementations, using sample and synthetic frames."""

import hashlib
import json
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from stopline.jobs.footage import publish_frames
from stopline.operators import background, baselines, evidence, frames, masks, messages
from stopline.plans import frames as queries
from stopline.schemas import BOX_COLUMNS, RECORD_KEY
from stopline.sources.tables import read_table
from tests.support import plain, scenes
from tests.support.compare import rows
from tests.support.tables import CAMERAS, at, load_rows, table


@pytest.fixture(params=["tiny_dir", "drawn_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@cache
def footage(data_dir):
    return plain.frames_by_camera(load_rows(data_dir, "frame_messages"))


def cameras_with_frames(data_dir, detector):
    """Return (camera, frames) pairs for cameras that use the given detector and have frames."""
    cameras = (
        camera
        for camera in load_rows(data_dir, "cameras")
        if camera["detector"] == detector
    )
    return [
        (camera, footage(data_dir)[camera["id"]])
        for camera in cameras
        if camera["id"] in footage(data_dir)
    ]


def numbered_frames(spark, data_dir, detector):
    parsed = messages.parse_frame_messages(
        read_table(spark, data_dir, "frame_messages")
    )
    return messages.number_by_arrival(
        messages.extract_camera_images(
            parsed, read_table(spark, data_dir, "cameras"), detector
        )
    )


def index_by_record(df):
    records = df.collect()
    assert len({row[:2] for row in records}) == len(records)
    return {row[:2]: row for row in records}


def digest(pixels):
    return hashlib.sha256(pixels.astype(np.uint8).tobytes()).hexdigest()


def test_decode_frames(spark, data_dir):
    actual = index_by_record(queries.decode_frames(spark, data_dir))
    for camera_id, camera_frames in footage(data_dir).items():
        for frame in camera_frames:
            pixels = frame["pixels"][..., ::-1]
            assert actual.pop(frame["key"])[2:] == (
                camera_id,
                480,
                640,
                3,
                *pixels.sum(axis=(0, 1)),
                digest(pixels),
            )
    assert all((row.width, row.height) != (640, 480) for row in actual.values())


def test_packed_pixels_convert_to_spark_image_struct(spark):
    image = scenes.noise(7, 5)
    decoded = frames.decode_frames(
        spark.createDataFrame([(scenes.encode_png(image),), (None,)], "picture binary")
    )
    assert rows(frames.to_image_struct(decoded, "pixels").select("pixels.*")) == [
        (5, 7, 3, image[..., ::-1].tobytes())
    ]


def test_prepare_frames(spark, data_dir):
    actual = index_by_record(queries.prepare_frames(spark, data_dir))
    for frame in (
        frame for camera_frames in footage(data_dir).values() for frame in camera_frames
    ):
        row = actual.pop(frame["key"])
        expected = plain.preprocess_picture(frame["pixels"])
        assert row[2:6] == pytest.approx(
            (500, 375, expected.mean(), expected.std()), abs=0.01
        )
        assert abs(expected[147] - row.stop_row).max() <= 1
    assert not actual


def test_motion_masks_and_blobs(spark, data_dir):
    mask_stats, blobs = [], []
    for camera, camera_frames in cameras_with_frames(data_dir, "red_light"):
        for previous, frame in zip(camera_frames, camera_frames[1:]):
            baseline = previous if camera["dynamic_baseline"] else camera_frames[0]
            diff = abs(plain.grey(frame["pixels"]) - plain.grey(baseline["pixels"]))
            changed = diff > (camera["diff_threshold"] or 30)
            mask = plain.dilate(plain.dilate(changed, 3), 3)
            mask_stats.append(
                (
                    *frame["key"],
                    camera["id"],
                    changed.sum(),
                    mask.sum(),
                    digest(mask * 255),
                )
            )
            blobs += [
                (*frame["key"], n, camera["id"], *region)
                for n, region in enumerate(plain.find_regions(mask))
            ]
    assert rows(queries.motion_masks(spark, data_dir)) == sorted(mask_stats)
    assert rows(queries.extract_blobs(spark, data_dir)) == sorted(blobs) != []


def test_subtract_background(spark, sample_dir):
    expected = [
        (
            *frame["key"],
            camera["id"],
            frame_idx,
            (mask == 255).sum(),
            (mask == 127).sum(),
        )
        for camera, camera_frames in cameras_with_frames(sample_dir, "direction")
        for frame_idx, (frame, mask) in enumerate(
            zip(
                camera_frames,
                plain.background_masks(f["pixels"] for f in camera_frames),
            ),
            1,
        )
    ]
    assert (
        rows(queries.subtract_background(spark, sample_dir)) == sorted(expected) != []
    )


@pytest.mark.parametrize("epoch_frames", [background.EPOCH_FRAMES, 18])
def test_cleaned_masks_are_unaffected_by_epoch_size_or_invalid_frames(
    spark, drawn_dir, epoch_frames
):
    expected = []
    for _, camera_frames in cameras_with_frames(drawn_dir, "direction"):
        for frame_idx, (frame, mask) in enumerate(
            zip(
                camera_frames,
                plain.background_masks(f["pixels"] for f in camera_frames),
            ),
            1,
        ):
            foreground, opened, closed = plain.clean(mask)
            expected.append(
                (
                    *frame["key"],
                    frame_idx,
                    foreground.sum(),
                    opened.sum(),
                    closed.sum(),
                    digest(closed * 255),
                )
            )
    raw_masks = background.subtract_background(
        numbered_frames(spark, drawn_dir, "direction"), epoch_frames
    )
    stat_cols = "frame_idx", "raw_pixels", "opened_pixels", "mask_pixels", "mask_sha256"
    assert rows(masks.clean_masks(raw_masks), *RECORD_KEY, *stat_cols) == sorted(
        expected
    )


@pytest.mark.parametrize("chunk_frames", [2, 8])
def test_red_light_vehicles_are_unaffected_by_chunk_size_or_invalid_frames(
    spark, drawn_dir, chunk_frames
):
    expected = [
        (*frame["key"], *vehicle)
        for camera, camera_frames in cameras_with_frames(drawn_dir, "red_light")
        for frame, vehicles in plain.red_light_vehicles(camera_frames, camera)
        for vehicle in vehicles
    ]
    numbered = numbered_frames(spark, drawn_dir, "red_light")
    actual = baselines.red_light_blobs(
        numbered, table(spark, "cameras", CAMERAS), chunk_frames
    )
    assert rows(actual, *RECORD_KEY, *BOX_COLUMNS, "area", "cx", "cy") == sorted(
        expected
    )


@pytest.mark.parametrize("tables", ["sample_dir", "drawn_dir"])
@pytest.mark.parametrize(
    ("detector", "query"),
    [
        ("red_light", queries.detect_red_light),
        ("direction", queries.detect_wrong_direction),
    ],
)
def test_detectors(spark, request, tables, detector, query):
    data_dir = request.getfixturevalue(tables)
    expected = [
        (*frame["key"], hit_no, camera["id"], *box)
        for camera, camera_frames in cameras_with_frames(data_dir, detector)
        for frame, hit_no, box in plain.detect_hits(camera_frames, camera)
    ]
    assert rows(query(spark, data_dir)) == sorted(expected) != []


def test_crop_evidence_clamps_boxes_and_upscales_only_red_light_hits(spark):
    image = scenes.noise(640, 480)
    images = [
        ("a", 1, scenes.encode_png(image)),
        ("b", 1, scenes.encode_png(image)),
        ("b", 2, b"not a picture"),
    ]
    boxes = [
        ("a", 1, "red_light", 480, -5, 40, 30),
        ("b", 1, "direction", -20, 430, 100, 90),
        ("b", 1, "direction", 640, 0, 9, 9),
        ("b", 2, "direction", 0, 0, 9, 9),
    ]
    red_light, direction = sorted(
        evidence.crop_evidence(
            spark.createDataFrame(images, "camera_id string, seq int, picture binary"),
            spark.createDataFrame(
                boxes,
                "camera_id string, seq int, detector string, x int, y int, w int, h int",
            ),
        ).collect()
    )
    corner = plain.resize(image, 500, 375, plain.area_weights)[:25, 480:]
    assert np.array_equal(
        plain.decode(red_light.crop),
        plain.resize(corner, 80, 100, plain.linear_weights),
    )
    assert np.array_equal(plain.decode(direction.crop), image[430:, :80])
    assert direction[-5:] == pytest.approx(
        (80, 50, *image[430:, :80, ::-1].mean(axis=(0, 1)))
    )


def test_cropping_is_distributed_across_all_partitions(spark):
    frame_keys = spark.range(64).select(
        F.lit("a").alias("camera_id"), F.col("id").alias("seq")
    )
    hits = frame_keys.selectExpr(
        "*", "'direction' as detector", "0 as x", "0 as y", "5 as w", "5 as h"
    )
    crops = evidence.crop_evidence(
        frame_keys.withColumn(
            "picture", F.lit(scenes.encode_png(scenes.render_scene()))
        ),
        hits,
    )
    assert crops.select(F.spark_partition_id()).distinct().count() == 8


def test_publish_camera_frames(spark, tiny_dir):
    files = {
        (file["camera_id"], file["frame_no"]): file
        for file in load_rows(tiny_dir, "frame_files")
    }
    valid_keys = [
        key
        for key in sorted(files)
        if plain.decode(files[key]["file_bytes"]) is not None
    ]
    for row, key in zip(
        rows(queries.publish_camera_frames(spark, tiny_dir)), valid_keys, strict=True
    ):
        file, send_no = files[key], sum(
            other[0] == key[0] and other <= key for other in valid_keys
        )
        resized = plain.resize(
            plain.decode(file["file_bytes"]), 640, 480, plain.linear_weights
        )
        timestamp = file["captured_at"] and file["captured_at"].timestamp()
        light = file["run_light"] or "green"
        assert row == (
            *key,
            send_no,
            timestamp,
            light.capitalize(),
            640,
            480,
            pytest.approx(resized.mean(), abs=0.01),
        )


def test_publish_frames_writes_ordered_keyed_messages_and_reports_skipped_files(
    spark, tmp_path
):
    base_file = {
        "camera_id": "a",
        "file_bytes": scenes.encode_png(scenes.render_scene(size=(32, 18))),
    }
    files = [
        {**base_file, "frame_no": 9, "run_light": "RED", "captured_at": at(0.25)},
        {**base_file, "frame_no": 9, "run_light": "RED", "captured_at": at(0.25)},
        {**base_file, "frame_no": 10, "run_light": "flashing AMBER"},
        {**base_file, "frame_no": -1, "run_light": ""},
        {**base_file, "frame_no": 5, "file_bytes": base_file["file_bytes"][:-1]},
        {"camera_id": "b", "frame_no": 1},
    ]
    published = publish_frames(
        table(spark, "frame_files", files), str(tmp_path), first_offset=100
    )
    records = sorted(
        (row.msg_offset, row.msg_key, json.loads(row.msg_value))
        for row in published.collect()
    )
    assert [
        (offset, key, payload["timestamp"], payload["light"])
        for offset, key, payload in records
    ] == [
        (100, b"a", None, "Green"),
        (101, b"a", at(0.25).timestamp(), "Red"),
        (102, b"a", None, "Flashing amber"),
    ]
    skipped = spark.read.parquet(f"{tmp_path}/skipped_files.parquet")
    assert rows(skipped) == [("a", 5, "bad_image"), ("b", 1, "bad_image")]


def test_parser_flags_malformed_json_and_tolerates_invalid_timestamp(spark):
    # These values are deliberately malformed for this test.
    malformed = [
        b'{"camera_id":"a"}], "x": [',
        b'{"camera_id":"a"}]}',
        b'{"camera_id":"a"},{}',
        b'{}],"values":[{}',
        b"null",
    ]
    values = [b'{"camera_id":"a","timestamp":{"k":1,"k":2},"light":"Red"}', *malformed]
    parsed = messages.parse_frame_messages(
        table(
            spark,
            "frame_messages",
            [scenes.make_record(*item) for item in enumerate(values)],
        )
    )
    assert [
        row[1:]
        for row in rows(
            parsed, "msg_offset", "well_formed", "camera_id", "frame_time", "light"
        )
    ] == [
        (True, "a", None, "Red"),
        *[(False, None, None, "Green")] * len(malformed),
    ]


def test_frame_numbering_is_unchanged_above_broadcast_threshold(
    spark, drawn_dir, monkeypatch
):
    images = messages.extract_message_images(
        messages.parse_frame_messages(read_table(spark, drawn_dir, "frame_messages"))
    )
    broadcast_result = rows(messages.number_by_arrival(images))
    monkeypatch.setattr("stopline.operators.frames.MAX_BROADCAST_ROWS", 1)
    assert rows(messages.number_by_arrival(images)) == broadcast_result
