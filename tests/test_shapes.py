"""Tests for detection zones, vehicle tracking, line crossings and lane clustering."""

from collections import Counter, defaultdict
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from stopline.cli.inputs import read_registry_table
from stopline.operators import crossings, lanes, shapes, tracking
from stopline.plans import shapes as queries
from stopline.plans.shapes_sql import VEHICLE_COLUMNS_PER_CAMERA
from stopline.scaling import relay
from tests.support import plain
from tests.support.compare import rows, run_sql
from tests.support.tables import CAMERAS, make_blob, table


@pytest.fixture
def cameras(spark):
    return table(spark, "cameras", CAMERAS)


def test_stop_band_has_exclusive_bounds_and_half_pixel_precision(spark, cameras):
    centres = [(200, y) for y in (145, 145.5, 149.5, 150)] + [
        (x, 147) for x in (100, 100.5, 449.5, 450)
    ]
    boxes = [{"x": 0, "y": 0, "w": int(2 * x), "h": int(2 * y)} for x, y in centres]
    blobs = table(
        spark,
        "blobs",
        [make_blob("still", seq, 0, 0, **box) for seq, box in enumerate(boxes)],
    )
    assert rows(shapes.red_light_violations(blobs, cameras), "seq", "snapshot_no") == [
        (1, 0),
        (2, 1),
        (5, 2),
        (6, 3),
    ]


def test_camera_can_override_stop_line(spark, cameras, tmp_path):
    overrides = spark.createDataFrame(
        [("still", 300, 310)], "id string, stop_top int, stop_bottom int"
    )
    cameras.join(overrides, "id", "left").write.parquet(f"{tmp_path}/cameras.parquet")
    blobs = table(
        spark,
        "blobs",
        [
            make_blob(camera, y, 200, y)
            for camera in ("still", "lively")
            for y in (147, 305)
        ],
    )
    hits = shapes.find_red_light_hits(
        blobs, read_registry_table(spark, [str(tmp_path)], "cameras")
    )
    assert rows(hits, "camera_id", "cy") == [("lively", 147), ("still", 305)]


def test_line_crossings_lag_by_one_point_and_include_repeats(spark):
    paths = {
        "ends on it": [280, 290],
        "down": [288, 289, 300],
        "not yet": [280, 288, 300],
        "up": [192, 191, 180],
        "wobbles": [280, 290, 280, 290, 300],
    }
    cameras = table(
        spark, "cameras", [{"id": name, "detector": "direction"} for name in paths]
    )
    blobs = [
        make_blob(name, seq, 99, cy)
        for name, path in paths.items()
        for seq, cy in enumerate(path)
    ]
    points = tracking.track_vehicles(table(spark, "blobs", blobs))
    crossing_rows = rows(
        crossings.line_crossings(points, cameras), "camera_id", "seq", "direction"
    )
    assert crossing_rows == [
        ("down", 2, "down"),
        ("up", 2, "up"),
        ("wobbles", 2, "down"),
        ("wobbles", 4, "down"),
    ]
    first_per_track = crossings.wrong_direction_violations(
        points, cameras, once_per_track=True
    )
    assert rows(first_per_track, "camera_id", "seq") == [("down", 2), ("wobbles", 2)]


@pytest.mark.parametrize("chunk_frames", [6, 37, 10_000])
def test_tracks_are_independent_of_chunk_boundaries(spark, chunk_frames):
    rng, blobs, seq = Random(chunk_frames), [], -20
    for _ in range(60):
        seq += rng.choice([1] * 8 + [5, 6])
        positions = [
            (rng.randrange(200), rng.randrange(100)) for _ in range(rng.randint(1, 4))
        ]
        blobs += [
            make_blob("oneway", seq, *position, blob_idx)
            for blob_idx, position in enumerate(positions)
        ]
    assignments = plain.assign_tracks(
        tuple(blob[name] for name in tracking.POINT_FIELDS) for blob in blobs
    )
    expected = [
        (b["seq"], b["blob_idx"], track, *[None, None, *ys][-2:])
        for b, (track, ys) in zip(blobs, assignments)
    ]

    points = tracking.track_vehicles(
        table(spark, "blobs", rng.sample(blobs, len(blobs))), chunk_frames
    )
    assert rows(points, "seq", "blob_idx", "track_id", "p2", "p1") == expected


def test_parked_cars_keep_track_ids_across_many_chunks(spark):
    early_blobs = [make_blob("oneway", seq, 500, 100, blob_idx=1) for seq in range(600)]
    late_blobs = [make_blob("oneway", seq, 100, 100) for seq in range(3, 600)]
    points = tracking.track_vehicles(
        table(spark, "blobs", early_blobs + late_blobs), chunk_frames=10
    )
    assert rows(points.groupBy("cx", "track_id").count()) == [
        (100, 2, 597),
        (500, 1, 600),
    ]


@pytest.mark.parametrize("contested", [False, True])
def test_tracking_jittering_parked_cars_takes_few_passes_and_reads_input_once(
    spark, monkeypatch, contested
):
    rng, blobs = Random(4), []
    for seq in range(4000):
        blobs += [make_blob("oneway", seq, 100 + rng.randrange(3), 100, 0)] * (seq >= 3)
        blobs += [make_blob("oneway", seq, 190 + rng.randrange(3), 100, 1)]
        blobs += [make_blob("oneway", seq, 185, 100, 2, x=145, w=60)] * (
            contested and seq % 140 == 70
        )
    assignments = plain.assign_tracks(
        tuple(blob[name] for name in tracking.POINT_FIELDS) for blob in blobs
    )
    reruns = []
    only_chunks = relay._only_chunks
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        relay, "_only_chunks", lambda *args: reruns.append(1) or only_chunks(*args)
    )

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    vehicles = table(spark, "blobs", blobs)
    points = tracking.track_vehicles(
        vehicles.mapInArrow(count_rows_read, vehicles.schema), chunk_frames=20
    )
    expected = [
        (blob["seq"], blob["blob_idx"], track)
        for blob, (track, _) in zip(blobs, assignments)
    ]
    assert rows(points, "seq", "blob_idx", "track_id") == expected
    assert (
        1 <= len(reruns) <= 6 if contested else not reruns
    ) and rows_read.value == len(blobs)


def test_prefers_oldest_matching_track_over_nearest(spark):
    blobs = table(
        spark,
        "blobs",
        [
            make_blob("oneway", 7, 125, 125),
            make_blob("oneway", 8, 125, 125),
            make_blob("ramp", 7, 125, 125),
        ],
    )
    positions = [
        ("oneway", 7, 1, 151, 100),
        ("oneway", 7, 2, 150, 50),
        ("oneway", 7, 3, 100, 100),
    ]
    tracks = spark.createDataFrame(
        positions, "camera_id string, seq bigint, track_id bigint, tx int, ty int"
    )
    expected = [
        ("oneway", 7, 0, 2, 2),
        ("oneway", 8, 0, None, 0),
        ("ramp", 7, 0, None, 0),
    ]
    assert rows(tracking.match_blobs_to_tracks(blobs, tracks)) == expected


def test_lane_centres_minimise_squared_error(spark):
    rng = Random(2)
    xs_by_camera = {
        f"cam_{n}": sorted(rng.choices(rng.sample(range(640), 12), k=60))
        for n in range(6)
    }
    xs_by_camera |= {"four columns": [1, 2, 3, 3, 900], "three columns": [1, 2, 2, 3]}
    blobs = [
        make_blob(camera, seq, cx, 0)
        for camera, xs in xs_by_camera.items()
        for seq, cx in enumerate(xs)
    ]
    errors = Counter()
    for lane in lanes.learn_lane_centres(table(spark, "blobs", blobs)).collect():
        errors[lane.camera_id] += lane.squared_error

    def compute_min_squared_error(xs):
        splits = combinations(np.flatnonzero(np.diff(xs)) + 1, 3)
        return min(
            sum(lane.var() * len(lane) for lane in np.split(np.array(xs), split))
            for split in splits
        )

    del xs_by_camera["three columns"]
    assert errors == pytest.approx(
        {camera: compute_min_squared_error(xs) for camera, xs in xs_by_camera.items()}
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_vehicles_are_assigned_to_nearest_lane(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lanes_by_camera = defaultdict(list)
    for lane in sorted(queries.learn_lane_centres(spark, data_dir).collect()):
        lanes_by_camera[lane.camera_id].append(lane)
    vehicle_positions = run_sql(VEHICLE_COLUMNS_PER_CAMERA, data_dir).to_pylist()
    xs_by_camera = {row["camera_id"]: np.array(row["cx"]) for row in vehicle_positions}
    assert lanes_by_camera.keys() == xs_by_camera.keys() and lanes_by_camera
    for camera, xs in xs_by_camera.items():
        nearest_lane = abs(
            xs[:, None] - [lane.centre_x for lane in lanes_by_camera[camera]]
        ).argmin(axis=1)
        clusters = [xs[nearest_lane == lane] for lane in range(4)]
        expected = [
            (n, cluster.mean(), len(cluster), cluster.var() * len(cluster))
            for n, cluster in enumerate(clusters, 1)
        ]
        np.testing.assert_allclose(
            [lane[1:] for lane in lanes_by_camera[camera]], expected, atol=1e-6
        )
        assert all(
            left.centre_x < right.centre_x
            for left, right in pairwise(lanes_by_camera[camera])
        )
