"""Tests that approximate results match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from random import Random

import pytest

from stopline.operators import watch_list
from stopline.plans import documents, shapes
from stopline.plans.documents_sql import EXACT_DISTINCT_PLATES, LATENCIES_PER_CAMERA
from stopline.plans.shapes_sql import AREAS_PER_CAMERA
from stopline.sources.storage import materialize
from tests.support.compare import run_sql
from tests.support.tables import START, save_tables, table


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, probabilities, values):
    values, tolerance = sorted(values), 0.01 * len(values) + 1
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= probability * len(values)
            <= max_rank + tolerance
        )


def test_blob_area_quantiles(spark, data_dir):
    actual = sorted(shapes.blob_area_quantiles(spark, data_dir).collect())
    for row, expected in zip(
        actual, run_sql(AREAS_PER_CAMERA, data_dir).to_pylist(), strict=True
    ):
        areas, is_red_light = expected["areas"], expected["detector"] == "red_light"
        n_too_small = sum(
            area < 500 if is_red_light else area <= 1536 for area in areas
        )
        n_too_large = sum(area >= 20000 and not is_red_light for area in areas)
        assert row[:4] == (expected["camera_id"], len(areas), n_too_small, n_too_large)
        assert_quantiles(row[4:], (0.05, 0.5, 0.95), areas)


def test_detection_latency_quantiles(spark, data_dir):
    actual = sorted(documents.detection_latency_quantiles(spark, data_dir).collect())
    for row, expected in zip(
        actual, run_sql(LATENCIES_PER_CAMERA, data_dir).to_pylist(), strict=True
    ):
        latencies = expected["delays"]
        assert row[:4] == (
            expected["camera_id"],
            len(latencies),
            sum(us > 2_000_000 for us in latencies),
            max(latencies),
        )
        assert_quantiles(row[4:], (0.5, 0.95, 0.99), latencies)


def assert_distinct_plates_are_close(spark, data_dir):
    actual = sorted(documents.approx_distinct_plates(spark, data_dir).collect())
    for row, expected in zip(
        actual, run_sql(EXACT_DISTINCT_PLATES, data_dir).to_pylist(), strict=True
    ):
        *period, n_plates = expected.values()
        assert list(row[:3]) == period and row.n_plates == pytest.approx(
            n_plates, rel=0.05, abs=2
        )


def test_distinct_plates(spark, data_dir):
    assert_distinct_plates_are_close(spark, data_dir)


def test_distinct_plates_when_cardinality_exceeds_sketch_size(spark, tmp_path):
    docs = [
        {"frame_time": START.timestamp() + 9 * n, "license_plate": f"AB{n % 70_000}"}
        for n in range(100_000)
    ]
    assert_distinct_plates_are_close(spark, save_tables(tmp_path, violation_docs=docs))


@pytest.mark.parametrize(
    "arrange", [sorted, lambda plates: Random(1).sample(plates, len(plates))]
)
def test_watch_list_finds_all_frequent_plates_regardless_of_input_order(spark, arrange):
    plates = arrange(
        [f"AB{n}" for n in range(3000)]
        + [f"AA{n}" for n in range(1, 30) for _ in range(600 // n)]
    )
    summary = spark.createDataFrame([], watch_list.SUMMARY_SCHEMA)
    max_counters = 100
    min_support = 0.02
    for start in range(0, len(plates), 1100):
        docs = table(
            spark,
            "violation_docs",
            [{"license_plate": plate} for plate in [None, *plates[start:][:1100]]],
        )
        summary = materialize(watch_list.update_summary(summary, docs, max_counters))
    approx_counts = dict(
        watch_list.find_frequent_plates(summary, min_support).collect()
    )
    exact_counts = Counter(plates)
    max_error = len(plates) / max_counters
    assert summary.count() <= max_counters
    assert {
        plate for plate, n in exact_counts.items() if n >= min_support * len(plates)
    } <= approx_counts.keys()
    assert all(
        0 <= exact_counts[plate] - n <= max_error for plate, n in approx_counts.items()
    )
    assert all(
        exact_counts[plate] >= min_support * len(plates) - max_error
        for plate in approx_counts
    )
