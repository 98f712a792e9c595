"""Tests for plate recognition and confidence calibration. All plates are synthetic."""

import base64
import re
from collections import defaultdict

import numpy as np
import pytest

from stopline.jobs.documents import load_plate_reader, train_plate_reader
from stopline.operators.plate_reader import read_plates, extract_snapshot_crops
from stopline.plans import plates as queries
from stopline.plans.plates_sql import LABELLED_READINGS
from stopline.sources.tables import read_table
from tests.support import plain, scenes
from tests.support.compare import assert_matches_sql, assert_same_rows, rows
from tests.support.tables import load_rows


def decode_snapshot(doc):
    try:
        return plain.decode(base64.b64decode(doc["car_snapshot_base64"], validate=True))
    except (TypeError, ValueError):
        return None


@pytest.fixture
def read(spark):
    def read_crop(load_reader, crop=scenes.encode_png(scenes.noise(40, 12))):
        crops = spark.createDataFrame([(crop,)], "crop binary")
        return (
            read_plates(crops, load_reader)
            .select("read_plate", "confidence", "attempt", "read_error")
            .first()
        )

    return read_crop


@pytest.mark.parametrize(
    ("readings", "best"),
    [
        ([("ab 12", 0.5), ("cd-34", 0.8), ("EF56", 0.8)], ("CD34", 0.8)),
        ([("x", 0.99), ("AB12", 0.3)], ("AB12", 0.3)),
        ([("AB12", 0.29), ("CD34", float("nan")), (None, 0.9)], (None, None)),
    ],
)
def test_selects_highest_confidence_valid_reading(read, readings, best):
    assert read(lambda: lambda _: readings) == (*best, 1, None)


def test_retries_in_greyscale_only_if_first_attempt_finds_nothing(read):
    assert read(lambda: lambda image: [("GREY", 0.9)] if image.ndim == 2 else []) == (
        "GREY",
        0.9,
        2,
        None,
    )
    assert read(lambda: lambda image: [("GREY", 0.9 if image.ndim == 2 else 0.1)]) == (
        None,
        None,
        1,
        None,
    )


@pytest.mark.parametrize(("width", "seen"), [(499, "998X6"), (500, "500X3")])
def test_only_narrow_crops_are_upscaled(read, width, seen):
    crop = scenes.encode_png(scenes.noise(width, 3))
    assert (
        read(
            lambda: lambda image: [(f"{image.shape[1]}x{len(image)}", 1)], crop
        ).read_plate
        == seen
    )


def test_read_failures_return_null_plate_without_raising(read):
    assert read(lambda: 1 / 0) == (None, None, 1, "recogniser unavailable")
    assert read(lambda: lambda _: 1 / 0).read_error.startswith("ZeroDivisionError")
    assert read(lambda: lambda _: [("AB12", 1)], b"not a picture") == (
        None,
        None,
        None,
        None,
    )


def test_trained_reader_reads_held_out_plates_and_can_be_reloaded(
    spark, sample_dir, tmp_path
):
    docs = {doc["violation_id"]: doc for doc in load_rows(sample_dir, "violation_docs")}
    predictions = queries.train_plate_reader(
        spark, sample_dir, model=f"{tmp_path}/reader"
    )
    is_correct = []
    for row in predictions.collect():
        doc = docs.pop(row.violation_id)
        label = doc["license_plate"] or ""
        has_image = decode_snapshot(doc) is not None
        is_labelled = has_image and re.fullmatch("[A-Z0-9]{3,15}", label)
        assert row.split == (
            "unlabelled"
            if not is_labelled
            else "test" if label[-1] in "01" else "train"
        )
        assert (
            row.confidence is None
            if row.read_plate is None
            else has_image and 0.3 <= row.confidence <= 1
        )
        is_correct += [row.read_plate == label] if row.split == "test" else []
    assert not docs and len(is_correct) >= 100 and np.mean(is_correct) >= 0.75

    reloaded_predictions = queries.read_plates(
        spark, sample_dir, load_plate_reader(spark, f"{tmp_path}/reader")
    )
    assert_same_rows(
        reloaded_predictions.drop("attempt", "read_error"), predictions.drop("split")
    )


def test_trained_reader_handles_red_light_evidence_resolution(
    spark, sample_dir, tmp_path
):
    low_res_crops = []
    for doc in load_rows(sample_dir, "violation_docs"):
        if (
            re.fullmatch("[A-Z0-9]+[01]", doc["license_plate"] or "")
            and (crop := decode_snapshot(doc)) is not None
        ):
            height, width = (round(side * 500 / 640) for side in crop.shape[:2])
            downscaled = plain.resize(crop, width, height, plain.area_weights)
            upscaled = plain.resize(
                downscaled, 4 * width, 4 * height, plain.linear_weights
            )
            low_res_crops.append((doc["license_plate"], scenes.encode_png(upscaled)))
    train_docs = read_table(spark, sample_dir, "violation_docs").filter(
        "right(license_plate, 1) not in ('0', '1')"
    )
    load_reader = train_plate_reader(
        extract_snapshot_crops(train_docs), f"{tmp_path}/reader"
    )
    predictions = read_plates(
        spark.createDataFrame(low_res_crops, "label string, crop binary"), load_reader
    ).collect()
    assert np.mean([row.read_plate == row.label for row in predictions]) >= 0.65


def test_reader_learns_new_font_despite_noisy_labels(spark, drawn_dir):
    actual = rows(queries.read_plates(spark, drawn_dir), "violation_id", "read_plate")
    ids = sorted(doc["violation_id"] for doc in load_rows(drawn_dir, "violation_docs"))
    assert actual == [
        (plate, None if plate.startswith("no plate") else plate) for plate in ids
    ]


@pytest.mark.parametrize("tables", ["tiny_dir", "drawn_dir"])
def test_enhanced_crops_match_reference_implementation(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = {}
    for doc in load_rows(data_dir, "violation_docs"):
        if (crop := decode_snapshot(doc)) is not None:
            height, width = (
                side * (2 if crop.shape[1] < 500 else 1) for side in crop.shape[:2]
            )
            greyscale = plain.grey(
                plain.resize(crop, width, height, plain.cubic_weights)
            )
            enhanced = plain.equalise(greyscale)
            metrics = width, height, greyscale.mean(), enhanced.mean(), enhanced.std()
            expected[doc["violation_id"]] = pytest.approx(metrics, abs=0.05)
    assert {
        row[0]: row[1:] for row in rows(queries.enhance_plate_crops(spark, data_dir))
    } == expected


def test_calibration_labels_usable_readings(spark, awkward_dir):
    labelled = queries.calibrate_plate_confidence(spark, awkward_dir).drop(
        "probability"
    )
    assert_matches_sql(labelled, LABELLED_READINGS, awkward_dir)


def test_calibration_beats_base_rate_brier_score_on_held_out_readings(
    spark, sample_dir
):
    splits = defaultdict(list)
    for row in queries.calibrate_plate_confidence(spark, sample_dir).collect():
        splits[row.split].append((row.registered, row.probability))
    (y_train, _), (y_test, y_prob) = np.transpose(splits["train"]), np.transpose(
        splits["test"]
    )
    assert 0 <= y_prob.min() and y_prob.max() <= 1
    assert np.mean((y_test - y_prob) ** 2) <= 0.85 * np.mean(
        (y_test - y_train.mean()) ** 2
    )
