"""Queries on licence plates: OCR, candidate selection and matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopline.functions.text import is_plate
from stopline.jobs import documents as jobs
from stopline.operators import evidence, plate_matching, plate_reader, plates
from stopline.sources.storage import materialize, scratch_path
from stopline.sources.tables import read_pictures, read_table


def clean_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise raw OCR readings into plate text."""
    return plates.clean_plates(_read_ocr_candidates(spark, data_dir))


def best_plate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the best plate candidate for each crop."""
    return plates.select_best_plate(_read_ocr_candidates(spark, data_dir))


def merge_plate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing plates from a later OCR run and return each document's plate and outcome."""
    target_path = scratch_path(spark, "documents")
    updated_docs, outcomes = jobs.fill_plates(
        _read_docs(spark, data_dir), _read_ocr_candidates(spark, data_dir), target_path
    )
    return updated_docs.select("violation_id", "license_plate").join(
        outcomes, "violation_id"
    )


def plate_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plates accepted at each confidence threshold and how many of them are registered."""
    return plates.sweep_confidence_thresholds(
        _read_ocr_candidates(spark, data_dir), _read_cars(spark, data_dir)
    )


def calibrate_plate_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that each reading is a registered plate, holding out 25% of crops as ``test``."""
    labelled = plates.label_readings(
        _read_ocr_candidates(spark, data_dir), _read_cars(spark, data_dir)
    )
    is_test = F.col("crop_id").rlike(r"[0-3]\z")
    dataset = materialize(
        labelled.withColumn("split", F.when(is_test, "test").otherwise("train"))
    )
    scored = plates.apply_calibration(
        dataset, plates.fit_calibration(dataset.filter("split = 'train'"))
    )
    return scored.select(
        "crop_id", "attempt", "pos", "split", "registered", "probability"
    )


def match_plates_to_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each document's plate to a registered car and the owner to notify."""
    return plate_matching.match_plates_to_owners(
        _read_docs(spark, data_dir), _read_cars(spark, data_dir)
    )


def fuzzy_plate_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest registered plates at edit distance 1 from each unmatched document plate."""
    return plate_matching.fuzzy_plate_match(
        _read_docs(spark, data_dir), _read_cars(spark, data_dir)
    )


def plate_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster OCR variants of the same plate so that violations can be aggregated per vehicle."""
    return plate_matching.cluster_plates(_read_docs(spark, data_dir))


def enhance_plate_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enhance each snapshot for the second OCR attempt and return its size, brightness and contrast."""
    return evidence.enhance_plate_crops(
        _read_crops(spark, data_dir).drop("license_plate")
    ).drop("enhanced")


def read_plates(
    spark: SparkSession,
    data_dir: str,
    load: plate_reader.RecognizerLoader | None = None,
) -> DataFrame:
    """Run plate OCR on every snapshot, training a model on the stored documents if none is provided."""
    crops = _read_crops(spark, data_dir)
    load = load or jobs.train_plate_reader(crops, scratch_path(spark, "plate-reader"))
    return plate_reader.read_plates(crops.drop("license_plate"), load).drop("crop")


def train_plate_reader(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Train and save a plate reader, then run it on all snapshots. Plates ending in 0 or 1 are held out as ``test``."""
    crops = _read_crops(spark, data_dir)
    label = F.col("license_plate")
    is_test = label.rlike(r"[01]\z")
    load_recognizer = jobs.train_plate_reader(
        crops.filter(~is_test), model or scratch_path(spark, "plate-reader")
    )
    is_labelled = is_plate(label) & F.col("attempt").isNotNull()
    split = (
        F.when(is_labelled & is_test, "test")
        .when(is_labelled, "train")
        .otherwise("unlabelled")
    )
    predictions = plate_reader.read_plates(crops, load_recognizer)
    return predictions.select(
        "violation_id", split.alias("split"), "read_plate", "confidence"
    )


def _read_ocr_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ocr_candidates")


def _read_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "violation_docs")


def _read_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cars")


def _read_crops(spark: SparkSession, data_dir: str) -> DataFrame:
    return plate_reader.extract_snapshot_crops(
        read_pictures(spark, data_dir, "violation_docs")
    )
