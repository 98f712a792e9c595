"""Clean and rank raw plate readings, and calibrate their confidence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopline.functions.text import clean_plate, null_if_empty
from stopline.scaling.joins import join_lookup
from stopline.schemas import READING_KEY
from stopline.sources.storage import materialize

MIN_CONFIDENCE = 0.3

_CONFIDENCE_BINS = 10
_POSITION_BINS = 3
_PRIOR_READINGS = 20


def clean_plates(readings: DataFrame) -> DataFrame:
    """Return each distinct reading with its cleaned ``plate``, which is null if the text is not a valid plate."""
    return readings.select(
        *READING_KEY, clean_plate(F.col("raw_text")).alias("plate")
    ).distinct()


def reading_sort_key(
    raw_text: Column, confidence: Column, pos: Column, min_confidence: float
) -> Column:
    """Build a struct that sorts the most confident reading first. Unusable readings sort last, with null values."""
    plate = F.when(
        (confidence >= min_confidence) & ~F.isnan(confidence), clean_plate(raw_text)
    )
    is_usable = plate.isNotNull()
    return F.struct(
        (~is_usable).alias("unusable"),
        F.when(is_usable, -confidence).alias("doubt"),
        F.when(is_usable, pos).alias("pos"),
        plate.alias("plate"),
    )


def select_best_plate(
    readings: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Select the most confident usable reading from each crop's first attempt, breaking ties by earliest position.

    A later attempt is used only if the earlier ones found no text at all.
    """
    sort_key = reading_sort_key(
        F.col("raw_text"), F.col("confidence"), F.col("pos"), min_confidence
    )
    best_readings = readings.groupBy("crop_id").agg(
        F.min(F.struct("attempt", sort_key.alias("reading"))).alias("best")
    )
    return best_readings.selectExpr(
        "crop_id",
        "best.attempt",
        "best.reading.plate",
        "best.reading.pos",
        "-best.reading.doubt as confidence",
    )


def merge_plate_readings(docs: DataFrame, best_readings: DataFrame) -> DataFrame:
    """Fill missing plates from ``select_best_plate`` output. ``outcome`` is ``kept``, ``filled`` or ``unread``."""
    stored_plate = null_if_empty(F.col("license_plate"))
    reading = F.col("reading")
    outcome = (
        F.when(stored_plate.isNotNull(), "kept")
        .when(reading.isNotNull(), "filled")
        .otherwise("unread")
    )
    readings = best_readings.filter("plate is not null").selectExpr(
        "crop_id as violation_id", "plate as reading"
    )
    merged_cols = {
        "license_plate": F.coalesce(stored_plate, reading, "license_plate"),
        "outcome": outcome,
    }
    return (
        docs.join(readings, "violation_id", "left")
        .withColumns(merged_cols)
        .drop("reading")
    )


def get_registered_plates(cars: DataFrame) -> DataFrame:
    """Return one row per cleaned plate, with its car count, lowest car id and that car's owner."""
    cars_with_plate = cars.withColumn(
        "plate", clean_plate(F.col("license_number"))
    ).filter("plate is not null")
    return cars_with_plate.groupBy("plate").agg(
        F.count("*").alias("n_cars"),
        F.min("id").alias("car"),
        F.min_by("car_owner", "id").alias("car_owner"),
    )


def sweep_confidence_thresholds(
    readings: DataFrame,
    cars: DataFrame,
    threshold_pcts: Sequence[int] = range(0, 100, 10),
) -> DataFrame:
    """For each confidence threshold, count the crops that yield a plate and how many of those are registered.

    A crop's best reading is the same at every threshold it meets, so it is selected only once.
    """
    best_readings = select_best_plate(readings, min(threshold_pcts) / 100)
    joined = join_lookup(
        best_readings, get_registered_plates(cars).select("plate", "n_cars"), "plate"
    )

    def count_at_threshold(threshold_pct: int) -> Column:
        meets_threshold = F.col("confidence") >= threshold_pct / 100
        return F.struct(
            F.lit(threshold_pct).alias("threshold_pct"),
            F.count("*").alias("n_crops"),
            F.count_if(meets_threshold).alias("n_read"),
            F.count_if(meets_threshold & F.col("n_cars").isNotNull()).alias(
                "n_registered"
            ),
        )

    return joined.agg(
        F.array(*map(count_at_threshold, threshold_pcts)).alias("tallies")
    ).select(F.inline("tallies"))


def label_readings(readings: DataFrame, cars: DataFrame) -> DataFrame:
    """Return distinct readings with a valid plate and confidence, labelled by whether the plate is ``registered``."""
    with_confidence = readings.filter("confidence between 0 and 1")
    cleaned = with_confidence.select(
        *READING_KEY, "confidence", clean_plate(F.col("raw_text")).alias("plate")
    ).distinct()
    registered = get_registered_plates(cars).select(
        "plate", F.lit(True).alias("registered")
    )
    return join_lookup(cleaned.filter("plate is not null"), registered, "plate").fillna(
        {"registered": False}
    )


def fit_calibration(labelled: DataFrame) -> DataFrame:
    """Fit a calibration table of total and registered reading counts per bin, at most a few thousand rows.

    Readings are binned hierarchically: by length, then position, confidence and attempt. When applied, each
    bin's registered rate is shrunk towards its parent's, more strongly for bins with fewer readings.
    """
    features = _calibration_features()
    leaf_counts = labelled.groupBy(F.array(*features).alias("cell")).agg(
        F.count("*").alias("n"), F.count_if("registered").alias("hits")
    )
    bin_prefixes = F.array(
        *(F.slice("cell", 1, depth) for depth in range(len(features) + 1))
    )
    grouped = leaf_counts.select(
        F.explode(bin_prefixes).alias("cell"), "n", "hits"
    ).groupBy("cell")
    return materialize(grouped.agg(F.sum("n").alias("n"), F.sum("hits").alias("hits")))


def apply_calibration(readings: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``probability`` that a reading is registered, given its ``plate`` and ``confidence``."""
    features = _calibration_features()
    scored = readings.withColumns(
        {"probability": F.lit(0.5), "_finest": F.array(*features)}
    )
    smoothed = F.expr(
        f"coalesce((hits + {_PRIOR_READINGS} * probability) / (n + {_PRIOR_READINGS}), probability)"
    )
    for depth in range(len(features) + 1):
        joined = scored.withColumn("cell", F.slice("_finest", 1, depth)).join(
            model, "cell", "left"
        )
        scored = joined.select(
            *readings.columns, smoothed.alias("probability"), "_finest"
        )
    return scored.drop("_finest")


def _calibration_features() -> list[Column]:
    return [
        F.length("plate"),
        F.greatest(F.least("pos", F.lit(_POSITION_BINS - 1)), F.lit(0)),
        (F.col("confidence") * _CONFIDENCE_BINS).cast("int"),
        (F.col("attempt") > 1).cast("int"),
    ]
