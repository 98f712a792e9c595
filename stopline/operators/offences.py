"""Event-time analysis of documents: incidents, repeat offenders, distinct vehicles and registry reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopline.functions import rules
from stopline.functions.text import clean_plate, null_if_empty
from stopline.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    event_millis,
    floor_div,
    utc_date,
)
from stopline.operators.plate_matching import match_plates_to_owners
from stopline.scaling.joins import join_lookup, union_all
from stopline.scaling.ordering import sessionize, up_to_here
from stopline.schemas import VIOLATION_KEY
from stopline.settings import DETECTORS
from stopline.sources.storage import materialize

_WEEK = 7 * DAY
_HLL_LG_CONFIG_K = 14


def violation_incidents(docs: DataFrame, gap: int = SECOND) -> DataFrame:
    """Sessionize documents by camera and type into incidents, which end after ``gap`` microseconds of inactivity.

    A slow car is reported in several frames but should be fined once. An incident takes the id of its
    first document and its most frequent plate.
    """
    # Time buckets are one gap wide, so documents in the same bucket always belong to the same session.
    events = docs.withColumn("at", _frame_micros()).dropna(subset=["camera_id", "at"])
    session_key = F.struct("camera_id", "violation_type").alias("place")
    bucket = floor_div(F.col("at"), gap).alias("cell")
    detections = events.groupBy(
        session_key, bucket, null_if_empty(F.col("license_plate")).alias("plate")
    ).agg(
        F.min(F.struct("at", "violation_id")).alias("first"),
        F.max("at").alias("last"),
        F.count("*").alias("n"),
    )
    span_aggs = (
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n").alias("n"),
    )
    spans = detections.groupBy("place", "cell").agg(
        F.min("first.at").alias("first_us"), F.max("last").alias("last_us")
    )
    sessions = sessionize(spans, by=["place"], gap=gap, chunk=gap * 100_000).select(
        "place", "cell", "session_us"
    )
    sessionized = join_lookup(detections, sessions, ["place", "cell"], "inner")

    per_plate = sessionized.groupBy("place", "session_us", "plate").agg(*span_aggs)
    most_frequent_plate = F.min(
        F.when(F.col("plate").isNotNull(), F.struct(-F.col("n"), "plate"))
    )["plate"]
    return (
        per_plate.groupBy("place", "session_us")
        .agg(*span_aggs, most_frequent_plate.alias("license_plate"))
        .selectExpr(
            "first.violation_id as incident_id",
            "place.*",
            "timestamp_micros(first.at) as first_time",
            "timestamp_micros(last) as last_time",
            "n as n_docs",
            "license_plate",
        )
    )


def classify_incidents(
    incidents: DataFrame,
    cars: DataFrame,
    cameras: DataFrame,
    violations: DataFrame,
    tolerance: int = 2 * SECOND,
) -> DataFrame:
    """Return each incident's rule, plate, car and owner, and the ``outcome`` of inserting it into the registry.

    The outcome is ``entered`` unless the camera or type is unknown, the plate does not match exactly one car,
    ``violations`` has the same car and rule within ``tolerance`` microseconds (``already_logged``), or an incident
    with a lower id has the same violation key (``repeated``).
    """
    with_owners = match_plates_to_owners(
        incidents, cars, ["incident_id", "camera_id", "violation_type", "first_time"]
    )
    detectors = F.filter(
        F.lit(list(DETECTORS)),
        lambda detector: rules.violation_type(detector) == F.col("violation_type"),
    )
    known_cameras = cameras.selectExpr("id as camera_id", "true as known_camera")
    violation_cols = {
        "violation_time": F.col("first_time"),
        "rule_id": F.get(F.transform(detectors, rules.rule_id), 0),
    }
    enriched = with_owners.join(known_cameras, "camera_id", "left").withColumns(
        violation_cols
    )
    rejection_reason = (
        F.when(F.col("known_camera").isNull(), "unknown_camera")
        .when(F.col("rule_id").isNull(), "unknown_type")
        .when(F.col("status") != "matched", F.col("status"))
    )
    output_cols = (
        "incident_id",
        "camera_id",
        "violation_time",
        "rule_id",
        "plate",
        "car",
        "car_owner",
    )
    enriched = materialize(
        enriched.select(*output_cols, rejection_reason.alias("obstacle"))
    )
    eligible = enriched.filter("obstacle is null").select("incident_id", *VIOLATION_KEY)

    # Time buckets are as wide as the tolerance, so only the earliest and latest entries of each need checking.
    time_us = F.unix_micros("violation_time")
    buckets = violations.dropna(subset=VIOLATION_KEY).groupBy(
        "car", "rule_id", floor_div(time_us, tolerance).alias("cell")
    )
    logged_ranges = buckets.agg(
        (F.min(time_us) - tolerance).alias("opens"),
        (F.max(time_us) + tolerance).alias("closes"),
    )
    probes = eligible.withColumn(
        "cell",
        F.explode(
            F.sequence(
                floor_div(time_us, tolerance) - 1, floor_div(time_us, tolerance) + 1
            )
        ),
    )
    grouped = join_lookup(probes, logged_ranges, ["car", "rule_id", "cell"]).groupBy(
        VIOLATION_KEY
    )
    duplicate_checks = grouped.agg(
        F.bool_or(time_us.between(F.col("opens"), F.col("closes"))),
        F.min("incident_id"),
    )
    outcome = F.when(F.col("logged"), "already_logged").when(
        F.col("incident_id") != F.col("first"), "repeated"
    )
    checked = join_lookup(
        enriched,
        duplicate_checks.toDF(*VIOLATION_KEY, "logged", "first"),
        VIOLATION_KEY,
    )
    return checked.select(
        *output_cols,
        F.coalesce("obstacle", outcome.otherwise("entered")).alias("outcome"),
    )


def extract_offences(docs: DataFrame, gap: int = SECOND) -> DataFrame:
    """Return ``(plate, camera_id, at)`` of detections not preceded within ``gap`` by the same plate at that camera."""
    detections = docs.select(
        clean_plate(F.col("license_plate")).alias("plate"),
        "camera_id",
        _frame_micros().alias("at"),
    )
    chunked = _assign_overlapping_chunks(
        detections.distinct().dropna(), chunk=HOUR, margin=gap
    )
    previous_us = F.lag("at").over(
        Window.partitionBy("plate", "camera_id", "chunk").orderBy("at")
    )
    is_new = F.coalesce(F.col("at") - previous_us > gap, F.lit(True))
    return (
        chunked.withColumn("is_new", is_new)
        .filter("own and is_new")
        .select(detections.columns)
    )


def repeat_offenders(docs: DataFrame) -> DataFrame:
    """Return plates with at least two offences, and their maximum count in any 168-hour sliding window."""
    offences = extract_offences(docs)
    totals = offences.groupBy("plate").agg(
        F.count("*").alias("n_offences"),
        F.count_distinct("camera_id").alias("n_cameras"),
        F.timestamp_micros(F.min("at")).alias("first_time"),
        F.timestamp_micros(F.max("at")).alias("last_time"),
    )
    return totals.filter("n_offences >= 2").join(
        _compute_max_weekly_offences(offences), "plate"
    )


def approx_distinct_plates(docs: DataFrame) -> DataFrame:
    """Estimate distinct plates per ``day``, per ``week`` and for ``all`` from daily HLL sketches, within about 1%."""
    day = utc_date(F.timestamp_micros(_frame_micros())).alias("day")
    detections = docs.select(
        day, clean_plate(F.col("license_plate")).alias("plate")
    ).dropna()
    daily = detections.groupBy("day").agg(
        F.count("*").alias("n"),
        F.hll_sketch_agg("plate", _HLL_LG_CONFIG_K).alias("sketch"),
    )
    week_start = F.date_sub("day", F.weekday("day"))
    grains = {
        "day": [F.col("day").alias("period_start")],
        "week": [week_start.alias("period_start")],
        "all": [],
    }
    rollup_aggs = (
        F.expr("coalesce(sum(n), 0) as n_docs"),
        F.expr("coalesce(hll_sketch_estimate(hll_union_agg(sketch)), 0) as n_plates"),
    )
    return union_all(
        daily.groupBy(keys).agg(*rollup_aggs).select(F.lit(grain).alias("grain"), "*")
        for grain, keys in grains.items()
    )


def reconcile_stores(
    docs: DataFrame, violations: DataFrame, tolerance: int = 2 * SECOND
) -> DataFrame:
    """Count each store's rows, and those with no match in the other store, per camera and day.

    Rows match if they are at most ``tolerance`` microseconds apart. Only the nearest earlier and
    later timestamps are compared, so a burst of rows never causes a many-to-many join.
    """
    combined = union_all(
        [
            docs.select(
                "camera_id", _frame_micros().alias("at"), F.lit(True).alias("doc")
            ),
            violations.selectExpr(
                "camera as camera_id",
                "unix_micros(violation_time) as at",
                "true as entry",
            ),
        ]
    )
    counts = F.count("doc").alias("n_docs"), F.count("entry").alias("n_registry")
    per_timestamp = (
        combined.dropna(subset=["camera_id", "at"])
        .groupBy("camera_id", "at")
        .agg(*counts)
    )
    chunk_window = Window.partitionBy("camera_id", "chunk")

    def count_unmatched(count_col: str, other_count_col: str) -> Column:
        other_us = F.when(F.col(other_count_col) > 0, F.col("at"))
        gap_before = F.col("at") - F.max(other_us).over(
            up_to_here(chunk_window.orderBy("at"))
        )
        gap_after = F.min(other_us).over(
            up_to_here(chunk_window.orderBy(F.desc("at")))
        ) - F.col("at")
        return F.when(F.least(gap_before, gap_after) <= tolerance, 0).otherwise(
            F.col(count_col)
        )

    unmatched_cols = {
        "docs_only": count_unmatched("n_docs", "n_registry"),
        "registry_only": count_unmatched("n_registry", "n_docs"),
    }
    return (
        _assign_overlapping_chunks(per_timestamp, chunk=MINUTE, margin=tolerance)
        .withColumns(unmatched_cols)
        .filter("own")
        .groupBy("camera_id", utc_date(F.timestamp_micros("at")).alias("event_date"))
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_docs", "n_registry", *unmatched_cols)
            )
        )
    )


def _compute_max_weekly_offences(offences: DataFrame) -> DataFrame:
    """Compute each plate's ``max_in_week``: the peak of a running sum of +1 at each offence and -1 a week later.

    The peak is computed per hour first to limit skew, so a hot plate is spread over as many tasks as it has hours.
    """
    deltas = offences.selectExpr(
        "plate", f"stack(2, at, 1, at + {_WEEK + 1}, -1) as (at, step)"
    )
    hour_window = up_to_here(Window.partitionBy("plate", "hour").orderBy("at", "step"))
    hourly = (
        deltas.withColumn("hour", floor_div(F.col("at"), HOUR))
        .withColumn("rise", F.sum("step").over(hour_window))
        .groupBy("plate", "hour")
        .agg(F.sum("step").alias("change"), F.max("rise").alias("rise"))
    )
    start_count = F.sum("change").over(
        up_to_here(Window.partitionBy("plate").orderBy("hour"))
    ) - F.col("change")
    return (
        hourly.withColumn("peak", start_count + F.col("rise"))
        .groupBy("plate")
        .agg(F.max("peak").alias("max_in_week"))
    )


def _frame_micros() -> Column:
    return event_millis(F.col("frame_time")) * 1000


def _assign_overlapping_chunks(df: DataFrame, chunk: int, margin: int) -> DataFrame:
    """Assign each row to its time chunk, flagged ``own``, and replicate it to other chunks within ``margin``."""
    time_us = F.col("at")
    chunk_ids = F.sequence(
        floor_div(time_us - margin, chunk), floor_div(time_us + margin, chunk)
    )
    return df.withColumn("chunk", F.explode(chunk_ids)).withColumn(
        "own", F.col("chunk") == floor_div(time_us, chunk)
    )
