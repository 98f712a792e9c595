"""Find frequent plates (heavy hitters) across all documents using a fixed-size summary.

Uses the Misra-Gries summary, merged batch by batch as in Agarwal et al. (2012). No plate is undercounted
by more than ``max_error``, which is at most ``n_seen`` divided by the number of counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopline.operators.plate_matching import count_by_plate
from stopline.scaling.joins import union_all

SUMMARY_SCHEMA = "plate string, n_docs bigint, n_seen bigint, max_error bigint"
MAX_COUNTERS = 5000
MIN_SUPPORT = 0.002


def update_summary(
    summary: DataFrame, docs: DataFrame, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Merge new documents into the summary. If all counters are in use, decrement each by the minimum count."""
    combined = union_all(
        [summary, count_by_plate(docs).withColumn("n_new", F.col("n_docs"))]
    )
    n_seen, n_new, max_error = (
        total or 0
        for total in combined.agg(
            F.max("n_seen"), F.sum("n_new"), F.max("max_error")
        ).first()
    )
    top_plates = (
        combined.groupBy("plate")
        .agg(F.sum("n_docs").alias("n"))
        .orderBy(F.desc("n"), "plate")
        .limit(counters)
    )
    global_window = Window.partitionBy()
    decrement = F.when(
        F.count("*").over(global_window) == counters, F.min("n").over(global_window)
    ).otherwise(0)
    return top_plates.select(
        "plate",
        (F.col("n") - decrement).alias("n_docs"),
        F.lit(n_seen + n_new).cast("bigint").alias("n_seen"),
        (max_error + decrement).alias("max_error"),
    )


def find_frequent_plates(
    summary: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return every plate that may appear in at least a ``min_support`` fraction of the documents with a plate.

    Raises ``ValueError`` if ``min_support`` is so low that such a plate may have been evicted from the summary.
    """
    n_seen, max_error = summary.agg(F.max("n_seen"), F.max("max_error")).first()
    if max_error and max_error / n_seen >= min_support:
        raise ValueError(
            f"The summary is complete only above a share of {max_error / n_seen:.3g}; keep more counters"
        )
    return summary.filter(
        (F.col("n_docs") + F.col("max_error")) / F.col("n_seen") >= min_support
    ).select("plate", "n_docs")
