"""Match document plates to registered cars and to each other, exactly or at edit distance 1."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stopline.functions.text import clean_plate
from stopline.operators.plates import get_registered_plates
from stopline.scaling.graphs import connected_components
from stopline.scaling.joins import join_lookup
from stopline.sources.storage import materialize

MIN_CLUSTERED_LENGTH = 8


def count_by_plate(docs: DataFrame) -> DataFrame:
    """Count documents per cleaned plate."""
    counts = docs.groupBy(clean_plate(F.col("license_plate")).alias("plate")).agg(
        F.count("*").alias("n_docs")
    )
    return counts.filter("plate is not null")


def match_plates_to_owners(
    docs: DataFrame,
    cars: DataFrame,
    passthrough_cols: Sequence[str] = ("violation_id",),
) -> DataFrame:
    """Look up each document's car and owner by plate. Both are null unless exactly one car matches."""
    plates = docs.select(
        *passthrough_cols, clean_plate(F.col("license_plate")).alias("plate")
    )
    return join_lookup(plates, get_registered_plates(cars), "plate").selectExpr(
        *passthrough_cols,
        "plate",
        "coalesce(n_cars, 0) as n_cars",
        """case when plate is null then 'no_plate' when n_cars is null then 'unregistered'
            when n_cars = 1 then 'matched' else 'ambiguous' end as status""",
        "if(n_cars = 1, car, null) as car",
        "if(n_cars = 1, car_owner, null) as car_owner",
    )


def fuzzy_plate_match(docs: DataFrame, cars: DataFrame) -> DataFrame:
    """For each unregistered plate, find all registered plates one insertion, deletion or substitution away."""
    registered = get_registered_plates(cars).drop("car_owner")
    unmatched = _one_edit_patterns(
        count_by_plate(docs).join(registered, "plate", "left_anti")
    )
    candidates = _one_edit_patterns(registered).withColumnRenamed(
        "plate", "registered_plate"
    )
    suggestions = F.collect_set(
        F.struct("registered_plate", "n_docs", "n_cars", "car")
    ).alias("suggestions")
    # Spark's size estimate ignores that each plate explodes to about 20 rows, so prevent a broadcast join.
    grouped = (
        unmatched.join(candidates.hint("merge"), "pattern")
        .groupBy("plate")
        .agg(suggestions)
    )
    return grouped.selectExpr(
        "plate", "inline(suggestions)", "bigint(size(suggestions)) as n_suggestions"
    )


def cluster_plates(
    docs: DataFrame, min_length: int = MIN_CLUSTERED_LENGTH
) -> DataFrame:
    """Cluster plates connected by chains of single edits. Each cluster's most frequent plate is canonical."""
    plates = materialize(count_by_plate(docs).filter(F.length("plate") >= min_length))
    min_plate_per_pattern = F.min("plate").over(Window.partitionBy("pattern"))
    edges = _one_edit_patterns(plates).select(
        F.col("plate").alias("node"), min_plate_per_pattern.alias("peer")
    )
    roots = connected_components(edges).withColumnRenamed("node", "plate")
    members = plates.join(roots, "plate", "left").withColumn(
        "root", F.coalesce("root", "plate")
    )
    clusters = members.groupBy("root").agg(
        F.min(F.struct(-F.col("n_docs"), "plate"))["plate"].alias("canonical_plate"),
        F.count("*").alias("cluster_plates"),
        F.sum("n_docs").alias("cluster_docs"),
    )
    return join_lookup(members, clusters, "root", "inner").drop("root")


def _one_edit_patterns(plates: DataFrame) -> DataFrame:
    """Explode each plate into one ``pattern`` per position where a ``?`` wildcard can be substituted or inserted.

    Two distinct plates share a pattern if and only if they are one edit apart, so candidates need no
    verification. A pattern matches at most 37 plates (one per character and one with it omitted), so
    there are no hot join keys, and a plate has fewer than 1,200 neighbours.
    """
    edit_pos = F.col("spot")
    exploded = plates.withColumn(
        "spot", F.explode(F.sequence(F.lit(0), 2 * F.length("plate")))
    )
    return exploded.withColumn(
        "pattern",
        F.overlay("plate", F.lit("?"), F.shiftright(edit_pos, 1) + 1, edit_pos % 2),
    ).drop("spot")
