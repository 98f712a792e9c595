"""Cascading deletes and key updates for cameras, cars and rules, with sequential semantics.

All rows with the same key are affected identically, so the edits are first resolved into a mapping
from each affected key to its final key. That mapping is applied to a table of any size in a single join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopline.functions.times import HOUR, time_bucket
from stopline.operators.registry import FOREIGN_KEYS
from stopline.scaling.graphs import resolve_chains
from stopline.scaling.joins import union_all
from stopline.scaling.ordering import with_running_aggregate
from stopline.sources.storage import materialize


def resolve_key_changes(edits: DataFrame) -> DataFrame:
    """Return ``(parent, old_key, new_key)`` for every edited key; a null ``new_key`` marks a delete.

    Each chain starts at the earliest edit of a key. A key update links to the next later edit of its
    new key, and so on. Links only point forward in time, so chains terminate even if the keys form a cycle.
    """
    steps = union_all(
        _key_change_steps(edits, parent, column)
        for parent, (_, column) in FOREIGN_KEYS.items()
    )
    source_keys = steps.select(
        "parent", "key", "turn", F.col("turn").alias("departure")
    )
    target_keys = steps.filter("target is not null").select(
        "parent", F.col("target").alias("key"), "turn"
    )
    timeline = with_running_aggregate(
        union_all([source_keys, target_keys]),
        "onward",
        F.min,
        F.col("departure"),
        by=["parent", "key"],
        chunk=-time_bucket("turn.submitted_at", HOUR),
        order=[F.desc("turn")],
    )
    rekeys = timeline.filter("departure is null").selectExpr(
        "turn.edit_id as link", "onward.edit_id as next_link", "key as value"
    )
    deletions = steps.filter("target is null").selectExpr("turn.edit_id as link")
    chain_ends = resolve_chains(union_all([rekeys, deletions]))
    chain_starts = steps.groupBy("parent", "key").agg(
        F.min("turn")["edit_id"].alias("link")
    )
    return materialize(
        chain_starts.join(chain_ends, "link").selectExpr(
            "parent", "key as old_key", "value as new_key"
        )
    )


def cascade_changes(violations: DataFrame, key_changes: DataFrame) -> DataFrame:
    """Cascade deletes and key updates to violations. Any resulting duplicate rows are kept."""
    updated = violations
    for parent, (_, column) in FOREIGN_KEYS.items():
        updated = _apply_key_changes(updated, column, key_changes, parent)
    return updated


def rekey_parents(table: DataFrame, key_changes: DataFrame, parent: str) -> DataFrame:
    """Apply deletes and key updates to a parent table.

    On an id collision, keep the row that originally had that id, or otherwise the row with the lowest
    original id.
    """
    updated = _apply_key_changes(
        table.withColumn("_was", F.col("id")), "id", key_changes, parent
    )
    precedence = F.struct(F.col("_was") != F.col("id"), "_was")
    return (
        updated.groupBy("id")
        .agg(F.min_by(F.struct(*table.columns), precedence).alias("kept"))
        .select("kept.*")
    )


def _key_change_steps(edits: DataFrame, parent: str, column: str) -> DataFrame:
    is_rekey = f"edit_kind = 'rekey_{parent}' and new_{column} != {column}"
    return edits.filter(
        f"{column} is not null and (edit_kind = 'delete_{parent}' or {is_rekey})"
    ).selectExpr(
        f"'{parent}' as parent",
        f"string({column}) as key",
        f"if({is_rekey}, string(new_{column}), null) as target",
        "struct(submitted_at, edit_id) as turn",
    )


def _apply_key_changes(
    df: DataFrame, column: str, key_changes: DataFrame, parent: str
) -> DataFrame:
    key_type = df.schema[column].dataType
    key_mapping = key_changes.filter(F.col("parent") == parent).select(
        F.col("old_key").try_cast(key_type).alias(column),
        F.col("new_key").try_cast(key_type).alias("_new"),
        F.col("new_key").isNull().alias("_deleted"),
    )
    remaining = df.join(key_mapping, column, "left").filter("_deleted is not true")
    return remaining.withColumn(column, F.coalesce("_new", column)).select(df.columns)
