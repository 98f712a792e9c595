"""Helpers for skewed joins, size-aware broadcasts and unions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 200_000


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed fact table to an aggregate with one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, and
    an aggregate on the join key does not. A cheap rebalance of the aggregate enables the split.
    """
    return facts.join(lookup.hint("rebalance"), on, how)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast a narrow aggregate for a join if it has at most ``max_rows`` rows; otherwise rebalance it.

    Spark estimates an aggregate of a large table to be large, and would shuffle the other side unnecessarily.
    """
    head = df.limit(max_rows + 1).toArrow()
    if head.num_rows > max_rows:
        return df.hint("rebalance")
    return F.broadcast(df.sparkSession.createDataFrame(head, df.schema))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
