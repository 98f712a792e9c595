"""Skew-tolerant row numbering, running aggregates, sessionization and as-of joins.

A window partitioned by camera would sort the busiest camera on a single core. These operators split
each key into chunks, process the chunks in parallel, and combine them using one summary row per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stopline.functions.times import DAY, HOUR, floor_div, time_bucket
from stopline.scaling.joins import broadcast_if_small, join_lookup, union_all
from stopline.sources.storage import materialize


def up_to_here(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows and the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def before_here(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def number_rows(
    df: DataFrame,
    output_col: str,
    *,
    by: Sequence[str] = (),
    order: Sequence[Column | str],
    start: int = 1,
    ranges: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers from ``start`` within each ``by`` group, including null keys.

    Rows are range-partitioned, sorted and materialized, which fixes each row's position in its partition.
    Each partition is then offset by the number of rows with the same key in earlier partitions.
    """
    sort_keys = [*by, *order]
    partitioned = (
        df.repartitionByRange(ranges, *sort_keys)
        if ranges
        else df.repartitionByRange(*sort_keys)
    )
    indexed = materialize(
        partitioned.sortWithinPartitions(*sort_keys).withColumns(
            {
                "_key": F.struct(*by) if by else F.lit(0),
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    counts = indexed.groupBy("_key", "_range").agg(
        F.count("*").alias("size"), F.min("_place").alias("first")
    )
    preceding_count = F.sum("size").over(
        up_to_here(Window.partitionBy("_key").orderBy("_range"))
    ) - F.col("size")
    offsets = counts.select(
        "_key", "_range", (preceding_count - F.col("first")).alias("_shift")
    )
    with_offsets = indexed.join(broadcast_if_small(offsets), ["_key", "_range"])
    return with_offsets.select(
        *df.columns, (F.col("_place") + F.col("_shift") + start).alias(output_col)
    )


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    by: Sequence[str],
    chunk: Column,
    order: Sequence[Column | str],
    inclusive: bool = True,
) -> DataFrame:
    """Add the running ``F.sum``, ``F.min`` or ``F.max`` of ``value`` within each ``by`` group.

    The current row is included if ``inclusive``. ``chunk`` must be non-decreasing along ``order``. Each chunk
    starts with a temporary prefix row that holds the aggregate of all earlier chunks.
    """
    data_rows = df.withColumns(
        {"_chunk": chunk, output_col: value, "_own": F.lit(True)}
    )
    chunk_aggs = data_rows.groupBy(*by, "_chunk").agg(
        agg_func(output_col).alias(output_col)
    )
    prefix_agg = agg_func(output_col).over(
        before_here(Window.partitionBy(*by).orderBy("_chunk"))
    )
    prefix_rows = chunk_aggs.withColumns({output_col: prefix_agg, "_own": F.lit(False)})
    chunk_window = Window.partitionBy(*by, "_chunk").orderBy("_own", *order)
    running_agg = agg_func(output_col).over(
        up_to_here(chunk_window) if inclusive else before_here(chunk_window)
    )
    return (
        union_all([data_rows, prefix_rows])
        .withColumn(output_col, running_agg)
        .filter("_own")
        .drop("_chunk", "_own")
    )


def sessionize(
    intervals: DataFrame, *, by: Sequence[str], gap: int, chunk: int = DAY
) -> DataFrame:
    """Add ``session_us``, the start time of each interval's session.

    Intervals run from ``first_us`` to ``last_us``, may overlap, and must not cross a multiple of
    ``chunk``. A session ends after more than ``gap`` microseconds of inactivity.
    """

    def with_session_start(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy("first_us", "last_us")
        idle_us = F.col("first_us") - F.max("last_us").over(before_here(window))
        with_starts = df.withColumn(
            output_col,
            F.when(F.coalesce(idle_us > gap, F.lit(True)), F.col("first_us")),
        )
        return with_starts.withColumn(output_col, F.max(output_col).over(window))

    chunked = intervals.withColumns(
        {"_key": F.struct(*by), "_chunk": floor_div(F.col("first_us"), chunk)}
    )
    sessionized = with_session_start(chunked, "_piece", "_key", "_chunk")

    # Only sessions near a chunk boundary can continue in another chunk.
    local_sessions = sessionized.groupBy("_key", "_chunk", "_piece").agg(
        F.max("last_us").alias("last_us")
    )
    chunk_start = F.col("_chunk") * chunk
    boundary_sessions = local_sessions.filter(
        (F.col("_piece") <= chunk_start + gap)
        | (F.col("last_us") >= chunk_start + (chunk - gap))
    )
    merged_sessions = with_session_start(
        boundary_sessions.withColumn("first_us", F.col("_piece")), "_joined", "_key"
    )
    join_keys = ["_key", "_chunk", "_piece"]
    labelled = join_lookup(
        sessionized, merged_sessions.select(*join_keys, "_joined"), join_keys
    )
    return labelled.select(
        *intervals.columns, F.coalesce("_joined", "_piece").alias("session_us")
    )


def join_asof(
    events: DataFrame, states: DataFrame, *, by: str, at: str, since: str, lane: Column
) -> DataFrame:
    """Left-join each event to the latest state with the same key and ``since <= at``.

    Events are sorted in buckets by key, hour and ``lane``, a salt that keeps buckets small even if timestamps
    are constant or null. Each bucket receives the states from its hour and the latest earlier state.
    """
    bucket_keys = [by, "_hour", "_lane"]
    bucketed = materialize(
        events.withColumns({"_hour": time_bucket(at, HOUR), "_lane": lane})
    )
    event_rows = bucketed.withColumns({"_at": F.col(at), "_own": F.lit(True)})
    buckets = event_rows.select(bucket_keys).distinct()
    state = F.struct(since, *states.drop(by, since).columns).alias("_state")
    changes = states.select(
        by, time_bucket(since, HOUR).alias("_hour"), F.col(since).alias("_at"), state
    )

    # Seed each bucket with the latest state from earlier hours. Buckets sort first to exclude their own hour's states.
    latest_per_hour = changes.groupBy(by, "_hour").agg(F.max("_state").alias("_state"))
    hour_window = up_to_here(
        Window.partitionBy(by).orderBy("_hour", F.col("_lane").isNull())
    )
    initial_states = union_all([buckets, latest_per_hour]).withColumn(
        "_state", F.max("_state").over(hour_window)
    )
    state_dfs = [
        initial_states.filter(F.col("_lane").isNotNull()),
        changes.join(buckets, [by, "_hour"]),
    ]

    latest_state = F.last("_state", ignorenulls=True).over(
        up_to_here(Window.partitionBy(bucket_keys).orderBy("_at", "_own"))
    )
    return (
        union_all([event_rows, *state_dfs])
        .withColumn("_state", latest_state)
        .filter("_own")
        .select(*events.columns, "_state.*")
    )
