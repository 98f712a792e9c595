"""Cluster bucketed candidates into connected components of verified near duplicates, using only DataFrame operations.

The result is identical to comparing all pairs in every bucket, but members that are already connected are
never compared, so a million near duplicates cost about a million comparisons. Members of a bucket that
remain unconnected must still be compared pairwise, which is quadratic in their number.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopline.llm.tables import stage
from stopline.scaling.graphs import connected_components
from stopline.scaling.joins import join_lookup, union_all
from stopline.session import get_task_count

_TILE_MEMBERS = 256
_FEW_PARTNERS = 32
_BATCH_CONTENTS = 1 << 20
_TASK_CONTENTS = 1 << 11

PairPredicate = Callable[[Column, Column], Column]
PairVerifier = Callable[[DataFrame], DataFrame]


class NodeContents(NamedTuple):
    """A ``table`` of ``(node, content)`` rows and a ``similar`` predicate that checks whether two contents match."""

    table: DataFrame
    similar: PairPredicate


def filter_shared_buckets(members: DataFrame) -> DataFrame:
    """Keep rows whose ``bucket`` contains more than one row."""
    shared_buckets = (
        members.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    return members.join(
        stage(shared_buckets).hint("shuffle_hash"), "bucket", "left_semi"
    )


def cluster_nodes(
    members: DataFrame,
    is_candidate: PairPredicate,
    verify: PairVerifier,
    groups: DataFrame | None = None,
    contents: NodeContents | None = None,
) -> DataFrame:
    """Return ``(node, root)`` for each node connected to a lower one, where ``root`` is the lowest node in its group.

    ``members`` has ``bucket``, ``node``, an estimated ``centrality``, and a small ``sketch``. Two nodes are linked if
    they share a bucket, their sketches satisfy ``is_candidate``, and ``verify`` keeps their row in a DataFrame of
    pairs with ``node`` and ``peer`` columns. The edges are merged into the ``groups`` from an earlier call, if given.

    Each iteration compares one leader per bucket with the other members, then drops it. A bucket is resolved once its
    members are connected. When few comparisons remain, or an iteration fails to halve them, the rest run in one pass.
    Passing ``contents`` whose predicate agrees with ``verify`` avoids materialising the pairs in that final pass.
    """
    unresolved = members.withColumn("root", F.col("node"))
    remaining = None
    for iteration in count():
        with_leaders = _with_leaders(unresolved, iteration)
        pairs = _candidate_pairs(
            with_leaders.filter("root != other.root"), is_candidate
        )
        if iteration == 0 and groups is not None:
            pairs = _filter_unconnected_pairs(pairs, groups)
        groups = _merge_groups(groups, verify(pairs))
        non_leaders = with_leaders.filter("node != other.node and size > 2").select(
            *members.columns
        )
        unresolved = stage(_unresolved_members(non_leaders, groups))
        prev_remaining, (num_members, remaining) = remaining, _estimate_remaining_work(
            unresolved
        )
        if not remaining:
            return groups
        if remaining <= _FEW_PARTNERS * num_members or (
            prev_remaining and 2 * remaining > prev_remaining
        ):
            if contents:
                return _merge_groups(
                    groups, _links_within_cells(unresolved, is_candidate, contents)
                )
            return _merge_groups(
                groups,
                verify(_candidate_pairs(_cross_group_pairs(unresolved), is_candidate)),
            )


def _merge_groups(groups: DataFrame | None, edges: DataFrame) -> DataFrame:
    """Merge the groups connected by new edges, representing each group by its root."""
    root_mapping = connected_components(
        edges.selectExpr("root as node", "peer_root as peer")
    )
    if groups is None:
        return root_mapping
    remapped = groups.join(root_mapping.toDF("root", "new"), "root", "left")
    return stage(
        remapped.select("node", F.coalesce("new", "root").alias("root")).unionByName(
            root_mapping
        )
    )


def _with_leaders(members: DataFrame, iteration: int) -> DataFrame:
    """Add each bucket's leader as ``other``. The most central member is chosen, as it is likeliest to match the rest."""
    priority = F.struct(
        "centrality",
        F.xxhash64("bucket", "node", F.lit(iteration)).alias("lot"),
        "node",
        "root",
        "sketch",
    )
    leaders = members.groupBy("bucket").agg(
        F.max(priority).alias("other"), F.count("*").alias("size")
    )
    return members.drop("size").join(stage(leaders), "bucket")


def _candidate_pairs(joined: DataFrame, is_candidate: PairPredicate) -> DataFrame:
    endpoints = F.struct("node", "root"), F.struct("other.node", "other.root")
    pairs = joined.filter(is_candidate(F.col("sketch"), F.col("other.sketch"))).select(
        F.greatest(*endpoints), F.least(*endpoints)
    )
    return (
        pairs.toDF("a", "b")
        .selectExpr("a.node", "b.node as peer", "a.root", "b.root as peer_root")
        .distinct()
    )


def _filter_unconnected_pairs(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep pairs whose endpoints are in different groups, and attach the roots of those groups.

    Near duplicates share many buckets, so they have far fewer distinct pairs than membership rows.
    """
    for node_col, root_col in ("node", "root"), ("peer", "peer_root"):
        pairs = pairs.drop(root_col).join(
            groups.selectExpr(f"node as {node_col}", f"root as {root_col}"),
            node_col,
            "left",
        )
        pairs = pairs.withColumn(root_col, F.coalesce(root_col, node_col))
    return pairs.filter("root != peer_root").select("node", "peer", "root", "peer_root")


def _unresolved_members(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Return members of multi-group buckets with their ``root``, the bucket ``size`` and its largest group (``main``)."""
    with_roots = members.join(groups, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    buckets = (
        with_roots.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("size"),
            F.max(F.struct("count", "root")).alias("largest"),
        )
        .filter("size > largest.count")
    )
    return join_lookup(
        with_roots,
        buckets.select("bucket", "size", F.col("largest.root").alias("main")),
        "bucket",
        "inner",
    )


def _estimate_remaining_work(members: DataFrame) -> tuple[int, int | None]:
    return members.agg(
        F.count("*"), F.sum(F.when(F.col("root") != F.col("main"), F.col("size")))
    ).first()


def _cross_group_pairs(members: DataFrame) -> DataFrame:
    """Pair each member outside the main group with the bucket's other groups, splitting large buckets into tiles."""
    num_tiles = F.ceil(F.col("size") / _TILE_MEMBERS)
    tiled = members.select(
        "bucket",
        F.pmod(F.xxhash64("node"), num_tiles).alias("tile"),
        F.struct("node", "root", "sketch").alias("other"),
    )
    non_main_members = members.filter("root != main").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    return non_main_members.join(tiled, ["bucket", "tile"]).filter(
        "other.root = main or other.root < root"
    )


def _links_within_cells(
    members: DataFrame, is_candidate: PairPredicate, contents: NodeContents
) -> DataFrame:
    """Find the edges between each bucket's groups, shuffling content once per cell rather than once per pair.

    Cells are joined to their contents in batches sized to the contents table.
    """
    one, other = F.col("one"), F.col("other")
    should_compare = (
        (F.col("one_cell") == F.col("other_cell"))
        & (other["in_main"] | (other["root"] < one["root"]))
        & is_candidate(one["sketch"], other["sketch"])
        & ~F.arrays_overlap(one["earlier"], other["earlier"])
    )
    # Spark sizes tasks by bytes, but the comparisons in a 100 KB cell can take seconds.
    num_partitions = get_task_count(members.sparkSession)
    left, right = _assign_cells(members)
    left = stage(
        left.repartition(num_partitions, "one_cell").join(
            right, should_compare, "left_semi"
        )
    )
    right = stage(right.join(left, should_compare, "left_semi"))
    num_rows = left.count() + right.count()
    num_batches = 1 + num_rows // max(contents.table.count(), _BATCH_CONTENTS)
    num_partitions = max(num_partitions, num_rows // num_batches // _TASK_CONTENTS)

    def join_contents(df: DataFrame, side: str, batch_id: int) -> DataFrame:
        batch = df.filter(
            F.pmod(F.xxhash64(f"{side}_cell"), F.lit(num_batches)) == batch_id
        )
        batch = (
            batch.withColumn("node", F.col(side)["node"])
            .join(contents.table, "node")
            .drop("node")
        )
        return (
            batch.repartition(num_partitions, f"{side}_cell")
            .withColumnRenamed("content", f"{side}_content")
            .hint("merge")
        )

    def find_edges(batch_id: int) -> DataFrame:
        is_match = should_compare & contents.similar(
            F.col("one_content"), F.col("other_content")
        )
        matches = join_contents(left, "one", batch_id).join(
            join_contents(right, "other", batch_id), is_match
        )
        return stage(
            matches.selectExpr("one.root", "other.root as peer_root").distinct()
        )

    return union_all(map(find_edges, range(num_batches)))


def _assign_cells(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign members to cells, one per pair of tiles in their bucket, and return the two sides of the join.

    The ``one`` side holds members outside the main group, and the ``other`` side holds all members.

    Each member lists the ``earlier`` buckets where it has the same sketch, so a pair is only compared in the first
    bucket it shares. Large buckets come first, because shuffled content is reused for the most comparisons there.
    """
    buckets = F.sort_array(
        F.collect_set(F.struct("size", "bucket", "main")), asc=False
    ).alias("seats")
    nodes = members.groupBy("node", "root", "sketch").agg(buckets)
    earlier_buckets = F.slice("seats.bucket", 1, F.col("place")).alias("earlier")
    member = F.struct(
        "node",
        "root",
        "sketch",
        F.expr("root = seat.main").alias("in_main"),
        earlier_buckets,
    ).alias("member")
    memberships = stage(
        nodes.select("*", F.posexplode("seats").alias("place", "seat")).select(
            "seat.*", member
        )
    )

    num_tiles = F.ceil(F.col("size") / _TILE_MEMBERS)
    tiled = memberships.withColumn("own", F.pmod(F.xxhash64("member.node"), num_tiles))
    tiled = tiled.withColumn("facing", F.explode(F.sequence(F.lit(0), num_tiles - 1)))

    def build_join_side(
        df: DataFrame, side: str, left_tile_col: str, right_tile_col: str
    ) -> DataFrame:
        cell = F.struct(
            "bucket",
            (F.col(left_tile_col) * num_tiles + F.col(right_tile_col)).alias("number"),
        )
        return df.select(cell.alias(f"{side}_cell"), F.col("member").alias(side))

    return build_join_side(
        tiled.filter("not member.in_main"), "one", "own", "facing"
    ), build_join_side(tiled, "other", "facing", "own")
