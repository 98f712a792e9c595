"""Chain resolution and connected components in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from stopline.scaling.joins import join_lookup
from stopline.sources.storage import materialize

_HOPS_PER_PASS = 3


def resolve_chains(links: DataFrame) -> DataFrame:
    """Return the ``value`` at the end of each link's chain, given acyclic ``(link, next_link, value)`` rows.

    Uses pointer jumping, so each iteration multiplies the distance a pointer covers.
    """
    while True:
        observation = Observation()
        links = materialize(
            links.observe(observation, F.count("next_link").alias("unfinished"))
        )
        if not observation.get["unfinished"]:
            return links.select("link", "value")
        successors = links.select(
            F.col("link").alias("next_link"),
            F.struct("next_link", "value").alias("ahead"),
        )
        for _ in range(_HOPS_PER_PASS):
            next_hop = F.coalesce("ahead", F.struct("next_link", "value")).alias(
                "reached"
            )
            links = (
                links.join(successors, "next_link", "left")
                .select("link", next_hop)
                .select("link", "reached.*")
            )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for ``(node, peer)`` edges, where ``root`` is the component's smallest node.

    Roots get no row of their own. Alternates the large-star and small-star steps of Kiveris et al. (2014).
    Each is a partial aggregation and a join, so a node's neighbours are never collected in one task.
    """
    oriented = edges.select(
        F.greatest("node", "peer").alias("node"), F.least("node", "peer").alias("peer")
    )
    edges = materialize(oriented.filter("node != peer").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("peer", "root")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    min_peers = _get_min_peers(edges).withColumnRenamed("node", "peer")
    return (
        join_lookup(edges, min_peers, "peer")
        .select("node", F.coalesce("lowest", "peer").alias("peer"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    source_node = F.when(F.col("peer") == F.col("lowest"), F.col("node")).otherwise(
        F.col("peer")
    )
    with_min_peer = join_lookup(edges, _get_min_peers(edges), "node", "inner")
    return with_min_peer.select(
        source_node.alias("node"), F.col("lowest").alias("peer")
    ).distinct()


def _get_min_peers(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("peer").alias("lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, peer, false) as (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("bool_or(points) and count(*) > 1 as tangled"))
        .filter("tangled")
        .isEmpty()
    )
