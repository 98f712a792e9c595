import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from stopline.llm import linking, tables
from stopline.llm.linking import NodeContents, cluster_nodes
from tests.llm.plain import connected_components

MEMBERS_SCHEMA = "bucket long, node long, centrality long, sketch long"


@pytest.mark.parametrize("seed", [1, 2])
def test_clusters_match_brute_force_within_buckets(spark, seed):
    rng = random.Random(seed)
    buckets = [rng.sample(range(6000), size) for size in (700, 300, 40, 3, 2, 2)]
    rows = [
        (bucket, node, rng.randint(1, 3), node)
        for bucket, nodes in enumerate(buckets)
        for node in nodes
    ]
    clusters = cluster_nodes(
        spark.createDataFrame(rows, MEMBERS_SCHEMA),
        lambda left, right: F.abs(left - right) <= 12,
        lambda pairs: pairs.filter("(node + peer) % 3 != 0"),
    )
    edges = [
        (a, b)
        for nodes in buckets
        for a, b in combinations(nodes, 2)
        if abs(a - b) <= 12 and (a + b) % 3
    ]
    assert dict(clusters.collect()) == {
        node: root for node, root in connected_components(edges).items() if node != root
    }


def test_large_cluster_needs_one_comparison_per_member(spark):
    members = spark.range(20_000).selectExpr(
        "0L as bucket", "id as node", "1L as centrality", "id as sketch"
    )
    pair_counts = []

    def verify(pairs):
        pair_counts.append(pairs.count())
        return pairs

    assert (
        cluster_nodes(members, lambda left, right: F.lit(True), verify)
        .filter("root = 0")
        .count()
        == 19_999
    )
    assert sum(pair_counts) == 19_999


def test_partitioned_content_comparison_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(linking, "_BATCH_CONTENTS", 1)
    rng = random.Random(3)
    # Buckets overlap and contain duplicate nodes, and a node's sketch can differ between buckets.
    buckets = [rng.choices(range(1500), k=size) for size in (900, 600, 500, 300, 40, 2)]
    rows = [
        (bucket, node, 1, node * (2 - bucket % 2))
        for bucket, nodes in enumerate(buckets)
        for node in nodes
    ]
    contents_df = spark.range(1500).selectExpr("id as node", "id as content")
    clusters = cluster_nodes(
        spark.createDataFrame(rows, MEMBERS_SCHEMA),
        lambda left, right: F.abs(left - right) <= 6,
        lambda pairs: pairs.filter("(node + peer) % 7 = 0"),
        contents=NodeContents(contents_df, lambda left, right: (left + right) % 7 == 0),
    )
    candidates = [
        (a[1], b[1])
        for a, b in combinations(rows, 2)
        if a[0] == b[0] and abs(a[3] - b[3]) <= 6
    ]
    edges = [(a, b) for a, b in candidates if (a + b) % 7 == 0]
    assert dict(clusters.collect()) == {
        node: root for node, root in connected_components(edges).items() if node != root
    }


def test_extends_existing_clusters_without_staging_all_members(spark, monkeypatch):
    row_counts, compared_pairs = [], []

    def spy_stage(df):
        staged = tables.stage(df)
        row_counts.append(staged.count())
        return staged

    def verify(pairs):
        compared_pairs.extend(pairs.select("node", "peer").collect())
        return pairs

    monkeypatch.setattr(linking, "stage", spy_stage)
    rows = [
        (100 * key + node // 2, node, 1, node)
        for key in range(10)
        for node in range(100)
    ]
    existing = [(1, 0), (3, 0), (6, 5)]
    clusters = cluster_nodes(
        spark.createDataFrame(rows, MEMBERS_SCHEMA),
        lambda left, right: F.lit(True),
        verify,
        spark.createDataFrame(existing, "node long, root long"),
    )
    edges = [(node + 1, node) for node in range(2, 100, 2)]
    roots = connected_components(existing + edges)
    assert dict(clusters.collect()) == {
        node: root for node, root in roots.items() if node != root
    }
    assert sorted(compared_pairs) == edges
    assert max(row_counts) <= len({bucket for bucket, *_ in rows})
