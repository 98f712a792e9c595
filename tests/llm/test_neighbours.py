import math
from collections import defaultdict

import numpy as np
import pytest

from stopline.llm.neighbours import SearchConfig, build_index, footrule_distance, search

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def neighbours_by_query(vectors, queries, **options):
    neighbours = defaultdict(list)
    for row in (
        search(build_index(vectors), queries, **options)
        .orderBy("query_id", "rank")
        .collect()
    ):
        neighbours[row.query_id].append((row.vec_id, row.score))
        assert row["rank"] == len(neighbours[row.query_id])
    return neighbours


def test_footrule_distance_sums_absolute_rank_differences():
    rng = np.random.default_rng(0)
    entries, queries = (
        np.array([rng.permutation(12)[:5] for _ in range(count)]) for count in (9, 4)
    )

    def get_ranks(order):
        return np.array(
            [list(order).index(pivot) if pivot in order else 5 for pivot in range(12)]
        )

    assert footrule_distance(entries, queries, 12).tolist() == [
        [abs(get_ranks(a) - get_ranks(b)).sum() for b in queries] for a in entries
    ]


@pytest.mark.parametrize("clusters, spread", [(4000, 1.0), (12, 0.01)])
def test_recall_against_brute_force(spark, clusters, spread):
    rng = np.random.default_rng(clusters)
    points = rng.normal(size=(clusters, 64))[
        rng.integers(clusters, size=4000)
    ] + spread * rng.normal(size=(4000, 64))
    points = (
        (points / np.linalg.norm(points, axis=1, keepdims=True))
        .astype(np.float32)
        .astype(float)
    )
    vectors = spark.createDataFrame(list(enumerate(points.tolist())), VECTORS_SCHEMA)
    neighbours = neighbours_by_query(vectors, vectors.filter("vec_id % 20 = 0"))
    hits = 0
    for query in range(0, 4000, 20):
        distances = np.linalg.norm(points - points[query], axis=1)
        ids, scores = zip(*neighbours[query])
        assert len(ids) == 10 and scores == pytest.approx(
            sorted(distances[list(ids)]), rel=1e-12
        )
        hits += len(set(ids) & set(np.argsort(distances)[1:11]))
    assert hits / 2000 >= 0.9


def test_hot_vector_is_split_into_blocks_and_ties_break_by_lowest_id(spark):
    vectors = spark.createDataFrame(
        [(n, [1.0, 2.0] if n % 3 else [9.0, float(n % 5)]) for n in range(600)],
        VECTORS_SCHEMA,
    )
    neighbours = neighbours_by_query(
        vectors,
        vectors.filter("vec_id % 3 = 1"),
        k=3,
        effort=SearchConfig(block_rows=80),
    )
    assert (
        len(neighbours) == 200
        and neighbours[1] == [(2, 0.0), (4, 0.0), (5, 0.0)]
        and neighbours[598] == [(1, 0.0), (2, 0.0), (4, 0.0)]
    )


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [1.0, 2.0]),
        (2, [1.0, -1.0]),
        (2, [1.0, -1.0]),
        (None, [1.0, 0.0]),
    ]
    vectors = spark.createDataFrame(
        [*rows, *enumerate(invalid, 3)], VECTORS_SCHEMA
    ).selectExpr("*", "1 as pivot", "2 as score")
    assert neighbours_by_query(vectors, vectors) == {
        0: [(2, 1.0), (1, 2.0)],
        1: [(0, 2.0), (2, 3.0)],
        2: [(0, 1.0), (1, 3.0)],
    }
    assert not neighbours_by_query(vectors.limit(0), vectors)
