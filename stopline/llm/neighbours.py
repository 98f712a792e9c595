"""Approximate nearest neighbour search with a permutation index (Chávez et al. 2008; Amato and Savino 2008).

Each vector is represented by a ranking of its nearest pivots and is added to the inverted lists of the top few.
A query probes the lists of its own nearest pivots, scores their entries by the Spearman footrule distance between
the two rankings, and reranks the best candidates by exact distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopline.llm.batches import Columns, map_batches
from stopline.llm.tables import stage

_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class IndexConfig:
    """Configuration for building a permutation index.

    Up to ``pivots`` pivots are selected from a seeded sample of ``sample`` distinct vectors. Each vector stores a
    ranking of its nearest ``depth`` pivots and is added to the inverted lists of the first ``files`` of them.
    """

    pivots: int = 1024
    sample: int = 4096
    depth: int = 128
    files: int = 8
    seed: int = 0


@dataclass(frozen=True)
class SearchConfig:
    """Configuration for searching a permutation index.

    A query scans ``probes`` inverted lists and reranks the top ``rerank_share`` of each, with a minimum of ``4 * k``
    entries. The defaults achieve 0.9 recall even on unstructured vectors; clustered data needs far lower settings.
    Each task holds about ``block_rows`` entries and the same number of queries.
    """

    probes: int = 96
    rerank_share: float = 0.15
    block_rows: int = 4096


class PermutationIndex(NamedTuple):
    """The ``pivots`` and indexed ``entries``, each with its ``vec_id``, ``embedding`` and ``nearest`` pivots."""

    shape: IndexConfig
    pivots: np.ndarray
    entries: DataFrame


def build_index(
    vectors: DataFrame, config: IndexConfig = IndexConfig()
) -> PermutationIndex:
    """Build a permutation index over ``(vec_id, embedding)`` rows, ignoring other columns.

    A row is skipped if its id is null, or if its vector is null, is all zeros, contains a null or non-finite
    component, or does not have the most common dimension in the table.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dims = (
        valid_vectors.groupBy(F.size("embedding").alias("length"))
        .count()
        .orderBy(F.desc("count"), "length")
        .take(1)
    )
    dim = dims[0]["length"] if dims else 1
    distinct = (
        valid_vectors.filter(F.size("embedding") == dim).select("embedding").distinct()
    )
    sample = (
        distinct.orderBy(F.xxhash64(F.lit(config.seed), "embedding"))
        .limit(config.sample)
        .toArrow()
    )
    pivots = _select_pivots(_to_matrix(sample["embedding"], dim), config.pivots)
    return PermutationIndex(
        config, pivots, stage(_with_nearest_pivots(valid_vectors, pivots, config.depth))
    )


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 10,
    effort: SearchConfig = SearchConfig(),
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``(query_id, rank, vec_id, score)``.

    Results are ranked by Euclidean distance, then id. Queries are validated like index entries and never match their
    own id. Rows that share an id are deduplicated, keeping the smallest distance.
    An empty index or query set produces an empty result.
    """
    encoded = stage(
        _with_nearest_pivots(
            _filter_valid_vectors(queries),
            index.pivots,
            max(index.shape.depth, effort.probes),
        )
    )
    postings, entry_blocks = _assign_inverted_lists(
        index.entries, index.shape.files, effort.block_rows
    )
    probes, query_blocks = _assign_inverted_lists(
        encoded, effort.probes, effort.block_rows
    )
    keys = ["pivot", "entry_block", "query_block"]
    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    postings = (
        postings.withColumnRenamed("block", "entry_block")
        .join(query_blocks, "pivot")
        .withColumn(keys[2], block_ids)
    )
    probes = (
        probes.withColumnRenamed("block", "query_block")
        .join(entry_blocks, "pivot")
        .withColumn(keys[1], block_ids)
    )

    scan = partial(_search_block, len(index.pivots), k, effort.rerank_share)
    cogrouped = postings.groupBy(keys).cogroup(probes.groupBy(keys))
    matches = cogrouped.applyInArrow(
        lambda left, right: scan(left, right),
        "query_id long, vec_id long, score double",
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
        .alias("rank")
    )
    deduplicated = matches.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    return deduplicated.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


def footrule_distance(
    entries: np.ndarray, queries: np.ndarray, pivots: int
) -> np.ndarray:
    """Compute the Spearman footrule distance between the pivot rankings of every entry and query.

    A pivot missing from a ranking is ranked one past the end. Both rankings have the same rank sum, so it is enough
    to sum the larger of the two ranks over the entry's pivots.
    """
    depth = entries.shape[1]
    query_ranks = np.full((pivots, len(queries)), depth, np.int32)
    query_ranks[queries[:, :depth], np.arange(len(queries))[:, None]] = np.arange(depth)
    max_rank_sum = sum(
        np.maximum(query_ranks[entries[:, rank]], rank) for rank in range(depth)
    )
    return 2 * max_rank_sum - depth * (depth - 1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < math.inf)

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    return vectors.filter(is_valid & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), "embedding"
    )


def _to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width).astype(dtype)


def _select_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots by farthest-first traversal to avoid concentrating them in a dense cluster."""
    distances = np.full(len(sample), np.inf)
    selected = []
    sq_norms = np.square(sample).sum(axis=1)
    for _ in range(min(n_pivots, len(sample))):
        selected.append(int(distances.argmax()))
        distances = np.minimum(
            distances,
            sq_norms + sq_norms[selected[-1]] - 2 * sample @ sample[selected[-1]],
        )
        distances[selected[-1]] = -np.inf
    return sample[selected]


def _with_nearest_pivots(
    vectors: DataFrame, pivots: np.ndarray, depth: int
) -> DataFrame:
    pivots_bc = vectors.sparkSession.sparkContext.broadcast(pivots)
    dim = pivots.shape[1]

    def rank_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sq_norms = np.square(pivots_bc.value).sum(axis=1)
        for rows in (
            batch[i : i + _ROWS_PER_BATCH]
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        ):
            nearest = np.argsort(
                sq_norms - 2 * _to_matrix(rows["embedding"], dim) @ pivots_bc.value.T
            )[:, :depth]
            yield *rows.columns, list(nearest.astype(np.int32))

    schema = f"vec_id long, embedding {vectors.schema['embedding'].dataType.simpleString()}, nearest array<int>"
    return map_batches(vectors.filter(F.size("embedding") == dim), rank_pivots, schema)


def _assign_inverted_lists(
    vectors: DataFrame, n_lists: int, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each vector to the inverted lists of its ``n_lists`` nearest pivots.

    Return the postings, hash-partitioned by ``block`` within each list, and the number of ``blocks`` per pivot.
    """
    postings = vectors.withColumn("pivot", F.explode(F.slice("nearest", 1, n_lists)))
    sizes = F.broadcast(
        stage(
            postings.groupBy("pivot").agg(
                F.ceil(F.count("*") / block_rows).alias("blocks")
            )
        )
    )
    partitioned = postings.join(sizes, "pivot").withColumn(
        "block", F.pmod(F.xxhash64("vec_id", "embedding"), "blocks")
    )
    return partitioned.drop("blocks"), sizes


def _search_block(
    pivots: int, k: int, share: float, entries: pa.Table, queries: pa.Table
) -> pa.Table:
    """Return each query's top ``k`` matches within one block of an inverted list."""
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(entries) and len(queries):
        ids = entries["vec_id"].to_numpy()
        vectors = _to_matrix(entries["embedding"], -1)
        rankings = _to_matrix(entries["nearest"], -1, np.int32)
        n_rerank = min(max(math.ceil(share * len(ids)), 4 * k), len(ids))
        for batch in queries.to_batches(_ROWS_PER_BATCH):
            distances = footrule_distance(
                rankings, _to_matrix(batch["nearest"], -1, np.int32), pivots
            ).T
            masks = (
                distances <= np.partition(distances, n_rerank - 1)[:, [n_rerank - 1]]
            )
            for query_id, query, mask in zip(
                batch["vec_id"].to_numpy(), _to_matrix(batch["embedding"], -1), masks
            ):
                candidates = np.flatnonzero(mask & (ids != query_id))
                scores = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
                order = np.lexsort((ids[candidates], scores))
                top_k = order[
                    np.sort(np.unique(ids[candidates[order]], return_index=True)[1])[:k]
                ]
                results.append(
                    (
                        np.full(len(top_k), query_id),
                        ids[candidates[top_k]],
                        scores[top_k],
                    )
                )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )
