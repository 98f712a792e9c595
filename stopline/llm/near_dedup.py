"""Near-duplicate document detection with ProbMinHash (Ertl 2020).

Each document is represented by its word shingles, weighted by frequency. Signatures estimate the probability
Jaccard similarity (Moulton and Jiang 2018), which equals the standard Jaccard index when no shingle repeats. LSH
banding generates candidate pairs, which are verified by exact similarity and clustered into connected components.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopline.llm.batches import Columns, map_slices, map_texts, sanitized_text
from stopline.llm.linking import filter_shared_buckets, cluster_nodes
from stopline.llm.tables import annotate, document_key, stage, unique_column_name
from stopline.llm.words import (
    GOLDEN_RATIO_64,
    mix64,
    concat_ranges,
    run_starts,
    tokenize_whitespace,
)
from stopline.scaling.joins import join_lookup
from stopline.sources.storage import StageScope

REGISTERS = 256
_SKETCH_LONGS = REGISTERS // 32
_PARITY_LONGS = 16
_SLACK = 1e-9
_EVEN_BITS = 0x5555555555555555


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria and the allowed false negative rate for pairs exactly at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 5e-4

    def band_rows(self) -> int:
        """Return the largest (most selective) number of rows per LSH band that satisfies ``miss_rate``."""
        miss_rates = {
            rows: (1 - self.threshold**rows) ** (REGISTERS // rows)
            for rows in range(1, 33)
        }
        return max(
            (rows for rows, rate in miss_rates.items() if rate <= self.miss_rate),
            default=1,
        )

    def max_mismatches(self) -> int:
        """Return how many two-bit registers may differ: the mean at the threshold plus four standard deviations."""
        p_mismatch = 0.75 * (1 - self.threshold)
        return math.ceil(
            REGISTERS * p_mismatch
            + 4 * math.sqrt(REGISTERS * p_mismatch * (1 - p_mismatch))
        )


class Shingles(NamedTuple):
    """Weighted shingles for a batch of texts.

    ``keys[bounds[t]:bounds[t + 1]]`` holds the distinct, sorted keys of text ``t`` and is never empty.
    """

    keys: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def of(self, text: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.bounds[text], self.bounds[text + 1])
        return self.keys[span], self.weights[span]


def near_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``class_id`` (lowest ``doc_id``) and ``class_size`` (row count) of each document's near-duplicate cluster.

    Texts are lowercased and split on whitespace. A text shorter than the shingle width forms a single shingle, so
    all null, empty and blank texts share one cluster. Duplicate rows count as ordinary cluster members. ``class_id``
    is null only if every member's id is null.
    Other columns are preserved unless an output column has the same name. Empty input produces an empty result.
    """
    return annotate(
        docs,
        document_key(),
        _class_memberships(docs, likeness),
        lambda membership: {
            "class_id": F.coalesce(membership["first"]["doc_id"], F.col("doc_id")),
            "class_size": F.coalesce(membership["size"], F.lit(1)),
        },
    )


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per cluster: the one with the lowest ``doc_id`` (nulls last), even if it is duplicated."""
    members = _class_memberships(docs, likeness)
    count_col = unique_column_name(docs, "repeats")
    counts = members.select(
        "doc",
        F.when(F.col("doc") == F.col("first"), F.col("rows"))
        .otherwise(0)
        .alias("rows"),
    )
    annotated = annotate(
        docs,
        document_key(),
        counts.filter("rows != 1"),
        lambda match: {count_col: match["rows"]},
    )
    unique = annotated.filter(F.col(count_col).isNull()).drop(count_col)
    if counts.filter("rows > 1").isEmpty():
        return unique
    duplicates = (
        annotated.filter(F.col(count_col) > 1)
        .drop(count_col)
        .select(document_key(), F.struct("*"))
        .toDF("doc", "row")
    )
    return unique.union(
        duplicates.groupBy("doc")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def weighted_shingles(texts: pa.Array, width: int) -> Shingles:
    """Return each text's distinct shingles of ``width`` words, weighted by frequency."""
    words = tokenize_whitespace(pc.utf8_lower(texts))
    padded = np.zeros(len(words.starts) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(words.starts)) + words.owners() * width] = words.keys()
    hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        hashes = hashes * GOLDEN_RATIO_64 + padded[offset : offset + len(hashes)]
    counts = np.maximum(np.diff(words.bounds) - width + 1, 1)
    keys = mix64(
        hashes[
            np.repeat(words.bounds[:-1] + np.arange(len(texts)) * width, counts)
            + concat_ranges(counts)
        ]
    )
    bounds = np.concatenate([[0], np.cumsum(counts)])
    for start, end in zip(bounds, bounds[1:]):
        keys[start:end].sort()
    is_run_start = np.zeros(len(keys), bool)
    is_run_start[run_starts(keys)] = is_run_start[bounds[:-1]] = True
    starts = np.flatnonzero(is_run_start)
    return Shingles(
        keys[starts], np.diff(starts, append=len(keys)), np.searchsorted(starts, bounds)
    )


def minhash_signatures(shingles: Shingles) -> np.ndarray:
    """Compute each text's ProbMinHash signature: the shingle with the earliest arrival time in each register.

    Each shingle seeds a Poisson process whose rate is its weight, and each arrival is assigned to a random register.
    A process stops once its time reaches the maximum across its text's registers, usually after one step.
    """
    n_texts = len(shingles.bounds) - 1
    min_times = np.full(n_texts * REGISTERS, np.inf)
    signatures = np.zeros(n_texts * REGISTERS, np.uint64)
    keys = shingles.keys
    rates = shingles.weights
    text_ids = np.repeat(np.arange(n_texts), np.diff(shingles.bounds))
    elapsed, steps = np.zeros(len(keys)), 0
    while len(keys):
        stride = 1 + steps // 4
        draws = mix64(
            keys
            + GOLDEN_RATIO_64
            * np.arange(steps, steps + stride, dtype=np.uint64)[:, None]
        )
        times = -np.log(((draws >> 11) + 1) * 2.0**-53) / rates
        times = elapsed + (np.cumsum(times, axis=0) if stride > 1 else times)
        registers = text_ids * REGISTERS + (draws.view(np.int64) & REGISTERS - 1)
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        is_min = times == min_times[registers]
        signatures[registers[is_min]] = np.broadcast_to(keys, is_min.shape)[is_min]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_texts, REGISTERS).max(axis=1)[text_ids]
        )
        keys = keys[active]
        rates = rates[active]
        text_ids = text_ids[active]
        elapsed = times[-1, active]
        steps = steps + stride
    return signatures.reshape(n_texts, REGISTERS)


def probability_jaccard(
    one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray]
) -> float:
    """Compute the exact probability Jaccard similarity of two ``(keys, weights)`` pairs.

    This is the sum over shared shingles ``i`` of ``1 / sum_j max(x_j / x_i, y_j / y_i)``. With shingles sorted by
    ``x / y``, the maximum is the ``y`` term up to ``i`` and the ``x`` term after it.
    """
    _, x_idx, y_idx = np.intersect1d(
        one[0], other[0], assume_unique=True, return_indices=True
    )
    order = np.argsort(one[1][x_idx] / other[1][y_idx])
    x = one[1][x_idx][order]
    y = other[1][y_idx][order]
    x_suffix_sum = one[1].sum() - np.cumsum(x)
    y_prefix_sum = other[1].sum() - y.sum() + np.cumsum(y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def _class_memberships(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return ``(doc, rows, first, size)`` for documents in clusters with more than one row.

    Documents with identical weighted shingles are collapsed into a single ``node``.
    """
    texts = docs.select(document_key().alias("doc"), "text")
    with StageScope() as scope:
        lsh_schema = "node binary, bands array<long>, sketch array<long>"
        signatures = stage(
            map_texts(texts, partial(_compute_lsh_columns, likeness), lsh_schema).drop(
                "text"
            )
        )
        aggregates = F.count("*").alias("copies"), F.min(
            F.struct("doc", "bands", "sketch")
        ).alias("first")
        nodes = stage(
            signatures.groupBy("node")
            .agg(*aggregates)
            .select("node", "copies", "first.*")
        )
        buckets = stage(
            filter_shared_buckets(
                nodes.select("node", F.explode("bands").alias("bucket"))
            )
        )
        candidates = texts.dropDuplicates(["doc"]).join(
            nodes.join(buckets, "node", "left_semi"), "doc"
        )
        row_id = F.monotonically_increasing_id().alias("number")
        node_texts = stage(
            candidates.select("node", "sketch", row_id, sanitized_text().alias("text"))
        )
        members = stage(buckets.join(_prune_candidates(node_texts, likeness), "node"))
        roots = cluster_nodes(
            members,
            partial(_is_candidate_pair, likeness),
            partial(_similar_pairs, node_texts, likeness),
        )

        clustered = nodes.join(roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )
        clusters = clustered.groupBy("root").agg(
            F.min("doc").alias("first"), F.sum("copies").alias("size")
        )
        memberships = join_lookup(
            clustered.select("node", "root"),
            clusters.filter("size > 1"),
            "root",
            "inner",
        )
        row_counts = signatures.groupBy("doc", "node").agg(F.count("*").alias("rows"))
        return scope.keep(
            stage(
                row_counts.join(memberships, "node").select(
                    "doc", "rows", "first", "size"
                )
            )
        )


def _compute_lsh_columns(likeness: SimilarityConfig, texts: pa.Array) -> Columns:
    """Compute each text's shingle digest, LSH band keys and a sketch with two bits per register."""
    shingles = weighted_shingles(texts, likeness.shingle_words)
    band_rows = likeness.band_rows()
    registers = mix64(
        minhash_signatures(shingles) + np.arange(REGISTERS, dtype=np.uint64)
    )
    bands = (
        registers[:, : REGISTERS // band_rows * band_rows]
        .reshape(len(texts), -1, band_rows)
        .sum(axis=2)
    )
    sketch = (
        (registers & 3).reshape(len(texts), -1, 32)
        << np.arange(0, 64, 2, dtype=np.uint64)
    ).sum(axis=2)
    digests = [
        hashlib.sha256(b"".join(shingles.of(i))).digest()[:16]
        for i in range(len(texts))
    ]
    return digests, bands.view(np.int64).tolist(), sketch.view(np.int64).tolist()


def _prune_candidates(wordings: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Drop candidates with too much unique content to reach the threshold, and add ``excess`` to each ``sketch``.

    The excess is the weight of the shingles unique to a candidate divided by the weight of its other shingles. The
    similarity of two texts is at most ``1 / (1 + excess_a + excess_b)``, which avoids comparing the many texts that
    only share a passage.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        shingles = weighted_shingles(batch["text"], likeness.shingle_words)
        text_ids = np.repeat(np.arange(len(batch)), np.diff(shingles.bounds))
        normalized_weights = (
            shingles.weights / np.bincount(text_ids, shingles.weights)[text_ids]
        )
        return (
            batch["number"].take(text_ids),
            shingles.keys.view(np.int64),
            normalized_weights,
        )

    exploded = map_slices(
        wordings.select("number", "text"),
        explode_shingles,
        "number long, key long, share double",
    )
    aggregates = F.min("number").alias("number"), F.min("share").alias("share")
    doc_freqs = exploded.groupBy("key").agg(F.count("*").alias("n"), *aggregates)
    unique_weights = (
        doc_freqs.filter("n = 1").groupBy("number").agg(F.sum("share").alias("own"))
    )
    stats = map_texts(
        wordings,
        partial(_shingle_stats, likeness),
        "parities array<long>, n_keys long, weight long",
    )
    joined = (
        stats.drop("text").join(unique_weights, "number", "left").fillna({"own": 0.0})
    )
    candidates = joined.filter(1 - F.col("own") >= likeness.threshold - _SLACK)
    excess = (F.col("own") / (1 - F.col("own"))).alias("excess")
    sketch = F.struct(
        F.col("sketch").alias("registers"), excess, "parities", "n_keys", "weight"
    )
    return candidates.select(
        "node", (-excess).alias("centrality"), sketch.alias("sketch")
    )


def _shingle_stats(likeness: SimilarityConfig, texts: pa.Array) -> Columns:
    """Compute each text's parity bitmap (one bit flip per distinct shingle), shingle count and total weight."""
    shingles = weighted_shingles(texts, likeness.shingle_words)
    text_ids = np.repeat(np.arange(len(texts)), np.diff(shingles.bounds))
    parities = np.zeros((len(texts), _PARITY_LONGS), np.uint64)
    np.bitwise_xor.at(
        parities,
        (text_ids, (shingles.keys >> 6) % _PARITY_LONGS),
        np.uint64(1) << (shingles.keys & 63),
    )
    weights = np.add.reduceat(shingles.weights, shingles.bounds[:-1])
    return parities.view(np.int64).tolist(), np.diff(shingles.bounds), weights


def _is_candidate_pair(
    likeness: SimilarityConfig, one: Column, other: Column
) -> Column:
    """Check that register mismatches are within the limit and the similarity upper bound meets the threshold.

    Each differing parity bit implies a shingle present in only one of the two texts (Sandes et al. 2020). For short
    texts, this gives a nearly exact estimate of their pairwise excesses, which determine the bound.
    """

    def xor_arrays(field: str, n_longs: int) -> Iterator[Column]:
        return (one[field][i].bitwiseXOR(other[field][i]) for i in range(n_longs))

    def estimate_excess(text: Column, peer: Column) -> Column:
        n_unique = (parity_mismatches + text["n_keys"] - peer["n_keys"]) / 2
        return F.greatest(
            text["excess"], F.try_divide(n_unique, text["weight"] - n_unique)
        )

    mismatch_masks = (
        bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        for bits in xor_arrays("registers", _SKETCH_LONGS)
    )
    register_mismatches = sum(
        F.bit_count(bits.bitwiseAND(_EVEN_BITS)) for bits in mismatch_masks
    )
    parity_mismatches = sum(map(F.bit_count, xor_arrays("parities", _PARITY_LONGS)))
    can_match = (
        1 / (1 + estimate_excess(one, other) + estimate_excess(other, one))
        >= likeness.threshold - _SLACK
    )
    return (register_mismatches <= likeness.max_mismatches()) & can_match


def _similar_pairs(
    wordings: DataFrame, likeness: SimilarityConfig, pairs: DataFrame
) -> DataFrame:
    def filter_by_similarity(batch: pa.RecordBatch) -> Columns:
        left, right = (
            weighted_shingles(batch[name], likeness.shingle_words)
            for name in ("text", "other")
        )
        scores = np.array(
            [probability_jaccard(left.of(i), right.of(i)) for i in range(len(batch))]
        )
        return (
            batch.select(columns).filter(scores >= likeness.threshold - _SLACK).columns
        )

    texts = wordings.select("node", "text")
    columns = pairs.columns
    text_pairs = pairs.join(texts, "node").join(texts.toDF("peer", "other"), "peer")
    return map_slices(
        text_pairs, filter_by_similarity, pairs.schema.toNullable().toDDL()
    )
