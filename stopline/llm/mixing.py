"""Mix sources to target weights using Sainte-Laguë apportionment.

The mix consists of fixed-size blocks of words. Each block is allocated in turn to the source with the highest
quotient ``target / (2 * allocated blocks + 1)``. A shard is a range of consecutive blocks, so every shard has
integer quotas that track the targets. Each source's documents are concatenated in a seeded order and split into
blocks. Its quotas consume those blocks sequentially, wrapping around when the source is exhausted.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stopline.llm.batches import Columns, map_batches
from stopline.llm.tables import document_key, stage, text_or_empty
from stopline.sources.storage import StageScope

MAX_SOURCES = 100_000
_DOCS_PER_BUCKET = 256
_MIN_BLOCKS_PER_SOURCE = 500

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The mix contains ``budget`` times the corpus word count and samples each word at most ``max_repeats`` times.
    The block size is reduced below ``block_words`` if a source would otherwise miss its target by more than 0.2%.
    """

    budget: float = 1.0
    max_repeats: int = 3
    block_words: int = 1024
    shard_words: int = 1 << 22
    seed: int = 0


class MixResult(NamedTuple):
    """Per-document statistics and sampled excerpts of a mix.

    ``documents`` has ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken`` (words sampled,
    including repeats) and ``source``. ``excerpts`` has one row per contiguous word span in a ``shard``, with
    ``doc_id``, ``source``, ``repeat`` and ``first_word`` (both zero-based), ``n_words`` and ``text``.
    """

    documents: DataFrame
    excerpts: DataFrame


def mix_sources(
    docs: DataFrame, weights: Weights, config: MixConfig = MixConfig()
) -> MixResult:
    """Sample documents by ``source`` to match the given weights, treating null as a separate source.

    ``weights`` is either a mapping of source to weight (default 0) or a callable that returns the weights of all
    sources in code point order, null last. Words are delimited by ASCII whitespace; null and empty texts have size 0.
    Each row is a separate document regardless of its id, and no other columns are read. The result depends on the
    seed, but not on row order or partitioning. Empty input produces an empty mix.
    """
    with StageScope() as scope:
        doc_sizes = stage(_with_word_counts(docs, config.seed))
        names, sizes, counts = _collect_source_stats(doc_sizes)
        raw_weights = (
            weights(names)
            if callable(weights)
            else [weights.get(name, 0) for name in names]
        )
        targets = capped_targets(
            np.array(raw_weights, float),
            config.max_repeats * sizes,
            config.budget * sizes.sum(),
        )
        columns = [
            pa.array(names, pa.string()),
            np.arange(len(names)),
            sizes,
            counts,
            targets,
        ]
        table = pa.table(
            columns, ["source", "source_no", "source_size", "n_docs", "target"]
        )
        sources = F.broadcast(docs.sparkSession.createDataFrame(table))
        doc_offsets = scope.keep(stage(_with_source_offsets(doc_sizes, sources)))

    block_size = int(
        np.clip(
            targets[targets > 0].min(initial=np.inf) / _MIN_BLOCKS_PER_SOURCE,
            1,
            config.block_words,
        )
    )
    excerpts = _select_blocks(doc_offsets, sources, targets, block_size, config)
    sampled_counts = excerpts.groupBy("row_no").agg(F.sum("n_words").alias("taken"))
    documents = doc_offsets.join(sampled_counts, "row_no", "left").fillna({"taken": 0})
    documents = documents.select(
        "doc.doc_id", "size", "source_size", "target", "taken", "source"
    )
    return MixResult(documents, _with_texts(excerpts, docs))


def capped_targets(weights: np.ndarray, caps: np.ndarray, total: float) -> np.ndarray:
    """Allocate ``total`` by weight, redistributing any amount above a source's cap to the uncapped sources."""
    if not np.all(np.isfinite(weights) & (weights >= 0)):
        raise ValueError("Weights must be finite and not negative")
    capped = np.zeros(len(weights), bool)
    while True:
        weight_sum = weights[~capped].sum()
        targets = np.where(
            capped,
            caps,
            (total - caps[capped].sum()) * weights / weight_sum if weight_sum else 0.0,
        )
        if not np.any(targets > caps):
            return targets
        capped |= targets > caps


def sainte_lague(votes: np.ndarray, seats: int) -> np.ndarray:
    """Return the number of seats per party under the Sainte-Laguë method.

    Seats go to the highest quotients ``votes / 1, votes / 3, ...``, with ties broken by the lower party index.
    Guaranteed seats are allocated up front, so the cost scales with the number of parties rather than seats.
    """
    base_seats = max(seats - len(votes), 0)
    allocated = (
        np.floor(votes / votes.sum() * base_seats + 0.5).astype(np.int64).tolist()
    )
    heap = [
        (-vote / (2 * count + 1), party)
        for party, (vote, count) in enumerate(zip(votes.tolist(), allocated))
    ]
    heapq.heapify(heap)
    for _ in range(seats - sum(allocated)):
        party = heap[0][1]
        allocated[party] += 1
        heapq.heapreplace(heap, (-votes[party] / (2 * allocated[party] + 1), party))
    return np.array(allocated)


def _with_word_counts(docs: DataFrame, seed: int) -> DataFrame:
    return docs.select(
        F.monotonically_increasing_id().alias("row_no"),
        document_key().alias("doc"),
        F.col("source").cast("string"),
        F.regexp_count(text_or_empty(), F.lit(r"\S+")).cast("long").alias("size"),
    ).withColumn("lot", F.xxhash64(F.lit(seed), "doc"))


def _collect_source_stats(
    docs: DataFrame,
) -> tuple[list[str | None], np.ndarray, np.ndarray]:
    totals = (
        docs.groupBy("source")
        .agg(F.sum("size"), F.count("*"))
        .orderBy(F.asc_nulls_last("source"))
    )
    names, sizes, counts = totals.limit(MAX_SOURCES + 1).toArrow().columns
    if len(names) > MAX_SOURCES:
        raise ValueError(f"A mix has at most {MAX_SOURCES} sources; group them first")
    return names.to_pylist(), sizes.to_numpy(), counts.to_numpy()


def _with_source_offsets(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each document's word ``offset`` within its source.

    To keep window partitions small, prefix sums are computed per hash bucket (``stretch``), then per group of
    buckets (``region``).
    """
    joined = docs.join(
        sources.withColumnRenamed("source", "name"),
        F.col("source").eqNullSafe(F.col("name")),
    )
    bucket = F.floor(
        (F.col("lot") / 2.0**64 + 0.5) * F.ceil(F.col("n_docs") / _DOCS_PER_BUCKET)
    )
    bucketed = joined.drop("name").withColumn("stretch", bucket)

    def sum_preceding(partition_cols: list[str], order_cols: list[str]) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("size").over(window) - F.col("size")

    buckets = bucketed.groupBy("source_no", "stretch").agg(F.sum("size").alias("size"))
    buckets = buckets.withColumn("region", F.shiftright("stretch", 14))
    regions = buckets.groupBy("source_no", "region").agg(F.sum("size").alias("size"))
    regions = regions.select(
        "source_no", "region", sum_preceding(["source_no"], ["region"]).alias("base")
    )
    bases = buckets.join(regions, ["source_no", "region"]).select(
        "source_no",
        "stretch",
        (F.col("base") + sum_preceding(["source_no", "region"], ["stretch"])).alias(
            "base"
        ),
    )
    offset = F.col("base") + sum_preceding(["source_no", "stretch"], ["lot", "doc"])
    return (
        bucketed.join(bases, ["source_no", "stretch"])
        .withColumn("offset", offset)
        .drop("stretch", "lot", "base")
    )


def _select_blocks(
    docs: DataFrame,
    sources: DataFrame,
    targets: np.ndarray,
    block_size: int,
    config: MixConfig,
) -> DataFrame:
    """Intersect each document repeat with the shard quotas, both expressed as word ranges within their source.

    The range join is implemented as an equi-join on bins (``cell``) about one quota wide. To avoid duplicates, a
    match is kept only in the bin where the overlap starts.
    """
    n_blocks = round(targets.sum() / block_size)
    blocks_per_shard = max(config.shard_words // block_size, 1)
    n_shards = math.ceil(n_blocks / blocks_per_shard)

    def compute_quotas(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            low, high = (
                sainte_lague(targets, min(bound * blocks_per_shard, n_blocks))
                for bound in (shard, shard + 1)
            )
            active = np.flatnonzero(high > low)
            yield np.full(len(active), shard), active, low[active] * block_size, high[
                active
            ] * block_size

    def to_bin(offset: Column) -> Column:
        return F.floor(
            offset
            / F.greatest(F.ceil(F.col("target") / max(n_shards, 1)), F.lit(block_size))
        )

    def explode_bins(ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
        return ranges.withColumn(
            "cell",
            F.explode(F.sequence(to_bin(F.col(start_col)), to_bin(F.col(end_col) - 1))),
        )

    quotas = map_batches(
        docs.sparkSession.range(n_shards),
        compute_quotas,
        "shard long, source_no long, low long, high long",
    )
    quotas = explode_bins(
        quotas.join(sources.select("source_no", "target"), "source_no"), "low", "high"
    ).drop("target")
    start = F.col("offset") + F.col("repeat") * F.col("source_size")
    repeats = docs.filter("size > 0").withColumn(
        "repeat", F.explode(F.lit(list(range(config.max_repeats))))
    )
    repeats = explode_bins(
        repeats.withColumns({"start": start, "end": start + F.col("size")}),
        "start",
        "end",
    )
    begin = F.greatest("start", "low")
    end = F.least("end", "high")
    overlaps = repeats.join(quotas, ["source_no", "cell"]).filter(
        (begin < end) & (to_bin(begin) == F.col("cell"))
    )
    span_cols = (begin - F.col("start")).alias("first_word"), (end - begin).alias(
        "n_words"
    )
    return overlaps.select(
        "row_no", "shard", "doc", "size", "source", "repeat", *span_cols
    )


def _with_texts(excerpts: DataFrame, docs: DataFrame) -> DataFrame:
    texts = docs.select(document_key().alias("doc"), "text").dropDuplicates(["doc"])
    words = F.regexp_extract_all("text", F.lit(r"\S+\s*"), 0)
    span_text = F.array_join(
        F.slice(
            words, F.col("first_word").cast("int") + 1, F.col("n_words").cast("int")
        ),
        "",
    )
    text = (
        F.when(F.col("n_words") == F.col("size"), F.col("text"))
        .otherwise(span_text)
        .alias("text")
    )
    return excerpts.join(texts, "doc").select(
        "doc.doc_id", "source", "shard", "repeat", "first_word", "n_words", text
    )
