"""Train an n-gram language model on a whole corpus and score texts with it as a backoff automaton.

The model is a distributed table that grows with the corpus and is never loaded onto one machine. Texts are scored
in chunks of a few megabytes. Each chunk looks up the most frequent n-grams in a fixed-size broadcast (the core) and
requests the rest from the model's shards. It then builds the reachable states and arcs and scores its texts in one pass.

Keys are hashes and make up most of the stored and shuffled data. Shards are range-partitioned by key, so keys can
always be kept sorted and delta-encoded. Replies omit keys because they follow the order of the request.
"""

from __future__ import annotations

import math
from collections.abc import Hashable, Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from stopline.llm.automaton import (
    END,
    ROOT,
    BackoffAutomaton,
    build_ngram_trie,
    ngram_keys,
)
from stopline.llm.batches import Columns, map_batches, slice_by_bytes, sanitized_text
from stopline.llm.packing import pack, pack_keys, unpack, unpack_keys
from stopline.llm.tables import stage, unique_column_name
from stopline.llm.words import find_sorted, run_starts
from stopline.sources.storage import ship_package

CHUNK_BYTES = 4 << 20
SHARD_GRAMS = 1 << 19
CORE_GRAMS = 1 << 21

_SCORES = "n_tokens: long, n_known: long, unigram_score: double, score: double"
# Parquet v2 delta-encodes integers.
_SORTED_FORMAT = {"parquet.writer.version": "v2"}


class NgramModel(NamedTuple):
    """A trained model. ``grams`` has each n-gram's ``key``, ``count`` and discounted continuation total (``spent``)."""

    grams: DataFrame
    order: int
    discount: float
    n_tokens: int
    n_words: int


class _ModelEntries(NamedTuple):
    """Model rows stored as parallel NumPy arrays."""

    keys: np.ndarray
    counts: np.ndarray
    spent: np.ndarray

    @classmethod
    def of(cls, grams: pa.Table | pa.RecordBatch) -> _ModelEntries:
        return cls(
            grams["key"].to_numpy().view(np.uint64),
            grams["count"].to_numpy(),
            grams["spent"].to_numpy(),
        )

    def by_key(self) -> _ModelEntries:
        sort_indices = np.argsort(self.keys, kind="stable")
        return _ModelEntries(*(column[sort_indices] for column in self))

    def at(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return ``counts`` and ``spent`` at the given indices, with zero for index -1."""
        counts = np.zeros(len(indices), np.int64)
        spent = np.zeros(len(indices))
        found = indices >= 0
        counts[found], spent[found] = (
            self.counts[indices[found]],
            self.spent[indices[found]],
        )
        return counts, spent


def train_ngrams(
    docs: DataFrame, order: int = 2, discount: float = 0.75, min_count: int = 1
) -> NgramModel:
    """Count the n-grams of all texts, pruning those below ``min_count``. Unigrams are never pruned.

    Texts are split on ASCII whitespace with A to Z lower-cased, and each row adds one end token, even if its text is
    null. Duplicate rows are counted each time. The probability mass of pruned n-grams goes to the failure arcs.
    """
    if order < 1 or not 0 < discount < 1:
        raise ValueError(
            "The order must be at least 1, and the discount between 0 and 1"
        )
    texts = docs.select(sanitized_text().alias("text"))
    shards = _estimate_num_shards(
        docs.agg(F.sum(F.octet_length("text"))).first()[0], order
    )
    partial_counts = map_batches(
        texts,
        partial(_count_chunk_ngrams, order, shards),
        "shard int, keys binary, counts binary, histories binary",
    )
    merged = partial_counts.groupBy("shard").applyInArrow(
        lambda rows: _merge_shard_counts(rows, min_count),
        "key long, count long, is_word boolean, followers long",
    )
    counts = stage(merged, **_SORTED_FORMAT)

    ngram_counts = counts.filter("followers = 0").drop("followers")
    histories = counts.filter("followers > 0")
    n_tokens, n_words = (
        ngram_counts.filter("is_word")
        .agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*"))
        .first()
    )
    is_state = F.col("is_word") if order <= 2 else F.lit(True)
    discounted_totals = histories.groupBy("key").agg(
        (F.sum("count") - discount * F.sum("followers")).alias("spent")
    )
    states = stage(
        ngram_counts.filter(is_state)
        .join(discounted_totals, "key", "left")
        .drop("is_word"),
        **_SORTED_FORMAT,
    )
    grams = states.unionByName(
        ngram_counts.filter(~is_state).drop("is_word"), allowMissingColumns=True
    )
    return NgramModel(grams.fillna({"spent": 0.0}), order, discount, n_tokens, n_words)


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    chunk_bytes: int = CHUNK_BYTES,
    core_grams: int = CORE_GRAMS,
) -> DataFrame:
    """Add ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities to each document.

    ``score`` uses the full model, and ``unigram_score`` uses unigrams with add-one smoothing. A null or empty text is
    one end token. A model trained on no texts gives every token a probability of 1. Only the text is read, so duplicate
    rows get equal results. ``chunk_bytes`` and ``core_grams`` limit task memory and do not affect the result.
    Other columns pass through unless an output column has the same name. Empty input gives empty output.
    """
    ship_package(docs.sparkSession)
    scores_col = unique_column_name(docs, "scores")
    observation = Observation()
    rows = docs.observe(observation, F.sum(F.octet_length("text")).alias("bytes"))
    rows = rows.toDF(
        *("text" if name == "text" else f"c{i}" for i, name in enumerate(docs.columns))
    )
    chunk_schema = rows.withColumn("chunk", F.lit(0).cast("long")).schema.toNullable()
    chunks = rows.mapInArrow(partial(_assign_chunk_ids, chunk_bytes), chunk_schema)
    chunks = stage(chunks.withColumn("row", F.monotonically_increasing_id()))
    core = docs.sparkSession.sparkContext.broadcast(
        _top_ngrams(model.grams, core_grams)
    )

    shards = max(
        _estimate_num_shards(observation.get["bytes"], model.order),
        math.ceil(model.grams.count() / SHARD_GRAMS),
    )
    build_requests = partial(_build_lookup_requests, model.order, core, shards)
    requests = map_batches(
        chunks.select("chunk", "row", "text"),
        build_requests,
        "shard int, chunk long, row long, keys binary",
    )
    model_shards = map_batches(
        model.grams,
        partial(_shard_model, shards),
        "shard int, keys binary, counts binary, spent binary",
    )
    replies = stage(
        requests.groupBy("shard")
        .cogroup(model_shards.groupBy("shard"))
        .applyInArrow(
            _lookup_counts,
            "shard int, chunk long, row long, counts binary, spent binary",
        )
    )
    score = partial(_score_chunk, model._replace(grams=None), core, scores_col)
    output_schema = rows.withColumn(
        scores_col, F.lit(None).cast(f"struct<{_SCORES}>")
    ).schema.toNullable()
    scored = (
        chunks.groupBy("chunk")
        .cogroup(replies.groupBy("chunk"))
        .applyInArrow(lambda a, b: score(a, b), output_schema)
    )
    scored = scored.toDF(*docs.columns, scores_col)
    return scored.withColumns(
        {
            name: F.col(scores_col)[name]
            for name in output_schema[scores_col].dataType.names
        }
    ).drop(scores_col)


def _estimate_num_shards(text_bytes: int | None, order: int) -> int:
    """Estimate the shard count, assuming one new n-gram of each length per eight bytes of text."""
    return 1 + (text_bytes or 0) * max(order - 1, 1) // (8 * SHARD_GRAMS)


def _split_by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, list[slice]]:
    """Range-partition sorted keys, returning the shard ids and each shard's slice of ``keys``."""
    shard_ids = (keys >> 32) * shards >> 32
    return shard_ids[run_starts(shard_ids)], _run_slices(shard_ids)


def _run_slices(values: np.ndarray) -> list[slice]:
    return [
        slice(*bounds)
        for bounds in pairwise([*run_starts(values).tolist(), len(values)])
    ]


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield ``(chunk index, batch slice)`` pairs, with about ``size`` bytes per chunk."""
    total_bytes = 0
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"].fill_null(""), max(size // 8, 1)):
            yield total_bytes // size, batch[row_slice]
            total_bytes += batch[row_slice].nbytes


def _chunk_texts(
    keyed_batches: Iterator[tuple[Hashable, pa.RecordBatch]],
) -> Iterator[tuple[Hashable, pa.Array]]:
    for key, group in groupby(keyed_batches, itemgetter(0)):
        yield key, pa.concat_arrays([batch["text"].fill_null("") for _, batch in group])


def _count_chunk_ngrams(
    order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for _, texts in _chunk_texts(_chunk_batches(batches, CHUNK_BYTES)):
        trie = build_ngram_trie(texts, order)
        nodes = 1 + np.argsort(trie.keys[1:])
        keys, counts, histories = (
            trie.keys[nodes],
            trie.counts[nodes],
            trie.keys[trie.parents[nodes]],
        )
        shard_ids, parts = _split_by_shard(keys, shards)
        yield shard_ids, *zip(
            *(
                (pack_keys(keys[part]), pack(counts[part]), histories[part].tobytes())
                for part in parts
            )
        )


def _merge_shard_counts(packs: pa.Table, min_count: int) -> pa.Table:
    """Merge and prune a shard's partial counts.

    Returns the retained n-grams, then one row per history with its number of continuations in this shard
    (``followers``) and their total count.
    """
    keys = unpack_keys(packs["keys"])
    histories = np.frombuffer(
        b"".join(blob.as_buffer() for blob in packs["histories"]), np.uint64
    )
    unique_indices, counts, _ = _sum_by_key(keys, unpack(packs["counts"], np.int32))
    keep_mask = (counts >= min_count) | (histories[unique_indices] == ROOT)
    keys = keys[unique_indices[keep_mask]]
    histories = histories[unique_indices[keep_mask]]
    counts = counts[keep_mask]
    unique_indices, totals, num_continuations = _sum_by_key(histories, counts)
    gram_rows = keys.view(np.int64), counts, histories == ROOT, np.zeros_like(counts)
    history_rows = (
        histories[unique_indices].view(np.int64),
        totals,
        np.zeros(len(unique_indices), bool),
        num_continuations,
    )
    return pa.table(
        list(map(np.append, gram_rows, history_rows)),
        ["key", "count", "is_word", "followers"],
    )


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a representative index, the summed count and the row count for each distinct key, in ascending order."""
    sort_indices = np.argsort(keys)
    starts = run_starts(keys[sort_indices])
    return (
        sort_indices[starts],
        np.add.reduceat(counts[sort_indices], starts, dtype=np.int64),
        np.diff(starts, append=len(keys)),
    )


def _top_ngrams(grams: DataFrame, limit: int) -> _ModelEntries:
    """Collect at most ``limit`` of the most frequent n-grams, sorted by key."""
    binned = grams.withColumn("level", F.floor(8 * F.log2("count")))
    cumulative_count = (
        F.sum(F.count("*")).over(Window.orderBy(F.desc("level"))).alias("above")
    )
    min_level = (
        binned.groupBy("level")
        .agg(cumulative_count)
        .filter(F.col("above") <= limit)
        .agg(F.min("level"))
        .first()[0]
    )
    return _ModelEntries.of(
        binned.filter(F.col("level") >= F.lit(min_level)).drop("level").toArrow()
    ).by_key()


def _assign_chunk_ids(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    base_id = TaskContext.get().partitionId() << 32
    for chunk_index, batch in _chunk_batches(batches, size):
        yield batch.append_column(
            "chunk", pa.array(np.full(len(batch), base_id + chunk_index))
        )


def _shard_model(shards: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Split model rows by shard and pack them into binary columns."""
    for batch in filter(len, batches):
        keys, counts, spent = _ModelEntries.of(batch).by_key()
        shard_ids, parts = _split_by_shard(keys, shards)
        yield shard_ids, *zip(
            *(
                (pack_keys(keys[part]), pack(counts[part]), pack(spent[part]))
                for part in parts
            )
        )


def _build_lookup_requests(
    order: int, core: Broadcast, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield lookup requests for each segment's n-grams that are missing from the broadcast core.

    A segment is a run of consecutive rows in a chunk, identified by its first row. A chunk is one segment unless its
    file is split across tasks. The root is never in the core, so every segment sends at least one request.
    """

    def iter_segment_batches() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        segment_key = expected_next = None
        for batch in batches:
            chunk_ids = batch["chunk"].to_numpy()
            row_ids = batch["row"].to_numpy()
            starts = np.union1d(
                run_starts(chunk_ids), run_starts(row_ids - np.arange(len(row_ids)))
            ).tolist()
            for start, end in pairwise([*starts, len(batch)]):
                if (chunk_ids[start], row_ids[start]) != expected_next:
                    segment_key = chunk_ids[start], row_ids[start]
                expected_next = chunk_ids[start], row_ids[end - 1] + 1
                yield segment_key, batch[start:end]

    for (chunk_id, row_id), texts in _chunk_texts(iter_segment_batches()):
        keys = np.sort(build_ngram_trie(texts, order).keys)
        keys = keys[find_sorted(core.value.keys, keys) < 0]
        shard_ids, parts = _split_by_shard(keys, shards)
        yield shard_ids, np.full(len(shard_ids), chunk_id), np.full(
            len(shard_ids), row_id
        ), [pack_keys(keys[part]) for part in parts]


def _lookup_counts(requests: pa.Table, packs: pa.Table) -> pa.Table:
    columns = (
        unpack_keys(packs["keys"]),
        unpack(packs["counts"], np.int64),
        unpack(packs["spent"], np.float64),
    )
    entries = _ModelEntries(*columns).by_key()
    replies = [
        list(
            map(
                pack, entries.at(find_sorted(entries.keys, unpack_keys([request_keys])))
            )
        )
        for request_keys in requests["keys"]
    ]
    counts, spent = (
        pa.array([reply[field] for reply in replies], pa.binary()) for field in (0, 1)
    )
    return (
        requests.drop_columns("keys")
        .append_column("counts", counts)
        .append_column("spent", spent)
    )


def _score_chunk(
    model: NgramModel, core: Broadcast, name: str, rows: pa.Table, replies: pa.Table
) -> pa.Table:
    rows, replies = rows.sort_by("row"), replies.sort_by(
        [("row", "ascending"), ("shard", "ascending")]
    )
    texts = rows["text"].combine_chunks().fill_null("")
    segment_ids = replies["row"].to_numpy()
    starts = np.searchsorted(rows["row"].to_numpy(), np.unique(segment_ids)).tolist()
    segments = zip(pairwise([*starts, len(rows)]), _run_slices(segment_ids))
    scores = [
        _score_segment(model, core.value, texts[start:end], replies[reply_slice])
        for (start, end), reply_slice in segments
    ]
    return rows.drop_columns(["chunk", "row"]).append_column(
        name, pa.concat_arrays(scores)
    )


def _score_segment(
    model: NgramModel, core: _ModelEntries, texts: pa.Array, replies: pa.Table
) -> pa.StructArray:
    trie = build_ngram_trie(texts, model.order)
    counts = np.zeros(len(trie.keys))
    spent = np.zeros(len(trie.keys))
    sort_indices = np.argsort(trie.keys)
    core_indices = find_sorted(core.keys, trie.keys[sort_indices])
    counts[sort_indices], spent[sort_indices] = core.at(core_indices)
    requested_nodes = sort_indices[core_indices < 0]
    counts[requested_nodes], spent[requested_nodes] = unpack(
        replies["counts"], np.int64
    ), unpack(replies["spent"], np.float64)
    counts[ROOT], spent[ROOT] = (
        model.n_tokens,
        model.n_tokens - model.discount * model.n_words,
    )
    log_probs = BackoffAutomaton(
        trie, counts, spent, model.discount, model.n_words
    ).traverse(trie.tokens)

    bounds = np.flatnonzero(trie.tokens == END)
    unigram_counts = counts[trie.tokens[1:] + 1]
    unigram_log_probs = np.log10(
        (unigram_counts + 1) / (model.n_tokens + model.n_words + 1)
    )
    sums = [
        np.add.reduceat(values, bounds[:-1])
        for values in (
            (unigram_counts > 0).astype(np.int64),
            unigram_log_probs,
            log_probs,
        )
    ]
    return pa.StructArray.from_arrays(
        [np.diff(bounds), *sums], ["n_tokens", "n_known", "unigram_score", "score"]
    )
