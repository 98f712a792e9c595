"""Exact substring deduplication of a corpus (Lee et al. 2022) using distributed prefix doubling.

Suffixes are ranked by their first phrase. Each iteration pairs a suffix's rank with the rank at the end of its ranked
prefix, and sorts the pairs to rank prefixes of twice as many phrases (Manber and Myers 1993). A suffix is discarded
once its rank is unique (Dementiev et al. 2008), and stops growing when another doubling would exceed the threshold.

Only anchors are ranked, about one suffix in fifty. Identical windows have anchors of equal rank, so comparing the bytes
on both sides of tied prefixes identifies the duplicate windows exactly, without relying on window hashes.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from stopline.llm.anchors import anchor_range, find_anchors
from stopline.llm.batches import Columns, map_batches, map_slices
from stopline.llm.tables import annotate, let, stage, text_digest, text_or_empty
from stopline.llm.words import raw_bytes
from stopline.scaling.joins import union_all
from stopline.sources.storage import StageScope, release

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_PREFIX_TYPE = "struct<doubled: int, rank: long>"
_RUNS_SCHEMA = f"text_no long, prefix {_PREFIX_TYPE}, lead int, windows int, first int, flanks binary"
# Texts are cogrouped with their tied suffixes in buckets of 128 texts.
_BUCKET_BITS = 7


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, max_group: int = 1000
) -> DataFrame:
    """Add ``n_bytes``, the maximal ``removed`` spans (``start``, ``end``) and the remaining bytes as ``kept``.

    Texts are compared as UTF-8 bytes. A byte is removed if it lies in a window of ``min_bytes`` that also occurs
    elsewhere, in the same text or another, so every copy of a passage is removed. ``kept`` is binary because a span
    may end inside a character. Null texts are treated as empty. Every row is a document regardless of its id, so
    duplicate rows count as copies of each other.

    ``max_group`` roughly caps the number of tied suffixes a task holds in memory; it never affects the result.
    Other columns are preserved unless an output column has the same name. Empty input returns an empty DataFrame.
    """
    if min_bytes < 4 or max_group < 2:
        raise ValueError(
            "A repeated window has at least 4 bytes, and a group at least 2 suffixes"
        )
    with StageScope() as scope:
        runs = scope.keep(stage(_find_duplicate_runs(docs, min_bytes, max_group)))

    def remove_spans(match: Column) -> dict[str, Column]:
        size = F.octet_length(text_or_empty())
        removed = F.coalesce(match["runs"], F.array().cast(_SPANS_TYPE))
        starts = F.array_prepend(removed["end"], 0)
        ends = F.array_append(removed["start"], size)

        def extract_gaps(content: Column) -> Column:
            return F.zip_with(
                starts, ends, lambda start, end: content.substr(start + 1, end - start)
            )

        kept = F.array_join(
            let(text_or_empty().cast("binary"), extract_gaps).cast("array<string>"), ""
        ).cast("binary")
        return {"n_bytes": size.cast("long"), "removed": removed, "kept": kept}

    return annotate(docs, text_digest(), runs, remove_spans)


def _find_duplicate_runs(docs: DataFrame, window: int, max_group: int) -> DataFrame:
    """Return the spans to remove as ``(digest, runs)``. Identical texts are ranked once and removed in full."""
    eligible = docs.filter(F.octet_length("text") >= window).select(
        text_digest().alias("digest"), "text"
    )
    distinct = eligible.groupBy("digest").agg(
        F.first("text").cast("binary").alias("text"), F.count("*").alias("n")
    )
    texts = stage(
        distinct.withColumns(
            {"text_no": F.monotonically_increasing_id(), "size": F.octet_length("text")}
        )
    )
    spans = _find_repeated_windows(
        _with_flanks(_tied_suffixes(texts, window), texts, window), window, max_group
    )
    full_span = F.array(F.struct(F.lit(0), "size")).cast(_SPANS_TYPE)
    runs = F.when(F.col("n") > 1, full_span).otherwise(F.col("runs")).alias("runs")
    return (
        texts.join(_merge_spans(spans), "text_no", "left")
        .select("digest", runs)
        .dropna()
    )


def _tied_suffixes(texts: DataFrame, window: int) -> DataFrame:
    """Return the anchors still tied at the threshold. ``prefix`` identifies their bytes in ``[start, end)``."""
    schema = "text_no long, start int, end int, doublings int, lead int, windows int, key binary"
    ranked = _rerank(
        map_slices(
            texts.select("text_no", "text"),
            partial(_extract_anchor_phrases, window),
            schema,
        )
    )
    results = []
    for iteration in count():
        finished = ranked.filter(
            (F.col("doublings") == iteration) & (F.col("windows") > 0)
        )
        results.append(
            finished.withColumn(
                "prefix", F.struct(F.lit(iteration), "rank").cast(_PREFIX_TYPE)
            )
        )
        active = ranked.filter(F.col("doublings") > iteration)
        if active.isEmpty():
            return union_all(results)
        successors = ranked.select(
            "text_no",
            F.col("start").alias("end"),
            F.struct("rank", "end").alias("ahead"),
        )
        updates = {
            "key": F.struct("rank", F.col("ahead.rank").alias("next_rank")),
            "end": F.col("ahead.end"),
        }
        pairs = stage(
            active.join(successors.hint("shuffle_hash"), ["text_no", "end"])
            .withColumns(updates)
            .drop("rank", "ahead")
        )
        ranked = _rerank(pairs)
        release(pairs)


def _rerank(suffixes: DataFrame) -> DataFrame:
    """Replace each ``key`` with an order-preserving rank, and drop suffixes whose key is unique."""
    with StageScope() as scope:
        duplicate_keys = stage(
            suffixes.groupBy("key").count().filter("count > 1").select("key")
        )
        ranks = stage(
            duplicate_keys.orderBy("key").withColumn(
                "rank", F.monotonically_increasing_id()
            )
        )
        return scope.keep(
            stage(suffixes.join(ranks.hint("shuffle_hash"), "key").drop("key"))
        )


def _extract_anchor_phrases(window: int, batch: pa.RecordBatch) -> Columns:
    data, offsets = raw_bytes(batch["text"])
    text_idx, starts, ends, *rest = find_anchors(data, offsets, window)
    content = data.tobytes()
    phrases = [content[start:end] for start, end in zip(starts.tolist(), ends.tolist())]
    return (
        batch["text_no"].take(text_idx),
        starts - offsets[text_idx],
        ends - offsets[text_idx],
        *rest,
        phrases,
    )


def _with_flanks(suffixes: DataFrame, texts: DataFrame, window: int) -> DataFrame:
    """Return each suffix's run of ``windows`` from ``first``, with its bytes around the ranked prefix as ``flanks``."""

    def extract_flanks(suffix_table: pa.Table, text_table: pa.Table) -> pa.Table:
        contents = dict(
            zip(text_table["text_no"].to_pylist(), text_table["text"].to_pylist())
        )
        text_ids, starts, ends, leads, windows = (
            suffix_table[name].to_numpy() for name in suffix_cols[:-1]
        )
        bounds = np.column_stack(
            [
                text_ids,
                starts - leads,
                starts,
                ends,
                starts - leads + windows - 1 + window,
            ]
        ).tolist()
        flanks = [
            contents[text_id][first:start] + contents[text_id][end:last]
            for text_id, first, start, end, last in bounds
        ]
        runs = suffix_table.select(
            ["text_no", "prefix", "lead", "windows"]
        ).append_column("first", pa.array(starts - leads))
        return runs.append_column("flanks", pa.array(flanks, pa.binary()))

    def group_by_bucket(df: DataFrame, *columns: str) -> GroupedData:
        return df.select(
            *columns, F.shiftright("text_no", _BUCKET_BITS).alias("shelf")
        ).groupBy("shelf")

    suffix_cols = "text_no", "start", "end", "lead", "windows", "prefix"
    return (
        group_by_bucket(suffixes, *suffix_cols)
        .cogroup(group_by_bucket(texts, "text_no", "text"))
        .applyInArrow(extract_flanks, _RUNS_SCHEMA)
    )


def _find_repeated_windows(runs: DataFrame, window: int, max_group: int) -> DataFrame:
    """Return the byte spans covered by duplicate windows as ``(text_no, start, end)``.

    Each group is compared within a task, and oversized groups are salted into parts. Each part passes one copy of
    every distinct run to the next iteration, which splits them into shorter runs. The windows of a shorter run share
    more bytes, so they fall into smaller groups.
    """
    results, size = [], anchor_range(window)
    while True:
        runs = stage(_split_runs_into_groups(runs, size))
        oversized = stage(
            runs.groupBy("group")
            .agg(F.ceil(F.count("*") / max_group).alias("parts"))
            .filter("parts > 1")
        )
        salt = F.coalesce(1 + F.pmod(F.xxhash64("text_no", "first"), "parts"), F.lit(0))
        salted = runs.join(oversized, "group", "left").withColumn("part", salt)
        sorted_runs = salted.repartition("group", "part").sortWithinPartitions(
            "group", "part"
        )
        rows = sorted_runs.select(
            "group", "part", "text_no", "first", "prefix.*", "lead", "windows", "flanks"
        )
        compared = stage(map_batches(rows, _compare_groups, _RUNS_SCHEMA))
        results.append(compared.filter("flanks is null"))
        if oversized.isEmpty():
            return union_all(results).selectExpr(
                "text_no", "first as start", f"first + windows - 1 + {window} as end"
            )
        runs = compared.filter("flanks is not null")
        size = max(size // 10, 1)


def _split_runs_into_groups(runs: DataFrame, size: int) -> DataFrame:
    """Split runs into bins wherever a window's distance to its anchor is a multiple of ``size``.

    All windows in a bin overlap on a common slice of their flanks. That slice is hashed into the ``group`` key, so
    identical windows always land in the same group.
    """
    lead = F.col("lead")
    windows = F.col("windows")
    flanks = F.col("flanks")
    min_lead = lead - windows + 1
    width = F.octet_length(flanks) - windows + 1
    low, high = F.col("low"), F.col("low") + size - 1
    bin_lead = F.least(lead, high)
    bin_windows = bin_lead - F.greatest(min_lead, low) + 1
    return runs.withColumn(
        "low", F.explode(F.sequence(min_lead - min_lead % size, lead, F.lit(size)))
    ).select(
        F.xxhash64(
            "prefix", low, flanks.substr(lead - low + 1, width - size + 1)
        ).alias("group"),
        "text_no",
        (F.col("first") + lead - bin_lead).alias("first"),
        "prefix",
        bin_lead.alias("lead"),
        bin_windows.alias("windows"),
        flanks.substr(lead - bin_lead + 1, bin_windows - 1 + width).alias("flanks"),
    )


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Yield duplicate runs with null flanks, plus the distinct runs of each salted part with their flanks."""

    def compare_group(salt: int, rows: Iterable[tuple]) -> Iterator[tuple]:
        occurrences = defaultdict(list)
        for row in rows:
            occurrences[row[4:]].append(row[2:4])
        yield from (
            (text_no, None, None, windows, first, None)
            for text_no, first, windows in _repeats_within(occurrences)
        )
        if salt:
            for (*prefix, lead, windows, flanks), [
                (text_no, first),
                *_,
            ] in occurrences.items():
                yield text_no, tuple(prefix), lead, windows, first, flanks

    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy(False).tolist() for column in batch.columns))
    )
    results = (
        run
        for (_, salt), group in groupby(rows, itemgetter(0, 1))
        for run in compare_group(salt, group)
    )
    while chunk := list(islice(results, 10_000)):
        yield list(zip(*chunk))


def _repeats_within(
    occurrences: dict[tuple, list[tuple]],
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(text_no, first, windows)`` for each run of duplicate windows, given each distinct run's positions."""
    if all(len(positions) > 1 for positions in occurrences.values()):
        yield from (
            (*position, variant[3])
            for variant, positions in occurrences.items()
            for position in positions
        )
    elif len(occurrences) > 1:
        keys_per_variant = [_window_keys(*variant) for variant in occurrences]
        key_counts = Counter(key for keys in keys_per_variant for key in keys)
        for positions, keys in zip(occurrences.values(), keys_per_variant):
            offset = 0
            for is_duplicate, run in groupby(
                [key_counts[key] + len(positions) > 2 for key in keys]
            ):
                length = len(list(run))
                yield from (
                    (text_no, first + offset, length)
                    for text_no, first in positions
                    if is_duplicate
                )
                offset += length


def _window_keys(
    doublings: int, rank: int, lead: int, windows: int, flanks: bytes
) -> list[tuple]:
    width = len(flanks) - windows + 1
    return [
        (doublings, rank, lead - offset, flanks[offset : offset + width])
        for offset in range(windows)
    ]


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans into a sorted ``runs`` array."""
    window_spec = Window.partitionBy("text_no").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    marked = spans.withColumn(
        "opens",
        F.when(F.coalesce(F.col("start") > prev_max_end, F.lit(True)), F.col("start")),
    )
    runs = marked.withColumn("start", F.max("opens").over(window_spec)).groupBy(
        "text_no", "start"
    )
    runs = runs.agg(F.max("end").alias("end"))
    return runs.groupBy("text_no").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("runs")
    )
