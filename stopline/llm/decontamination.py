"""Detect benchmark passages in training documents, allowing for word substitutions.

A spaced seed (Ma, Tromp and Li 2002) hashes the words at a mask's 1 positions and ignores those at its 0 positions.
A matching seed aligns a document with a benchmark item, and the surrounding words are compared to verify the match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopline.llm.batches import Columns, map_batches, map_slices, sanitized_text
from stopline.llm.tables import annotate, document_key, stage, unique_column_name
from stopline.llm.words import GOLDEN_RATIO_64, tokenize_alphanumeric
from stopline.sources.storage import StageScope

_MAX_PREFILTER_BITS = 29
_PREFILTER_PAGE_BITS = 18
_SEEDS_SCHEMA = "seed long, position long, around array<long>"
_DOC_KEY_TYPE = "struct<unnamed: boolean, doc_id: long, content: long>"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    The masks must be lossless: for any placement of the substitutions, at least one mask must still match.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111111", "1110010111", "10101110011")

    def __post_init__(self) -> None:
        if self.window > 32:
            raise ValueError("A window has at most 32 words")
        placements = [
            {shift + i for i in offsets}
            for offsets in self.ones()
            for shift in range(self.window - offsets[-1])
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(replaced) for seed in placements):
                raise ValueError(
                    f"The masks would miss an overlap with substitutions at {replaced}"
                )

    def ones(self) -> list[list[int]]:
        return [
            [offset for offset, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted matching ``item_ids`` and the ``overlaps`` spans to each document.

    ``benchmark`` must have ``item_id`` and ``text``. Words are lowercased alphanumeric runs. Each overlap holds an
    item ID and the document span covered by its verified seeds, from ``first_word`` (zero-based) to ``end_word``
    (exclusive). Positions outside either text count as substitutions. Items too short to match that way must appear
    in full, and items shorter than every mask are ignored as common phrases. Null and empty texts never match.
    Duplicate items count once, items with a null ID still flag documents, and duplicate documents each get the result.
    Input columns are preserved unless an output column has the same name. Empty input produces empty output.
    """
    with StageScope() as scope:
        overlaps_df = scope.keep(stage(_find_overlaps(docs, benchmark, rule)))

    def build_output_columns(row: Column) -> dict[str, Column]:
        overlaps = F.coalesce(row["overlaps"], F.array())
        item_ids = F.array_distinct(
            F.transform(overlaps, lambda overlap: overlap["item_id"])
        )
        return {
            "contaminated": row.isNotNull(),
            "item_ids": item_ids,
            "overlaps": overlaps,
        }

    return annotate(docs, document_key(), overlaps_df, build_output_columns)


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the documents that ``find_benchmark_overlaps`` would flag, preserving the input schema."""
    with StageScope() as scope:
        contaminated_df = scope.keep(
            stage(
                _find_overlaps(docs, benchmark, rule).select(
                    "doc", F.lit(True).alias("leaks")
                )
            )
        )
    clean_col = unique_column_name(docs, "clean")
    return (
        annotate(
            docs, document_key(), contaminated_df, lambda row: {clean_col: row.isNull()}
        )
        .filter(clean_col)
        .drop(clean_col)
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    items = benchmark.select(
        F.col("item_id").cast("long"), sanitized_text().alias("text")
    ).distinct()
    item_seeds = stage(
        map_slices(
            items,
            partial(_extract_seeds, rule, None),
            f"item_id long, item_words long, {_SEEDS_SCHEMA}",
        )
    )
    prefilter = docs.sparkSession.sparkContext.broadcast(_build_prefilter(item_seeds))
    texts = docs.select(document_key().alias("doc"), sanitized_text().alias("text"))
    doc_seeds = map_slices(
        texts,
        partial(_extract_seeds, rule, prefilter),
        f"doc {_DOC_KEY_TYPE}, doc_words long, {_SEEDS_SCHEMA}",
    )

    candidates = doc_seeds.join(
        item_seeds.withColumnsRenamed(
            {"position": "item_position", "around": "expected"}
        ),
        "seed",
    )
    seed_span = F.lit([offsets[-1] + 1 for offsets in rule.ones()])[
        F.col("seed").bitwiseAND(255).cast("int")
    ]
    alignments = (
        candidates.filter(_has_matching_window(rule))
        .groupBy("doc", "item_id", F.col("position") - F.col("item_position"))
        .agg(
            F.min("position").alias("first_word"),
            F.max(F.col("position") + seed_span).alias("end_word"),
        )
    )
    overlaps = F.sort_array(
        F.collect_set(F.struct("item_id", "first_word", "end_word"))
    )
    return alignments.groupBy("doc").agg(overlaps.alias("overlaps"))


def _extract_seeds(
    rule: OverlapRule, sieve: Broadcast | None, batch: pa.RecordBatch
) -> Columns:
    """Extract the seeds that pass the optional prefilter ``sieve``, along with the keys of their context words.

    Context positions outside the text are 0. The low byte of each seed stores its mask index.
    """
    words = tokenize_alphanumeric(batch["text"])
    radius = rule.window - 1
    row_indices = words.owners()
    keys = np.pad(words.keys(), (0, rule.window))
    remaining_words = words.bounds[row_indices + 1] - np.arange(len(row_indices))
    seeds, positions = [], []
    for mask_index, offsets in enumerate(rule.ones()):
        hashes = np.zeros(len(row_indices), np.uint64)
        for offset in offsets:
            hashes += keys[offset : offset + len(row_indices)]
            hashes *= GOLDEN_RATIO_64
        is_candidate = remaining_words > offsets[-1]
        if sieve is not None:
            slots = (hashes >> 65 - (8 * len(sieve.value)).bit_length()).view(np.int64)
            is_candidate &= (
                sieve.value[slots >> 3] >> (slots & 7).astype(np.uint8) & 1
            ).view(bool)
        positions.append(np.flatnonzero(is_candidate))
        seeds.append(hashes[positions[-1]] >> 8 << 8 | mask_index)
    positions = np.concatenate(positions)
    seed_rows = row_indices[positions]
    context_indices = positions[:, None] + np.arange(-radius, radius + 1)
    starts = words.bounds[seed_rows]
    ends = words.bounds[seed_rows + 1]
    context_keys = np.where(
        (context_indices >= starts[:, None]) & (context_indices < ends[:, None]),
        keys[context_indices],
        0,
    ).view(np.int64)
    contexts = pa.FixedSizeListArray.from_arrays(context_keys.ravel(), 2 * radius + 1)
    return (
        batch.column(0).take(seed_rows),
        ends - starts,
        np.concatenate(seeds).view(np.int64),
        positions - starts,
        contexts,
    )


def _build_prefilter(seeds: DataFrame) -> np.ndarray:
    """Build a bitset of seed prefixes (at most 64 MiB), used only to prune non-matching seeds before the join."""
    prefix_bits = min(
        max(seeds.count().bit_length() + 12, _PREFILTER_PAGE_BITS), _MAX_PREFILTER_BITS
    )
    slots = seeds.select(F.shiftrightunsigned("seed", 64 - prefix_bits).alias("slot"))
    slots_by_page = slots.groupBy(F.shiftright("slot", _PREFILTER_PAGE_BITS)).agg(
        F.collect_set("slot")
    )

    def build_page_bitsets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for page, page_slots in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            page_bits = np.zeros(1 << _PREFILTER_PAGE_BITS, bool)
            page_bits[page_slots.values.to_numpy() % len(page_bits)] = True
            yield [page.as_py()], [np.packbits(page_bits, bitorder="little").tobytes()]

    prefilter = np.zeros(
        (1 << prefix_bits - _PREFILTER_PAGE_BITS, 1 << _PREFILTER_PAGE_BITS - 3),
        np.uint8,
    )
    for page, page_bits in map_batches(
        slots_by_page, build_page_bitsets, "page long, marks binary"
    ).collect():
        prefilter[page] = np.frombuffer(page_bits, np.uint8)
    return prefilter.ravel()


def _has_matching_window(rule: OverlapRule) -> Column:
    """Check whether any window containing the seed's first word has enough matching words."""
    match_flags = F.zip_with(
        "around",
        "expected",
        lambda word, expected: ((word == expected) & (word != 0)).cast("long"),
    )
    min_matches = F.least(F.lit(rule.window - rule.substitutions), F.col("item_words"))

    def max_window_matches(match_bits: Column) -> Column:
        windows = (
            F.shiftright(match_bits, shift).bitwiseAND((1 << rule.window) - 1)
            for shift in range(rule.window)
        )
        return F.array_max(F.array(*map(F.bit_count, windows)))

    return (
        F.aggregate(
            match_flags,
            F.lit(0).cast("long"),
            lambda acc, bit: acc * 2 + bit,
            max_window_matches,
        )
        >= min_matches
    )
