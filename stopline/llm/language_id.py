"""Language identification using hyperdimensional profiles (Joshi, Halseth and Kanerva 2016).

Each letter maps to a random vector of +1 and -1. An n-gram is encoded by binding (multiplying) its letter vectors,
each rotated by its distance from the end. Text profiles and language prototypes are built by bundling (summing)
n-gram vectors. The predicted language is the one whose prototype has the highest cosine similarity to the profile.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stopline.llm.batches import (
    Columns,
    map_batches,
    map_slices,
    map_texts,
    sanitized_text,
)
from stopline.llm.words import GOLDEN_RATIO_64, mix64, run_starts

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_NGRAM_SIZE = 3
_LETTER_BITS = 21
_NGRAMS_PER_BATCH = 512
_SPACE = ord(" ")


@dataclass(frozen=True)
class RandomProjection:
    """Encodes n-grams as random vectors. ``dimensions`` must be a multiple of 64; higher values reduce score noise."""

    dimensions: int = 2048
    seed: int = 0

    def letter_signs(self, code_points: np.ndarray) -> np.ndarray:
        """Return each code point's vector as sign bits packed into bytes, where a set bit means -1."""
        letter_seeds = mix64(
            code_points.astype(np.uint64) + np.uint64(self.seed << _LETTER_BITS)
        )
        return mix64(
            letter_seeds[:, None]
            + GOLDEN_RATIO_64 * np.arange(self.dimensions // 64, dtype=np.uint64)
        ).view(np.uint8)

    def gram_vectors(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode packed trigrams (last letter in the low bits) as vectors. Each rotation shifts by eight dimensions."""
        sign_bits = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for rotation in range(_NGRAM_SIZE):
            code_points = ngrams >> rotation * _LETTER_BITS & (1 << _LETTER_BITS) - 1
            sign_bits ^= np.roll(self.letter_signs(code_points), rotation, axis=1)
        return (
            _byte_signs().take(sign_bits, axis=0).reshape(len(ngrams), self.dimensions)
        )

    def bundle(self, counts: NgramCounts, num_groups: int) -> np.ndarray:
        """Build one profile per group, weighting n-grams by rounded sqrt(count) so frequent ones do not dominate."""
        profiles = np.zeros((num_groups, self.dimensions))
        weights = np.rint(np.sqrt(counts.counts))
        for start in range(0, len(counts.grams), _NGRAMS_PER_BATCH):
            ngrams = counts.grams[start : start + _NGRAMS_PER_BATCH]
            entries = slice(
                *np.searchsorted(counts.places, [start, start + _NGRAMS_PER_BATCH])
            )
            weight_matrix = np.zeros((num_groups, len(ngrams)), np.float32)
            weight_matrix[counts.owners[entries], counts.places[entries] - start] = (
                weights[entries]
            )
            profiles += weight_matrix @ self.gram_vectors(ngrams)
        return profiles


class NgramCounts(NamedTuple):
    """Sparse counts sorted by ``places``: ``grams[places[i]]`` occurs ``counts[i]`` times in group ``owners[i]``."""

    grams: np.ndarray
    places: np.ndarray
    owners: np.ndarray
    counts: np.ndarray


class LanguageProfiles(NamedTuple):
    """Sorted ``languages`` and their unit-length ``prototypes``."""

    space: RandomProjection
    languages: list[str]
    prototypes: np.ndarray


def train_language_profiles(
    docs: DataFrame, projection: RandomProjection = RandomProjection()
) -> LanguageProfiles:
    """Train a prototype for each non-null ``lang`` whose texts contain letters. Uses all rows, including duplicates."""

    def count_ngrams_by_language(batch: pa.RecordBatch) -> Columns:
        languages = batch["lang"].dictionary_encode()
        counts = count_ngrams(batch["text"], languages.indices.to_numpy())
        return (
            languages.dictionary.take(counts.owners),
            counts.grams[counts.places],
            counts.counts,
        )

    def build_partial_profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            ngram_indices = np.arange(len(batch))
            counts = NgramCounts(
                batch["gram"].to_numpy(),
                ngram_indices,
                languages.indices.to_numpy(),
                batch["n"].to_numpy(),
            )
            yield languages.dictionary, list(
                projection.bundle(counts, len(languages.dictionary))
            )

    labelled = docs.select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    ).dropna()
    partial_counts = map_slices(
        labelled, count_ngrams_by_language, "lang string, gram long, n long"
    )
    total_counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    partial_profiles = map_batches(
        total_counts, build_partial_profiles, "lang string, part array<double>"
    )
    sums = (
        partial_profiles.select("lang", F.posexplode("part"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
    )
    vectors = sums.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("pos", "value")))["value"]
    )
    languages, values = (
        vectors.orderBy("lang").limit(MAX_LANGUAGES + 1).toArrow().columns
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"There are more than {MAX_LANGUAGES} different values of lang"
        )
    prototypes = pc.list_flatten(values).to_numpy().reshape(-1, projection.dimensions)
    return LanguageProfiles(
        projection, languages.to_pylist(), _l2_normalise(prototypes)
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its cosine similarity, clipped to [0, 1], as ``score``.

    Ties resolve to the first language. If a text has no letters or ``profiles`` has no languages, the result is
    ``und`` with a score of 0. Predictions depend only on the text, so duplicate rows get identical results.
    Input columns are preserved unless an output column has the same name. Empty input produces empty output.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict(texts: pa.Array) -> Columns:
        projection, languages, prototypes = broadcast_profiles.value
        if not languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        counts = count_ngrams(texts, np.arange(len(texts)))
        similarities = np.round(
            _l2_normalise(projection.bundle(counts, len(texts))) @ prototypes.T, 12
        )
        best_indices = np.where(
            np.bincount(counts.owners, minlength=len(texts)),
            similarities.argmax(axis=1),
            len(languages),
        )
        return pa.array([*languages, UNDETERMINED]).take(best_indices), np.clip(
            similarities.max(axis=1), 0, 1
        )

    return map_texts(docs, predict, "lang_pred string, score double")


def count_ngrams(texts: pa.Array, group_ids: np.ndarray) -> NgramCounts:
    """Count letter trigrams per group, after lowercasing and delimiting each run of letters with single spaces."""
    lowered = pc.utf8_lower(texts).to_pylist()
    code_points = np.frombuffer(
        "".join(f" {text}" for text in [*lowered, ""]).encode("utf-32-le"), np.uint32
    )
    row_indices = np.repeat(
        np.arange(len(lowered) + 1, dtype=np.int32),
        [len(text) + 1 for text in [*lowered, ""]],
    )
    is_letter = _letter_lookup_table()[code_points]
    keep_indices = np.flatnonzero(is_letter | np.concatenate([[True], is_letter[:-1]]))
    code_points = np.where(is_letter, code_points, _SPACE)[keep_indices]
    row_indices = row_indices[keep_indices]

    alphabet = np.flatnonzero(np.bincount(code_points))
    symbol_lookup = np.zeros(alphabet[-1] + 1, np.int64)
    symbol_lookup[alphabet] = np.arange(len(alphabet))
    symbols = symbol_lookup[code_points]
    radix = len(alphabet)
    num_groups = int(group_ids.max()) + 1
    keys = (
        (symbols[:-2] * radix + symbols[1:-1]) * radix + symbols[2:]
    ) * num_groups + np.append(group_ids, 0)[row_indices[1:-1]]
    keys = keys[(code_points[1:-1] != _SPACE) | (row_indices[:-2] == row_indices[2:])]
    keys = np.sort(keys.astype(np.int32) if radix**3 * num_groups < 2**31 else keys)

    key_starts = run_starts(keys)
    ngram_codes, ngram_groups = np.divmod(keys[key_starts], num_groups)
    ngram_starts = run_starts(ngram_codes)
    first, middle, last = (
        alphabet[digit]
        for digit in np.unravel_index(ngram_codes[ngram_starts], (radix,) * _NGRAM_SIZE)
    )
    ngram_indices = np.repeat(
        np.arange(len(ngram_starts)), np.diff(ngram_starts, append=len(ngram_codes))
    )
    ngrams = (first << _LETTER_BITS | middle) << _LETTER_BITS | last
    return NgramCounts(
        ngrams, ngram_indices, ngram_groups, np.diff(key_starts, append=len(keys))
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


@cache
def _letter_lookup_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))


@cache
def _byte_signs() -> np.ndarray:
    return 1 - 2 * np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(np.float32)
