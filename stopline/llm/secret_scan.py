"""Detect secrets in text by matching known formats and estimating the guess cost of values in credential contexts."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stopline.llm.batches import Columns, map_texts
from stopline.llm.guess_cost import (
    COMMON_PASSWORDS,
    MAX_PATTERN_LENGTH,
    Segment,
    min_cost_segmentation,
    total_cost,
)

FORMAT_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*FORMAT_KINDS, "strong", "weak")
STRONG_COST_THRESHOLD = 8.0
MAX_DICTIONARY_SIZE = 1_000_000

_FLAGS = re.ASCII | re.IGNORECASE
# One (pattern, minimum secret length) pair per format. The last capture group is the secret.
_FORMAT_RULES = (
    (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            _FLAGS,
        ),
        6,
    ),
    (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    (re.compile(r"([0-9a-f]{24,})"), 24),
)
# Credential contexts: assignments, command-line options, URL userinfo, headers and prose.
_KEYWORD_PATTERN = r"pass(?:word|wd|phrase|code)|pwd|secret|token|(?:api|access|secret|private)[_-]?key|credentials?"
_CONTEXT_PATTERN = re.compile(
    rf"""(?:(?:{_KEYWORD_PATTERN})["']?[ \t]*(?::=|=>|[:=])[ \t]*|--(?:{_KEYWORD_PATTERN})[ ]+)
         (?:"(?P<double>[^"\n]{{4,}})"|'(?P<single>[^'\n]{{4,}})'|["']?(?P<bare>[^\s"'`,;]{{4,}}))
       |://[^\s:/@]+:(?P<url>[^\s/@]{{4,}})@
       |(?:bearer|(?:{_KEYWORD_PATTERN})[ ]+(?:is|was))[ ]+["']?(?P<said>[^\s"'`,;]{{6,}})""",
    _FLAGS | re.VERBOSE,
)
_PREFILTER_PATTERN = rf"(?i:{_KEYWORD_PATTERN}|bearer)|://[^/@]*@|AKIA|[0-9a-f]{{24}}"
_PLACEHOLDER_PATTERN = re.compile(
    r"\$[A-Z_]+|\$?\{.*\}|<.*>|%.*%|%\(\w+\)s|[\w.]+[(\[][\w()\[\]]*|(?i:null|none|true|false)"
)
_SECRETS_TYPE = "array<struct<kind: string, start: long, end: long, cost: double, patterns: array<string>, match_start: long>>"


def frequent_words(docs: DataFrame, size: int = 30_000) -> list[str]:
    """Return the top ``size`` words in the corpus by descending frequency, for use as an attacker's dictionary."""
    if size > MAX_DICTIONARY_SIZE:
        raise ValueError(f"A dictionary has at most {MAX_DICTIONARY_SIZE} words")
    raw_counts = (
        docs.select(F.explode(F.split("text", r"\P{L}+")).alias("word"))
        .groupBy("word")
        .count()
    )
    words = raw_counts.filter(F.length("word").between(3, MAX_PATTERN_LENGTH)).groupBy(
        F.lower("word").alias("word")
    )
    top_words = (
        words.agg(F.sum("count").alias("count"))
        .orderBy(F.desc("count"), "word")
        .limit(size)
    )
    return top_words.toArrow()["word"].to_pylist()


def find_secrets(docs: DataFrame, dictionary: Sequence[str] = ()) -> DataFrame:
    """Add a ``secrets`` array to each document, sorted by ``start``, then by ``kind`` in ``SECRET_KINDS`` order.

    ``start`` and ``end`` are code point offsets. Three kinds are detected by format: simple assignment values, cloud
    access keys and long hexadecimal strings. In addition, each value in a credential context is reported with its
    guess ``cost`` and the ``patterns`` used to estimate it. It is ``strong`` if it takes at least 10^8 guesses and
    ``weak`` otherwise; placeholders, masks such as ``xxxxxx`` and ordinary words are skipped. Spans of different kinds
    may overlap. A single-line quoted value is captured in full, regardless of length. ``match_start`` is the offset
    of the key name for simple assignments and equals ``start`` for all other kinds.

    Null and empty texts have no secrets. Only the text is read, so duplicate rows get identical results.
    Other columns are preserved unless an output column has the same name. Empty input produces an empty result.
    """
    words = dict.fromkeys([*COMMON_PASSWORDS, *dictionary])
    ranks_bc = docs.sparkSession.sparkContext.broadcast(
        {word: rank for rank, word in enumerate(words, 1)}
    )

    def scan_batch(texts: pa.Array) -> Columns:
        results = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
            text = texts[row].as_py()
            secrets = [
                *_detect_by_format(text),
                *_detect_by_guess_cost(text, ranks_bc.value),
            ]
            results[row] = sorted(
                secrets, key=lambda secret: (secret[1], SECRET_KINDS.index(secret[0]))
            )
        return [results]

    return map_texts(docs, scan_batch, f"secrets {_SECRETS_TYPE}")


def redacted_text(replacement: str = "[SECRET]") -> Column:
    """Redact ``text`` in ``find_secrets`` output, using one ``replacement`` per group of overlapping secrets."""

    def redact_span(acc: Column, secret: Column) -> Column:
        part = F.concat(
            F.col("text").substr(acc["end"] + 1, secret["start"] - acc["end"]),
            F.lit(replacement),
        )
        parts = F.when(
            secret["start"] >= acc["end"], F.array_append(acc["parts"], part)
        ).otherwise(acc["parts"])
        return F.struct(
            parts.alias("parts"), F.greatest(acc["end"], secret["end"]).alias("end")
        )

    def finish(acc: Column) -> Column:
        return F.concat(
            F.array_join(acc["parts"], ""), F.substr("text", acc["end"] + 1)
        )

    initial = F.struct(
        F.array().cast("array<string>").alias("parts"),
        F.lit(0).cast("long").alias("end"),
    )
    return F.aggregate("secrets", initial, redact_span, finish)


def _detect_by_format(text: str) -> Iterator[tuple]:
    for kind, (pattern, min_length) in zip(FORMAT_KINDS, _FORMAT_RULES):
        for match in pattern.finditer(text):
            start, end = match.span(pattern.groups)
            if end - start >= min_length:
                yield kind, start, end, None, None, match.start()


def _detect_by_guess_cost(
    text: str, ranks: Mapping[str, int], offset: int = 0
) -> Iterator[tuple]:
    for match in _CONTEXT_PATTERN.finditer(text):
        group_name = match.lastgroup
        value = (
            match[group_name].rstrip(".")
            if group_name in ("bare", "said")
            else match[group_name]
        )
        start = offset + match.start(group_name)
        if not value or _PLACEHOLDER_PATTERN.fullmatch(value):
            # Quoted JSON or XML matches the placeholder pattern but may contain nested credentials.
            if '"' in value or "'" in value:
                yield from _detect_by_guess_cost(value, ranks, start)
            continue
        segments = min_cost_segmentation(value, ranks)
        if value.lower() in COMMON_PASSWORDS or not _is_false_positive(
            value, segments, in_prose=group_name == "said"
        ):
            cost = total_cost(segments)
            patterns = [segment.pattern for segment in segments]
            yield (
                "strong" if cost >= STRONG_COST_THRESHOLD else "weak"
            ), start, start + len(value), cost, patterns, start


def _is_false_positive(value: str, segments: list[Segment], in_prose: bool) -> bool:
    """Return whether a value is a mask or an ordinary word.

    In prose, any lowercase or capitalized alphabetic value is treated as a word.
    """
    is_single_word = [segment.pattern for segment in segments] == ["word"]
    return len(set(value)) == 1 or (
        value.isalpha() and (is_single_word or (in_prose and value[1:].islower()))
    )
