"""Queries that run each corpus operator on a full table, read from ``<folder>/<name>.parquet``."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopline.llm.decontamination import find_benchmark_overlaps
from stopline.llm.language_id import identify_languages, train_language_profiles
from stopline.llm.line_dedup import dedup_lines
from stopline.llm.lm_scoring import score_texts, train_ngrams
from stopline.llm.mixing import mix_sources
from stopline.llm.near_dedup import near_duplicate_classes
from stopline.llm.neighbours import build_index, search
from stopline.llm.secret_scan import (
    SECRET_KINDS,
    FORMAT_KINDS,
    find_secrets,
    frequent_words,
)
from stopline.llm.suffix_dedup import remove_repeats
from stopline.llm.toxicity import score_toxicity, train_toxicity
from stopline.sources.tables import table_path


def read(spark: SparkSession, folder: str, table_name: str = "documents") -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(folder, table_name))


def held_out(n_folds: int, fold: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold. Rows with a null id belong to no fold."""
    return (
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def tiered_weights(sources: Sequence[str | None]) -> list[float]:
    """Return one weight per source, cycling through 5, 2 and 1."""
    return list(islice(cycle([5, 2, 1]), len(sources)))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document for a corpus-sized mix with tiered weights."""
    return mix_sources(read(spark, folder), tiered_weights).documents


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return dedup_lines(read(spark, folder)).select(
        "doc_id", "n_lines", n_removed, "text"
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document removal counts and a digest of the remaining text."""
    return remove_repeats(read(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read(spark, folder, "embeddings")
    return search(build_index(vectors), vectors.filter("vec_id % 100 = 0"), k=10)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's toxicity score and offending sentences, holding out one of five label folds from training."""
    docs = read(spark, folder)
    is_held_out = held_out(5, 0)
    model = train_toxicity(docs, read(spark, folder, "labels").filter(~is_held_out))
    spans = F.transform(
        "offending",
        lambda sentence: F.concat_ws(":", sentence["start"], sentence["end"]),
    )
    offending = F.array_join(spans, ",").alias("offending")
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out, "score", "predicted", offending
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's bigram and unigram log10 probabilities, holding out one of seven folds from training."""
    docs = read(spark, folder).select("doc_id", "text")
    is_held_out = held_out(7, 2)
    model = train_ngrams(docs.filter(~is_held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    baseline = F.col("unigram_score").alias("base_score")
    return score_texts(docs, model).select(
        "doc_id", is_held_out, "n_tokens", "n_known", train_tokens, baseline, "score"
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster id and size."""
    return near_duplicate_classes(read(spark, folder)).select(
        "doc_id", "class_id", "class_size"
    )


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each text's language, holding out one of five folds from training."""
    docs = read(spark, folder)
    is_held_out = held_out(5, 0)
    return identify_languages(
        docs, train_language_profiles(docs.filter(~is_held_out))
    ).select("doc_id", is_held_out, "lang_pred", "score")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each text's secrets as ``kind:start:end``, with counts and a digest of the format-based detections.

    Each span covers the full match, so an assignment's span starts at its key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        span = F.concat_ws(":", kind, start, secret["end"])
        return F.struct(
            start, F.array_position(F.lit(list(SECRET_KINDS)), kind), span.alias("span")
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
        )

    docs = read(spark, folder)
    return find_secrets(docs, frequent_words(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in FORMAT_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*FORMAT_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag benchmark contamination in each text, listing overlaps as ``item_id:first_word:end_word``."""
    spans = F.transform(
        "overlaps",
        lambda x: F.concat_ws(":", x["item_id"], x["first_word"], x["end_word"]),
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    overlaps = F.array_join(spans, ",").alias("overlaps")
    annotated = find_benchmark_overlaps(
        read(spark, folder), read(spark, folder, "benchmark")
    )
    return annotated.select("doc_id", "contaminated", n_items, overlaps)
