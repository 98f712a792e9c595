"""Helpers for document tables that use only native DataFrame operations."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stopline.sources.storage import materialize

_SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
}
_STAGE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    **_SMALL_BATCHES,
}
# Intermediate tables are mostly hashes and offsets, which do not benefit from dictionary encoding.
_STAGE_FORMAT = {"compression": "zstd", "parquet.enable.dictionary": False}


def stage(table: DataFrame, **options: object) -> DataFrame:
    """Materialize a table as compressed Parquet in small batches, and clean up its shuffle files immediately.

    A job with several corpus-sized steps then needs disk space only for its largest step, not for all of them.
    ``options`` are passed to the Parquet writer.
    """
    conf = table.sparkSession.conf
    original_values = {name: conf.get(name, None) for name in _STAGE_SETTINGS}
    try:
        for name, value in _STAGE_SETTINGS.items():
            conf.set(name, value)
        return materialize(table, **_STAGE_FORMAT | options)
    finally:
        for name, value in original_values.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def configure_small_batches(spark: SparkSession) -> None:
    """Set small Parquet reader and Arrow batch sizes, unless the session already configures them.

    Arrow batches are allocated off-heap, and an executor retains the memory of its largest batch for all later steps.
    """
    for name, value in _SMALL_BATCHES.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_digest() -> Column:
    """Return the first 16 bytes of the SHA-256 hash of a document's text."""
    return F.unhex(F.sha2(text_or_empty(), 256)).substr(1, 16)


def document_key() -> Column:
    """Return a key that sorts by id, nulls last, and disambiguates null or duplicate ids with a text hash."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("content"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` only once however often it is referenced."""
    return F.transform(F.array(value), body)[0]


def unique_column_name(table: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing = {column.lower() for column in table.columns}
    while name in existing:
        name += "_"
    return name


def annotate(
    docs: DataFrame,
    key: Column,
    annotations: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``annotations`` to the documents and set the columns returned by ``build_columns``.

    The first column of ``annotations`` must be unique and is joined on ``key``. ``build_columns`` receives the other
    columns as a struct, or null if there is no match. Temporary columns never collide with those of ``docs``.
    """
    key_col = unique_column_name(docs, "key")
    match_col = unique_column_name(docs, "found")
    lookup = annotations.select(
        F.col(annotations.columns[0]).alias(key_col),
        F.struct(*annotations.columns[1:]).alias(match_col),
    )
    joined = docs.withColumn(key_col, key).join(lookup, key_col, "left")
    return joined.withColumns(dict(build_columns(F.col(match_col)))).drop(
        key_col, match_col
    )
