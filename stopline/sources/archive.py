"""Deduplicated archive of topic records, partitioned by UTC arrival date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopline.functions.times import utc_date
from stopline.schemas import RECORD_KEY, TABLE_SCHEMAS
from stopline.sources.sinks import append_new_rows, read_appended

_RECORD_COLUMNS = ["msg_key", "msg_value", *RECORD_KEY, "arrived_at"]
_ARCHIVE_SCHEMA = f"{TABLE_SCHEMAS['frame_messages']}, arrival_date date"


def archive_records(records: DataFrame, archive: str, *extra_cols: str) -> int:
    """Append records that are not already archived and return the number appended."""
    with_date = records.select(
        *_RECORD_COLUMNS, *extra_cols, utc_date("arrived_at").alias("arrival_date")
    )
    return append_new_rows(with_date, archive, RECORD_KEY, "arrival_date")


def archive_rejects(validated_records: DataFrame, rejects: str) -> int:
    """Archive records that have a rejection ``reason``, preserving their original bytes."""
    return archive_records(
        validated_records.filter("reason is not null"), rejects, "camera_id", "reason"
    )


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read all archived records. Filtering on ``arrival_date`` prunes partitions."""
    return read_appended(spark, archive, _ARCHIVE_SCHEMA)


def read_rejects(spark: SparkSession, rejects: str) -> DataFrame:
    """Read all rejected records with their ``camera_id`` and rejection ``reason``."""
    return read_appended(
        spark, rejects, f"{_ARCHIVE_SCHEMA}, camera_id string, reason string"
    )


def archive_contents(spark: SparkSession, archive: str) -> DataFrame:
    """Return the record count, offset range and payload size per topic partition and arrival date."""
    return (
        read_archive(spark, archive)
        .groupBy("msg_partition", "arrival_date")
        .agg(
            F.count("*").alias("n_records"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.expr("sum(coalesce(octet_length(msg_value), 0)) as value_bytes"),
        )
    )
