"""Streaming sources: Kafka topics and Parquet landing directories."""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession

from stopline.schemas import TABLE_SCHEMAS
from stopline.sources.storage import Location

DEFAULT_BATCH_LIMIT = 10
_KAFKA_SCHEME = "kafka://"


def parse_kafka_address(address: str) -> tuple[str, str] | None:
    """Parse ``kafka://host:port,host:port/topic`` into servers and topic. Return None for a non-Kafka address."""
    if not address.startswith(_KAFKA_SCHEME):
        return None
    servers, _, topic = address.removeprefix(_KAFKA_SCHEME).partition("/")
    if not (servers and topic):
        raise ValueError(f"Expected kafka://servers/topic but got {address}")
    return servers, topic


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int = 64 << 20,
) -> DataFrame:
    """Stream the Parquet files under ``folder`` with the schema of table ``name``, oldest file first.

    Micro-batches are limited to ``files_per_batch`` if set, otherwise to ``bytes_per_batch`` (at least one file).
    """
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": bytes_per_batch}
    )
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**rate_limit, recursiveFileLookup=True)
        .parquet(str(folder))
    )


def read_frame_stream(
    spark: SparkSession,
    source: str,
    batch_limit: int = DEFAULT_BATCH_LIMIT,
    **kafka_options: str,
) -> DataFrame:
    """Stream frame messages from a ``kafka://`` address or a directory.

    ``batch_limit`` caps each micro-batch, in records for Kafka and in MiB for a directory. A new Kafka query starts
    at the latest offsets and requires the Spark Kafka connector on the classpath.
    """
    if not (address := parse_kafka_address(str(source))):
        return read_table_stream(
            spark, source, "frame_messages", bytes_per_batch=batch_limit << 20
        )
    servers, topic = address
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "maxOffsetsPerTrigger": batch_limit,
    }
    return from_kafka_columns(
        spark.readStream.format("kafka").options(**{**options, **kafka_options}).load()
    )


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the ``frame_messages`` schema."""
    return records.selectExpr(
        "key as msg_key",
        "value as msg_value",
        "partition as msg_partition",
        "offset as msg_offset",
        "timestamp as arrived_at",
    )


def stamp_in_order(folder: Location) -> None:
    """Set increasing modification times on a sorted table's files so that a stream reads them in order."""
    sorted_files = sorted(
        folder.names("part-"),
        key=lambda name: [int(number) for number in re.findall(r"\d+", name)],
    )
    for epoch_millis, name in enumerate(sorted_files, time.time_ns() // 1_000_000):
        (folder / name).set_modified(epoch_millis)
