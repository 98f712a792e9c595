"""Streaming jobs for the frame topic: archiving, quarantining invalid records, and monitoring camera feeds.

A redelivered record keeps its original arrival time. These jobs therefore deduplicate against that date's
partition of their output table, no matter how late the record arrives, and avoid unbounded state.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stopline.functions.times import utc_date
from stopline.imaging.codec import Decoder
from stopline.operators.messages import (
    sessionize_feeds,
    aggregate_feed_spans,
    merge_feed_spans,
    parse_frame_messages,
    quarantine_frames,
)
from stopline.scaling.tasks import repartition_across_cores
from stopline.schemas import RECORD_KEY
from stopline.session import run_concurrently
from stopline.sources.archive import archive_records, archive_rejects
from stopline.sources.sinks import TableLayout, append_new_rows, partition_dir_name
from stopline.sources.storage import Location, cached
from stopline.sources.streams import parse_kafka_address
from stopline.sources.summaries import SummarisedFolder, read_with_summaries
from stopline.streaming.batches import start_foreach_batch

_PARTITION_COLUMN = "arrival_date"


def start_archive(
    records: DataFrame, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Archive every record exactly once and unchanged, so that footage can be replayed later."""
    return start_foreach_batch(
        records, lambda batch, _: archive_records(batch, target), checkpoint, every
    )


def start_quarantine(
    records: DataFrame,
    cameras: DataFrame,
    accepted: str,
    rejects: str,
    checkpoint: str,
    every: str | None = None,
    decoder: Decoder | None = None,
) -> StreamingQuery:
    """Split the topic into an archive of valid records and a table of rejected records with their reasons."""

    def route_batch(batch: DataFrame, _: int) -> None:
        with cached(batch):
            batch.count()
            run_concurrently(
                batch.sparkSession,
                lambda: archive_rejects(batch, rejects),
                lambda: archive_records(batch.filter("reason is null"), accepted),
            )

    validated = quarantine_frames(
        parse_frame_messages(repartition_across_cores(records)), cameras, decoder
    )
    return start_foreach_batch(
        validated.select(*records.columns, "camera_id", "reason"),
        route_batch,
        checkpoint,
        every,
    )


def start_feed_watch(
    records: DataFrame, target: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Log each camera's arrival times in a narrow table, and aggregate them into spans for ``read_feed_sessions``."""

    def record_arrivals(batch: DataFrame, _: int) -> None:
        with cached(batch):
            append_new_rows(batch, target, RECORD_KEY, _PARTITION_COLUMN)
            for (day,) in batch.select(_PARTITION_COLUMN).distinct().collect():
                summaries = _span_summaries(
                    Location(batch.sparkSession, target)
                    / partition_dir_name(_PARTITION_COLUMN, day)
                )
                summaries.catch_up(
                    partial(_read_spans, batch.sparkSession), merge_feed_spans
                )

    messages = parse_frame_messages(records).filter("camera_id is not null")
    arrivals = messages.select(
        *RECORD_KEY,
        "camera_id",
        "arrived_at",
        utc_date("arrived_at").alias(_PARTITION_COLUMN),
    )
    return start_foreach_batch(arrivals, record_arrivals, checkpoint, every)


def read_feed_sessions(
    spark: SparkSession, target: str, since: str | None = None
) -> DataFrame:
    """Read full feed sessions, optionally only those that end on or after the date ``since``.

    A late record fills the gap it left in its session.
    """
    table = Location(spark, target)
    summaries = [
        _span_summaries(table / day)
        for day in TableLayout.of(table, _PARTITION_COLUMN).days
    ]
    sessions = sessionize_feeds(
        read_with_summaries(summaries, partial(_read_spans, spark))
    )
    return sessions if since is None else sessions.filter(utc_date("last_at") >= since)


def start_kafka_forwarding(
    records: DataFrame, address: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Forward a record stream to a ``kafka://`` address, preserving per-camera order. Delivery is at least once."""
    if not (parsed := parse_kafka_address(address)):
        raise ValueError(f"Expected kafka://servers/topic but got {address}")
    options = dict(zip(("kafka.bootstrap.servers", "topic"), parsed))

    def send_batch(batch: DataFrame, _: int) -> None:
        ordered = batch.repartition("msg_key").sortWithinPartitions("msg_offset")
        ordered.selectExpr("msg_key as key", "msg_value as value").write.format(
            "kafka"
        ).options(**options).save()

    return start_foreach_batch(records, send_batch, checkpoint, every)


def _span_summaries(partition_dir: Location) -> SummarisedFolder:
    return SummarisedFolder(
        partition_dir, "spans", TableLayout.of(partition_dir, _PARTITION_COLUMN).files
    )


def _read_spans(spark: SparkSession, paths: list[str]) -> DataFrame:
    return aggregate_feed_spans(
        spark.read.schema("camera_id string, arrived_at timestamp").parquet(*paths)
    )
