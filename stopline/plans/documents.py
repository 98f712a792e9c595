"""Queries on the stored violation documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stopline.jobs import documents as jobs
from stopline.operators import dashboard, documents, offences, tickets
from stopline.sources.storage import scratch_path
from stopline.sources.tables import read_table

_CONTENT_DIGEST = (
    "bigint(octet_length(content)) as n_bytes",
    "sha2(content, 256) as content_sha256",
)


def violation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's summary metrics."""
    return dashboard.violation_stats(_read_docs(spark, data_dir))


def recent_violations(
    spark: SparkSession, data_dir: str, limit: int = dashboard.FEED_LENGTH
) -> DataFrame:
    """Return the most recent documents, without their snapshots. A limit of 0 returns all."""
    return dashboard.get_recent_violations(_read_docs(spark, data_dir), limit)


def recent_violation_cards(
    spark: SparkSession, data_dir: str, limit: int = dashboard.FEED_LENGTH
) -> DataFrame:
    """Format the most recent documents as display cards for the dashboard feed."""
    return dashboard.build_violation_cards(recent_violations(spark, data_dir, limit))


def penalty_notices(
    spark: SparkSession, data_dir: str, ids: Sequence[str] | None = None
) -> DataFrame:
    """Return the printable notice fields, including fine and evidence, for the given documents (default: all)."""
    return jobs.issue_notices(
        _read_docs(spark, data_dir), scratch_path(spark, "notices"), ids
    )


def assess_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the tariff to all documents and total the fines by camera, by group and overall."""
    return tickets.assess_fines(
        _read_docs(spark, data_dir), read_table(spark, data_dir, "cameras")
    )


def lookup_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full documents for all crops that were resubmitted for OCR."""
    crop_ids = read_table(spark, data_dir, "ocr_candidates").select("crop_id")
    return documents.lookup_violations(_read_docs(spark, data_dir), crop_ids)


def export_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every snapshot and return its file name, size and SHA-256 digest."""
    exported = jobs.export_snapshots(
        _read_docs(spark, data_dir), scratch_path(spark, "snapshots")
    )
    return exported.selectExpr(
        "violation_id", "camera_id", "file_name", *_CONTENT_DIGEST
    )


def normalize_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the documents' epoch and string times to timestamps and display formats."""
    return documents.normalize_times(_read_docs(spark, data_dir))


def violation_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize documents into incidents so that each crossing is fined only once."""
    return offences.violation_incidents(_read_docs(spark, data_dir))


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plates with repeated offences and their highest offence count in any seven-day window."""
    return offences.repeat_offenders(_read_docs(spark, data_dir))


def approx_distinct_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct offending plates per day, per week and overall."""
    return offences.approx_distinct_plates(_read_docs(spark, data_dir))


def detection_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each camera's latency quantiles from frame to stored document, against the two-second target."""
    return dashboard.compute_latency_quantiles(_read_docs(spark, data_dir))


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the document store with the registry, by camera and day."""
    return offences.reconcile_stores(
        _read_docs(spark, data_dir), read_table(spark, data_dir, "violations")
    )


def _read_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "violation_docs")
