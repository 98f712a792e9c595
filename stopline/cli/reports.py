"""CLI reporting commands that return a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopline.cli.inputs import read_registry_table, read_registry_tables
from stopline.functions.times import DAY
from stopline.jobs.registry import read_tickets
from stopline.operators import dashboard
from stopline.operators import registry as details
from stopline.operators.documents import lookup_violations
from stopline.plans import documents, frames, plates, shapes
from stopline.plans import registry as registry_plans
from stopline.sources.archive import archive_contents, read_rejects
from stopline.sources.tables import read_path
from stopline.streaming.blobs import (
    read_batch_summary,
    read_blob_violations,
    read_late_blobs,
    read_track_table,
)
from stopline.streaming.documents import (
    read_frequent_plates,
    read_hourly_violations,
    read_live_feed,
    read_live_stats,
)
from stopline.streaming.frames import read_batch_log
from stopline.streaming.registry import LiveRegistry, read_audit_log
from stopline.streaming.topic import read_feed_sessions

QUERIES = {
    name: function
    for module in (frames, shapes, plates, documents, registry_plans)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each job output table to the function that reads its current state.
VIEWS = {
    "archive": archive_contents,
    "audit-log": read_audit_log,
    "batches": read_batch_log,
    "feed": read_live_feed,
    "feed-sessions": read_feed_sessions,
    "hours": read_hourly_violations,
    "late-shapes": read_late_blobs,
    "plates": read_frequent_plates,
    "rejected-edits": lambda spark, table: LiveRegistry(spark, table).rejected_edits(),
    "rejects": read_rejects,
    "shape-totals": read_batch_summary,
    "shape-violations": read_blob_violations,
    "stats": read_live_stats,
    "tickets": read_tickets,
    "tracks": read_track_table,
}


def stats(spark: SparkSession, *, store: str) -> DataFrame:
    """Show the dashboard's summary metrics."""
    return dashboard.violation_stats(read_path(spark, store, "violation_docs"))


def feed(
    spark: SparkSession, *, store: str, limit: int = dashboard.FEED_LENGTH
) -> DataFrame:
    """Show the latest violations as dashboard cards."""
    return dashboard.build_violation_cards(
        dashboard.get_recent_violations(
            read_path(spark, store, "violation_docs"), limit
        )
    )


def lookup(spark: SparkSession, *, store: str, ids: list[str]) -> DataFrame:
    """Fetch full documents by ID."""
    return lookup_violations(read_path(spark, store, "violation_docs"), ids)


def open_violations(
    spark: SparkSession, *, registry: list[str], camera: str | None = None
) -> DataFrame:
    """Show uncleared violations with location, car, owner, rule and fine."""
    return details.open_violations(_read_violation_details(spark, registry), camera)


def archived_violations(
    spark: SparkSession, *, registry: list[str], camera: str | None = None
) -> DataFrame:
    """Show cleared violations."""
    return details.get_archived_violations(
        _read_violation_details(spark, registry), camera
    )


def search(
    spark: SparkSession,
    *,
    registry: list[str],
    camera: str | None = None,
    color: str | None = None,
    license_part: str | None = None,
    between: list[int] | None = None,
) -> DataFrame:
    """Search open and cleared violations in the registry. Return all of them if no filter is set."""
    criteria = details.Search(
        camera, color, license_part, tuple(between) if between else None
    )
    return details.search_violations(
        _read_violation_details(
            spark, registry, [_epoch_millis_to_date(millis) for millis in between or ()]
        ),
        criteria,
    )


def cameras(
    spark: SparkSession, *, registry: list[str], group: str | None = None
) -> DataFrame:
    """List camera groups and their cameras."""
    cameras_df, groups_df = (
        read_registry_table(spark, registry, name)
        for name in ("cameras", "camera_groups")
    )
    return details.build_camera_directory(cameras_df, groups_df, group)


def show(spark: SparkSession, *, view: str, table: str) -> DataFrame:
    """Show the current state of a job's output table."""
    return VIEWS[view](spark, table)


def query(spark: SparkSession, *, name: str, tables: str) -> DataFrame:
    """Run a predefined query against a directory of tables."""
    return QUERIES[name](spark, tables)


def _read_violation_details(
    spark: SparkSession, registry: list[str], date_range: Sequence[date] = ()
) -> DataFrame:
    return details.get_violation_details(
        read_registry_tables(spark, registry, date_range)
    )


def _epoch_millis_to_date(epoch_millis: int) -> date:
    return date.fromordinal(
        min(
            max(date(1970, 1, 1).toordinal() + epoch_millis * 1000 // DAY, 1),
            date.max.toordinal(),
        )
    )


COMMANDS = [
    stats,
    feed,
    lookup,
    open_violations,
    archived_violations,
    search,
    cameras,
    show,
    query,
]
