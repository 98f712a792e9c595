"""Queries on the registry of cameras, rules, cars and violations.

Queries that modify a table write the new version to the shared scratch directory and read it back.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stopline.jobs import registry as jobs
from stopline.operators import cascade, edits, registry, tickets
from stopline.operators.registry import Search
from stopline.sources.sinks import write_table
from stopline.sources.storage import scratch_path
from stopline.sources.tables import read_cameras, read_registry, read_table

# Two-week range starting on 10 March 2025, in epoch milliseconds.
_FORTNIGHT = (1_741_564_800_000, 1_742_774_400_000)

SAVED_SEARCHES = {
    "camera": Search(camera="cam_01"),
    "color": Search(color="White"),
    "license": Search(license_part="ZQ"),
    "time": Search(between_millis=_FORTNIGHT),
    "combined": Search("cam_01", "White", "ZQ", _FORTNIGHT),
}


def violation_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each violation to its camera, car and rule."""
    return registry.get_violation_details(read_registry(spark, data_dir))


def open_violations(
    spark: SparkSession, data_dir: str, camera: str | None = None
) -> DataFrame:
    """Return uncleared violations with location, car, owner, rule and fine for the control room log."""
    return registry.open_violations(violation_details(spark, data_dir), camera)


def archived_violations(
    spark: SparkSession, data_dir: str, camera: str | None = None
) -> DataFrame:
    """Return cleared violations with full details."""
    return registry.get_archived_violations(violation_details(spark, data_dir), camera)


def search_violations(
    spark: SparkSession, data_dir: str, searches: Mapping[str, Search] = SAVED_SEARCHES
) -> DataFrame:
    """Run searches by camera, colour, licence substring and time range in a single pass."""
    return registry.run_searches(violation_details(spark, data_dir), searches)


def camera_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each camera's location, feed and violation count."""
    return registry.get_camera_details(
        read_table(spark, data_dir, "cameras"),
        read_table(spark, data_dir, "violations"),
    )


def camera_directory(
    spark: SparkSession, data_dir: str, group: str | None = None
) -> DataFrame:
    """List cameras by group, including empty groups and cameras with no matching group."""
    cameras = read_table(spark, data_dir, "cameras")
    groups = read_table(spark, data_dir, "camera_groups")
    return registry.build_camera_directory(cameras, groups, group)


def license_completion(
    spark: SparkSession, data_dir: str, typed: Sequence[str] = ("", "ZQ", "XV1")
) -> DataFrame:
    """Return licence number autocomplete suggestions for each prefix in ``typed``."""
    return registry.autocomplete_licenses(read_table(spark, data_dir, "cars"), typed)


def distinct_car_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cars by colour for the search form's colour options."""
    return registry.count_cars_by_color(read_table(spark, data_dir, "cars"))


def max_car_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum car id, used as the offset for new ids."""
    return registry.get_max_car_id(read_table(spark, data_dir, "cars"))


def orphan_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find violations that reference a missing camera, car or rule."""
    return registry.find_orphan_violations(read_registry(spark, data_dir))


def outstanding_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank owners by total outstanding fines."""
    return registry.compute_outstanding_fines(read_registry(spark, data_dir))


def text_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a text ticket for each open violation."""
    tables = read_registry(spark, data_dir)
    unpaid = registry.get_payable_violations(tables).select(
        "camera", "car", "rule_id", "violation_time"
    )
    return tickets.build_text_tickets(unpaid, tables.cars, tables.road_rules)


def export_text_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export a text ticket for each car's latest open violation."""
    return jobs.export_tickets(
        read_registry(spark, data_dir), scratch_path(spark, "tickets")
    )


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the submitted inserts that would violate a key constraint. Nothing is written."""
    validated = edits.validate_inserts(
        _read_edits(spark, data_dir), read_registry(spark, data_dir)._asdict()
    )
    return edits.key_conflicts(validated)


def add_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the submitted cars and return the updated table."""
    return _apply_inserts(spark, data_dir, "cars")


def add_cameras(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the submitted cameras and return the updated table."""
    return _apply_inserts(spark, data_dir, "cameras")


def add_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the submitted rules with auto-incremented ids and return the updated table."""
    return _apply_inserts(spark, data_dir, "road_rules")


def add_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the manually entered violations and return the updated table."""
    return _apply_inserts(spark, data_dir, "violations")


def clear_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the submitted clear requests and return all violations, flagging the matched rows."""
    violations = read_table(spark, data_dir, "violations")
    updated, _ = jobs.clear_violations(
        violations, _read_edits(spark, data_dir), _new_target_path(spark)
    )
    return updated


def clear_all_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark all violations as cleared and return the updated table."""
    cleared = edits.clear_all_violations(read_table(spark, data_dir, "violations"))
    return write_table(cleared, _new_target_path(spark), "violations")


def cascade_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade the submitted deletes and key updates of cameras, cars and rules to the violations table."""
    key_changes = cascade.resolve_key_changes(_read_edits(spark, data_dir))
    updated = cascade.cascade_changes(
        read_table(spark, data_dir, "violations"), key_changes
    )
    return write_table(updated, _new_target_path(spark), "violations")


def apply_registry_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all submitted edits and return the violations, flagging whether their parent rows exist."""
    updated_tables = jobs.apply_edits(
        read_registry(spark, data_dir),
        _read_edits(spark, data_dir),
        _new_target_path(spark),
    )
    return registry.with_parent_flags(updated_tables)


def refresh_car_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each car's violation count and first sighting."""
    cars = edits.refresh_car_counters(
        read_table(spark, data_dir, "cars"), read_table(spark, data_dir, "violations")
    )
    return write_table(cars, _new_target_path(spark), "cars").select(
        "id", "first_sighted", "num_rules_broken"
    )


def purge_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate cars and violations in a working copy and return each table's row count before and after."""
    return jobs.purge(read_registry(spark, data_dir), _new_target_path(spark))


def record_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a new car and violation into the registry for each stored document."""
    docs, cars, violations = (
        read_table(spark, data_dir, name)
        for name in ("violation_docs", "cars", "violations")
    )
    return jobs.record_documents(
        docs, read_cameras(spark, data_dir), cars, violations, _new_target_path(spark)
    )


def register_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record each incident in the documents against its registered car and return the outcomes."""
    docs, cars, violations = (
        read_table(spark, data_dir, name)
        for name in ("violation_docs", "cars", "violations")
    )
    return jobs.register_incidents(
        docs, read_cameras(spark, data_dir), cars, violations, _new_target_path(spark)
    )


def _read_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_edits")


def _new_target_path(spark: SparkSession) -> str:
    return scratch_path(spark, "registry")


def _apply_inserts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return jobs.add_rows(
        read_table(spark, data_dir, name),
        name,
        _read_edits(spark, data_dir),
        _new_target_path(spark),
    )
