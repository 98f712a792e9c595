"""Jobs that write the next version of the registry tables to a target directory without modifying the sources.

To resume an interrupted job, rerun it with the same sources and target; it produces the same tables.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopline.functions.times import event_time
from stopline.operators import cascade, edits
from stopline.operators.offences import classify_incidents, violation_incidents
from stopline.operators.registry import FOREIGN_KEYS, get_max_car_id
from stopline.operators.tickets import build_latest_tickets
from stopline.scaling.joins import union_all
from stopline.schemas import REGISTRY_TABLES, TABLE_SCHEMAS, VIOLATION_KEY
from stopline.session import run_concurrently
from stopline.sources.exports import read_export
from stopline.sources.sinks import (
    read_upserted,
    snapshot_upserts,
    write_table,
    write_tables,
    write_version,
)
from stopline.sources.storage import StageScope, materialize
from stopline.sources.tables import Registry

log = logging.getLogger(__name__)

_TICKET_SCHEMA = "car bigint, file_name string, ticket_text string"


@StageScope.around
def load_exports(
    spark: SparkSession,
    exports: str,
    target: str,
    names: Sequence[str] = REGISTRY_TABLES,
    dialect: str = "json",
) -> dict[str, DataFrame]:
    """Load ``<exports>/<name>.<dialect>`` as typed tables. Lines that don't match the schema go to ``unfit_rows``."""
    readers = [
        partial(
            read_export,
            spark,
            f"{exports}/{name}.{dialect}",
            TABLE_SCHEMAS[name],
            dialect,
        )
        for name in names
    ]
    results = dict(zip(names, run_concurrently(spark, *readers)))
    invalid_rows = union_all(
        result.unfit.withColumn("table_name", F.lit(name))
        for name, result in results.items()
    )
    write_table(invalid_rows, target, "unfit_rows")
    return write_tables(
        target, **{name: result.rows for name, result in results.items()}
    )


@StageScope.around
def add_rows(
    table: DataFrame, name: str, submitted: DataFrame, target: str
) -> DataFrame:
    """Apply the submitted inserts to the table ``name``. Inserts with key conflicts go to ``rejected_edits``."""
    validated = materialize(edits.validate_inserts(submitted, {name: table}))
    updated_table = edits.INSERT_HANDLERS[name](table, validated)
    return write_tables(
        target, rejected_edits=edits.key_conflicts(validated), **{name: updated_table}
    )[name]


def clear_violations(
    violations: DataFrame, submitted: DataFrame, target: str
) -> tuple[DataFrame, int]:
    """Archive the violations referenced by the edits. Return the updated table and the number of matched rows."""
    cleared = write_table(
        edits.clear_violations(violations, submitted), target, "violations"
    )
    matched_count = cleared.filter("matched").count()
    log.info("Cleared %d violations", matched_count)
    return cleared, matched_count


@StageScope.around
def apply_edits(registry: Registry, submitted: DataFrame, target: str) -> Registry:
    """Apply all edits in order: insert rows, clear violations, then apply deletes and key updates.

    Inserts with key conflicts go to ``rejected_edits``. Violations are published last, after the
    parent tables they reference.
    """
    tables = registry._asdict()

    def apply_inserts() -> tuple[DataFrame, dict[str, DataFrame]]:
        validated = materialize(edits.validate_inserts(submitted, tables))
        return validated, {
            name: edits.INSERT_HANDLERS[name](table, validated)
            for name, table in tables.items()
        }

    (validated, updated), key_changes = run_concurrently(
        submitted.sparkSession,
        apply_inserts,
        lambda: cascade.resolve_key_changes(submitted),
    )
    parents = {
        table: cascade.rekey_parents(updated[table], key_changes, parent)
        for parent, (table, _) in FOREIGN_KEYS.items()
    }
    outputs = write_tables(
        target, rejected_edits=edits.key_conflicts(validated), **parents
    )
    cleared = edits.clear_violations(updated["violations"], submitted).drop("matched")
    violations = write_table(
        cascade.cascade_changes(cleared, key_changes), target, "violations"
    )
    return Registry(**{name: outputs[name] for name in parents}, violations=violations)


def purge(registry: Registry, target: str) -> DataFrame:
    """Write the registry with cars and violations truncated, and return each table's size before and after."""
    truncated = {
        "cars": edits.purge_table(registry.cars),
        "violations": edits.purge_table(registry.violations),
    }
    purged_registry = Registry(
        **write_tables(target, **{**registry._asdict(), **truncated})
    )
    sizes = _table_sizes(registry, "before").join(
        _table_sizes(purged_registry, "after"), "table_name"
    )
    return sizes.select(
        "table_name", "rows_before", "rows_after", "max_id_before", "max_id_after"
    )


def register_detections(
    detections: DataFrame,
    cars: DataFrame,
    violations: DataFrame,
    target: str,
    key: Sequence[str],
) -> DataFrame:
    """Write the updated cars and violations, then ``entries``, which maps each detection's ``key`` to its new rows."""
    updated_cars, updated_violations = edits.record_detections(
        cars, violations, detections
    )
    is_new = F.col("car") >= detections.agg(F.min("car")).first()[0]
    stored_cars = (
        write_table(updated_cars, target, "cars")
        .selectExpr("id as car", "car_image")
        .filter(is_new)
    )
    stored_violations = write_table(updated_violations, target, "violations").filter(
        is_new
    )

    # An existing orphaned violation may already reference a new car's ID, so match violations on all columns.
    entry = F.struct("camera", "rule_id", "violation_time", "cleared").alias("entry")
    expected = edits.to_violation_rows(detections).select(*key, "car", entry)
    confirmed = expected.join(
        stored_violations.select("car", entry).distinct(), ["car", "entry"], "left_semi"
    )
    entries = confirmed.join(stored_cars, "car").select(
        *key,
        "entry.camera",
        "car",
        "car_image",
        "entry.rule_id",
        "entry.violation_time",
        "entry.cleared",
    )
    return write_table(entries, target, "entries")


@StageScope.around
def record_documents(
    docs: DataFrame,
    cameras: DataFrame,
    cars: DataFrame,
    violations: DataFrame,
    target: str,
) -> DataFrame:
    """Insert a new car and violation for each document. Documents from unknown cameras go to ``unknown_cameras``."""
    known_cameras = cameras.selectExpr("id as camera_id", "detector")
    detections = docs.select(
        "violation_id",
        "camera_id",
        event_time(F.col("frame_time")).alias("violation_time"),
    )
    write_table(
        detections.join(known_cameras, "camera_id", "left_anti"),
        target,
        "unknown_cameras",
    )
    with_car_ids = edits.allocate_car_ids(
        detections.join(known_cameras, "camera_id"),
        cars,
        order=["camera_id", "violation_id"],
    )
    return register_detections(
        with_car_ids, cars, violations, target, key=["violation_id"]
    )


@StageScope.around
def register_incidents(
    docs: DataFrame,
    cameras: DataFrame,
    cars: DataFrame,
    violations: DataFrame,
    target: str,
) -> DataFrame:
    """Record each incident once against its registered car, and return the outcome of every incident.

    Writes ``entered_incidents`` and ``incidents_to_review``, then the updated ``violations``.
    """
    classified = materialize(
        classify_incidents(violation_incidents(docs), cars, cameras, violations)
    )
    is_accepted = F.col("outcome") == "entered"
    outputs = write_tables(
        target,
        entered_incidents=classified.filter(is_accepted),
        incidents_to_review=classified.filter(~is_accepted),
    )
    new_violations = edits.to_violation_rows(outputs["entered_incidents"]).select(
        "camera", *VIOLATION_KEY, "cleared"
    )
    write_table(union_all([violations, new_violations]), target, "violations")
    return union_all(outputs.values())


def export_tickets(registry: Registry, tickets: str) -> DataFrame:
    """Upsert each car's ticket into a table keyed by file name, replacing the car's previous ticket."""
    write_version(build_latest_tickets(registry), tickets)
    snapshot_upserts(registry.cars.sparkSession, tickets, _TICKET_SCHEMA, ["file_name"])
    return read_tickets(registry.cars.sparkSession, tickets)


def read_tickets(spark: SparkSession, tickets: str) -> DataFrame:
    """Return the latest ticket for each car."""
    return read_upserted(spark, tickets, _TICKET_SCHEMA, ["file_name"])


def _table_sizes(registry: Registry, suffix: str) -> DataFrame:
    counts = [
        (name, table.groupBy().count()) for name, table in registry._asdict().items()
    ]
    metrics = [*counts, ("cars", get_max_car_id(registry.cars))]
    table_metrics = union_all(
        metric.withColumn("table_name", F.lit(name)) for name, metric in metrics
    )
    return table_metrics.groupBy("table_name").agg(
        F.max("count").alias(f"rows_{suffix}"),
        F.max("max_id").alias(f"max_id_{suffix}"),
    )
