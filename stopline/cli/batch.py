"""CLI commands that run batch jobs and write their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopline.cli.inputs import (
    read_latest_cameras,
    frame_files,
    resolve_recognizer_loader,
    read_registry_table,
    read_registry_tables,
    default_rejects_path,
)
from stopline.imaging.codec import Decoder, Encoder
from stopline.jobs import documents as document_jobs
from stopline.jobs import footage as footage_jobs
from stopline.jobs import registry as registry_jobs
from stopline.operators import plate_reader
from stopline.operators.edits import clear_all_violations, refresh_car_counters
from stopline.schemas import REGISTRY_TABLES, TABLE_SCHEMAS
from stopline.sources import doc_store
from stopline.sources.sinks import write_table, write_tables
from stopline.sources.storage import Location
from stopline.sources.tables import (
    repartition_for_decoding,
    read_database_table,
    read_path,
)
from stopline.streaming.registry import LiveRegistry


def publish_frames(
    spark: SparkSession,
    *,
    footage: str,
    target: str,
    pictures: bool = False,
    light: str | None = None,
    first_offset: int = 0,
    decoder: Decoder | None = None,
    encoder: Encoder | None = None,
) -> None:
    """Resize recorded frames and publish them as keyed messages in <target>/frame_messages.parquet."""
    frames_df = frame_files(spark, footage, pictures, light)
    footage_jobs.publish_frames(
        frames_df, target, first_offset=first_offset, decoder=decoder, encoder=encoder
    )


def backfill(
    spark: SparkSession,
    *,
    archive: str,
    registry: list[str],
    store: str,
    rejects: str | None = None,
    model: str | None = None,
    recognizer: str | None = None,
    decoder: Decoder | None = None,
    encoder: Encoder | None = None,
) -> None:
    """Run detection on archived frames and insert any documents missing from the store."""
    footage_jobs.backfill(
        repartition_for_decoding(read_path(spark, archive, "frame_messages"), archive),
        read_latest_cameras(spark, registry),
        store,
        rejects or default_rejects_path(store),
        resolve_recognizer_loader(spark, model, recognizer),
        decoder,
        encoder,
    )


def export_hits(
    spark: SparkSession,
    *,
    archive: str,
    registry: list[str],
    target: str,
    decoder: Decoder | None = None,
    encoder: Encoder | None = None,
) -> None:
    """Run detection on archived frames and write each hit with its bounding box and crop to <target>/hits.parquet."""
    messages_df = repartition_for_decoding(
        read_path(spark, archive, "frame_messages"), archive
    )
    footage_jobs.export_hits(
        messages_df, read_latest_cameras(spark, registry), target, decoder, encoder
    )


def record_footage(
    spark: SparkSession,
    *,
    footage: str,
    signals: str,
    registry: list[str],
    target: str,
    pictures: bool = False,
    decoder: Decoder | None = None,
    encoder: Encoder | None = None,
) -> None:
    """Detect violations in recorded footage and write a car record, a violation record and an image for each."""
    cameras_df = read_latest_cameras(spark, registry)
    tables = read_registry_tables(spark, registry)
    frames_df = frame_files(spark, footage, pictures)
    signals_df = read_path(spark, signals, "signal_changes")
    footage_jobs.record_footage(
        frames_df,
        signals_df,
        cameras_df,
        tables.cars,
        tables.violations,
        target,
        decoder,
        encoder,
    )


def record_documents(
    spark: SparkSession, *, store: str, registry: list[str], target: str
) -> None:
    """Insert a car and a violation into the registry for each stored document."""
    cameras_df = read_latest_cameras(spark, registry)
    tables = read_registry_tables(spark, registry)
    docs_df = read_path(spark, store, "violation_docs")
    registry_jobs.record_documents(
        docs_df, cameras_df, tables.cars, tables.violations, target
    )


def register_incidents(
    spark: SparkSession, *, store: str, registry: list[str], target: str
) -> None:
    """Record each stored incident once against its registered car, and list unmatched incidents for review."""
    cameras_df = read_latest_cameras(spark, registry)
    tables = read_registry_tables(spark, registry)
    docs_df = read_path(spark, store, "violation_docs")
    registry_jobs.register_incidents(
        docs_df, cameras_df, tables.cars, tables.violations, target
    )


def edit(spark: SparkSession, *, registry: list[str], target: str, fields: str) -> None:
    """Apply one edit to the live registry in <target>, which is initialized from --registry."""
    parsed_edit = F.from_json(
        F.lit(fields),
        TABLE_SCHEMAS["registry_edits"],
        {"mode": "FAILFAST", "timeZone": "UTC"},
    )
    tables = read_registry_tables(spark, registry)
    LiveRegistry.create(target, tables.cars, tables.violations).apply(
        spark.range(1).select(F.inline(F.array(parsed_edit)))
    )


def load_registry(
    spark: SparkSession, *, exports: str, target: str, dialect: str = "json"
) -> None:
    """Load the five registry tables from <exports>/<table>.<dialect> or from a JDBC source."""
    if exports.startswith("jdbc:"):
        write_tables(
            target,
            **{
                name: read_database_table(spark, exports, name)
                for name in REGISTRY_TABLES
            },
        )
    else:
        registry_jobs.load_exports(spark, exports, target, dialect=dialect)


def apply_edits(
    spark: SparkSession, *, registry: list[str], edits: str, target: str
) -> None:
    """Apply submitted edits (insert, clear, delete and key update) to the registry."""
    registry_jobs.apply_edits(
        read_registry_tables(spark, registry),
        read_path(spark, edits, "registry_edits"),
        target,
    )


def clear_all(spark: SparkSession, *, registry: list[str], target: str) -> None:
    """Archive all violations across all cameras."""
    write_table(
        clear_all_violations(read_registry_table(spark, registry, "violations")),
        target,
        "violations",
    )


def refresh_counters(spark: SparkSession, *, registry: list[str], target: str) -> None:
    """Update each car's violation count and first-seen time."""
    tables = read_registry_tables(spark, registry)
    write_table(refresh_car_counters(tables.cars, tables.violations), target, "cars")


def purge(spark: SparkSession, *, registry: list[str], target: str) -> None:
    """Write a registry version with empty cars and violations tables."""
    registry_jobs.purge(read_registry_tables(spark, registry), target)


def export_tickets(spark: SparkSession, *, registry: list[str], target: str) -> None:
    """Export a text ticket for each car's latest open violation."""
    registry_jobs.export_tickets(read_registry_tables(spark, registry), target)


def import_documents(spark: SparkSession, *, export: str, target: str) -> None:
    """Load a document store export into a typed table."""
    document_jobs.import_documents(spark, export, target)


def issue_notices(
    spark: SparkSession, *, store: str, target: str, ids: list[str] | None = None
) -> None:
    """Write penalty notices for stored documents, optionally filtered by ID."""
    document_jobs.issue_notices(read_path(spark, store, "violation_docs"), target, ids)


def export_snapshots(
    spark: SparkSession, *, store: str, target: str, loose_files: bool = False
) -> None:
    """Export stored snapshots as numbered evidence images."""
    document_jobs.export_snapshots(
        read_path(spark, store, "violation_docs"), target, loose_files
    )


def fill_plates(spark: SparkSession, *, store: str, readings: str, target: str) -> None:
    """Write the store anew as <target>/violation_docs.parquet, with missing plates filled in from later readings."""
    docs_df = doc_store.read_documents_with_merged_schema(spark, store)
    document_jobs.fill_plates(
        docs_df, read_path(spark, readings, "ocr_candidates"), target
    )


def compact_store(spark: SparkSession, *, store: str, target: str) -> None:
    """Compact the store into <target>, partitioned by date and optimized for ID lookups."""
    doc_store.compact_store(spark, store, target)


def picture(spark: SparkSession, *, store: str, violation_id: str, file: str) -> None:
    """Save one document's evidence image to a file."""
    if (image_bytes := document_jobs.fetch_picture(spark, store, violation_id)) is None:
        raise SystemExit(f"There is no picture for {violation_id}")
    Location(spark, file).write(image_bytes)


def train_plate_reader(
    spark: SparkSession, *, store: str, model: str, decoder: Decoder | None = None
) -> None:
    """Train a plate reader on stored snapshots and their plate labels."""
    document_jobs.train_plate_reader(_read_snapshot_crops(spark, store), model, decoder)


def read_plates(
    spark: SparkSession,
    *,
    store: str,
    target: str,
    model: str | None = None,
    recognizer: str | None = None,
    decoder: Decoder | None = None,
) -> None:
    """Run plate recognition on every stored snapshot and write the results to <target>/plates.parquet."""
    if not (load_recognizer := resolve_recognizer_loader(spark, model, recognizer)):
        raise SystemExit("read-plates needs --model or --recognizer")
    plates_df = plate_reader.read_plates(
        _read_snapshot_crops(spark, store), load_recognizer, decoder=decoder
    )
    write_table(plates_df.drop("crop"), target, "plates")


def _read_snapshot_crops(spark: SparkSession, store: str) -> DataFrame:
    return plate_reader.extract_snapshot_crops(
        repartition_for_decoding(read_path(spark, store, "violation_docs"), store)
    )


COMMANDS = [
    publish_frames,
    backfill,
    export_hits,
    record_footage,
    record_documents,
    register_incidents,
    load_registry,
    apply_edits,
    edit,
    clear_all,
    refresh_counters,
    purge,
    export_tickets,
    import_documents,
    issue_notices,
    export_snapshots,
    fill_plates,
    compact_store,
    picture,
    train_plate_reader,
    read_plates,
]
