"""Jobs that process violation documents and write their results to a target directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopline.imaging.codec import Decoder
from stopline.operators import documents, plates
from stopline.operators.plate_reader import (
    RecognizerLoader,
    fit_plate_reader,
    build_template_loader,
)
from stopline.operators.tickets import build_penalty_notices
from stopline.schemas import TABLE_SCHEMAS
from stopline.sources.doc_store import read_documents, write_store
from stopline.sources.exports import read_export
from stopline.sources.picture_files import write_image_folder
from stopline.sources.sinks import write_once, write_table, write_tables
from stopline.sources.storage import StageScope, materialize
from stopline.sources.tables import table_path


@StageScope.around
def import_documents(spark: SparkSession, export: str, target: str) -> DataFrame:
    """Load a JSON Lines export of a document store as ``typed_docs``. Malformed lines go to ``unfit_rows``.

    Exports from a document database may store the ID in ``_id`` and the frame time in ``timestamp``.
    """
    loaded = read_export(
        spark,
        export,
        f"{TABLE_SCHEMAS['violation_docs']}, _id string, timestamp double",
    )
    canonical_columns = {
        "violation_id": F.coalesce(
            "violation_id", F.get_json_object("_id", "$.$oid"), "_id"
        ),
        "frame_time": F.coalesce("frame_time", "timestamp"),
    }
    typed_docs = documents.to_typed_documents(
        loaded.rows.withColumns(canonical_columns).drop("_id", "timestamp")
    )
    return write_tables(target, unfit_rows=loaded.unfit, typed_docs=typed_docs)[
        "typed_docs"
    ]


def issue_notices(
    docs: DataFrame, target: str, ids: Sequence[str] | DataFrame | None = None
) -> DataFrame:
    """Write ``notices`` for the given violation IDs, or for all documents if ``ids`` is None."""
    selected_docs = docs if ids is None else documents.lookup_violations(docs, ids)
    return write_table(build_penalty_notices(selected_docs), target, "notices")


@StageScope.around
def export_snapshots(
    docs: DataFrame, target: str, loose_files: bool = False
) -> DataFrame:
    """Write decoded ``snapshots`` keyed by camera and file name, and optionally as files under ``pictures``.

    Documents whose snapshot is not valid base64 are listed in ``undecodable_snapshots``.
    """
    outputs = write_tables(
        target,
        undecodable_snapshots=documents.find_undecodable_snapshots(docs),
        snapshots=documents.with_snapshot_file_names(documents.get_snapshots(docs)),
    )
    if loose_files:
        write_image_folder(outputs["snapshots"], f"{target}/pictures")
    return outputs["snapshots"]


@StageScope.around
def fill_plates(
    docs: DataFrame, readings: DataFrame, target: str
) -> tuple[DataFrame, DataFrame]:
    """Write the ``violation_docs`` store with missing plates filled in and all other values unchanged.

    Returns the store and the ``plate_outcomes`` table, which records whether each document's plate was kept,
    filled or unread. Crops with no matching document go to ``unmatched_crops``.
    """
    doc_ids = docs.selectExpr("violation_id as crop_id")
    unmatched_crops = (
        readings.select("crop_id").distinct().join(doc_ids, "crop_id", "left_anti")
    )
    best_plates = materialize(plates.select_best_plate(readings))
    outcomes = plates.merge_plate_readings(docs, best_plates).select(
        "violation_id", "outcome"
    )
    reports = write_tables(
        target, unmatched_crops=unmatched_crops, plate_outcomes=outcomes
    )
    merged = plates.merge_plate_readings(
        docs.select("violation_id", "license_plate", F.struct("*").alias("doc")),
        best_plates,
    )
    filled = merged.select(
        F.col("doc").withField("license_plate", F.col("license_plate")).alias("doc")
    ).select("doc.*")
    return (
        write_store(filled, table_path(target, "violation_docs")),
        reports["plate_outcomes"],
    )


def fetch_picture(spark: SparkSession, store: str, violation_id: str) -> bytes | None:
    """Return a document's evidence image, or None if the document is missing or has no decodable snapshot."""
    snapshots = documents.get_snapshots(
        documents.lookup_violations(read_documents(spark, store), [violation_id])
    )
    return next((bytes(row.content) for row in snapshots.take(1)), None)


def train_plate_reader(
    crops: DataFrame, model: str, decoder: Decoder | None = None
) -> RecognizerLoader:
    """Train a plate reader on labelled crops and save it to the ``model`` path."""
    return build_template_loader(write_once(fit_plate_reader(crops, decoder), model))


def load_plate_reader(spark: SparkSession, model: str) -> RecognizerLoader:
    """Load a plate reader saved by ``train_plate_reader``."""
    return build_template_loader(spark.read.parquet(str(model)))
