"""Resolve CLI option values to input tables and models."""

from __future__ import annotations

import pkgutil
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stopline.jobs.documents import load_plate_reader
from stopline.operators.plate_reader import RecognizerLoader
from stopline.sources.picture_files import read_image_folder
from stopline.sources.storage import Location
from stopline.sources.tables import (
    Registry,
    conform_to_schema,
    repartition_for_decoding,
    read_cameras,
    read_path,
    read_table,
    table_path,
)
from stopline.streaming.registry import LiveRegistry


def read_registry_tables(
    spark: SparkSession, version_dirs: Sequence[str], date_range: Sequence[date] = ()
) -> Registry:
    """Read the latest version of each registry table."""
    return Registry(
        *(
            read_registry_table(spark, version_dirs, name, date_range)
            for name in Registry._fields
        )
    )


def read_registry_table(
    spark: SparkSession,
    version_dirs: Sequence[str],
    name: str,
    date_range: Sequence[date] = (),
) -> DataFrame:
    """Read a table from the last directory containing it. ``date_range`` limits a live registry's log scan."""
    base_dir, *override_dirs = version_dirs
    if name in ("cars", "violations"):
        for version_dir in reversed(version_dirs):
            if (live_registry := LiveRegistry(spark, version_dir)).exists:
                return conform_to_schema(
                    (
                        live_registry.cars()
                        if name == "cars"
                        else live_registry.violations(*date_range)
                    ),
                    name,
                )
            if (
                Location(spark, table_path(version_dir, name)).exists()
                or not Location(spark, version_dir).exists()
            ):
                break
    if name == "cameras":
        return read_cameras(spark, base_dir, override_dirs, for_joins=False)
    return read_table(spark, base_dir, name, override_dirs)


def read_latest_cameras(spark: SparkSession, version_dirs: Sequence[str]) -> DataFrame:
    """Read the latest cameras table for joining to frames, blobs or documents."""
    return read_cameras(spark, version_dirs[0], version_dirs[1:])


def frame_files(
    spark: SparkSession, path: str, is_image_dir: bool, light: str | None = None
) -> DataFrame:
    """Read recorded frames from a table or a directory of image files."""
    if is_image_dir:
        return read_image_folder(spark, path, light)
    return repartition_for_decoding(read_path(spark, path, "frame_files"), path)


def resolve_recognizer_loader(
    spark: SparkSession, model_path: str | None, loader_name: str | None
) -> RecognizerLoader | None:
    """Return the custom loader if specified, otherwise the trained model's loader, or None if neither is set."""
    if loader_name:
        return pkgutil.resolve_name(loader_name)
    return load_plate_reader(spark, model_path) if model_path else None


def default_rejects_path(store_path: str) -> str:
    """Return the default output path for rejected records."""
    return f"{store_path.rstrip('/')}_rejects"
