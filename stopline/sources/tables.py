"""Readers for the library's tables. A dataset directory stores each table as ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stopline.schemas import TABLE_SCHEMAS
from stopline.settings import CAMERA_DEFAULTS
from stopline.sources.storage import Location

_FULL_TASK_BYTES = 128 << 20
_MAX_BROADCAST_BYTES = 4 << 20


class Registry(NamedTuple):
    """The violation log and the three tables it references, parent tables first."""

    cameras: DataFrame
    road_rules: DataFrame
    cars: DataFrame
    violations: DataFrame


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in a dataset directory."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, overlay_dirs: Sequence[str] = ()
) -> DataFrame:
    """Read a table with its declared schema.

    Jobs write only the tables they change. Pass their output directories in ``overlay_dirs``, oldest first, to read
    the latest version of the table.
    """
    return read_path(spark, _latest_table_path(spark, folder, name, overlay_dirs), name)


def read_cameras(
    spark: SparkSession,
    folder: str,
    overlay_dirs: Sequence[str] = (),
    for_joins: bool = True,
) -> DataFrame:
    """Read the cameras table, including any optional detector settings columns it has.

    ``for_joins`` adds a broadcast hint if the table is at most a few megabytes, to avoid shuffling frames by camera.
    """
    path = _latest_table_path(spark, folder, "cameras", overlay_dirs)
    schema = StructType.fromDDL(TABLE_SCHEMAS["cameras"])
    optional_cols = CAMERA_DEFAULTS.keys() - schema.names
    setting_fields = [
        field
        for field in spark.read.parquet(path).schema
        if field.name in optional_cols
    ]
    cameras = spark.read.schema(StructType(schema.fields + setting_fields)).parquet(
        path
    )
    return (
        F.broadcast(cameras)
        if for_joins and Location(spark, path).size() <= _MAX_BROADCAST_BYTES
        else cameras
    )


def read_path(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a Parquet file, or a directory in any layout, with the declared schema of table ``name``."""
    schema = StructType.fromDDL(TABLE_SCHEMAS[name])
    entries = Location(spark, path).names()
    is_partitioned = any(entry.partition("=")[0] in schema.names for entry in entries)
    return spark.read.schema(schema).parquet(
        str(path), recursiveFileLookup=not is_partitioned
    )


def read_pictures(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an image table, repartitioning it if needed for parallel decoding."""
    return repartition_for_decoding(
        read_table(spark, folder, name), table_path(folder, name)
    )


def repartition_for_decoding(table: DataFrame, path: str) -> DataFrame:
    """Repartition the image table stored at ``path``, unless its scan already yields a full-size task per core."""
    spark = table.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    return (
        table.repartition(num_cores)
        if Location(spark, path).size() < num_cores * _FULL_TASK_BYTES
        else table
    )


def read_registry(
    spark: SparkSession, folder: str, overlay_dirs: Sequence[str] = ()
) -> Registry:
    """Read the four related registry tables using ``read_table``."""
    return Registry(
        *(read_table(spark, folder, name, overlay_dirs) for name in Registry._fields)
    )


def read_database_table(
    spark: SparkSession, url: str, name: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a table over JDBC and cast it to its declared schema.

    ``options`` are passed to Spark's JDBC source: use ``dbtable`` to map different table or column names, and
    ``partitionColumn`` with its related options to read a large table in parallel.
    """
    return conform_to_schema(
        spark.read.format("jdbc")
        .options(**{"url": url, "dbtable": name, **(options or {})})
        .load(),
        name,
    )


def conform_to_schema(table: DataFrame, name: str) -> DataFrame:
    """Cast a loosely typed table to its declared schema. Missing columns and values that fail to cast become null."""
    existing_cols = {column.lower() for column in table.columns}
    return table.select(
        [
            (F.col(field.name) if field.name in existing_cols else F.lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(TABLE_SCHEMAS[name])
        ]
    )


def _latest_table_path(
    spark: SparkSession, folder: str, name: str, overlay_dirs: Sequence[str]
) -> str:
    for overlay_dir in reversed(overlay_dirs):
        if not Location(spark, overlay_dir).exists():
            raise FileNotFoundError(f"There is no folder of tables at {overlay_dir}")
        if Location(spark, table_path(overlay_dir, name)).exists():
            return table_path(overlay_dir, name)
    return table_path(folder, name)
