"""Idempotent Parquet writers that are safe to retry after a crash. None deletes or overwrites data.

``write_once`` publishes a whole table, ``append_new_rows`` appends rows deduplicated by key, and ``write_version``
writes numbered versions. Each assumes a single writer per table.
"""

from __future__ import annotations

import logging
import math
import secrets
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stopline.session import run_concurrently
from stopline.sources.storage import Location, draft_of
from stopline.sources.summaries import SummarisedFolder, read_with_summaries
from stopline.sources.tables import table_path

log = logging.getLogger(__name__)

_ROWS_PER_FILE = 10_000
_SMALL_KEY_SET_LIMIT = 100


class TableLayout(NamedTuple):
    """The entries of a table directory: data ``files``, date partitions (``days``) and anything else (``others``)."""

    files: list[str]
    days: list[str]
    others: list[str]

    @classmethod
    def of(cls, table: Location, date_col: str) -> TableLayout:
        names = [name for name in table.names() if not name.startswith(("_", "."))]
        files = [name for name in names if name.endswith(".parquet")]
        partitions = [name for name in names if name.startswith(f"{date_col}=")]
        return cls(files, partitions, sorted(set(names).difference(files, partitions)))

    @classmethod
    def for_appending(cls, table: Location, date_col: str) -> TableLayout:
        """Return the table's layout, raising ``ValueError`` if an append could hide rows from readers."""
        layout = cls.of(table, date_col)
        if table.is_file():
            raise ValueError(
                f"{table.path} is a single file; put it into a folder of its own to add rows to it"
            )
        nested_dirs = [
            name
            for name in layout.files
            if not name.startswith("part-") and not (table / name).is_file()
        ]
        if unexpected := [
            *layout.others,
            *nested_dirs,
            *table.names("_spark_metadata"),
        ]:
            raise ValueError(
                f"{table.path} holds {unexpected[0]}, which is neither a Parquet file nor a folder of {date_col}"
            )
        return layout


def write_once(
    table: DataFrame,
    path: str,
    before_commit: Callable[[Location], None] | None = None,
    volatile: Sequence[str] = (),
    **options: object,
) -> DataFrame:
    """Atomically publish a table at ``path`` and read it back.

    A path identifies one version of a table, so rerunning a job writes the missing tables and skips the rest.
    An existing table with different rows, ignoring ``volatile`` columns, came from a different request and raises
    ``FileExistsError``. ``before_commit`` is called with the staging directory just before it is published.
    """
    spark = table.sparkSession
    target = Location(table.sparkSession, path)
    if not target.exists():
        _publish(table, target, before_commit, **options)
    elif not target.names("part-"):
        raise FileExistsError(
            f"{path} exists, but is not a table that an earlier run published"
        )
    elif fingerprint(spark.read.parquet(target.path).drop(*volatile)) != fingerprint(
        table.drop(*volatile)
    ):
        raise FileExistsError(
            f"{path} holds the result of another request; give a new target"
        )
    else:
        log.info("%s is already published", path)
    return spark.read.schema(table.schema).parquet(target.path)


def write_table(table: DataFrame, target: str, name: str) -> DataFrame:
    """Publish one table in the ``target`` directory and read it back."""
    return write_once(table, table_path(target, name))


def write_tables(target: str, **tables: DataFrame) -> dict[str, DataFrame]:
    """Publish tables in ``target`` concurrently and read them back. Existing tables are validated first."""
    spark = next(iter(tables.values())).sparkSession
    written = {}
    existing = [
        name for name in tables if Location(spark, table_path(target, name)).exists()
    ]
    for names in existing, [name for name in tables if name not in existing]:
        written |= zip(
            names,
            run_concurrently(
                spark,
                *(partial(write_table, tables[name], target, name) for name in names),
            ),
        )
    return written


def fingerprint(table: DataFrame) -> tuple:
    """Return a table's column names, row count and a checksum that is independent of row order."""
    row_hash = F.xxhash64(
        *(
            expr
            for name in table.columns
            for expr in (table[name].isNull(), table[name])
        )
    )
    return (
        *table.columns,
        *table.agg(F.count("*"), F.sum(row_hash.cast("decimal(38)"))).first(),
    )


def bloom_filter_options(column: str) -> dict[str, object]:
    """Return Parquet options for a Bloom filter on a column, sized adaptively per row group."""
    return {
        f"parquet.bloom.filter.enabled#{column}": True,
        f"parquet.bloom.filter.candidates.number#{column}": 12,
        "parquet.bloom.filter.adaptive.enabled": True,
    }


def append_new_rows(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    date_col: str,
    dedup_layout: TableLayout | None = None,
) -> int:
    """Append the rows whose key is not yet in the table, and return the number written.

    The table is partitioned by ``date_col``, unless it already exists unpartitioned. Duplicates must share the same
    date. Only the keys in the affected partitions are read, so no deduplication state is needed and older
    partitions add no cost. If duplicates can only exist in an earlier layout of the table, pass it as
    ``dedup_layout``. ``df`` is evaluated several times; persist it if it is expensive to compute.
    """
    spark, key, table = df.sparkSession, list(key), Location(df.sparkSession, path)
    layout = TableLayout.for_appending(table, date_col)
    bound_exprs = [F.struct(F.min(column), F.max(column)) for column in key]
    row_count, dates, *bounds = df.agg(
        F.count("*"), F.collect_set(F.struct(date_col)), *bound_exprs
    ).first()
    if not row_count:
        return 0

    new_rows = df.dropDuplicates(key)
    incoming_keys = df.select(key)
    lookup_layout = dedup_layout or layout
    affected_dirs = [
        table / name
        for name in sorted(
            {partition_dir_name(date_col, value) for (value,) in dates}.intersection(
                lookup_layout.days
            )
        )
    ]
    if folders := affected_dirs + [table] * bool(lookup_layout.files):
        stored_keys = _read_stored_keys(folders, incoming_keys.schema, date_col)
        for column, (low, high) in zip(key, bounds):
            stored_keys = stored_keys.filter(F.col(column).between(low, high))
        if row_count <= _SMALL_KEY_SET_LIMIT and len(key) == 1:
            stored_keys = stored_keys.filter(
                F.col(*key).isin([value for (value,) in incoming_keys.collect()])
            )
        new_rows = new_rows.join(
            stored_keys.join(incoming_keys.distinct(), key, "left_semi"),
            key,
            "left_anti",
        )

    # Write a few files of bounded size per date. Stateful streams run without AQE, so they repartition explicitly.
    if spark.conf.get("spark.sql.adaptive.enabled") == "true":
        output_df = new_rows.hint("rebalance", date_col)
    else:
        output_df = new_rows.repartition(
            date_col, F.pmod(F.hash(*key), F.lit(math.ceil(row_count / _ROWS_PER_FILE)))
        )
    output_df = output_df.select(df.columns).sortWithinPartitions(date_col, *key)
    return (
        _append_and_count(output_df.drop(date_col), path, None)
        if layout.files and not layout.days
        else _append_and_count(output_df, path, date_col)
    )


def partition_dir_name(column: str, value: date | None) -> str:
    """Return the Hive-style directory name for one date of a table partitioned by ``column``."""
    return f"{column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value.isoformat()}"


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table that a stream appends to, or return an empty DataFrame if it does not exist yet."""
    if Location(spark, path).exists():
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema).limit(0)


def write_version(df: DataFrame, path: str, version: int | None = None) -> None:
    """Publish ``df`` as a numbered table version, by default the next. An existing version is left unchanged."""
    if version is None:
        version = get_latest_version(df.sparkSession, path) + 1
    if not has_version(df.sparkSession, path, version):
        _publish(df, Location(df.sparkSession, version_path(path, version)))


def get_latest_version(spark: SparkSession, path: str, below: float = math.inf) -> int:
    """Return the highest table version less than ``below``, or -1 if there is none."""
    versions = (
        int(name.removeprefix("version="))
        for name in Location(spark, path).names("version=")
    )
    return max((version for version in versions if version < below), default=-1)


def has_version(spark: SparkSession, path: str, version: int) -> bool:
    """Return whether the given table version has been published."""
    return Location(spark, version_path(path, version)).exists()


def read_version(
    spark: SparkSession, path: str, schema: str, version: int | None = None
) -> DataFrame:
    """Read one table version, by default the latest. A missing version yields an empty DataFrame."""
    if version is None:
        version = get_latest_version(spark, path)
    return read_appended(spark, version_path(path, version), schema)


def read_upserted(
    spark: SparkSession, path: str, schema: str, key: Sequence[str]
) -> DataFrame:
    """Read the latest row per key from a table whose versions contain only changed rows."""
    changes = read_with_summaries(
        [_get_upsert_table(spark, path)], partial(_read_versions, spark, path, schema)
    )
    return _get_latest_rows(changes, key).drop("version")


def snapshot_upserts(
    spark: SparkSession, path: str, schema: str, key: Sequence[str]
) -> None:
    """Compact upserts into a snapshot to speed up reads. Called by the table's writer; most calls are no-ops."""
    _get_upsert_table(spark, path).catch_up(
        partial(_read_versions, spark, path, schema), partial(_get_latest_rows, key=key)
    )


def version_path(path: str, version: int) -> str:
    """Return the path of a table version."""
    return f"{path}/version={version}"


def _publish(
    table: DataFrame,
    target: Location,
    before_commit: Callable[[Location], None] | None = None,
    **options: object,
) -> None:
    with draft_of(target) as staging_dir:
        table.write.options(**options).parquet(staging_dir.path)
        if before_commit:
            before_commit(staging_dir)


def _read_stored_keys(
    folders: list[Location], key: StructType, date_col: str
) -> DataFrame:
    """Read the keys stored in ``folders``, compacting them into sorted summaries once enough files accumulate."""

    def read_keys(paths: list[str]) -> DataFrame:
        return folders[0].spark.read.schema(key).parquet(*paths)

    indexes = [
        SummarisedFolder(folder, "keys", TableLayout.of(folder, date_col).files)
        for folder in folders
    ]
    for index in indexes:
        index.catch_up(
            read_keys,
            lambda keys: keys.orderBy(key.names),
            **bloom_filter_options(key.names[-1]),
        )
    return read_with_summaries(indexes, read_keys)


def _get_upsert_table(spark: SparkSession, path: str) -> SummarisedFolder:
    table = Location(spark, path)
    return SummarisedFolder(table, "snapshots", table.names("version="))


def _read_versions(
    spark: SparkSession, path: str, schema: str, paths: list[str]
) -> DataFrame:
    options = {"basePath": str(path)} if paths else {}
    return (
        spark.read.schema(f"{schema}, version bigint")
        .options(**options)
        .parquet(*paths)
    )


def _get_latest_rows(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    row = F.struct(*changes.columns)
    return (
        changes.groupBy(*key)
        .agg(F.max_by(row, "version").alias("newest"))
        .select("newest.*")
    )


def _append_and_count(df: DataFrame, path: str, date_col: str | None) -> int:
    options = {
        # A unique attempt ID prevents this write from committing files left behind by a crashed one.
        "mapreduce.job.application.attempt.id": secrets.randbits(31),
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
    }
    observation = Observation()
    df.observe(observation, F.count("*").alias("rows")).write.options(
        **options
    ).parquet(path, "append", partitionBy=date_col)
    return observation.get["rows"]
