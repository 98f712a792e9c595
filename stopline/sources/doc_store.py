"""Parquet-backed store for violation documents.

New stores are partitioned by the frame's UTC date. An externally created store may be unpartitioned. It then
stays unpartitioned, because Spark ignores top-level files next to partition directories. ``compact_store``
rewrites either layout as a date-partitioned store optimized for lookups by ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stopline.functions.times import event_time, utc_date
from stopline.schemas import TABLE_SCHEMAS
from stopline.sources.sinks import (
    TableLayout,
    append_new_rows,
    bloom_filter_options,
    fingerprint,
)
from stopline.sources.storage import Location, draft_of

DAY = "event_date"

# Documents from the frame topic also carry lineage: the source record and the detection number within it.
_STORED = f"{TABLE_SCHEMAS['violation_docs']}, msg_partition int, msg_offset bigint, hit_no int"


def get_store_layout(spark: SparkSession, store: str) -> TableLayout:
    """Return the store's layout. Raises an error if it is unsafe to append to."""
    return TableLayout.for_appending(Location(spark, store), DAY)


def merge_documents(
    docs: DataFrame, store: str, look_in: TableLayout | None = None
) -> int:
    """Insert documents with new IDs and return the number inserted. Existing documents are never updated.

    IDs are checked against the whole store, or only an earlier ``get_store_layout`` snapshot passed as ``look_in``.
    """
    return append_new_rows(
        _with_event_date(docs), store, ["violation_id"], DAY, look_in
    )


def read_documents(spark: SparkSession, store: str) -> DataFrame:
    """Read all documents in any layout. In a date-partitioned store, filtering on ``event_date`` prunes partitions."""
    layout = TableLayout.of(Location(spark, store), DAY)
    if layout.days and not layout.files and not layout.others:
        return spark.read.schema(f"{_STORED}, {DAY} date").parquet(str(store))
    return _with_event_date(
        spark.read.schema(_STORED).parquet(
            *[str(store)] * any(layout), recursiveFileLookup=True
        )
    )


def read_documents_with_merged_schema(spark: SparkSession, store: str) -> DataFrame:
    """Read all documents with schema merging, so that jobs that rewrite them preserve every column."""
    merged_schema = spark.read.parquet(
        str(store), recursiveFileLookup=True, mergeSchema=True
    ).schema
    declared_schema = StructType.fromDDL(TABLE_SCHEMAS["violation_docs"])
    extra_fields = [
        field
        for field in merged_schema
        if field.name not in (*declared_schema.names, DAY)
    ]
    return spark.read.schema(StructType(declared_schema.fields + extra_fields)).parquet(
        str(store), recursiveFileLookup=True
    )


def write_store(docs: DataFrame, target: str) -> DataFrame:
    """Stage documents, verify them against the source, and atomically publish them as a new store.

    Each date partition has a few files, sorted by ID and with Bloom filters, so a point lookup reads little more
    than the footers. If the target already exists, it must contain exactly these documents.
    """
    spark = docs.sparkSession
    with_date = _with_event_date(docs)
    location = Location(docs.sparkSession, target)

    def matches_source(folder: Location) -> bool:
        return fingerprint(
            spark.read.schema(with_date.schema).parquet(folder.path)
        ) == fingerprint(with_date)

    if not location.exists():
        with draft_of(location) as staging:
            sorted_docs = with_date.repartitionByRange(
                DAY, "violation_id"
            ).sortWithinPartitions(DAY, "violation_id")
            sorted_docs.write.options(**bloom_filter_options("violation_id")).parquet(
                staging.path, partitionBy=DAY
            )
            if not matches_source(staging):
                raise OSError(
                    f"The documents written for {target} differ from their source, and were not published"
                )
    elif not matches_source(location):
        raise FileExistsError(f"{target} holds other documents; give a new target")
    return spark.read.schema(with_date.schema).parquet(location.path)


def compact_store(spark: SparkSession, store: str, target: str) -> DataFrame:
    """Compact the store into a replacement at ``target``, leaving the source unchanged.

    Documents may be appended to the source during compaction. After switching the writer to the target, run this
    again to backfill them.
    """
    docs = read_documents_with_merged_schema(spark, store)
    if Location(spark, target).exists():
        merge_documents(docs.filter("violation_id is not null"), target)
    else:
        write_store(docs, target)
    return read_documents(spark, target)


def _with_event_date(docs: DataFrame) -> DataFrame:
    return docs.drop(DAY).withColumn(DAY, utc_date(event_time(F.col("frame_time"))))
