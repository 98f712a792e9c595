"""Lossless table export and import as JSON Lines or CSV."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stopline.sources.storage import materialize

_CORRUPT_RECORD_COLUMN = "_unfit_line"
_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# JSON Lines files are splittable. Multiline CSV is not, so each file is read by a single task.
FORMAT_OPTIONS = {
    "json": {"timeZone": "UTC", "ignoreNullFields": "true"},
    "csv": {
        "timeZone": "UTC",
        "header": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class LoadResult(NamedTuple):
    """The parsed rows of an export and the raw ``line`` of each corrupt record."""

    rows: DataFrame
    unfit: DataFrame


def write_export(df: DataFrame, path: str, dialect: str = "json") -> None:
    """Write a DataFrame as JSON Lines or CSV. JSON omits null fields."""
    df.write.format(dialect).options(
        **FORMAT_OPTIONS[dialect], **_TIMESTAMP_OPTIONS
    ).save(path)


def read_export(
    spark: SparkSession, path: str, schema: str, dialect: str = "json"
) -> LoadResult:
    """Parse an export once using the given schema. Missing fields become null."""
    reader = spark.read.format(dialect).schema(
        f"{schema}, {_CORRUPT_RECORD_COLUMN} string"
    )
    parsed = materialize(
        reader.options(
            **FORMAT_OPTIONS[dialect], columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN
        ).load(path)
    )
    corrupt_record = F.col(_CORRUPT_RECORD_COLUMN)
    return LoadResult(
        parsed.filter(corrupt_record.isNull()).drop(_CORRUPT_RECORD_COLUMN),
        parsed.filter(corrupt_record.isNotNull()).select(corrupt_record.alias("line")),
    )
