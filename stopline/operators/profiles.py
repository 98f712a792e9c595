"""Table profiling for data quality checks after a load."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, TimestampType

from stopline.scaling.joins import union_all

_COLUMN_KEY = ["table_name", "column_name"]


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, empty-string and exact distinct counts for every column."""
    unpivoted = union_all(
        _unpivot_table(table).withColumn("table_name", F.lit(name))
        for name, table in tables.items()
    )
    value_counts = unpivoted.groupBy(*_COLUMN_KEY, "value").count().groupBy(_COLUMN_KEY)
    column_stats = value_counts.agg(
        F.expr("sum(count) as n_rows"),
        F.expr("sum(count) filter (where value is null) as n_null"),
        F.expr("sum(count) filter (where value = '') as n_empty"),
        F.expr("count(value) as n_distinct"),
    )
    column_keys = [
        F.struct(F.lit(name), F.lit(column))
        for name, table in tables.items()
        for column in table.columns
    ]
    all_columns = unpivoted.sparkSession.tvf.inline(F.array(column_keys)).toDF(
        *_COLUMN_KEY
    )
    return all_columns.join(column_stats, _COLUMN_KEY, "left").fillna(0)


def _unpivot_table(table: DataFrame) -> DataFrame:
    """Unpivot a table into one ``(column_name, value)`` row per cell."""
    string_cols = [
        _canonicalize_column(field).cast("string").alias(field.name)
        for field in table.schema
    ]
    return table.select(string_cols).unpivot([], None, "column_name", "value")


def _canonicalize_column(field: StructField) -> Column:
    """Normalize a column so that string equality matches value equality, in any time zone and for -0.0."""
    if field.dataType == TimestampType():
        return F.unix_micros(field.name)
    return (
        F.col(field.name) + 0.0 if field.dataType == DoubleType() else F.col(field.name)
    )
