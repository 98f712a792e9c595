"""Helpers for comparing Spark results with each other and with DuckDB results, ignoring row order."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stopline.schemas import TABLE_SCHEMAS


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (path := Path(data_dir, f"{name}.parquet")).exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str | Path) -> None:
    _assert_same(actual_df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual_df: DataFrame, expected_df: DataFrame) -> None:
    _assert_same(actual_df.toArrow(), expected_df.toArrow())


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sort_nulls_first(map(tuple, df.select(*(columns or df.columns)).collect()))


def tz_aware_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect sorted tuples like ``rows``, but with timezone-aware timestamps."""
    arrow_table = df.select(*columns or df.columns).toArrow()
    return sort_nulls_first(
        zip(*(column.to_pylist() for column in arrow_table.columns))
    )


def sort_nulls_first(tuples: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order with nulls first."""
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


def row_multiset(table: pa.Table) -> Counter:
    columns = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return Counter(map(repr, zip(*(column.to_pylist() for column in columns))))


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _assert_same(actual: pa.Table, expected: pa.Table) -> None:
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    actual_rows = row_multiset(actual)
    expected_rows = row_multiset(expected)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    assert (
        not unexpected and not missing
    ), f"surplus {sorted(unexpected)[:3]}, missing {sorted(missing)[:3]}"
