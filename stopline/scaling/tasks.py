"""Helpers for running Python functions on executors via Arrow."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from stopline.session import get_task_count
from stopline.sources.storage import ship_package


def with_computed_column(
    df: DataFrame,
    output_col: str,
    return_type: DataType,
    func: Callable[[Any], Any],
    input_col: Column,
) -> DataFrame:
    """Add ``output_col`` by applying ``func`` to each value of ``input_col``. Only that column is sent to Python."""
    ship_package(df.sparkSession)
    arrow_type = to_arrow_type(return_type)

    def compute(values: pa.Array) -> pa.Array:
        return pa.array([func(value.as_py()) for value in values], arrow_type)

    return df.withColumn(output_col, F.arrow_udf(compute, return_type)(input_col))


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    *,
    takes: Sequence[str] = (),
    reads: Sequence[str] = (),
    gives: str,
    batch_rows: int = 64,
) -> DataFrame:
    """Call ``func(*takes, *reads)`` on each row and emit one row per tuple it yields.

    The columns in the DDL schema ``gives`` replace those in ``takes``. All other columns pass through
    without conversion to Python objects.
    """
    ship_package(df.sparkSession)
    passthrough_schema = df.drop(*takes).schema
    result_schema = StructType.fromDDL(gives)
    passthrough_cols = passthrough_schema.names
    result_fields = to_arrow_schema(result_schema)

    def flat_map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_rows):
                sub_batch = batch.slice(start, batch_rows)
                arguments = zip(
                    *(sub_batch[name].to_pylist() for name in (*takes, *reads))
                )
                results = [
                    (row_idx, *result)
                    for row_idx, values in enumerate(arguments)
                    for result in func(*values)
                ]
                if results:
                    row_indices, *columns = zip(*results)
                    passthrough_arrays = (
                        sub_batch.select(passthrough_cols)
                        .take(pa.array(row_indices))
                        .columns
                    )
                    result_arrays = [
                        pa.array(values, field.type)
                        for values, field in zip(columns, result_fields)
                    ]
                    yield pa.RecordBatch.from_arrays(
                        passthrough_arrays + result_arrays,
                        passthrough_cols + result_fields.names,
                    )

    return df.mapInArrow(
        flat_map_batches, StructType(passthrough_schema.fields + result_schema.fields)
    )


def preaggregate_batches(
    df: DataFrame,
    key: str,
    prefilter: Callable[[pa.Table], pa.Table] = lambda table: table,
) -> DataFrame:
    """Deduplicate each Arrow batch and aggregate it to one row per key, collecting other columns into arrays.

    This partial aggregation is stateless, so a streaming query can apply it before its keyed operator.
    ``prefilter`` can first drop the rows that operator does not need.
    """
    ship_package(df.sparkSession)
    value_cols = df.drop(key).columns

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distinct = (
                prefilter(pa.table(batch))
                .group_by([key, *value_cols], use_threads=False)
                .aggregate([])
            )
            aggregated = distinct.group_by(key, use_threads=False).aggregate(
                [(name, "list") for name in value_cols]
            )
            yield from aggregated.rename_columns([key, *value_cols]).to_batches()

    array_cols = [F.array(name).alias(name) for name in value_cols]
    return df.mapInArrow(
        aggregate_batches, df.select(key, *array_cols).schema.toNullable()
    )


def repartition_across_cores(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Repartition across all cores, by key or round-robin, for Python work that is expensive per input byte."""
    ship_package(df.sparkSession)
    return df.repartition(get_task_count(df.sparkSession), *keys)
