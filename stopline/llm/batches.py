"""Handing texts to NumPy inside tasks, in pieces of a bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stopline.llm.tables import unique_column_name, text_or_empty
from stopline.sources.storage import ship_package

SLICE_BYTES = 1 << 19

Columns = Sequence[Any]


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of rows that hold about ``size`` bytes of text. No text is ever cut."""
    costs = pc.binary_length(texts).to_numpy().astype(np.int64) + 256
    cuts = np.flatnonzero(
        np.diff((np.cumsum(costs) - costs) // size, prepend=-1)
    ).tolist()
    return map(slice, cuts, [*cuts[1:], len(texts)])


def sanitized_text() -> Column:
    """A document's text as tasks can decode it: never null, and with broken bytes replaced."""
    return F.make_valid_utf8(text_or_empty())


def map_texts(
    docs: DataFrame, step: Callable[[pa.Array], Columns], gives: str
) -> DataFrame:
    """Set the columns declared in ``gives`` to ``step`` of the texts. Only the texts go to Python."""
    ship_package(docs.sparkSession)
    schema = StructType.fromDDL(gives)
    fields = to_arrow_schema(schema)

    def compute(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                to_record_batch(step(texts[rows]), fields).to_struct_array()
                for rows in slice_by_bytes(texts)
            ]
        )

    result = unique_column_name(docs, "result")
    computed = docs.withColumn(result, F.arrow_udf(compute, schema)(sanitized_text()))
    return computed.withColumns(
        {name: F.col(result)[name] for name in schema.names}
    ).drop(result)


def map_batches(
    rows: DataFrame,
    step: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    gives: str,
) -> DataFrame:
    """``mapInArrow`` for a ``step`` that yields plain columns, in the order declared in ``gives``."""
    ship_package(rows.sparkSession)
    schema = StructType.fromDDL(gives)
    fields = to_arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: (to_record_batch(columns, fields) for columns in step(batches)),
        schema,
    )


def map_slices(
    rows: DataFrame, step: Callable[[pa.RecordBatch], Columns], gives: str
) -> DataFrame:
    """Replace each piece of rows, as measured by their non-null ``text``, with any number of new rows."""

    def each_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            step(batch[part])
            for batch in batches
            for part in slice_by_bytes(batch["text"])
        )

    return map_batches(rows, each_piece, gives)


def to_record_batch(columns: Columns, fields: pa.Schema) -> pa.RecordBatch:
    """Lists, NumPy arrays or Arrow arrays as a batch of the given types."""
    return pa.record_batch(
        [pa.array(values, field.type) for values, field in zip(columns, fields)],
        schema=fields,
    )


def to_list_array(
    values: np.ndarray | pa.Array, owners: np.ndarray, count: int
) -> pa.ListArray:
    """One list for each of ``count`` owners, from values in the order of their owners."""
    return pa.ListArray.from_arrays(
        np.searchsorted(owners, np.arange(count + 1)).astype(np.int32), pa.array(values)
    )
