"""Schemas and Arrow batches of operators that work on batches of rows."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import types as T


def extended(schema: T.StructType, **kinds: T.DataType) -> T.StructType:
    """A new schema: the given fields and one nullable field for each name."""
    return T.StructType([*schema.fields, *(T.StructField(name, kind) for name, kind in kinds.items())])


def rows_of(batches: Iterator) -> Iterator[tuple]:
    """The rows of Arrow batches one by one."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def as_batches(rows: Iterator[tuple], schema: T.StructType, most_rows: int = 1000) -> Iterator:
    """Rows as Arrow batches of a schema."""
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    kinds = to_arrow_schema(schema)
    for some in batched(rows, most_rows):
        columns = [pa.array(column, kind) for column, kind in zip(zip(*some, strict=True), kinds.types, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, schema=kinds)
