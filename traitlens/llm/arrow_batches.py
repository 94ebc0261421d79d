"""Helpers for functions that work on Arrow record batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Bytes of text that one step of a task holds beside its results.
SLICE_BYTES = 4 << 20


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Cut batches so that each slice holds at most ``limit`` bytes of ``column`` or one row.

    Yields each slice with its texts; a null text is an empty one.
    """
    for batch in batches:
        column_index = batch.schema.get_field_index(column)
        sizes = pc.fill_null(pc.binary_length(batch.column(column_index)), 0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(ends):
            before = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
            part = batch.slice(first, last - first)
            yield part, pc.fill_null(part.column(column_index), "").to_pylist()
            first = last


def with_arrays(batch: pa.RecordBatch, **arrays: pa.Array) -> pa.RecordBatch:
    """``batch`` with more columns at its end."""
    return pa.RecordBatch.from_arrays(
        [*batch.columns, *arrays.values()], names=[*batch.schema.names, *arrays]
    )


def with_fields(df: DataFrame, *fields: str) -> StructType:
    """The schema of ``df`` with more fields, each given as ``name type``, at its end."""
    return StructType([*df.schema.fields, *StructType.fromDDL(", ".join(fields)).fields])


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores at its end if ``df`` has such a column."""
    while name in df.columns:
        name += "_"
    return name
