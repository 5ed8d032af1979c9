"""Small helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``max_bytes`` each (one row at
    least), so that results many times the size of a text stay small."""
    if batch.num_rows:
        step = max(1, int(batch.num_rows * max_bytes // max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def with_fields(df: DataFrame, *fields: T.StructField) -> T.StructType:
    """The schema of ``df`` plus ``fields``; a field replaces a column of its name."""
    names = {f.name.lower() for f in fields}
    return T.StructType([f for f in df.schema if f.name.lower() not in names] + list(fields))


def append(batch: pa.RecordBatch, **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` plus ``columns``, which replace columns of the same name."""
    names = {n.lower() for n in columns}
    kept = [i for i, n in enumerate(batch.schema.names) if n.lower() not in names]
    return pa.RecordBatch.from_arrays(
        [batch.column(i) for i in kept] + list(columns.values()),
        names=[batch.schema.names[i] for i in kept] + list(columns))
