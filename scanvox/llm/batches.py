"""Running a Python function over a text column in small Arrow slices."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Text bytes handed to a function at once, unless one text alone is longer.
SLICE_BYTES = 2 << 20


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``limit`` bytes."""
    if not batch.num_rows:
        return
    sizes = np.nan_to_num(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False).astype(float))
    part = (np.cumsum(sizes) // limit).astype(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [batch.num_rows]])
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        yield batch.slice(int(a), int(b - a))


def other_columns(df: DataFrame, names: list[str]) -> list[str]:
    """Columns of ``df`` that none of ``names`` replaces; Spark ignores case in names."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def map_text(df: DataFrame, column: str, fields: list[T.StructField],
             start: Callable[[], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """Add ``fields`` computed from a text column, keeping all other columns.

    ``start`` is called once per task and returns the function that turns a
    slice of texts into one Arrow array per field.  An existing column with
    the name of a new field is replaced.
    """
    names = [f.name for f in fields]
    keep = other_columns(df, names)
    own = column in keep and df.schema[column].dataType == T.StringType()
    source = column if own else "__text"
    schema = T.StructType([df.schema[c] for c in keep] + fields)
    wide = df.select(*[df[c] for c in keep], *([] if own else [df[column].cast("string").alias(source)]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for piece in text_slices(batch, source):
                new = work(piece.column(source))
                old = [piece.column(i) for i in range(len(keep))]
                yield pa.RecordBatch.from_arrays([*old, *new], names=keep + names)

    return wide.mapInArrow(run, schema)
