"""Run Python over Arrow batches in slices of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

SLICE_BYTES = 8 << 20


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each piece holds about ``size`` bytes, one row at least."""
    step = max(1, batch.num_rows * size // max(batch.nbytes, 1))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def release_memory() -> None:
    """Give free memory back to the system; a Python worker waits for its next task with all it ever took."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def map_columns(df: DataFrame, make: Callable[[], Callable[..., dict]], schema: str, lists: bool = True) -> DataFrame:
    """Map the rows of ``df`` with Python, a slice at a time.

    ``make`` runs once in each task and returns the function to apply.  That
    function gets one list for each column of ``df`` (strings as ``str``, binary
    as ``bytes``) and returns the output columns by name, all equally long.
    Without ``lists`` it gets Arrow arrays, which spares a Python object for each number.
    """
    kind = _parse_datatype_string(schema)
    assert isinstance(kind, StructType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = to_arrow_schema(kind)
        apply = make()
        for batch in batches:
            for piece in slices(batch):
                made = apply(*(c.to_pylist() if lists else c for c in piece.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(made[f.name], type=f.type) for f in out], schema=out)
        release_memory()

    return df.mapInArrow(run, kind)
