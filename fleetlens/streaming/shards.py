"""State of many keys held together, as one small table for each shard of the keys.

A key such as a thread or a device has few rows in a micro-batch, and a Python call with its
own state for each costs far more than the work on them.  So keys are dealt out over a fixed
number of shards, and one call handles all keys of a shard with pandas.  A micro-batch reads and
writes the tables of those shards that it has rows for.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessorHandle

#: A stream's checkpoint depends on it.
SHARDS = 1024


def shard_of(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(SHARDS)).cast("int").alias("shard")


class HeldTable:
    """The rows that a shard keeps from one micro-batch to the next."""

    def __init__(self, handle: StatefulProcessorHandle, name: str) -> None:
        self.state = handle.getValueState(name, "rows binary")

    def get(self) -> pd.DataFrame | None:
        return pa.ipc.open_stream(self.state.get()[0]).read_pandas() if self.state.exists() else None

    def put(self, rows: pd.DataFrame) -> None:
        table, sink = pa.Table.from_pandas(rows, preserve_index=False), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(table)
        self.state.update((sink.getvalue().to_pybytes(),))
