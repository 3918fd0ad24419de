"""Small helpers the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prlens.session import scratch_path

# Word separators: space and the ASCII controls tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

# A side of a join is sent to every executor only if it holds at most this many
# values (some 10 to 40 bytes each); beyond it the join shuffles both sides.
BROADCAST_VALUES = 1_000_000

# Texts travel between Spark and Python in batches of about this many bytes, of
# which a task holds several at a time.
ARROW_BYTES = 4 << 20


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage, so a lost executor never repeats the work before it,
    and lets several later steps read the same rows. From here on the session's
    Arrow batches are small, so that long texts don't fill a task's memory.
    """
    path = scratch_path(df.sparkSession, f"llm/{purpose}")
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(ARROW_BYTES))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, values: str = "1", most: int = BROADCAST_VALUES) -> DataFrame:
    """Mark a stored frame for broadcast if it holds at most ``most`` values.

    ``values`` is the SQL count of values in a row: 1 for narrow rows, the
    size of its array for a row that carries one.
    """
    held = df.agg(F.sum(F.expr(values))).first()[0] or 0
    return F.broadcast(df) if held <= most else df


def byte_views(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text, without copying; a null text has none."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    present = column.is_valid().to_numpy(zero_copy_only=False)
    for start, end, ok in zip(ends[:-1].tolist(), ends[1:].tolist(), present.tolist()):
        yield content[start:end] if ok else content[:0]
