"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.session import scratch_path, ship_package

# Documents handled at once inside a task; bounds memory next to Arrow's own batches.
SLICE = 1024
SLICE_BYTES = 16 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def map_batches(df: DataFrame, fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` with this package available to the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(fn, schema)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, fewer where rows are long; empty batches are left out."""
    most = rows
    for batch in batches:
        rows = max(1, min(most, SLICE_BYTES * batch.num_rows // max(1, batch.nbytes)))
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def texts(column: pa.Array) -> list[str]:
    """A text column as strings, NULL as the empty text."""
    return [x or "" for x in column.to_pylist()]


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh table in the shared checkpoint folder and read it back.

    Cuts lineage in a way that survives lost executors, and computes the rows once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Within it, a query's shuffled files go when it ends, not when the driver next collects its garbage."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def sampled(df: DataFrame, key: str, limit: int, seed: int = 0) -> DataFrame:
    """At most ``limit`` rows, chosen by a hash of ``key``: the same ones in every run.

    Most other rows are dropped where they are read, so what is sorted and sent on
    does not grow with the table.
    """
    rows = df.count()
    order = F.xxhash64(key, F.lit(seed))
    if rows > limit:
        df = df.filter(F.pmod(order, F.lit(1_000_000)) <= 1_000_000 * (1.2 * limit + 100) / rows)
    return df.orderBy(order, key).limit(limit)


def remainder(column: str, divisor: int):
    """CRC-32 of an id written as text, modulo ``divisor``: a stable fold number."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def binary_array(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Consecutive pieces of a byte buffer as an Arrow binary column; ``ends`` holds where each piece ends."""
    offsets = np.zeros(len(ends) + 1, np.int32)
    offsets[1:] = ends
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def kept_rows(batches: Iterator[pa.RecordBatch], keeps: Callable[[list[str]], np.ndarray]) -> Iterator[pa.RecordBatch]:
    """The rows, in all their columns, whose text ``keeps`` marks as true."""
    for batch in slices(batches, 256):
        yield batch.filter(pa.array(np.asarray(keeps(texts(batch.column("text"))), bool)))


def mixed(x: np.ndarray) -> np.ndarray:
    """Hashes in which every bit depends on all bits of ``x``."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, by doubling."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[: len(values) - step], values[step:])
        have += step
    return values


def runs_of(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First positions and lengths of runs, from flags that mark where one begins."""
    first = np.flatnonzero(breaks)
    return first, np.diff(np.append(first, len(breaks)))
