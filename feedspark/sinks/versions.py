"""Partitioned tables whose live files are listed in versions.

Each write puts its files into a folder of its own. What belongs to the table is a list
of partition folders, and a change publishes a new list in one step. So partitions are
replaced, merged or dropped without touching a stored file: a change that stops half way
leaves the table as it was, and older versions stay readable.

Folders below ``root``: ``data/write=<id>/<key>=<value>`` and ``versions/v=<n>``. A version
counts once its success marker exists. One writer changes a table at a time; a change
based on a version that is no longer the latest is refused. Nothing is ever deleted here:
folders that no kept version lists can be expired by whoever owns the storage.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedspark.session import ship_package
from feedspark.sinks.partitioned import DEFAULT_PARTITION, hadoop_fs

# Each listed folder. Rows without one carry the schema, or the name of a change that was applied.
LIST = "folder string, partition string, schema string, applied string"


class TableChanged(RuntimeError):
    """Another writer published a version in the meantime."""


@dataclass(frozen=True)
class Version:
    """The live folders of a table, below ``data``, with their partition value (NULL for rows without one).

    ``applied`` names the changes that the version contains, so a repeated one can be told.
    """

    number: int
    folders: dict[str, str | None]
    schema: T.StructType | None
    applied: frozenset[str] = frozenset()


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, key: str, fmt: str = "orc"):
        self.spark, self.root, self.key, self.fmt = spark, root.rstrip("/"), key, fmt

    def _names(self, folder: str) -> list[str]:
        fs, path = hadoop_fs(self.spark, folder)
        return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []

    def _numbers(self) -> list[int]:
        return sorted(int(n[2:]) for n in self._names(f"{self.root}/versions") if n.startswith("v="))

    def version(self, number: int | None = None) -> Version:
        """One version, the latest by default; a table never written has the empty version 0."""
        if number is None:
            complete = (n for n in reversed(self._numbers()) if "_SUCCESS" in self._names(f"{self.root}/versions/v={n}"))
            number = next(complete, 0)
        if number == 0:
            return Version(0, {}, None)
        # One row for each folder, as Spark's own listing of a table holds them on the driver.
        rows = self.spark.read.schema(LIST).parquet(f"{self.root}/versions/v={number}").collect()
        schema = T.StructType.fromJson(json.loads(next(r.schema for r in rows if r.schema is not None)))
        folders = {r.folder: r.partition for r in rows if r.folder is not None}
        return Version(number, folders, schema, frozenset(r.applied for r in rows if r.applied is not None))

    def read(self, version: Version | None = None) -> DataFrame:
        """The rows of a version, the latest by default; partition values are strings."""
        version = version or self.version()
        if version.schema is None:
            raise ValueError(f"{self.root} has never been written")
        if not version.folders:
            return self.spark.createDataFrame([], version.schema)
        reader = self.spark.read.schema(version.schema).option("basePath", f"{self.root}/data").format(self.fmt)
        rows = reader.load([f"{self.root}/data/{folder}" for folder in sorted(version.folders)])
        return rows.select(*[F.col(f"`{name}`") for name in version.schema.names])  # without the id of the write

    def part(self, version: Version, covers: Callable[[str | None], bool]) -> Version:
        """The partitions of a version whose value ``covers`` accepts."""
        return replace(version, folders={f: v for f, v in version.folders.items() if covers(v)})

    def write_files(self, rows: DataFrame) -> Version:
        """Store rows without adding them to the table: a version of their own, not published."""
        fields = [f for f in rows.schema.fields if f.name != self.key]
        schema = T.StructType([*fields, T.StructField(self.key, T.StringType())])
        folder = f"write={uuid.uuid4().hex}"
        rows.withColumn(self.key, F.col(self.key).cast("string")).write.partitionBy(self.key).format(self.fmt).save(f"{self.root}/data/{folder}")
        marker, names = f"{self.key}=", self._names(f"{self.root}/data/{folder}")
        # Folder names hold some characters of a value as %XX.
        values = {n: unquote(n.removeprefix(marker)) for n in names if n.startswith(marker)}
        return Version(-1, {f"{folder}/{n}": None if v == DEFAULT_PARTITION else v for n, v in values.items()}, schema)

    def publish(self, base: Version, folders: dict[str, str | None], schema: T.StructType, change: str | None = None) -> Version:
        """Make ``folders`` the table's content, in one step, if ``base`` is still the latest version."""
        if self.version().number != base.number:
            raise TableChanged(f"{self.root} is no longer at version {base.number}")
        number = max([0, *self._numbers()]) + 1  # unfinished versions keep their number
        applied = base.applied | ({change} if change else set())
        rows = [(None, None, schema.json(), None), *((None, None, None, c) for c in sorted(applied)), *((f, v, None, None) for f, v in sorted(folders.items()))]
        self.spark.createDataFrame(rows, LIST).coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/versions/v={number}")
        return Version(number, folders, schema, applied)

    def append(self, rows: DataFrame, change: str | None = None) -> Version:
        """Add rows to their partitions. A named change that the table already contains does nothing."""
        base = self.version()
        if change in base.applied:
            return base
        new = self.write_files(rows)
        return self.publish(base, base.folders | new.folders, new.schema, change)

    def replace(self, rows: DataFrame, covers: Callable[[str | None], bool], change: str | None = None) -> Version:
        """Replace all partitions whose value ``covers`` accepts by ``rows``.

        A covered partition without rows is gone afterwards. Rows outside the covered
        partitions are refused before anything is published.
        """
        base = self.version()
        new = self.write_files(rows)
        astray = sorted(str(v) for v in new.folders.values() if not covers(v))
        if astray:
            raise ValueError(f"rows outside the replaced partitions: {', '.join(astray[:5])}")
        return self.publish(base, {f: v for f, v in base.folders.items() if not covers(v)} | new.folders, new.schema, change)

    def data_files(self, version: Version | None = None) -> DataFrame:
        """``(partition, folder, file, length)`` of every stored file that isn't empty."""
        version = version or self.version()
        schema = "partition string, folder string, file string, length bigint"
        if not version.folders:
            return self.spark.createDataFrame([], schema)
        files = self.spark.read.format("binaryFile").load([f"{self.root}/data/{f}" for f in sorted(version.folders)])
        folder = F.substring_index(F.substring_index("path", "/", -3), "/", 2).alias("folder")
        known = self.spark.createDataFrame(list(version.folders.items()), "folder string, partition string")
        listed = files.filter("length > 0").select(folder, F.substring_index("path", "/", -1).alias("file"), "length")
        return listed.join(known, "folder").select("partition", "folder", "file", "length")


def content_of(rows: DataFrame, key: str) -> DataFrame:
    """Rows and an order-free checksum of each partition; maps and the like aren't supported."""
    digest = F.sum(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]).cast("decimal(38,0)"))
    return rows.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest"))


def _packs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of one partition as one compressed piece, with its partition and size."""
    for batch in batches:
        if not batch.num_rows:
            continue
        codes = pc.dictionary_encode(batch.column(key), null_encoding="encode").indices.to_numpy()
        begin = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
        for at, end in zip(begin.tolist(), [*begin[1:].tolist(), len(codes)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as stream:
                stream.write_batch(batch.slice(at, end - at))
            data = sink.getvalue()
            columns = [batch.column(key).slice(at, 1), pa.array([data.size], pa.int64()), pa.array([pa.compress(data, "zstd", asbytes=True)], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["value", "size", "pack"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for size, pack in zip(batch.column("size"), batch.column("pack")):
            yield from pa.ipc.open_stream(pa.decompress(pack.as_buffer(), size.as_py(), "zstd"))


def merge_files(table: VersionedTable, file_bytes: int = 128 << 20) -> Version:
    """Merge the data files of partitions that have more than they need.

    Afterwards a partition has at most one file for each started ``file_bytes``. Rows keep
    all their values. The merged files are read back, and unless count and checksum
    of every partition equal those of the old files, nothing is published. Merging
    again changes nothing and publishes no version.
    """
    base = table.version()
    files = table.data_files(base)
    sizes = files.groupBy("partition").agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"))
    needed = F.ceil(F.col("bytes") / file_bytes)
    merged = {r.partition: r.needed for r in sizes.filter(F.col("files") > needed).select("partition", needed.alias("needed")).collect()}
    old = Version(-1, {f: v for f, v in base.folders.items() if v in merged}, base.schema)
    if not merged:
        return base
    rows = table.read(old)
    # Rows travel packed by column, which takes a fraction of their size one by one.
    ship_package(table.spark)
    packs = rows.mapInArrow(partial(_packs, key=table.key), "value string, size long, pack binary")
    # Packs of large partitions are spread over their files by content.
    parts = table.spark.createDataFrame([(p, int(n)) for p, n in merged.items()], "partition string, bins int")
    spread = packs.join(F.broadcast(parts), F.col("value").eqNullSafe(F.col("partition")))
    bin_ = F.pmod(F.xxhash64("pack"), F.col("bins"))
    new = table.write_files(spread.repartition("value", bin_).select("size", "pack").mapInArrow(_unpacked, rows.schema))
    before, after = content_of(rows, table.key), content_of(table.read(new), table.key)
    differ = before.exceptAll(after).unionByName(after.exceptAll(before))
    if not differ.isEmpty():
        raise RuntimeError(f"merged files of {table.root} differ from the old ones; the table is unchanged")
    return table.publish(base, {f: v for f, v in base.folders.items() if f not in old.folders} | new.folders, base.schema)
