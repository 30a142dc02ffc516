"""Read landed fixed-length feed files into record slices.

The listing comes from Spark's ``binaryFile`` source without its content
column, so no file is read on the driver. Each file is cut into
record-aligned byte ranges; the ranges (a small table) are spread over tasks,
and each task reads only its ranges, so one huge file is read by many tasks
in parallel. Files named ``*.gz`` whose first bytes are the gzip magic are not
splittable: the task of its first range expands all of it as a stream.

Output: ``file_uri``, ``record_index``, ``record_bytes``, the same shape as a
table of slices, so every scan and job works on either. A trailing partial
record comes out as a short slice, which fails its file in complete-file scans.
"""

from __future__ import annotations

from typing import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.session import ship_package
from feedspark.sources.gzip import GZIP_MAGIC, OUTPUT_BYTES, cut_records, file_records

SLICE_SCHEMA = "file_uri string, record_index bigint, record_bytes binary"

# Records per byte range read by one task.
RECORDS_PER_RANGE = 1 << 16


def list_feed_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """``path``, ``modification_time`` and ``length`` of every file under ``path``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(path).select(
        "path", F.col("modificationTime").alias("modification_time"), "length"
    )


def _open(uri: str):
    if uri.startswith("file:"):
        local = "/" + uri[len("file:"):].lstrip("/")
        return pafs.LocalFileSystem(), local
    return pafs.FileSystem.from_uri(uri)


def _read_ranges(record_length: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri, start, end in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "end"))):
                fs, local = _open(uri)
                with fs.open_input_file(local) as f:

                    def chunks(begin: int = 0, until: int | None = None) -> Iterator[bytes]:
                        f.seek(begin)
                        while until is None or begin < until:
                            data = f.read(OUTPUT_BYTES if until is None else min(OUTPUT_BYTES, until - begin))
                            if not data:
                                return
                            begin += len(data)
                            yield data

                    if uri.endswith(".gz") and f.read(2) == GZIP_MAGIC:
                        if start == 0:  # the first range expands the whole file
                            yield from file_records(uri, chunks, record_length)
                        continue
                    yield from cut_records(uri, chunks(start, end), record_length, start // record_length)

    return read


def read_feed_files(
    spark: SparkSession,
    path: str,
    record_length: int,
    *,
    pattern: str | None = None,
    records_per_range: int = RECORDS_PER_RANGE,
) -> DataFrame:
    """Record slices of every file under ``path`` (see the module notes)."""
    ship_package(spark)
    listing = list_feed_files(spark, path, pattern).filter(F.col("length") > 0)
    span = record_length * records_per_range
    chunks = F.ceil(F.col("length") / F.lit(span)).cast("int")
    ranges = listing.select("path", "length", F.explode(F.sequence(F.lit(0), chunks - 1)).alias("chunk")).select(
        "path", (F.col("chunk") * span).cast("long").alias("start"), F.least("length", (F.col("chunk") + 1) * span).cast("long").alias("end")
    )
    # About one task per range of the usual size, however many small files there are.
    total = listing.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    ranges = ranges.repartition(max(spark.sparkContext.defaultParallelism, -(-total // span)), "path", "start")
    return ranges.mapInArrow(_read_ranges(record_length), SLICE_SCHEMA)
