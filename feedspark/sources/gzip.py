"""Feeds named ``*.gz``: gunzip the ones that really are gzip, pass the rest through.

A name ending in ``.gz`` says nothing reliable about the content: plain
records are often renamed. The first bytes decide: files whose first slice
starts with the gzip magic ``1F 8B`` are reassembled in record order,
decompressed as a stream and cut into records again. Gzip is not splittable,
so each compressed file is one task; plain files stay fully parallel.
"""

from __future__ import annotations

import logging
import zlib
from typing import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedspark.session import ship_package

log = logging.getLogger(__name__)

GZIP_MAGIC = b"\x1f\x8b"
SLICES = "file_uri string, record_index long, record_bytes binary"
# Bytes that leave a file or a decompressor at once.
OUTPUT_BYTES = 1 << 20


def is_gzip_name(uri_col: str = "file_uri"):
    return F.col(uri_col).endswith(".gz")


def gunzip_stream(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a gzip byte stream of one or more members, chunk by chunk.

    Raises ``EOFError`` when the stream ends inside a member and ``zlib.error``
    when it is damaged.
    """
    inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
    started = False
    for chunk in chunks:
        while chunk:
            started = True
            data = inflater.decompress(chunk, OUTPUT_BYTES)
            if data:
                yield data
            chunk = inflater.unconsumed_tail
            if inflater.eof:
                chunk = inflater.unused_data.lstrip(b"\0")  # members may be padded
                inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
                started = bool(chunk)
    while started and not inflater.eof and (data := inflater.decompress(inflater.unconsumed_tail, OUTPUT_BYTES)):
        yield data
    if started and not inflater.eof:
        raise EOFError("the gzip stream ends early")


def cut_records(name: str, data: Iterable[bytes], record_length: int, at: int = 0) -> Iterator[pa.RecordBatch]:
    """Slices of a file's bytes, chunk by chunk, numbered from ``at``; the last one may be short."""

    def slices(content: bytes, length: int) -> pa.RecordBatch:
        n = len(content) // length
        ends = pa.py_buffer(np.arange(0, len(content) + 1, length, dtype=np.int32))
        records = pa.BinaryArray.from_buffers(pa.binary(), n, [None, ends, pa.py_buffer(content)])
        return pa.RecordBatch.from_arrays([pa.repeat(name, n), pa.array(np.arange(at, at + n)), records], ["file_uri", "record_index", "record_bytes"])

    pending = b""
    for chunk in data:
        pending += chunk
        whole = len(pending) - len(pending) % record_length
        if whole:
            yield slices(pending[:whole], record_length)
            at += whole // record_length
        pending = pending[whole:]
    if pending:
        yield slices(pending, len(pending))


def file_records(name: str, chunks: Callable[[], Iterable[bytes]], record_length: int) -> Iterator[pa.RecordBatch]:
    """Slices of one file, expanded first when it is named ``.gz`` and really is gzip.

    ``chunks`` starts reading the file. A gzip is read to its end once before any
    slice leaves, so a damaged one gives no rows; it is reported as a warning.
    """
    first = next(iter(chunks()), b"")
    zipped = name.endswith(".gz") and first.startswith(GZIP_MAGIC)
    if zipped:
        try:
            for _ in gunzip_stream(chunks()):
                pass
        except (EOFError, zlib.error) as e:
            log.warning("cannot expand %s: %s", name, e)
            return
    yield from cut_records(name, gunzip_stream(chunks()) if zipped else chunks(), record_length)


def content_slices(files: DataFrame, record_length: int) -> DataFrame:
    """Record slices of whole files given as ``path`` and ``content``, as the ``binaryFile`` source reads them.

    Empty and NULL contents give no rows, a last slice may be short, and gzip files
    that cannot be expanded are left out with a warning.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                view = memoryview(content.as_buffer() or b"")
                yield from file_records(
                    name.as_py(), lambda: (bytes(view[i : i + OUTPUT_BYTES]) for i in range(0, len(view), OUTPUT_BYTES)), record_length
                )

    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(cut, SLICES)


def expanded_lengths(files: DataFrame) -> DataFrame:
    """``(path, expanded, problem)`` of whole files given as ``path`` and ``content``.

    ``expanded`` is the length after gunzipping what really is gzip; a file that cannot
    be expanded in full has none, but a ``problem``.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                view, length, problem = memoryview(content.as_buffer() or b""), None, None
                try:
                    zipped = name.endswith(".gz") and bytes(view[:2]) == GZIP_MAGIC
                    chunks = (bytes(view[i : i + OUTPUT_BYTES]) for i in range(0, len(view), OUTPUT_BYTES))
                    length = sum(map(len, gunzip_stream(chunks))) if zipped else len(view)
                except (EOFError, zlib.error) as e:
                    problem = str(e)
                rows.append((name, length, problem))
            columns = list(zip(*rows)) or [(), (), ()]
            kinds = (pa.string(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["path", "expanded", "problem"])

    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(measure, "path string, expanded long, problem string")


def _reslice(record_length: int):
    def gunzip_file(table: pa.Table) -> pa.Table:
        table = table.sort_by("record_index")
        chunks = table.column("record_bytes").to_pylist()
        parts = list(file_records(table.column("file_uri")[0].as_py(), lambda: iter(chunks), record_length))
        return pa.Table.from_batches(parts, pa.schema([("file_uri", pa.string()), ("record_index", pa.int64()), ("record_bytes", pa.binary())]))

    return gunzip_file


def gz_feed_slices(records: DataFrame, record_length: int) -> DataFrame:
    """Record slices of the ``.gz``-named files, decompressed where the content is gzip.

    ``records`` has file_uri, record_index and record_bytes, the slices of
    each file in order (concatenated, they rebuild the file).
    """
    ship_package(records.sparkSession)
    gz = records.filter(is_gzip_name()).select("file_uri", "record_index", "record_bytes")
    compressed = (
        gz.filter((F.col("record_index") == 0) & F.col("record_bytes").startswith(F.lit(GZIP_MAGIC)))
        .select("file_uri")
        .distinct()
    )
    plain = gz.join(compressed, on="file_uri", how="left_anti")
    zipped = gz.join(compressed, on="file_uri", how="left_semi")
    inflated = zipped.groupBy("file_uri").applyInArrow(_reslice(record_length), SLICES)
    return plain.unionByName(inflated)
