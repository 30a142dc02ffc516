"""Landing folders as a Spark data source: ``spark.read.format("feed")``.

    register_feed_format(spark)
    rows = (
        spark.read.format("feed")
        .option("layout", layout_option(layout))
        .option("encoding", "ebcdic")
        .load("file:/feeds/ap/in/payables")
    )

Options: ``layout`` (required), ``encoding`` (``ebcdic`` or ``ascii``), ``root_policy``
(``collapse_root``, or ``keep_original`` for one struct named after the layout's root),
``base`` (the folder that ``file_path`` is relative to, by default the one read) and
``problems``. Each row has ``file_path``, ``record_index`` and the layout's columns.

A file that cannot be expanded, or whose last record is short, gives no rows. With
``problems`` set to ``true`` the source lists those files and why, instead of records.

Large files are read in ranges by many tasks; a gzip file is read by one, as a stream.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from feedspark.layout import Layout, build_layout
from feedspark.session import ship_package
from feedspark.sources.gzip import GZIP_MAGIC, OUTPUT_BYTES, gunzip_stream
from feedspark.sources.vectorized import column_specs, decode_any, spark_type

# Bytes of a plain file that one task reads.
RANGE_BYTES = 64 << 20
KEY_FIELDS = [T.StructField("file_path", T.StringType()), T.StructField("record_index", T.LongType())]
PROBLEM_FIELDS = [T.StructField("file_path", T.StringType()), T.StructField("problem", T.StringType())]
LAYOUT_FIELDS = {
    "field_seq": "seq", "level": "level", "field_name": "name", "parent_seq": "parent_seq", "byte_offset": "offset",
    "byte_length": "length", "picture": "picture_text", "redefines": "redefines", "occurs": "occurs",
}


def layout_option(layout: Layout) -> str:
    """A layout as the text that the ``layout`` option takes."""
    return json.dumps({"name": layout.name, "items": [{c: getattr(i, a) for c, a in LAYOUT_FIELDS.items()} for i in layout.items]})


@dataclass
class FileRange(InputPartition):
    """Bytes of one file; a file that turns out to be a gzip belongs to its first range."""

    path: str
    name: str
    start: int
    end: int
    length: int


class FeedReader(DataSourceReader):
    def __init__(self, options: dict[str, str], schema: T.StructType):
        self.path, self.problems = options["path"], options.get("problems", "false").lower() == "true"
        self.base = options.get("base", self.path)
        self.encoding = options.get("encoding", "ebcdic").lower()
        self.layout = layout_of(options)
        self.collapse = collapses(options)
        self.schema = pa.schema([pa.field(f.name, _arrow(f.dataType)) for f in schema.fields])

    def partitions(self) -> list[FileRange]:
        fs, root = _file_system(self.path)
        _, base = _file_system(self.base)
        found = fs.get_file_info(root)
        files = [found] if found.is_file else fs.get_file_info(pafs.FileSelector(root, recursive=True))
        size, out = self.layout.record_length, []
        step = max(1, RANGE_BYTES // size) * size
        for file in files:
            name = file.path.removeprefix(base.rstrip("/") + "/")
            if file.is_file and not file.base_name.startswith(("_", ".")):
                out += [FileRange(file.path, name, at, min(at + step, file.size), file.size) for at in range(0, file.size, step)]
        return out

    def _content(self, part: FileRange) -> tuple[bool, Iterator[bytes]]:
        """Whether a range's file is a gzip, and the bytes that belong to the range, expanded."""
        fs, _ = _file_system(self.path)

        def chunks(start: int, end: int) -> Iterator[bytes]:
            with fs.open_input_file(part.path) as f:
                f.seek(start)
                while start < end and (data := f.read(min(OUTPUT_BYTES, end - start))):
                    start += len(data)
                    yield data

        zipped = part.name.endswith(".gz") and next(chunks(0, 2), b"") == GZIP_MAGIC
        if not zipped:
            return False, chunks(part.start, part.end)
        return True, gunzip_stream(chunks(0, part.length)) if part.start == 0 else iter(())

    def _problem(self, part: FileRange) -> str | None:
        """Why a range's file gives no rows."""
        zipped, content = self._content(part)
        length = part.length
        if zipped:
            try:
                length = sum(map(len, content))
            except (EOFError, zlib.error) as e:
                return f"cannot be expanded: {e}"
        left = length % self.layout.record_length
        return f"the last record has {left} of {self.layout.record_length} bytes" if left else None

    def read(self, part: FileRange) -> Iterator[pa.RecordBatch]:
        problem = self._problem(part)
        if self.problems:
            if problem and part.start == 0:
                yield pa.RecordBatch.from_arrays([pa.array([part.name]), pa.array([problem])], schema=self.schema)
            return
        if problem:
            return
        size, at, pending = self.layout.record_length, part.start // self.layout.record_length, b""
        specs = column_specs(self.layout, self.collapse)
        for chunk in self._content(part)[1]:
            pending += chunk
            n = len(pending) // size
            if n:
                m = np.frombuffer(pending, np.uint8, n * size).reshape(n, size)
                columns = [pa.array([part.name] * n), pa.array(range(at, at + n), pa.int64()), *(decode_any(m, s, self.encoding) for s in specs)]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, self.schema)], schema=self.schema)
                at, pending = at + n, pending[n * size :]


class FeedSource(DataSource):
    """Files of fixed-length records."""

    @classmethod
    def name(cls) -> str:
        return "feed"

    def schema(self) -> T.StructType:
        if self.options.get("problems", "false").lower() == "true":
            return T.StructType(PROBLEM_FIELDS)
        specs = column_specs(layout_of(self.options), collapses(self.options))
        return T.StructType([*KEY_FIELDS, *(T.StructField(s.name, spark_type(s)) for s in specs)])

    def reader(self, schema: T.StructType) -> FeedReader:
        return FeedReader(dict(self.options), schema)


def layout_of(options: dict[str, str]) -> Layout:
    if not options.get("layout"):
        raise ValueError("the feed source needs the option layout")
    given = json.loads(options["layout"])
    return build_layout(given["name"], given["items"])


def collapses(options: dict[str, str]) -> bool:
    policy = options.get("root_policy", "collapse_root").lower()
    if policy not in ("collapse_root", "keep_original"):
        raise ValueError(f"unknown root policy {policy!r}")
    return policy == "collapse_root"


def _file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path, and the path in it; a path without a scheme is a local one."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return (pafs.LocalFileSystem(), path) if path.startswith("/") else pafs.FileSystem.from_uri(path)


def _arrow(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def register_feed_format(spark: SparkSession) -> None:
    """Make the format ``feed`` known to a session."""
    ship_package(spark)
    spark.dataSource.register(FeedSource)
