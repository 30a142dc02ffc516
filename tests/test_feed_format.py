"""The data source for landing folders, on files that the test writes."""

import gzip
import os

import pytest
from pyspark.sql import functions as F

from feedspark.layout import declare_layout, load_layout
from feedspark.plans.landing import landed_records
from feedspark.sources import feed_format
from feedspark.sources.records import scan_records


def land(folder, name, data):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "wb") as f:
        f.write(data)


def test_folder_reads_like_its_records(spark, small, workdir):
    """Zipped, renamed and plain files give the values of a scan; unusable ones are named."""
    layout = load_layout(spark.read.parquet(f"{small}/record_layouts.parquet"), "AP150")
    records = [bytes(r.record_bytes) for r in spark.read.parquet(f"{small}/feed_records.parquet").filter("octet_length(record_bytes) = 150").limit(60).collect()]
    data = b"".join(records)
    files = {
        "partn_key_yr_hr=2026030101/a b.bin": data,
        "partn_key_yr_hr=2026030101/zipped.bin.gz": gzip.compress(data[:4000]) + gzip.compress(data[4000:]),
        "partn_key_yr_hr=2026030102/renamed.bin.gz": data,
        "partn_key_yr_hr=2026030102/short.bin": data[:-1],
        "partn_key_yr_hr=2026030102/short.bin.gz": gzip.compress(data[:-1]),
        "cut.bin.gz": gzip.compress(data)[:-9],
        "empty.bin": b"",
        "_unfinished.bin": data,
    }
    for name, content in files.items():
        land(workdir, name, content)
    rows, problems = landed_records(spark, workdir, layout)
    assert {r.file_path for r in problems.collect()} == {"partn_key_yr_hr=2026030102/short.bin", "partn_key_yr_hr=2026030102/short.bin.gz", "cut.bin.gz"}
    slices = spark.createDataFrame([("x", i, r) for i, r in enumerate(records)], "file_uri string, record_index long, record_bytes binary")
    expected = scan_records(slices, layout, keep=("record_index",)).drop("input_file_name")
    for name in ("partn_key_yr_hr=2026030101/a b.bin", "partn_key_yr_hr=2026030101/zipped.bin.gz", "partn_key_yr_hr=2026030102/renamed.bin.gz"):
        got = rows.filter(F.col("file_path") == name).drop("file_path", "partn_key_yr_hr")
        assert got.count() == 60 and got.exceptAll(expected).isEmpty()
    assert {r[0] for r in rows.select("partn_key_yr_hr").distinct().collect()} == {2026030101, 2026030102}
    part, _ = landed_records(spark, f"{workdir}/partn_key_yr_hr=2026030101", layout, base=workdir)
    whole = rows.filter("partn_key_yr_hr = 2026030101")
    assert part.count() == whole.count() == 120 and part.exceptAll(whole).isEmpty()


def test_large_files_are_read_in_ranges(workdir, monkeypatch):
    layout = declare_layout("R", [(1, "R", None), (2, "N", "9(3)")])
    land(workdir, "a.bin", "".join(f"{i:03}" for i in range(100)).encode())
    monkeypatch.setattr(feed_format, "RANGE_BYTES", 31)
    source = feed_format.FeedSource({"path": workdir, "layout": feed_format.layout_option(layout), "encoding": "ascii"})
    reader = source.reader(source.schema())
    parts = reader.partitions()
    rows = [r for part in parts for batch in reader.read(part) for r in batch.to_pylist()]
    assert len(parts) == 10 and [(r["record_index"], r["N"]) for r in rows] == [(i, i) for i in range(100)]


def test_wrong_options_are_refused():
    for options in ({}, {"layout": feed_format.layout_option(declare_layout("R", [(1, "R", None), (2, "N", "9")])), "root_policy": "x"}):
        with pytest.raises(ValueError):
            feed_format.FeedSource(options).schema()
