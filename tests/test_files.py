import gzip
import os

from feedspark.plans.payables import feed_records, payables_layout
from feedspark.sources.files import list_feed_files, read_feed_files
from feedspark.sources.records import scan_records


def _write_files(spark, small, folder):
    """Rebuild landed files from the slice table (one real gzip copy added)."""
    files = {}
    for r in feed_records(spark, small).orderBy("file_uri", "record_index").collect():
        files.setdefault(r.file_uri, []).append(bytes(r.record_bytes))
    written = {}
    for uri, parts in files.items():
        name = uri.rsplit("/", 1)[-1]
        target = os.path.join(folder, name)
        with open(target, "wb") as f:
            f.write(b"".join(parts))
        written[f"file:{target}"] = parts
    first_uri, parts = next(iter(written.items()))
    gz_target = os.path.join(folder, "zipped_copy.bin.gz")
    with gzip.open(gz_target, "wb") as f:
        f.write(b"".join(parts))
    written[f"file:{gz_target}"] = parts
    return written


def test_read_landed_files_round_trip(spark, small, workdir):
    written = _write_files(spark, small, workdir)
    listed = {r.path for r in list_feed_files(spark, workdir).collect()}
    assert listed == set(written)
    got = {}
    # Small ranges so that each file is read by several tasks.
    for r in read_feed_files(spark, workdir, 150, records_per_range=7).collect():
        got.setdefault(r.file_uri, {})[r.record_index] = bytes(r.record_bytes)
    assert set(got) == set(written)
    for uri, parts in written.items():
        assert [got[uri][i] for i in range(len(parts))] == parts


def test_scan_over_landed_files(spark, small, workdir):
    written = _write_files(spark, small, workdir)
    layout = payables_layout(spark, small)
    slices = read_feed_files(spark, workdir, layout.record_length)
    per_file = {r.input_file_name: r["count"] for r in scan_records(slices, layout).groupBy("input_file_name").count().collect()}
    for uri, parts in written.items():
        complete = all(len(p) == 150 for p in parts)
        assert per_file.get(uri, 0) == (len(parts) if complete else 0)
