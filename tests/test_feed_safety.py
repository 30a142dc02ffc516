"""Feeds and loads under trouble: truncated and unlisted files, broken gzip, refused and repeated batches."""

import gzip
import os
import shutil

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedspark.plans import loading, payables, reports
from feedspark.sinks.partitioned import write_partitioned
from feedspark.sinks.versions import VersionedTable
from feedspark.sources.gzip import content_slices, gunzip_stream


@pytest.fixture
def feed(small, workdir):
    """A private copy of the smallest feed."""
    root = os.path.join(workdir, "feed")
    os.makedirs(root)
    for name in ("feed_records", "feed_listing", "work_log", "record_layouts", "column_rules", "job_params"):
        shutil.copy(os.path.join(small, f"{name}.parquet"), root)
    return root


def change(root, name, fn):
    path = os.path.join(root, f"{name}.parquet")
    table = fn(pq.read_table(path))
    os.chmod(path, 0o644)
    pq.write_table(table, path)


def complete_file(root):
    """A file of which every slice is whole."""
    table = pq.read_table(os.path.join(root, "feed_records.parquet"))
    sizes = table.append_column("size", pc.binary_length(table["record_bytes"])).group_by("file_uri").aggregate([("size", "min"), ("size", "count")])
    return next(r for r in sizes.to_pylist() if r["size_min"] == 150 and r["size_count"] > 5)


def test_truncated_file_that_lands_later_is_left_out(spark, feed):
    total = lambda: sum(r[0] for r in reports.invoice_totals_by_payment_code(spark, feed).select("invoices").collect())
    before = total()
    part = pa.table({"file_uri": ["file:/feeds/x/partn_key_yr_hr=2026030101/new.bin"] * 2, "record_index": [0, 1]})

    def land(table):
        whole = next(b for b in table["record_bytes"].to_pylist() if len(b) == 150)
        rows = part.append_column("record_bytes", pa.array([whole, whole[:40]], pa.binary()))
        return pa.concat_tables([table, rows.select(table.column_names).cast(table.schema)])

    change(feed, "feed_records", land)
    spark.catalog.refreshByPath(feed)
    assert total() == before


def test_running_cost_keeps_unlisted_files(spark, feed):
    uri = complete_file(feed)["file_uri"]
    before = reports.vendor_running_cost(spark, feed).count()
    change(feed, "feed_listing", lambda t: t.filter(pc.not_equal(t["path"], uri)))
    spark.catalog.refreshByPath(feed)
    assert reports.vendor_running_cost(spark, feed).count() == before


def test_gzip_members_and_damage(spark):
    data = [bytes([65 + i]) * 150 for i in range(9)]
    joined = b"".join(data)
    two = gzip.compress(joined[:700]) + gzip.compress(joined[700:])
    assert b"".join(gunzip_stream([two[:50], two[50:]])) == joined
    with pytest.raises(EOFError):
        list(gunzip_stream([two[:-12]]))
    files = [("a.bin.gz", two), ("b.bin.gz", two[:-12]), ("c.bin.gz", joined), ("d.bin", joined[:170]), ("e.bin", b""), ("f.bin", None)]
    got = content_slices(spark.createDataFrame(files, "path string, content binary"), 150).collect()
    by_file = {}
    for r in sorted(got, key=lambda r: r.record_index):
        by_file.setdefault(r.file_uri, []).append(bytes(r.record_bytes))
    assert by_file == {"a.bin.gz": data, "c.bin.gz": data, "d.bin": [data[0], joined[150:170]]}


def test_rows_without_partition_value_are_written(spark, workdir):
    rows = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "p string, v int")
    root = os.path.join(workdir, "t")
    write_partitioned(rows.filter("p = 'a'"), root, "p")
    assert {o.value: o.outcome for o in write_partitioned(rows, root, "p", "errorifexists")} == {"a": "exists", None: "written", "b": "written"}
    assert {o.outcome for o in write_partitioned(rows, root, "p", "errorifexists")} == {"exists"}
    assert sorted(r.v for r in spark.read.orc(root).collect()) == [1, 2, 3]


def run_load(spark, feed, workdir, mode="append", name="run"):
    base = os.path.join(workdir, name)
    if not os.path.exists(base):
        os.makedirs(base)
        spark.read.parquet(f"{feed}/work_log.parquet").write.parquet(f"{base}/work_log")
    result = loading.incremental_load(spark, feed, f"{base}/work_log", f"{base}/standard", f"{base}/error", mode)
    return base, result


def test_load_refuses_existing_partitions_and_incomplete_files(spark, feed, workdir):
    base, first = run_load(spark, feed, workdir)
    assert first.loaded_batches > 0
    stored = spark.read.orc(f"{base}/standard")
    # The same batches again, with a fresh work log, into the table that now has their partitions.
    spark.read.parquet(f"{feed}/work_log.parquet").write.mode("overwrite").parquet(f"{base}/again")
    again = loading.incremental_load(spark, feed, f"{base}/again", f"{base}/standard", f"{base}/error", "errorifexists")
    assert again.loaded_batches == 0
    assert spark.read.orc(f"{base}/standard").count() == stored.count()
    new = spark.read.parquet(f"{base}/again").exceptAll(spark.read.parquet(f"{feed}/work_log.parquet"))
    assert {r.status for r in new.select("status").distinct().collect()} == {"FAILED"}
    # One record of a loaded file goes missing: its batch must fail, the others load.
    name = stored.select("origin_feed_file").first()[0]
    lost = lambda t: t.filter(pc.invert(pc.and_(pc.match_substring(t["file_uri"], name), pc.equal(t["record_index"], 0))))
    change(feed, "feed_records", lost)
    spark.catalog.refreshByPath(feed)
    base, second = run_load(spark, feed, workdir, name="short")
    assert second.loaded_batches == first.loaded_batches - 1
    assert spark.read.orc(f"{base}/standard").filter(F.col("origin_feed_file") == name).isEmpty()


def test_retries_replace_quarantined_bytes_and_log_trouble_is_survived(spark, feed, workdir):
    base, first = run_load(spark, feed, workdir)
    assert first.failed_batches > 0
    kept = spark.read.orc(f"{base}/error/quarantine").count()
    run_load(spark, feed, workdir)
    assert spark.read.orc(f"{base}/error/quarantine").count() == kept
    os.makedirs(os.path.join(workdir, "blocked"))
    open(os.path.join(workdir, "blocked", "error"), "w").close()  # a file where the error folder should be
    spark.read.parquet(f"{feed}/work_log.parquet").write.parquet(f"{workdir}/blocked/work_log")
    _, third = run_load(spark, feed, workdir, name="blocked")
    assert third.loaded_batches == first.loaded_batches


def test_merge_after_a_stop_between_writes(spark, small, workdir):
    rows = payables.standardize_payables_feed(spark, small).limit(50)
    rows.write.parquet(f"{workdir}/rows")
    rows, state = spark.read.parquet(f"{workdir}/rows"), VersionedTable(spark, f"{workdir}/state", "bucket")
    loading.merge_current_state(state, "one", rows)
    # The files of the next version are written, but its list is not complete.
    state.write_files(state.read())
    os.makedirs(f"{workdir}/state/versions/v=2")
    total = lambda version: state.read(version).agg(F.sum("versions")).first()[0]
    once = total(loading.merge_current_state(state, "one", rows))
    assert once == rows.dropna(subset=["vendor_id", "invoice"]).count()
    assert total(loading.merge_current_state(state, "two", rows)) == 2 * once
    assert total(loading.merge_current_state(state, "two", rows)) == 2 * once


def test_merge_leaves_other_buckets_alone(spark, small, workdir):
    state = VersionedTable(spark, f"{workdir}/state", "bucket")
    rows = payables.standardize_payables_feed(spark, small)
    before = loading.merge_current_state(state, "all", rows)
    vendor = rows.filter("vendor_id is not null and invoice is not null").first().vendor_id
    after = loading.merge_current_state(state, "vendor", rows.filter(F.col("vendor_id") == vendor))
    changed = {v for f, v in before.folders.items() if f not in after.folders}
    assert 0 < len(changed) <= loading.VENDOR_SHARES < len(before.folders)


def test_one_batch_of_a_new_partition_is_loaded(spark, workdir):
    os.makedirs(f"{workdir}/t/{loading.KEY}=3")
    rows = [("b", "p=1", 1, None), ("a", "p=1", 1, None), ("0", "p=1", 1, "empty"), ("c", "p=2", 2, None), ("d", "p=3", 3, None), ("e", "x", None, "no_partition")]
    schema = f"origin_feed_file string, sink_partition_path string, {loading.KEY} long, error_kind string, error_message string"
    batches = spark.createDataFrame([(*r, None) for r in rows], schema)
    kinds = {r.origin_feed_file: r.error_kind for r in loading.refuse_existing(batches, f"{workdir}/t", loading.KEY).collect()}
    assert kinds == {"a": None, "b": "exists", "0": "empty", "c": None, "d": "exists", "e": "no_partition"}
