"""Versioned tables, rebuilt and merged partitions, and loads in which a batch fails."""

import os

import pytest
from pyspark.sql import functions as F

from feedspark.plans import loading, maintenance, payables
from feedspark.sinks.versions import TableChanged, VersionedTable, merge_files


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_versions_replace_and_drop_partitions(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/t", "p")
    with pytest.raises(ValueError):
        table.read()
    first = table.append(spark.createDataFrame([("a", 1), ("b:c/é", 2), (None, 3)], "p string, v int"))
    assert set(first.folders.values()) == {"a", "b:c/é", None}
    assert rows_of(table.read()) == [(1, "a"), (2, "b:c/é"), (3, None)]
    table.append(spark.createDataFrame([("a", 1), ("01", 4)], "p string, v int"))
    table.replace(spark.createDataFrame([("01", 5)], "p string, v int"), lambda v: v in ("a", "01"))
    assert rows_of(table.read()) == [(2, "b:c/é"), (3, None), (5, "01")]
    assert rows_of(table.read(first)) == [(1, "a"), (2, "b:c/é"), (3, None)]
    with pytest.raises(ValueError):
        table.replace(spark.createDataFrame([("x", 5)], "p string, v int"), lambda v: v == "a")
    with pytest.raises(TableChanged):
        table.publish(first, {}, first.schema)
    assert table.replace(table.read().limit(0), lambda v: True).folders == {}
    assert table.read().count() == 0


def test_unfinished_versions_do_not_count(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/t", "p")
    table.append(spark.createDataFrame([("a", 1)], "p string, v int"))
    os.makedirs(f"{workdir}/t/versions/v=2")  # a stop before the list was complete
    table.write_files(spark.createDataFrame([("a", 9)], "p string, v int"))  # and one before it was begun
    assert rows_of(table.read()) == [(1, "a")]
    assert table.append(spark.createDataFrame([("a", 2)], "p string, v int")).number == 3
    assert rows_of(table.read()) == [(1, "a"), (2, "a")]


def test_merged_files_hold_the_same_rows(spark, workdir):
    table = VersionedTable(spark, f"{workdir}/t", "p")
    rows = spark.range(400).select((F.col("id") % 3).cast("string").alias("p"), F.col("id"), F.when(F.col("id") > 9, F.uuid()).alias("u"))
    table.append(rows.repartition(5))
    table.append(table.read().filter("p = '1'"))
    table.append(spark.createDataFrame([("alone", 1, "x")], "p string, id long, u string").coalesce(1))
    old = rows_of(table.read())
    before = {r.partition: r["count"] for r in table.data_files().groupBy("partition").count().collect()}
    merged = merge_files(table)
    assert rows_of(table.read()) == old and min(before["0"], before["1"]) > 1
    assert {r.partition: r["count"] for r in table.data_files().groupBy("partition").count().collect()} == dict.fromkeys(["0", "1", "2", "alone"], 1)
    assert merge_files(table).number == merged.number
    # Smaller files: as many as needed, never more than there were.
    assert merge_files(table, 1000).number == merged.number


def test_rebuild_uses_all_landed_files(spark, small):
    rows = {r.partn_key_yr_hr: r for r in maintenance.rebuild_partitions(spark, small).collect()}
    low, high = maintenance.FIRST_HOUR, maintenance.LAST_HOUR
    listed = {r.path: r.length for r in spark.read.parquet(f"{small}/feed_listing.parquet").collect()}
    valid = {r.path for r in spark.read.parquet(f"{small}/feed_listing.parquet").filter(maintenance.P.transfer_time_valid(maintenance.P.name_token("path"))).collect()}
    stored, expected = {}, {}
    for r in payables.feed_records(spark, small).collect():
        size, count = stored.get(r.file_uri, (0, 0))
        stored[r.file_uri] = size + len(r.record_bytes), count + 1
    for uri, (size, count) in stored.items():
        value = uri.partition("partn_key_yr_hr=")[2].partition("/")[0]
        if value.isdecimal() and low <= int(value) <= high and uri in valid and listed[uri] == size and size and size % 150 == 0:
            files, records = expected.get(value, (0, 0))
            expected[value] = files + 1, records + count
    assert {k: (r.files, r.rows) for k, r in rows.items() if r.rebuilt} == expected
    kept = {r.partn_key_yr_hr: r.rows for r in loading.standard_partition_summary(spark, small).collect() if not low <= int(r.partn_key_yr_hr) <= high}
    assert {k: r.rows for k, r in rows.items() if not r.rebuilt} == kept


def test_many_failing_batches_are_given_up(spark):
    batches = spark.createDataFrame([(str(i), "p") for i in range(10)], "origin_feed_file string, sink_partition_path string")
    calls = []

    def load(part):
        calls.append(part.count())
        raise RuntimeError("down")

    failed = loading.load_apart(batches, load, most_failures=2).collect()
    assert len(failed) == 10 and {r.load_error for r in failed} == {"RuntimeError: down"} and len(calls) < 10


def test_surplus_loads_are_removed_once(spark, workdir):
    """Two loads stored file b; records repeated within a file stay."""
    rows = [("p", "a", "1", 1, 5), ("p", "a", "1", 1, 5), ("p", "b", "2", 1, 6), ("p", "b", "2", 1, 6), ("p", "b", "2", 2, 6), ("p", "b", "2", 2, 6), ("p", "a", "3", 1, 5)]
    schema = f"source_path string, origin_feed_file string, {loading.KEY} string, second int, v int"
    made = spark.createDataFrame(rows, schema).withColumn("record_process_datetime", F.timestamp_seconds("second"))
    table = VersionedTable(spark, f"{workdir}/t", loading.KEY)
    before = table.append(made)
    after = maintenance.remove_surplus_loads(table)
    assert sorted((r.origin_feed_file, r[loading.KEY], r.second) for r in table.read().collect()) == [("a", "1", 1)] * 2 + [("a", "3", 1)] + [("b", "2", 1)] * 2
    assert {f for f, v in before.folders.items() if v != "2"} < set(after.folders)
    assert maintenance.remove_surplus_loads(table).number == after.number
    assert table.append(made, "again").number == table.append(made, "again").number


def _written_plans(monkeypatch) -> list[str]:
    """Physical plans of the rows that versioned tables store from now on."""
    plans, write = [], VersionedTable.write_files

    def noted(self, rows):
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return write(self, rows)

    monkeypatch.setattr(VersionedTable, "write_files", noted)
    return plans


def test_surplus_loads_are_removed_without_a_shuffle(spark, workdir, monkeypatch):
    table = VersionedTable(spark, f"{workdir}/t", maintenance.KEY)
    for hour in (1, 2):
        rows = spark.range(3).select(F.lit("p").alias("source_path"), F.lit("f").alias("origin_feed_file"), F.lit(f"2026-03-01 0{hour}:00:00").cast("timestamp").alias("record_process_datetime"), "id", F.lit("2026030100").alias(maintenance.KEY))
        table.append(rows)
    plans = _written_plans(monkeypatch)
    maintenance.remove_surplus_loads(table)
    assert table.read().count() == 3
    assert len(plans) == 1 and "Exchange hashpartitioning" not in plans[0]


def test_rows_are_packed_before_they_are_merged(spark, workdir, monkeypatch):
    table = VersionedTable(spark, f"{workdir}/t", "p")
    values = ["id", "cast(id as decimal(11,2)) cost", "timestamp_micros(id * 1001) at", "nullif(string(id), '3') name", "named_struct('a', array(id, null)) nested", "if(id % 3 = 0, null, string(id % 3)) p"]
    table.append(spark.range(0, 60, 1, 4).selectExpr(*values))
    before, plans = rows_of(table.read()), _written_plans(monkeypatch)
    merge_files(table)
    assert rows_of(table.read()) == before and table.data_files().count() == 3
    assert "MapInArrow" in plans[0].partition("Exchange hashpartitioning")[2]
