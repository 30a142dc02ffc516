import os

import pytest
from pyspark.sql import functions as F

from feedspark.operators.graph import connected_components
from feedspark.plans import loading, quality
from feedspark.sinks.partitioned import parse_save_mode, write_partitioned


def test_save_modes(spark, workdir):
    for ok in (" Append", "OVERWRITE", "errorIfExists "):
        parse_save_mode(ok)
    for bad in ("ignore", "", "upsert"):
        with pytest.raises(ValueError):
            parse_save_mode(bad)
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], "p string, v int")
    root = os.path.join(workdir, "t")
    write_partitioned(df, root, "p", "append")
    write_partitioned(df.filter("p = 'a'"), root, "p", "append")
    counts = {r.p: r["count"] for r in spark.read.schema("v int, p string").orc(root).groupBy("p").count().collect()}
    assert counts == {"a": 4, "b": 1}
    write_partitioned(spark.createDataFrame([("a", 9)], "p string, v int"), root, "p", "overwrite")
    rows = sorted(tuple(r) for r in spark.read.schema("v int, p string").orc(root).collect())
    assert rows == [(3, "b"), (9, "a")]
    os.makedirs(os.path.join(root, "p=c"))
    outcomes = write_partitioned(
        spark.createDataFrame([("c", 1), ("d", 2), ("b", 5)], "p string, v int"), root, "p", "errorifexists"
    )
    assert {o.value: o.outcome for o in outcomes} == {"c": "exists", "d": "written", "b": "exists"}
    counts = {r.p: r["count"] for r in spark.read.schema("v int, p string").orc(root).groupBy("p").count().collect()}
    assert counts == {"a": 1, "b": 1, "d": 1}


def test_connected_components_match_union_find(spark):
    edges = [(1, 2), (2, 3), (3, 4), (4, 5), (5, 6), (6, 7), (10, 11), (12, 11), (20, 21), (21, 20), (30, 30)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    expected = {n: find(n) for a, b in edges if a != b for n in (a, b)}
    assert got == expected


def test_restart_loads_each_batch_once(spark, small):
    rows = loading.restart_incremental_load(spark, small).collect()
    assert rows
    assert all(r.runs_loaded == 1 for r in rows)
    from feedspark.plans.payables import feed_records

    per_file = {}
    for r in feed_records(spark, small).groupBy("file_uri").count().collect():
        per_file[r.file_uri] = r["count"]
    assert all(r.rows_loaded in per_file.values() for r in rows)


def test_quarantine_split_is_exhaustive(spark, odd):
    from feedspark.plans.payables import feed_records, payables_layout

    recs = feed_records(spark, odd)
    good, bad = quality.split_bad_records(recs, payables_layout(spark, odd))
    assert good.count() + bad.count() == recs.count()
    short = bad.filter(F.array_contains("reasons", "short"))
    assert short.filter(F.size("reasons") != 1).count() == 0


def test_sample_has_every_file(spark, small):
    from feedspark.plans.payables import feed_records

    sample = quality.sample_records_by_file(spark, small)
    rows = sample.collect()
    keys = [(r.file_uri, r.record_index) for r in rows]
    assert len(keys) == len(set(keys))
    files = {r.file_uri for r in feed_records(spark, small).select("file_uri").distinct().collect()}
    assert {r.file_uri for r in rows} == files
    again = sorted((r.file_uri, r.record_index) for r in quality.sample_records_by_file(spark, small).collect())
    assert again == sorted(keys)
