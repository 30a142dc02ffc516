"""Spark jobs against independent DuckDB formulations of the same results."""

import math
import os
from decimal import Decimal

import duckdb
import pytest

from feedspark.plans import quality, reports
from feedspark.plans.decoding import decode_implied_decimal

TABLES = ("feed_records", "feed_listing", "work_log", "job_params", "record_layouts", "column_rules")


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize() if v == v.to_integral_value() else v
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def test_dedupe_matches_python(spark, small):
    from feedspark.plans.payables import feed_records

    recs = feed_records(spark, small).collect()
    listing = {r.path: r.modification_time for r in spark.read.parquet(f"{small}/feed_listing.parquet").collect()}
    groups = {}
    for r in recs:
        b = bytes(r.record_bytes)
        if len(b) != 150:
            continue
        key = b[:119] + b"\x40" + b[120:]
        mt = listing.get(r.file_uri)
        order = (mt is None, mt or 0, r.file_uri, r.record_index)
        cur = groups.get(key)
        groups[key] = (min(cur[0], order), cur[1] + 1) if cur else (order, 1)
    expected = sorted((o[2], o[3], n) for o, n in groups.values())
    got = sorted(tuple(r) for r in quality.dedupe_resent_records(spark, small).collect())
    assert got == expected


def test_top_vendors_and_running_cost(spark, small):
    top = reports.top_vendors_by_cost(spark, small).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    costs = [r.total_cost for r in top]
    assert costs == sorted(costs, reverse=True)
    run = reports.vendor_running_cost(spark, small).collect()
    by_vendor = {}
    for r in run:
        by_vendor.setdefault(r.vendor_id, []).append(r)
    for rows in by_vendor.values():
        seqs = sorted(r.seq for r in rows)
        assert seqs == list(range(1, len(rows) + 1))
    for r in top:
        assert r.total_cost == sum(
            (x.running_cost for x in run if x.vendor_id == r.vendor_id and x.seq == max(
                y.seq for y in run if y.vendor_id == r.vendor_id)),
        )


def test_approximations_within_bounds(spark, small):
    exact = {r.partn_key_yr_hr: r.vendors for r in reports.partition_row_counts(spark, small).collect()}
    approx = {r.partn_key_yr_hr: r.vendors_estimate for r in quality.approx_distinct_vendors(spark, small).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        tol = 1 if n < 20 else 0.05 * n
        assert abs(approx[k] - n) <= tol
    from feedspark.plans.payables import payables_named

    costs = {}
    for r in payables_named(spark, small).select("division_id", "invoice_cost").collect():
        if r.invoice_cost is not None:
            costs.setdefault(r.division_id, []).append(float(r.invoice_cost))
    for r in quality.approx_cost_quantiles(spark, small).collect():
        values = sorted(costs[r.division_id])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
