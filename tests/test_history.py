"""The history of invoices, against versions worked out record by record."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import groupby, permutations

from feedspark.plans.history import arrived_invoices, extend_history, invoice_history, invoice_versions
from feedspark.sinks.versions import VersionedTable

SCHEMA = "vendor_id long, invoice long, file_arrival_datetime timestamp, origin_feed_file string, source_timestamp string, invoice_cost decimal(11,2), payment_code string"


def expected(rows):
    """Versions by walking through each invoice's arrivals; NULL is the smallest value."""
    small, invoices = lambda v: (v is not None, v), defaultdict(lambda: defaultdict(list))
    for vendor, invoice, arrival, *state in rows:
        if None not in (vendor, invoice):
            invoices[vendor, invoice][arrival].append(state)
    found = set()
    for key, arrivals in invoices.items():
        states = [(a, *max(arrivals[a], key=lambda s: [small(v) for v in s])[2:]) for a in sorted(arrivals, key=small)]
        runs = [next(run) for _, run in groupby(states, key=lambda s: s[1:])]
        for n, (start, cost, code) in enumerate(runs):
            found.add((*key, n + 1, cost, code, start, runs[n + 1][0] if n + 1 < len(runs) else None))
    return found


def versions_of(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_loads_in_any_order_give_one_history(spark, workdir):
    at = lambda day: datetime(2024, 1, day)
    a, b = Decimal("1.00"), Decimal("2.00")
    loads = {
        "x": [(1, 1, at(1), "f1", None, a, "P"), (1, 1, at(5), "f5", None, a, "P"), (2, 1, None, "f0", "t", None, None), (None, 1, at(1), "f1", None, a, "P")],
        "y": [(1, 1, at(3), "f3", None, b, "P"), (1, 1, at(3), "f2", "t", a, "Q"), (2, 1, at(3), "f3", None, None, None), (2, 1, at(4), "f3", None, None, "P")],
        "z": [(1, 1, at(3), "f3", "t", b, None), (1, 1, at(9), "f9", None, a, "P"), (1, None, at(9), "f9", None, a, "P")],
    }
    want = expected([r for rows in loads.values() for r in rows])
    assert {v[2:5] for v in want if v[0] == 1} == {(1, a, "P"), (2, b, None), (3, a, "P")}
    for order in list(permutations(loads))[::2]:
        history = VersionedTable(spark, f"{workdir}/{''.join(order)}", "bucket", "parquet")
        for name in (*order, order[0]):
            last = extend_history(history, name, spark.createDataFrame(loads[name], SCHEMA))
        assert last.number == 3 and versions_of(invoice_versions(history.read())) == want


def test_a_load_writes_only_buckets_of_its_invoices(spark, workdir):
    history = VersionedTable(spark, f"{workdir}/h", "bucket", "parquet")
    row = lambda vendor: (vendor, 1, None, "f", None, None, None)
    first = extend_history(history, "all", spark.createDataFrame([row(v) for v in range(200)], SCHEMA))
    second = extend_history(history, "one", spark.createDataFrame([row(7)], SCHEMA))
    assert len(first.folders.keys() - second.folders.keys()) == 1
    assert extend_history(history, "none", spark.createDataFrame([], SCHEMA)).folders == second.folders


def test_history_of_the_feed(spark, small):
    records = [tuple(r) for r in arrived_invoices(spark, small).select([c.split()[0] for c in SCHEMA.split(", ")]).collect()]
    want = expected(records)
    assert want and versions_of(invoice_history(spark, small)) == want
