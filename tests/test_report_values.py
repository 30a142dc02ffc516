"""Report and load results against plain-Python computations from the record bytes."""

import os
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feedspark.plans import landing, quality, reports
from tests import pyebcdic


def rows_of(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def value(raw, picture):
    if picture.startswith("X"):
        return pyebcdic.text(raw)
    if "COMP-3" in picture:
        scale = re.search(r"V(9+)", picture)
        return pyebcdic.packed(raw, len(scale[1]) if scale else 0, picture.startswith("S"))
    return pyebcdic.zoned(raw)


FIELDS = (
    "vendor_id invoice invoice_cost payment_code posting_date due_date division_id base_store_id "
    "country_code currency_code operator_id po_number duplicate_flag account_id"
).split()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def feed(request, data_root):
    """The feed's folder and the wanted fields of every record of its complete files."""
    root = os.path.join(data_root, request.param)
    items = {i["field_name"].replace("-", "_"): i for i in rows_of(root, "record_layouts") if i["layout_name"] == "AP150"}
    named = {r["target"]: items[r["src"].split(".")[-1]] for r in rows_of(root, "column_rules") if r["target"] in FIELDS and r["src"]}
    files = defaultdict(list)
    for r in rows_of(root, "feed_records"):
        files[r["file_uri"]].append(r["record_bytes"])
    records = []
    for uri, slices in files.items():
        if all(len(b) == 150 for b in slices):
            for b in slices:
                cut = {n: value(b[i["byte_offset"] : i["byte_offset"] + i["byte_length"]], i["picture"]) for n, i in named.items()}
                records.append(cut | {"file_uri": uri, "bytes": b})
    assert records and set(named) == set(FIELDS)
    return root, records


def day(number):
    """A yyyyddd number as a date, None if there is no such day."""
    if number is None or number < 1000:
        return None
    year, nth = divmod(int(number), 1000)
    found = date(year, 1, 1) + timedelta(nth - 1) if nth else None
    return found if found and found.year == year else None


def total(costs):
    known = [c for c in costs if c is not None]
    return sum(known) if known else None


def grouped(records, key):
    groups = defaultdict(list)
    for r in records:
        groups[key(r)].append(r)
    return groups


def got(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_totals_by_one_or_two_fields(spark, feed):
    root, records = feed
    month = lambda r: (d := day(r["posting_date"])) and d.strftime("%Y-%m")
    late = lambda r: (p := day(r["posting_date"])) and (d := day(r["due_date"])) and (p - d).days

    def bucket(r):
        if day(r["posting_date"]) is None or day(r["due_date"]) is None:
            return "unknown"
        return next((name for most, name in ((0, "not_due"), (30, "1-30"), (60, "31-60"), (90, "61-90")) if late(r) <= most), "90+")

    cases = [
        (reports.invoice_totals_by_payment_code, ["payment_code"], "invoices", lambda r: (r["payment_code"],)),
        (reports.vendor_spend_by_month, ["vendor_id", "posting_month"], "invoices", lambda r: (r["vendor_id"], month(r))),
        (reports.invoice_aging, ["payment_code", "bucket"], "invoices", lambda r: (r["payment_code"], bucket(r))),
        (reports.currency_totals, ["country_code", "currency_code"], "records", lambda r: (r["country_code"], r["currency_code"])),
        (reports.account_spend, ["account_id"], "records", lambda r: (r["account_id"],)),
    ]
    for report, key, count, of in cases:
        want = Counter((*k, len(g), total(r["invoice_cost"] for r in g)) for k, g in grouped(records, of).items())
        assert got(report(spark, root), *key, count, "total_cost") == want, report.__name__


def test_duplicates_operators_and_shared_orders(spark, feed):
    root, records = feed
    key = lambda r: (r["vendor_id"], r["invoice"], r["invoice_cost"])
    want = Counter(
        (*k, len(g), len({r["file_uri"] for r in g}), min(r["file_uri"] for r in g), sum(r["duplicate_flag"] == "Y" for r in g))
        for k, g in grouped(records, key).items()
        if None not in k and len(g) > 1
    )
    assert got(reports.duplicate_invoices(spark, root), "vendor_id", "invoice", "invoice_cost", "copies", "files", "first_file", "flagged") == want
    people = grouped(records, lambda r: r["operator_id"].upper())
    want = Counter((k, len(g), len({r["file_uri"] for r in g}), len({r["vendor_id"] for r in g} - {None})) for k, g in people.items())
    assert got(reports.operator_activity(spark, root), "operator_id", "records", "files", "vendors") == want
    orders = grouped((r for r in records if r["po_number"] and r["vendor_id"] is not None), lambda r: r["po_number"])
    want = Counter((k, v, len(g)) for k, g in orders.items() if (v := len({r["vendor_id"] for r in g})) > 1)
    assert got(reports.po_multi_vendor(spark, root), "po_number", "vendors", "records") == want


def test_cash_requirements_count_copies_once(spark, feed):
    root, records = feed
    once = {r["bytes"][:119] + r["bytes"][120:]: r for r in records}.values()
    per_currency = defaultdict(dict)
    for (currency, due), g in grouped(once, lambda r: (r["currency_code"], day(r["due_date"]))).items():
        per_currency[currency][due] = (len(g), sum((r["invoice_cost"] or Decimal(0)) for r in g))
    want = Counter()
    for currency, days in per_currency.items():
        so_far = Decimal(0)
        for due in sorted(days, key=lambda d: d or date.max):
            so_far += days[due][1]
            want[(currency, due, *days[due], so_far)] += 1
    assert got(quality.cash_requirements(spark, root), "currency_code", "due_date", "invoices", "amount", "amount_to_date") == want


def test_rollup_levels_and_wrong_discounts(spark, feed):
    root, records = feed
    levels = {
        "store": lambda r: (r["division_id"], r["base_store_id"]),
        "division": lambda r: (r["division_id"], None),
        "total": lambda r: (None, None),
    }
    want = Counter((level, *k, len(g), total(r["invoice_cost"] for r in g)) for level, of in levels.items() for k, g in grouped(records, of).items())
    assert got(reports.division_store_rollup(spark, root), "level", "division_id", "base_store_id", "records", "total_cost") == want
    want = Counter()
    for r in rows_of(root, "feed_records"):
        b = r["record_bytes"]
        if len(b) == 150:
            rate, discount, cost = (pyebcdic.packed(b[i:j], 2) for i, j in ((73, 75), (75, 80), (80, 86)))
            if None not in (rate, discount, cost) and abs(discount - cost * rate) > Decimal("0.01"):
                want[r["file_uri"], r["record_index"], cost * rate, discount - cost * rate] += 1
    assert got(reports.discount_mismatch(spark, root), "file_uri", "record_index", "expected", "difference") == want


def test_files_against_listing_and_work_log(spark, feed):
    root, _ = feed
    listed = {r["path"]: r["length"] for r in rows_of(root, "feed_listing")}
    slices = grouped(rows_of(root, "feed_records"), lambda r: r["file_uri"])
    want = Counter()
    for path in listed.keys() | slices.keys():
        length, held = listed.get(path), [r["record_bytes"] for r in slices.get(path, [])]
        size, costs = sum(map(len, held)), [pyebcdic.packed(b[80:86], 2) for b in held if len(b) == 150]
        partial = None if length is None else length % 150
        status = "unlisted" if length is None else "empty" if not length else "size_mismatch" if size != length else "truncated" if partial else "ok"
        want[path, length, size, len(costs), partial, total(costs), costs.count(None), status] += 1
    columns = "path length record_bytes full_records partial_bytes total_cost bad_cost status".split()
    assert got(landing.file_reconciliation(spark, root), *columns) == want

    base = {r["param_key"]: r["param_value"] for r in rows_of(root, "job_params")}["base_path"]
    parts = [[base, r["staging_path"], r["sink_partition_path"], r["origin_feed_file"]] for r in rows_of(root, "work_log")]
    logged = {"/".join(p) for p in parts if None not in p}
    hour = lambda path: (found := re.search("partn_key_yr_hr=([^/]*)", path)) and found[1]
    want = Counter((path, length, hour(path)) for path, length in listed.items() if path not in logged)
    assert got(landing.unlogged_feed_files(spark, root), "path", "length", "partn_key_yr_hr") == want


def test_totals_scan_the_feed_once(spark, small, workdir):
    """A file that lands truncated between two calls is left out by the second."""
    for name in ("job_params", "record_layouts", "column_rules"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{workdir}/{name}.parquet")
    feed = spark.read.parquet(f"{small}/feed_records.parquet")
    feed.write.parquet(f"{workdir}/feed_records.parquet")
    report = reports.invoice_totals_by_payment_code(spark, workdir)
    assert report._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    before = sum(r.invoices for r in report.collect())
    short = feed.filter(F.octet_length("record_bytes") != 150).select("file_uri")
    hit = feed.join(short, "file_uri", "left_anti").groupBy("file_uri").count().orderBy("file_uri").first()
    # A truncated last record, made up for the test.
    spark.createDataFrame([(hit.file_uri, 10**6, bytearray(70))], "file_uri string, record_index long, record_bytes binary").write.mode("append").parquet(f"{workdir}/feed_records.parquet")
    assert sum(r.invoices for r in reports.invoice_totals_by_payment_code(spark, workdir).collect()) == before - hit["count"] < before
