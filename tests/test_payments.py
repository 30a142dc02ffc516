"""Payment plans and mistyped invoices against brute force, on amounts and numbers made up for the tests."""

import random
from datetime import date, timedelta
from decimal import Decimal

from feedspark.plans import payments

RECORDS = "vendor_id long, invoice long, currency_code string, due_date date, invoice_cost decimal(11,2)"


def test_credits_are_carried_forward(spark, workdir):
    rng = random.Random(6)
    day = date(2026, 3, 1)
    rows = [(rng.choice([1, 2, None]), i, rng.choice(["USD", ""]), rng.choice([None, *(day + timedelta(d) for d in range(9))]), rng.choice([None, Decimal(rng.randrange(-9000, 9000)) / 100])) for i in range(200)]
    got = payments.plan_payments(spark.createDataFrame(rows, RECORDS), f"{workdir}/exceptions").collect()
    amounts = {}
    for vendor, _, currency, due, cost in rows:
        if None not in (vendor, due, cost):
            amounts[vendor, currency, due] = amounts.get((vendor, currency, due), 0) + cost
    credit, expected = {}, set()
    for (vendor, currency, due), amount in sorted(amounts.items()):
        before = credit.get((vendor, currency), Decimal(0))
        payment = max(amount - before, Decimal(0))
        credit[vendor, currency] = before - amount + payment
        expected.add((vendor, currency, due, amount, before, payment, credit[vendor, currency]))
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert spark.read.parquet(f"{workdir}/exceptions").count() == sum(None in (r[0], r[3], r[4]) for r in rows)


def slip(a, b):
    edits = {a[:i] + a[i + 1 :] for i in range(len(a))} | {a[:i] + c + a[i + k :] for i in range(len(a) + 1) for c in "0123456789" for k in (0, 1)}
    return b in edits | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}


def test_mistyped_numbers_equal_brute_force(spark):
    rng = random.Random(8)
    rows = [(rng.choice([1, 2]), rng.choice([None, rng.randrange(40), rng.randrange(1000, 1400)]), "", None, rng.choice([None, Decimal("5.00"), Decimal("7.10")])) for _ in range(400)]
    counts = {}
    for vendor, invoice, _, _, cost in rows:
        if None not in (invoice, cost):
            counts[vendor, cost, invoice] = counts.get((vendor, cost, invoice), 0) + 1
    expected = {(v, c, a, b, counts[v, c, a], counts[v, c, b]) for v, c, a in counts for w, d, b in counts if (v, c) == (w, d) and a < b and slip(str(a), str(b))}
    got = payments.mistyped_pairs(spark.createDataFrame(rows, RECORDS)).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 100


def test_swapped_neighbours_count_as_one_slip(spark):
    pairs = [("1234", "1324", True), ("1234", "4231", False), ("12", "21", True), ("1", "2", True), ("1123", "1123", False), ("123", "12", True), ("12345", "21354", False)]
    made = spark.createDataFrame(pairs, "a string, b string, wanted boolean")
    assert made.select(payments.one_slip(made.a, made.b) == made.wanted).distinct().collect() == [(True,)]


def test_records_are_decoded_once_for_a_payment_run(spark, small):
    plan = payments.vendor_payment_run(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "invoice_cost" in plan and "record_bytes" not in plan
