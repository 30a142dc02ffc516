"""Paying vendors: what to pay when, and invoices that were probably entered twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.functions.dates import julian_to_date
from feedspark.plans.payables import payables_named
from feedspark.plans.quality import record_content
from feedspark.session import scratch_path, stored


def payable_records(spark: SparkSession, root: str) -> DataFrame:
    """Vendor, invoice, currency, due date and cost of every record, resent copies once."""
    records = payables_named(spark, root, keep=("record_bytes",)).select(
        record_content().alias("content"),
        "vendor_id",
        "invoice",
        F.coalesce("currency_code", F.lit("")).alias("currency_code"),
        julian_to_date("due_date").alias("due_date"),
        F.col("invoice_cost").cast("decimal(11,2)").alias("invoice_cost"),
    )
    # Copies agree in every column, so this keeps one of each and combines before its shuffle.
    return records.distinct()


def settle(amounts: DataFrame) -> DataFrame:
    """Payments per vendor, currency and due date, with credits set off against later invoices.

    ``amounts`` has one row per ``vendor_id, currency_code, due_date``. The credit left after a
    date is how far the running total lies below its highest value so far, or below zero.
    """
    so_far = Window.partitionBy("vendor_id", "currency_code").orderBy("due_date").rowsBetween(Window.unboundedPreceding, 0)
    total = F.col("__total")
    settled = amounts.withColumn("__total", F.sum("amount").over(so_far)).withColumn("credit_after", F.greatest(F.max(total).over(so_far), F.lit(0)) - total)
    before = F.lag("credit_after", 1, 0).over(Window.partitionBy("vendor_id", "currency_code").orderBy("due_date"))
    settled = settled.withColumn("credit_before", before).withColumn("payment", F.greatest(F.col("amount") - F.col("credit_before"), F.lit(0)))
    money = [F.col(c).cast("decimal(21,2)").alias(c) for c in ("amount", "credit_before", "payment", "credit_after")]
    return settled.select("vendor_id", "currency_code", "due_date", *money)


def plan_payments(records: DataFrame, exceptions_root: str) -> DataFrame:
    """Settle all records; those without vendor, due date or cost are written to ``exceptions_root``."""
    planned = F.col("vendor_id").isNotNull() & F.col("due_date").isNotNull() & F.col("invoice_cost").isNotNull()
    records.filter(~planned).write.mode("append").parquet(exceptions_root)
    return settle(records.filter(planned).groupBy("vendor_id", "currency_code", "due_date").agg(F.sum("invoice_cost").alias("amount")))


def vendor_payment_run(spark: SparkSession, root: str) -> DataFrame:
    """What to pay each vendor on each due date."""
    # The plan and its exceptions both read the records: they are decoded once.
    return plan_payments(stored(payable_records(spark, root), "payable-records"), scratch_path(spark, "payment-exceptions"))


def one_slip(a: Column, b: Column) -> Column:
    """Whether one text becomes the other by a single typing slip: a character replaced, added or left out, or two neighbours swapped."""
    def swapped(i: Column) -> Column:
        return F.concat(a.substr(F.lit(1), i - 1), a.substr(i + 1, F.lit(1)), a.substr(i, F.lit(1)), a.substr(i + 2, F.length(a))) == b

    swap = (F.length(a) == F.length(b)) & (F.length(a) > 1) & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), swapped)
    return (F.levenshtein(a, b) == 1) | (a != b) & swap


def mistyped_pairs(records: DataFrame) -> DataFrame:
    """Pairs of invoice numbers of one vendor and cost that differ by one typing slip.

    Two such numbers agree once a digit is left out of either or of one, so only numbers
    that share what is left are compared.
    """
    known = records.dropna(subset=["vendor_id", "invoice", "invoice_cost"]).groupBy("vendor_id", "invoice_cost", "invoice").agg(F.count(F.lit(1)).alias("records"))
    text = F.col("invoice").cast("string")
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text))))
    keyed = known.withColumn("rest", F.explode(F.array_distinct(F.concat(F.array(text), shorter))))
    key = ["vendor_id", "invoice_cost", "rest"]
    a, b = (keyed.select(*key, F.col("invoice").alias(f"invoice_{x}"), F.col("records").alias(f"records_{x}")) for x in "ab")
    pairs = a.join(b, key).filter("invoice_a < invoice_b").drop("rest").filter(one_slip(F.col("invoice_a").cast("string"), F.col("invoice_b").cast("string")))
    return pairs.distinct().select("vendor_id", "invoice_cost", "invoice_a", "invoice_b", "records_a", "records_b")


def mistyped_duplicate_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoices probably entered twice, with a typing slip in the number."""
    return mistyped_pairs(payable_records(spark, root))
