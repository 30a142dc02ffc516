"""Payables reports over the decoded feed.

Reports read the scanned records through :func:`payables_named`, or totals by few
keys through :func:`totals_of_complete_files`, so only the fields they use are
decoded. Amounts stay exact decimals; sums of ``decimal(11,2)`` are
``decimal(21,2)``. Aggregations combine map-side before
their shuffle, so a vendor or file holding a large share of the rows does
not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.functions import paths as P
from feedspark.functions.dates import julian_to_date
from feedspark.plans.payables import payables_named, totals_of_complete_files
from feedspark.session import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return payables_named(spark, root)


def invoice_totals_by_payment_code(spark: SparkSession, root: str) -> DataFrame:
    """Invoice count and exact total cost per payment code."""
    return totals_of_complete_files(spark, root, ["payment_code"]).withColumnRenamed("records", "invoices")


def vendor_spend_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Invoices, exact spend and credit count per vendor and posting month."""
    posted = julian_to_date(F.col("posting_date"))
    return (
        _records(spark, root)
        .withColumn("posting_month", F.date_format(posted, "yyyy-MM"))
        .groupBy("vendor_id", "posting_month")
        .agg(
            F.count(F.lit(1)).alias("invoices"),
            F.sum("invoice_cost").alias("total_cost"),
            F.count(F.when(F.col("invoice_cost") < 0, 1)).alias("credits"),
        )
    )


def duplicate_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Vendor invoices recorded more than once with the same amount."""
    return (
        _records(spark, root)
        .filter(
            F.col("vendor_id").isNotNull()
            & F.col("invoice").isNotNull()
            & F.col("invoice_cost").isNotNull()
        )
        .groupBy("vendor_id", "invoice", "invoice_cost")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("file_uri").alias("files"),
            F.min("file_uri").alias("first_file"),
            F.count(F.when(F.col("duplicate_flag") == "Y", 1)).alias("flagged"),
        )
        .filter(F.col("copies") > 1)
    )


def credit_memo_summary(spark: SparkSession, root: str) -> DataFrame:
    """Credits (negative costs) per vendor against gross and net amounts."""
    cost = F.col("invoice_cost")
    return (
        _records(spark, root)
        .filter(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(
            F.count(F.when(cost < 0, 1)).alias("credits"),
            F.sum(F.when(cost < 0, cost)).alias("credit_total"),
            F.sum(F.when(cost > 0, cost)).alias("gross_total"),
            F.sum(cost).alias("net_total"),
        )
        .filter(F.col("credits") > 0)
    )


def discount_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Records whose discount amount differs from cost times rate by more than a cent."""
    recs = payables_named(spark, root, complete_files_only=False)
    expected = F.col("invoice_cost") * F.col("discount_percent")
    return (
        recs.filter(
            F.col("invoice_cost").isNotNull()
            & F.col("discount_percent").isNotNull()
            & F.col("discount_amount").isNotNull()
        )
        .select(
            "file_uri",
            "record_index",
            "invoice_cost",
            "discount_percent",
            "discount_amount",
            expected.alias("expected"),
            (F.col("discount_amount") - expected).alias("difference"),
        )
        .filter(F.abs(F.col("difference")) > F.lit(0.01).cast("decimal(3,2)"))
    )


def invoice_aging(spark: SparkSession, root: str) -> DataFrame:
    """Invoices and exact amounts per payment code and days-past-due bucket."""
    posted = julian_to_date(F.col("posting_date"))
    due = julian_to_date(F.col("due_date"))
    days = F.datediff(posted, due)
    bucket = (
        F.when(posted.isNull() | due.isNull(), "unknown")
        .when(days <= 0, "not_due")
        .when(days <= 30, "1-30")
        .when(days <= 60, "31-60")
        .when(days <= 90, "61-90")
        .otherwise("90+")
    )
    return (
        _records(spark, root)
        .withColumn("bucket", bucket)
        .groupBy("payment_code", "bucket")
        .agg(F.count(F.lit(1)).alias("invoices"), F.sum("invoice_cost").alias("total_cost"))
    )


def division_store_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Records and exact cost by store within division, by division and in total."""
    level = (
        F.when(F.grouping_id() == 0, "store")
        .when(F.grouping_id() == 1, "division")
        .otherwise("total")
    )
    return (
        _records(spark, root)
        .rollup("division_id", "base_store_id")
        .agg(
            level.alias("level"),
            F.count(F.lit(1)).alias("records"),
            F.sum("invoice_cost").alias("total_cost"),
        )
        .select("level", "division_id", "base_store_id", "records", "total_cost")
    )


def top_vendors_by_cost(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` vendors with the largest exact total cost (ties: smaller vendor id)."""
    totals = (
        _records(spark, root)
        .filter(F.col("vendor_id").isNotNull())
        .groupBy("vendor_id")
        .agg(F.sum("invoice_cost").alias("total_cost"), F.count(F.lit(1)).alias("invoices"))
    )
    order = [F.col("total_cost").desc_nulls_last(), F.col("vendor_id").asc()]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "vendor_id",
        "total_cost",
        "invoices",
    )


# Records per block of the running-sum computation: each block is summed in
# one task, then blocks are chained by prefix sums of their totals.
RUNNING_BLOCK = 1 << 16


def vendor_running_cost(spark: SparkSession, root: str) -> DataFrame:
    """Running exact cost per vendor in landing order.

    Order within a vendor: file modification time (unlisted files last), file
    URI, record index. The sum is computed in blocks of consecutive records of
    one vendor and file, so a vendor with a huge share of the records is spread
    over many tasks: block totals are prefix-summed per vendor (a table of
    blocks, far smaller than the records), and each record adds its block's
    offset to its running sum inside the block.
    """
    listing = read_table(spark, root, "feed_listing").select(
        F.col("path").alias("file_uri"), "modification_time"
    )
    recs = (
        _records(spark, root)
        .filter(F.col("vendor_id").isNotNull())
        .select("file_uri", "record_index", "vendor_id", "invoice_cost")
    )
    recs = recs.join(listing, on="file_uri", how="left")
    recs = recs.withColumn("unlisted", F.col("modification_time").isNull()).withColumn(
        "block", F.floor(F.col("record_index") / RUNNING_BLOCK)
    )
    cost = F.coalesce(F.col("invoice_cost"), F.lit(0).cast("decimal(11,2)"))
    block_key = ["vendor_id", "unlisted", "modification_time", "file_uri", "block"]
    blocks = recs.groupBy(*block_key).agg(
        F.sum(cost).alias("block_cost"), F.count(F.lit(1)).alias("block_rows")
    )
    before = (
        Window.partitionBy("vendor_id")
        .orderBy("unlisted", "modification_time", "file_uri", "block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = blocks.select(
        *block_key,
        F.coalesce(F.sum("block_cost").over(before), F.lit(0).cast("decimal(21,2)")).alias("cost_offset"),
        F.coalesce(F.sum("block_rows").over(before), F.lit(0)).alias("row_offset"),
    )
    within = Window.partitionBy(*block_key).orderBy("record_index").rowsBetween(
        Window.unboundedPreceding, 0
    )
    local = recs.select(
        *block_key,
        "record_index",
        F.sum(cost).over(within).alias("local_cost"),
        F.row_number().over(Window.partitionBy(*block_key).orderBy("record_index")).alias("local_seq"),
    )
    # The modification time belongs to the file and may be NULL, which never equals itself.
    offsets = offsets.drop("unlisted", "modification_time")
    joined = local.join(offsets, on=["vendor_id", "file_uri", "block"])
    return joined.select(
        "file_uri",
        "record_index",
        "vendor_id",
        (F.col("row_offset") + F.col("local_seq")).cast("long").alias("seq"),
        (F.col("cost_offset") + F.col("local_cost")).cast("decimal(21,2)").alias("running_cost"),
    )


def currency_totals(spark: SparkSession, root: str) -> DataFrame:
    """Exact totals by country and currency, with each currency's share of its country."""
    totals = totals_of_complete_files(spark, root, ["country_code", "currency_code"])
    per_country = Window.partitionBy("country_code")
    return totals.withColumn(
        "share", F.col("records") / F.sum("records").over(per_country)
    )


def operator_activity(spark: SparkSession, root: str) -> DataFrame:
    """Records, files and vendors per operator id (case and padding ignored)."""
    return (
        _records(spark, root)
        .withColumn("operator_id", F.upper(F.trim(F.col("operator_id"))))
        .groupBy("operator_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("file_uri").alias("files"),
            F.countDistinct("vendor_id").alias("vendors"),
        )
    )


def po_multi_vendor(spark: SparkSession, root: str) -> DataFrame:
    """Purchase orders billed by two or more vendors."""
    return (
        _records(spark, root)
        .filter(
            F.col("po_number").isNotNull()
            & (F.col("po_number") != 0)
            & F.col("vendor_id").isNotNull()
        )
        .groupBy("po_number")
        .agg(
            F.countDistinct("vendor_id").alias("vendors"),
            F.count(F.lit(1)).alias("records"),
            F.array_sort(F.collect_set("vendor_id")).alias("vendor_ids"),
        )
        .filter(F.col("vendors") >= 2)
    )


def account_spend(spark: SparkSession, root: str) -> DataFrame:
    """Records, exact spend and credits per general-ledger account."""
    return (
        _records(spark, root)
        .groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.sum("invoice_cost").alias("total_cost"),
            F.count(F.when(F.col("invoice_cost") < 0, 1)).alias("credits"),
        )
    )


def partition_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records, files and distinct vendors per hourly landing partition."""
    recs = payables_named(spark, root, complete_files_only=False)
    return (
        recs.withColumn(P.PARTITION_KEY, P.partition_dir_value("file_uri"))
        .groupBy(P.PARTITION_KEY)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.countDistinct("file_uri").alias("files"),
            F.countDistinct("vendor_id").alias("vendors"),
        )
    )
