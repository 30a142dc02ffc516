"""History of vendor invoices: which cost and payment code each had, from when until when.

Files may be loaded in any order, so a late one can change versions in the middle of an
invoice's history. The stored table therefore holds the state of every invoice at each
arrival, and versions are read off it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.functions import paths as P
from feedspark.plans.loading import MERGE_KEY, state_bucket
from feedspark.plans.payables import job_params, payables_named
from feedspark.session import scratch_path
from feedspark.sinks.versions import Version, VersionedTable

ARRIVAL = [*MERGE_KEY, "file_arrival_datetime"]


def arrived_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Invoice records with their file's name and arrival; files with an impossible transfer time are left out."""
    zone = job_params(spark, root).get("arrival_time_zone", P.SOURCE_TIME_ZONE)
    uri = F.col("file_uri")
    return payables_named(spark, root).filter(P.transfer_time_valid(P.name_token(uri))).select(
        *MERGE_KEY,
        P.arrival_instant(uri, zone).alias("file_arrival_datetime"),
        P.file_name(uri).alias("origin_feed_file"),
        "source_timestamp",
        "invoice_cost",
        "payment_code",
    )


def extend_history(history: VersionedTable, load_id: str, records: DataFrame) -> Version:
    """Add a load's records to the history, a versioned table by ``bucket``.

    Of several records of an invoice that arrived together, the one with the larger file name,
    source timestamp, cost and payment code counts, in this order. Only the buckets that
    the load has invoices in are written. A load that the history already contains does nothing.
    """
    base = history.version()
    if load_id in base.applied:
        return base
    rank = F.struct("origin_feed_file", "source_timestamp", "invoice_cost", "payment_code")
    states = records.dropna(subset=list(MERGE_KEY)).select(*ARRIVAL, rank.alias("state"))
    touched = {r.bucket for r in states.select(state_bucket().alias("bucket")).distinct().collect()}
    stored = history.part(base, touched.__contains__)
    if stored.folders:
        states = states.unionByName(history.read(stored).drop("bucket"))
    latest = states.groupBy(ARRIVAL).agg(F.max("state").alias("state")).withColumn("bucket", state_bucket())
    return history.replace(latest.repartition("bucket"), touched.__contains__, load_id)


def invoice_versions(states: DataFrame) -> DataFrame:
    """Versions of each invoice from its states at each arrival; an unknown arrival is the oldest.

    Arrivals in a row with the same cost and payment code are one version.
    """
    in_time = Window.partitionBy(*MERGE_KEY).orderBy(F.col("file_arrival_datetime").asc_nulls_first())
    state = F.struct("state.invoice_cost", "state.payment_code")
    changes = states.withColumn("changed", ~F.lag(state).over(in_time).eqNullSafe(state)).filter("changed")
    return changes.select(
        *MERGE_KEY,
        F.row_number().over(in_time).alias("version"),
        "state.invoice_cost",
        "state.payment_code",
        F.col("file_arrival_datetime").alias("valid_from"),
        F.lead("file_arrival_datetime").over(in_time).alias("valid_to"),
    )


def invoice_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of every vendor invoice, from a history that two loads of half the files each have built."""
    decoded = scratch_path(spark, "arrived-invoices")
    arrived_invoices(spark, root).write.parquet(decoded)
    records = spark.read.parquet(decoded)
    history = VersionedTable(spark, scratch_path(spark, "invoice-history"), "bucket", "parquet")
    half = F.pmod(F.hash("origin_feed_file"), F.lit(2))
    extend_history(history, "first", records.filter(half == 0))
    extend_history(history, "second", records.filter(half == 1))
    return invoice_versions(history.read())
