"""Upkeep of the standard table: rebuilding partitions from landed files, merging small files, removing batches loaded twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.functions import paths as P
from feedspark.plans import payables as pay
from feedspark.plans.loading import incremental_load
from feedspark.session import read_table, scratch_path, stored
from feedspark.sinks.versions import Version, VersionedTable, merge_files

KEY = P.PARTITION_KEY
# The week that rebuild_partitions rebuilds, both ends included.
FIRST_HOUR, LAST_HOUR = 2026030100, 2026030723
RERUN_DAY = "20260301"


def usable_files(listing: DataFrame, records: DataFrame, record_length: int, first: int, last: int) -> DataFrame:
    """``file_uri`` of listed files in a range of partitions that can be loaded.

    They hold whole records, as many bytes as listed, and their name has no transfer
    time or a valid one.
    """
    listed = listing.filter(
        P.partition_dir_value("path").try_cast("long").between(first, last)
        & (F.col("length") > 0)
        & (F.col("length") % record_length == 0)
        & P.transfer_time_valid(P.name_token("path"))
    ).select(F.col("path").alias("file_uri"), "length")
    stored = records.join(listed.select("file_uri"), "file_uri", "left_semi").groupBy("file_uri").agg(F.sum(F.octet_length("record_bytes")).alias("stored"))
    return listed.join(stored, "file_uri").filter("stored = length").select("file_uri")


def rebuild(spark: SparkSession, root: str, table: VersionedTable, first: int = FIRST_HOUR, last: int = LAST_HOUR) -> Version:
    """Replace the partitions from ``first`` to ``last`` by the standard rows of all their landed files.

    The work log only names the batches. A partition in the range without a usable file
    is gone afterwards; others stay as they are. Until the new rows are all stored,
    the table keeps its old ones.
    """
    params, layout = pay.job_params(spark, root), pay.payables_layout(spark, root)
    records = pay.feed_records(spark, root)
    files = usable_files(read_table(spark, root, "feed_listing"), records, layout.record_length, first, last).checkpoint()
    rules, work_log = pay.payables_rules(spark, root), read_table(spark, root, "work_log")
    rows = pay.standardize(records.join(files, "file_uri", "left_semi"), layout, rules, params, work_log, files=files)
    rows = pay.add_run_lineage(rows, pay.run_descriptor(params))
    return table.replace(rows, lambda value: value is not None and value.isdecimal() and first <= int(value) <= last)


def _exact_cost() -> F.Column:
    return F.sum(F.col("invoice_cost").cast("decimal(11,2)")).alias("total_cost")


BATCH = ["source_path", "origin_feed_file"]


def remove_surplus_loads(table: VersionedTable) -> Version:
    """Where loads stored a batch more than once, keep the rows of the first one.

    A load writes all rows of a batch at once and stamps them with its start, so rows
    of one batch with another stamp are surplus, and records that repeat within a file
    or in other files stay. Only partitions with a surplus are replaced, in one step.
    """
    base = table.version()
    loads = stored(table.read(base).groupBy(KEY, *BATCH).agg(F.min("record_process_datetime").alias("first"), F.max("record_process_datetime").alias("last")), "loads")
    doubled = {r[0] for r in loads.filter("first < last").select(KEY).distinct().collect()}
    if not doubled:
        return base
    rows = table.read(table.part(base, doubled.__contains__))
    first = loads.select(*[F.col(c).alias(f"__{c}") for c in BATCH], F.col(KEY).alias("__value"), "first")
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in BATCH] + [F.col(KEY).eqNullSafe(F.col("__value")), F.col("record_process_datetime").eqNullSafe(F.col("first"))]
    return table.replace(rows.join(first, same, "left_semi"), doubled.__contains__)


def batches_of(rows: DataFrame) -> DataFrame:
    """Rows and exact cost of each stored batch."""
    return rows.groupBy(F.col("source_path").alias("origin_feed_path"), "origin_feed_file", KEY).agg(F.count(F.lit(1)).alias("rows"), _exact_cost())


def rebuild_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Load the table incrementally, rebuild a week of it from the landed files, and sum up each partition."""
    base = scratch_path(spark, "rebuilt")
    table = VersionedTable(spark, f"{base}/standard", KEY)
    read_table(spark, root, "work_log").write.parquet(f"{base}/work_log")
    incremental_load(spark, root, f"{base}/work_log", "", f"{base}/error", table=table)
    rebuild(spark, root, table)
    value = F.col(KEY).try_cast("long")
    return table.read().groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct("source_path", "origin_feed_file")).alias("files"), _exact_cost()
    ).select(KEY, F.coalesce(value.between(FIRST_HOUR, LAST_HOUR), F.lit(False)).alias("rebuilt"), "rows", "files", "total_cost")


def compact_standard_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Append all standard rows and one day's rows again, merge the small files this leaves, and sum up each partition."""
    table = VersionedTable(spark, f"{scratch_path(spark, 'merged')}/standard", KEY)
    table.append(pay.standardize_payables_feed(spark, root))
    table.append(table.read().filter(F.col(KEY).startswith(RERUN_DAY)))
    before = table.version()
    after = merge_files(table)

    def files(version: Version, name: str) -> DataFrame:
        return table.data_files(version).groupBy(F.col("partition").alias(KEY)).agg(F.count(F.lit(1)).alias(name))

    counted = files(before, "files_before").join(files(after, "files_after").withColumnRenamed(KEY, "value"), F.col(KEY).eqNullSafe(F.col("value"))).drop("value")
    stored = table.read(after).groupBy(F.col(KEY).alias("value")).agg(F.count(F.lit(1)).alias("rows"), _exact_cost())
    return stored.join(counted, F.col(KEY).eqNullSafe(F.col("value"))).select(KEY, "rows", "total_cost", "files_before", "files_after")
