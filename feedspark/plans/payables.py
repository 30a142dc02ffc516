"""The accounts-payable feed: loading, scanning and standardizing.

Tables under a feed root folder (``<root>/<name>.parquet``):

* ``feed_records``   one row per record slice: file_uri, record_index, record_bytes
* ``feed_listing``   the landing zone's file listing: path, modification_time, length
* ``work_log``       the audit table of batch events per stage
* ``record_layouts`` record layouts, one row per item
* ``column_rules``   the rule set mapping scanned rows to the standard table
* ``job_params``     run parameters (param_key, param_value)
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.functions import paths as P
from feedspark.layout import Layout, load_layout
from feedspark.operators.rules import Rule, SqlExpr, apply_rules, named_view, rules_from_table
from feedspark.session import read_table, stored
from feedspark.sources.records import full_slices, scan_records

DEFAULT_LAYOUT = "AP150"
RECORD_BYTES = "record_bytes"
# Records that a task decodes. Partitioned writes sort the rows, some 1.3 KB each, which so few do in memory.
RECORDS_PER_TASK = 1 << 16
# The values of so many files are sent to the records; with more, Spark picks the join.
MOST_FILES_SENT = 1 << 17


def job_params(spark: SparkSession, root: str) -> dict[str, str]:
    """Run parameters as a dict (a handful of configuration rows)."""
    return {r["param_key"]: r["param_value"] for r in read_table(spark, root, "job_params").collect()}


def payables_layout(spark: SparkSession, root: str, name: str | None = None) -> Layout:
    if name is None:
        name = job_params(spark, root).get("layout_name", DEFAULT_LAYOUT)
    return load_layout(read_table(spark, root, "record_layouts"), name)


def payables_rules(spark: SparkSession, root: str) -> list[Rule]:
    return rules_from_table(read_table(spark, root, "column_rules"))


def feed_records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_records")


def scan_payables(
    spark: SparkSession,
    root: str,
    *,
    complete_files_only: bool = True,
    keep: Sequence[str] = ("file_uri", "record_index"),
    layout: Layout | None = None,
    engine: str = "native",
    blank_short: bool = False,
) -> DataFrame:
    """Decoded payables records (see :func:`feedspark.sources.records.scan_records`)."""
    params = job_params(spark, root)
    layout = layout or payables_layout(spark, root, params.get("layout_name", DEFAULT_LAYOUT))
    return scan_records(
        feed_records(spark, root),
        layout,
        encoding=params.get("encoding", "ebcdic"),
        collapse_root=params.get("schema_retention_policy", "collapse_root") == "collapse_root",
        complete_files_only=complete_files_only,
        keep=keep,
        engine=engine,
        blank_short=blank_short,
    )


def payables_named(
    spark: SparkSession,
    root: str,
    *,
    complete_files_only: bool = True,
    keep: Sequence[str] = ("file_uri", "record_index"),
) -> DataFrame:
    """Scanned records under their standard names, with exact decoded types.

    Reports read from this view; Catalyst prunes it to the fields they use.
    """
    scanned = scan_payables(spark, root, complete_files_only=complete_files_only, keep=keep)
    return named_view(scanned, payables_rules(spark, root), keep=keep)


def totals_of_complete_files(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """Records and exact ``total_cost`` by ``keys``, over complete files, in one scan of the feed.

    Totals are taken per file first, so truncated files are left out when few rows remain.
    This suits keys with few values in a file.
    """
    keep = ("file_uri", RECORD_BYTES)
    slices = named_view(scan_payables(spark, root, keep=keep, blank_short=True), payables_rules(spark, root), keep=keep)
    whole = F.col(RECORD_BYTES).isNotNull()
    per_file = slices.groupBy("file_uri", *keys).agg(
        F.count_if(whole).alias("records"), F.sum("invoice_cost").alias("total_cost"), F.every(whole).alias("whole")
    )
    complete = per_file.withColumn("whole", F.every("whole").over(Window.partitionBy("file_uri"))).filter("whole")
    return complete.groupBy(*keys).agg(F.sum("records").alias("records"), F.sum("total_cost").cast("decimal(21,2)").alias("total_cost"))


def staging_batches(work_log: DataFrame) -> DataFrame:
    """Batch id of each landed file: its latest upstream ``staging`` row.

    One row per (origin_feed_file, sink_partition_path); ties on event time
    go to the larger batch id.
    """
    return (
        work_log.filter(
            (F.col("stage") == "staging")
            & F.col("origin_feed_file").isNotNull()
            & F.col("sink_partition_path").isNotNull()
        )
        .groupBy("origin_feed_file", "sink_partition_path")
        .agg(F.max(F.struct("event_time", "logical_batch_id")).alias("latest"))
        .select(
            "origin_feed_file",
            "sink_partition_path",
            F.col("latest.logical_batch_id").alias("logical_batch_id"),
        )
    )


# The parameter map that the rule set reads, from the columns of ``file_params``.
FILE_PARAMS = {
    "partitionReadPath": SqlExpr("`__rule_read_path`"),
    "originFeedFile": SqlExpr("`__rule_feed_file`"),
    "partnKeyYrHr": SqlExpr("`__rule_partition_value`"),
    "logicalBatchId": SqlExpr("`__rule_batch_id`"),
}


def file_params(
    files: DataFrame, work_log: DataFrame | None, batches: DataFrame | None = None, arrival_zone: str = P.SOURCE_TIME_ZONE
) -> DataFrame:
    """Batch parameters of each distinct file in ``files`` (a ``file_uri`` column), keyed by ``__rule_uri``.

    The batch id comes from the work log (one row per landed
    file) unless ``batches`` supplies it, with columns ``__rule_feed_file``,
    ``__rule_partition_dir`` and ``__rule_batch_id``; a column
    ``__rule_partition_value`` there replaces the value cut from the URI.
    """
    uri = F.col("__rule_uri")
    per_file = (
        files.select(F.col("file_uri").alias("__rule_uri"))
        .distinct()
        .withColumns(
            {
                "__rule_read_path": P.parent_path(uri),
                "__rule_feed_file": P.file_name(uri),
                "__rule_partition_dir": F.substring_index(P.parent_path(uri), "/", -1),
                "__rule_partition_value": P.partition_dir_value(uri),
                "__rule_arrival": P.arrival_instant(uri, arrival_zone),
            }
        )
    )
    if batches is None:
        batches = staging_batches(work_log).select(
            F.col("origin_feed_file").alias("__rule_feed_file"),
            F.col("sink_partition_path").alias("__rule_partition_dir"),
            F.col("logical_batch_id").alias("__rule_batch_id"),
        )
    if "__rule_partition_value" in batches.columns:
        per_file = per_file.drop("__rule_partition_value")
    return per_file.join(batches, on=["__rule_feed_file", "__rule_partition_dir"], how="left")


def with_batch_params(scanned: DataFrame, work_log: DataFrame) -> tuple[DataFrame, dict]:
    """Attach per-file batch parameters to scanned rows.

    Everything derived from a file's URI (read path, file name, partition,
    arrival time, batch id) is computed once per distinct file and joined
    back, so string work grows with the number of files, not records.
    Returns the rows with helper columns, and the parameter map.
    """
    per_file = file_params(scanned.select(F.col("input_file_name").alias("file_uri")), work_log)
    return scanned.join(per_file, on=F.col("input_file_name") == F.col("__rule_uri"), how="left"), FILE_PARAMS


def with_file_params(records: DataFrame, per_file: DataFrame, length: int, gather: bool = True) -> DataFrame:
    """Full slices of complete files with the parameters of their file (see :func:`file_params`).

    What is known of each file is stored first, so the slices needn't be shuffled to be joined.
    With ``gather`` they are shuffled once, while they are short: slices of one partition
    value go to one task, or to several if there are many.
    """
    short = F.count_if(F.octet_length(RECORD_BYTES) != length) > 0
    held = records.groupBy(F.col("file_uri").alias("__held")).agg(F.count(F.lit(1)).alias("__records"), short.alias("__short"))
    parts = F.ceil(F.sum("__records").over(Window.partitionBy("__rule_partition_value")) / RECORDS_PER_TASK)
    known = stored(held.join(per_file, F.col("__held") == F.col("__rule_uri"), "left").withColumn("__parts", parts), "files")
    total, files = known.agg(F.coalesce(F.sum("__records"), F.lit(0)), F.count(F.lit(1))).first()

    def joined(slices: DataFrame, values: DataFrame) -> DataFrame:
        return slices.join(F.broadcast(values) if files <= MOST_FILES_SENT else values, F.col("file_uri") == F.col("__held"), "left")

    slices = full_slices(records, length)
    if gather:
        places = known.select("__held", "__short", "__parts", F.col("__rule_partition_value").alias("__value")).dropDuplicates(["__held"])
        tasks = max(records.sparkSession.sparkContext.defaultParallelism, -(-total // RECORDS_PER_TASK))
        placed = joined(slices, places).filter(~F.coalesce("__short", F.lit(False)))
        slices = placed.repartition(tasks, "__value", F.pmod(F.xxhash64(RECORD_BYTES), "__parts")).select(*records.columns)
    return joined(slices, known.select("__held", "__short", *per_file.columns)).filter(~F.coalesce("__short", F.lit(False)))


def standardize(
    records: DataFrame,
    layout: Layout,
    rules: Sequence[Rule],
    params: dict[str, str],
    work_log: DataFrame | None,
    *,
    files: DataFrame,
    batches: DataFrame | None = None,
    keep: Sequence[str] = (),
    collapse_root: bool = True,
    engine: str = "vectorized",
) -> DataFrame:
    """Record slices of complete files to standard rows with the rule set.

    Batch parameters (see :func:`file_params`) are joined to the slices, and slices of one
    partition brought together, before decoding makes each row several times as long.
    The ``native`` engine suits callers that read few columns; it leaves slices where they are.
    """
    zone = params.get("arrival_time_zone", P.SOURCE_TIME_ZONE)
    per_file = file_params(files, work_log, batches, zone)
    scanned = scan_records(
        with_file_params(records, per_file, layout.record_length, gather=engine == "vectorized"),
        layout,
        encoding=params.get("encoding", "ebcdic"),
        collapse_root=collapse_root,
        complete_files_only=False,
        keep=(*keep, *per_file.columns),
        engine=engine,
    )
    return apply_rules(scanned, rules, FILE_PARAMS, zone)


def standardize_payables_feed(spark: SparkSession, root: str, keep: Sequence[str] = (), engine: str = "vectorized") -> DataFrame:
    """The standard payables table: every record of every complete file, 94 columns."""
    params, records = job_params(spark, root), feed_records(spark, root)
    return standardize(
        records,
        payables_layout(spark, root, params.get("layout_name", DEFAULT_LAYOUT)),
        payables_rules(spark, root),
        params,
        read_table(spark, root, "work_log"),
        files=records.select("file_uri"),
        keep=keep,
        collapse_root=params.get("schema_retention_policy", "collapse_root") == "collapse_root",
        engine=engine,
    )


def run_descriptor(params: dict[str, str]) -> dict[str, str]:
    """Lineage values stamped on standard rows."""
    return {
        "workflow_name": params.get("workflow_name"),
        "process_name": params.get("process_name"),
        "source_system": params.get("source_system"),
        "processing_stage": params.get("processing_stage"),
        "created_by": params.get("created_by"),
    }


def add_run_lineage(df: DataFrame, descriptor: dict[str, str]) -> DataFrame:
    """Stamp every row with the run descriptor (constant columns)."""
    return df.withColumns({k: F.lit(v).cast("string") for k, v in descriptor.items()})
