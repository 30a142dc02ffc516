"""Loading the standard table: sinks, failed batches, the incremental load, merges.

Every table these jobs write lives under a folder the caller names; the
``(spark, root)`` query functions use a fresh folder under the session's
shared checkpoint folder, so reruns never collide.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.functions import paths as P
from feedspark.plans import payables as pay
from feedspark.plans.worklog import (
    SUCCESS,
    WORK_LOG_COLUMNS,
    LoadWindow,
    normalized_status,
    pending_batches_of,
    with_batch_context,
)
from feedspark.session import checkpoint_root, read_table, scratch_path, stored
from feedspark.sinks.partitioned import (
    make_partitions,
    parse_save_mode,
    path_exists,
    read_partitioned,
    stored_partitions,
    write_partitioned,
)
from feedspark.sinks.versions import Version, VersionedTable

KEY = P.PARTITION_KEY
log = logging.getLogger(__name__)


# ---------------------------------------------------------------- sinks


def _standard_rows(spark: SparkSession, root: str) -> DataFrame:
    return pay.standardize_payables_feed(spark, root)


def _per_partition(table: DataFrame) -> DataFrame:
    return table.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.col("invoice_cost").cast("decimal(11,2)")).cast("double").alias("cost")
    )


def write_append(spark: SparkSession, root: str) -> DataFrame:
    """Append all standard rows, then append one day's rows again; rows and cost per partition."""
    rows = _standard_rows(spark, root)
    table = scratch_path(spark, "standard-append")
    write_partitioned(rows, table, KEY, "append")
    # The rerun's rows are the day's rows again: read them back from the
    # table (partition pruning), rather than decoding the whole feed again.
    rerun = read_partitioned(spark, table, rows.schema).filter(F.col(KEY).startswith("20260301"))
    write_partitioned(rerun, table, KEY, "append")
    return _per_partition(read_partitioned(spark, table, rows.schema))


def write_overwrite_partition(spark: SparkSession, root: str) -> DataFrame:
    """Append all rows, then overwrite only the partitions of one vendor's day batch."""
    rows = _standard_rows(spark, root)
    table = scratch_path(spark, "standard-overwrite")
    write_partitioned(rows, table, KEY, "append")
    # The batch is among the stored rows: read its day back, rather than decoding the feed again.
    batch = read_partitioned(spark, table, rows.schema).filter(
        (F.col("vendor_id") == F.lit(40960010013)) & F.col(KEY).startswith("20260301")
    )
    write_partitioned(batch, table, KEY, "overwrite")
    return _per_partition(read_partitioned(spark, table, rows.schema))


def write_error_if_exists(spark: SparkSession, root: str) -> DataFrame:
    """Write earlier partitions, then every partition in errorifexists mode, batch by partition."""
    rows = _standard_rows(spark, root)
    table = scratch_path(spark, "standard-errorifexists")
    write_partitioned(rows.filter(F.col(KEY) < "2026030500"), table, KEY, "append")
    values = pay.standardize_payables_feed(spark, root, engine="native").select(KEY)
    outcomes = write_partitioned(rows, table, KEY, "errorifexists", values=values)
    outcome_df = spark.createDataFrame(
        [(o.value, o.outcome) for o in outcomes], f"{KEY} string, outcome string"
    )
    stored = read_partitioned(spark, table, rows.schema).groupBy(F.col(KEY).alias("stored_value")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    # Rows without a partition value are stored as well.
    return outcome_df.join(stored, F.col(KEY).eqNullSafe(F.col("stored_value")), "left").select(
        KEY, "outcome", F.coalesce(F.col("rows"), F.lit(0).cast("long")).alias("rows")
    )


# ---------------------------------------------------------------- failed batches

ERROR_LOG_SCHEMA = (
    "logical_batch_id string, source_system string, origin_feed_file string, "
    "sink_partition_path string, staging_path string, standard_path string, "
    "error_kind string, error_message string, error_time timestamp"
)


def classify_batches(context: DataFrame, listing: DataFrame, record_length: int) -> DataFrame:
    """Add ``error_kind`` (NULL when loadable) to batches with context.

    First match wins: missing (no listed file at file_read_path), empty,
    truncated (length not a multiple of the record length), bad_transfer_time
    (a transfer token that does not parse, e.g. 30 February).
    """
    files = listing.select(F.col("path").alias("file_read_path"), F.col("length").alias("__length"))
    joined = context.join(files, on="file_read_path", how="left")
    token = P.name_token(F.col("origin_feed_file"))
    kind = (
        F.when(F.col("__length").isNull(), "missing")
        .when(F.col("__length") == 0, "empty")
        .when(F.col("__length") % record_length != 0, "truncated")
        .when(~P.transfer_time_valid(token), "bad_transfer_time")
    )
    message = (
        F.when(F.col("__error_kind") == "missing", F.concat(F.lit("file not found: "), F.col("file_read_path")))
        .when(F.col("__error_kind") == "empty", F.concat(F.lit("file is empty: "), F.col("file_read_path")))
        .when(
            F.col("__error_kind") == "truncated",
            F.format_string("length %d is not a multiple of %d", F.col("__length"), F.lit(record_length)),
        )
        .when(F.col("__error_kind") == "bad_transfer_time", F.concat(F.lit("invalid transfer time: "), token))
    )
    return (
        joined.withColumn("__error_kind", kind)
        .withColumn("error_message", message)
        .withColumnRenamed("__error_kind", "error_kind")
        .drop("__length")
    )


def refuse_existing(classified: DataFrame, standard_root: str, key: str, table: VersionedTable | None = None) -> DataFrame:
    """Mark loadable batches as ``exists`` when their partition is taken.

    It is taken if the standard table has its directory, or if an earlier batch of
    this run (by file name, then partition path) creates it.
    """
    order = F.struct("origin_feed_file", "sink_partition_path")
    value = F.col(KEY).cast("string")
    spark = classified.sparkSession
    taken = set(table.version().folders.values()) if table else stored_partitions(spark, standard_root, key)
    taken = spark.createDataFrame([(v,) for v in taken], "__taken string")
    classified = classified.join(taken, value == F.col("__taken"), "left")
    stored = F.col("__taken").isNotNull()
    first = classified.filter(F.col("error_kind").isNull()).groupBy(KEY).agg(F.min(order).alias("__first"))
    exists = F.col("error_kind").isNull() & (stored | (order != F.col("__first")))
    return classified.join(first, KEY, "left").select(
        *[c for c in classified.columns if c not in ("error_kind", "error_message", "__taken")],
        F.when(exists, "exists").otherwise(F.col("error_kind")).alias("error_kind"),
        F.when(exists, F.concat(F.lit("partition exists: "), value)).otherwise(F.col("error_message")).alias("error_message"),
    )


def append_error_log(errors: DataFrame, error_log_root: str) -> None:
    """Append one row per failed batch to the error-log table."""
    (
        errors.select(*WORK_LOG_COLUMNS, "error_kind", "error_message")
        .withColumn("error_time", F.current_timestamp())
        .write.mode("append")
        .parquet(error_log_root)
    )


def stored_bytes(batches: DataFrame, records: DataFrame) -> DataFrame:
    """``(file_read_path, __stored)``: bytes that the slices of each batch's file hold."""
    wanted = batches.select(F.col("file_read_path").alias("file_uri")).distinct()
    return (
        records.join(wanted, "file_uri")
        .groupBy(F.col("file_uri").alias("file_read_path"))
        .agg(F.sum(F.octet_length("record_bytes")).alias("__stored"))
    )


def refuse_incomplete(classified: DataFrame, listing: DataFrame, records: DataFrame) -> DataFrame:
    """Mark loadable batches that cannot be stored whole.

    ``incomplete``: their slices do not add up to the listed length;
    ``no_partition``: their partition path gives no partition value.
    """
    lengths = listing.groupBy(F.col("path").alias("file_read_path")).agg(F.max("length").alias("__listed"))
    joined = classified.join(stored_bytes(classified, records), "file_read_path", "left").join(lengths, "file_read_path", "left")
    stored = F.coalesce("__stored", F.lit(0))
    wrong = F.col("error_kind").isNull() & (stored != F.col("__listed"))
    text = F.format_string("%d of %d bytes present", stored, F.col("__listed"))
    astray = F.col("error_kind").isNull() & F.col(KEY).isNull()
    return joined.select(
        *[c for c in classified.columns if c not in ("error_kind", "error_message")],
        F.when(wrong, "incomplete").when(astray, "no_partition").otherwise(F.col("error_kind")).alias("error_kind"),
        F.when(wrong, text)
        .when(astray, F.concat(F.lit("no partition value: "), F.col("sink_partition_path")))
        .otherwise(F.col("error_message"))
        .alias("error_message"),
    )


def record_failures(failed: DataFrame, records: DataFrame, error_root: str) -> None:
    """Log failed batches and keep their raw bytes.

    Bytes are kept by file, so a retry replaces those of its own batches only. A failure in here is reported and swallowed,
    so it never stops the load of other batches.
    """
    try:
        append_error_log(failed, f"{error_root}/error_log")
        slices = quarantine_slices(failed, records).withColumn("batch", F.sha2("error_path", 256))
        writer = slices.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch").orc(f"{error_root}/quarantine")
    except Exception:
        log.exception("could not record failed batches under %s", error_root)


def quarantine_slices(failed: DataFrame, records: DataFrame) -> DataFrame:
    """Raw slices of failed batches' files, unchanged, keyed by their error-zone path.

    Missing files have no slices and empty files none either; short tails
    are kept as they are.
    """
    files = failed.filter(F.col("error_kind") != "missing").select(
        "logical_batch_id",
        F.col("file_read_path").alias("file_uri"),
        F.col("file_error_path").alias("error_path"),
    )
    return records.join(files, on="file_uri", how="inner").select(
        "logical_batch_id", "error_path", "record_index", "record_bytes"
    )


def _failed_context(spark: SparkSession, root: str) -> DataFrame:
    params = pay.job_params(spark, root)
    window = LoadWindow.from_params(params)
    context = with_batch_context(
        pending_batches_of(read_table(spark, root, "work_log"), window), params.get("base_path", "")
    )
    length = pay.payables_layout(spark, root).record_length
    classified = classify_batches(context, read_table(spark, root, "feed_listing"), length)
    return classified.filter(F.col("error_kind").isNotNull())


def record_batch_errors(spark: SparkSession, root: str) -> DataFrame:
    """Error-log rows for pending batches that cannot be loaded, written then read back."""
    failed = _failed_context(spark, root)
    log_root = scratch_path(spark, "error-log")
    append_error_log(failed, log_root)
    return spark.read.schema(ERROR_LOG_SCHEMA).parquet(log_root)


def quarantine_failed_batches(spark: SparkSession, root: str) -> DataFrame:
    """Raw bytes of failed batches kept in an error-zone table; originals untouched."""
    failed = _failed_context(spark, root)
    zone = scratch_path(spark, "error-zone")
    append_error_log(failed, f"{zone}/error_log")
    quarantine_slices(failed, pay.feed_records(spark, root)).write.mode("append").orc(
        f"{zone}/quarantine"
    )
    return spark.read.schema(
        "logical_batch_id string, error_path string, record_index bigint, record_bytes binary"
    ).orc(f"{zone}/quarantine")


# ---------------------------------------------------------------- incremental load


@dataclass(frozen=True)
class LoadResult:
    loaded_batches: int
    failed_batches: int
    # Every pending batch with its context, and why it was not loaded (error_kind, NULL if it was).
    batches: DataFrame


BATCH_KEY = ("origin_feed_file", "sink_partition_path")
# So many batches failing one by one look like trouble of the cluster, not of their files.
MOST_FAILURES = 16


def load_apart(batches: DataFrame, load: Callable[[DataFrame], None], most_failures: int = MOST_FAILURES) -> DataFrame:
    """Load all batches at once, or as many as can be loaded when some make the load fail.

    A set that fails is halved until the failing batches stand alone. After
    ``most_failures`` of them, sets that have failed are given up untried. Returns the key
    of each batch that was not loaded, with the ``load_error``.
    """
    spark = batches.sparkSession
    numbered = stored(batches.withColumn("__number", F.row_number().over(Window.orderBy(*BATCH_KEY))), "batches")
    sets, failures, alone = [(1, numbered.count(), "")], [], 0
    while sets:
        first, last, error = sets.pop()
        if error and alone >= most_failures:
            failures.append((first, last, error))
            continue
        try:
            load(numbered.filter(F.col("__number").between(first, last)).drop("__number"))
        except Exception as e:
            log.exception("could not load %d batches at once", last - first + 1)
            error = f"{type(e).__name__}: {e}".strip().splitlines()[0][:500]
            if first == last:
                failures.append((first, last, error))
                alone += 1
            else:
                middle = (first + last) // 2
                sets += [(middle + 1, last, error), (first, middle, error)]
    failed = spark.createDataFrame(failures, "__first int, __last int, load_error string")
    return numbered.join(F.broadcast(failed), F.col("__number").between(F.col("__first"), F.col("__last"))).select(*BATCH_KEY, "load_error")


def incremental_load(
    spark: SparkSession,
    root: str,
    work_log_root: str,
    standard_root: str,
    error_root: str,
    save_mode: str | None = None,
    table: VersionedTable | None = None,
) -> LoadResult:
    """Load every pending batch once: standard rows in, error rows and quarantine out.

    Progress lives only in the work log at ``work_log_root``: success rows are
    appended after the data write, so a rerun finds nothing pending. Failed
    batches get an error row (written before their quarantine copy) and stay
    pending, to be retried by the next run. All loadable files go in one
    partitioned write; if that fails, the failing batches are found and the others
    loaded (see :func:`load_apart`). With ``table``, rows are appended to that
    versioned table and ``standard_root`` is not used.
    """
    checkpoint_root(spark)
    params = pay.job_params(spark, root)
    key = params.get("partition_column", KEY)
    mode = parse_save_mode(save_mode or params.get("save_mode", "append"))
    layout = pay.payables_layout(spark, root)
    work_log = spark.read.parquet(work_log_root)
    window = LoadWindow.from_params(params)
    context = with_batch_context(pending_batches_of(work_log, window), params.get("base_path", ""))
    listing, slices = read_table(spark, root, "feed_listing"), pay.feed_records(spark, root)
    classified = refuse_incomplete(classify_batches(context, listing, layout.record_length), listing, slices)
    if mode == "errorifexists":
        classified = refuse_existing(classified.checkpoint(), standard_root, key, table)
    elif table and mode == "overwrite":
        raise ValueError("a versioned table is overwritten by replacing its partitions")
    classified = stored(classified, "classified")
    failed = classified.filter(F.col("error_kind").isNotNull())
    if not failed.isEmpty():
        record_failures(failed, slices, error_root)

    def load(good: DataFrame) -> None:
        files = good.select(
            F.col("file_read_path").alias("file_uri"),
            F.col("origin_feed_file").alias("__rule_feed_file"),
            F.col("sink_partition_path").alias("__rule_partition_dir"),
            F.col("logical_batch_id").alias("__rule_batch_id"),
            F.col(KEY).cast("string").alias("__rule_partition_value"),
        )
        records = slices.join(files.select("file_uri"), "file_uri", "left_semi")
        rules = pay.payables_rules(spark, root)
        rows = pay.standardize(records, layout, rules, params, work_log, batches=files.drop("file_uri"), files=files.select("file_uri"))
        rows = pay.add_run_lineage(rows, pay.run_descriptor(params))
        if table:
            table.append(rows)
        else:
            # Batches whose partition exists are refused above, so what is left can be appended.
            write_partitioned(rows, standard_root, key, "append" if mode == "errorifexists" else mode)

    good = classified.filter(F.col("error_kind").isNull())
    if not good.isEmpty():
        errors = load_apart(good, load)
        if not errors.isEmpty():
            classified = classified.join(errors, list(BATCH_KEY), "left").select(
                *[c for c in classified.columns if c not in ("error_kind", "error_message")],
                F.when(F.col("load_error").isNotNull(), "load_error").otherwise(F.col("error_kind")).alias("error_kind"),
                F.coalesce("load_error", "error_message").alias("error_message"),
            ).checkpoint()
            record_failures(classified.filter("error_kind = 'load_error'"), slices, error_root)
    counts = classified.agg(F.count_if(F.col("error_kind").isNull()).alias("good"), F.count("error_kind").alias("failed")).first()
    done = classified.select(
        *WORK_LOG_COLUMNS,
        F.lit(window.this_stage).alias("stage"),
        F.lit(params.get("pipeline_name", "standard_load")).alias("pipeline"),
        F.when(F.col("error_kind").isNull(), "SUCCESS").otherwise("FAILED").alias("status"),
        F.current_timestamp().alias("event_time"),
    )
    done.select(*work_log.columns).write.mode("append").parquet(work_log_root)
    return LoadResult(counts.good, counts.failed, classified)


def incremental_payables_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the incremental load once over a copy of the work log; the standard rows it wrote."""
    base = scratch_path(spark, "incremental")
    work_log_root = f"{base}/work_log"
    read_table(spark, root, "work_log").write.parquet(work_log_root)
    incremental_load(spark, root, work_log_root, f"{base}/standard", f"{base}/error")
    if not path_exists(spark, f"{base}/standard"):
        return pay.standardize_payables_feed(spark, root).limit(0)
    return spark.read.orc(f"{base}/standard")


def restart_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the load twice over a copy of the work log; each good batch is loaded exactly once."""
    base = scratch_path(spark, "incremental")
    work_log_root = f"{base}/work_log"
    read_table(spark, root, "work_log").write.parquet(work_log_root)
    params = pay.job_params(spark, root)
    window = LoadWindow.from_params(params)
    context = with_batch_context(
        pending_batches_of(spark.read.parquet(work_log_root), window), params.get("base_path", "")
    )
    layout = pay.payables_layout(spark, root)
    before = (
        classify_batches(context, read_table(spark, root, "feed_listing"), layout.record_length)
        .filter(F.col("error_kind").isNull())
        .select("logical_batch_id")
        .checkpoint()
    )
    for _ in range(2):
        incremental_load(spark, root, work_log_root, f"{base}/standard", f"{base}/error")
    if path_exists(spark, f"{base}/standard"):
        stored = spark.read.orc(f"{base}/standard").groupBy("logical_batch_id").agg(
            F.count(F.lit(1)).alias("rows_loaded"),
            F.countDistinct("record_process_datetime").cast("int").alias("runs_loaded"),
        )
    else:
        stored = spark.createDataFrame([], "logical_batch_id string, rows_loaded bigint, runs_loaded int")
    return before.join(stored, "logical_batch_id", "left").select(
        "logical_batch_id",
        F.coalesce(F.col("rows_loaded"), F.lit(0).cast("long")).alias("rows_loaded"),
        F.coalesce(F.col("runs_loaded"), F.lit(0)).alias("runs_loaded"),
    )


def standard_partition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rows, batches and exact cost of each partition that one incremental load stores, read back from the table."""
    stored = incremental_payables_load(spark, root)
    return stored.groupBy(F.col(KEY).cast("string").alias(KEY)).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("origin_feed_file", "source_path")).alias("batches"),
        F.sum(F.col("invoice_cost").cast("decimal(11,2)")).alias("total_cost"),
    )


def guarded_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Load only batches whose partition does not exist yet; what became of every pending batch.

    The standard table starts with the partition directories that earlier loads
    made by the work log, so their batches are refused and their content is kept.
    """
    base = scratch_path(spark, "guarded")
    work_log_root, standard_root = f"{base}/work_log", f"{base}/standard"
    work_log = read_table(spark, root, "work_log")
    work_log.write.parquet(work_log_root)
    loaded = work_log.filter((F.col("stage") == "standard") & (normalized_status() == SUCCESS))
    values = loaded.select(P.partition_value("sink_partition_path").cast("string").alias("v")).dropna().distinct()
    # One value an hour that was ever loaded.
    make_partitions(spark, standard_root, KEY, [r.v for r in values.collect()])
    result = incremental_load(spark, root, work_log_root, standard_root, f"{base}/error", "errorifexists")
    key = ["origin_feed_file", "sink_partition_path"]
    batches = result.batches.select(*key, "error_kind", F.col("partition_read_path").alias("source_path"))
    if result.loaded_batches:
        stored = spark.read.orc(standard_root).groupBy("origin_feed_file", "source_path").agg(F.count(F.lit(1)).alias("rows"))
        batches = batches.join(stored, ["origin_feed_file", "source_path"], "left")
    else:
        batches = batches.withColumn("rows", F.lit(0).cast("long"))
    written = F.col("error_kind").isNull()
    return batches.select(
        *key,
        F.when(written, "written").when(F.col("error_kind") == "exists", "exists").otherwise("failed").alias("outcome"),
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        F.when(written, SUCCESS).otherwise("FAILED").alias("logged_status"),
    )


# ---------------------------------------------------------------- current-state merge

MERGE_KEY = ("vendor_id", "invoice")
# Buckets of the state by vendor, and how many of each a vendor's invoices are spread over.
VENDOR_BUCKETS, VENDOR_SHARES = 16, 4


def _winner_order() -> F.Column:
    # Latest arrival wins (NULL is oldest), then larger file name, source
    # timestamp, cost and payment code.
    return F.struct(
        F.col("file_arrival_datetime").isNotNull().alias("has_arrival"),
        F.col("file_arrival_datetime"),
        F.col("origin_feed_file"),
        F.col("source_timestamp"),
        F.col("invoice_cost"),
        F.col("payment_code"),
    )


def state_bucket(buckets: int = VENDOR_BUCKETS, shares: int = VENDOR_SHARES) -> F.Column:
    """Bucket of an invoice: one of a few that its vendor has, so large vendors are spread and small batches touch few."""
    return F.format_string("%03d-%d", F.pmod(F.xxhash64("vendor_id"), F.lit(buckets)), F.pmod(F.xxhash64("invoice"), F.lit(shares)))


def merge_current_state(table: VersionedTable, batch_id: str, rows: DataFrame) -> Version:
    """Merge a batch of standard rows into the keyed current-state table, a versioned table by ``bucket``.

    Only the buckets that the batch has invoices in are read and replaced, in one step,
    so a merge that stops changes nothing. The version notes the batch: merging it again
    is a no-op. The winner is a maximum, so any batch order gives the same rows.
    """
    base = table.version()
    if batch_id in base.applied:
        return base
    updates = rows.filter(F.col("vendor_id").isNotNull() & F.col("invoice").isNotNull()).select(
        *MERGE_KEY,
        _winner_order().alias("w"),
        F.lit(1).cast("long").alias("versions"),
    )
    touched = {r.bucket for r in updates.select(state_bucket().alias("bucket")).distinct().collect()}
    current = table.part(base, touched.__contains__)
    if current.folders:
        stored = table.read(current).select(*MERGE_KEY, _winner_order().alias("w"), "versions")
        updates = stored.unionByName(updates)
    merged = updates.groupBy(*MERGE_KEY).agg(
        F.max("w").alias("w"), F.sum("versions").alias("versions")
    ).select(
        *MERGE_KEY,
        F.col("w.invoice_cost").alias("invoice_cost"),
        F.col("w.payment_code").alias("payment_code"),
        F.col("w.origin_feed_file").alias("origin_feed_file"),
        F.col("w.file_arrival_datetime").alias("file_arrival_datetime"),
        F.col("w.source_timestamp").alias("source_timestamp"),
        "versions",
        state_bucket().alias("bucket"),
    )
    return table.replace(merged.repartition("bucket"), touched.__contains__, batch_id)


def merge_invoice_current_state(spark: SparkSession, root: str) -> DataFrame:
    """Upsert standard rows into the current state, batch by batch, replaying one batch."""
    standard = scratch_path(spark, "standard-rows")
    pay.standardize_payables_feed(spark, root).select("origin_feed_file", *MERGE_KEY, "file_arrival_datetime", "source_timestamp", "invoice_cost", "payment_code").write.parquet(standard)
    rows = spark.read.parquet(standard)
    state = VersionedTable(spark, scratch_path(spark, "invoice-state"), "bucket", "parquet")
    bucket = F.abs(F.hash("origin_feed_file")) % 2
    first = rows.filter(bucket == 1)
    second = rows.filter(bucket == 0)
    merge_current_state(state, "second", second)
    merge_current_state(state, "first", first)
    current = merge_current_state(state, "second", second)
    return state.read(current).select(
        *MERGE_KEY, "invoice_cost", "payment_code", "origin_feed_file", "file_arrival_datetime", "versions"
    )
