"""The landing zone: file listing, transfer times, zones and reconciliation.

Everything here works per file, so the tables are as large as the number of
files, not records; only :func:`file_reconciliation` reads the records, and
it aggregates them per file with a map-side combine first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.functions import paths as P
from feedspark.functions.decode import packed_sql, FieldSource
from feedspark.layout import Layout
from feedspark.plans.payables import feed_records, job_params, payables_layout
from feedspark.session import read_table
from feedspark.sources.feed_format import layout_option, register_feed_format


def _listing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_listing")


def landed_records(
    spark: SparkSession, path: str, layout: Layout, *, encoding: str = "ebcdic", root_policy: str = "collapse_root", base: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """All records of the files below ``path`` as one typed table, and the files that gave none.

    The first table has ``file_path`` (relative to ``base``, by default ``path``),
    ``record_index``, the partition number from the path and the layout's columns. The
    second names each unusable file and its problem.
    """
    register_feed_format(spark)
    reader = spark.read.format("feed").options(layout=layout_option(layout), encoding=encoding, root_policy=root_policy, base=base or path)
    rows = reader.load(path)
    value = P.partition_dir_value("file_path").try_cast("long").alias(P.PARTITION_KEY)
    columns = [F.col(f"`{c}`") for c in rows.columns[2:]]
    return rows.select("file_path", "record_index", value, *columns), reader.option("problems", "true").load(path)


def clock_hms(ts) -> F.Column:
    """``HH:mm:ss`` of a timestamp's UTC clock (independent of the session zone)."""
    secs = F.pmod(F.unix_seconds(ts), F.lit(86400))
    return F.format_string(
        "%02d:%02d:%02d", (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"), secs % 60
    )


def file_arrival_listing(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file with its modification time as an ``HH:mm:ss`` UTC clock."""
    return _listing(spark, root).select(
        "path", "modification_time", "length", clock_hms(F.col("modification_time")).alias("arrival_hms")
    )


def name_token(spark: SparkSession, root: str) -> DataFrame:
    """The transfer-time token cut out of each listed file URI."""
    return _listing(spark, root).select("path", P.name_token("path").alias("token"))


def parse_transfer_time(spark: SparkSession, root: str) -> DataFrame:
    """Each file's transfer time as a wall clock, and whether its token is valid."""
    token = P.name_token("path")
    return _listing(spark, root).select(
        "path",
        P.parse_transfer_time(token).alias("transfer_time"),
        P.transfer_time_valid(token).alias("valid"),
    )


def transfer_times(listing: DataFrame, zone: str = P.SOURCE_TIME_ZONE) -> DataFrame:
    """Listed files with a valid transfer time, as wall clock and as UTC wall clock."""
    t = P.parse_transfer_time(P.name_token("path"))
    return (
        listing.withColumn("transfer_time", t)
        .filter(F.col("transfer_time").isNotNull())
        .withColumn("transfer_time_utc", P.central_to_utc(F.col("transfer_time"), zone))
    )


def central_to_utc(spark: SparkSession, root: str) -> DataFrame:
    """Transfer times converted from US Central wall clock to UTC, with daylight saving."""
    zone = job_params(spark, root).get("arrival_time_zone", P.SOURCE_TIME_ZONE)
    return transfer_times(_listing(spark, root), zone).select("path", "transfer_time", "transfer_time_utc")


def partition_hour_start(partition_text) -> F.Column:
    """``yyyymmddHH`` as a wall-clock ``timestamp_ntz``; NULL when malformed."""
    p = F.col(partition_text) if isinstance(partition_text, str) else partition_text
    return F.when(
        p.rlike(r"^\d{10}$"),
        F.try_make_timestamp_ntz(
            p.substr(1, 4).cast("int"),
            p.substr(5, 2).cast("int"),
            p.substr(7, 2).cast("int"),
            p.substr(9, 2).cast("int"),
            F.lit(0),
            F.lit(0).cast("decimal(16,6)"),
        ),
    )


def late_file_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Files whose transfer came after their partition hour closed, in whole minutes."""
    zone = job_params(spark, root).get("arrival_time_zone", P.SOURCE_TIME_ZONE)
    part = P.partition_dir_value("path")
    close = P.central_to_utc(partition_hour_start(part), zone) + F.expr("INTERVAL 1 HOUR")
    late = F.timestamp_diff("MINUTE", close, F.col("transfer_time_utc"))
    return (
        transfer_times(_listing(spark, root), zone)
        .select(
            "path",
            part.alias(P.PARTITION_KEY),
            F.col("transfer_time_utc").alias("arrival_utc"),
            late.cast("long").alias("late_minutes"),
        )
        .filter(F.col("late_minutes") >= 1)
    )


def arrival_latency_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Per partition hour: seconds from transfer to landing (min, mean, max)."""
    zone = job_params(spark, root).get("arrival_time_zone", P.SOURCE_TIME_ZONE)
    files = transfer_times(_listing(spark, root), zone)
    delay = (
        F.unix_micros(F.col("modification_time"))
        - F.unix_micros(P.utc_wall_clock_to_instant(F.col("transfer_time_utc")))
    ) / F.lit(1_000_000.0)
    return (
        files.withColumn("delay", delay)
        .groupBy(P.partition_dir_value("path").alias(P.PARTITION_KEY))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.min("delay").alias("min_delay"),
            F.avg("delay").alias("avg_delay"),
            F.max("delay").alias("max_delay"),
        )
    )


def zone_paths(spark: SparkSession, root: str) -> DataFrame:
    """Landing paths with their error-zone and recon-zone counterparts."""
    return _listing(spark, root).select(
        "path", P.error_zone_path("path").alias("error_path"), P.recon_zone_path("path").alias("recon_path")
    )


def partition_value(spark: SparkSession, root: str) -> DataFrame:
    """Work-log partition directories as partition numbers, with the rebuilt sink path."""
    base = job_params(spark, root).get("base_path", "")
    value = P.partition_value("sink_partition_path")
    return (
        read_table(spark, root, "work_log")
        .select("standard_path", "sink_partition_path")
        .filter(F.col("standard_path").isNotNull() & F.col("sink_partition_path").isNotNull())
        .distinct()
        .select(
            "standard_path",
            "sink_partition_path",
            value.alias(P.PARTITION_KEY),
            P.partition_path(P.join_path(F.lit(base), F.col("standard_path")), value).alias("sink_path"),
        )
    )


def logged_file_paths(work_log: DataFrame, base_path: str) -> DataFrame:
    """Full landing path of every file the work log names (any stage or status)."""
    return (
        work_log.select(
            F.concat_ws(
                "/", F.lit(base_path), "staging_path", "sink_partition_path", "origin_feed_file"
            ).alias("path"),
            "staging_path",
            "sink_partition_path",
            "origin_feed_file",
        )
        .filter(
            F.col("staging_path").isNotNull()
            & F.col("sink_partition_path").isNotNull()
            & F.col("origin_feed_file").isNotNull()
        )
        .select("path")
        .distinct()
    )


def unlogged_feed_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed files that no work-log row names, so no load would ever pick them up."""
    base = job_params(spark, root).get("base_path", "")
    logged = logged_file_paths(read_table(spark, root, "work_log"), base)
    return _listing(spark, root).join(logged, on="path", how="left_anti").select(
        "path", "length", "modification_time", P.partition_dir_value("path").alias(P.PARTITION_KEY)
    )


def file_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Every file's listed size against its slices, full records and cost totals."""
    layout = payables_layout(spark, root)
    length = layout.record_length
    cost_item = layout.find("AP_INV_COST")
    cost = F.expr(
        packed_sql(
            FieldSource("`record_bytes`"), cost_item.offset, cost_item.length,
            cost_item.picture.spark_type(), cost_item.picture.scale, cost_item.picture.signed,
        )
    )
    size = F.octet_length("record_bytes")
    full = size == length
    per_file = (
        feed_records(spark, root)
        .groupBy(F.col("file_uri").alias("path"))
        .agg(
            F.sum(size).cast("long").alias("record_bytes"),
            F.count(F.when(full, 1)).alias("full_records"),
            F.sum(F.when(full, cost)).alias("total_cost"),
            F.count(F.when(full & cost.isNull(), 1)).alias("bad_cost"),
        )
    )
    listing = _listing(spark, root).select("path", "length")
    joined = listing.join(per_file, on="path", how="full_outer")
    record_bytes = F.coalesce(F.col("record_bytes"), F.lit(0).cast("long"))
    status = (
        F.when(F.col("length").isNull(), "unlisted")
        .when(F.col("length") == 0, "empty")
        .when(record_bytes != F.col("length"), "size_mismatch")
        .when(F.col("length") % length > 0, "truncated")
        .otherwise("ok")
    )
    return joined.select(
        "path",
        "length",
        record_bytes.alias("record_bytes"),
        F.coalesce(F.col("full_records"), F.lit(0).cast("long")).alias("full_records"),
        (F.col("length") % length).cast("long").alias("partial_bytes"),
        F.col("total_cost").cast("decimal(21,2)").alias("total_cost"),
        F.coalesce(F.col("bad_cost"), F.lit(0).cast("long")).alias("bad_cost"),
        status.alias("status"),
    )
