"""Data-quality jobs over the raw feed: resent copies, malformed fields,
quarantine, sampling, approximations and linked records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedspark.functions import decode
from feedspark.functions import paths as P
from feedspark.functions.dates import julian_to_date
from feedspark.operators.graph import component_sizes, connected_components
from feedspark.plans.payables import feed_records, job_params, payables_layout, payables_named
from feedspark.session import read_table, scratch_path
from feedspark.sources.records import full_slices, scan_records

# Zero-based offset of the upstream duplicate flag; resent copies differ only there.
DUPLICATE_FLAG_OFFSET = 119
EBCDIC_BLANK = b"\x40"


def record_content(bytes_col: str = "record_bytes", flag_offset: int = DUPLICATE_FLAG_OFFSET) -> F.Column:
    """Record bytes with the duplicate-flag byte set to blank: equal for resent copies."""
    b = F.col(bytes_col)
    return F.concat(
        F.substring(b, 1, flag_offset),
        F.lit(EBCDIC_BLANK),
        F.substring(b, flag_offset + 2, 1 << 20),
    )


def landing_order(records: DataFrame, listing: DataFrame) -> DataFrame:
    """Records with their file's modification time (NULL when the file is unlisted)."""
    files = listing.select(F.col("path").alias("file_uri"), "modification_time")
    return records.join(files, on="file_uri", how="left")


def _earliest_copy() -> F.Column:
    # Earliest landed file first (unlisted files last), then file URI, then position.
    return F.struct(
        F.col("modification_time").isNull().alias("unlisted"),
        F.col("modification_time"),
        F.col("file_uri"),
        F.col("record_index"),
    )


def dedupe_resent_records(spark: SparkSession, root: str) -> DataFrame:
    """One kept copy per set of resent records: the earliest landed one, with the set size.

    Copies are grouped by their content; the aggregate combines map-side, so
    a record repeated across very many files never gathers in one task.
    """
    length = payables_layout(spark, root).record_length
    recs = full_slices(feed_records(spark, root), length).select(
        "file_uri", "record_index", record_content().alias("content")
    )
    recs = landing_order(recs, read_table(spark, root, "feed_listing"))
    return (
        recs.groupBy("content")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(_earliest_copy()).alias("kept"))
        .select(F.col("kept.file_uri").alias("file_uri"), F.col("kept.record_index").alias("record_index"), "copies")
    )


def cash_requirements(spark: SparkSession, root: str) -> DataFrame:
    """Cash needed per currency and due date, with the running total of the currency.

    Resent copies of a record count once, so landing a file again changes nothing.
    Invoices without a usable due date come last in the running total.
    """
    recs = payables_named(spark, root, keep=("record_bytes",))
    once = (
        recs.select(
            record_content().alias("content"),
            F.coalesce("currency_code", F.lit("")).alias("currency_code"),
            julian_to_date("due_date").alias("due_date"),
            F.coalesce("invoice_cost", F.lit(0).cast("decimal(11,2)")).alias("cost"),
        )
        # Copies agree in every column, so this keeps one of each and combines before its shuffle.
        .distinct()
    )
    per_day = once.groupBy("currency_code", "due_date").agg(F.count(F.lit(1)).alias("invoices"), F.sum("cost").alias("amount"))
    so_far = Window.partitionBy("currency_code").orderBy(F.col("due_date").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("amount_to_date", F.sum("amount").over(so_far).cast("decimal(21,2)"))


def numeric_leaves(layout):
    """Named zoned, packed and binary leaves of a layout (overlays included)."""
    return [i for i in layout.leaves() if i.picture.kind in ("zoned", "packed", "binary") and not i.occurs]


def malformed_field_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file and numeric field: records whose field does not decode, where any do.

    Every numeric leaf is needed, so the records are decoded by the vectorized
    scan; the per-file NULL counts are one aggregation, then unpivoted.
    """
    layout = payables_layout(spark, root)
    encoding = job_params(spark, root).get("encoding", "ebcdic")
    scanned = scan_records(
        feed_records(spark, root), layout, encoding=encoding, complete_files_only=False,
        keep=("file_uri",), engine="vectorized",
    )
    leaves = numeric_leaves(layout)
    per_file = scanned.groupBy("file_uri").agg(
        F.count(F.lit(1)).alias("records"),
        *[
            F.count(F.when(F.col(layout.path_of(i)).isNull(), 1)).alias(i.column)
            for i in leaves
        ],
    )
    stack = ", ".join(f"{decode.sql_string(i.column)}, {decode.quote_name(i.column)}" for i in leaves)
    return (
        per_file.selectExpr("file_uri", "records", f"stack({len(leaves)}, {stack}) AS (field_name, bad)")
        .filter(F.col("bad") > 0)
        .select("file_uri", "field_name", F.col("bad").cast("long").alias("bad"), "records")
    )


# Key business fields a record needs to be loadable, in reporting order.
KEY_FIELDS = (
    ("vendor_id", "AP_VENDOR_ID"),
    ("invoice", "AP_INVOICE_NO"),
    ("invoice_date", "AP_INV_DATE"),
    ("invoice_cost", "AP_INV_COST"),
)


def split_bad_records(records: DataFrame, layout, encoding: str = "ebcdic") -> tuple[DataFrame, DataFrame]:
    """Split slices into loadable ones and bad ones with their reasons.

    A slice is bad when it is short (reason ``short`` alone) or a key field
    does not decode (reasons in :data:`KEY_FIELDS` order). Every slice lands
    in exactly one of the two frames.
    """
    src = decode.FieldSource("`record_bytes`", encoding)
    checks = []
    for name, item_name in KEY_FIELDS:
        item = layout.find(item_name)
        sql = decode.field_sql(src, item.offset, item.length, item.picture)
        checks.append(f"CASE WHEN ({sql}) IS NULL THEN {decode.sql_string(name)} END")
    reasons = F.expr(
        f"CASE WHEN octet_length(record_bytes) <> {layout.record_length} THEN array('short') "
        f"ELSE filter(array({', '.join(checks)}), x -> x IS NOT NULL) END"
    )
    tagged = records.withColumn("reasons", reasons)
    bad = tagged.filter(F.size("reasons") > 0).select("file_uri", "record_index", "record_bytes", "reasons")
    good = tagged.filter(F.size("reasons") == 0).drop("reasons")
    return good, bad


def quarantine_bad_records(spark: SparkSession, root: str) -> DataFrame:
    """Bad records, written to a quarantine table; the good ones go to a table for the load."""
    layout = payables_layout(spark, root)
    encoding = job_params(spark, root).get("encoding", "ebcdic")
    good, bad = split_bad_records(feed_records(spark, root), layout, encoding)
    good.write.orc(scratch_path(spark, "loadable-records"))
    target = scratch_path(spark, "quarantine-records")
    bad.write.orc(target)
    return spark.read.schema(
        "file_uri string, record_index bigint, record_bytes binary, reasons array<string>"
    ).orc(target)


def approx_distinct_vendors(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct vendors per partition hour (HyperLogLog++ sketches, merged)."""
    recs = payables_named(spark, root, complete_files_only=False)
    return recs.groupBy(P.partition_dir_value("file_uri").alias(P.PARTITION_KEY)).agg(
        F.approx_count_distinct("vendor_id", rsd).cast("double").alias("vendors_estimate")
    )


def approx_cost_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile cost per division (mergeable sketches)."""
    recs = payables_named(spark, root)
    q = F.percentile_approx("invoice_cost", [0.5, 0.9, 0.99], accuracy)
    return (
        recs.groupBy("division_id")
        .agg(F.count(F.lit(1)).alias("records"), F.count("invoice_cost").alias("costs"), q.alias("q"))
        .filter(F.col("costs") > 0)
        .select(
            "division_id",
            "records",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )


def uniform_hash(seed: int, *cols: str) -> F.Column:
    """A deterministic uniform value in [0, 1) from the columns and a seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_records_by_file(
    spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 20260301
) -> DataFrame:
    """About ``fraction`` of every file's records, at least one per non-empty file.

    Each record is kept independently (a seeded hash, so the same seed gives
    the same sample on any cluster layout). A file with nothing kept gives
    its record with the smallest hash, which is uniform over the file.
    """
    recs = feed_records(spark, root).withColumn("u", uniform_hash(seed, "file_uri", "record_index"))
    kept = recs.filter(F.col("u") < fraction).select("file_uri", "record_index", "record_bytes")
    fallback = (
        recs.groupBy("file_uri")
        .agg(
            F.min("u").alias("min_u"),
            F.min(F.struct("u", "record_index", "record_bytes")).alias("first"),
        )
        .filter(F.col("min_u") >= fraction)
        .select("file_uri", F.col("first.record_index").alias("record_index"), F.col("first.record_bytes").alias("record_bytes"))
    )
    return kept.unionByName(fallback)


def control_number_chains(spark: SparkSession, root: str) -> DataFrame:
    """Control numbers linked through original control numbers, grouped into chains."""
    recs = payables_named(spark, root)
    edges = recs.filter(
        F.col("control_number").isNotNull()
        & F.col("orginal_control_number").isNotNull()
        & (F.col("orginal_control_number") != 0)
        & (F.col("orginal_control_number") != F.col("control_number"))
    ).select(F.col("control_number").alias("src"), F.col("orginal_control_number").alias("dst"))
    comps = component_sizes(connected_components(edges))
    return comps.select(
        F.col("node").cast("int").alias("control_number"),
        F.col("component").cast("int").alias("component"),
        F.col("size").cast("long").alias("size"),
    )


def vendor_po_components(spark: SparkSession, root: str) -> DataFrame:
    """Vendors clustered by shared purchase orders, directly or through other vendors.

    Each purchase order links its vendors to its smallest vendor (a star, not
    every pair), so a purchase order billed by many vendors adds edges in
    proportion to its vendors.
    """
    pairs = (
        payables_named(spark, root)
        .filter(F.col("po_number").isNotNull() & (F.col("po_number") != 0) & F.col("vendor_id").isNotNull())
        .select("po_number", "vendor_id")
        .distinct()
    )
    hubs = pairs.groupBy("po_number").agg(F.min("vendor_id").alias("hub"))
    edges = pairs.join(hubs, "po_number").select(F.col("hub").alias("src"), F.col("vendor_id").alias("dst"))
    comps = component_sizes(connected_components(edges))
    return comps.select(
        F.col("node").alias("vendor_id"), "component", F.col("size").cast("long").alias("size")
    )
