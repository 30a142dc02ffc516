"""Learned and unsupervised scores over the feed.

Both stay on the JVM: features are DataFrame aggregates, the classifier is
Spark ML's distributed logistic regression, and the anomaly score uses
mergeable quantile sketches per group.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.functions import paths as P
from feedspark.plans.payables import feed_records, payables_layout, payables_named
from feedspark.plans.quality import DUPLICATE_FLAG_OFFSET, landing_order, record_content
from feedspark.session import read_table, scratch_path
from feedspark.sources.records import full_slices

# EBCDIC 'Y' in the duplicate-flag byte marks a record the upstream flagged as resent.
FLAGGED_BYTE = b"\xe8"

DUPLICATE_FEATURES = ("later_copy", "has_copies", "log_copies", "other_copies", "same_hour_copy")


def duplicate_features(records: DataFrame, listing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per record: how its content repeats across files, never reading the flag byte.

    ``later_copy``: an identical record landed earlier; ``log_copies``: how
    many copies exist; ``other_copies``: copies besides this one;
    ``same_hour_copy``: a copy in the same partition hour. Columns named in
    ``keep`` are carried along.
    """
    recs = records.select(
        "file_uri",
        "record_index",
        # A digest stands for the content, so that grouping and joining move few bytes.
        F.unhex(F.sha2(record_content(), 256)).alias("content"),
        P.partition_dir_value("file_uri").alias("part"),
        *keep,
    )
    recs = landing_order(recs, listing).withColumn(
        "order", F.struct(F.col("modification_time").isNull(), "modification_time", "file_uri", "record_index")
    )
    groups = recs.groupBy("content").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("order").alias("first"),
        F.countDistinct("part").alias("parts"),
    )
    joined = recs.join(groups, "content")
    return joined.select(
        "file_uri",
        "record_index",
        "part",
        (F.col("order") != F.col("first")).cast("double").alias("later_copy"),
        (F.col("copies") > 1).cast("double").alias("has_copies"),
        F.log1p(F.col("copies").cast("double")).alias("log_copies"),
        (F.col("copies") - 1).cast("double").alias("other_copies"),
        (F.col("parts") < F.col("copies")).cast("double").alias("same_hour_copy"),
        *keep,
    )


def duplicate_flag_model(
    spark: SparkSession, root: str, split_day: str = "20260312"
) -> DataFrame:
    """Scores for the upstream duplicate flag on records of later partition days.

    Trained on records of partition days before ``split_day``; features come
    from repeated content across files (see :func:`duplicate_features`).
    """
    length = payables_layout(spark, root).record_length
    records = full_slices(feed_records(spark, root), length)
    label = (F.substring("record_bytes", DUPLICATE_FLAG_OFFSET + 1, 1) == F.lit(FLAGGED_BYTE)).cast("double")
    data = duplicate_features(records.withColumn("label", label), read_table(spark, root, "feed_listing"), ("label",))
    # Fitting reads the features several times and scoring once more.
    stored = scratch_path(spark, "duplicate-features")
    data.write.parquet(stored)
    data = spark.read.schema(data.schema).parquet(stored)
    day = F.substring(F.coalesce(F.col("part"), F.lit("")), 1, 8)
    train = data.filter(day < split_day)
    score_set = data.filter(day >= split_day)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(DUPLICATE_FEATURES), outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    ).fit(train)
    return model.transform(score_set).select(
        "file_uri", "record_index", vector_to_array("probability")[1].alias("score")
    )


GROUP = ("vendor_id", "store_id", "account_id")
# Scale factor that makes the median absolute deviation estimate a normal sigma.
MAD_TO_SIGMA = 1.4826


def invoice_cost_anomaly(
    spark: SparkSession, root: str, threshold: float = 3.5, min_group: int = 5
) -> DataFrame:
    """Robust z-scores of invoice cost within each vendor, store and account.

    score = |cost - group median| / (1.4826 * group MAD), with medians from
    mergeable quantile sketches. Groups smaller than ``min_group`` or with no
    spread are scored against the vendor as a whole.
    """
    named = payables_named(spark, root).filter(F.col("invoice_cost").isNotNull())
    # NULL decoded keys form their own groups: key on a NULL-free copy.
    recs = named.select(
        "file_uri", "record_index", *GROUP, "invoice", F.col("invoice_cost").cast("double").alias("cost"),
        *[F.coalesce(F.col(k).cast("string"), F.lit("")).alias(f"k_{k}") for k in GROUP],
    )

    # Every statistic below reads the records again, so the few columns are decoded and stored once.
    stored = scratch_path(spark, "invoice-costs")
    recs.write.parquet(stored)
    recs = spark.read.schema(recs.schema).parquet(stored)

    def stats(keys, prefix):
        med = recs.groupBy(*keys).agg(
            F.percentile_approx("cost", 0.5, 1000).alias(f"{prefix}_median"),
            F.count(F.lit(1)).alias(f"{prefix}_records"),
        )
        dev = recs.join(med, on=list(keys)).withColumn(
            "absdev", F.abs(F.col("cost") - F.col(f"{prefix}_median"))
        )
        mad = dev.groupBy(*keys).agg(F.percentile_approx("absdev", 0.5, 1000).alias(f"{prefix}_mad"))
        return med.join(mad, list(keys))

    keys = [f"k_{k}" for k in GROUP]
    group_stats = stats(keys, "group")
    vendor_stats = stats(keys[:1], "vendor")
    scored = recs.join(group_stats, on=keys)
    scored = scored.join(vendor_stats, on=keys[:1])
    use_group = (F.col("group_records") >= min_group) & (F.col("group_mad") > 0)
    median = F.when(use_group, F.col("group_median")).otherwise(F.col("vendor_median"))
    mad = F.when(use_group, F.col("group_mad")).otherwise(F.col("vendor_mad"))
    score = F.when(mad > 0, F.abs(F.col("cost") - median) / (F.lit(MAD_TO_SIGMA) * mad)).otherwise(F.lit(0.0))
    return scored.select(
        "file_uri",
        "record_index",
        *GROUP,
        "invoice",
        F.col("cost").alias("invoice_cost"),
        median.alias("expected_cost"),
        mad.alias("cost_mad"),
        score.alias("score"),
        (score > threshold).alias("is_anomaly"),
    )
