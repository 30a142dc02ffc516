"""Structured Streaming over arriving feed slices.

Sources read record slices (file_uri, record_index, record_bytes) as files
land. Sinks write each micro-batch to its own ``batch=<id>`` folder with
overwrite, so a batch replayed after a failure replaces its own output and
the result stays exactly-once; state lives in the checkpoint folder, so a
restarted query continues where it stopped.

* :func:`hourly_totals_query` - records and exact cost per one-hour window of
  file arrival; late files update their window, nothing is dropped.
* :func:`dedupe_query` - each record content emitted once, across restarts.
* :func:`finalized_hourly_query` - hourly totals finalized under a lateness
  watermark; files arriving after it are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedspark.functions import decode
from feedspark.functions import paths as P
from feedspark.layout import Layout

FEED_SCHEMA = "file_uri string, record_index bigint, record_bytes binary"
PARTITIONS = "spark.sql.shuffle.partitions"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# State partitions of totals: few rows per trigger reach them, and every one costs a task each time.
TOTALS_PARTITIONS = 16


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Streams started inside run with these session settings."""
    before = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def large_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside keep their state in RocksDB, where it may outgrow an executor's memory."""
    return settings(spark, {STATE_STORE: ROCKSDB})


def small_state(spark: SparkSession) -> AbstractContextManager[None]:
    """Streams started inside keep their state in few partitions."""
    return settings(spark, {PARTITIONS: str(min(TOTALS_PARTITIONS, int(spark.conf.get(PARTITIONS))))})


def feed_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream of record slices from parquet files landing in ``folder``; give one limit of a trigger at most."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("basePath", folder)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def _batch_writer(sink: str, fmt: str = "parquet"):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format(fmt).save(f"{sink}/batch={batch_id}")

    return write


def _cost_sql(layout: Layout) -> str:
    item = layout.find("AP_INV_COST")
    src = decode.FieldSource("`record_bytes`")
    return decode.field_sql(src, item.offset, item.length, item.picture)


def hourly_file_totals(slices: DataFrame, layout: Layout, zone: str = P.SOURCE_TIME_ZONE) -> DataFrame:
    """Per one-hour arrival window and file: full records, exact cost and slice lengths.

    Files without a valid transfer time are left out. Keeping files apart
    lets the final totals drop files with a short slice, whenever it arrives,
    and the arrival is worked out once per file, not for every record.
    """
    size = F.octet_length("record_bytes")
    full = size == layout.record_length
    cost = F.expr(_cost_sql(layout))
    return (
        slices.groupBy("file_uri")
        .agg(
            F.count(F.when(full, 1)).alias("records"),
            F.sum(F.when(full, cost)).alias("total_cost"),
            F.min(size).alias("min_size"),
            F.max(size).alias("max_size"),
        )
        .withColumn("arrival", P.arrival_instant(F.col("file_uri"), zone))
        .filter(F.col("arrival").isNotNull())
        .select(F.window("arrival", "1 hour").alias("window"), "file_uri", "records", "total_cost", "min_size", "max_size")
    )


def hourly_totals_query(
    slices: DataFrame, layout: Layout, sink: str, checkpoint: str, zone: str = P.SOURCE_TIME_ZONE,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the hourly totals stream; every trigger writes the totals of the files it saw records of."""
    writer = (
        hourly_file_totals(slices, layout, zone)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(sink))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with small_state(slices.sparkSession):
        return writer.start()


def hourly_totals_result(spark: SparkSession, sink: str, record_length: int) -> DataFrame:
    """Final hourly totals from the latest output of every file: complete files only."""
    latest = F.max_by(F.struct("records", "total_cost", "min_size", "max_size"), "batch")
    per_file = spark.read.parquet(sink).groupBy("window", "file_uri").agg(latest.alias("last")).select("window", "last.*")
    return (
        per_file.filter((F.col("min_size") == record_length) & (F.col("max_size") == record_length))
        .groupBy("window")
        .agg(F.sum("records").alias("records"), F.sum("total_cost").cast("decimal(21,2)").alias("total_cost"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "records",
            "total_cost",
        )
    )


def dedupe_stream(slices: DataFrame, layout: Layout, flag_offset: int = 119) -> DataFrame:
    """First slice seen of every record content (the duplicate-flag byte set to blank).

    The state keeps a SHA-256 digest per content, not the 150 bytes.
    """
    b = F.col("record_bytes")
    content = F.concat(F.substring(b, 1, flag_offset), F.lit(b"\x40"), F.substring(b, flag_offset + 2, 1 << 20))
    return (
        slices.filter(F.octet_length("record_bytes") == layout.record_length)
        .select(content.alias("record_key"), "file_uri", "record_index")
        .withColumn("digest", F.sha2("record_key", 256))
        .dropDuplicates(["digest"])
        .drop("digest")
    )


def dedupe_query(
    slices: DataFrame, layout: Layout, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = (
        dedupe_stream(slices, layout)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(sink))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with large_state(slices.sparkSession):
        return writer.start()


def finalized_hourly_stream(
    slices: DataFrame, layout: Layout, lateness: str = "2 hours", zone: str = P.SOURCE_TIME_ZONE
) -> DataFrame:
    """Hourly totals of full records by arrival window, finalized once the watermark passes."""
    cost = F.expr(_cost_sql(layout))
    return (
        slices.filter(F.octet_length("record_bytes") == layout.record_length)
        .withColumn("arrival", P.arrival_instant(F.col("file_uri"), zone))
        .filter(F.col("arrival").isNotNull())
        .withWatermark("arrival", lateness)
        .groupBy(F.window("arrival", "1 hour").alias("window"))
        .agg(F.count(F.lit(1)).alias("records"), F.sum(cost).alias("total_cost"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "records",
            F.col("total_cost").cast("decimal(21,2)").alias("total_cost"),
        )
    )


def finalized_hourly_query(
    slices: DataFrame, layout: Layout, sink: str, checkpoint: str, lateness: str = "2 hours",
    available_now: bool = True,
) -> StreamingQuery:
    writer = (
        finalized_hourly_stream(slices, layout, lateness)
        .writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(sink))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    with small_state(slices.sparkSession):
        return writer.start()
