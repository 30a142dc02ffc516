"""Which landed files may be loaded: those whose upstream success is logged as well.

Landed files and log events are two streams, and either may come first, by any time.
A state for each path keeps the earliest time of both, so repeated and late events
change nothing but a time. A file is released once, when its second side arrives.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from feedspark.functions import paths as P
from feedspark.plans.worklog import SUCCESS, LoadWindow, normalized_status
from feedspark.session import ship_package
from feedspark.streaming.feeds import large_state

# Times are microseconds since 1970 until the result is read, so no time zone matters.
SEEN = "landed_at long, logged_at long"
CHANGES = f"path string, {SEEN}, released boolean"


def landed(listing: DataFrame) -> DataFrame:
    return listing.select("path", F.unix_micros("modification_time").alias("landed_at"), F.lit(None).cast("long").alias("logged_at"))


def logged(work_log: DataFrame, window: LoadWindow, base_path: str) -> DataFrame:
    """Upstream successes of the window's feeds and pipelines, at any time, with the path of their file."""
    events = work_log.filter(
        (F.col("stage") == window.upstream_stage)
        & (normalized_status() == SUCCESS)
        & F.col("pipeline").isin(*window.upstream_pipelines)
        & F.col("staging_path").isin(*window.feed_paths)
    )
    path = P.join_path(F.lit(base_path), "staging_path", "sink_partition_path", "origin_feed_file")
    return events.select(path.alias("path"), F.lit(None).cast("long").alias("landed_at"), F.unix_micros("event_time").alias("logged_at")).filter("path is not null")


def _earliest(*times):
    return min((t for t in times if t is not None), default=None)


class Readiness(StatefulProcessor):
    """Gives a row for each change of a path; ``released`` is true once."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", SEEN)

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        before = tuple(self.seen.get()) if self.seen.exists() else (None, None)
        now = before
        for row in rows:
            now = _earliest(now[0], row.landed_at), _earliest(now[1], row.logged_at)
        if now != before:
            self.seen.update(now)
            yield Row(path=key[0], landed_at=now[0], logged_at=now[1], released=None not in now and None in before)

    def close(self) -> None:
        pass


def start(files: DataFrame, events: DataFrame, sink: str, checkpoint: str) -> StreamingQuery:
    """Follow both streams until no data is left; started again, it goes on where it stopped."""
    spark = files.sparkSession
    ship_package(spark)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    changes = files.unionByName(events).groupBy("path").transformWithState(Readiness(), CHANGES, "Update", "None")
    with large_state(spark):
        return changes.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def states(spark: SparkSession, sink: str) -> DataFrame:
    """The latest state of each path: ``ready``, or what it waits for."""
    earliest = [F.timestamp_micros(F.min(c)).alias(c) for c in ("landed_at", "logged_at")]
    seen = spark.read.schema(CHANGES).parquet(sink).groupBy("path").agg(*earliest)
    status = F.when(F.col("landed_at").isNull(), "no_file").when(F.col("logged_at").isNull(), "not_logged").otherwise("ready")
    return seen.select("path", "landed_at", "logged_at", status.alias("status"), F.when(status == "ready", F.greatest("landed_at", "logged_at")).alias("ready_at"))
