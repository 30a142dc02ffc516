"""Loading feed files into the hourly standard table as they land.

Files arrive as a stream of ``path`` and ``content``. Each micro-batch is sorted into
usable and unusable files. Rows of the usable ones are appended to a versioned table
as one named change, so a batch that runs again after a failure adds nothing twice.
Unusable files keep their bytes in the error zone, with a row in the error log and
one in the outcomes; those folders are written per batch and simply written again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedspark.functions import paths as P
from feedspark.layout import Layout
from feedspark.sinks.versions import VersionedTable
from feedspark.sources.gzip import content_slices, expanded_lengths

OUTCOMES = f"path string, {P.PARTITION_KEY} string, outcome string, message string"


def landed_outcomes(files: DataFrame, record_length: int) -> DataFrame:
    """What becomes of each landed file (``path``, ``content``), first match wins.

    ``damaged`` (cannot be expanded in full), ``empty``, ``truncated`` (not whole records),
    ``bad_transfer_time``, ``no_partition`` (no number in the path), else ``loaded``.
    """
    token = P.name_token(P.file_name("path"))
    digits = F.regexp_extract("path", rf"{P.PARTITION_KEY}=(\d+)", 1)
    value = F.when(digits != "", digits)
    left = F.col("expanded") % record_length
    outcome = (
        F.when(F.col("expanded").isNull(), "damaged")
        .when(F.col("expanded") == 0, "empty")
        .when(left != 0, "truncated")
        .when(~P.transfer_time_valid(token), "bad_transfer_time")
        .when(value.isNull(), "no_partition")
        .otherwise("loaded")
    )
    message = F.coalesce("problem", F.when(left != 0, F.format_string("the last record has %d of %d bytes", left, F.lit(record_length))))
    return expanded_lengths(files).select("path", value.alias(P.PARTITION_KEY), outcome.alias("outcome"), message.alias("message"))


@dataclass(frozen=True)
class LandingLoad:
    """Where a landing load keeps its results.

    ``standardize`` turns record slices and the usable files (``path`` and partition value)
    into standard rows. ``name`` tells the changes of this stream from others in the table;
    a stream begun anew, without its checkpoint, needs another name.
    """

    name: str
    layout: Layout
    table: VersionedTable
    error_root: str
    standardize: Callable[[DataFrame, DataFrame], DataFrame]

    def load(self, files: DataFrame, batch_id: int) -> None:
        """Store one micro-batch; doing it again changes nothing."""
        here = f"batch={batch_id}"
        landed_outcomes(files, self.layout.record_length).write.mode("overwrite").parquet(f"{self.error_root}/outcomes/{here}")
        found = files.sparkSession.read.schema(OUTCOMES).parquet(f"{self.error_root}/outcomes/{here}")
        unusable = found.filter("outcome != 'loaded'")
        unusable.withColumn("error_time", F.current_timestamp()).write.mode("overwrite").parquet(f"{self.error_root}/log/{here}")
        kept = files.join(unusable.select("path"), "path", "left_semi").select("path", P.error_zone_path("path").alias("error_path"), "content")
        kept.write.mode("overwrite").parquet(f"{self.error_root}/files/{here}")
        usable = found.filter("outcome = 'loaded'").select("path", P.PARTITION_KEY)
        if not usable.isEmpty():
            slices = content_slices(files.join(usable, "path", "left_semi"), self.layout.record_length)
            self.table.append(self.standardize(slices, usable), f"{self.name}-{batch_id}")

    def start(self, files: DataFrame, checkpoint: str) -> StreamingQuery:
        """Load all files that have landed by now; started again, it goes on where it stopped."""
        writer = files.writeStream.foreachBatch(self.load).option("checkpointLocation", checkpoint)
        return writer.trigger(availableNow=True).start()

    def outcomes(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(OUTCOMES).parquet(f"{self.error_root}/outcomes").select("path", P.PARTITION_KEY, "outcome", "message")
