"""Partitioned table writes with save modes that apply per partition directory.

``append``         add the rows; a rerun duplicates them.
``overwrite``      replace exactly the partitions the batch has rows for
                   (dynamic partition overwrite: the job's output is committed
                   at the end, so a failed write leaves the old data readable).
``errorifexists``  refuse each partition whose directory already exists, even
                   empty, and append the others.

Mode names are trimmed and case-insensitive; anything else (``ignore``
included) is rejected before any data is written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Where partitioned tables keep rows without a partition value.
DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
SAVE_MODES = ("append", "overwrite", "errorifexists")


def parse_save_mode(mode: str) -> str:
    """Normalized save mode; ``ValueError`` for anything unsupported."""
    normalized = (mode or "").strip().lower()
    if normalized not in SAVE_MODES:
        raise ValueError(
            f"invalid save mode {mode!r}: expected one of {', '.join(SAVE_MODES)}"
        )
    return normalized


def partition_dir(root: str, key: str, value) -> str:
    """``<root>/<key>=<value>`` without a doubled slash."""
    return f"{root.rstrip('/')}/{key}={value}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as its object."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or directory exists, through the Hadoop file system of its URI."""
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def stored_partitions(spark: SparkSession, root: str, key: str) -> list[str]:
    """Values of the partition directories below ``root``, empty ones included; one listing."""
    fs, jpath = hadoop_fs(spark, root)
    if not fs.exists(jpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]
    return [n.removeprefix(f"{key}=") for n in names if n.startswith(f"{key}=")]


def make_partitions(spark: SparkSession, root: str, key: str, values: list[str]) -> None:
    """Create an empty partition directory for each value."""
    for value in values:
        fs, jpath = hadoop_fs(spark, partition_dir(root, key, value))
        fs.mkdirs(jpath)


@dataclass(frozen=True)
class PartitionOutcome:
    value: str | None
    outcome: str  # 'written' or 'exists'


def write_partitioned(
    df: DataFrame,
    root: str,
    key: str,
    mode: str = "append",
    fmt: str = "orc",
    values: DataFrame | None = None,
) -> list[PartitionOutcome]:
    """Write ``df`` under ``root`` partitioned by ``key`` with a per-partition save mode.

    In ``errorifexists`` mode returns one outcome per partition value of the batch;
    only those distinct values reach the driver (one per hour written). They are taken
    from ``values`` if given: the batch's ``key`` column by a plan that does less. The other
    modes write everything, in one pass over ``df``, and return nothing. Rows
    without a value go to the table's default partition.
    """
    mode = parse_save_mode(mode)
    spark = df.sparkSession
    writer_df = df
    found: list[str | None] = []
    refused: list[str | None] = []
    if mode == "errorifexists":
        value = F.col(key).cast("string")
        found = [r[0] for r in (df if values is None else values).select(value).distinct().collect()]
        refused = [v for v in found if path_exists(spark, partition_dir(root, key, DEFAULT_PARTITION if v is None else v))]
        writer_df = df.filter(~F.coalesce(value, F.lit(DEFAULT_PARTITION)).isin([DEFAULT_PARTITION if v is None else v for v in refused]))
    writer = writer_df.write.partitionBy(key).format(fmt)
    if mode == "overwrite":
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(root)
    else:
        writer.mode("append").save(root)
    return [PartitionOutcome(v, "exists" if v in refused else "written") for v in found]


def read_partitioned(
    spark: SparkSession, root: str, schema, fmt: str = "orc"
) -> DataFrame:
    """Read a partitioned table back with an explicit schema (partition values as written)."""
    return spark.read.schema(schema).format(fmt).load(root)
