"""Files and log events that arrive in any order, made up for the test."""

from datetime import UTC, datetime

from pyspark.sql import functions as F

from feedspark.streaming import readiness


def at(hour):
    return datetime(2026, 3, 1, hour)


def micros(rows):
    return [(path, *(None if t is None else int(t.replace(tzinfo=UTC).timestamp()) * 10**6 for t in times)) for path, *times in rows]


def test_each_file_is_released_once(spark, workdir):
    schema = f"path string, {readiness.SEEN}"
    arrivals = [
        ([("a", at(5), None), ("b", at(6), None)], [("c", None, at(1))]),
        ([("c", at(7), None)], [("a", None, at(9)), ("a", None, at(9)), ("d", None, at(2))]),
        ([], [("a", None, at(4)), ("c", None, at(1))]),  # an earlier event comes late, another one again
    ]
    streams = [spark.readStream.schema(schema).parquet(f"{workdir}/{side}*") for side in ("files", "events")]
    for step, sides in enumerate(arrivals):
        for side, rows in zip(("files", "events"), sides):
            spark.createDataFrame(micros(rows), schema).coalesce(1).write.parquet(f"{workdir}/{side}{step}")
        readiness.start(*streams, f"{workdir}/sink", f"{workdir}/checkpoint").awaitTermination()
    got = {r.path: tuple(r)[1:] for r in readiness.states(spark, f"{workdir}/sink").collect()}
    assert got == {
        "a": (at(5), at(4), "ready", at(5)),
        "b": (at(6), None, "not_logged", None),
        "c": (at(7), at(1), "ready", at(7)),
        "d": (None, at(2), "no_file", None),
    }
    released = spark.read.parquet(f"{workdir}/sink").filter("released")
    assert sorted(r.path for r in released.collect()) == ["a", "c"]
    assert released.filter(F.col("landed_at").isNull()).isEmpty()
