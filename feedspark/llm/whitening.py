"""Whitening of embeddings: uncorrelated components of unit variance.

Every vector is brought to whole numbers first, so counts, sums and deviations are
exact. Centred rows are indexed into the blocks of a distributed matrix. The block
product of its transpose with itself is the scatter, a square matrix with as many
rows as a vector has entries; its eigenvectors are found on the driver. Another block
product projects all rows on the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedspark.llm.common import map_batches, saved

COMPONENTS = 8
# Entries become floor(SCALE * entry) + SHIFT.
SCALE, SHIFT = 1024, 100_000
# Whole numbers beyond this count as not finite.
LARGEST = 1 << 40
# Entries of a matrix block, 8 bytes each.
BLOCK_ENTRIES = 1 << 17
# Row blocks that one task multiplies for the scatter.
TASK_BLOCKS = 16
# monotonically_increasing_id keeps the place within a task in its lower bits.
PLACE_BITS = 33


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _whole_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of finite entries as whole numbers; others are left out."""
    for batch in batches:
        vectors = batch.column("embedding")
        batch = batch.filter(pc.fill_null(pc.greater(pc.list_value_length(vectors), 0), False))
        vectors = batch.column("embedding")
        if not len(vectors):
            continue
        entries = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)  # NULL becomes NaN
        with np.errstate(invalid="ignore", over="ignore"):
            whole = np.floor(SCALE * entries) + SHIFT
        fine = np.isfinite(entries) & (np.abs(whole) < LARGEST)
        size = pc.list_value_length(vectors).to_numpy()
        kept = np.logical_and.reduceat(fine, np.cumsum(size) - size)
        offsets = np.zeros(kept.sum() + 1, np.int32)
        np.cumsum(size[kept], out=offsets[1:])
        values = pa.array(whole[np.repeat(kept, size)].astype(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("vec_id").filter(pa.array(kept)), pa.ListArray.from_arrays(pa.array(offsets), values)], ["vec_id", "x"])


def _sum_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each entry over a task's vectors."""
    total = None
    for batch in batches:
        if batch.num_rows:
            part = _matrix(batch.column(0)).sum(axis=0).astype(object)
            total = part if total is None else total + part
    if total is not None:
        yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array([Decimal(t) for t in total], pa.decimal128(38, 0))], ["entry", "total"])


def _squares(centred: np.ndarray) -> pa.Array:
    """Exact sum of squares of every row of whole numbers; NULL beyond 38 digits."""
    if centred.dtype != object and centred.size and float(np.abs(centred).max()) ** 2 * centred.shape[1] < 2**62:
        return pa.array((centred * centred).sum(axis=1)).cast(pa.decimal128(38, 0))
    sums = [sum(int(v) ** 2 for v in row) for row in centred]
    return pa.array([Decimal(s) if s < 10**38 else None for s in sums], pa.decimal128(38, 0))


def _centred(x: np.ndarray, n: int, total: list[int]) -> np.ndarray:
    """n * x - total, exact."""
    small = n * LARGEST < 2**62 or n * int(np.abs(x).max(initial=0)) < 2**62
    return x * n - np.array(total, np.int64) if small else x.astype(object) * n - np.array(total, object)


def _scatter(centred: BlockMatrix) -> BlockMatrix:
    """Transpose times matrix. The long side is split, since one task would get all blocks otherwise."""
    splits = max(1, -(-centred.numRowBlocks // TASK_BLOCKS))
    model = centred._java_matrix_wrapper._java_model
    return BlockMatrix(model.transpose().multiply(model, splits), centred.colsPerBlock, centred.colsPerBlock)


def _block_rows(block) -> Iterator[tuple[int, list[float]]]:
    (row, _), values = block
    for place, whitened in enumerate(values.toArray().tolist()):
        yield row, place, whitened


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Components of every vector of ``vectors`` (``vec_id``, ``embedding``), whitened over all of them.

    One row per vector and component, at most ``components`` and no more than a vector
    has entries: ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (vectors),
    ``deviation`` (exact sum of squares of n times the whole-number vector minus their sum, NULL beyond 38 digits),
    ``whitened``, ``explained`` (share of the variance) and ``identity_error`` (largest
    difference between the covariance of ``whitened`` and the identity, one value).

    Vectors that are NULL, empty or hold NULL or non-finite entries are left out, and so
    are those of another length than most (of equally frequent ones the longest counts).
    Repeated rows all count. A component without variance has NULL in ``whitened``; with
    one vector, or equal ones, all are like that. Other columns are ignored. Without
    vectors there are no rows.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    schema = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    spark = vectors.sparkSession
    rows = map_batches(vectors.select("vec_id", "embedding"), _whole_rows, f"vec_id {kind}, x array<long>")
    rows = saved(rows.withColumn("at", F.monotonically_increasing_id()), "whole-vectors")
    place = F.col("at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    lengths = rows.groupBy(F.size("x").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max(place).alias("last"))
    found = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    if found is None:
        return spark.createDataFrame([], schema.replace("vec_id long", f"vec_id {kind}"))
    n, size = found.n, found.size
    rows = rows.filter(F.size("x") == size)
    sums = map_batches(rows.select("x"), _sum_rows, "entry int, total decimal(38,0)").groupBy("entry").agg(F.sum("total").alias("total"))
    total = [int(r.total) for r in sums.orderBy("entry").collect()]

    # Each task of the table begins a block of its own; rows missing at its end are zero, which changes no product.
    height = max(1, BLOCK_ENTRIES // size)
    stride = height * (found.last // height + 1)
    index = (F.shiftright("at", PLACE_BITS) * stride + place).alias("index")

    def centred_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = pa.array((_centred(_matrix(batch.column(1)), n, total) / n).astype(np.float64).ravel())
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * size), values)], ["index", "vector"])

    def deviations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([*batch.columns[:2], _squares(_centred(_matrix(batch.column(2)), n, total))], ["index", "vec_id", "deviation"])

    indexed = map_batches(rows.select(index, "x"), centred_rows, "index long, vector array<double>").withColumn("vector", array_to_vector("vector"))
    blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"), 0, size).toBlockMatrix(height, size)
    variance, axes = np.linalg.eigh(_scatter(blocks).toLocalMatrix().toArray() / n)
    order = np.argsort(-variance, kind="stable")[:components]
    trace = float(variance.sum())
    # Rounding leaves a little variance where there is none.
    lively = variance[order] > max(trace, 0.0) * size * np.finfo(float).eps
    scale = np.where(lively, 1 / np.sqrt(np.where(lively, variance[order], 1)), 0)
    weights = Matrices.dense(size, len(order), (axes[:, order] * scale).ravel(order="F"))
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), weights)], 1), size, len(order))
    projected = blocks.multiply(whitening).blocks.flatMap(_block_rows)
    whitened = spark.createDataFrame(projected, "block long, place int, whitened array<double>")
    known = map_batches(rows.select(index, "vec_id", "x"), deviations, f"index long, vec_id {kind}, deviation decimal(38,0)")
    joined = saved(known.join(whitened.select((F.col("block") * height + F.col("place")).alias("index"), "whitened"), "index"), "whitened-vectors")

    value = [F.col("whitened")[i] for i in range(len(order))]
    alive = [i for i in range(len(order)) if lively[i]]
    pairs = [F.abs(F.covar_pop(value[i], value[j]) - F.lit(float(i == j))) for i in alive for j in alive if i <= j]
    error = joined.agg(F.array_max(F.array(*pairs))).first()[0] if pairs else None
    rows_of = F.array(*[
        F.struct(F.lit(i + 1).alias("component"), (value[i] if lively[i] else F.lit(None).cast("double")).alias("whitened"), F.lit(float(variance[order[i]] / trace) if lively[i] else 0.0).alias("explained"))
        for i in range(len(order))
    ])
    return joined.select("vec_id", "deviation", F.inline(rows_of)).select(
        "vec_id", "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).cast("double").alias("identity_error")
    )
