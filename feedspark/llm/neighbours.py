"""Nearest neighbours by inner product, with a tree of k-means clusters.

One more component makes all vectors equally long, so the largest inner product
becomes the shortest distance. The tree splits a bounded sample again and again
into a few clusters; then every vector moves down to the leaf it is nearest to.
A search keeps the tree's open branches in a priority queue and always opens the
nearest one (best bin first), so it can visit leaves from near to far.

How many leaves a search visits is measured: some vectors are compared with all
rows, and visits widen until the leaves hold the wanted part of what that finds.

Neighbouring leaves form shards. A search goes once to each shard in which it
visits leaves, and brings back only the best of what it finds there. Large shards,
and shards that many searches visit, are cut into blocks, so no task holds an
unbounded group.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedspark.llm.common import map_batches, sampled, saved, slices

NEIGHBOURS = 20
# Vectors that the tree is fitted on, at most, and vectors per leaf that it aims for.
SAMPLE, LEAF_ROWS = 40_000, 256
BRANCHES, ROUNDS = 8, 8
# Searches that are compared with all rows, and the part of their neighbours that visited leaves must hold.
TRIALS, RECALL = 200, 0.98
# Rows and searches that meet in one task.
BLOCK_ROWS, BLOCK_SEARCHES = 16_384, 2_048
# Inner products that a task holds at once, pairs that it sums anew at once, and searches that it finishes at once.
PRODUCTS, PAIRS, TOGETHER = 1 << 21, 1 << 16, 512


class Tree:
    """Cluster centres by node; the root is node 0 and leaves have no children."""

    def __init__(self, vectors: np.ndarray, leaf_rows: float):
        self.centres, self.children, self.leaves = [vectors.mean(axis=0) if len(vectors) else vectors.sum(axis=0)], [[]], {}
        todo, random = [(0, vectors)], np.random.default_rng(1)
        while todo:
            node, own = todo.pop()
            near = self._split(own, min(BRANCHES, int(np.ceil(len(own) / leaf_rows))), random)
            if near is None:
                self.leaves[node] = len(self.leaves)
                continue
            for k in np.unique(near):
                self.children[node].append(len(self.centres))
                todo.append((len(self.centres), own[near == k]))
                self.centres.append(own[near == k].mean(axis=0))
                self.children.append([])
        self.centres = np.array(self.centres)
        self.norms = (self.centres**2).sum(axis=1)

    @staticmethod
    def _split(own: np.ndarray, parts: int, random: np.random.Generator) -> np.ndarray | None:
        """Cluster of each vector, or None where a split is not needed or not possible."""
        if parts < 2:
            return None
        centres = own[random.choice(len(own), parts, replace=False)]
        for _ in range(ROUNDS):
            near = ((centres**2).sum(axis=1) - 2 * own @ centres.T).argmin(axis=1)
            centres = np.array([own[near == k].mean(axis=0) if (near == k).any() else centres[k] for k in range(parts)])
        return near if len(np.unique(near)) > 1 else None

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector belongs to."""
        out, todo = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while todo:
            node, rows = todo.pop()
            if node in self.leaves:
                out[rows] = self.leaves[node]
                continue
            below = np.array(self.children[node])
            near = below[(self.norms[below] - 2 * vectors[rows] @ self.centres[below].T).argmin(axis=1)]
            todo += [(int(k), rows[near == k]) for k in np.unique(near)]
        return out

    def visits(self, vector: np.ndarray, most: int) -> list[int]:
        """Leaves from near to far, best bin first."""
        found, queue = [], [(0.0, 0)]
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if node in self.leaves:
                found.append(self.leaves[node])
                continue
            below = self.children[node]
            for far, child in zip((self.norms[below] - 2 * self.centres[below] @ vector).tolist(), below):
                heapq.heappush(queue, (far, child))
        return found


def _matrix(column) -> np.ndarray:
    return np.stack(column).astype(np.float64) if len(column) else np.zeros((0, 1))


def _levelled(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component, after which all are ``longest`` long."""
    return np.c_[vectors, np.sqrt(np.maximum(longest - (vectors**2).sum(axis=1), 0))]


def first_of_each(search_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``count`` largest scores of each search, best first; ties go to the smaller id."""
    order = np.lexsort((ids, -scores, search_ids))
    search = search_ids[order]
    top = np.arange(len(search)) - np.searchsorted(search, search) < count
    return search[top], ids[order[top]], scores[order[top]]


def joined(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Search ids, row ids and scores of several findings in one."""
    return tuple(map(np.concatenate, zip((np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)), *found)))


def best(ids: np.ndarray, vectors: np.ndarray, search_ids: np.ndarray, searches: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Search id, row id and score of the ``count`` largest inner products for each search, its own row left out.

    Products are first taken all at once. The best of them are then summed again one
    by one, in the same order everywhere, so equal vectors tie exactly.
    """
    found = []
    step = max(1, PRODUCTS // max(1, len(vectors)))
    for at in range(0, len(searches) if len(vectors) else 0, step):
        some, own = searches[at : at + step], search_ids[at : at + step]
        rough, keep = some @ vectors.T, ids != own[:, None]
        if len(ids) > count:
            rough[~keep] = -np.inf
            least = np.partition(rough, -count, axis=1)[:, -count, None]
            keep &= rough >= least - 1e-9 * (1 + np.abs(least))
        search, row = np.nonzero(keep)
        for i in range(0, len(row), PAIRS):
            s, r = search[i : i + PAIRS], row[i : i + PAIRS]
            found.append(first_of_each(own[s], ids[r], (vectors[r] * some[s]).sum(axis=1), count))
    return first_of_each(*joined(found), count)


FOUND = "query_id long, vec_id long, score double"


def ranked(found: DataFrame, count: int) -> DataFrame:
    """The ``count`` best of each search over all tasks, ranked from 1; ties go to the smaller id."""
    best_first = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id", "score")))
    top = found.groupBy("query_id").agg(F.slice(best_first, 1, count).alias("top"))
    return top.select("query_id", F.posexplode("top").alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("x.vec_id").alias("vec_id"), F.col("x.score").alias("score")
    )


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding)`` without NULL, zero, incomplete or non-finite vectors, one row per id.

    Vectors whose length is not the most common one are left out as well.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    some = some.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    size = some.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return some.filter(F.size("embedding") == (size["size"] if size else 0))


def _leaf_rows(batches: Iterator[pa.RecordBatch], tree, longest: float) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 4096):
        leaf = tree.value.leaf_of(_levelled(_matrix(batch.column(1).to_pylist()), longest))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], ["vec_id", "embedding", "leaf"])


def _visit_rows(batches: Iterator[pa.RecordBatch], tree, shard_of: np.ndarray, most: int) -> Iterator[pa.RecordBatch]:
    """Each search once for every shard it goes to, with the leaves it visits there."""
    for batch in slices(batches, 1024):
        at, shards, leaves = [], [], []
        for i, vector in enumerate(_matrix(batch.column(1).to_pylist())):
            visited = np.sort(tree.value.visits(np.append(vector, 0.0), most))
            shard, begin = np.unique(shard_of[visited], return_index=True)
            at += [i] * len(shard)
            shards += shard.tolist()
            leaves += np.split(visited, begin[1:])
        yield pa.RecordBatch.from_arrays(
            [*(column.take(pa.array(at, pa.int64())) for column in batch.columns), pa.array(shards, pa.int64()), pa.array(leaves, pa.list_(pa.int64()))],
            ["query_id", "search", "shard", "leaves"],
        )


def _trial_rows(batches: Iterator[pa.RecordBatch], trials, count: int) -> Iterator[pa.RecordBatch]:
    """Exact neighbours of the trial searches among one task's rows."""
    for batch in slices(batches, 16_384):
        found = best(batch.column(0).to_numpy(), _matrix(batch.column(1).to_pylist()), *trials.value, count)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, found)), ["query_id", "vec_id", "score"])


def calibrated_visits(rows: DataFrame, searches: DataFrame, tree: Tree, count: int, recall: float) -> int:
    """Leaves to visit so that they hold ``recall`` of the neighbours that some searches find among all rows."""
    spark = rows.sparkSession
    picked = sampled(searches, "vec_id", TRIALS, seed=1).toPandas()
    if picked.empty:
        return 1
    ids, vectors = picked["vec_id"].to_numpy(), _matrix(picked["embedding"].tolist())
    trials = spark.sparkContext.broadcast((ids, vectors))
    exact = ranked(map_batches(rows.select("vec_id", "embedding"), partial(_trial_rows, trials=trials, count=count), FOUND), count)
    truth = exact.join(rows.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").toPandas()
    place = {q: {leaf: i for i, leaf in enumerate(tree.visits(np.append(v, 0.0), len(tree.leaves)))} for q, v in zip(ids.tolist(), vectors)}
    needed = sorted(place[q][leaf] + 1 for q, leaf in zip(truth["query_id"], truth["leaf"]))
    return needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1


def _met(rows: pd.DataFrame, searches: pd.DataFrame, count: int) -> pd.DataFrame:
    """The best that each search finds in the leaves it visits among ``rows``."""
    ids, vectors, at = rows["vec_id"].to_numpy(), _matrix(rows["embedding"]), rows.groupby("leaf").indices
    search_ids, wanted = searches["query_id"].to_numpy(), _matrix(searches["search"])
    found = []
    for begin in range(0, len(searches), TOGETHER):
        leaves = searches["leaves"].iloc[begin : begin + TOGETHER]
        visits = pd.Series(np.repeat(np.arange(begin, begin + len(leaves)), leaves.map(len))).groupby(np.concatenate(leaves.tolist()))
        here = [best(ids[at[leaf]], vectors[at[leaf]], search_ids[some], wanted[some], count) for leaf, some in visits if leaf in at]
        found.append(first_of_each(*joined(here), count))
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), joined(found))))


def nearest(vectors: DataFrame, is_search: Column, count: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: neighbours of the rows that satisfy ``is_search`` among all other rows.

    ``score`` is the inner product in double precision; rank 1 is the largest, and
    ties go to the smaller ``vec_id``. A search finds fewer than ``count`` neighbours
    only where there are fewer rows. Rows that ``usable`` leaves out take no part.
    Other columns are ignored. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = saved(usable(vectors.select("vec_id", "embedding")), "vectors")
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    size, longest = rows.agg(F.count(F.lit(1)), F.coalesce(F.max(squares), F.lit(0.0))).first()
    sample = sampled(rows, "vec_id", SAMPLE).toPandas()
    tree = Tree(_levelled(_matrix(sample["embedding"].tolist()), longest), max(4.0, LEAF_ROWS * len(sample) / max(size, 1)))
    shared = spark.sparkContext.broadcast(tree)
    indexed = saved(map_batches(rows, partial(_leaf_rows, tree=shared, longest=longest), "vec_id long, embedding array<float>, leaf long"), "leaves")

    searches = indexed.filter(is_search).select("vec_id", "embedding")
    most = calibrated_visits(indexed, searches, tree, count, recall)
    sizes = {r.leaf: r["count"] for r in indexed.groupBy("leaf").count().collect()}
    fewest = sorted(sizes.values())
    while most < len(tree.leaves) and sum(fewest[:most]) <= count:  # enough rows even in the smallest leaves
        most += 1
    # Leaves are numbered in tree order, so those of a shard lie close together.
    before = np.cumsum([0, *(sizes.get(leaf, 0) for leaf in range(len(tree.leaves)))])[:-1]
    shard_of = before // BLOCK_ROWS
    visit = partial(_visit_rows, tree=shared, shard_of=shard_of, most=most)
    visits = saved(map_batches(searches, visit, "query_id long, search array<float>, shard long, leaves array<long>"), "visits")
    shards = spark.createDataFrame(list(enumerate(shard_of.tolist())), "leaf long, shard long")
    placed = indexed.join(F.broadcast(shards), "leaf")
    blocks = placed.groupBy("shard").agg(F.greatest(F.round(F.count(F.lit(1)) / BLOCK_ROWS), F.lit(1)).cast("int").alias("row_blocks"))
    busy = visits.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SEARCHES).cast("int").alias("search_blocks"))
    blocks = blocks.join(busy, "shard")

    def dealt(df: DataFrame, key: str, own: str, other: str) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        mine = F.pmod(F.xxhash64(key), F.col(own)).cast("int").alias(own)
        copies = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other)
        return df.join(F.broadcast(blocks), "shard").select(*df.columns, mine, copies)

    keys = ["shard", "row_blocks", "search_blocks"]
    left = dealt(placed, "vec_id", "row_blocks", "search_blocks").groupBy(keys)
    right = dealt(visits, "query_id", "search_blocks", "row_blocks").groupBy(keys)
    met = left.cogroup(right).applyInPandas(lambda a, b: _met(a, b, count), FOUND)
    return ranked(met, count)
