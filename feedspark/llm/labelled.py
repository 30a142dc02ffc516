"""Classifiers fitted on a bounded sample of labelled documents."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedspark.llm.common import map_batches, sampled

# Labelled documents that a classifier is fitted on, at most. They are picked by a hash of
# their id, so the choice is the same in every run.
MAX_LABELLED = 12_000


def fitted_on_sample(docs: DataFrame, labels: DataFrame, label: str, learn_from: Column | None, limit: int, fit: Callable[[list[str], np.ndarray], object]):
    """What ``fit`` makes of the texts and 0/1 labels of at most ``limit`` documents, as a broadcast.

    Only documents whose ids satisfy ``learn_from`` are used. Rows without a label are
    skipped, and of repeated labels for one document the largest counts. A NULL text
    is the empty text. One task fits the model; the driver only passes it on.
    """
    known = labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & (F.lit(True) if learn_from is None else learn_from))
    picked = sampled(known.groupBy("doc_id").agg(F.max(label).alias("label")), "doc_id", limit)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [b for b in batches if b.num_rows]
        if found:
            table = pa.Table.from_batches(found)
            model = fit(table.column("text").to_pylist(), table.column("label").to_numpy().astype(np.float64))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    made = map_batches(rows.repartition(1).sortWithinPartitions("doc_id", "text"), work, "model binary").collect()
    return docs.sparkSession.sparkContext.broadcast(pickle.loads(made[0].model) if made else fit([], np.zeros(0)))
