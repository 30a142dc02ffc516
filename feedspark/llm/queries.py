"""Text jobs over the tables ``documents``, ``labels``, ``pages`` and ``embeddings`` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedspark.llm import bpe, language_model, main_text, neighbours, packing, phrases, quality, repeats, simhash, suffixes, toxicity, whitening
from feedspark.llm.common import remainder
from feedspark.session import read_table


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and near-duplicate group."""
    return simhash.simhash_groups(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of training sequences."""
    return packing.pack(read_table(spark, root, "documents")).drop("ids")


def byte_pair_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, with checksums of their ids and of the text decoded from them."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = bpe.encode(read_table(spark, root, "documents"), rank_file)
    return bpe.decode(encoded, rank_file).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many of them repeat a smaller document, and a checksum of the rest."""
    found = repeats.remove_repeats(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out to judge the scores by."""
    fold = remainder("doc_id", 3)
    found = toxicity.toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"), fold != 1)
    return found.select("doc_id", (fold == 1).alias("held_out"), "score", "predicted", "sentence")


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a quarter of the labels is held out to judge the scores by."""
    fold = remainder("doc_id", 4)
    found = quality.quality(read_table(spark, root, "documents"), read_table(spark, root, "labels"), fold != 2)
    return found.select("doc_id", (fold == 2).alias("held_out"), "score", "predicted")


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of every document under a model that a seventh of them is held out from."""
    found = language_model.score_texts(read_table(spark, root, "documents"), remainder("doc_id", 7) != 2)
    return found.select("doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    return neighbours.nearest(read_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return main_text.extract(read_table(spark, root, "pages"))


def without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document, how many of them repeat a smaller document, and a checksum of the rest."""
    found = suffixes.remove_repeated_bytes(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, root, "documents"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The eight strongest components of every vector, whitened over all vectors."""
    found = whitening.whiten(read_table(spark, root, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
