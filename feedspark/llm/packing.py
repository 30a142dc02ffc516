"""Packing of documents into token sequences with a steady mixture of sources.

Each source is a queue of tokens. Round after round, deficit round-robin fills one
window: every queue is owed its share of all tokens per round, whole tokens are
served, and what is still owed is carried into the next round. As a queue may be
cut anywhere, the amount served after ``w`` of ``n`` rounds is the whole part of
``w * queue / n``, so a document's place follows from how many tokens of its
source come before it. No task needs to know what another one has packed, and
deficits carry over between partitions as they do between windows.

Only the largest sources have queues of their own. The documents of all others share
one queue, in which each source's documents are spread evenly from end to end.

Windows follow each other without gaps and are cut into sequences, so only the
last sequence is shorter than the others.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedspark.llm.bpe import SPLIT, read_ranks
from feedspark.llm.common import map_batches, saved, slices, texts
from feedspark.llm.words import WordMemory

SEQUENCE_TOKENS = 2048
# Tokens of a mixture window: enough for whole documents of many sources.
WINDOW_TOKENS = 32 * SEQUENCE_TOKENS
# Largest sources with a queue of their own; all others share one more queue.
QUEUES = 256
# Parts of the shared queue that are put in order separately.
STRETCHES = 4096
END_OF_DOCUMENT = 1
END_OF_TEXT = "<|endoftext|>"

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"
TOKENS = "doc_id long, source string, block int, before long, doc_tokens long, ids binary"


@lru_cache(1)
def _memory(rank_lines: bytes) -> WordMemory:
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_lines.splitlines())}
    library = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    return WordMemory(lambda some: [library.encode_to_numpy(x, allowed_special="all").tobytes() for x in some])


def _token_rows(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    """Ids of each document, and how many tokens of its source come before it in this block of documents."""
    memory, block, served = _memory(ranks.value), TaskContext.get().partitionId(), {}
    end = END_OF_DOCUMENT.to_bytes(4, "little")
    for batch in slices(batches):
        ids = [x + end for x in memory.encode(texts(batch.column(1)))]
        sources, before = [x or "" for x in batch.column(2).to_pylist()], []
        for source, x in zip(sources, ids):
            before.append(served.get(source, 0))
            served[source] = before[-1] + len(x) // 4
        columns = [batch.column(0), pa.array(sources), pa.array([block] * len(ids), pa.int32()), pa.array(before, pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
            ["doc_id", "source", "block", "before", "doc_tokens", "ids"],
        )


class Mixture:
    """Where each token of each queue goes."""

    def __init__(self, queues: list[int], window_tokens: int):
        self.queues, self.windows = queues, max(1, -(-sum(queues) // window_tokens))
        self.starts = lru_cache(4096)(self._starts)

    def served(self, queue: int, rounds: int) -> int:
        return rounds * self.queues[queue] // self.windows

    def _starts(self, window: int) -> list[int]:
        """For each queue: place of the window's first token of it, over all sequences."""
        at = sum(self.served(q, window) for q in range(len(self.queues)))
        out = []
        for q in range(len(self.queues)):
            out.append(at)
            at += self.served(q, window + 1) - self.served(q, window)
        return out

    def places(self, queue: int, begin: int, end: int) -> Iterator[tuple[int, int]]:
        """(place, tokens) of the runs that hold the queue's tokens from ``begin`` to ``end``."""
        window = begin * self.windows // self.queues[queue]
        while begin < end:
            while (until := self.served(queue, window + 1)) <= begin:
                window += 1
            until = min(until, end)
            yield self.starts(window)[queue] + begin - self.served(queue, window), until - begin
            begin, window = until, window + 1


def _piece_rows(batches: Iterator[pa.RecordBatch], queues: list[int], sequence_tokens: int, window_tokens: int) -> Iterator[pa.RecordBatch]:
    mixture = Mixture(queues, window_tokens)
    schema = pa.schema([(x.split()[0], pa.binary() if x.endswith("binary") else pa.int64()) for x in PIECES.split(", ")])
    for batch in slices(batches):
        rows = []
        for doc_id, tokens, ids, queue, begin in zip(*(c.to_pylist() for c in batch.columns)):
            start = 0
            for place, length in mixture.places(queue, begin, begin + tokens):
                while length:
                    sequence, offset = divmod(place, sequence_tokens)
                    n = min(length, sequence_tokens - offset)
                    piece = ids[4 * start : 4 * (start + n)]
                    rows.append((doc_id, start, n, zlib.crc32(piece), tokens, sequence, offset, piece))
                    start, place, length = start + n, place + n, length - n
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def shared_queue(tokens: DataFrame, blocks: DataFrame, queue: int) -> DataFrame:
    """Documents of many small sources in one queue, each source spread evenly over all of it.

    A document stands where its source is as far along as the queue. Sources begin at
    different points and go round, or all first documents would stand at the beginning.
    """
    source = Window.partitionBy("source")
    before = source.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.select("source", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("source_before"), F.sum("n").over(source).alias("source_tokens"))
    shift = F.pmod(F.xxhash64("source"), F.lit(1 << 30)) / (1 << 30)
    turn = (shift + (F.col("source_before") + F.col("before")) / F.col("source_tokens")) % 1
    turns = tokens.select("source", "block", "before", "doc_tokens").join(parts, ["source", "block"]).withColumn("turn", turn)
    turns = turns.withColumn("stretch", F.floor(F.col("turn") * STRETCHES))
    earlier = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = turns.groupBy("stretch").agg(F.sum("doc_tokens").alias("n")).select("stretch", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("stretch_before"))
    within = Window.partitionBy("stretch").orderBy("turn", "source", "block", "before").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.col("stretch_before") + F.coalesce(F.sum("doc_tokens").over(within), F.lit(0))
    begins = turns.join(stretches, "stretch").select("source", "block", "before", begin.alias("begin"))
    return tokens.join(begins, ["source", "block", "before"]).select("doc_id", "doc_tokens", "ids", F.lit(queue).alias("queue"), "begin")


def pack(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    window_tokens: int = WINDOW_TOKENS,
) -> DataFrame:
    """One row per piece of a document in a sequence, with the piece's token ids.

    Each text (NULL: empty) is followed by an end token, so every document has a
    piece. ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's. ``ids`` holds little-endian unsigned 32-bit integers and
    ``ids_crc32`` their checksum. A NULL source is a source like any other. Repeated
    rows are packed repeatedly. An empty table gives no rows.
    """
    spark = docs.sparkSession
    rank_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file))
    tokens = saved(map_batches(docs.select("doc_id", "text", "source"), partial(_token_rows, ranks=ranks), TOKENS), "tokens")

    blocks = tokens.groupBy("source", "block").agg(F.sum("doc_tokens").alias("n"))
    largest = blocks.groupBy("source").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "source").limit(QUEUES).collect()
    total = blocks.agg(F.sum("n")).first()[0] or 0
    sizes = [r.n for r in largest]
    number = F.lit(None).cast("int")
    if largest:
        known = F.create_map(*[x for i, r in enumerate(largest) for x in (F.lit(r.source), F.lit(i))])
        number = F.try_element_at(known, F.col("source"))
    earlier = Window.partitionBy("queue").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = blocks.withColumn("queue", number).filter("queue is not null")
    begins = begins.select("source", "block", "queue", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("queue_before"))

    # One row per source and block: as a table its size is known, and Spark broadcasts it while it is small.
    begins = saved(begins, "queue-begins")
    placed = tokens.join(begins, ["source", "block"]).select("doc_id", "doc_tokens", "ids", "queue", (F.col("queue_before") + F.col("before")).alias("begin"))
    rest = total - sum(sizes)
    if rest:
        small = number.isNull()
        placed = placed.unionByName(shared_queue(tokens.filter(small), blocks.filter(small), len(sizes)))
    work = partial(_piece_rows, queues=[*sizes, rest] if rest else sizes or [0], sequence_tokens=sequence_tokens, window_tokens=window_tokens)
    return map_batches(placed, work, PIECES)
