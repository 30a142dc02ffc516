"""SimHash near-duplicate groups, found with BK-trees over shards of fingerprints.

A fingerprint has 64 bits; a bit is set when it is set in more than half of the
XXH64 hashes of a text's word shingles. Two texts are linked when their
fingerprints differ in at most ``max_bits`` bits, and a group is everything
that links reach.

Equal fingerprints are merged first, so thousands of copies count once. The
distinct ones are cut into bit blocks. When ``max_bits`` blocks may differ, all
others agree, so every link shows in some shard of fingerprints that agree on
that many blocks. Each shard holds its fingerprints in a BK-tree: children are
keyed by their Hamming distance to the parent, and a search follows only keys
within the radius. A shard yields one link per fingerprint and linked group
inside it, never all pairs. The trees travel to the tasks through a shuffle; no
list of all fingerprints ever meets in one place.

Pages from one template can have so many similar fingerprints that a shard's tree is
slow to search. Fingerprints in such shards are sharded again by more and smaller
blocks, of which all but ``max_bits`` must agree as well, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedspark.llm.common import map_batches, saved, slices, texts
from feedspark.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Bit blocks beyond the radius that agree within a shard: more make smaller shards and more copies of each fingerprint.
# The later numbers are for fingerprints whose shards are too large with the one before.
AGREEING_BLOCKS = (2, 4, 8)
# Fingerprints from which on a shard is too large.
LARGE_SHARD = 4096


def fingerprints(batch_texts: list[str], words: int) -> np.ndarray:
    """One unsigned 64-bit fingerprint per text; a text without words has fingerprint 0."""
    hashes: list[int] = []
    counts = np.zeros(len(batch_texts), np.int64)
    digest = xxhash.xxh64_intdigest
    for i, text in enumerate(batch_texts):
        tokens = text.encode().lower().split()
        if not tokens:
            continue
        joined = b" ".join(tokens)
        ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        n = max(1, len(tokens) - words + 1)
        hashes += [digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())]
        counts[i] = n
    out = np.zeros(len(batch_texts), np.uint64)
    if hashes:
        full = np.flatnonzero(counts)
        bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1)
        first = np.cumsum(counts[full]) - counts[full]
        ones = np.add.reduceat(bits, first, axis=0, dtype=np.int32)
        out[full] = np.packbits(ones * 2 > counts[full, None], axis=1).view(np.uint64)[:, 0]
    return out


def _fingerprint_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 256):
        found = fingerprints(texts(batch.column(1)), words).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], ["doc_id", "fingerprint"])


class BKTree:
    """Fingerprints by Hamming distance: a child's key is its distance to the parent."""

    def __init__(self, root: int):
        self.values, self.children = [root], [{}]

    def within(self, value: int, radius: int) -> list[int]:
        """Positions of all fingerprints at most ``radius`` bits from ``value``."""
        found, todo = [], [0]
        while todo:
            at = todo.pop()
            far = (self.values[at] ^ value).bit_count()
            if far <= radius:
                found.append(at)
            todo += [child for key, child in self.children[at].items() if far - radius <= key <= far + radius]
        return found

    def add(self, value: int) -> int:
        at = 0
        while True:
            far = (self.values[at] ^ value).bit_count()
            if far not in self.children[at]:
                self.children[at][far] = len(self.values)
                self.values.append(value)
                self.children.append({})
                return len(self.values) - 1
            at = self.children[at][far]


def shard_links(values: list[int], nodes: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that connect what is within the radius inside one shard: at most one per fingerprint."""
    if len(values) == 2:
        return [(nodes[0], nodes[1])] if (values[0] ^ values[1]).bit_count() <= radius else []
    tree, group, links = BKTree(values[0]), [0], []

    def top(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for i in range(1, len(values)):
        near = tree.within(values[i], radius)
        tree.add(values[i])
        group.append(i)
        for j in near:
            if (a := top(i)) != (b := top(j)):
                group[a] = b
                links.append((nodes[i], nodes[j]))
    return links


def _shard_rows(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by shard; a shard may span batches."""
    shard, value, node = (np.empty(0, np.int64) for _ in range(3))

    def found(shard: np.ndarray, value: np.ndarray, node: np.ndarray) -> pa.RecordBatch:
        first = np.flatnonzero(np.r_[True, shard[1:] != shard[:-1]]) if len(shard) else np.empty(0, int)
        size = np.diff(np.r_[first, len(shard)])
        links = []
        for a, n in zip(first[size > 1].tolist(), size[size > 1].tolist()):
            links += shard_links(value[a : a + n].view(np.uint64).tolist(), node[a : a + n].tolist(), radius)
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["src", "dst"])

    for batch in batches:
        new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        shard, value, node = (np.concatenate(x) for x in zip((shard, value, node), new))
        if len(shard) and shard[0] != shard[-1]:
            open_from = int(np.flatnonzero(shard != shard[-1])[-1]) + 1
            yield found(shard[:open_from], value[:open_from], node[:open_from])
            shard, value, node = shard[open_from:], value[open_from:], node[open_from:]
    yield found(shard, value, node)


def _shard_keys(max_bits: int, agreeing: int) -> list:
    """One hash per choice of agreeing blocks, over the bits of those blocks."""
    blocks = max_bits + agreeing
    cuts = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, agreeing)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed))))
    return keys


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(src, dst)`` that connect all of the distinct fingerprints within ``max_bits`` of each other.

    ``distinct`` has a ``fingerprint`` and its ``node``; a shard gives at most one link per fingerprint.
    """
    parts = []
    for agreeing in AGREEING_BLOCKS:
        sharded = distinct.select(F.explode(F.array(*_shard_keys(max_bits, agreeing))).alias("shard"), "fingerprint", "node")
        again = None
        if agreeing != AGREEING_BLOCKS[-1]:
            large = saved(sharded.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= LARGE_SHARD).select("shard"), "large-shards")
            if not large.isEmpty():
                again = saved(sharded.join(large, "shard", "left_semi").select("fingerprint", "node").distinct(), "similar-fingerprints")
                sharded = sharded.join(large, "shard", "left_anti")
        parts.append(map_batches(sharded.repartition("shard").sortWithinPartitions("shard"), partial(_shard_rows, radius=max_bits), "src long, dst long"))
        if again is None:
            break
        distinct = again
    return reduce(DataFrame.unionByName, parts)


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every document.

    ``fingerprint`` has 16 lowercase hex digits; ``component_id`` is the smallest
    ``doc_id`` that links reach, the document's own included. Upper-case A to Z
    count as lower case. NULL, empty and blank texts have fingerprint zero and are
    linked like any other; a text shorter than a shingle is one shingle. Other
    columns of ``docs`` are ignored. An empty table gives an empty result. A document
    without an id links nothing; it shows the group of documents with its very fingerprint, if any.
    """
    prints = saved(map_batches(docs.select("doc_id", "text"), partial(_fingerprint_rows, words=shingle_words), "doc_id long, fingerprint long"), "simhash")
    distinct = prints.dropna(subset=["doc_id"]).groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    links = fingerprint_links(distinct, max_bits)
    groups = connected_components(links)
    named = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fingerprint", "left").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its near-duplicate group, and all rows without an id."""
    kept = simhash_groups(docs, shingle_words, max_bits).filter("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).unionByName(docs.filter("doc_id IS NULL"))
