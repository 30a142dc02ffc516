"""What tasks remember about words, so that each word is worked out once."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable

import numpy as np

# Words a task remembers; a full memory starts afresh.
REMEMBERED = 600_000


class WordMemory:
    """Encodes texts word by word and remembers each word's ids.

    ``encode_all`` turns strings into ids, given as little-endian unsigned 32-bit
    integers. It must split texts so that a space between two non-blank characters
    always starts a new match, as byte-level vocabularies do. Words after the first
    are therefore encoded together with the space before them. Texts with other
    blanks beside a space are encoded whole. More than ``remembered`` words start
    a fresh memory.
    """

    def __init__(self, encode_all: Callable[[list[str]], list[bytes]], remembered: int = REMEMBERED):
        self.encode_all = encode_all
        self.remembered = remembered
        self.words: dict[str, bytes] = {}

    def encode(self, some: list[str]) -> list[bytes]:
        if len(self.words) > self.remembered:
            self.words = {}
        firsts, rest, ends = [], [], [0]
        for text in some:
            first, *others = text.split(" ")
            firsts.append(first)
            rest += others
            ends.append(len(rest))
        ids = list(map(self.words.get, rest))
        missing = [i for i, x in enumerate(ids) if x is None]
        new = {rest[i] for i in missing}
        plain = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
        self.words.update(zip(plain, self.encode_all([" " + w for w in plain])))
        for i in missing:
            ids[i] = self.words.get(rest[i])
        beside_blank = {bisect_right(ends, i) - 1 for i in missing if ids[i] is None}
        whole = [i in beside_blank or not first or first[-1].isspace() for i, first in enumerate(firsts)]
        start = self.encode_all([text if w else first for text, first, w in zip(some, firsts, whole)])
        return [x if w else x + b"".join(ids[a:b]) for x, w, a, b in zip(start, whole, ends, ends[1:])]


class WordRows:
    """A row of numbers for each word, worked out by ``rows_of`` when the word is new."""

    def __init__(self, rows_of: Callable[[list[str]], np.ndarray]):
        self.rows_of = rows_of
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.blocks: list[np.ndarray] = []
        self.table: np.ndarray | None = None

    def __call__(self, words: list[str]) -> np.ndarray:
        """One row per word, in order; ``words`` must not be empty."""
        if len(self.number) > REMEMBERED:
            self.clear()
        new = list({w for w in words if w not in self.number})
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.blocks.append(self.rows_of(new))
            if len(self.blocks) > 8 and self.blocks[-1].shape[0] * 4 > self.blocks[-2].shape[0]:
                self.blocks = [np.concatenate(self.blocks)]
            self.table = None
        if self.table is None:
            self.table = self.blocks[0] if len(self.blocks) == 1 else np.concatenate(self.blocks)
            self.blocks = [self.table]
        return self.table[np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))]
