"""Remove passages that an earlier document has already, with suffix automata.

The texts around an anchor are the reference shard of that anchor.  They are read in
order of their documents: each streams through the suffix automaton of those before
it, whose matching statistics say at every word how long a passage is known already,
and is then added to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress, groupby

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm import passages
from procurelens.llm.batches import Remembered, texts


class SuffixAutomaton:
    """All substrings of the sequences added so far."""

    def __init__(self):
        self.step: list[dict] = [{}]
        self.link, self.length = [-1], [0]

    def _state(self, length: int, step: dict, link: int) -> int:
        self.step.append(step)
        self.length.append(length)
        self.link.append(link)
        return len(self.link) - 1

    def _split(self, state: int, symbol, target: int) -> int:
        """The state for ``state`` plus ``symbol`` alone, parted from longer substrings of ``target``."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.step[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.step[state].get(symbol) == target:
            self.step[state][symbol] = copy
            state = self.link[state]
        return copy

    def add(self, sequence) -> None:
        last = 0
        for symbol in sequence:
            if symbol in self.step[last]:
                last = self._split(last, symbol, self.step[last][symbol])
                continue
            new, state = self._state(self.length[last] + 1, {}, 0), last
            while state >= 0 and symbol not in self.step[state]:
                self.step[state][symbol] = new
                state = self.link[state]
            if state >= 0:
                self.link[new] = self._split(state, symbol, self.step[state][symbol])
            last = new

    def matching(self, sequence) -> Iterator[int]:
        """For every position, the length of the longest known substring that ends there."""
        state = length = 0
        for symbol in sequence:
            while state and symbol not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            if symbol in self.step[state]:
                state, length = self.step[state][symbol], length + 1
            yield length


def earlier_windows(rows: list[passages.Piece], window: int) -> Iterator[tuple[int, int, int]]:
    """Windows of each text that a text of a smaller document has: (index, from, to)."""
    for _, around in groupby(enumerate(rows), key=lambda row: row[1][0]):
        known = SuffixAutomaton()
        for _, same in groupby(around, key=lambda row: row[1][1]):
            read = [(i, text.split(b" ")) for i, (*_, text) in same]
            for i, words in read if len(known.link) > 1 else ():
                lengths = np.fromiter(known.matching(words), np.int64, len(words))
                for begin, end in passages.stretches(lengths[window - 1 :] >= window):
                    yield i, begin, end
            for _, words in read:
                known.add(words)


def remove_shared_passages(docs: DataFrame, *, window: int = 50, gram: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the passages of ``window`` words or more that a document of smaller id has.

    Gives ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words
    joined by single spaces.  Windows are judged on the input, and never cross
    documents.  Null and empty texts, and those shorter than a window, lose nothing;
    rows that repeat an id and its text count as one document and appear each.
    """
    remembered = Remembered(xxhash.xxh64_intdigest)

    def hashes(words: list[bytes]) -> np.ndarray:
        if len(remembered) > 400_000:
            remembered.clear()
        return np.fromiter(map(remembered.__getitem__, words), np.uint64, len(words))

    units = passages.Units(window, gram, bytes.split, hashes, b" ".join)
    rows = texts(docs, id_column, text_column)
    spans = passages.removable_spans(rows, units, F.col("doc_id") > F.col("first"), True, lambda found: earlier_windows(found, window))

    def keep(data: bytes, found: list[dict] | None) -> tuple[int, int, str]:
        words = data.split()
        gone = passages.covered(len(words), found, window)
        return len(words), int(gone.sum()), b" ".join(compress(words, ~gone)).decode("utf-8", "replace")

    return passages.without_spans(rows, spans, keep, {"doc_id": "bigint", "n_words": "bigint", "n_removed": "bigint", "kept": "string"})
