"""Count the word pieces of every document without building the pieces.

Greedy longest-match tokenization in one pass: a trie of the vocabulary gets
failure links, and each node knows how many finished pieces a failure at that
node pops.  Reading a word is then linear in its length, however long the pieces.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import cached_property

from pyspark.sql import DataFrame

from procurelens.llm.batches import Remembered, map_batches, texts
from procurelens.llm.packing import byte_vocabulary


class PieceCounter:
    """Number of greedy longest-match pieces of a word.

    ``pieces`` are byte strings; those that start a word begin with ``start``, the
    others continue one.  ``start`` must not occur inside words.  A word that the
    pieces cannot spell counts as ``unknown`` pieces.
    """

    def __init__(self, pieces: Iterable[bytes], start: bytes = b" ", unknown: int = 1, remembered: int = 400_000):
        self.pieces, self.start, self.unknown, self.remembered = set(pieces) - {b""}, start, unknown, remembered

    @cached_property
    def automaton(self) -> tuple[dict[int, int], list[int], list[int]]:
        """Transitions keyed by ``node << 8 | byte``, failure links (-1: none) and popped counts."""
        step: dict[int, int] = {}
        whole = [False]
        for piece in self.pieces:
            node = 0
            for byte in piece:
                node = step.setdefault(node << 8 | byte, len(whole))
                if node == len(whole):
                    whole.append(False)
            whole[node] = True
        children: list[list[tuple[int, int]]] = [[] for _ in whole]
        for key, child in step.items():
            children[key >> 8].append((key & 255, child))
        link, popped = [-1] * len(whole), [0] * len(whole)
        waiting = deque([0])
        while waiting:
            node = waiting.popleft()
            for byte, child in children[node]:
                waiting.append(child)
                if whole[child]:
                    link[child], popped[child] = 0, 1
                    continue
                back, count = link[node], popped[node]
                while back >= 0 and back << 8 | byte not in step:
                    count += popped[back]
                    back = link[back]
                if back >= 0:
                    link[child], popped[child] = step[back << 8 | byte], count
        return step, link, popped

    def count(self, word: bytes) -> int:
        step, link, popped = self.automaton
        node = total = 0
        for byte in self.start + word:
            while (after := step.get(node << 8 | byte)) is None:
                total += popped[node]
                node = link[node]
                if node < 0:
                    return self.unknown
            node = after
        while node:
            total += popped[node]
            node = link[node]
            if node < 0:
                return self.unknown
        return total

    @cached_property
    def words(self) -> Remembered:
        return Remembered(self.count)

    def total(self, words: list[bytes]) -> int:
        if len(self.words) > self.remembered:
            self.words.clear()
        return sum(map(self.words.__getitem__, words))


def from_byte_bpe(tokenizer_json: str) -> PieceCounter:
    """Use a byte-level BPE vocabulary as word pieces: tokens with a leading space start words."""
    return PieceCounter(t for t in byte_vocabulary(tokenizer_json) if b" " not in t[1:])


def from_word_pieces(lines: Iterable[str], inside: str = "##") -> PieceCounter:
    """A word-piece list in which ``inside`` marks the pieces that continue a word."""
    return PieceCounter((t[len(inside) :] if t.startswith(inside) else " " + t).encode() for t in lines)


def count_tokens(docs: DataFrame, counter: PieceCounter, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_tokens`` of every whole text.

    Words are what ASCII white space separates.  A null or empty text has none;
    repeated rows are counted each, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counter)

    def count(batches: Iterable[dict]) -> Iterator[dict]:
        for batch in batches:
            found = [(len(words), shared.value.total(words)) for words in map(bytes.split, batch["data"])]
            yield {"doc_id": batch["doc_id"], "n_words": [n for n, _ in found], "n_tokens": [n for _, n in found]}

    return map_batches(texts(docs, id_column, text_column), count, {"doc_id": "bigint", "n_words": "bigint", "n_tokens": "bigint"})
