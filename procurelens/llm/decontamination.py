"""Find passages of test items in training documents, edited copies included.

Word n-grams of the items are the seeds: a document that holds one is compared with
the item around that place by Smith-Waterman alignment, which allows for words that
were changed, added or left out.  Words weigh by how rare the n-grams around them are
in the whole corpus, and only places whose words weigh enough are aligned, so phrases
that everyone uses lead nowhere.  Copies of an item do not make its n-grams less rare.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import compress, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.batches import map_batches

#: Turns every ASCII character but letters and digits into a space.
SPACES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
GRAM = 3
#: Items are handled in blocks of at most so many words, so a task's share of them stays small.
BLOCK_WORDS = 200_000


def words_of(text: str) -> list[bytes]:
    """Words in lower case, without punctuation."""
    return text.lower().encode("utf-8", "replace").translate(SPACES).split()


class Items:
    """A block of test items as word numbers, with their n-grams."""

    def __init__(self, rows: list[tuple[int, list[bytes]]]):
        self.numbers = {w: i for i, w in enumerate(sorted({w for _, words in rows for w in words}), 1)}
        self.items = {item: np.array([self.numbers[w] for w in words], np.int64) for item, words in rows}
        self.weights = {item: np.ones(len(numbers)) for item, numbers in self.items.items()}

    def grams(self, numbers: np.ndarray) -> np.ndarray:
        """A number for each n-gram; -1 where it has a word that no item has."""
        parts = [numbers[i : len(numbers) - GRAM + 1 + i] for i in range(GRAM)] if len(numbers) >= GRAM else [numbers[:0]]
        found, base = np.zeros(len(parts[0]), np.int64), len(self.numbers) + 1
        for part in parts:
            found = found * base + part
        found[np.minimum.reduce(parts) == 0] = -1
        return found

    @cached_property
    def places(self) -> dict[int, list[tuple[int, int]]]:
        """Items and positions by n-gram."""
        found = defaultdict(list)
        for item, numbers in self.items.items():
            for place, gram in enumerate(self.grams(numbers).tolist()):
                found[gram].append((item, place))
        return dict(found)

    @cached_property
    def known(self) -> np.ndarray:
        return np.array(sorted(self.places), np.int64)

    def read(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """A text as word numbers (0: in no item), and where it has a known n-gram."""
        words = words_of(text)
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        grams = self.grams(numbers)
        possible = np.flatnonzero(grams >= 0)
        if not len(possible) or not len(self.known):
            return numbers, possible[:0]
        at = np.searchsorted(self.known, grams[possible])
        return numbers, possible[self.known[np.minimum(at, len(self.known) - 1)] == grams[possible]]

    def compare(self, numbers: np.ndarray, at: np.ndarray, least_score: float) -> Iterator[tuple[int, float, int]]:
        """Items that a text read by ``read`` holds, with the best score and the word where it ends."""
        begins = defaultdict(list)
        for place, gram in zip(at.tolist(), self.grams(numbers)[at].tolist()):
            for item, within in self.places[gram]:
                begins[item].append(place - within)
        if not begins:
            return
        # No alignment scores more than the item's words that are there at all.
        there = np.zeros(len(self.numbers) + 1, bool)
        there[numbers] = True
        sizes = np.cumsum([0, *(len(self.items[item]) for item in begins)])[:-1]
        weights = np.concatenate([self.weights[item] for item in begins])
        held = np.add.reduceat(weights * there[np.concatenate([self.items[item] for item in begins])], sizes)
        enough = held >= (least_score - 1e-9) * np.add.reduceat(weights, sizes)
        for item, starts in compress(begins.items(), enough.tolist()):
            words, weights, best = self.items[item], self.weights[item], (0.0, 0)
            starts = np.unique(starts)
            for near in np.split(starts, np.flatnonzero(np.diff(starts) > len(words)) + 1):
                first = max(0, int(near[0]) - len(words) // 2)
                passage = numbers[first : int(near[-1]) + 2 * len(words)]
                if weights[np.isin(words, passage)].sum() >= (least_score - 1e-9) * weights.sum():
                    score, end = align(words, passage, weights)
                    best = max(best, (score, first + end))
            if best[0] >= least_score:
                yield item, *best


def align(item: np.ndarray, passage: np.ndarray, weights: np.ndarray, gap: float = 0.5) -> tuple[float, int]:
    """Smith-Waterman: the best local alignment's score over the item's own, and where it ends.

    A matching word earns its weight; a changed, added or missing word costs ``gap``.
    """
    best, end = 0.0, 0
    row = np.zeros(len(passage) + 1)
    slope = gap * np.arange(len(passage) + 1)
    for word, weight in zip(item, weights):
        diagonal = row[:-1] + np.where(passage == word, weight, -gap)
        after = np.maximum(0, row - gap)
        after[1:] = np.maximum(after[1:], diagonal)
        row = np.maximum.accumulate(after + slope) - slope
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return min(1.0, best / float(weights.sum())), end


def _blocks(benchmark: DataFrame, id_column: str, text_column: str) -> Iterator[Items]:
    rows, size = [], 0
    items = benchmark.select(F.col(id_column).cast("bigint"), F.col(text_column)).dropna().distinct()
    for item, text in items.toLocalIterator():
        words = words_of(text)
        if len(words) >= GRAM:
            rows.append((item, words))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield Items(rows)
            rows, size = [], 0
    if rows:
        yield Items(rows)


def _frequencies(docs: DataFrame, items: Items, least_score: float) -> dict[tuple[int | None, int], int]:
    """In how many documents each n-gram occurs: (None, gram) in all, (item, gram) in copies of the item."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterable[dict]) -> Iterator[dict]:
        items, found = shared.value, defaultdict(int)
        for batch in batches:
            for text in batch["text"]:
                numbers, at = items.read(text)
                grams = set(items.grams(numbers)[at].tolist())
                for gram in grams:
                    found[None, gram] += 1
                for item, *_ in items.compare(numbers, at, least_score):
                    for gram in grams.intersection(items.grams(items.items[item]).tolist()):
                        found[item, gram] += 1
        item, gram = zip(*found) if found else ((), ())
        yield {"item": item, "gram": gram, "documents": list(found.values())}

    counts = map_batches(docs.select("text"), count, {"item": "bigint", "gram": "bigint", "documents": "bigint"})
    return {(r["item"], r["gram"]): r["n"] for r in counts.groupBy("item", "gram").agg(F.sum("documents").alias("n")).collect()}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    least_score: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Pairs of documents and test items whose alignment scores ``least_score`` or more.

    Gives ``doc_id``, ``item_id``, ``score`` (1: the whole item, word for word) and
    ``end_word``, the word of the document at which the passage ends.  Words are
    compared in lower case without punctuation, and count by their rarity outside
    the item's copies.  Null texts and items of fewer than three words match nothing;
    repeated rows are reported each.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), text.alias("text"))
    kinds = {"doc_id": "bigint", "item_id": "bigint", "score": "double", "end_word": "bigint"}
    found = docs.sparkSession.createDataFrame([], ", ".join(f"{k} {v}" for k, v in kinds.items()))
    for items in _blocks(benchmark, item_id, item_text):
        found = found.union(map_batches(rows, _aligner(rows, items, least_score), kinds))
    return found


def _aligner(rows: DataFrame, items: Items, least_score: float):
    often = _frequencies(rows, items, least_score)
    weighted = Items([])
    weighted.numbers, weighted.items = items.numbers, items.items
    for item, numbers in items.items.items():
        counts = np.array([often.get((None, gram), 0) - often.get((item, gram), 0) for gram in items.grams(numbers).tolist()])
        # A word is as telling as the rarest n-gram around it is rare.
        around = np.pad(counts, GRAM - 1, mode="edge")
        rarest = np.min([around[i : i + len(numbers)] for i in range(GRAM)], axis=0)
        weighted.weights[item] = 1 / (1 + np.log1p(rarest / max(1, counts.min())))
    shared = rows.sparkSession.sparkContext.broadcast(weighted)

    def run(batches: Iterable[dict]) -> Iterator[dict]:
        items = shared.value
        for batch in batches:
            texts = zip(batch["doc_id"], batch["text"])
            found = [(doc, *hit) for doc, text in texts for hit in items.compare(*items.read(text), least_score)]
            yield dict(zip(("doc_id", "item_id", "score", "end_word"), zip(*found) if found else [()] * 4))

    return run
