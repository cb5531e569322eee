"""Shared plan of the operators that look for long passages occurring more than once.

Comparing every window of every document with all others would need a row per
word or byte.  Instead each window is filed under its anchor, the one of its short
grams with the smallest hash.  Equal windows have equal anchors, and neighbouring
windows mostly share theirs, so a document becomes a few pieces: stretches of
windows with one anchor.  Pieces that no other document has are settled by
counting; only different pieces around the same anchor have their texts compared.
Where very many differ, as around a line that most documents have between other words,
their windows are counted one by one instead, which spreads over all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.llm.batches import map_batches, possibly_in, settle, texts

#: Windows handled at once; longer documents go through in overlapping slabs.
SLAB = 1 << 22
#: Pieces compared in one go; all those around an anchor stay together.
TOGETHER = 20_000
#: Different pieces around one anchor whose texts still fit in one task's memory.
LARGEST = 5_000
PLACE_BITS = np.uint64(24)
BASE = 0x9E3779B97F4A7C15
UNBASE = pow(BASE, -1, 1 << 64)

PIECES = {"anchor": "bigint", "piece": "bigint", "doc_id": "bigint", "start": "bigint", "windows": "int", "lead": "int"}
KEY = ["anchor", "piece"]


class Units(NamedTuple):
    """What a window is made of: how to cut a text, hash its units and join them again."""

    window: int
    gram: int
    cut: Callable[[bytes], list[bytes] | bytes]
    hashes: Callable[[list[bytes] | bytes], np.ndarray]
    join: Callable[[list[bytes] | bytes], bytes]


#: Anchor, smallest document id, place of the anchor in the text, text.
Piece = tuple[int, int, int, bytes]


class _Powers:
    """Powers of the hash base and of its inverse, made as texts need them."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            ones = np.ones(size + size // 2, np.uint64)
            ones[1:] = np.uint64(BASE)
            self.up = np.cumprod(ones, dtype=np.uint64)
            ones[1:] = np.uint64(UNBASE)
            self.down = np.cumprod(ones, dtype=np.uint64)
        return self.up[:size], self.down[:size]


_powers = _Powers()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def anchored_pieces(hashes: np.ndarray, window: int, gram: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, piece hash, start, number of windows and place of the anchor of each piece."""
    size, span = len(hashes), window - gram + 1
    up, down = _powers.get(size + 1)
    sums = np.r_[np.uint64(0), np.cumsum(hashes * down[:size], dtype=np.uint64)]
    grams = _mixed((sums[gram:] - sums[:-gram]) * up[: size - gram + 1])
    # The gram's place in the low bits makes the leftmost of equal grams the smallest.
    least = grams >> PLACE_BITS << PLACE_BITS | np.arange(len(grams), dtype=np.uint64)
    width = 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[: width - span], least[span - width :])
    places = (least & np.uint64((1 << 24) - 1)).astype(np.int64)
    starts = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    windows = np.diff(np.r_[starts, len(places)])
    lead = places[starts] - starts
    whole = (sums[starts + windows + window - 1] - sums[starts]) * up[starts]
    pieces = _mixed(whole + windows.astype(np.uint64) * np.uint64(BASE) + lead.astype(np.uint64))
    return grams[places[starts]].view(np.int64), pieces.view(np.int64), starts, windows, lead


def window_hashes(hashes: np.ndarray, window: int) -> np.ndarray:
    """A hash of every window, the same wherever it stands."""
    up, down = _powers.get(len(hashes) + 1)
    sums = np.r_[np.uint64(0), np.cumsum(hashes * down[: len(hashes)], dtype=np.uint64)]
    return _mixed((sums[window:] - sums[:-window]) * up[: len(hashes) - window + 1]).view(np.int64)


def pieces(docs: DataFrame, units: Units) -> DataFrame:
    """Every piece of every document; texts shorter than a window have none."""

    def run(batches: Iterable[dict]) -> Iterator[dict]:
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * len(PIECES)]
            for doc, data in zip(batch["doc_id"], batch["data"]):
                hashes = units.hashes(units.cut(data))
                for base in range(0, len(hashes) - units.window + 1, SLAB):
                    part = anchored_pieces(hashes[base : base + SLAB + units.window - 1], units.window, units.gram)
                    anchor, piece, start, windows, lead = part
                    found.append((anchor, piece, np.full(len(start), doc), start + base, windows, lead))
            yield dict(zip(PIECES, map(np.concatenate, zip(*found))))

    return map_batches(docs, run, PIECES)


def _counted_windows(asked: DataFrame, units: Units, first_only: bool) -> DataFrame:
    """Windows of the wanted pieces that another piece has too, found by counting equal ones."""

    def run(batches: Iterable[dict]) -> Iterator[dict]:
        for batch in batches:
            found: list[tuple[np.ndarray, ...]] = [(np.zeros(0, np.int64),) * len(WINDOWS)]
            for doc, data, asked in zip(batch["doc_id"], batch["data"], batch["wanted"]):
                parts = units.cut(data)
                for x in asked:
                    start, windows, lead = x["example"].values()
                    hashes = window_hashes(units.hashes(parts[start : start + windows + units.window - 1]), units.window)
                    begin = np.arange(windows)
                    same = (np.full(windows, value) for value in (x["anchor"], x["piece"], doc))
                    found.append((*same, begin, lead - begin, hashes))
            yield dict(zip(WINDOWS, map(np.concatenate, zip(*found))))

    windows = settle(map_batches(asked, run, WINDOWS))
    equal = ["anchor", "place", "hash"]
    counts = windows.groupBy(*equal).agg(F.count("*").alias("n"), F.min("first").alias("a"), F.max("first").alias("b"))
    counts = counts.where(F.col("a") < F.col("b") if first_only else F.col("n") > 1).select(*equal, "a")
    again = windows.join(counts, equal).where(F.col("first") > F.col("a") if first_only else F.lit(True))
    return again.select(*KEY, "begin", (F.col("begin") + 1).alias("end"))


def removable_spans(
    docs: DataFrame,
    units: Units,
    whole: Column,
    first_only: bool,
    compare: Callable[[list[Piece]], Iterator[tuple[int, int, int]]],
) -> DataFrame:
    """``doc_id`` and ``spans``, the ranges of windows that occur elsewhere.

    ``whole`` says, from ``doc_id``, ``first`` (smallest id with the same piece) and
    ``copies``, when all windows of a piece go.  ``compare`` gets the different pieces
    around some anchors, in order of anchor and ``first``, and yields (index, from,
    to) of windows that another piece has too.
    ``first_only``: pieces from one document alone need no comparison.
    """
    every = pieces(docs, units)
    # Most anchors occur once.  Cutting a text again is cheaper than storing all of its pieces.
    anchors = every.groupBy("anchor").agg(F.count("*").alias("n"), F.min("doc_id").alias("a"), F.max("doc_id").alias("b"))
    anchors = anchors.where(F.col("a") < F.col("b") if first_only else F.col("n") > 1)
    # Stored, it meets the pieces in a plain join, whose hot keys Spark can split.
    shared = settle(every.join(settle(anchors.select("anchor")), "anchor", "left_semi"))
    example = F.min_by(F.struct("start", "windows", "lead"), F.struct("doc_id", "start")).alias("example")
    distinct = settle(shared.groupBy(*KEY).agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), example))
    groups = distinct.groupBy("anchor").agg(F.count("*").alias("n"), F.min("first").alias("a"), F.max("first").alias("b"))
    groups = settle(groups.where(F.col("a") < F.col("b") if first_only else F.col("n") > 1).select("anchor", "n"))
    large = groups.where(F.col("n") > LARGEST)

    def wanted(groups: DataFrame) -> DataFrame:
        asked = distinct.join(groups.select("anchor"), "anchor").select(F.col("first").alias("doc_id"), F.struct(*KEY, "example").alias("wanted"))
        return settle(asked.groupBy("doc_id").agg(F.collect_list("wanted").alias("wanted")))

    def holding(asked: DataFrame) -> DataFrame:
        return possibly_in(docs, asked.select("doc_id")).where("listed").drop("listed").join(asked, "doc_id")

    def fetch(batches: Iterable[dict]) -> Iterator[dict]:
        for batch in batches:
            rows = []
            for doc, data, asked in zip(batch["doc_id"], batch["data"], batch["wanted"]):
                parts = units.cut(data)
                for x in asked:
                    start, windows, lead = x["example"].values()
                    text = units.join(parts[start : start + windows + units.window - 1])
                    rows.append((x["anchor"], x["piece"], doc, lead, text))
            yield dict(zip(TEXTS, zip(*rows) if rows else [()] * len(TEXTS)))

    fetched = map_batches(holding(wanted(groups.where(F.col("n") <= LARGEST))), fetch, TEXTS)

    def compare_groups(batches: Iterable[dict]) -> Iterator[dict]:
        rows: list[tuple] = []

        def answer() -> dict:
            out = [(rows[i][0], rows[i][1], begin, end) for i, begin, end in compare([(row[0], *row[2:]) for row in rows])]
            rows.clear()
            return dict(zip(RANGES, zip(*out) if out else [()] * len(RANGES)))

        for batch in batches:
            for row in zip(*(batch[c] for c in TEXTS)):
                if len(rows) >= TOGETHER and row[0] != rows[-1][0]:
                    yield answer()
                rows.append(row)
        yield answer()

    sorted_texts = fetched.repartition("anchor").sortWithinPartitions("anchor", "first", "piece")
    ranges = map_batches(sorted_texts, compare_groups, RANGES)
    if not large.isEmpty():
        ranges = ranges.unionByName(_counted_windows(holding(wanted(large)), units, first_only))
    ranges = ranges.groupBy(*KEY).agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))
    repeated = distinct.where((F.col("copies") > 1)).select(*KEY, "first", "copies")
    known = settle(repeated.join(ranges, KEY, "full").withColumn("copies", F.coalesce("copies", F.lit(1))))
    all_windows = F.array(F.struct(F.lit(0).alias("begin"), F.col("windows").alias("end")))
    spans = F.when(whole, all_windows).otherwise(F.col("ranges"))
    moved = F.transform(spans, lambda x: F.struct((x["begin"] + F.col("start")).alias("begin"), (x["end"] + F.col("start")).alias("end")))
    held = shared.join(known, KEY).select("doc_id", moved.alias("spans")).where("spans IS NOT NULL")
    return held.groupBy("doc_id").agg(F.flatten(F.collect_list("spans")).alias("spans"))


TEXTS = {"anchor": "bigint", "piece": "bigint", "first": "bigint", "lead": "int", "text": "binary"}
WINDOWS = {"anchor": "bigint", "piece": "bigint", "first": "bigint", "begin": "int", "place": "int", "hash": "bigint"}
RANGES = {"anchor": "bigint", "piece": "bigint", "begin": "int", "end": "int"}


def stretches(flags: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of every run of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def covered(size: int, spans: list[dict] | None, window: int) -> np.ndarray:
    """Which of a document's units lie in one of the windows of ``spans``."""
    change = np.zeros(size + 1, np.int64)
    for span in spans or ():
        change[span["begin"]] += 1
        change[span["end"] + window - 1] -= 1
    return np.cumsum(change[:-1]) > 0


def without_spans(docs: DataFrame, spans: DataFrame, function: Callable, columns: dict[str, str]) -> DataFrame:
    """``function(data, spans)`` of every document, its spans being null if nothing goes.

    Documents that lose nothing are handled where they are read.
    """

    def run(batches: Iterable[dict]) -> Iterator[dict]:
        for batch in batches:
            rows = [(doc, *function(data, found)) for doc, data, found in zip(*(batch[c] for c in ("doc_id", "data", "spans")))]
            yield dict(zip(columns, zip(*rows) if rows else [()] * len(columns)))

    spans = settle(spans)
    marked = possibly_in(docs, spans.select("doc_id"))
    changed = marked.where("listed").join(spans, "doc_id", "left").select("doc_id", "data", "spans")
    same = marked.where("NOT listed").select("doc_id", "data", F.lit(None).cast(spans.schema["spans"].dataType).alias("spans"))
    return map_batches(changed, run, columns).unionByName(map_batches(same, run, columns))
