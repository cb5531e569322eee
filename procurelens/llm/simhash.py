"""Near-duplicate documents by SimHash and a trie self-join.

A fingerprint holds the majority of every bit over the hashes of a text's word
shingles.  Two fingerprints that differ in at most ``d`` of 64 bits agree in one of
``d + 1`` blocks of bits, so each goes to the tasks of its blocks.  A task arranges
its fingerprints as a binary trie, walks down pairs of nodes together, adds up the
bits in which they differ and drops a pair as soon as the budget is exceeded.  It
reports which fingerprints hang together, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.batches import map_batches, settle, texts
from procurelens.llm.components import components

BITS = 64
MOST_PAIRS = 1 << 18  # node pairs expanded at once; more wait their turn


def fingerprint(data: bytes, shingle: int = 4, seed: int = 42) -> str:
    """SimHash of a UTF-8 text as 16 hex digits: A-Z in lower case, word shingles, XXH64."""
    words = data.lower().split()
    if not words:
        return "0" * (BITS // 4)
    parts = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digests = b"".join([xxhash.xxh64_digest(b" ".join(part), seed) for part in parts])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
    return np.packbits(2 * bits.sum(0, dtype=np.int64) > len(bits)).tobytes().hex()


def fingerprints(docs: DataFrame, shingle: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every whole text."""

    def run(batches: Iterable[dict]) -> Iterator[dict]:
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "fingerprint": [fingerprint(data, shingle) for data in batch["data"]]}

    return map_batches(texts(docs, id_column, text_column), run, {"doc_id": "bigint", "fingerprint": "string"})


class Sets:
    """Disjoint sets over array positions; each names its smallest member."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.root, np.maximum(x, y), np.minimum(x, y))
            while (self.root != (above := self.root[self.root])).any():
                self.root = above


def linked(values: np.ndarray, fixed: np.ndarray, distance: int) -> np.ndarray:
    """For each of the sorted ``values`` the first position of its set.

    ``fixed`` tells the trie's lowest subtrees apart: only values with the same
    ``fixed`` are compared.  A node is a range of positions; a pair of nodes
    carries the bits in which its two paths differ.
    """
    size, sets = len(values), Sets(len(values))
    starts = np.flatnonzero(np.r_[True, fixed[1:] != fixed[:-1]]) if size else np.zeros(0, int)
    ends = np.r_[starts[1:], size] if size else starts
    waiting = [(0, starts, ends, starts, ends, np.zeros(len(starts), np.int8))]
    ones: dict[int, np.ndarray] = {}
    while waiting:
        depth, a, a_end, b, b_end, spent = waiting.pop()
        if len(a) > MOST_PAIRS:
            half = len(a) // 2
            waiting += [(depth, *(x[part] for x in (a, a_end, b, b_end, spent))) for part in (slice(half, None), slice(half))]
            continue
        leaves = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaves], b[leaves]
        near = np.bitwise_count(values[x] ^ values[y]) <= distance
        sets.join(x[near], y[near])
        # A pair whose members are all in one set already has nothing to add.
        changes = np.cumsum(np.r_[False, sets.root[1:] != sets.root[:-1]])
        settled = (changes[a] == changes[a_end - 1]) & (changes[b] == changes[b_end - 1]) & (sets.root[a] == sets.root[b])
        a, a_end, b, b_end, spent = (x[~leaves & ~settled] for x in (a, a_end, b, b_end, spent))
        if not len(a) or depth == BITS:
            continue
        if depth not in ones:
            ones[depth] = np.r_[0, np.cumsum(values >> np.uint64(BITS - 1 - depth) & np.uint64(1), dtype=np.int64)]
        count = ones[depth]
        a_mid, b_mid = a_end - (count[a_end] - count[a]), b_end - (count[b_end] - count[b])
        cross, more = a != b, spent + 1
        pairs = [
            (a, a_mid, b, b_mid, spent, True),
            (a_mid, a_end, b_mid, b_end, spent, True),
            (a, a_mid, b_mid, b_end, more, True),
            (a_mid, a_end, b, b_mid, more, cross),
        ]
        kept = [(p[1] > p[0]) & (p[3] > p[2]) & (p[4] <= distance) & p[5] for p in pairs]
        waiting.append((depth + 1, *(np.concatenate([p[i][k] for p, k in zip(pairs, kept)]) for i in range(5))))
    return sets.root


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Edges ``u``-``v`` between ids whose fingerprints lie within ``distance`` bits, enough to connect them.

    ``distinct`` has each fingerprint once, with an id.
    """
    edges = np.linspace(0, BITS, distance + 2).astype(int)
    blocks = [(int(a), int(b)) for a, b in zip(edges, edges[1:])]
    binary = F.lpad(F.conv("fingerprint", 16, 2), BITS, "0")
    keys = F.array(*[F.concat(F.lit(f"{i}:"), F.substring(binary, a + 1, b - a)) for i, (a, b) in enumerate(blocks)])
    dealt = distinct.select("id", "fingerprint", F.explode(keys).alias("block")).repartition("block")

    def run(batches: Iterable[dict]) -> Iterator[dict]:
        rows = [(b["id"], b["fingerprint"], b["block"]) for b in batches]
        ids = np.array([i for r in rows for i in r[0]], np.int64)
        values = np.array([int(v, 16) for r in rows for v in r[1]], np.uint64)
        _, fixed = np.unique(np.array([k for r in rows for k in r[2]] or [""]), return_inverse=True)
        order = np.lexsort((values, fixed[: len(ids)]))
        ids, root = ids[order], linked(values[order], fixed[: len(ids)][order], distance)
        other = root != np.arange(len(root))
        yield {"u": ids[other], "v": ids[root[other]]}

    return map_batches(dealt, run, {"u": "bigint", "v": "bigint"})


def near_duplicates(
    docs: DataFrame,
    *,
    shingle: int = 4,
    distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id reachable over near fingerprints.

    Fingerprints within ``distance`` bits are linked.  A text with fewer words than
    a shingle is one shingle; null and empty texts have fingerprint zero, linked
    like any other.  Repeated rows stay; an empty table gives an empty result.
    """
    marked = settle(fingerprints(docs, shingle, id_column, text_column))
    distinct = settle(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("id")))
    found = components(near_links(distinct, distance))
    joined = distinct.join(found, F.col("id") == F.col("node"), "left")
    classes = joined.select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return marked.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
