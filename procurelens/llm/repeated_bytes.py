"""Remove long byte strings that occur more than once anywhere in a collection.

The texts around an anchor are lined up at it and read column by column from the
right, one symbol of every text a round.  Each round updates the sorted order of the
suffixes that start in the column, the collection's Burrows-Wheeler order, and the
common prefixes of neighbours.  Equal strings around an anchor start in the same
column, so two neighbours that share a window's length are a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm import passages
from procurelens.llm.batches import texts

BYTE_HASHES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)


def repeated_windows(rows: list[passages.Piece], window: int) -> Iterator[tuple[int, int, int]]:
    """Windows that two texts of one anchor have at the same distance from it: (index, from, to)."""
    if len(rows) < 2:
        return
    anchor = np.unique([row[0] for row in rows], return_inverse=True)[1] * 257
    lead = np.array([row[2] for row in rows])
    size = np.array([len(row[3]) for row in rows])
    symbols = np.frombuffer(b"".join(row[3] for row in rows), np.uint8)
    first = np.cumsum(size) - size + lead  # where each text has its anchor
    order, common = np.argsort(anchor, kind="stable"), np.zeros(len(rows) + 1, np.int64)
    hits = []
    for column in range(int((size - lead).max()) - 1, -int(lead.max()) - 1, -1):
        inside = (column >= -lead[order]) & (column < (size - lead)[order])
        symbol = anchor[order]
        symbol[inside] += symbols[first[order[inside]] + column] + np.int64(1)
        places = np.argsort(symbol, kind="stable")
        before, after = places[:-1], places[1:]
        same = np.flatnonzero((symbol[before] == symbol[after]) & inside[before] & inside[after])
        # The common prefix of two suffixes is the least of those between them, one symbol longer.
        updated = np.zeros(len(rows) + 1, np.int64)
        if len(same):
            bounds = np.column_stack([before[same] + 1, after[same] + 1]).ravel()
            updated[same + 1] = np.minimum.reduceat(common, bounds)[::2] + 1
        order, common = order[places], updated
        found = order[(common[:-1] >= window) | (common[1:] >= window)]
        hits.append((found, column + lead[found]))
    text, start = map(np.concatenate, zip(*hits))
    by_text = np.lexsort((start, text))
    text, start = text[by_text], start[by_text]
    breaks = np.flatnonzero((np.diff(text) != 0) | (np.diff(start) != 1)) + 1
    for part in np.split(np.arange(len(text)), breaks) if len(text) else ():
        yield int(text[part[0]]), int(start[part[0]]), int(start[part[-1]]) + 1


def remove_repeated_bytes(docs: DataFrame, *, window: int = 400, gram: int = 32, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document without the strings of ``window`` bytes or more that also start anywhere else.

    Gives ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept``, the remaining bytes.  All copies go, the first included, also those that
    overlap within one document; strings are judged on the input and never cross
    documents.  Null and short texts lose nothing; repeated rows are copies of each other.
    """
    units = passages.Units(window, gram, bytes, lambda data: BYTE_HASHES[np.frombuffer(data, np.uint8)], bytes)
    rows = texts(docs, id_column, text_column)
    spans = passages.removable_spans(rows, units, F.col("copies") > 1, False, lambda found: repeated_windows(found, window))

    def keep(data: bytes, found: list[dict] | None) -> tuple[int, int, int, bytes]:
        gone = passages.covered(len(data), found, window)
        return len(data), int(gone.sum()), len(passages.stretches(gone)), np.frombuffer(data, np.uint8)[~gone].tobytes()

    kinds = {"doc_id": "bigint", "n_bytes": "bigint", "n_removed": "bigint", "n_spans": "bigint", "kept": "binary"}
    return passages.without_spans(rows, spans, keep, kinds)
