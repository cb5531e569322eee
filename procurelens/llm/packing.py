"""Pack documents into fixed-length training sequences.

Each task tokenizes its documents, cuts those longer than a sequence, and places
the pieces by bounded-space online best-fit: a fixed number of sequences is open,
a bitset says which amounts of free space they have, and a piece goes where it
leaves the least.  With no room anywhere a new sequence opens; at the limit the
fullest one closes first.  Nothing is shuffled, and a task keeps only the open
sequences' numbers, so the work scales with the input and a lost task just reruns.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from re import compile as pattern
from re import escape
from zlib import crc32

import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.batches import Remembered, map_batches

#: How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

COLUMNS = {
    "doc_id": "bigint",
    "piece": "int",
    "start": "bigint",
    "length": "bigint",
    "ids_crc32": "bigint",
    "sequence_id": "bigint",
    "offset": "bigint",
}


def byte_of_character() -> dict[str, int]:
    """The printable stand-ins that byte-level BPE files use for the 256 bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_vocabulary(tokenizer_json: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE ``tokenizer.json``, without its special tokens."""
    found = json.loads(tokenizer_json)
    special = {token["content"] for token in found.get("added_tokens", ())}
    known = byte_of_character()
    return {bytes(map(known.__getitem__, t)): i for t, i in found["model"]["vocab"].items() if t not in special}


class TextEncoder:
    """Token ids of texts as packed unsigned 32-bit numbers, remembering frequent words.

    A text may be cut at a single space between two other characters without
    changing its tokens, so ids are looked up per word.  The memory holds at most
    ``remembered`` words and starts afresh when full.
    """

    def __init__(self, tokenizer_json: str, remembered: int = 400_000):
        found = json.loads(tokenizer_json)
        merges = found["model"]["merges"]
        self.added = {t["content"]: array("I", [t["id"]]).tobytes() for t in found.get("added_tokens", ())}
        self._at_added = pattern(f"({'|'.join(map(escape, sorted(self.added, key=len, reverse=True)))})")
        self.ranks = byte_vocabulary(tokenizer_json)
        known, first = byte_of_character(), len(self.ranks) - len(merges)
        for i in (0, len(merges) // 2, len(merges) - 1):
            pair = merges[i].split(" ") if isinstance(merges[i], str) else merges[i]
            if self.ranks[bytes(known[c] for c in "".join(pair))] != first + i:
                raise ValueError("the tokenizer's ids do not follow the order of its merges")
        self.remembered = remembered

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def words(self) -> Remembered:
        """Packed ids of a word together with the space before it."""
        return Remembered(lambda word: array("I", self.encoding.encode_ordinary(" " + word)).tobytes())

    _adjacent = pattern(r"\s\s")
    _cut = pattern(r"(?<!\s) (?=\S)")

    def encode(self, text: str) -> bytes:
        """Packed ids; the tokenizer's added tokens stand for themselves and part the text."""
        if not any(token in text for token in self.added):
            return self._encode_words(text)
        parts = self._at_added.split(text)
        return b"".join(self.added[part] if i % 2 else self._encode_words(part) for i, part in enumerate(parts))

    def _encode_words(self, text: str) -> bytes:
        if text[:1].isspace() or text[-1:].isspace() or self._adjacent.search(text):
            first, *rest = self._cut.split(text)
        else:
            first, *rest = text.split(" ")
        if len(self.words) > self.remembered:
            self.words.clear()
        return array("I", self.encoding.encode_ordinary(first)).tobytes() + b"".join(map(self.words.__getitem__, rest))


class OpenSequences:
    """Bounded-space best-fit: where does a piece of a given length go?"""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.spaces = 0  # bit s is set while an open sequence has s free places
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.open = self.opened = 0

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence's number and the offset for a piece of 1 to ``capacity`` tokens."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            space, sequence = self.capacity, self.opened
            self.opened += 1
        left = space - length
        if left:
            if self.open == self.limit:  # the fullest closes
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.open += 1
        return sequence, self.capacity - space


def cut(total: int, capacity: int) -> Iterator[tuple[int, int]]:
    """Start and length of a document's pieces: only the first may be shorter than ``capacity``."""
    start, length = 0, total % capacity or capacity
    while start < total:
        yield start, length
        start, length = start + length, capacity


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    *,
    capacity: int = 1024,
    end_id: int = 2,
    open_limit: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row per piece: which sequence holds it, at which offset, and a checksum of its ids.

    ``tokenizer_json`` is the text of a byte-level BPE ``tokenizer.json``; its added
    tokens keep their ids where a text has them.  Every document ends with
    ``end_id``, so an empty or null text is one token.  Documents longer than
    ``capacity`` are cut into full pieces after a shorter first one.  Repeated
    rows are packed as often as they occur; an empty table gives an empty result.

    Within an Arrow batch the longest pieces are placed first.  Each task leaves
    at most ``open_limit`` sequences partly filled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_json))
    end = array("I", [end_id]).tobytes()

    def pack(batches: Iterable[dict]) -> Iterator[dict]:
        encode = shared.value.encode
        bins = OpenSequences(capacity, open_limit)
        task = TaskContext.get().partitionId() << 36
        for batch in batches:
            pieces = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + end
                for number, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    checksum = crc32(ids[4 * start : 4 * (start + length)])
                    pieces.append((length, doc, number, start, checksum))
            pieces.sort(key=lambda piece: -piece[0])
            placed = [bins.place(piece[0]) for piece in pieces]
            length, doc, number, start, checksum = zip(*pieces) if pieces else ((),) * 5
            yield {
                "doc_id": doc,
                "piece": number,
                "start": start,
                "length": length,
                "ids_crc32": checksum,
                "sequence_id": [task + sequence for sequence, _ in placed],
                "offset": [offset for _, offset in placed],
            }

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return map_batches(docs.select(F.col(id_column).cast("bigint").alias("doc_id"), text.alias("text")), pack, COLUMNS)
