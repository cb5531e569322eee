"""Pack documents into training sequences that keep a mixture of sources throughout.

The documents of a source form a queue of tokens, cut into full sequences.  Windows of
many sequences are filled by deficit round-robin: at each visit a source's deficit
grows by its share of a window, and it sends as many sequences as the deficit has whole
ones.  The rest is carried to the next window, so however many windows are taken
together, a source is off its proportion by less than a sequence.  What is left of the queues, less than
a sequence each, comes last and ends in sequences whose lengths are powers of two, so
nothing is padded.

As a visit always spends the whole deficit, what a source has sent before a window
follows from its share alone.  Each task can therefore take up the deficits as the
tasks before it leave them, and tokens stay where they were made: only counts per
source and task are brought together.
"""

from __future__ import annotations

import uuid
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from zlib import crc32

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procurelens import storage
from procurelens.llm.batches import map_batches
from procurelens.llm.packing import TextEncoder
from procurelens.operators.ordering import with_positions

TOKENS = {"doc_id": "bigint", "queue": "string", "task": "bigint", "ahead": "bigint", "doc_tokens": "bigint", "ids": "binary"}

PIECES = {
    "doc_id": "bigint",
    "start": "bigint",
    "length": "bigint",
    "ids_crc32": "bigint",
    "doc_tokens": "bigint",
    "sequence_id": "bigint",
    "offset": "bigint",
    "window": "bigint",
}

#: What a source contributes: sequences sent at the target proportions, later ones, and tokens left over.
PARTS = ("early", "late", "rest")


@dataclass(frozen=True)
class Mixture:
    """Where the tokens of a source go, given how many sources there are and what they have of each part."""

    capacity: int
    window: int
    sources: int
    early: int
    late: int
    rest: int

    def windows(self, total: int) -> int:
        """How many windows ``total`` sequences take."""
        return -(-total // self.window)

    def place(self, number: int, share: int, before: int, turn: int, total: int) -> tuple[int, int]:
        """Window and place there of a source's ``number``-th sequence, of ``total`` dealt out.

        The source has ``share`` of them and sources visited earlier ``before``; ``turn`` is
        its place in the round.  It sends a sequence in the window in which what it was
        granted so far, ``share / total`` of every window, first covers it.
        """
        window = -(-(number + 1) * total // (self.window * share)) - 1
        sent = window * self.window * share // total
        # No source sends more than its share and one, so turns that far apart never meet.
        return window, before * self.window // total + turn + number - sent

    def room(self, position: int) -> tuple[int, int, int]:
        """Sequence, offset and free places there for a token among those left over."""
        number, offset = divmod(position, self.capacity)
        size, left = self.capacity, self.rest - number * self.capacity
        while left < self.capacity:  # the last ones: the largest powers of two that can be filled
            size = 1 << (left.bit_length() - 1)
            if offset < size:
                break
            number, offset, left = number + 1, offset - size, left - size
        return number, offset, size - offset

    def pieces(self, first: int, length: int, source: dict[str, int]) -> Iterator[tuple[int, int, int, int, int]]:
        """Start, length, window, place in it and offset of a document's pieces, from its place in the queue."""
        start, turn = 0, source["turn"]
        early, late = source["early"], source["late"]
        while start < length:
            number, offset = divmod(first + start, self.capacity)
            room = self.capacity - offset
            if number < early:
                window, place = self.place(number, early, source["early_before"], turn, self.early)
            elif number < early + late:
                window, place = self.place(number - early, late, source["late_before"], turn, self.late)
                window += self.windows(self.early)
            else:
                place, offset, room = self.room(source["rest_before"] + first + start - self.capacity * (early + late))
                window = self.windows(self.early) + self.windows(self.late) + place // self.window
                place %= self.window
            taken = min(room, length - start)
            yield start, taken, window, place, offset
            start += taken


def tokenized(docs: DataFrame, tokenizer_json: str, end_id: int, id_column: str, text_column: str, source_column: str) -> DataFrame:
    """Each document's ids, and how many tokens of its source come before it in the same task."""
    shared = docs.sparkSession.sparkContext.broadcast(TextEncoder(tokenizer_json))
    end = array("I", [end_id]).tobytes()

    def encode(batches: Iterable[dict]) -> Iterator[dict]:
        task, sent = TaskContext.get().partitionId(), Counter()
        for batch in batches:
            ids = [shared.value.encode(text) + end for text in batch["text"]]
            lengths, ahead = [len(x) // 4 for x in ids], []
            for queue, length in zip(batch["queue"], lengths):
                ahead.append(sent[queue])
                sent[queue] += length
            yield batch | {"task": [task] * len(ids), "ahead": ahead, "doc_tokens": lengths, "ids": ids}

    # A null source is a queue of its own, apart from an empty name.
    queue = F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit(""))
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return map_batches(docs.select(F.col(id_column).cast("bigint").alias("doc_id"), queue.alias("queue"), text.alias("text")), encode, TOKENS)


def shared_out(tokens: DataFrame, capacity: int, targets: Mapping[str, float] | None) -> DataFrame:
    """Per source: its tokens and how many sequences it sends early, late, and tokens left over."""
    queues = tokens.groupBy("queue").agg(F.sum("doc_tokens").alias("tokens")).withColumn("full", F.floor(F.col("tokens") / capacity))
    target = F.lit(0.0)
    total = sum((targets or {}).values())
    for source, weight in (targets or {}).items():
        target = F.when(F.col("queue") == f"={source}", float(weight / total)).otherwise(target)
    # The proportions hold until the first source runs out.
    lasting = queues.where(target > 0).agg(F.count("*").alias("n"), F.min(F.floor(F.col("full") / target)).alias("sequences")).first()
    lasts = lasting["sequences"] if targets and lasting["n"] == sum(weight > 0 for weight in targets.values()) else 0
    early = F.least("full", F.floor(F.lit(lasts) * target))
    parts = queues.select("queue", early.alias("early"), (F.col("full") - early).alias("late"), (F.col("tokens") % capacity).alias("rest"))
    # Sources take turns in the order of a hash of their names, which also parts the running sums.
    hashed = parts.withColumn("hash", F.xxhash64("queue")).withColumn("bucket", F.shiftright("hash", 52).cast("int"))
    summed = with_positions(hashed, [F.col("hash"), F.col("queue")], "bucket", running=PARTS)
    before = [(F.col(f"cum_{p}") - F.col(p)).alias(f"{p}_before") for p in PARTS]
    return summed.select("queue", (F.col("position") - 1).alias("turn"), *PARTS, *before)


def pack_mixture(
    docs: DataFrame,
    tokenizer_json: str,
    *,
    targets: Mapping[str, float] | None = None,
    capacity: int = 1024,
    window: int = 64,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """One row per piece: its sequence, its offset there and a checksum of its ids.

    ``targets`` gives the token proportions by source.  They hold until one of these
    sources runs out; what is left, and sources without a target, follow in their own
    proportions.  Without targets the corpus's own proportions hold to the end.  A window has
    about ``window`` sequences; sequence numbers grow with the windows, but have gaps.

    Every document ends with ``end_id``, so an empty or null text is one token.  Rows
    without a source form a source of their own.  Repeated rows are packed as often as
    they occur; an empty table gives an empty result.  The token ids are kept in a folder
    beside the checkpoints, so a lost executor costs no second tokenization of all texts.
    """
    spark = docs.sparkSession
    folder = f"{storage.ensure_checkpoint_dir(spark)}/mixture-{uuid.uuid4()}"
    tokenized(docs, tokenizer_json, end_id, id_column, text_column, source_column).write.parquet(f"{folder}/tokens")
    tokens = spark.read.parquet(f"{folder}/tokens")

    per_task = tokens.groupBy("queue", "task").agg(F.sum("doc_tokens").alias("tokens"))
    earlier = Window.partitionBy("queue").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    placed = per_task.select("queue", "task", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("first"))
    # Written, so that Spark knows its size and broadcasts it only while it is small.
    placed.join(shared_out(tokens, capacity, targets), "queue").write.parquet(f"{folder}/queues")
    queues = spark.read.parquet(f"{folder}/queues")
    totals = queues.dropDuplicates(["queue"]).agg(
        F.count("*").alias("sources"), *[F.coalesce(F.sum(p), F.lit(0)).alias(p) for p in PARTS]
    )
    mixture = Mixture(capacity, window, *totals.first())
    names = ["turn", *PARTS, *(f"{p}_before" for p in PARTS)]

    places = window + mixture.sources + 1  # a window's sequences have numbers of their own, with gaps

    def cut(batches: Iterable[dict]) -> Iterator[dict]:
        for batch in batches:
            rows = []
            for doc, length, ids, first, *numbers in zip(*(batch[c] for c in ("doc_id", "doc_tokens", "ids", "first", *names))):
                for start, taken, at, place, offset in mixture.pieces(first, length, dict(zip(names, numbers))):
                    checksum = crc32(ids[4 * start : 4 * (start + taken)])
                    rows.append((doc, start, taken, checksum, length, at * places + place, offset, at))
            yield dict(zip(PIECES, zip(*rows) if rows else [()] * len(PIECES)))

    joined = tokens.join(queues, ["queue", "task"])
    return map_batches(joined.select("doc_id", "doc_tokens", "ids", (F.col("first") + F.col("ahead")).alias("first"), *names), cut, PIECES)
