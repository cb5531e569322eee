"""Score the toxicity of texts with a learned, weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and digits
that stand for letters become the letters they imitate.  The lexicon holds stems and
whole words with a weight each; an Aho-Corasick automaton finds the longest entry at
every word.  Exceptions are longer entries of weight zero, so a harmless word or
phrase that begins like a slur does not count.  The weights found are set against
the text's length and turned into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelens.llm.batches import map_batches, settle

#: Letters of other scripts, accented forms left alone, and digits used in place of Latin letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v",
    "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "0": "o", "1": "i", "3": "e", "4": "a",
    "5": "s", "7": "t", "@": "a",
}
FOLD = str.maketrans(LOOKALIKES | {chr(0xFF41 + i): chr(97 + i) for i in range(26)})
LETTERS = re.compile(r"[^\W\d_]+")


def folded_words(text: str) -> list[str]:
    """The text's runs of letters after folding."""
    return LETTERS.findall(text.lower().translate(FOLD))


def entries(word: str, shortest: int = 3, longest: int = 10) -> set[str]:
    """Possible lexicon entries of a word: its stems (``" stem"``) and itself (``" word "``).

    A stem is shorter than the word, so a harmless word does not speak for the longer
    ones that begin with it.
    """
    return {f" {word[:n]}" for n in range(shortest, min(longest, len(word) - 1) + 1)} | {f" {word} "}


class Lexicon:
    """Weights of stems (``" stem"``), words and phrases (``" two  words "``), and the calibration.

    Inside a phrase two spaces part the words, since every word brings its own.
    """

    def __init__(self, weights: dict[str, float], calibration: tuple[float, ...] = (-3.0, 0.0, 2.0, 0.0)):
        self.weights, self.calibration = weights, calibration

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, weight)
        found.make_automaton()
        return found

    def signals(self, text: str) -> tuple[float, float, float]:
        """Weight found: in all (log), per root of the length, and per word."""
        words = folded_words(text)
        if not words or not self.weights:
            return 0.0, 0.0, 0.0
        weight = sum(w for _, w in self.automaton.iter_long(" " + "  ".join(words) + " "))
        return math.log1p(weight), weight / math.sqrt(len(words)), 10 * weight / len(words)

    def score(self, text: str) -> float:
        """Probability that a text is toxic; an empty text gets the one of a text without finds."""
        base, *factors = self.calibration
        z = base + sum(f * x for f, x in zip(factors, self.signals(text)))
        return 1 / (1 + math.exp(-max(-40.0, min(40.0, z))))


def _labelled(docs: DataFrame, labels: DataFrame, label_column: str, most: int) -> DataFrame:
    """``doc_id``, ``label`` and ``text`` of a bounded sample, near copies once."""
    known = labels.select(F.col("doc_id").cast("bigint").alias("_id"), F.col(label_column).cast("int").alias("_label"))
    known = known.where("_id IS NOT NULL AND _label IS NOT NULL").groupBy("_id").agg(F.max("_label").alias("_label"))
    sample = known.orderBy(F.xxhash64("_id"), "_id").limit(most)
    chosen = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    chosen = chosen.join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))

    def sign(batches: Iterable[dict]) -> Iterator[dict]:
        for batch in batches:
            signatures = []
            for text in batch["text"]:
                words = text.lower().split()
                parts = {" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))}
                signatures.append(min(xxhash.xxh64_intdigest(p) for p in parts) >> 1)
            yield {"signature": signatures, "doc_id": batch["doc_id"], "label": batch["_label"], "text": batch["text"]}

    kinds = {"signature": "bigint", "doc_id": "bigint", "label": "int", "text": "string"}
    signed = map_batches(chosen.select("doc_id", "text", "_label"), sign, kinds)
    first = signed.groupBy("signature").agg(F.min_by(F.struct("doc_id", "label", "text"), "doc_id").alias("r"))
    return first.select("r.*")


def _weights(sample: DataFrame, least_documents: int, least_weight: float, most_entries: int) -> dict[str, float]:
    """Log-odds of the entries that mark toxic texts, and zeros for the exceptions to them."""

    def count(batches: Iterable[dict]) -> Iterator[dict]:
        found: tuple[Counter, Counter] = (Counter(), Counter())
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"]):
                found[label > 0].update(set().union(*map(entries, set(folded_words(text)))))
        every = list(found[0] | found[1])
        yield {"entry": every, "clean": [found[0][e] for e in every], "toxic": [found[1][e] for e in every]}

    totals = {r["toxic"]: r["count"] for r in sample.groupBy((F.col("label") > 0).alias("toxic")).count().collect()}
    if len(totals) < 2:
        return {}
    kinds = {"entry": "string", "clean": "bigint", "toxic": "bigint"}
    counts = map_batches(sample.select("label", "text"), count, kinds).groupBy("entry")
    counts = counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = F.log((F.col("toxic") + 0.5) / (totals[True] + 1)) - F.log((F.col("clean") + 0.5) / (totals[False] + 1))
    counts = settle(counts.where(F.col("toxic") + F.col("clean") >= least_documents).withColumn("weight", odds))
    marks = counts.where((F.col("toxic") >= least_documents) & (F.col("weight") >= least_weight))
    marks = marks.orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), F.desc(F.length("entry")), "entry").limit(most_entries)
    chosen = {r["entry"]: r for r in marks.collect()}
    wider = {(e[:n], r["toxic"]) for e, r in chosen.items() if not e.endswith(" ") for n in range(2, len(e))}
    # A stem goes if a longer one marks as many toxic texts: "idi" says no more than "idiot".
    weights = {e: r["weight"] for e, r in chosen.items() if (e, r["toxic"]) not in wider}
    stems = [e for e in weights if not e.endswith(" ")]
    harmless = counts.where(F.col("entry").endswith(" ") & (F.col("weight") < least_weight / 2))
    if stems:
        known = sample.sparkSession.createDataFrame([(s,) for s in stems], "stem string")
        lengths = F.array(*[F.lit(n) for n in sorted({len(s) for s in stems})])
        begins = harmless.select("entry", F.explode(F.transform(lengths, lambda n: F.substring("entry", F.lit(1), n))).alias("stem"))
        weights |= {r["entry"]: 0.0 for r in begins.join(F.broadcast(known), "stem", "left_semi").select("entry").distinct().collect()}
    return weights


def _calibrate(signals: np.ndarray, toxic: np.ndarray, ridge: float = 1.0) -> tuple[float, ...]:
    """Logistic regression by Newton's method."""
    x, factors = np.column_stack([np.ones(len(signals)), signals]), np.zeros(signals.shape[1] + 1)
    penalty = ridge * np.diag([1e-6, *np.ones(signals.shape[1])])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ factors, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (toxic - p) - penalty @ factors)
        factors += step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, factors))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "toxic",
    most_labelled: int = 20_000,
    most_entries: int = 5_000,
    least_documents: int = 5,
    least_weight: float = 1.5,
) -> Lexicon:
    """Learn entries, exceptions and calibration from labelled documents (1: toxic).

    At most ``most_labelled`` labels are used, those with the smallest hash of their
    id; near copies among them count once.  Three quarters choose the entries, the
    rest sets the calibration.  Without labels of both kinds the lexicon is empty.
    """
    sample = settle(_labelled(docs, labels, label_column, most_labelled))
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(4))
    lexicon = Lexicon(_weights(sample.where(part != 0), least_documents, least_weight, most_entries))
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def signal(batches: Iterable[dict]) -> Iterator[dict]:
        for batch in batches:
            a, b, c = zip(*map(shared.value.signals, batch["text"])) if batch["text"] else ((),) * 3
            yield {"label": batch["label"], "a": a, "b": b, "c": c}

    kinds = {"label": "int", "a": "double", "b": "double", "c": "double"}
    rows = map_batches(sample.where(part == 0).select("label", "text"), signal, kinds).toPandas()
    if lexicon.weights and rows["label"].nunique() > 1:
        lexicon = Lexicon(lexicon.weights, _calibrate(rows[["a", "b", "c"]].to_numpy(), rows["label"].to_numpy() > 0))
    return lexicon


def score_toxicity(docs: DataFrame, lexicon: Lexicon, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text; null counts as empty, repeated rows each."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def run(batches: Iterable[dict]) -> Iterator[dict]:
        for batch in batches:
            yield {"doc_id": batch["doc_id"], "score": [shared.value.score(text) for text in batch["text"]]}

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), text.alias("text"))
    return map_batches(rows, run, {"doc_id": "bigint", "score": "double"})
