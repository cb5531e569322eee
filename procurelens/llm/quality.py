"""Quality rules learned from labelled documents.

Statistics of every text are computed once.  Sequential covering then turns the
labelled ones into a decision list: a rule grows condition by condition on two
thirds of the rows, is pruned on the rest, and the rows it covers are set aside
before the next rule is sought.  The list is an ordered Spark ``CASE`` expression,
so anyone can read why a document was rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procurelens.llm.batches import map_batches, texts

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
WHITE = b" \t\n\v\f\r"
CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that don't start a character

STATISTICS = {
    "doc_id": "bigint",
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "n_capitals": "bigint",
    "n_exclamations": "bigint",
    "n_lines": "bigint",
}

#: What rules may test: shares, so that a threshold means the same for short and long texts.
FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "capitals": ("n_capitals", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
}


def repeated_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that the text holds twice or more, first ones included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    covered = bytearray(len(words))
    for i, window in enumerate(windows):
        before = first.setdefault(window, i)
        if before != i:
            covered[i : i + 3] = covered[before : before + 3] = b"\1\1\1"
    return covered.count(1)


def without(data: bytes, characters: bytes) -> int:
    return len(data.translate(None, characters))


def statistics(data: bytes) -> tuple[int, ...]:
    """The figures of one text, in the order of ``STATISTICS`` after the id."""
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        without(data, WHITE + CONTINUATION),
        len(data) - without(data, SYMBOLS),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(data) - without(data, CAPITALS),
        data.count(b"!"),
        len(lines),
    )


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of counts per document; a null or empty text has zeros."""

    def run(batches: Iterable[dict]) -> Iterator[dict]:
        for batch in batches:
            found = list(zip(*map(statistics, batch["data"]))) or [()] * (len(STATISTICS) - 1)
            yield dict(zip(STATISTICS, [batch["doc_id"], *found]))

    return map_batches(texts(docs, id_column, text_column), run, STATISTICS)


def features() -> dict[str, Column]:
    return {k: F.coalesce(F.col(a) / F.nullif(F.col(b), F.lit(0)), F.lit(0.0)) for k, (a, b) in FEATURES.items()}


class Condition(NamedTuple):
    feature: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        values = table[self.feature]
        return values > self.threshold if self.above else values <= self.threshold

    def column(self, known: dict[str, Column]) -> Column:
        value = known[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule, table: dict[str, np.ndarray]) -> np.ndarray:
    return reduce(and_, (c.holds(table) for c in rule), np.ones(len(next(iter(table.values()))), bool))


def grow(table: dict[str, np.ndarray], bad: np.ndarray, steps: int) -> Rule:
    """Add the condition with the best information gain until no good row is covered."""
    rule: Rule = ()
    inside = np.ones(len(bad), bool)
    while bad[inside].sum() and not bad[inside].all():
        p, n = bad[inside].sum(), (~bad[inside]).sum()
        best, gained = None, 1e-9
        for feature, values in table.items():
            edges = np.unique(np.quantile(values[inside], np.linspace(0, 1, steps + 1)))
            for threshold in (edges[1:] + edges[:-1]) / 2:
                for above in (True, False):
                    condition = Condition(feature, above, float(threshold))
                    held = inside & condition.holds(table)
                    p1, n1 = bad[held].sum(), (~bad[held]).sum()
                    gain = p1 * (np.log2(p1 / (p1 + n1)) - np.log2(p / (p + n))) if p1 else 0
                    if gain > gained:
                        best, gained = condition, gain
        if best is None:
            break
        rule = tuple(c for c in rule if c[:2] != best[:2]) + (best,)
        inside &= best.holds(table)
    return rule


def prune(rule: Rule, table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """The leading conditions that separate the held-back rows best; the shortest at a tie."""

    def worth(length: int) -> float:
        held = covers(rule[:length], table)
        return (bad[held].sum() - (~bad[held]).sum()) / max(1, held.sum())

    return rule[: max(range(1, len(rule) + 1), key=lambda length: (worth(length), -length))] if rule else rule


def learn_rules(
    table: dict[str, np.ndarray],
    bad: np.ndarray,
    *,
    least_precision: float = 0.9,
    least_rows: int = 5,
    most_rules: int = 20,
    steps: int = 64,
) -> list[Rule]:
    """Sequential covering: ordered rules, each of which names rows to reject.

    Rows count as given; a third of them, every third row, is held back to prune
    and judge a rule.  A rule stays if at least ``least_precision`` of the rows it
    covers are bad and it covers ``least_rows`` bad ones.
    """
    rules: list[Rule] = []
    left, held_back = np.ones(len(bad), bool), np.arange(len(bad)) % 3 == 2
    part = lambda rows: ({k: v[rows] for k, v in table.items()}, bad[rows])
    while len(rules) < most_rules and bad[left & ~held_back].any():
        rule = prune(grow(*part(left & ~held_back), steps), *part(left & held_back))
        held = left & covers(rule, table)
        judged = bad[held & held_back]
        if not rule or bad[held].sum() < least_rows or bad[held].mean() < least_precision or not judged.size or judged.mean() < least_precision:
            break
        rules.append(rule)
        left &= ~held
    return rules


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    most_labelled: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> list[Rule]:
    """Learn the decision list from labelled documents (1: good, 0: bad; null: unlabelled).

    At most ``most_labelled`` labels are used, those with the smallest hash of their
    id, so the driver holds a bounded table of figures however many labels there are.
    """
    known = labels.select(F.col(id_column).cast("bigint").alias("_id"), F.col(label_column).cast("int").alias("_label"))
    known = known.where("_label IS NOT NULL AND _id IS NOT NULL").groupBy("_id").agg(F.min("_label").alias("_label"))
    sample = known.orderBy(F.xxhash64("_id"), "_id").limit(most_labelled)
    chosen = docs.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    chosen = chosen.join(F.broadcast(sample.select("_id")), F.col("doc_id") == F.col("_id"), "left_semi")
    figures = text_statistics(chosen).join(F.broadcast(sample), F.col("doc_id") == F.col("_id"))
    rows = figures.select("doc_id", "_label", *[c.alias(k) for k, c in features().items()]).toPandas()
    rows = rows.sort_values(list(rows)).sample(frac=1, random_state=0)
    if rows.empty:
        return []
    return learn_rules({k: rows[k].to_numpy(float) for k in FEATURES}, rows["_label"].to_numpy() == 0)


def rule_column(rules: list[Rule]) -> Column:
    """Number of the first rule that rejects a document, from 1; 0 if none does."""
    known = features()
    chain = F
    for number, rule in enumerate(rules, 1):
        chain = chain.when(reduce(and_, (c.column(known) for c in rule)), F.lit(number))
    return chain.otherwise(F.lit(0)) if rules else F.lit(0)


def judge(docs: DataFrame, rules: list[Rule], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Statistics and verdict of every document.

    ``base_failed``: under 50 words, or more than half of the words repeat in
    3-word windows.  ``rule`` is the learned rule that rejects the document (0:
    none), ``kept`` whether it passes both.  Null and empty texts fail; repeated
    rows are judged alike; an empty table gives an empty result.
    """
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    found = text_statistics(docs, id_column, text_column).withColumns({"base_failed": base, "rule": rule_column(rules)})
    return found.withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))
