"""Mixture packing: an exact round trip, no padding, and the proportions of every window."""

from __future__ import annotations

import os
from array import array
from collections import Counter, defaultdict
from zlib import crc32

import pytest
import tokenizers

from procurelens.llm.mixture_packing import Mixture, pack_mixture

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer_text():
    with open(FILE, encoding="utf-8") as file:
        return file.read()


def packed(docs, tokenizer_text, **options):
    """Pieces by sequence, after checking that they hold every document once and fill each sequence."""
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    encoder = tokenizers.Tokenizer.from_file(FILE)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for piece in pack_mixture(docs, tokenizer_text, **options).collect():
        pieces[piece["doc_id"]].append(piece)
        sequences[piece["sequence_id"]].append(piece)
    assert pieces.keys() == texts.keys()
    for doc, text in texts.items():
        ids, at = encoder.encode(text, add_special_tokens=False).ids + [0], 0
        for piece in sorted(pieces[doc], key=lambda p: p["start"]):
            assert piece["start"] == at and piece["doc_tokens"] == len(ids)
            at += piece["length"]
            assert piece["ids_crc32"] == crc32(array("I", ids[piece["start"] : at]).tobytes())
        assert at == len(ids)
    capacity = options.get("capacity", 1024)
    for inside in sequences.values():
        at = 0
        for piece in sorted(inside, key=lambda p: p["offset"]):
            assert piece["offset"] == at
            at += piece["length"]
        assert at == capacity or at < capacity and at & (at - 1) == 0
    return sequences


def make(spark, sizes):
    """Documents of made-up words; a source has as many as ``sizes`` says, one after the other."""
    rows = [(s, "alpha beta " * (n % 40)) for s, many in sizes.items() for n in range(many)]
    rows += [("c", None), (None, ""), ("", " \n"), ("a", "long " * 3000), ("a", "long " * 3000)]
    rows = [(i, text, source, 1, "x") for i, (source, text) in enumerate(rows)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, task int, ids string")


def shares(docs, sequences, capacity):
    """Sequences by source in each window."""
    source = {r["doc_id"]: r["source"] for r in docs.collect()}
    held = defaultdict(Counter)
    for inside in sequences.values():
        for piece in inside:
            held[piece["window"]][source[piece["doc_id"]]] += piece["length"] / capacity
    return [held[window] for window in range(len(held))]


def test_every_window_has_the_corpus_mixture(spark, tokenizer_text):
    docs = make(spark, {"a": 700, "b": 300, "c": 100})
    windows = shares(docs, packed(docs, tokenizer_text, capacity=64, window=20), 64)
    total, so_far = sum(windows, Counter()), Counter()
    for number, held in enumerate(windows[:-2], 1):  # leftovers of the sources come last
        so_far += held
        for source, n in total.items():
            assert abs(so_far[source] - 20 * number * n / sum(total.values())) < 1.5
            assert abs(held[source] - 20 * n / sum(total.values())) < 1.5


def test_targets_hold_until_a_source_runs_out(spark, tokenizer_text):
    docs = make(spark, {"a": 700, "b": 300, "c": 100})
    windows = shares(docs, packed(docs, tokenizer_text, capacity=64, window=20, targets={"a": 1, "b": 1}), 64)
    assert all(held == {"a": 10, "b": 10} for held in windows[:4])


def test_small_and_empty_tables(spark, tokenizer_text):
    docs = make(spark, {"b": 3})
    packed(docs, tokenizer_text)
    packed(docs.where("doc_id > 2").where("length(text) < 3 or text is null"), tokenizer_text)
    assert pack_mixture(docs.limit(0), tokenizer_text).count() == 0


def test_a_rare_source_has_a_place_for_every_sequence():
    for shares_, window in (([3, 1, 1_000_000, 15], 64), ([17, 1, 12], 4), ([1] * 50, 7)):
        total, places = sum(shares_), set()
        mixture = Mixture(1024, window, len(shares_), total, 0, 0)
        for turn, share in enumerate(shares_):
            found = [mixture.place(k, share, sum(shares_[:turn]), turn, total) for k in range(share)]
            assert found == sorted(found) and found[-1][0] < mixture.windows(total)
            assert all(place <= window + len(shares_) for _, place in found)
            places.update(found)
        assert len(places) == total
