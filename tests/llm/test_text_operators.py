"""The text operators against brute-force versions and round trips, on rows made up for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from procurelens.llm import (
    decontamination,
    packing,
    passages,
    quality,
    repeated_bytes,
    shared_passages,
    simhash,
    surrogates,
    token_counts,
    toxicity,
    warc,
)

ODD = [None, "", " ", "one", "a b", "\n\n  x\t", "é ß ñ", "word " * 3000, "word " * 3000, "<|endoftext|> it's  two  spaces\n next"]


@pytest.fixture(scope="session")
def tokenizer_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="session")
def table(spark):
    """A documents table with columns whose names the operators use themselves."""

    def make(texts):
        rows = [(i, t, "x", 1, 2.0) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, data string, label int, score double")

    return make


def prose(seed: int, words: int, vocabulary: int = 400) -> list[str]:
    pick = random.Random(seed)
    return [f"w{pick.randrange(vocabulary)}" for _ in range(words)]


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


# quality rules


def test_statistics_of_a_text():
    data = "a b c x a b c\n\nline é\nline é\n#|!".encode()
    n_words, chars, symbols, dup_lines, repeated, *_ = quality.statistics(data)
    assert (n_words, chars, symbols, dup_lines) == (12, 7 + 10 + 3, 2, 1)
    assert repeated == 6  # "a b c" twice; "line é line" occurs once
    assert quality.repeated_words(b"x x x x".split()) == 4


def test_learned_rules_reject_what_the_labels_reject(table, spark):
    good = [" ".join(prose(i, 80)) for i in range(60)]
    bad = [" ".join(w + "***" for w in prose(100 + i, 80)) for i in range(60)]
    docs = table(good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(120)] + [(121, None)], "doc_id long, quality int")
    rules = quality.fit_rules(docs, labels)
    found = by_id(quality.judge(docs, rules))
    assert rules and len(found) == len(good + bad + ODD)
    assert all(found[i]["kept"] == (i < 60) for i in range(120))
    assert not any(found[i]["kept"] for i in range(120, 120 + len(ODD)))
    assert quality.fit_rules(docs, labels.limit(0)) == []
    assert quality.judge(docs.limit(0), rules).count() == 0


# toxicity


def test_lexicon_folds_matches_longest_and_knows_exceptions():
    lexicon = toxicity.Lexicon({" idiot": 5.0, " idiotex ": 0.0})
    assert toxicity.folded_words("1DI0T іdiоt") == ["idiot", "idiot"]
    assert lexicon.score("you 1di0ts") > lexicon.score("you idiotex") == lexicon.score("you there")
    assert lexicon.score("idiot") > lexicon.score("idiot " + "fine " * 50)
    assert 0 < lexicon.score("") < 0.3


def test_learned_toxicity_on_held_out_texts(table, spark):
    # Made-up insults: "grobl" marks the toxic texts.
    texts = [" ".join(prose(i, 60) + ["name"] * 2 + (["groblin", "groblet"] if i % 4 == 0 else [])) for i in range(400)]
    texts = [t.replace("w", "wor").translate(str.maketrans("0123456789", "abcdefghij")) for t in texts]
    docs = table(texts + ODD)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    lexicon = toxicity.learn_lexicon(docs, labels)
    scores = by_id(toxicity.score_toxicity(docs, lexicon))
    assert all((scores[i]["score"] >= 0.3) == (i % 4 == 0) for i in range(300, 400))
    assert toxicity.learn_lexicon(docs, labels.limit(0)).weights == {}


# token counts


def greedy(word: bytes, pieces: set[bytes]) -> int:
    rest, count = b" " + word, 0
    while rest:
        size = next((n for n in range(len(rest), 0, -1) if rest[:n] in pieces), 0)
        if not size:
            return 1
        rest, count = rest[size:], count + 1
    return count


def test_piece_counts_equal_greedy_tokenization():
    pick = random.Random(5)
    for _ in range(60):
        pieces = {bytes(pick.choices(b"abc", k=pick.randint(1, 4))) for _ in range(12)}
        pieces |= {b" " + p for p in list(pieces)[:6]}
        counter = token_counts.PieceCounter(pieces)
        for _ in range(40):
            word = bytes(pick.choices(b"abc", k=pick.randint(1, 9)))
            assert counter.count(word) == greedy(word, pieces), (word, pieces)
    assert token_counts.from_word_pieces(["un", "##aff", "##able"]).count(b"unaffable") == 3


def test_token_counts_of_odd_texts(table, tokenizer_text):
    counter = token_counts.from_byte_bpe(tokenizer_text)
    found = by_id(token_counts.count_tokens(table(ODD), counter))
    for i, text in enumerate(ODD):
        words = (text or "").encode().split()
        assert found[i]["n_words"] == len(words)
        assert found[i]["n_tokens"] == sum(greedy(w, counter.pieces) for w in words)


# packing


def test_packed_ids_and_places(table, tokenizer_text):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_text)
    texts = ODD + ["a <|endoftext|><|endoftext|> b", "end<|endoftext|>"] + [" ".join(prose(i, 30 * i)) for i in range(30)]
    rows = packing.pack_documents(table(texts), tokenizer_text, capacity=256).collect()
    places = Counter()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        own = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["piece"])
        assert [r["piece"] for r in own] == list(range(len(own))) and sum(r["length"] for r in own) == len(ids)
        assert all(r["length"] == 256 for r in own[1:])
        for r in own:
            assert r["ids_crc32"] == crc32(ids[r["start"] : r["start"] + r["length"]].tobytes())
            places.update((r["sequence_id"], r["offset"] + k) for k in range(r["length"]))
    assert max(places.values()) == 1 and max(p for _, p in places) < 256
    assert all((s, p - 1) in places for s, p in places if p)


def test_fullest_sequence_closes_first():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(3) == (3, 0) or bins.open <= 2
    assert bins.open <= 2


# passages


@pytest.fixture(scope="module")
def copied_texts():
    passage, line = prose(1, 70, 10_000), prose(2, 20, 10_000)
    texts = [" ".join(prose(10 + i, 90, 10_000) + passage[i % 3 :] + line + prose(50 + i, 40, 10_000)) for i in range(12)]
    edited = texts[0].split()
    edited[60] = "edited"
    return ODD + texts + [texts[3], " ".join(edited), "ab" * 900, "x" + "ab" * 500, "same " * 45 + "end"]


@pytest.fixture(params=[passages.LARGEST, 2])
def largest_group(request, monkeypatch):
    """Compare texts around an anchor, or count their windows as for very common lines."""
    monkeypatch.setattr(passages, "LARGEST", request.param)


def test_shared_passages_equal_brute_force(table, copied_texts, largest_group):
    window, first = 50, {}
    words = [(t or "").encode().split() for t in copied_texts]
    windows = [[b" ".join(x[j : j + window]) for j in range(len(x) - window + 1)] for x in words]
    for i, own in enumerate(windows):
        for w in own:
            first.setdefault(w, i)
    found = by_id(shared_passages.remove_shared_passages(table(copied_texts), window=window))
    for i, own in enumerate(windows):
        gone = {k for j, w in enumerate(own) if first[w] < i for k in range(j, j + window)}
        kept = b" ".join(w for k, w in enumerate(words[i]) if k not in gone).decode()
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept"]) == (len(words[i]), len(gone), kept)


def test_repeated_bytes_equal_brute_force(table, copied_texts, largest_group):
    window = 120
    data = [(t or "").encode() for t in copied_texts]
    counts = Counter(x[j : j + window] for x in data for j in range(len(x) - window + 1))
    found = by_id(repeated_bytes.remove_repeated_bytes(table(copied_texts), window=window, gram=16))
    for i, x in enumerate(data):
        gone = {k for j in range(len(x) - window + 1) if counts[x[j : j + window]] > 1 for k in range(j, j + window)}
        assert found[i]["n_removed"] == len(gone), i
        assert found[i]["n_spans"] == sum(k - 1 not in gone for k in gone)
        assert bytes(found[i]["kept"]) == bytes(b for k, b in enumerate(x) if k not in gone)


def test_passages_of_an_empty_table(table):
    assert shared_passages.remove_shared_passages(table(ODD).limit(0)).count() == 0
    assert repeated_bytes.remove_repeated_bytes(table(ODD).limit(0)).count() == 0


# near duplicates


def test_fingerprint_is_the_majority_of_shingle_bits():
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c d", b"b c d e", b"c d e f")]
    want = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > 3)
    assert simhash.fingerprint(b"A b\nC d e  f") == f"{want:016x}"
    assert simhash.fingerprint(b" ") == "0" * 16


def test_classes_equal_brute_force(table):
    base = prose(3, 400, 10_000)
    texts = [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in range(0, 400, 8)]
    texts += [" ".join(prose(100 + i, 60)) for i in range(60)] + ODD
    found = by_id(simhash.near_duplicates(table(texts)))
    prints = [int(found[i]["fingerprint"], 16) for i in range(len(texts))]
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [simhash.fingerprint((t or "").encode()) for t in texts]
    classes = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 4 and classes[a] != classes[b]:
            low, high = sorted((classes[a], classes[b]))
            classes = [low if c == high else c for c in classes]
    assert [found[i]["component_id"] for i in range(len(texts))] == classes


# decontamination


def test_edited_benchmark_items_are_found(table, spark):
    items = [prose(200 + i, 40, 5_000) for i in range(5)]
    edited = [w if k % 9 else "changed" for k, w in enumerate(items[1])]
    around = lambda middle, seed: " ".join(prose(seed, 50, 5_000) + middle + prose(seed + 1, 50, 5_000))
    texts = [around(items[0], 300), around(edited, 310), around([], 320), around(items[2][:5], 330), *ODD]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(8, None), (9, "short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.find_contamination(table(texts), benchmark).collect()}
    assert set(found) == {(0, 0), (1, 1)}
    assert found[0, 0] == 1 > found[1, 1]
    assert decontamination.find_contamination(table(texts), benchmark.limit(0)).count() == 0


def test_many_edited_copies_are_all_found(table, spark):
    item = prose(210, 40, 5_000)
    scattered = [w if k % 5 else "changed" for k, w in enumerate(item)]
    together = [w if not 10 <= k < 18 else "changed" for k, w in enumerate(item)]
    texts = [" ".join(prose(400 + i, 50, 5_000) + (scattered if i < 14 else together) + prose(500 + i, 50, 5_000)) for i in range(40)]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.find_contamination(table(texts + ODD), benchmark)
    assert sorted(r["doc_id"] for r in found.collect()) == list(range(40))


# surrogates; all persons, addresses and numbers are made up for the test


def test_surrogates_are_consistent_distinct_and_of_the_same_kind(spark):
    mails = [f"person{i}@mail.example.com" for i in range(40)]
    texts = [f"Write to {m} or call +1 (017) 555-{1000 + i}." for i, m in enumerate(mails)]
    texts += ["Mrs. Anna Smith, Mr. Paul Jones and again Mrs. Anna Smith", "Host 10.1.2.3, card 4111 1111 1111 1111", None, "", "on 2024-01-05 at 12:30", mails[0]]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, surrogate int")
    found = by_id(surrogates.replace_personal_data(docs, "key"))
    assert len(found) == len(texts) and found[0]["surrogate"] == 0
    new = [found[i]["text"].split()[2] for i in range(40)]
    assert len(set(new)) == 40 and not set(new) & set(mails) and all(m.endswith(".com") and "@" in m for m in new)
    assert found[45]["text"] == new[0]
    first, second, third = found[40]["text"].replace(" and again ", ", ").replace(" and ", ", ").split(", ")
    assert first == third != second and first.split()[1] in surrogates.FEMALE_NAMES and second.split()[1] in surrogates.MALE_NAMES
    assert found[41]["text"].split()[4:] != ["1111"] * 3 and found[41]["n_replaced"] == 2
    assert [found[i]["text"] for i in (42, 43, 44)] == [None, "", "on 2024-01-05 at 12:30"]
    assert surrogates.replace_personal_data(docs.limit(0), "key").count() == 0


def test_spellings_of_one_number_get_one_surrogate(spark):
    numbers = [
        ("4111 1111 1111 1111", "4111111111111111", "4111-1111-1111-1111"),
        ("+49 (030) 555-1234", "+490305551234", "+49 030 555 1234"),
        ("DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "DE89 370400440532013000"),
    ]
    entities = spark.createDataFrame([(n,) for same in numbers for n in same], "entity string")
    found = {r["entity"]: r["surrogate"] for r in surrogates.surrogate_table(entities, "key").collect()}
    plain = lambda text: "".join(filter(str.isalnum, text))
    for same in numbers:
        assert len({plain(found[n]) for n in same}) == 1 and plain(found[same[0]]) != plain(same[0])
        assert all([c for c in found[n] if not c.isalnum()] == [c for c in n if not c.isalnum()] for n in same)
    assert found["+490305551234"].startswith("+49") and found["DE89370400440532013000"].startswith("DE")


def test_names_without_title_follow_the_titled_ones(spark):
    texts = [
        "Mr. Paul Jones came. Paul Jones sat; Jones spoke, and Mr. Jones left Jonestown with Mrs. Anna Jones. Anna Jones slept.",
        "Jones alone, no title",
        "Mr. Peter Jones and Mrs. O'Brien: O'Brien won",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = by_id(surrogates.replace_personal_data(docs, "key"))
    words = found[0]["text"].replace(".", "").replace(";", "").split()
    paul, family, anna = words[1], words[2], words[16]
    assert found[0]["text"] == texts[0].replace("Jonestown", "J-town").replace("Paul", paul).replace("Anna", anna).replace("Jones", family).replace("J-town", "Jonestown")
    assert paul in surrogates.MALE_NAMES and anna in surrogates.FEMALE_NAMES and family != "Jones"
    assert found[0]["n_replaced"] == 6 and found[1]["text"] == texts[1]
    _, peter, same, _, _, other, again, _ = found[2]["text"].replace(":", "").split()
    assert same == family and peter not in (paul, "Peter") and other == again not in (family, "O'Brien")


# archives


def test_archives_round_trip_in_index_order(spark, tmp_path):
    # The third payload imitates a record on purpose.
    html = ["a" * 150, "a" * 150, "x\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n", None, "é\r\n", "a" * 20, "a" * 20]
    urls = ["http://b.example/x", "http://www.a.example/", None, "http://a.example", "bad url", "http://c.example/?q=1", "http://b.example/x"]
    pages = spark.createDataFrame([(i, u, h) for i, (u, h) in enumerate(zip(urls, html))], "page_id long, url string, html string")
    warc.write_archives(pages, str(tmp_path / "archives"), F.timestamp_seconds("page_id"))
    rows = warc.merged_index(warc.read_captures(spark, str(tmp_path / "archives"))).collect()
    assert [tuple(r)[:3] for r in rows] == sorted(tuple(r)[:3] for r in rows)
    found = {r["page_id"]: r for r in rows}
    for i, text in enumerate(html):
        data = (text or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(data), sha256(data).hexdigest())
        assert (found[i]["record_type"], found[i]["refers_to"]) == (("revisit", 0) if i == 1 else ("response", None))


def test_loser_tree_merges_runs():
    pick = random.Random(9)
    for _ in range(200):
        runs = [sorted((pick.randrange(9), pick.randrange(9)) for _ in range(pick.randrange(6))) for _ in range(pick.randrange(8))]
        assert list(warc.LoserTree(runs)) == sorted(row for run in runs for row in run)
