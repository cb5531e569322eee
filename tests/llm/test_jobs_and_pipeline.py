"""The text jobs and the corpus pipeline on small tables made up for the tests, odd rows included."""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import corpus_pipeline
import pytest

from procurelens.llm import jobs

PASSAGE = " ".join(f"w{1000 + i}" for i in range(60))
ITEM = "which of the seven rivers named here crosses the old border between the northern and the southern province twice"


def prose(seed: int, words: int = 90) -> str:
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 997}" for i in range(words)) + "."


def texts() -> list[str | None]:
    good = [prose(i) for i in range(60)]
    bad = [" ".join(f"{w}##|" for w in prose(100 + i).split()) for i in range(30)]
    # Made-up insults, an invented address, a copied passage and a benchmark item.
    toxic = [f"{prose(200 + i)} groblin groblet" for i in range(20)]
    special = [good[3], f"{prose(300)} {PASSAGE} tail", f"{prose(301)} {PASSAGE} end", f"{prose(302)} {ITEM} {prose(303)}", f"{prose(304)} write to ada.b@example.org"]
    return good + bad + toxic + special + [None, "", " \n", "one", "é" * 3000]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", ["a", "b", None][i % 3], None if t is None else len(t)) for i, t in enumerate(texts())]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(not 60 <= i < 90), int(90 <= i < 110)) for i in range(110)] + [(9999, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    pages = [(i, f"http://h{i % 2}.example/{i}", ["<p>same page</p>" * 9, "x", None, "<p>other</p>" * 20][i % 4]) for i in range(20)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    vectors = [(i, [float((i * k) % 11) for k in (1, 2, 3)]) for i in range(40)] + [(99, None)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def found(df):
    return {r[0]: r for r in df.collect()}


def test_quality_verdicts_have_the_stated_counts(spark, root):
    rows = found(jobs.quality_verdicts(spark, root))
    assert len(rows) == len(texts())
    for i, text in enumerate(texts()):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines, seen, repeated_lines = [x for x in text.split("\n") if x.split()], set(), 0
        for line in lines:
            repeated_lines += line in seen
            seen.add(line)
        windows = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k : k + 3])] > 1}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected = (i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(repeated), failed)
        assert tuple(rows[i])[:7] == expected and not (failed and rows[i]["kept"])


def test_toxicity_scores_know_which_documents_were_held_out(spark, root):
    rows = found(jobs.toxicity_scores(spark, root))
    assert all(r["held_out"] == (crc32(str(i).encode()) % 4 == 2) for i, r in rows.items())
    assert all(r["predicted"] == (r["score"] >= 0.3) and 0 <= r["score"] <= 1 for r in rows.values())
    assert sum(rows[i]["predicted"] for i in range(90, 110)) >= 18 and not any(rows[i]["predicted"] for i in range(60))


def test_removed_passages_and_bytes_carry_a_digest(spark, root):
    passages, strings = found(jobs.without_shared_passages(spark, root)), found(jobs.without_repeated_bytes(spark, root))
    assert (passages[111]["n_removed"], passages[112]["n_removed"], passages[63]["n_removed"]) == (0, 60, 0)
    words = texts()[112].split()
    kept = [w for w in words if w not in set(PASSAGE.split())]
    assert passages[112]["kept_sha256"] == sha256(" ".join(kept).encode()).hexdigest()
    assert strings[115]["kept_sha256"] == sha256(b"").hexdigest()
    assert strings[3]["n_removed"] == strings[3]["n_bytes"] > 0 and strings[119]["n_removed"] == 6000


def test_other_jobs_cover_every_row(spark, root):
    ids = set(range(len(texts())))
    for job in (jobs.document_token_counts, jobs.packed_documents, jobs.mixed_documents, jobs.document_classes, jobs.surrogate_documents):
        assert {r["doc_id"] for r in job(spark, root).collect()} == ids, job.__name__
    assert found(jobs.document_classes(spark, root))[110]["component_id"] == 3
    assert "ada.b@example.org" not in found(jobs.surrogate_documents(spark, root))[114]["text"]
    assert {r["doc_id"] for r in jobs.contaminated_documents(spark, root).collect()} == {113}
    pages = found(jobs.archived_pages(spark, root))
    assert len(pages) == 20 and pages[4]["refers_to"] == 0 and pages[1]["record_type"] == "response"
    whitened = jobs.whitened_embeddings(spark, root)
    assert dict(whitened.dtypes)["deviation"] == "bigint" and whitened.select("vec_id").distinct().count() == 40


def test_pipeline_keeps_what_every_stage_should_keep(spark, root):
    docs = jobs.documents(spark, root)
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, root)
        assert result.columns == docs.columns, name
        docs = result.checkpoint()
        sizes.append({r["doc_id"] for r in docs.collect()})
    good, one_each, clean, private = sizes
    assert good >= set(range(60)) | {110, 111, 113} and not good & set(range(60, 90)) and not good & {115, 116, 117, 118}
    assert good - one_each == {110} and one_each - clean == {113} and private == clean
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, root).collect()} == private


def test_pipeline_stages_take_empty_and_repeated_rows(spark, root):
    docs = jobs.documents(spark, root)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), root).count() == 0
    twice = docs.unionByName(docs.where("doc_id < 5 OR text IS NULL"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        twice = stage(spark, twice, root).checkpoint()
    assert {0, 1, 2, 3, 4} <= {r["doc_id"] for r in twice.collect()}
