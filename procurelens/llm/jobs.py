"""The text jobs as functions of a session and a source folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens import storage
from procurelens.llm import (
    decontamination,
    mixture_packing,
    packing,
    quality,
    repeated_bytes,
    shared_passages,
    simhash,
    surrogates,
    token_counts,
    toxicity,
    warc,
    whitening,
)
from procurelens.llm.batches import documents


def tokenizer_json(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Text of a public tokenizer's file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are worth training on, by learned rules over text statistics."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    found = quality.judge(docs, quality.fit_rules(docs, labels))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, "rule")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from learning."""
    docs, labels = documents(spark, root), spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    scored = toxicity.score_toxicity(docs, toxicity.learn_lexicon(docs, labels.where(~held_out)))
    predicted = (F.col("score") >= 0.3).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return token_counts.count_tokens(documents(spark, root), token_counts.from_byte_bpe(tokenizer_json()))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, root), tokenizer_json())


def surrogate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with personal data replaced."""
    return surrogates.replace_personal_data(documents(spark, root), surrogates.surrogate_key(spark)).select("doc_id", "text", "n_replaced")


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicates(documents(spark, root), shingle=4, distance=4)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and list the captures in index order.

    The table holds no capture times, so pages count as captured a second apart in
    the order of their ids.  The archives stay in a new folder beside the checkpoints.
    """
    folder = f"{storage.ensure_checkpoint_dir(spark)}/archives-{uuid.uuid4()}"
    pages = spark.read.parquet(f"{root}/pages.parquet")
    warc.write_archives(pages, folder, F.timestamp_seconds("page_id"))
    index = warc.merged_index(warc.read_captures(spark, folder))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that contain a benchmark item, word for word or edited."""
    return decontamination.find_contamination(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def without_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when passages of 50 words stay only where they came first."""
    found = shared_passages.remove_shared_passages(documents(spark, root), window=50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def without_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when every 400-byte string found twice goes."""
    found = repeated_bytes.remove_repeated_bytes(documents(spark, root), window=400)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's places in training sequences that keep the corpus's mixture of sources."""
    return mixture_packing.pack_mixture(documents(spark, root), tokenizer_json())


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates of every embedding along the four leading components, with unit variance."""
    found = whitening.whiten(spark.read.parquet(f"{root}/embeddings.parquet"), components=4)
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))
