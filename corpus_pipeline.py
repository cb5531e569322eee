"""Prepare a text corpus for language-model training, stage by stage.

Every stage takes what its predecessor kept, as columns of the ``documents`` table,
and its result is written as Parquet before the next one starts, so a lost executor
costs at most the work of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens import storage
from procurelens.llm import decontamination, packing, quality, simhash, surrogates
from procurelens.llm.batches import documents
from procurelens.llm.jobs import tokenizer_json


def keep_good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the base checks or a learned quality rule."""
    rules = quality.fit_rules(documents(spark, root), spark.read.parquet(f"{root}/labels.parquet"))
    good = quality.judge(docs, rules).where("kept").select("doc_id")
    return docs.join(good, "doc_id", "left_semi").select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents whose fingerprints hang together, keep the one with the smallest id."""
    classes = simhash.near_duplicates(docs, shingle=4, distance=4)
    first = classes.where(F.col("doc_id") == F.col("component_id")).select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item, also in edited form."""
    found = decontamination.find_contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put consistent surrogates in the place of personal data."""
    replaced = surrogates.replace_personal_data(docs, surrogates.surrogate_key(spark))
    return replaced.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the remaining documents in training sequences of 1024 tokens."""
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` of a source folder; their results stay beside the checkpoints."""
    folder = f"{storage.ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = documents(spark, root)
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
