"""Shared helpers of the text operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from procurelens.llm.batches import possibly_in


def test_filter_never_misses_a_listed_document(spark):
    docs = spark.range(60_000).select((F.col("id") - 5).alias("doc_id"), F.lit("x").alias("bits"))
    wanted = F.col("doc_id") % 7 == 0
    marked = possibly_in(docs, docs.where(wanted).select("doc_id"))
    assert marked.columns == ["doc_id", "bits", "listed"] and marked.count() == 60_000
    assert marked.where(wanted & ~F.col("listed")).isEmpty()
    assert marked.where(~wanted & F.col("listed")).count() < 100
    assert possibly_in(docs, docs.limit(0)).where("listed").isEmpty()
