"""Structured Streaming jobs over landing invoice and purchase-line files.

Every job reads a landing folder with a declared schema (optionally only the
files matching a glob), processes what has landed (``availableNow``) and
keeps its progress in a checkpoint folder, so a stopped and restarted job
neither loses nor repeats a file:

* ``stream_invoice_risk_flags`` is a stream-static join against the PO
  rollup, appended to a Parquet sink whose commit log makes the output
  exactly-once.
* The running aggregates per vendor and per day keep their state in the
  state store and rewrite their (small) result table from the full state on
  every micro-batch, which is idempotent when a batch is replayed.
* The per-PO rollup emits only the keys a micro-batch changed and upserts
  them into a table partitioned by PO block, rewriting only touched blocks.

No watermark is set: late invoices must still update their day or vendor,
so state is kept per key (vendors, days, POs), which grows with the number
of keys, not with the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens.functions.dates import days_between, parse_ymd
from procurelens.functions.numeric import percentage
from procurelens.operators import features as feat
from procurelens.sources.schemas import PURCHASES, VENDOR_INVOICE
from procurelens.storage import ensure_checkpoint_dir, path_exists

def landing_stream(spark: SparkSession, folder: str, schema, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Landed files as a stream; ``files_per_batch`` limits a micro-batch, which else takes all that has landed."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_invoice_risk_flags(
    spark: SparkSession, landing: str, purchases: DataFrame, output: str, checkpoint: str, glob: str | None = None
) -> DataFrame:
    """Append each landed invoice's risk label to ``output``; returns the whole output table."""
    invoices = landing_stream(spark, landing, VENDOR_INVOICE, glob)
    # The PO totals are computed once and checkpointed, so a micro-batch joins
    # a stored table instead of re-aggregating every purchase line.
    ensure_checkpoint_dir(spark)
    rollup = feat.po_rollup(purchases).checkpoint(eager=True)
    matched = feat.invoice_features(invoices, rollup, extra=("loaded_at",))
    flagged = feat.dollar_gap(matched).select(
        "PONumber", "loaded_at", "dollar_gap", "avg_receiving_delay", feat.risk_flag().alias("flag_invoice")
    )
    query = (
        flagged.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.parquet(output)


def _complete_to_table(agg: DataFrame, finish, output: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(output)

    query = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)


def stream_vendor_freight_share(
    spark: SparkSession, landing: str, output: str, checkpoint: str, glob: str | None = None
) -> DataFrame:
    """Per-vendor invoiced value, freight and freight percentage, kept current as invoices land."""
    invoices = landing_stream(spark, landing, VENDOR_INVOICE, glob)
    agg = invoices.groupBy("VendorName").agg(
        F.sum("Dollars").alias("total_invoice_value"), F.sum("Freight").alias("total_freight_cost")
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.withColumn(
            "freight_percentage", percentage(F.col("total_freight_cost"), F.col("total_invoice_value"))
        )

    _complete_to_table(agg, finish, output, checkpoint)
    return spark.read.parquet(output)


LATE_AFTER_DAYS = 30


def stream_daily_invoice_totals(
    spark: SparkSession, landing: str, output: str, checkpoint: str, glob: str | None = None, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Invoices, value and freight per invoice day; late arrivals update their own day."""
    invoices = landing_stream(spark, landing, VENDOR_INVOICE, glob)
    day = parse_ymd("InvoiceDate")
    late = F.unix_seconds(F.col("loaded_at")) >= (F.unix_date(day) + F.lit(late_after_days)) * F.lit(86400)
    agg = invoices.groupBy(day.alias("invoice_day")).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("Dollars").alias("dollars"),
        F.sum("Freight").alias("freight"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"),
    )
    _complete_to_table(agg, lambda b: b, output, checkpoint)
    return spark.read.parquet(output)


PO_BLOCK = 100_000  # PO numbers per partition of the stored per-(PO, brand) totals


def _upsert_brand_totals(spark: SparkSession, changed: DataFrame, table_path: str, po_block: int) -> None:
    # ``changed`` holds the cumulative totals of the (PONumber, Brand) keys a
    # micro-batch touched.  Only the PO blocks they fall in are read back;
    # their other keys are kept, the touched keys replaced, and those
    # partitions overwritten.  Replaying a batch writes the same rows.
    block = F.floor(F.col("PONumber") / F.lit(po_block)).cast("long")
    changed = changed.withColumn("po_block", block)
    merged = changed
    if path_exists(spark, table_path):
        current = spark.read.parquet(table_path)
        current = current.join(changed.select("po_block").distinct(), "po_block", "left_semi")
        keys = changed.select(F.col("PONumber").alias("__po"), F.col("Brand").alias("__brand"))
        untouched = current.join(
            keys, (current["PONumber"] == keys["__po"]) & current["Brand"].eqNullSafe(keys["__brand"]), "left_anti"
        )
        merged = untouched.unionByName(changed)
    ensure_checkpoint_dir(spark)
    merged = merged.checkpoint(eager=True)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("po_block").parquet(table_path)


def rollup_from_brand_totals(brand_totals: DataFrame) -> DataFrame:
    """Per PONumber: distinct non-null brands, units, dollars and mean receiving delay."""
    return brand_totals.groupBy("PONumber").agg(
        F.count("Brand").cast("long").alias("total_brands"),
        F.coalesce(F.sum("q"), F.lit(0)).cast("long").alias("total_item_quantity"),
        F.coalesce(F.sum("d"), F.lit(0)).cast("decimal(28,2)").alias("total_item_dollars"),
        F.when(F.sum("delay_n") > 0, F.sum("delay_sum") / F.sum("delay_n")).alias("avg_receiving_delay"),
    )


def stream_po_rollup(
    spark: SparkSession, landing: str, output: str, checkpoint: str, glob: str | None = None, po_block: int = PO_BLOCK
) -> DataFrame:
    """Per-PO line totals maintained as purchase lines land.

    Distinct brands cannot be counted by a streaming aggregate directly, so
    state is kept per (PONumber, Brand).  Each micro-batch emits only the keys
    it changed (update mode) and upserts them into a table partitioned by PO
    block, so a batch rewrites the blocks it touched, not the whole history.
    The PO rollup is read from that table.
    """
    lines = landing_stream(spark, landing, PURCHASES, glob).where(F.col("PONumber").isNotNull())
    delay = days_between(parse_ymd("ReceivingDate"), parse_ymd("PODate"))
    per_brand = lines.groupBy("PONumber", "Brand").agg(
        F.sum("Quantity").alias("q"),
        F.sum("Dollars").alias("d"),
        F.sum(delay).alias("delay_sum"),
        F.count(delay).alias("delay_n"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            _upsert_brand_totals(spark, batch, output, po_block)
        finally:
            batch.unpersist()

    query = (
        per_brand.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return rollup_from_brand_totals(spark.read.parquet(output))
