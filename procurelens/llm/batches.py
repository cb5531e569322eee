"""Small helpers shared by the text operators: Arrow batches in and out, texts as bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procurelens import storage

ARROW = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
}

#: Bytes that separate words everywhere in this package: space, tab, line feed,
#: vertical tab, form feed and carriage return, which is what bytes.split() takes.
WORD = r"[^\x20\x09-\x0D]+"


def map_batches(df: DataFrame, function: Callable[[Iterator[dict]], Iterable[dict]], columns: dict[str, str]) -> DataFrame:
    """Run ``function`` over a partition's batches, each a dict of column lists.

    ``columns`` names the result's columns and their Spark types.  A null stays
    ``None`` in the lists.  Rows keep no order between partitions.
    """
    schema = pa.schema([(name, ARROW[kind]) for name, kind in columns.items()])

    def run(batches):
        taken = (batch.to_pydict() for batch in batches)
        for out in function(taken):
            yield pa.RecordBatch.from_arrays([pa.array(out[f.name], f.type) for f in schema], schema=schema)

    return df.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in columns.items()))


def texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and the whole text as UTF-8 bytes (``data``); a null text is empty."""
    data = F.coalesce(F.col(text_column).cast("string"), F.lit("")).cast("binary")
    return docs.select(F.col(id_column).cast("bigint").alias("doc_id"), data.alias("data"))


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint into the session's shared folder, so that later reads survive lost executors."""
    storage.ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


#: Places in the filter of ``possibly_in``: 16 MB however many ids there are.
FILTER_PLACES = 1 << 27


def possibly_in(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with ``listed``: false only where ``doc_id`` is certainly not among ``ids``.

    A join by id moves every text between executors.  Joining only listed documents spares
    the others.  The ids set bits in a filter of fixed size, which is small enough to
    broadcast; where different ids share a bit, a few documents more are listed.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_PLACES)) + 1
    bits = F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("__bits")
    held = ids.groupBy(F.bitmap_bucket_number(place).alias("__bucket")).agg(bits)
    marked = docs.join(F.broadcast(held), F.bitmap_bucket_number(place) == F.col("__bucket"), "left")
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("__bits", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    listed = F.coalesce(byte.bitwiseAND(F.pow(F.lit(2), position % 8).cast("int")) > 0, F.lit(False))
    return marked.select(*docs.columns, listed.alias("listed"))


class Remembered(dict):
    """Results of ``function`` by argument; the owner clears it when it grows large."""

    def __init__(self, function: Callable):
        super().__init__()
        self.function = function

    def __missing__(self, key):
        self[key] = found = self.function(key)
        return found


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a source folder."""
    return spark.read.parquet(f"{root}/documents.parquet")
