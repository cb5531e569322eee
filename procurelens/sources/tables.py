"""Reading, registering, previewing and copying the five source tables.

A *root* is the folder (any Hadoop URI) that holds one Parquet dataset per
table, named ``<table>.parquet``.  Tables are read with their declared
schema, so a missing table or a missing column fails at once instead of
producing an empty or differently-typed result downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from procurelens.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from procurelens.storage import path_exists

DEFAULT_DATABASE = "purchasing"


class MissingTableError(FileNotFoundError):
    """Raised when a source table is unknown or absent from its folder."""


class MissingColumnError(ValueError):
    """Raised when a stored source table lacks a declared column."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Full scan of one source table with its declared columns.

    Nothing is parsed, trimmed or filtered; repeats stay.  Column pruning and
    filter push-down still reach the Parquet reader because the scan is lazy.
    """
    if name not in SOURCE_SCHEMAS:
        raise MissingTableError(f"unknown source table {name!r}; expected one of {SOURCE_TABLES}")
    path = table_path(root, name)
    if not path_exists(spark, path):
        raise MissingTableError(f"source table {name!r} not found at {path}")
    stored = {column.lower() for column in spark.read.parquet(path).columns}
    absent = [column for column in SOURCE_SCHEMAS[name].names if column.lower() not in stored]
    if absent:
        raise MissingColumnError(f"source table {name!r} at {path} lacks {absent}")
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)


def register_views(spark: SparkSession, root: str) -> list[str]:
    """Register each source table as a temporary view named after the table."""
    for name in SOURCE_TABLES:
        load_table(spark, root, name).createOrReplaceTempView(name)
    return list(SOURCE_TABLES)


def run_sql(spark: SparkSession, root: str, sql: str) -> DataFrame:
    """Run SQL text over the five source tables, registered as views under their names."""
    register_views(spark, root)
    return spark.sql(sql)


def register_database(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> str:
    """Register the five tables as external tables of one database.

    The tables point at the Parquet data in place; nothing is copied.
    Re-registering replaces earlier definitions.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in SOURCE_TABLES:
        path = table_path(root, name)
        if not path_exists(spark, path):
            raise MissingTableError(f"source table {name!r} not found at {path}")
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    return database


LIST_TABLES_SCHEMA = StructType(
    [StructField("table_name", StringType(), False), StructField("column_count", IntegerType(), False)]
)


def list_tables(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """One row per source table registered in ``database`` with its stored column count."""
    rows = []
    for table in spark.catalog.listTables(database):
        name = table.name.lower()
        if name in SOURCE_SCHEMAS and not table.isTemporary:
            ncols = len(spark.catalog.listColumns(f"{database}.{table.name}"))
            rows.append((name, ncols))
    return spark.createDataFrame(sorted(rows), LIST_TABLES_SCHEMA)


def preview_table(df: DataFrame, order: list, n: int = 10) -> tuple[DataFrame, list[tuple[str, str]]]:
    """The first ``n`` rows by ``order`` (a top-k, not a full sort) and the column types."""
    return df.orderBy(*order).limit(n), df.dtypes


def purchases_preview_order() -> list:
    """PONumber, then InventoryId, then Dollars, ascending with NULLs last."""
    return [
        F.col("PONumber").asc_nulls_last(),
        F.col("InventoryId").asc_nulls_last(),
        F.col("Dollars").asc_nulls_last(),
    ]


COPY_SCHEMA = StructType(
    [StructField("table_name", StringType(), False), StructField("rows_written", LongType(), False)]
)


def copy_tables(spark: SparkSession, root: str, target_root: str, fmt: str = "parquet") -> DataFrame:
    """Copy the five tables to ``target_root``, replacing what is there.

    Each copy is read back and its row count compared with the source count
    taken in the same write, so a short or appended copy fails loudly.
    """
    rows = []
    for name in SOURCE_TABLES:
        src = load_table(spark, root, name)
        target = table_path(target_root, name)
        src.write.mode("overwrite").format(fmt).save(target)
        written = spark.read.format(fmt).load(target)
        src_count, out_count = src.count(), written.count()
        if src_count != out_count:
            raise RuntimeError(f"copy of {name}: {out_count} rows read back, {src_count} in source")
        rows.append((name, out_count))
    return spark.createDataFrame(rows, COPY_SCHEMA)


LIST_TABLES_SQL = """
SELECT table_name, CAST(COUNT(*) AS INTEGER) AS column_count
FROM information_schema.columns
WHERE table_name IN ('vendor_invoice', 'purchases', 'purchase_prices', 'begin_inventory', 'end_inventory')
GROUP BY table_name
"""

COPY_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_written FROM {name}" for name in SOURCE_TABLES
)


# ------------------------------------------------------------------ JDBC


def load_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table over JDBC, split into ``num_partitions`` range reads on ``partition_column``.

    Credentials and driver options come from the caller in ``properties``.
    Without a partition column the read is a single task, so give one for
    large tables (e.g. ``PONumber``).
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def copy_tables_to_jdbc(spark: SparkSession, root: str, url: str, properties: dict | None = None) -> DataFrame:
    """Copy the five tables into a JDBC database, replacing existing tables, and verify row counts."""
    rows = []
    for name in SOURCE_TABLES:
        src = load_table(spark, root, name)
        writer = src.write.mode("overwrite").format("jdbc").option("url", url).option("dbtable", name)
        for key, value in (properties or {}).items():
            writer = writer.option(key, value)
        writer.save()
        src_count = src.count()
        out_count = load_jdbc_table(spark, url, name, properties).count()
        if src_count != out_count:
            raise RuntimeError(f"copy of {name}: {out_count} rows read back, {src_count} in source")
        rows.append((name, out_count))
    return spark.createDataFrame(rows, COPY_SCHEMA)
