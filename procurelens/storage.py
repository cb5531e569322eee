"""Where jobs put the tables, models and stream checkpoints they write.

Nothing here uses a machine-local temporary folder.  The base location is,
in order of preference:

1. the session setting ``procurelens.store.dir`` (a shared URI such as
   ``s3a://bucket/procurement`` or ``hdfs:///procurement``), or
2. the session's ``spark.sql.warehouse.dir``, which a cluster points at
   shared storage.

Lineage is cut with ``DataFrame.checkpoint()`` into the folder the cluster
names in ``spark.checkpoint.dir``; when a session has none (a bare local
session, as in tests) a folder under the base location is used.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

STORE_SETTING = "procurelens.store.dir"


def store_root(spark: SparkSession) -> str:
    """Base URI for everything the library writes."""
    explicit = spark.conf.get(STORE_SETTING, None)
    if explicit:
        return explicit.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def source_key(root: str) -> str:
    """Short stable tag for a source folder, so outputs of two sources never mix."""
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def store_path(spark: SparkSession, *parts: str) -> str:
    """URI of a location under the store, e.g. ``store_path(s, "models", "freight")``."""
    return "/".join([store_root(spark), "procurelens", *[p.strip("/") for p in parts]])


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one under the store only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or store_path(spark, "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def _file_system(spark: SparkSession, path: str) -> tuple:
    # The path and the file system that holds it, for any scheme that Hadoop supports.
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a directory (a table written by Spark is one; a single file is not)."""
    hpath, fs = _file_system(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file; its folders are made as needed."""
    hpath, fs = _file_system(spark, path)
    fs.create(hpath, False).close()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    hpath, fs = _file_system(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
