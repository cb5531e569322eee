"""Session settings suited to these jobs at scale.

The jobs read a few wide tables, aggregate per key and join aggregates, so
the settings that matter are adaptive execution (partition coalescing, skew
splitting, broadcast conversion from runtime sizes), shuffle partitions that
keep each reducer's input near a target size, and a shared checkpoint folder.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def recommended_conf(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Settings for a run over ``input_bytes`` of Parquet on ``total_cores`` executor cores.

    Shuffle partitions start at about one per 128 MB of input (at least two
    per core) and AQE coalesces what turns out smaller at run time.
    """
    partitions = max(2 * total_cores, math.ceil(input_bytes / TARGET_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
    }


def configure(spark: SparkSession, input_bytes: int, total_cores: int) -> SparkSession:
    """Apply ``recommended_conf`` to a running session (runtime SQL settings only)."""
    for key, value in recommended_conf(input_bytes, total_cores).items():
        spark.conf.set(key, value)
    return spark
