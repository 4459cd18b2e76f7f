"""Session settings the jobs are designed for.

The jobs rely on adaptive query execution to coalesce small shuffle
partitions, split skewed sort-merge joins (a flagship store can hold a large
share of all sales) and turn joins with small runtime sides into broadcasts.
Shuffle partitions are sized from the input so each post-shuffle task works
on a bounded amount of data.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

# Target bytes of input per shuffle partition and per scan split.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES, minimum: int = 8) -> int:
    """Shuffle partitions for an input of input_bytes (before adaptive coalescing)."""
    return max(minimum, math.ceil(input_bytes / target_bytes))


def recommended_conf(input_bytes: int | None = None) -> dict[str, str]:
    """Spark settings for gridmart jobs; input_bytes sizes the shuffle."""
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES // 2),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES // 2),
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionOverwriteMode": "static",
    }
    if input_bytes is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions_for(input_bytes))
    return conf


def configure(builder: SparkSession.Builder, input_bytes: int | None = None) -> SparkSession.Builder:
    """Apply recommended_conf to a session builder."""
    for key, value in recommended_conf(input_bytes).items():
        builder = builder.config(key, value)
    return builder
