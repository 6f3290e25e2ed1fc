"""Session settings that the operators use for performance tuning. None of them affects results."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# A join key or sorted group with more rows than this is treated as skewed and split across several tasks.
HOT_KEY_THRESHOLD_CONF = "spark.repotide.hotKeyRows"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key to process in a single task."""
    return int(spark.conf.get(HOT_KEY_THRESHOLD_CONF, "50000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes, or a negative value if it is disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def get_window_group_limit_threshold(spark: SparkSession) -> int:
    """Return the largest k for which Spark applies a per-group top-k limit before the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))
