"""Spark session setup for the CLI. The library itself works in any session, regardless of its time zone."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Clean up unreferenced checkpoints so that a long-running stream's scratch space does not keep growing.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Keep streaming state, which has one row per repository, on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording the Python call site of every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master, memory and parallelism come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName("repotide")
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
