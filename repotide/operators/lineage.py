"""Truncate lineage by materialising DataFrames to shared storage, so that results survive executor loss."""

from __future__ import annotations

import contextlib
import functools
import tempfile
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@functools.cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="repotide-", ignore_cleanup_errors=True)


def scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch directory under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not shared_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach."
            )
        sc.setCheckpointDir(shared_dir or _local_scratch().name)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that it can be reused without recomputation."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`checkpoint` and compute global aggregates in the same pass."""
    observation = Observation()
    saved = checkpoint(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return saved, observation.get


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Run :func:`checkpoint` and count the rows in the same pass."""
    saved, metrics = checkpoint_and_measure(rows, size=count("*"))
    return saved, metrics["size"]


def save(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet in the scratch directory and read it back.

    Unlike :func:`checkpoint`, the output is compressed and supports column pruning. It also resets the size estimate to
    the actual size, whereas a checkpoint inherits the original plan's estimate, which grows without bound in a loop.
    """
    spark = rows.sparkSession
    folder = scratch_folder(spark, "step")
    with _shuffle_cleanup(spark):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def save_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`save` and compute global aggregates in the same pass."""
    observation = Observation()
    saved = save(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return saved, observation.get


def save_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Run :func:`save` and count the rows in the same pass."""
    saved, metrics = save_and_measure(rows, size=count("*"))
    return saved, metrics["size"]


@contextlib.contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete a query's shuffle files on completion instead of at the next garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
