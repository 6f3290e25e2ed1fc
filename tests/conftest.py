"""Shared fixtures for Spark sessions and test data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from repotide import settings
from repotide.schemas import INPUT_TABLES
from repotide.session import create_session
from repotide.sources.store import TableStore
from tests.odd_tables import odd_tables
from tests.rows import append_rows


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """A non-UTC session that forces large-scale code paths on small data: salting, slicing and no auto-broadcast."""
    session = spark.newSession()
    session.conf.set(settings.HOT_KEY_THRESHOLD_CONF, "12")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def sample_root():
    """The directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for spec in INPUT_TABLES:
        rows = odd_tables()[spec.name]
        append_rows(data_dir, spec, rows[::2])
        append_rows(data_dir, spec, rows[1::2])
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for spec in INPUT_TABLES:
        append_rows(data_dir, spec, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def datasets(spark, strained, sample_root, odd_dir, empty_dir):
    """A mapping from dataset name to the session and data directory to run queries with."""
    samples = {
        scale: (spark, str(sample_root / scale))
        for scale in ("sf0.001", "sf0.01", "sf0.1")
    }
    return {**samples, "odd": (strained, odd_dir), "empty": (spark, empty_dir)}


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "store"))
