"""Tests for table storage, constraint validation, and checkpoint directories."""

from __future__ import annotations

from pathlib import Path
from random import Random
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from repotide.operators.lineage import CHECKPOINT_SETTING, scratch_root
from repotide.operators.validation import ConstraintViolationError, schema_differences
from repotide.schemas import (
    SNAPSHOT_HISTORY,
    KEYED_TABLES,
    METADATA,
    RAW_REPOS,
    REPO_SNAPSHOTS,
    TableSpec,
)
from repotide.sources.store import MAX_CHANGE_FOLDERS
from repotide.sources.versions import VersionedFolder, list_unused_data_folders
from tests.compare import by, column, get_physical_plan, count_scanned_rows
from tests.rows import make_repo_fetch, frame, make_daily_snapshots

NOTES = TableSpec(
    "notes", {"id": "bigint", "text": "string"}, key=("id",), required=("id", "text")
)


def notes(spark, text: str, *bounds: int):
    return spark.range(*bounds, numPartitions=1).withColumn("text", lit(text))


@pytest.mark.parametrize(
    "size", [20, 2_000], ids=["folded into the base", "folded with each other"]
)
def test_upserts_and_deletes_match_dict_semantics(spark, store, size):
    table = store.table(NOTES)
    expected = dict.fromkeys(range(size), "first")
    rng = Random(size)
    table.replace(notes(spark, "first", size))
    for step in range(MAX_CHANGE_FOLDERS + 3):
        start = size - rng.randrange(12)
        table.upsert(
            notes(spark, str(step), start, start + 5).withColumn(
                "_deleted", col("id") == start
            )
        )
        expected |= dict.fromkeys(range(start, start + 5), str(step))
        del expected[start]
    assert by(table.read(), "id", "text") == expected
    assert table.compact() and not table.compact()
    assert by(table.read(), "id", "text") == expected
    assert "Join" not in get_physical_plan(table.read())


def test_upsert_preserves_existing_files_and_snapshot_isolation(spark, store):
    table = store.table(NOTES)
    table.replace(notes(spark, "old", 3))
    files = {path: path.read_bytes() for path in Path(store.folder).rglob("*.parquet")}
    snapshot_df = table.read()
    assert table.upsert(notes(spark, "new", 2, 4)) == 2
    assert column(table.read(), "text", "id") == ["old", "old", "new", "new"]
    assert column(snapshot_df, "text") == ["old"] * 3
    assert files == {path: path.read_bytes() for path in files}


def test_daily_table_upsert_rewrites_only_affected_partitions(spark, store):
    history = store.daily_table(SNAPSHOT_HISTORY)
    history.start_from(
        frame(
            spark,
            REPO_SNAPSHOTS,
            make_daily_snapshots(1, [10, 11, 12]) + make_daily_snapshots(2, [20]),
        )
    )
    files_before = set(history.read().inputFiles())
    assert (
        history.upsert(
            frame(
                spark,
                REPO_SNAPSHOTS,
                make_daily_snapshots(1, [5]) + make_daily_snapshots(3, [30]),
            )
        )
        == 2
    )
    assert column(history.read(), "stars") == [5, 10, 11, 20, 30]
    assert {
        Path(path).parent.name
        for path in files_before ^ set(history.read().inputFiles())
    } == {"day=2025-06-29"}
    assert "Exchange" not in get_physical_plan(history.read())


@pytest.mark.parametrize("write", ["replace", "upsert"])
def test_failed_write_leaves_table_unchanged(spark, store, write):
    table = store.table(NOTES)
    table.replace(notes(spark, "old", 2))
    failing_df = spark.range(80).selectExpr(
        "id", "if(id = 77, raise_error('lost'), 'new') AS text"
    )
    with pytest.raises(PySparkException):
        getattr(table, write)(failing_df)
    assert column(table.read(), "text") == ["old", "old"]
    getattr(table, write)(notes(spark, "new", 2))
    assert column(table.read(), "text") == ["new", "new"]


@pytest.mark.parametrize(
    "rows", [[{"id": 1, "text": "a"}] * 2, [{"id": 1}], [{"text": "a"}]]
)
def test_rows_violating_constraints_are_not_published(spark, store, rows):
    table = store.table(NOTES)
    table.replace(notes(spark, "old", 1))
    with pytest.raises(ConstraintViolationError):
        table.replace(frame(spark, NOTES, rows), validate=True)
    assert column(table.read(), "text") == ["old"]


def test_initialise_creates_missing_tables_and_preserves_existing_data(spark, store):
    store.table(RAW_REPOS).replace(frame(spark, RAW_REPOS, [make_repo_fetch(7)]))
    store.table(METADATA).replace(
        frame(
            spark, METADATA, [{"key": "schema_version", "value": "0"}, {"key": "team"}]
        )
    )
    store.initialise()
    assert {path.name for path in Path(store.folder).iterdir()} == {
        spec.name for spec in (*KEYED_TABLES, SNAPSHOT_HISTORY)
    }
    assert column(store.table(RAW_REPOS).read(), "id") == [7]
    assert by(store.table(METADATA).read(), "key", "value") == {
        "schema_version": "0.1.0",
        "team": None,
    }


def test_publishing_existing_version_fails(spark, tmp_path):
    VersionedFolder(spark, tmp_path).publish(1, {"by": "first"})
    with pytest.raises(FileExistsError):
        VersionedFolder(spark, tmp_path).publish(1, {"by": "second"})
    assert VersionedFolder(spark, tmp_path).current() == (1, {"by": "first"})


def test_only_superseded_data_folders_are_reported_as_unused(spark, store):
    table = store.table(NOTES)
    table.replace(notes(spark, "obsolete", 1))
    table.replace(notes(spark, "base", 2))
    table.upsert(notes(spark, "change", 1))
    [unused_folder] = list_unused_data_folders(spark, store.folder)
    assert column(spark.read.parquet(unused_folder), "text") == ["obsolete"]


def test_schema_differences_reports_each_mismatched_column(spark):
    assert schema_differences(
        spark.range(1).selectExpr("int(id) AS id", "1 AS extra"), NOTES
    ) == [
        "notes.id: declared bigint, found int",
        "notes.text: declared string, found nowhere",
        "notes.extra: declared nowhere, found int",
    ]


def _mock_cluster_session(settings: dict):
    session = mock.Mock(conf=settings)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_shared_checkpoint_dir():
    session = _mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared"})
    scratch_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_root(_mock_cluster_session({}))


def test_lookup_scans_only_parquet_pages_with_requested_keys(spark, store):
    table = store.table(NOTES)
    table.replace(notes(spark, "first", 300_000).orderBy(F.hash("id")).coalesce(1))
    table.upsert(notes(spark, "second", 5, 6))
    matched_df = table.lookup(
        spark.createDataFrame([(5,), (250_000,), (-3,)], "id long"), 3
    )
    assert dict(matched_df.collect()) == {5: "second", 250_000: "first"}
    assert count_scanned_rows(matched_df) < 5_000
    assert table.lookup(notes(spark, "none", 0).select("id"), 0).isEmpty()
