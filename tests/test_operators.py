"""Tests that skew-aware operators match their native Spark equivalents and distribute work evenly."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    expr,
    first,
    last,
    rank,
    row_number,
    struct,
    when,
)

from repotide import settings
from repotide.operators.buckets import bucketise
from repotide.operators.changes import DELETED, diff_snapshots
from repotide.operators.components import connected_components
from repotide.operators.concurrency import run_concurrently
from repotide.operators.distributions import with_rank_counts
from repotide.operators.joins import fits_broadcast, salt_hot_keys, skew_join
from repotide.operators.latest import latest, resolve_upserts
from repotide.operators.ordering import (
    descending_key,
    argmax_by,
    top_per_group,
    with_ranks,
)
from repotide.operators.slices import slice_rows
from tests.compare import assert_same_rows, by, column, get_physical_plan


@pytest.fixture(scope="module")
def skewed(strained):
    """Return a DataFrame with one hot key, many ties, and nulls in the key and value columns."""
    rng = Random(1)
    groups = ("hot", "hot", "hot", None, "é", "𝒳", "")
    rows = [
        (
            row_id,
            rng.choice((*groups, f"rare{row_id % 20}")),
            rng.choice((None, 0, 0, 0, rng.randrange(-9, 99))),
        )
        for row_id in range(600)
    ]
    return (
        strained.createDataFrame(rows, "id bigint, team string, points int")
        .coalesce(3)
        .cache()
    )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_with_ranks_matches_native_window(skewed, within):
    sort_keys = {"up": ["points", "id"], "down": [descending_key("points"), "id"]}
    window = Window.partitionBy(*within)
    expected = skewed.withColumns(
        {
            "up": row_number().over(window.orderBy("points", "id")).cast("bigint"),
            "down": row_number()
            .over(window.orderBy(desc_nulls_last("points"), "id"))
            .cast("bigint"),
            "size": count("*").over(window),
        }
    )
    assert_same_rows(
        with_ranks(skewed, sort_keys, within=within, size="size"), expected
    )


@pytest.mark.parametrize("within", [[], ["team"]])
def test_extra_string_column_does_not_affect_ranks(skewed, within):
    sort_keys = {"up": ["points", "id"], "down": [descending_key("points"), "id"]}
    base_df = skewed.select("id", *within, "points")
    note_col = col("points").cast("string")
    actual = with_ranks(
        base_df.withColumn("note", note_col), sort_keys, within=within, size="size"
    )
    expected = with_ranks(base_df, sort_keys, within=within, size="size").withColumn(
        "note", note_col
    )
    assert_same_rows(
        actual, expected.select(*base_df.columns, "note", *sort_keys, "size")
    )


def test_previous_and_following_skip_all_null_slices(skewed):
    sparse_df = skewed.withColumn(
        "mark", when(col("id") % 97 == 5, struct("id", "points"))
    )
    sliced = slice_rows(sparse_df, ["id"], within=["team"])
    window = Window.partitionBy("team").orderBy("id")
    expected = sparse_df.withColumns(
        {
            "before": last("mark", ignorenulls=True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "after": first("mark", ignorenulls=True).over(
                window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
    )
    assert_same_rows(
        sliced.with_columns(
            before=sliced.previous("mark"), after=sliced.following("mark")
        ),
        expected,
    )


def test_hot_key_with_tied_values_is_split_into_small_slices(spark):
    df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 5000) AS team", "0 AS points"
    )
    sliced = slice_rows(df, ["points", "id"], within=["team"])
    slice_sizes = sliced.rows.groupBy("team", sliced.slicings[0].column).count()
    assert slice_sizes.agg(F.max("count")).first()[0] < 15_000


def test_bucketise_counts_boundaries_at_or_below_value_and_supports_filtering(spark):
    actual = bucketise(
        spark.range(-1, 40_000, 997).withColumn("value", col("id")),
        {"value": range(0, 32_000, 2)},
    )
    assert by(actual, "id", "value") == {
        value: min(value // 2 + 1, 16_000) for value in range(-1, 40_000, 997)
    }
    assert column(actual.filter("value = 0"), "id") == [-1]


def test_with_rank_counts_reports_smaller_and_equal_values(skewed):
    df = skewed.dropna()
    window = Window.partitionBy("team")
    expected = df.withColumns(
        {
            "points_below": rank().over(window.orderBy("points")).cast("bigint") - 1,
            "points_equal": count("*").over(Window.partitionBy("team", "points")),
            "population": count("*").over(window),
        }
    )
    assert_same_rows(
        with_rank_counts(df, ["points"], ["team"]).select(*expected.columns), expected
    )


def test_top_per_group_is_exact_above_window_group_limit_threshold(spark):
    df = spark.range(9_000).selectExpr("id", "id % 2 AS team")
    actual = top_per_group(df, ["team"], ["id"], 1_500)
    assert by(actual, "id", "position") == {
        row_id: row_id // 2 + 1 for row_id in range(3_000)
    }


def test_argmax_by_breaks_ties_by_smallest_value(spark):
    votes = spark.createDataFrame(
        [("b", 2), ("c", 2), ("a", 1), ("A", None)], "name string, votes int"
    )
    assert votes.agg(argmax_by("name", by="votes")).first()[0] == "b"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(strained, skewed, how):
    teams = ["hot", "hot", "rare3", None, "absent"]
    right_df = strained.createDataFrame(list(enumerate(teams)), "n int, team string")
    assert_same_rows(
        skew_join(skewed, right_df, ["team"], how), skewed.join(right_df, "team", how)
    )


@pytest.mark.parametrize("hot_above", [12, 10_000], ids=["salted", "plain"])
def test_key_count_spans_all_salt_buckets(skewed, hot_above):
    df = skewed.select("team", "points").filter("team IS NOT NULL")
    expected = df.withColumn("size", count("*").over(Window.partitionBy("team")))
    assert_same_rows(
        salt_hot_keys(df, ["team"], hot_above=hot_above).with_key_count("size"),
        expected,
    )


def test_salting_splits_only_hot_key_even_with_duplicate_rows(spark):
    df = spark.range(0, 600_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, -1, id) AS key"
    )
    salt_buckets = (
        salt_hot_keys(df, ["key"])
        .rows.groupBy(expr("key = -1 AS is_hot"), "_lane")
        .count()
        .collect()
    )
    assert max(
        bucket["count"] for bucket in salt_buckets if bucket.is_hot
    ) <= settings.get_hot_key_threshold(spark)
    assert [bucket["_lane"] for bucket in salt_buckets if not bucket.is_hot] == [0]


def test_broadcast_requires_known_small_size(spark):
    df = spark.range(3)
    assert fits_broadcast(df, 3)
    assert not fits_broadcast(df, None)
    assert not fits_broadcast(df, 10**9)
    assert not fits_broadcast(df.selectExpr("string(id)"), 3)


@pytest.mark.parametrize("kind", ["int", "string"])
def test_latest_preserves_nulls_and_reduces_before_shuffle(spark, kind):
    fetch_log = spark.createDataFrame(
        [(1, 1, 5), (1, 2, None), (1, 2, None), (2, 1, None)],
        "id int, fetched_at int, n int",
    )
    latest_df = latest(fetch_log.withColumn("n", col("n").cast(kind)), ["id"])
    assert "partial" in get_physical_plan(latest_df).lower()
    assert by(latest_df, "id", "fetched_at", "n") == {1: (2, None), 2: (1, None)}


def test_upsert_replaces_stored_rows_only_with_newer_records(spark):
    stored = spark.createDataFrame(
        [(1, 5), (2, 5), (3, 5), (9, 5)], "id int, fetched_at int"
    )
    incoming = spark.createDataFrame([(1, 4), (2, 5), (3, 6), (4, 1)], stored.schema)
    upserts, superseded = resolve_upserts(stored, incoming, ["id"])
    assert by(upserts, "id", "fetched_at") == {3: 6, 4: 1}
    assert by(superseded, "id", "fetched_at") == {3: 5}


def test_diff_snapshots_excludes_unchanged_rows(spark):
    old = spark.createDataFrame(
        [(1, None), (2, "a"), (3, "gone")], "id int, text string"
    )
    new = spark.createDataFrame([(1, None), (2, None), (4, "new")], old.schema)
    changes = by(diff_snapshots(old, new, ["id"]), "id", "text", DELETED)
    assert changes == {2: (None, False), 3: (None, True), 4: ("new", False)}


def test_connected_components_on_long_chain_and_star_graphs(spark):
    chain_edges = spark.range(500).selectExpr("id", "id + 1")
    star_edges = spark.range(1_001, 1_300).selectExpr("id", "1000L")
    components = by(
        connected_components(chain_edges.union(star_edges).union(star_edges)),
        "node",
        "component",
    )
    assert components == {
        **dict.fromkeys(range(501), components[0]),
        **dict.fromkeys(range(1_000, 1_300), components[1_000]),
    }
    assert components[0] != components[1_000]


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(2).count, spark.range(5).count) == [2, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(2).count, lambda: 1 / 0)
