"""Track changes to a repository's name, license, archived flag and category across fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, struct

from repotide.functions.topics import category, category_code, category_name
from repotide.operators.slices import slice_rows
from repotide.plans.cleaning import usable_fetches


def change_history(raw_repos: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each repository's name, license and archived flag.

    Unlike the daily history, the fetch log has an unbounded number of rows per repository, so it is sorted in slices.
    """
    states = (
        raw_repos.select("id", "fetched_at", "full_name", "license", "is_archived")
        .dropna(subset=["full_name", "is_archived"])
        .distinct()
        .selectExpr(
            "id", "fetched_at", "struct(full_name, license, is_archived) AS state"
        )
    )
    fetches = slice_rows(states, ["fetched_at"], within=["id"])
    with_previous_state = fetches.rows.withColumns(
        {
            "start": struct("fetched_at", fetches.position().alias("number")),
            "all_fetches": fetches.group_size(),
            "was": fetches.previous("state"),
        }
    )
    versions = fetches.narrowed_to(with_previous_state.filter("NOT (was <=> state)"))
    return versions.with_columns(
        version=versions.position(), next=versions.following("start")
    ).selectExpr(
        "id",
        "int(version) AS version",
        "state.*",
        "fetched_at AS valid_from",
        "next.fetched_at AS valid_to",
        "coalesce(next.number, all_fetches + 1) - start.number AS fetches",
    )


def category_migrations(raw_repos: DataFrame) -> DataFrame:
    """Count repositories and sum their current stars for each category change between first and latest fetch."""
    return (
        usable_fetches(raw_repos)
        .withColumn("code", category_code(category()))
        .groupBy("id")
        .agg(
            category_name(min_by("code", "fetched_at")).alias("from_category"),
            category_name(max_by("code", "fetched_at")).alias("to_category"),
            max_by("stars", "fetched_at").alias("stars"),
        )
        .filter("from_category != to_category")
        .groupBy("from_category", "to_category")
        .agg(count("*").alias("repos"), F.sum("stars").alias("stars"))
    )
