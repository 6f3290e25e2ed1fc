"""Contributor and owner metrics: star credit, bus factor, activity and portfolios."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count_distinct,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    size,
)

from repotide.operators.joins import skew_join
from repotide.operators.lineage import checkpoint_and_count
from repotide.operators.ordering import argmax_by

PORTFOLIO_COLUMNS = (
    "id",
    "owner",
    "stars",
    "is_archived",
    "category",
    "momentum_score",
    "maintenance_score",
)


def contributor_scores(commits: DataFrame, repos: DataFrame) -> DataFrame:
    """Allocate each repository's stars in proportion to contributions and sum the credit per contributor."""
    commits, count = checkpoint_and_count(commits)
    totals = commits.groupBy("repo_id").agg(F.sum("contributions").alias("repo_total"))
    repo_stats = totals.join(repos.selectExpr("id AS repo_id", "stars"), "repo_id")
    return (
        skew_join(commits, repo_stats, ["repo_id"], at_most=count, other_at_most=count)
        .groupBy("login")
        .agg(
            F.count("*").alias("repos"),
            F.sum("contributions").alias("contributions"),
            F.sum(expr("bigint(stars) * contributions / repo_total")).alias(
                "star_credit"
            ),
            argmax_by("repo_id", by="contributions").alias("main_repo_id"),
        )
    )


def contributor_concentration(commits: DataFrame) -> DataFrame:
    """Find each repository's top contributor and ``bus_factor``, the fewest contributors covering half its commits.

    Contributors with equal totals are interchangeable, so the running sum is over a repository's *distinct* totals.
    Even a billion commits yield fewer than 45,000 distinct totals, regardless of the number of contributors.
    """
    window = Window.partitionBy("repo_id")
    tier_total = col("each") * col("people")
    tiers = (
        commits.groupBy("repo_id", col("contributions").cast("bigint").alias("each"))
        .agg(F.count("*").alias("people"), F.min("login").alias("login"))
        .withColumns(
            {
                "above": F.sum(tier_total).over(window.orderBy(desc("each")))
                - tier_total,
                "total": F.sum(tier_total).over(window),
            }
        )
    )
    contributors_needed = expr(
        "least(people, greatest(0, (total - 2 * above + 2 * each - 1) div (2 * each)))"
    )
    return tiers.groupBy("repo_id").agg(
        F.sum("people").alias("people"),
        F.max("total").alias("contributions"),
        F.sum(contributors_needed).alias("bus_factor"),
        max_by("login", "each").alias("top_login"),
        (F.max("each") / F.max("total")).alias("top_share"),
    )


def contributor_activity(fetches: DataFrame) -> DataFrame:
    """Count active contributors and added commits per repository, for contributors seen at multiple fetch times.

    A commit total can decrease when history is rewritten; negative deltas are clamped to zero.
    """
    first_total = min_by("contributions", "fetched_at")
    last_total = max_by("contributions", "fetched_at")
    return (
        fetches.filter("contributions IS NOT NULL")
        .groupBy("repo_id", "login")
        .agg(
            greatest(last_total.cast("bigint") - first_total, lit(0)).alias("added"),
            (F.max("fetched_at") > F.min("fetched_at")).alias("seen_twice"),
        )
        .filter("seen_twice")
        .groupBy("repo_id")
        .agg(
            F.count("*").alias("observed_people"),
            count_if(col("added") > 0).alias("active_people"),
            F.sum("added").alias("commits_added"),
        )
    )


def owner_portfolios(scored: DataFrame, memberships: DataFrame) -> DataFrame:
    """Aggregate repositories by owner: counts, stars, top repository, mean scores and distinct contributors."""
    repos_with_owner = scored.filter("owner IS NOT NULL")
    contributor_counts = (
        skew_join(
            memberships,
            repos_with_owner.selectExpr("id AS repo_id", "owner"),
            ["repo_id"],
        )
        .groupBy("owner")
        .agg(count_distinct("login").alias("people"))
    )
    portfolios = repos_with_owner.groupBy("owner").agg(
        F.count("*").alias("repos"),
        count_if("is_archived").alias("archived_repos"),
        F.sum("stars").alias("stars"),
        argmax_by("id", by="stars").alias("top_repo_id"),
        size(collect_set("category")).alias("categories"),
        avg("momentum_score").alias("mean_momentum"),
        avg("maintenance_score").alias("mean_maintenance"),
    )
    return portfolios.join(contributor_counts, "owner", "left").fillna({"people": 0})
