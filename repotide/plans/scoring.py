"""The momentum and maintenance scores, and the scored table that the dashboard reads.

Momentum is relative: three of its four terms are a repository's rank within the whole population. Filters must
therefore be applied after scoring. Ranking uses only a few numeric columns; text columns such as the README are
shuffled once, when deduplicating to the latest fetch, and the scores are joined on without reshuffling them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from repotide.domain import MAINTENANCE_WEIGHTS, MOMENTUM_WEIGHTS
from repotide.functions import scores
from repotide.functions.times import time_literal
from repotide.operators.joins import filter_by_keys
from repotide.operators.lineage import checkpoint_and_count
from repotide.operators.ordering import descending_key, with_ranks
from repotide.operators.validation import conform_to_schema
from repotide.plans.cleaning import categorised_repos, clean_repos
from repotide.plans.metrics import with_activity, with_contributors, with_releases
from repotide.schemas import REPOS

# The rank-based terms of the momentum score, as (term name, rank column, metric column).
RANKED_TERMS = (
    ("stars_share", "stars_per_day_rank", "stars_per_day"),
    ("fork_share", "fork_ratio_rank", "fork_to_star_ratio"),
    ("issues_share", "open_issues_rank", "open_issues"),
)


def momentum_ranks(
    repos: DataFrame, *, within: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Add exact ranks on the three momentum metrics and the ``population`` size to the output of ``with_activity``.

    Ties are broken by ascending id. Of the input columns, only ``id``, ``within`` and ``keep`` are retained.
    """
    retained_cols = [name for name in repos.columns if name in ("id", *within, *keep)]
    metrics = [metric for _, _, metric in RANKED_TERMS if metric not in retained_cols]
    orders = {rank: [metric, "id"] for _, rank, metric in RANKED_TERMS}
    return with_ranks(
        repos.select(*retained_cols, *metrics), orders, within=within, size="population"
    ).drop(*metrics)


def momentum(
    repos: DataFrame, *, within: Sequence[str] = (), keep: Sequence[str] = ()
) -> DataFrame:
    """Compute :func:`momentum_ranks`, then add ``momentum_score`` and its terms."""
    ranks_df = momentum_ranks(repos, within=within, keep=[*keep, "days_since_push"])
    percentile_ranks = {
        term: col(rank) / col("population") for term, rank, _ in RANKED_TERMS
    }
    terms_df = ranks_df.withColumns({**percentile_ranks, "push": scores.push_recency()})
    return terms_df.withColumn("momentum_score", scores.score(MOMENTUM_WEIGHTS))


def with_momentum(repos: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Add ``momentum_score`` to the output of ``with_activity``.

    Pass ``columns`` if only a few narrow output columns are needed. They are then carried through the ranking, which
    avoids a second scan of the input and the join back to it.
    """
    if columns:
        return momentum(repos, keep=columns).select(*columns)
    return repos.join(momentum(repos).select("id", "momentum_score"), "id")


def with_maintenance(
    repos: DataFrame, raw_releases: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the release metrics, ``maintenance_score`` and its terms to the output of ``with_activity``."""
    terms_df = with_releases(repos, raw_releases, as_of).withColumns(
        {
            "push": scores.push_recency(),
            "recent_release": scores.recent_release(),
            "issue_health": scores.issue_health(),
        }
    )
    return terms_df.withColumn("maintenance_score", scores.score(MAINTENANCE_WEIGHTS))


def scored_repos(
    raw_repos: DataFrame,
    raw_releases: DataFrame,
    as_of: datetime,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Return cleaned repositories with their metrics, category and both scores as doubles; see :func:`with_momentum`."""
    repos = with_activity(categorised_repos(raw_repos), as_of)
    return with_momentum(with_maintenance(repos, raw_releases, as_of), columns)


def repos_table(
    raw_repos: DataFrame,
    raw_contributors: DataFrame,
    raw_releases: DataFrame,
    as_of: datetime,
) -> DataFrame:
    """Return the scored repositories in the stored table's schema, where ratios and scores are 32-bit floats."""
    return conform_to_schema(
        with_contributors(
            scored_repos(raw_repos, raw_releases, as_of), raw_contributors
        ),
        REPOS,
    )


def named_repos(
    raw_repos: DataFrame,
    raw_contributors: DataFrame,
    raw_releases: DataFrame,
    as_of: datetime,
    names: Sequence[str],
) -> DataFrame:
    """Return the :func:`repos_table` rows for repositories whose ``full_name`` has ever been one of ``names``.

    They are ranked against the whole population, but only their own text columns and contributors are shuffled.
    """
    ids_df, id_count = checkpoint_and_count(
        raw_repos.filter(col("full_name").isin(*names)).select("id").distinct()
    )
    scores_df = momentum(with_activity(clean_repos(raw_repos), as_of)).select(
        "id", "momentum_score"
    )
    repos = with_activity(
        categorised_repos(filter_by_keys(raw_repos, ids_df, id_count)), as_of
    ).join(scores_df, "id")
    contributors = filter_by_keys(raw_contributors, ids_df.toDF("repo_id"), id_count)
    return conform_to_schema(
        with_contributors(with_maintenance(repos, raw_releases, as_of), contributors),
        REPOS,
    )


def score_breakdown(
    raw_repos: DataFrame, raw_releases: DataFrame, as_of: datetime
) -> DataFrame:
    """Return one row per repository and score term, with the term's value, points earned and points missed."""
    scored_df = scored_repos(
        raw_repos,
        raw_releases,
        as_of,
        ["id", *(MOMENTUM_WEIGHTS | MAINTENANCE_WEIGHTS)],
    )
    terms = [
        struct(lit(score), lit(term), lit(weight), col(term).alias("term_value"))
        for score, weights in (
            ("momentum", MOMENTUM_WEIGHTS),
            ("maintenance", MAINTENANCE_WEIGHTS),
        )
        for term, weight in weights.items()
    ]
    breakdown_df = scored_df.select(
        "id", inline(array(*terms)).alias("score", "term", "weight", "term_value")
    )
    return breakdown_df.selectExpr(
        "*",
        "weight * term_value AS points",
        "weight * (1 - term_value) AS points_missed",
    )


def momentum_by_language(raw_repos: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each repository's momentum score and rank (``position``) within its language."""
    repos = with_activity(clean_repos(raw_repos), as_of).withColumn(
        "language_key", scores.language_key()
    )
    scored_df = momentum(repos, within=["language_key"]).selectExpr(
        "id", "language_key", "population AS peers", "momentum_score"
    )
    return with_ranks(
        scored_df,
        {"position": [descending_key("momentum_score"), "id"]},
        within=["language_key"],
    )


def momentum_change(
    raw_repos: DataFrame, as_of: datetime, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compare momentum at ``as_of`` and ``as_of - lookback``, using only the fetches available at each time."""

    def build_snapshot(cutoff: datetime, period: str) -> DataFrame:
        repos = clean_repos(raw_repos.filter(col("fetched_at") <= time_literal(cutoff)))
        return with_activity(repos, cutoff).withColumn("period", lit(period))

    snapshots_df = build_snapshot(as_of, "momentum_now").unionByName(
        build_snapshot(as_of - lookback, "momentum_before")
    )
    period_scores = [
        F.max(when(col("period") == period, col("momentum_score"))).alias(period)
        for period in ("momentum_now", "momentum_before")
    ]
    pivoted_df = (
        momentum(snapshots_df, within=["period"]).groupBy("id").agg(*period_scores)
    )
    return pivoted_df.withColumn(
        "momentum_change", col("momentum_now") - col("momentum_before")
    )
