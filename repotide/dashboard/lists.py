"""Dashboard tables and chart data. Views filter rows *after* scoring, so filters never affect the scores.

Views skip columns missing from the input, for backward compatibility with older schemas. Only ``id``,
``full_name``, ``category`` and ``stars`` are required.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    contains,
    count,
    desc,
    explode,
    lit,
    lower,
)

from repotide.domain import CATEGORIES
from repotide.functions.constants import constant
from repotide.operators.ordering import descending_key, top, top_per_group, with_ranks

# Range, default and step of the age slider on the rising tab, in days.
MIN_AGE_LIMIT = 7
MAX_AGE_LIMIT = 365
DEFAULT_AGE_LIMIT = 90
AGE_LIMITS = tuple(
    sorted({*range(MIN_AGE_LIMIT, MAX_AGE_LIMIT + 1, 7), DEFAULT_AGE_LIMIT})
)

DEFAULT_SELECTION = ("Computer Vision", "NLP")
RISING_ROWS = 20
SCATTER_POINTS = 50

_BASE_COLUMNS = ("id", "full_name", "category", "stars")
LIST_COLUMNS = (
    *_BASE_COLUMNS,
    "forks",
    "momentum_score",
    "maintenance_score",
    "days_since_push",
)
RISING_COLUMNS = (
    *_BASE_COLUMNS,
    "momentum_score",
    "repo_age_days",
    "stars_per_day",
    "days_since_push",
)
_SCATTER_COLUMNS = (*_BASE_COLUMNS, "momentum_score", "stars_per_day")
_SCORE_POSITIONS = {
    "momentum_score": "momentum_position",
    "maintenance_score": "maintenance_position",
}


def category_breakdown(repos: DataFrame) -> DataFrame:
    """Return each category's count and percentage, ranked by count (``position``) and name (``name_position``)."""
    category_counts = (
        repos.filter("category IS NOT NULL")
        .groupBy("category")
        .agg(count("*").alias("repos"))
    )
    # Unpartitioned windows are safe here because there is only one row per category.
    return category_counts.selectExpr(
        "*",
        "100 * repos / sum(repos) OVER () AS percent",
        "row_number() OVER (ORDER BY repos DESC, category) AS position",
        "row_number() OVER (ORDER BY category) AS name_position",
    )


def category_repos(repos: DataFrame, selection: Sequence[str]) -> DataFrame:
    """Rank repositories in the selected categories by stars. An empty selection returns all repositories."""
    selected_repos = (
        repos.filter(col("category").isin(*selection)) if selection else repos
    )
    columns = _existing_columns(repos, LIST_COLUMNS)
    return with_ranks(
        selected_repos.select(*columns), {"position": _descending_order("stars")}
    ).select("position", *columns)


def leaderboard(repos: DataFrame, ticked: Sequence[str] = CATEGORIES) -> DataFrame:
    """Rank repositories in the selected categories by stars and by each score. An empty selection returns no rows."""
    columns = _existing_columns(repos, LIST_COLUMNS)
    selected_repos = repos.filter(col("category").isin(*ticked)).select(*columns)
    score_orderings = {
        _SCORE_POSITIONS[score]: _descending_order(score)
        for score in _existing_columns(repos, _SCORE_POSITIONS)
    }
    return with_ranks(
        selected_repos, {"position": _descending_order("stars"), **score_orderings}
    ).select("position", *columns, *score_orderings)


def rising_stars(repos: DataFrame, age_limit: int = DEFAULT_AGE_LIMIT) -> DataFrame:
    """Return the top repositories by momentum among those at most ``age_limit`` days old."""
    if not MIN_AGE_LIMIT <= age_limit <= MAX_AGE_LIMIT:
        raise ValueError(
            f"The age limit must be from {MIN_AGE_LIMIT} to {MAX_AGE_LIMIT} days, not {age_limit}."
        )
    columns = _existing_columns(repos, RISING_COLUMNS)
    recent_repos = repos.filter(_repo_age_days(repos) <= age_limit).select(*columns)
    return top(recent_repos, _momentum_order(repos), RISING_ROWS).select(
        "position", *columns
    )


def momentum_scatter(
    repos: DataFrame, age_limits: Sequence[int] = AGE_LIMITS
) -> DataFrame:
    """Return the stars vs. momentum scatter plot points for each age limit.

    A repository can be in the top N for an age limit only if it is in the top N of its own age bucket. Taking the
    top N per bucket first means that only those rows are exploded across the larger limits.
    """
    limits = constant(sorted(set(age_limits)), "array<int>")

    def get_applicable_limits(age: Column) -> Column:
        return F.filter(limits, lambda limit: limit >= age)

    columns = _existing_columns(repos, _SCATTER_COLUMNS)
    sort_keys = _momentum_order(repos)
    bucketed_repos = (
        repos.filter(_repo_age_days(repos) <= array_max(limits))
        .dropna(subset=_existing_columns(repos, ["momentum_score"]))
        .select(
            *columns,
            array_min(get_applicable_limits(_repo_age_days(repos))).alias("band"),
        )
    )
    candidates = top_per_group(bucketed_repos, ["band"], sort_keys, SCATTER_POINTS)
    candidates = candidates.select(
        *columns, explode(get_applicable_limits(col("band"))).alias("age_limit")
    )
    return top_per_group(candidates, ["age_limit"], sort_keys, SCATTER_POINTS).select(
        "age_limit", "position", *columns
    )


def search_by_name(repos: DataFrame, terms: Sequence[str]) -> DataFrame:
    """For each search term, return the repositories whose full name contains it, ranked by stars.

    Matching is case-insensitive and literal, so ``%``, ``_`` and ``.`` are not treated as wildcards.
    """
    columns = ["id", "full_name", "stars"]
    matches = (
        repos.withColumn("lower_name", lower("full_name"))
        .withColumn("term", explode(constant(sorted(set(terms)), "array<string>")))
        .filter(contains("lower_name", lower("term")))
        .select("term", *columns)
    )
    return with_ranks(
        matches, {"position": _descending_order("stars")}, within=["term"]
    ).select("term", "position", *columns)


def _existing_columns(repos: DataFrame, columns: Iterable[str]) -> list[str]:
    available = set(repos.columns)
    return [name for name in columns if name in available]


def _descending_order(column: str) -> list[Column | str]:
    return [descending_key(column), "id"]


def _repo_age_days(repos: DataFrame) -> Column:
    """Return the age column, or 0 if it is missing so that every repository passes the age filter."""
    return col("repo_age_days") if "repo_age_days" in repos.columns else lit(0)


def _momentum_order(repos: DataFrame) -> list[Column | str]:
    return [*map(desc, _existing_columns(repos, ["momentum_score"])), "id"]
