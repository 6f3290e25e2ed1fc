"""Dashboard views computed directly from the raw tables in a data folder.

Callers with a stored ``repos`` table should pass it to the functions in ``lists`` and ``cards`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from repotide.dashboard import cards, lists
from repotide.domain import AS_OF, CATEGORIES
from repotide.operators.validation import with_declared_types
from repotide.plans import cleaning, metrics, scoring
from repotide.schemas import REPOS
from repotide.sources.inputs import Inputs

# Default inputs for the search and comparison views.
EXAMPLE_TERMS = ("LAB", "_v2", ".py", "a%", "")
EXAMPLE_NAMES = (
    "brindlevo/Tessavek",
    "marnoq/fenlith_v2",
    "velmoria-labs/quillorn",
    "oskarune-ml/drovin.py",
    "zelbrook-ai/ondrassa",
)


def _with_momentum(data: Inputs, as_of: datetime) -> DataFrame:
    repos = metrics.with_activity(cleaning.categorised_repos(data.raw_repos), as_of)
    return with_declared_types(
        scoring.with_momentum(repos, lists.RISING_COLUMNS), REPOS
    )


def _with_both_scores(data: Inputs, as_of: datetime) -> DataFrame:
    scored = scoring.scored_repos(
        data.raw_repos, data.raw_releases, as_of, lists.LIST_COLUMNS
    )
    return with_declared_types(scored, REPOS)


def _lookup_scored_repos(
    data: Inputs, as_of: datetime, names: Sequence[str]
) -> DataFrame:
    return scoring.named_repos(
        data.raw_repos, data.raw_contributors, data.raw_releases, as_of, names
    )


def category_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's repository count and percentage of the total."""
    return lists.category_breakdown(
        cleaning.categorised_repos(Inputs(spark, data_dir).raw_repos)
    )


def category_repos(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    selection: Sequence[str] = lists.DEFAULT_SELECTION,
) -> DataFrame:
    """Rank repositories in the selected categories by stars. An empty selection returns all repositories."""
    return lists.category_repos(
        _with_both_scores(Inputs(spark, data_dir), as_of), selection
    )


def leaderboard(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    ticked: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Rank repositories in the selected categories by stars and by each score. An empty selection returns no rows."""
    return lists.leaderboard(_with_both_scores(Inputs(spark, data_dir), as_of), ticked)


def rising_stars(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    age_limit: int = lists.DEFAULT_AGE_LIMIT,
) -> DataFrame:
    """Return the top 20 repositories by momentum among those within the age limit."""
    return lists.rising_stars(_with_momentum(Inputs(spark, data_dir), as_of), age_limit)


def momentum_scatter(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 50 points of the stars vs. momentum scatter plot for each age slider value."""
    return lists.momentum_scatter(_with_momentum(Inputs(spark, data_dir), as_of))


def search_by_name(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = EXAMPLE_TERMS
) -> DataFrame:
    """Return repositories whose owner or name contains a search term (case-insensitive), ranked by stars."""
    return lists.search_by_name(
        cleaning.clean_repos(Inputs(spark, data_dir).raw_repos), terms
    )


def lookup_by_name(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    names: Sequence[str] = EXAMPLE_NAMES,
) -> DataFrame:
    """Return the full scored row for each repository matched by exact name."""
    return cards.lookup_by_name(
        _lookup_scored_repos(Inputs(spark, data_dir), as_of, names), names
    )


def compare_repos(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    names: Sequence[str] = EXAMPLE_NAMES,
) -> DataFrame:
    """Compare up to four repositories side by side, in the order given."""
    return cards.compare_repos(
        _lookup_scored_repos(Inputs(spark, data_dir), as_of, names), names
    )


def repo_detail(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Build each repository's detail card: formatted fields, URL and top contributors."""
    data = Inputs(spark, data_dir)
    repos = scoring.repos_table(
        data.raw_repos, data.raw_contributors, data.raw_releases, as_of
    )
    return cards.repo_detail(repos, cards.top_contributors(data.raw_contributors))


def repo_page(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    names: Sequence[str] = EXAMPLE_NAMES,
) -> DataFrame:
    """Build the page data for each repository matched by exact name: metrics, detail card and README."""
    data = Inputs(spark, data_dir)
    return cards.repo_page(
        _lookup_scored_repos(data, as_of, names), data.raw_contributors, names
    )


def top_contributors(
    spark: SparkSession, data_dir: str, repo_id: int | None = None
) -> DataFrame:
    """Return the top ten contributors per repository, optionally filtered to a single repository."""
    return cards.top_contributors(Inputs(spark, data_dir).raw_contributors, repo_id)


def rewrite_readme_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert relative image links to absolute URLs so that each README renders outside its repository."""
    return cards.rewrite_readme_links(
        cleaning.clean_repos(Inputs(spark, data_dir).raw_repos)
    )
