"""Train a model on the tables in a data folder and return its predictions.

When ``store_dir`` is given, tables that jobs have written there take precedence over the landed input tables.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from repotide.dashboard import lists
from repotide.domain import AS_OF
from repotide.learning import (
    forecasts,
    inflation,
    profiles,
    recommendations,
    text,
    themes,
)
from repotide.plans import cleaning, metrics, scoring
from repotide.sources.inputs import Inputs
from repotide.sources.tracked import StoreOverlayReader

# The latest cutoffs whose outcomes are fully observed by the last complete day before ``AS_OF``.
_STAR_CUTOFF = AS_OF.date() - timedelta(days=1) - forecasts.STAR_HORIZON
_RELEASE_CUTOFF = datetime.combine(AS_OF.date(), time()) - forecasts.RELEASE_HORIZON


def learn_category_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories from descriptions and READMEs for repositories that cannot be categorised by topic."""
    return text.categories_from_text(
        cleaning.categorised_repos(Inputs(spark, data_dir).raw_repos)
    )


def readme_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract themes from descriptions and READMEs, with their keywords, repositories and gaps in category coverage."""
    return themes.text_themes(
        cleaning.categorised_repos(Inputs(spark, data_dir).raw_repos)
    )


def forecast_star_gain(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = _STAR_CUTOFF,
    store_dir: str | None = None,
) -> DataFrame:
    """Return each tracked repository's predicted and actual star gain for the two weeks after the cutoff."""
    return forecasts.forecast_star_gain(
        StoreOverlayReader(spark, data_dir, store_dir).repo_snapshots, cutoff
    )


def predict_next_release(
    spark: SparkSession, data_dir: str, cutoff: datetime = _RELEASE_CUTOFF
) -> DataFrame:
    """Return each held-out repository's probability of a release within 90 days of the cutoff, and the outcome."""
    return forecasts.predict_next_release(
        cleaning.current_releases(Inputs(spark, data_dir).raw_releases), cutoff
    )


def cluster_repo_health(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Cluster repositories into six profiles by popularity, growth, push recency, team size and release count."""
    data = Inputs(spark, data_dir)
    repos = cleaning.clean_repos(data.raw_repos)
    return profiles.health_profiles(
        metrics.with_metrics(repos, data.raw_contributors, data.raw_releases, as_of)
    )


def recommend_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten repositories to each active contributor, with leave-one-out evaluation."""
    return recommendations.recommend_and_evaluate(
        cleaning.memberships(Inputs(spark, data_dir).raw_contributors)
    )


def detect_inflated_stars(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return repositories with a star burst or purge, flagging those suspected of star inflation."""
    data = StoreOverlayReader(spark, data_dir, store_dir)
    releases = cleaning.current_releases(data.raw_releases)
    return inflation.inflated_stars(
        data.repo_snapshots,
        releases,
        cleaning.current_downloads(data.package_downloads),
    )


def earned_rising_stars(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    age_limit: int = lists.DEFAULT_AGE_LIMIT,
    store_dir: str | None = None,
) -> DataFrame:
    """Rank rising repositories after excluding those flagged for star inflation, so the next best fill the list."""
    repos = metrics.with_activity(
        cleaning.categorised_repos(
            StoreOverlayReader(spark, data_dir, store_dir).raw_repos
        ),
        as_of,
    )
    flagged_ids = (
        detect_inflated_stars(spark, data_dir, store_dir)
        .filter("is_inflated")
        .selectExpr("repo_id AS id")
    )
    unflagged_repos = scoring.with_momentum(repos, lists.RISING_COLUMNS).join(
        flagged_ids, "id", "left_anti"
    )
    return lists.rising_stars(unflagged_repos, age_limit)
