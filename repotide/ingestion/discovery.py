"""Select repositories to track: the most starred per seed topic and the fastest-growing new ones.

Each function takes a candidate pool with one row per repository in the raw schema.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    arrays_overlap,
    col,
    desc,
    explode,
    expr,
    greatest,
    lit,
    lower,
    to_date,
)

from repotide import domain
from repotide.functions.scores import age_days
from repotide.functions.times import utc_date, whole_days_since
from repotide.operators.lineage import checkpoint
from repotide.operators.ordering import (
    first_per_group,
    descending_key,
    top,
    top_per_group,
    with_ranks,
)

# The only columns required for selection.
POOL_COLUMNS = ("id", "language", "topics", "stars", "created_at")


@dataclass(frozen=True)
class SearchConfig:
    """Search filters and result limits."""

    language: str = domain.SEED_LANGUAGE
    topics: tuple[str, ...] = domain.SEED_TOPICS
    per_topic: int = domain.TOP_PER_TOPIC
    rising_lookback_days: int = domain.RISING_LOOKBACK_DAYS
    rising_per_topic: int = domain.RISING_PER_TOPIC
    rising_total: int = domain.RISING_TOTAL

    def __post_init__(self) -> None:
        if not self.topics or self.per_topic < 1:
            raise ValueError(
                "A search needs at least one topic and must keep at least one repository per topic."
            )


def _filter_matching_repos(pool: DataFrame, search: SearchConfig) -> DataFrame:
    """Filter to repositories matching the language (case-insensitive) and at least one seed topic (exact match)."""
    has_seed_topic = arrays_overlap("topics", lit(list(search.topics)))
    return pool.filter(
        (lower("language") == lower(lit(search.language))) & has_seed_topic
    )


def _most_starred(pool: DataFrame, search: SearchConfig, per_topic: int) -> DataFrame:
    """Return the top matches per seed topic. ``is_first`` flags each repository's lowest ``seed_order``."""
    seed_topics = lit(list(search.topics))
    matches = _filter_matching_repos(pool, search).fillna({"stars": 0})
    matches = matches.withColumn(
        "topic", explode(array_intersect(seed_topics, "topics"))
    )
    return (
        top_per_group(matches, ["topic"], [desc("stars"), "id"], per_topic)
        .withColumn("seed_order", array_position(seed_topics, col("topic")))
        .withColumn(
            "is_first",
            col("seed_order") == F.min("seed_order").over(Window.partitionBy("id")),
        )
    )


def top_repos(pool: DataFrame, search: SearchConfig) -> DataFrame:
    """Return the most starred repositories per topic. ``is_first`` flags the first topic that selects each one."""
    return _most_starred(pool, search, search.per_topic)


def rising_repos(pool: DataFrame, search: SearchConfig, as_of: datetime) -> DataFrame:
    """Return the top recently created repositories by stars per day (``proxy_score``), each under its first topic."""
    recent_repos = pool.filter(
        to_date("created_at")
        > utc_date(as_of) - timedelta(days=search.rising_lookback_days)
    )
    candidates = (
        _most_starred(recent_repos, search, search.rising_per_topic)
        .filter("is_first")
        .withColumn("age_days", age_days(as_of))
        .withColumn("proxy_score", col("stars") / col("age_days"))
    )
    return top(
        candidates,
        [desc("proxy_score"), "seed_order", desc("stars"), "id"],
        search.rising_total,
    )


def select_batch(pool: DataFrame, search: SearchConfig, as_of: datetime) -> DataFrame:
    """Select the rows to ingest in one run, with the search pass (``source``) and ``topic`` that selected each.

    The rising list is limited before deduplication, and the top list takes precedence where they overlap. Both passes
    read one checkpoint of the matching rows, so ``pool`` should have few columns beyond :data:`POOL_COLUMNS`.
    """
    matches = checkpoint(_filter_matching_repos(pool, search))
    top_starred = (
        top_repos(matches, search)
        .filter("is_first")
        .selectExpr(*pool.columns, "'top' AS source", "topic")
    )
    rising = rising_repos(matches, search, as_of).selectExpr(
        *pool.columns, "'rising' AS source", "topic"
    )
    return first_per_group(top_starred.union(rising), ["id"], [col("source") != "top"])


def refetch_queue(repos: DataFrame, as_of: datetime, stale_days: int) -> DataFrame:
    """Rank cleaned, unarchived repositories not fetched for at least ``stale_days`` by descending ``stars_missed``.

    A repository that drops out of the search results is still scored on its last fetch. ``stars_missed`` estimates the
    stars gained since, using the average growth rate between its creation and that fetch.
    """
    days_since_fetch = col("days_unseen")
    stale_repos = (
        repos.withColumn("days_unseen", whole_days_since("fetched_at", as_of))
        .filter((days_since_fetch >= stale_days) & expr("is_archived IS NOT TRUE"))
        .withColumn(
            "stars_missed",
            col("stars")
            / greatest(age_days(as_of) - days_since_fetch, lit(1))
            * days_since_fetch,
        )
        .select("id", "full_name", "stars", "days_unseen", "stars_missed")
    )
    return with_ranks(stale_repos, {"position": [descending_key("stars_missed"), "id"]})
