"""Per-repository dashboard views: comparison cards, detail cards and READMEs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    desc_nulls_last,
    lit,
    nullif,
    octet_length,
    posexplode,
    sort_array,
    struct,
    when,
)

from repotide.domain import PAGE_URL, RAW_FILE_URL
from repotide.functions import text
from repotide.functions.constants import constant
from repotide.operators.joins import filter_by_keys
from repotide.operators.lineage import checkpoint_and_count
from repotide.operators.ordering import first_per_group, top_per_group
from repotide.plans.cleaning import current_contributors

MAX_COMPARED_REPOS = 4
SUMMARY_LENGTH = 200
TOP_CONTRIBUTORS_LIMIT = 10

# Match Markdown and HTML images with a non-HTTP(S) target. The base URL is inserted between ``head`` and ``tail``.
_RELATIVE_IMAGES = (
    r"(?<head>!\[[^\]]*+\]\()(?!https?://)(?<tail>[^)]++\))",
    r'(?<head><img[^>]*?(?<![\p{L}\p{N}_])src=")(?!https?://)(?<tail>[^"]++")',
)

# Detail card fields as (output column, source column, formatter).
_CARD_FIELDS = (
    ("url", "full_name", lambda name: concat(lit(PAGE_URL), name)),
    ("description_text", "description", text.or_not_available),
    ("license_text", "license", text.or_not_available),
    ("homepage", "homepage", lambda url: nullif(url, lit(""))),
    ("topic_badges", "topics", text.badges),
    ("stars_text", "stars", text.with_thousands),
    ("forks_text", "forks", text.with_thousands),
    ("open_issues_text", "open_issues", text.with_thousands),
    ("momentum_text", "momentum_score", partial(text.with_decimals, places=3)),
    ("maintenance_text", "maintenance_score", partial(text.with_decimals, places=3)),
    ("stars_per_day_text", "stars_per_day", partial(text.with_decimals, places=2)),
    ("archived_text", "is_archived", lambda flag: when(flag, "Yes").otherwise("No")),
    ("contributor_count", "contributor_count", lambda count: count),
    ("release_count", "release_count", lambda count: count),
)

# Metrics shown unformatted next to the detail card on a repository's page.
_DETAIL_METRICS = (
    "repo_age_days",
    "days_since_push",
    "days_since_release",
    "fork_to_star_ratio",
)


def lookup_by_name(repos: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the full row for each exact ``full_name`` match, keeping the lowest id for duplicate names."""
    return first_per_group(
        repos.filter(col("full_name").isin(*names)), ["full_name"], ["id"]
    )


def compare_repos(repos: DataFrame, names: Sequence[str]) -> DataFrame:
    """Build a comparison card for each of the first four names. An unmatched name leaves its ``slot`` empty."""
    selected_names = list(names)[:MAX_COMPARED_REPOS]
    return (
        lookup_by_name(repos, selected_names)
        .select(
            "*",
            posexplode(constant(selected_names, "array<string>")).alias(
                "index", "pick"
            ),
        )
        .filter("pick = full_name")
        .select(
            (col("index") + 1).alias("slot"),
            "id",
            "full_name",
            text.or_not_available(col("category")).alias("category"),
            "stars",
            "momentum_score",
            text.truncate_for_display(col("description"), SUMMARY_LENGTH).alias(
                "summary"
            ),
        )
    )


def top_contributors(
    raw_contributors: DataFrame, repo_id: int | None = None
) -> DataFrame:
    """Return each repository's top contributors by contribution count, optionally filtered to ``repo_id``."""
    fetch_log = (
        raw_contributors
        if repo_id is None
        else raw_contributors.filter(col("repo_id") == repo_id)
    )
    sort_keys = [desc_nulls_last("contributions"), "login"]
    ranked_contributors = top_per_group(
        current_contributors(fetch_log), ["repo_id"], sort_keys, TOP_CONTRIBUTORS_LIMIT
    )
    return ranked_contributors.select("repo_id", "position", "login", "contributions")


def repo_detail(repos: DataFrame, ranked_contributors: DataFrame) -> DataFrame:
    """Build each repository's detail card with formatted fields and the logins of its :func:`top_contributors`."""
    sorted_contributors = sort_array(collect_list(struct("position", "login")))
    logins = ranked_contributors.groupBy(col("repo_id").alias("id")).agg(
        sorted_contributors.login.alias("top_logins")
    )
    available = set(repos.columns)
    fields = [
        formatter(col(column)).alias(field)
        for field, column, formatter in _CARD_FIELDS
        if column in available
    ]
    top_logins = coalesce("top_logins", array()).alias("top_logins")
    return repos.join(logins, "id", "left").select("id", *fields, top_logins)


def rewrite_readme_links(repos: DataFrame) -> DataFrame:
    """Convert relative image links in each README to absolute URLs and count them in ``links_rewritten``."""
    original = (
        coalesce("readme_content", lit(""))
        if "readme_content" in repos.columns
        else lit("")
    )
    base_url = concat(lit(RAW_FILE_URL), "full_name", lit("/HEAD/"))
    rewritten = original
    for pattern in _RELATIVE_IMAGES:
        rewritten = text.insert_into_matches(rewritten, pattern, base_url)
    # Each rewrite inserts exactly one base URL, so the length difference gives the count without a second regex pass.
    link_count = (octet_length("rewritten") - octet_length(original)) / octet_length(
        base_url
    )
    return repos.withColumn("rewritten", rewritten).select(
        "id",
        col("rewritten").alias("readme_content"),
        link_count.cast("int").alias("links_rewritten"),
    )


def repo_page(
    repos: DataFrame, raw_contributors: DataFrame, names: Sequence[str]
) -> DataFrame:
    """Build the page data for each named repository: metrics, detail card and README.

    ``top_contributions`` holds the contribution counts for ``top_logins``, in the same order.
    """
    matched_repos, repo_count = checkpoint_and_count(lookup_by_name(repos, names))
    ranked_contributors = top_contributors(
        filter_by_keys(
            raw_contributors, matched_repos.selectExpr("id AS repo_id"), repo_count
        )
    )
    metrics = matched_repos.select("id", "full_name", "category", *_DETAIL_METRICS)
    sorted_contributors = sort_array(collect_list(struct("position", "contributions")))
    totals = ranked_contributors.groupBy(col("repo_id").alias("id")).agg(
        sorted_contributors.contributions.alias("top_contributions")
    )
    return (
        metrics.join(repo_detail(matched_repos, ranked_contributors), "id")
        .join(totals, "id", "left")
        .withColumn("top_contributions", coalesce("top_contributions", array()))
        .join(rewrite_readme_links(matched_repos), "id")
    )
