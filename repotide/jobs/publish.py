"""Materialise the dashboard views as Parquet so that a front end can read them without Spark."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from repotide.dashboard import cards, lists
from repotide.operators.concurrency import run_concurrently
from repotide.operators.lineage import checkpoint
from repotide.sources.files import write_parquet
from repotide.sources.versions import VersionedFolder, generate_data_folder_name

log = logging.getLogger(__name__)


def publish_views(
    repos: DataFrame, raw_contributors: DataFrame, dashboard_dir: str
) -> dict[str, int]:
    """Write each view of ``repos`` to a folder named after it and return the row count per view.

    The views are independent, so their Spark jobs run concurrently. They replace the previous version atomically, so
    readers never mix two versions of the table. ``current.json`` in ``dashboard_dir`` points to the current version.
    """
    top_contributors = checkpoint(cards.top_contributors(raw_contributors))
    view_builders = {
        "category_breakdown": lambda: lists.category_breakdown(repos),
        "category_repos": lambda: lists.category_repos(repos, lists.DEFAULT_SELECTION),
        "leaderboard": lambda: lists.leaderboard(repos),
        "rising_stars": lambda: lists.rising_stars(repos),
        "momentum_scatter": lambda: lists.momentum_scatter(repos),
        "repo_detail": lambda: cards.repo_detail(repos, top_contributors),
        "top_contributors": lambda: top_contributors,
        "rewrite_readme_links": lambda: cards.rewrite_readme_links(repos),
    }
    dashboard = VersionedFolder(repos.sparkSession, dashboard_dir)
    version = dashboard.current()[0] + 1
    data_folder = generate_data_folder_name(version)

    def write_view(name: str) -> int:
        return write_parquet(
            view_builders[name](), f"{dashboard.data_path(data_folder)}/{name}"
        )

    row_counts = dict(
        zip(
            view_builders,
            run_concurrently(
                repos.sparkSession,
                *(partial(write_view, name) for name in view_builders),
            ),
        )
    )
    dashboard.publish(version, {"data": data_folder, "views": row_counts})
    dashboard.advertise()
    log.info("Published %s to %s", row_counts, dashboard.data_path(data_folder))
    return row_counts


def published_views(spark: SparkSession, dashboard_dir: str) -> dict[str, DataFrame]:
    """Return the latest published views by name, or an empty dict if nothing has been published."""
    dashboard = VersionedFolder(spark, dashboard_dir)
    _, manifest = dashboard.current()
    return {
        name: spark.read.parquet(f"{dashboard.data_path(manifest['data'])}/{name}")
        for name in manifest.get("views", ())
    }
