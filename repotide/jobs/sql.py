"""DuckDB reference queries that the tests use to verify each batch job's output in a new store."""

from repotide.analytics.sql import HOT_STREAKS
from repotide.dashboard import sql as views
from repotide.ingestion.sql import ATTACH_READMES, LATEST_RESULTS, SELECT_INGEST_BATCH
from repotide.plans.sql import (
    CLEAN_REPOS,
    CURRENT_REPOS,
    NOW,
    REPOS_TABLE,
    USABLE,
    latest_fetch_sql,
    repos_table_sql,
)

INGEST_REPOS = f"""
WITH batch AS (
    SELECT landed.* EXCLUDE (response_id, item_pos) REPLACE ({NOW} AS fetched_at), readme_content
    FROM ({LATEST_RESULTS}) AS landed JOIN ({ATTACH_READMES}) USING (id)
    WHERE id IN (SELECT id FROM ({SELECT_INGEST_BATCH})))
SELECT * FROM ({CURRENT_REPOS}) WHERE id NOT IN (SELECT id FROM batch) UNION ALL BY NAME SELECT * FROM batch"""

DAILY_RUN = repos_table_sql(f"({INGEST_REPOS})")

BUILD_REPOS_TABLE = REPOS_TABLE

EXPORT_AND_LOAD_REPOS = f"""
SELECT situation, source, count(id) AS repos, coalesce(sum(stars), 0)::BIGINT AS total_stars,
    coalesce(sum(len(topics)), 0)::BIGINT AS topic_entries,
    coalesce(sum(length(readme_content)), 0)::BIGINT AS readme_chars, count(latest_release_date) AS with_release,
    coalesce(sum(momentum_score::DOUBLE), 0) AS momentum_sum
FROM (VALUES ('both', 'store'), ('export_only', 'export'), ('neither', 'none')) AS situations(situation, source)
LEFT JOIN ({REPOS_TABLE}) ON source != 'none' GROUP BY ALL"""

PUBLISH_DASHBOARD = f"""
SELECT 'category_breakdown' AS view_name, count(*) AS row_count FROM ({views.CATEGORY_BREAKDOWN})
UNION ALL SELECT 'category_repos', count(*) FROM ({views.CATEGORY_REPOS})
UNION ALL SELECT 'leaderboard', count(*) FROM ({views.LEADERBOARD})
UNION ALL SELECT 'rising_stars', count(*) FROM ({views.RISING_STARS})
UNION ALL SELECT 'momentum_scatter', count(*) FROM ({views.MOMENTUM_SCATTER})
UNION ALL SELECT 'repo_detail', count(*) FROM ({views.REPO_DETAIL})
UNION ALL SELECT 'top_contributors', count(*) FROM ({views.TOP_CONTRIBUTORS})
UNION ALL SELECT 'rewrite_readme_links', count(*) FROM ({CLEAN_REPOS})"""

UPSERT_RAW_REPOS = f"""
WITH stored AS ({latest_fetch_sql("raw_repos", where=f"fetched_at < {NOW} - INTERVAL 1 DAY")}),
batch AS ({latest_fetch_sql("raw_repos", where=f"fetched_at >= {NOW} - INTERVAL 1 DAY")})
SELECT *, if(id IN (SELECT id FROM stored), 'replaced', 'inserted') AS action FROM batch
UNION ALL SELECT *, 'kept' FROM stored ANTI JOIN batch USING (id)"""

MERGE_CONTRIBUTORS = f"""
WITH stored AS ({latest_fetch_sql("raw_contributors", "repo_id, login", f"fetched_at < date_trunc('month', {NOW})")}),
batch AS ({latest_fetch_sql("raw_contributors", "repo_id, login", f"fetched_at >= date_trunc('month', {NOW})")})
SELECT batch.*, if(stored.login IS NULL, 'inserted', 'replaced') AS action,
    stored.contributions AS previous_contributions
FROM batch LEFT JOIN stored USING (repo_id, login)
UNION ALL SELECT *, 'kept', NULL FROM stored ANTI JOIN batch USING (repo_id, login)"""

MERGE_RELEASES = latest_fetch_sql(
    "(SELECT *, min(fetched_at) OVER (PARTITION BY id) AS first_fetched_at FROM raw_releases)"
)

DAILY_SNAPSHOT = f"""
WITH today AS (
    SELECT id AS repo_id, ({NOW})::DATE AS snapshot_date, stars, forks, open_issues, momentum_score, maintenance_score
    FROM ({REPOS_TABLE}))
SELECT * FROM today UNION ALL BY NAME SELECT * FROM repo_snapshots ANTI JOIN today USING (repo_id, snapshot_date)"""

DAILY_COUNTERS = f"""
SELECT id AS repo_id, fetched_at::DATE AS snapshot_date, coalesce(stars, 0) AS stars, coalesce(forks, 0) AS forks,
    coalesce(open_issues, 0) AS open_issues, fetched_at AS last_fetched_at
FROM ({latest_fetch_sql("raw_repos", "id, fetched_at::DATE", USABLE)})"""

BACKFILL_SNAPSHOTS = f"""
SELECT *, 'stored' AS origin FROM repo_snapshots
UNION ALL SELECT * EXCLUDE (last_fetched_at), 'backfilled'
FROM ({DAILY_COUNTERS}) ANTI JOIN repo_snapshots USING (repo_id, snapshot_date)"""

TRENDING_ALERTS = HOT_STREAKS
