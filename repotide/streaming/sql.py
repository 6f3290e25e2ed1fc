"""Batch equivalents of the streaming queries in plain DuckDB SQL, used by the tests to compute expected results."""

from repotide.ingestion.sql import DECODE_READMES, LATEST_RESULTS, PARSE_SEARCH_PAGES
from repotide.jobs.sql import DAILY_COUNTERS
from repotide.plans.sql import CATEGORIZED_REPOS, CURRENT_RELEASES, CURRENT_REPOS, NOW

STREAM_INGEST_PAGES = f"""
WITH stored AS ({CURRENT_REPOS}),
newer AS (
    SELECT landed.* EXCLUDE (response_id, item_pos), readme_content
    FROM ({LATEST_RESULTS}) AS landed LEFT JOIN stored USING (id)
    WHERE stored.id IS NULL OR stored.fetched_at <= landed.fetched_at)
SELECT * FROM stored ANTI JOIN newer USING (id) UNION ALL BY NAME SELECT * FROM newer"""

STREAM_CATEGORY_COUNTS = f"""
SELECT category, count(*) AS repos, sum(stars)::BIGINT AS stars, count(*) FILTER (is_archived) AS archived_repos
FROM ({CATEGORIZED_REPOS}) GROUP BY category"""

STREAM_RISING_BOARD = f"""
SELECT category, row_number() OVER (PARTITION BY category ORDER BY stars_per_day DESC, id)::INT AS position,
    id, full_name, stars, repo_age_days, stars_per_day
FROM (
    SELECT *, greatest(date_sub('day', created_at, {NOW}), 1)::INT AS repo_age_days,
        stars / repo_age_days AS stars_per_day
    FROM ({CATEGORIZED_REPOS}))
WHERE repo_age_days <= 90 QUALIFY position <= 20"""

STREAM_STAR_ALERTS = """
SELECT *, lag(fetched_at) OVER fetches AS previous_fetched_at, stars::BIGINT - lag(stars) OVER fetches AS star_gain
FROM (SELECT DISTINCT id, fetched_at, stars FROM raw_repos WHERE stars IS NOT NULL)
WINDOW fetches AS (PARTITION BY id ORDER BY fetched_at)
QUALIFY fetched_at <= previous_fetched_at + INTERVAL 14 DAYS
    AND star_gain >= 50 AND 10 * star_gain >= stars - star_gain"""

STREAM_DAILY_SNAPSHOTS = DAILY_COUNTERS

STREAM_RELEASE_ACTIVITY = f"""
SELECT published_at::DATE - days::INT AS window_start, count(*) AS releases,
    count(*) FILTER (is_prerelease) AS prereleases, count(DISTINCT repo_id) AS repos
FROM ({CURRENT_RELEASES}), range(7) AS back(days) WHERE published_at IS NOT NULL GROUP BY ALL"""

STREAM_CRAWL_HEALTH = """
WITH marked AS (
    SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY topic ORDER BY fetched_at) + INTERVAL 30 MINUTES AS is_new
    FROM (SELECT DISTINCT response_id, topic, fetched_at, status FROM search_pages)),
numbered AS (SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY topic ORDER BY fetched_at) AS run FROM marked)
SELECT topic, min(fetched_at) AS run_start, max(fetched_at) AS run_end, count(*) AS responses,
    count(*) FILTER (status = 200) AS succeeded, count(*) FILTER (status IN (403, 429)) AS throttled,
    responses - succeeded - throttled AS failed
FROM numbered GROUP BY topic, run"""

STREAM_README_MATCHES = f"""
SELECT seen.*, readme.response_id AS readme_response_id, readme.fetched_at AS readme_fetched_at,
    length(readme_content)::INT AS readme_chars
FROM (SELECT DISTINCT response_id, id, fetched_at AS seen_at FROM ({PARSE_SEARCH_PAGES})) AS seen
LEFT JOIN ({DECODE_READMES}) AS readme ON repo_id = id AND outcome != 'http_error'
    AND readme.fetched_at BETWEEN seen_at AND seen_at + INTERVAL 60 MINUTES
QUALIFY row_number() OVER (PARTITION BY seen.response_id, id ORDER BY readme.fetched_at, readme.response_id) = 1"""
