"""Reference cleaning, scoring and data quality queries in DuckDB SQL, over views named after the input tables.

The tests compare the Spark results against these queries, which are written for clarity rather than scale.
"""

from repotide.domain import AS_OF, CATEGORY_TOPICS

NOW = f"TIMESTAMP '{AS_OF}'"
USABLE = "is_fork = false AND full_name IS NOT NULL AND created_at IS NOT NULL"
_TOPIC_MAP = ", ".join(
    f"('{topic}', '{label}')"
    for label, topics in CATEGORY_TOPICS.items()
    for topic in topics
)


def latest_fetch_sql(source: str, key: str = "id", where: str = "true") -> str:
    """Build a query that selects the latest row for each key by ``fetched_at``."""
    return f"""SELECT * FROM {source} WHERE {where}
               QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY fetched_at DESC) = 1"""


def _cleaned_sql(source: str) -> str:
    return f"""
    SELECT * REPLACE (
        coalesce(stars, 0) AS stars, coalesce(forks, 0) AS forks, coalesce(open_issues, 0) AS open_issues,
        coalesce(watchers, 0) AS watchers, coalesce(size_kb, 0) AS size_kb, coalesce(description, '') AS description,
        coalesce(readme_content, '') AS readme_content, coalesce(topics, []) AS topics)
    FROM ({latest_fetch_sql(source, where=USABLE)})"""


def categorised_sql(source: str) -> str:
    """Build a query that cleans the raw repositories in ``source`` and assigns each a category."""
    return f"""
    WITH cleaned AS ({_cleaned_sql(source)}),
    listed AS (SELECT id, unnest(topics) AS topic, generate_subscripts(topics, 1) AS place FROM cleaned),
    matched AS (
        SELECT id, arg_min(topic, place) AS matched_topic, arg_min(label, place) AS label
        FROM listed JOIN (VALUES {_TOPIC_MAP}) AS topic_map(topic, label) USING (topic) GROUP BY id)
    SELECT cleaned.*, matched_topic, coalesce(label, 'Other AI') AS category
    FROM cleaned LEFT JOIN matched USING (id)"""


def _scored_sql(source: str = "raw_repos", as_of: str = NOW, peers: str = "") -> str:
    return f"""
    WITH measured AS (
        SELECT repos.*, latest_release_date,
            coalesce(release_count, 0)::INT AS release_count,
            coalesce(contributor_count, 0)::INT AS contributor_count,
            greatest(date_sub('day', created_at, {as_of}), 1)::INT AS repo_age_days,
            coalesce(date_sub('day', pushed_at, {as_of}), 9999)::INT AS days_since_push,
            date_sub('day', latest_release_date, {as_of})::INT AS days_since_release,
            stars::DOUBLE / repo_age_days AS stars_per_day,
            CASE WHEN stars > 0 THEN forks::DOUBLE / stars ELSE 0 END AS fork_to_star_ratio,
            coalesce(lower(language), 'unknown') AS language_key
        FROM ({categorised_sql(source)}) AS repos
        LEFT JOIN ({RELEASE_INFO}) USING (id) LEFT JOIN ({CONTRIBUTOR_COUNTS}) USING (id)),
    ranked AS (
        SELECT *, count(*) OVER ({peers}) AS population,
            row_number() OVER ({peers} ORDER BY stars_per_day, id) AS stars_per_day_rank,
            row_number() OVER ({peers} ORDER BY fork_to_star_ratio, id) AS fork_ratio_rank,
            row_number() OVER ({peers} ORDER BY open_issues, id) AS open_issues_rank
        FROM measured),
    terms AS (
        SELECT *, stars_per_day_rank / population AS stars_share, fork_ratio_rank / population AS fork_share,
            open_issues_rank / population AS issues_share,
            1 - least(greatest(days_since_push, 0), 365)::DOUBLE / 365 AS push,
            CASE WHEN days_since_release < 90 THEN 1 ELSE 0 END::DOUBLE AS recent_release,
            CASE WHEN stars > 0 THEN 1 - least(greatest(open_issues::DOUBLE / stars, 0), 1) ELSE 0.5 END AS issue_health
        FROM ranked)
    SELECT *,
        round_even((0.40 * stars_share + 0.30 * push + 0.15 * fork_share + 0.15 * issues_share) * 10000, 0) / 10000
            AS momentum_score,
        round_even((0.50 * push + 0.30 * recent_release + 0.20 * issue_health) * 10000, 0) / 10000 AS maintenance_score
    FROM terms"""


def repos_table_sql(source: str) -> str:
    """Build a query that derives the stored ``repos`` table from the raw rows in ``source``."""
    return f"""
    SELECT id, full_name, owner, name, description, language, stars, forks, open_issues, watchers, topics, license,
        homepage, created_at, pushed_at, fetched_at, repo_age_days, days_since_push,
        stars_per_day::FLOAT AS stars_per_day, fork_to_star_ratio::FLOAT AS fork_to_star_ratio, contributor_count,
        release_count, latest_release_date, days_since_release, momentum_score::FLOAT AS momentum_score,
        maintenance_score::FLOAT AS maintenance_score, category, is_archived, readme_content
    FROM ({_scored_sql(source)})"""


CURRENT_REPOS = latest_fetch_sql("raw_repos")
CURRENT_RELEASES = latest_fetch_sql("raw_releases")
CURRENT_CONTRIBUTORS = latest_fetch_sql("raw_contributors", "repo_id, login")
MEMBERSHIPS = "SELECT DISTINCT repo_id, login FROM raw_contributors WHERE NOT ends_with(login, '[bot]')"
COMMIT_TOTALS = f"SELECT * FROM ({CURRENT_CONTRIBUTORS}) WHERE contributions > 0 AND NOT ends_with(login, '[bot]')"

CONTRIBUTOR_COUNTS = """
SELECT repo_id AS id, count(DISTINCT login)::INT AS contributor_count FROM raw_contributors GROUP BY repo_id"""

RELEASE_INFO = f"""
SELECT repo_id AS id, count(*)::INT AS release_count, max(published_at) AS latest_release_date
FROM ({CURRENT_RELEASES}) GROUP BY repo_id"""

CLEAN_REPOS = _cleaned_sql("raw_repos")
CATEGORIZED_REPOS = categorised_sql("raw_repos")
SCORED_REPOS = _scored_sql()
REPOS_TABLE = repos_table_sql("raw_repos")

REPO_CATEGORIES = f"SELECT id, matched_topic, category FROM ({CATEGORIZED_REPOS})"

REPO_METRICS = f"""
SELECT id, repo_age_days, days_since_push, stars_per_day, fork_to_star_ratio, contributor_count, release_count,
    latest_release_date, days_since_release
FROM ({SCORED_REPOS})"""

MOMENTUM_RANKS = f"SELECT id, stars_per_day_rank, fork_ratio_rank, open_issues_rank, population FROM ({SCORED_REPOS})"

SCORE_REPOS = f"SELECT id, full_name, stars, momentum_score, maintenance_score, category FROM ({SCORED_REPOS})"

SCORE_BREAKDOWN = f"""
SELECT id, score, term, weight::DOUBLE AS weight, term_value, weight * term_value AS points,
    weight * (1 - term_value) AS points_missed
FROM ({SCORED_REPOS}), LATERAL (VALUES
    ('momentum', 'stars_share', 0.40, stars_share), ('momentum', 'push', 0.30, push),
    ('momentum', 'fork_share', 0.15, fork_share), ('momentum', 'issues_share', 0.15, issues_share),
    ('maintenance', 'push', 0.50, push), ('maintenance', 'recent_release', 0.30, recent_release),
    ('maintenance', 'issue_health', 0.20, issue_health)) AS terms(score, term, weight, term_value)"""

MOMENTUM_BY_LANGUAGE = f"""
SELECT id, language_key, population AS peers, momentum_score,
    row_number() OVER (PARTITION BY language_key ORDER BY momentum_score DESC, id) AS position
FROM ({_scored_sql(peers="PARTITION BY language_key")})"""

_WEEK_AGO = f"({NOW} - INTERVAL 7 DAYS)"

WEEKLY_MOMENTUM_CHANGE = f"""
SELECT id, later.momentum_score AS momentum_now, earlier.momentum_score AS momentum_before,
    momentum_now - momentum_before AS momentum_change
FROM ({_scored_sql(f"(FROM raw_repos WHERE fetched_at <= {NOW})")}) AS later
LEFT JOIN ({_scored_sql(f"(FROM raw_repos WHERE fetched_at <= {_WEEK_AGO})", _WEEK_AGO)}) AS earlier USING (id)"""

CLEANING_REPORT = f"""
WITH judged AS (
    SELECT id, CASE WHEN is_fork THEN 'fork' WHEN is_fork IS NULL THEN 'fork_unknown'
        WHEN full_name IS NULL THEN 'no_full_name' WHEN created_at IS NULL THEN 'no_created_at'
        WHEN row_number() OVER fetches = 1 THEN 'kept' WHEN rank() OVER fetches = 1 THEN 'repeated'
        ELSE 'superseded' END AS outcome
    FROM raw_repos WINDOW fetches AS (PARTITION BY id, {USABLE} ORDER BY fetched_at DESC))
SELECT outcome, count(id) AS row_count, count(DISTINCT id) AS repos,
    count(DISTINCT id) FILTER (id NOT IN (SELECT id FROM judged WHERE outcome = 'kept')) AS lost_repos
FROM unnest(['fork', 'fork_unknown', 'no_full_name', 'no_created_at', 'kept', 'repeated', 'superseded']) AS o(outcome)
LEFT JOIN judged USING (outcome) GROUP BY outcome"""

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN earlier.{column} IS DISTINCT FROM later.{column} THEN '{column}' END"
    for column in (
        "forks",
        "full_name",
        "is_archived",
        "license",
        "open_issues",
        "stars",
        "topics",
    )
)

REFRESH_CHANGES = f"""
SELECT id, CASE WHEN earlier.id IS NULL THEN 'added' WHEN later.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN [c FOR c IN [{_CHANGED_COLUMN_EXPRS}] IF c IS NOT NULL] ELSE [] END AS changed_columns,
    earlier.stars AS stars_before, later.stars AS stars_after
FROM (FROM ({latest_fetch_sql("raw_repos", where=f"fetched_at <= {_WEEK_AGO}")}) WHERE {USABLE}) AS earlier
FULL JOIN (FROM ({latest_fetch_sql("raw_repos", where=f"fetched_at <= {NOW}")}) WHERE {USABLE}) AS later USING (id)
WHERE change != 'changed' OR len(changed_columns) > 0"""

ORPHAN_REPORT = f"""
WITH ids AS (
    SELECT 'raw_contributors' AS table_name, repo_id FROM raw_contributors
    UNION ALL SELECT 'raw_releases', repo_id FROM raw_releases
    UNION ALL SELECT 'repo_snapshots', repo_id FROM repo_snapshots
    UNION ALL SELECT 'package_downloads', repo_id FROM package_downloads),
linked AS (
    SELECT *, CASE WHEN repo_id IS NULL THEN 'no_id' WHEN repo_id NOT IN (SELECT id FROM raw_repos) THEN 'unknown'
        WHEN repo_id IN (SELECT id FROM raw_repos WHERE {USABLE}) THEN 'matched' ELSE 'dropped' END AS link
    FROM ids)
SELECT table_name, link, count(*) AS row_count, count(DISTINCT repo_id) AS repos,
    count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS row_share
FROM linked GROUP BY table_name, link"""

NAME_COLLISIONS = f"""
SELECT full_name, id, stars, fetched_at, row_number() OVER (PARTITION BY full_name ORDER BY id) AS position,
    count(*) OVER (PARTITION BY full_name) AS namesakes
FROM ({CLEAN_REPOS}) QUALIFY position > 1"""

_TABLE_CONSTRAINTS = {
    "raw_repos": ("id", ["id", "full_name", "fetched_at"]),
    "raw_contributors": ("repo_id,login", ["repo_id", "login", "fetched_at"]),
    "raw_releases": ("id", ["id", "repo_id", "fetched_at"]),
    "repo_snapshots": ("repo_id,snapshot_date", ["repo_id", "snapshot_date"]),
}
_KEY_CHECKS = [
    f"SELECT '{table}', 'key', '{key}', count(*), count(*) - count(DISTINCT row({key})) FROM {table}"
    for table, (key, _) in _TABLE_CONSTRAINTS.items()
]
_NULL_CHECKS = [
    f"SELECT '{table}', 'not_null', '{column}', count(*), count(*) - count({column}) FROM {table}"
    for table, (_, required_columns) in _TABLE_CONSTRAINTS.items()
    for column in required_columns
]

CHECK_CONTRACT = f"""
SELECT *, violations = 0 AS passed
FROM ({" UNION ALL ".join(_KEY_CHECKS + _NULL_CHECKS)})
    AS checks(table_name, rule, column_names, checked_rows, violations)"""
