"""Reference DuckDB SQL for the dashboard views, used in tests to validate the Spark results."""

from repotide.dashboard.queries import EXAMPLE_NAMES, EXAMPLE_TERMS
from repotide.plans.sql import (
    CATEGORIZED_REPOS,
    CLEAN_REPOS,
    CURRENT_CONTRIBUTORS,
    REPOS_TABLE,
)

_LIST_COLUMNS = "id, full_name, category, stars, forks, momentum_score, maintenance_score, days_since_push"

CATEGORY_BREAKDOWN = f"""
SELECT category, count(*) AS repos, 100 * count(*) / sum(count(*)) OVER () AS "percent",
    row_number() OVER (ORDER BY count(*) DESC, category)::INT AS position,
    row_number() OVER (ORDER BY category)::INT AS name_position
FROM ({CATEGORIZED_REPOS}) GROUP BY category"""

CATEGORY_REPOS = f"""
SELECT row_number() OVER (ORDER BY stars DESC, id) AS position, {_LIST_COLUMNS}
FROM ({REPOS_TABLE}) WHERE category IN ('Computer Vision', 'NLP')"""

LEADERBOARD = f"""
SELECT row_number() OVER (ORDER BY stars DESC, id) AS position, {_LIST_COLUMNS},
    row_number() OVER (ORDER BY momentum_score DESC, id) AS momentum_position,
    row_number() OVER (ORDER BY maintenance_score DESC, id) AS maintenance_position
FROM ({REPOS_TABLE})"""

RISING_STARS = f"""
SELECT row_number() OVER (ORDER BY momentum_score DESC, id)::INT AS position,
    id, full_name, category, stars, momentum_score, repo_age_days, stars_per_day, days_since_push
FROM ({REPOS_TABLE}) WHERE repo_age_days <= 90 QUALIFY position <= 20"""

MOMENTUM_SCATTER = f"""
SELECT age_limit::INT AS age_limit,
    row_number() OVER (PARTITION BY age_limit ORDER BY momentum_score DESC, id)::INT AS position,
    id, full_name, category, stars, momentum_score, stars_per_day
FROM ({REPOS_TABLE}) JOIN unnest(range(7, 365, 7) || [90]) AS limits(age_limit) ON repo_age_days <= age_limit
QUALIFY position <= 50"""

SEARCH_BY_NAME = f"""
SELECT term, row_number() OVER (PARTITION BY term ORDER BY stars DESC, id) AS position, id, full_name, stars
FROM ({CLEAN_REPOS}) JOIN unnest({list(EXAMPLE_TERMS)}) AS terms(term) ON contains(lower(full_name), lower(term))"""

LOOKUP_BY_NAME = f"""
SELECT * FROM ({REPOS_TABLE}) WHERE full_name IN {EXAMPLE_NAMES}
QUALIFY row_number() OVER (PARTITION BY full_name ORDER BY id) = 1"""

COMPARE_REPOS = f"""
SELECT list_position({list(EXAMPLE_NAMES)}, full_name) AS slot, id, full_name, category, stars, momentum_score,
    CASE WHEN description = '' THEN 'N/A' WHEN length(description) > 200 THEN left(description, 200) || '…'
    ELSE description END AS summary
FROM ({LOOKUP_BY_NAME}) WHERE slot <= 4"""

TOP_CONTRIBUTORS = f"""
SELECT repo_id, row_number() OVER (PARTITION BY repo_id ORDER BY contributions DESC NULLS LAST, login)::INT AS position,
    login, contributions
FROM ({CURRENT_CONTRIBUTORS}) QUALIFY position <= 10"""

REPO_DETAIL = f"""
SELECT id, 'https://github.com/' || full_name AS url, coalesce(nullif(description, ''), 'N/A') AS description_text,
    coalesce(nullif(license, ''), 'N/A') AS license_text, nullif(homepage, '') AS homepage,
    nullif(array_to_string(['`' || topic || '`' FOR topic IN topics IF topic IS NOT NULL], ' '), '') AS topic_badges,
    printf('%,d', stars) AS stars_text, printf('%,d', forks) AS forks_text,
    printf('%,d', open_issues) AS open_issues_text, printf('%.3f', momentum_score::DOUBLE) AS momentum_text,
    printf('%.3f', maintenance_score::DOUBLE) AS maintenance_text,
    printf('%.2f', stars_per_day::DOUBLE) AS stars_per_day_text, if(is_archived, 'Yes', 'No') AS archived_text,
    contributor_count, release_count, coalesce(top_logins, []) AS top_logins
FROM ({REPOS_TABLE})
LEFT JOIN (SELECT repo_id AS id, list(login ORDER BY position) AS top_logins FROM ({TOP_CONTRIBUTORS}) GROUP BY ALL)
USING (id)"""
