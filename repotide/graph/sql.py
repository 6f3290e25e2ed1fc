"""Reference DuckDB SQL for the only non-iterative graph query, used in tests to validate the Spark result."""

from repotide.plans.sql import MEMBERSHIPS

RELATED_REPOS = f"""
WITH links AS (SELECT *, count(*) OVER (PARTITION BY repo_id) AS people FROM ({MEMBERSHIPS})),
pairs AS (
    SELECT a.repo_id, b.repo_id AS related_id, count(*) AS shared_people,
        count(*) / (a.people + b.people - count(*)) AS similarity
    FROM links AS a JOIN links AS b ON a.login = b.login AND a.repo_id != b.repo_id
    GROUP BY a.repo_id, b.repo_id, a.people, b.people HAVING count(*) >= 2)
SELECT repo_id,
    row_number() OVER (PARTITION BY repo_id ORDER BY similarity DESC, shared_people DESC, related_id)::INT AS position,
    related_id, shared_people, similarity
FROM pairs QUALIFY position <= 5"""
