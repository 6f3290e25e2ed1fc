"""DuckDB SQL reference implementations of the ingestion queries, used in tests to verify the Spark results."""

from repotide.domain import SEED_TOPICS
from repotide.plans.sql import CLEAN_REPOS, CURRENT_REPOS, NOW

_RESPONSES = """
SELECT DISTINCT *, CASE WHEN status != 200 THEN 'http_error'
    WHEN NOT coalesce(json_valid(body) AND regexp_matches(body, '^\\s*\\{'), false) THEN 'bad_json' END AS fault
FROM search_pages"""

_ITEMS = f"""
SELECT * EXCLUDE (body, items), unnest(items) AS item, generate_subscripts(items, 1)::INT AS item_pos
FROM (SELECT *, json_extract(CASE WHEN fault IS NULL THEN body END, '$.items[*]') AS items FROM ({_RESPONSES}))"""


def _utc(field: str) -> str:
    return f"make_timestamp(epoch_us(try_cast(item ->> '{field}' AS TIMESTAMPTZ))) AS {field}"


PARSE_SEARCH_PAGES = f"""
SELECT response_id, item_pos, (item ->> 'id')::BIGINT AS id, item ->> 'full_name' AS full_name,
    item ->> '$.owner.login' AS owner, item ->> 'name' AS name,
    left(coalesce(item ->> 'description', ''), 4000) AS description, item ->> 'language' AS language,
    coalesce((item ->> 'stargazers_count')::INT, 0) AS stars, coalesce((item ->> 'forks_count')::INT, 0) AS forks,
    coalesce((item ->> 'open_issues_count')::INT, 0) AS open_issues,
    coalesce((item ->> 'watchers_count')::INT, 0) AS watchers, coalesce((item ->> 'size')::INT, 0) AS size_kb,
    {_utc("created_at")}, {_utc("updated_at")}, {_utc("pushed_at")}, fetched_at,
    coalesce((item -> 'topics')::VARCHAR[], []) AS topics, item ->> '$.license.spdx_id' AS license,
    item ->> 'homepage' AS homepage, item ->> 'default_branch' AS default_branch,
    coalesce((item ->> 'fork')::BOOLEAN, false) AS is_fork,
    coalesce((item ->> 'archived')::BOOLEAN, false) AS is_archived
FROM ({_ITEMS}) WHERE (item ->> 'id') IS NOT NULL AND (item ->> 'full_name') IS NOT NULL"""

SEARCH_PAGE_REJECTS = f"""
SELECT response_id, 0 AS item_pos, fault AS reason, topic, status, fetched_at
FROM ({_RESPONSES}) WHERE fault IS NOT NULL
UNION ALL
SELECT response_id, item_pos, if((item ->> 'id') IS NULL, 'no_id', 'no_full_name'), topic, status, fetched_at
FROM ({_ITEMS}) WHERE (item ->> 'id') IS NULL OR (item ->> 'full_name') IS NULL"""

LATEST_RESULTS = f"""
SELECT * FROM ({PARSE_SEARCH_PAGES})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC, item_pos DESC) = 1"""

# Regexes for hex-encoded UTF-8: a continuation byte, and the valid two-byte prefixes of three- and four-byte sequences.
_UTF8_CONTINUATION_BYTE = "[89AB]."
_UTF8_THREE_BYTE_PREFIX = f"(?:E0[AB].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE}|ED[89].)"
_UTF8_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F[1-3]{_UTF8_CONTINUATION_BYTE}|F48.)"
_UTF8_SEQUENCE_OR_PREFIX = f"(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|{_UTF8_THREE_BYTE_PREFIX}(?:{_UTF8_CONTINUATION_BYTE})?|{_UTF8_FOUR_BYTE_PREFIX}(?:{_UTF8_CONTINUATION_BYTE}){{0,2}}|.."

DECODE_READMES = f"""
WITH packed AS (SELECT DISTINCT *, regexp_replace(content, '[ \\t\\r\\n]', '', 'g') AS letters FROM readme_payloads),
judged AS (
    SELECT *, CASE WHEN status != 200 THEN 'http_error'
        WHEN regexp_full_match(letters, '[A-Za-z0-9+/]*={{0,2}}') AND length(letters) % 4 = 0 THEN 'ok'
        ELSE 'bad_content' END AS outcome,
        from_base64(CASE WHEN outcome = 'ok' THEN letters ELSE '' END) AS bytes
    FROM packed)
SELECT response_id, repo_id, fetched_at, outcome,
    left(coalesce(try(decode(bytes)), array_to_string(
        [coalesce(try(decode(unhex(piece))), chr(65533))
         FOR piece IN regexp_extract_all(hex(bytes), '{_UTF8_SEQUENCE_OR_PREFIX}')], '')), 50000) AS readme_content
FROM judged"""

_SEEDS = ", ".join(
    f"('{topic}', {seed_order})" for seed_order, topic in enumerate(SEED_TOPICS)
)


def _top_per_topic_sql(pool_sql: str, limit: int, predicate: str = "true") -> str:
    return f"""
    SELECT topic, seed_order, id, full_name, created_at, coalesce(stars, 0) AS stars,
        row_number() OVER (PARTITION BY topic ORDER BY coalesce(stars, 0) DESC, id)::INT AS position
    FROM ({pool_sql}) JOIN (VALUES {_SEEDS}) AS seeds(topic, seed_order) ON list_contains(topics, topic)
    WHERE lower(language) = 'python' AND {predicate} QUALIFY position <= {limit}"""


def _rising_repos_sql(pool_sql: str) -> str:
    return f"""
    SELECT row_number() OVER (ORDER BY proxy_score DESC, seed_order, stars DESC, id)::INT AS position,
        id, full_name, topic, stars, age_days, proxy_score
    FROM (
        SELECT * EXCLUDE (position), greatest(date_sub('day', created_at, {NOW}), 1)::INT AS age_days,
            stars / age_days AS proxy_score
        FROM ({_top_per_topic_sql(pool_sql, 200, f"created_at::DATE > ({NOW})::DATE - 60")})
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY seed_order) = 1)
    QUALIFY position <= 100"""


TOPIC_TOP_REPOS = f"""
SELECT topic, position, id, full_name, stars, row_number() OVER (PARTITION BY id ORDER BY seed_order) = 1 AS is_first
FROM ({_top_per_topic_sql(CURRENT_REPOS, 150)})"""

RISING_CANDIDATES = _rising_repos_sql(CURRENT_REPOS)

SELECT_INGEST_BATCH = f"""
WITH pool AS ({LATEST_RESULTS}),
top AS (
    SELECT id, 'top' AS source, arg_min(topic, seed_order) AS topic FROM ({_top_per_topic_sql("FROM pool", 150)}) GROUP BY id),
rising AS (SELECT id, 'rising', topic FROM ({_rising_repos_sql("FROM pool")}) WHERE id NOT IN (SELECT id FROM top))
SELECT id, source, topic, full_name, stars, response_id FROM (FROM top UNION ALL FROM rising) JOIN pool USING (id)"""

_FRESH_READMES = f"""
SELECT id, readme_content FROM ({CURRENT_REPOS})
WHERE readme_content IS NOT NULL AND fetched_at >= {NOW} - INTERVAL 24 HOURS"""

_LATEST_DOWNLOADS = f"""
SELECT repo_id AS id, * FROM ({DECODE_READMES})
QUALIFY row_number() OVER (PARTITION BY repo_id ORDER BY fetched_at DESC, response_id DESC) = 1"""

ATTACH_READMES = f"""
SELECT id,
    CASE WHEN fresh.id IS NOT NULL THEN 'cache' WHEN download.id IS NOT NULL THEN 'fetched'
        ELSE 'missing' END AS source,
    coalesce(fresh.readme_content, download.readme_content, '') AS readme_content
FROM ({LATEST_RESULTS})
LEFT JOIN ({_FRESH_READMES}) AS fresh USING (id) LEFT JOIN ({_LATEST_DOWNLOADS}) AS download USING (id)"""

README_DOWNLOAD_QUEUE = f"""
SELECT id, full_name, stars, coalesce(outcome, 'never_tried') AS reason, status AS last_status,
    download.fetched_at AS last_tried_at
FROM ({LATEST_RESULTS}) LEFT JOIN ({_LATEST_DOWNLOADS}) AS download USING (id)
LEFT JOIN (SELECT DISTINCT response_id, status FROM readme_payloads) AS sent ON sent.response_id = download.response_id
WHERE id NOT IN (SELECT id FROM ({_FRESH_READMES})) AND reason != 'ok' AND status IS DISTINCT FROM 404"""

REFETCH_QUEUE = f"""
SELECT id, full_name, stars, date_sub('day', fetched_at, {NOW})::INT AS days_unseen,
    stars / greatest(date_sub('day', created_at, {NOW}) - days_unseen, 1) * days_unseen AS stars_missed,
    row_number() OVER (ORDER BY stars_missed DESC, id) AS position
FROM ({CLEAN_REPOS}) WHERE days_unseen >= 7 AND is_archived IS NOT TRUE"""

CRAWL_AUDIT = f"""
SELECT page.fetched_at::DATE AS crawl_date, topic, if(created_after IS NULL, 'top', 'rising') AS search_pass,
    count(DISTINCT response_id) AS responses, count(DISTINCT response_id) FILTER (status != 200) AS failed,
    count(id) AS results, count(DISTINCT id) AS distinct_repos, count(id) - count(DISTINCT id) AS repeated_results,
    count(DISTINCT id) FILTER (id NOT IN (SELECT id FROM raw_repos)) AS new_repos
FROM ({_RESPONSES}) AS page LEFT JOIN ({PARSE_SEARCH_PAGES}) USING (response_id) GROUP BY ALL"""
