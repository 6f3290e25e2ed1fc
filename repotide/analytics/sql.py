"""Reference DuckDB SQL for the exact analytics queries, used by the tests to validate the Spark results."""

from repotide.plans.sql import (
    CATEGORIZED_REPOS,
    CLEAN_REPOS,
    COMMIT_TOTALS,
    CURRENT_RELEASES,
    MEMBERSHIPS,
    NOW,
    SCORED_REPOS,
    USABLE,
    categorised_sql,
)

_OBSERVED = (
    "SELECT repo_id, snapshot_date, stars FROM repo_snapshots WHERE stars IS NOT NULL"
)
_OBSERVED_BY_CATEGORY = f"""
SELECT seen.*, category FROM ({_OBSERVED}) AS seen JOIN ({CATEGORIZED_REPOS}) AS repo ON repo.id = seen.repo_id"""
_DOWNLOADS = """
SELECT * FROM package_downloads
QUALIFY row_number() OVER (PARTITION BY package, download_date ORDER BY reported_at DESC) = 1
    AND repo_id IS NOT NULL AND downloads IS NOT NULL"""

WEEKLY_STAR_GROWTH = """
SELECT today.repo_id, today.snapshot_date, today.stars, earlier.stars AS stars_week_ago,
    today.stars::BIGINT - earlier.stars AS star_gain,
    CASE WHEN earlier.stars > 0 THEN star_gain / earlier.stars END AS growth_rate
FROM repo_snapshots AS today LEFT JOIN repo_snapshots AS earlier
    ON earlier.repo_id = today.repo_id AND earlier.snapshot_date = today.snapshot_date - 7"""

FILL_SNAPSHOT_GAPS = f"""
WITH seen AS ({_OBSERVED}),
days AS (
    SELECT repo_id, unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE AS series_date
    FROM seen GROUP BY repo_id)
SELECT days.repo_id, series_date, stars, (series_date - snapshot_date)::INT AS days_stale,
    (stars::BIGINT - lag(stars, 7) OVER (PARTITION BY days.repo_id ORDER BY series_date)) / 7 AS avg_gain_7d
FROM days ASOF JOIN seen ON days.repo_id = seen.repo_id AND series_date >= snapshot_date"""

HOT_STREAKS = """
WITH hot AS (
    SELECT d.repo_id, d.snapshot_date, d.stars::BIGINT - d1.stars AS gain,
        d.snapshot_date - row_number() OVER (PARTITION BY d.repo_id ORDER BY d.snapshot_date)::INT AS run
    FROM repo_snapshots AS d
    JOIN repo_snapshots AS d1 ON d1.repo_id = d.repo_id AND d1.snapshot_date = d.snapshot_date - 1
    JOIN repo_snapshots AS d8 ON d8.repo_id = d.repo_id AND d8.snapshot_date = d.snapshot_date - 8
    WHERE gain >= 20 AND 7 * gain >= 3 * (d1.stars::BIGINT - d8.stars))
SELECT repo_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date, count(*)::INT AS hot_days,
    sum(gain)::BIGINT AS stars_gained, max(gain) AS peak_gain
FROM hot GROUP BY repo_id, run"""

CATEGORY_WEEKLY_TREND = f"""
WITH gains AS (
    SELECT *, stars::BIGINT - lag(stars) OVER (PARTITION BY repo_id ORDER BY snapshot_date) AS gain
    FROM ({_OBSERVED_BY_CATEGORY}) QUALIFY gain IS NOT NULL),
weeks AS (
    SELECT category, date_trunc('week', snapshot_date)::DATE AS week_start, count(DISTINCT repo_id) AS repos,
        sum(gain)::BIGINT AS stars_gained
    FROM gains GROUP BY ALL)
SELECT this.*,
    CASE WHEN sum(this.stars_gained) OVER whole > 0 THEN this.stars_gained / sum(this.stars_gained) OVER whole END
        AS week_share,
    this.stars_gained - earlier.stars_gained AS gain_change
FROM weeks AS this
LEFT JOIN weeks AS earlier ON earlier.category = this.category AND earlier.week_start = this.week_start - 7
WINDOW whole AS (PARTITION BY this.week_start)"""

LEADERBOARD_MOVES = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date, category ORDER BY stars DESC, repo_id) AS place
    FROM ({_OBSERVED_BY_CATEGORY}))
SELECT today.snapshot_date, today.category, today.place::INT AS position, today.repo_id, today.stars,
    earlier.place AS position_week_ago, earlier.place - today.place AS places_gained
FROM ranked AS today
LEFT JOIN ranked AS earlier ON earlier.repo_id = today.repo_id AND earlier.snapshot_date = today.snapshot_date - 7
WHERE today.place <= 10"""

REPO_CHANGE_HISTORY = """
WITH fetches AS (
    SELECT DISTINCT id, fetched_at, full_name, license, is_archived, row(full_name, license, is_archived) AS state
    FROM raw_repos WHERE full_name IS NOT NULL AND is_archived IS NOT NULL),
marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY fetched_at) AS is_new FROM fetches),
numbered AS (SELECT *, sum(is_new::INT) OVER (PARTITION BY id ORDER BY fetched_at)::INT AS version FROM marked)
SELECT id, version, full_name, license, is_archived, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version) AS valid_to, count(*) AS fetches
FROM numbered GROUP BY id, version, full_name, license, is_archived"""

_FIRST_FETCHES = f"(FROM raw_repos WHERE {USABLE} QUALIFY fetched_at = min(fetched_at) OVER (PARTITION BY id))"

CATEGORY_MIGRATIONS = f"""
SELECT earlier.category AS from_category, later.category AS to_category, count(*) AS repos,
    sum(later.stars)::BIGINT AS stars
FROM ({categorised_sql(_FIRST_FETCHES)}) AS earlier JOIN ({CATEGORIZED_REPOS}) AS later USING (id)
WHERE from_category != to_category GROUP BY ALL"""

RELEASE_CADENCE = f"""
SELECT repo_id, count(*) AS releases, last(tag_name ORDER BY published_at, id) AS latest_tag,
    median(gap) AS median_gap_days, max(gap) AS max_gap_days,
    epoch({NOW} - max(published_at)) / 86400 AS days_since_last,
    releases >= 3 AND days_since_last > 2 * median_gap_days AS overdue
FROM (
    SELECT *,
        epoch(published_at - lag(published_at) OVER (PARTITION BY repo_id ORDER BY published_at, id)) / 86400 AS gap
    FROM ({CURRENT_RELEASES}) WHERE published_at <= {NOW} AND is_prerelease IS NOT TRUE)
GROUP BY repo_id"""

RELEASE_STAR_LIFT = f"""
WITH dated AS (SELECT id AS release_id, repo_id, published_at::DATE AS release_date FROM ({CURRENT_RELEASES})),
around AS (
    SELECT release_id, repo_id, release_date,
        arg_max(stars::BIGINT, snapshot_date) FILTER (snapshot_date - release_date BETWEEN -10 AND -8) AS early,
        arg_max(stars::BIGINT, snapshot_date) FILTER (snapshot_date - release_date BETWEEN -3 AND -1) AS eve,
        arg_max(stars::BIGINT, snapshot_date) FILTER (snapshot_date - release_date BETWEEN 4 AND 6) AS late
    FROM dated JOIN ({_OBSERVED}) USING (repo_id) GROUP BY ALL)
SELECT release_id, repo_id, release_date, eve - early AS gain_before, late - eve AS gain_after,
    gain_after - gain_before AS lift
FROM around WHERE lift IS NOT NULL"""

DOWNLOAD_TRENDS = f"""
WITH weeks AS (
    SELECT repo_id, date_trunc('week', download_date)::DATE AS week_start, sum(downloads)::BIGINT AS downloads,
        count(DISTINCT package) AS packages, count(DISTINCT download_date)::INT AS days_reported
    FROM ({_DOWNLOADS}) GROUP BY ALL)
SELECT this.*, earlier.downloads AS previous_downloads,
    CASE WHEN earlier.downloads > 0 THEN this.downloads / earlier.downloads - 1 END AS growth_rate
FROM weeks AS this
LEFT JOIN weeks AS earlier ON earlier.repo_id = this.repo_id AND earlier.week_start = this.week_start - 7"""

DOWNLOADS_VS_STARS = f"""
WITH used AS (
    SELECT id, stars, sum(downloads)::BIGINT AS downloads FROM ({CLEAN_REPOS}) JOIN ({_DOWNLOADS}) ON id = repo_id
    WHERE download_date BETWEEN ({NOW})::DATE - 28 AND ({NOW})::DATE - 1 GROUP BY ALL)
SELECT *,
    (rank() OVER (ORDER BY stars) - 1 + count(*) OVER (PARTITION BY stars) / 2) / count(*) OVER () AS star_percentile,
    (rank() OVER (ORDER BY downloads) - 1 + count(*) OVER (PARTITION BY downloads) / 2) / count(*) OVER ()
        AS download_percentile,
    download_percentile - star_percentile AS usage_gap
FROM used"""

CONTRIBUTOR_SCORES = f"""
SELECT login, count(*) AS repos, sum(contributions)::BIGINT AS contributions, sum(credit) AS star_credit,
    first(repo_id ORDER BY contributions DESC, repo_id) AS main_repo_id
FROM (
    SELECT login, repo_id, contributions,
        stars::DOUBLE * contributions / sum(contributions) OVER (PARTITION BY repo_id) AS credit
    FROM ({COMMIT_TOTALS}) JOIN ({CLEAN_REPOS}) ON id = repo_id)
GROUP BY login"""

CONTRIBUTOR_CONCENTRATION = f"""
SELECT repo_id, count(*) AS people, max(total)::BIGINT AS contributions,
    min(place) FILTER (2 * so_far >= total) AS bus_factor, arg_min(login, place) AS top_login,
    max(contributions) / max(total) AS top_share
FROM (
    SELECT *, row_number() OVER ranking AS place, sum(contributions) OVER ranking AS so_far,
        sum(contributions) OVER (PARTITION BY repo_id) AS total
    FROM ({COMMIT_TOTALS}) WINDOW ranking AS (PARTITION BY repo_id ORDER BY contributions DESC, login))
GROUP BY repo_id"""

CONTRIBUTOR_ACTIVITY = """
SELECT repo_id, count(*) AS observed_people, count(*) FILTER (totals[-1] > totals[1]) AS active_people,
    sum(greatest(totals[-1] - totals[1], 0))::BIGINT AS commits_added
FROM (
    SELECT repo_id, list(contributions::BIGINT ORDER BY fetched_at) AS totals FROM raw_contributors
    WHERE contributions IS NOT NULL AND NOT ends_with(login, '[bot]')
    GROUP BY repo_id, login HAVING count(DISTINCT fetched_at) > 1)
GROUP BY repo_id"""

OWNER_PORTFOLIOS = f"""
WITH scored AS ({SCORED_REPOS})
SELECT owner, count(*) AS repos, count(*) FILTER (is_archived) AS archived_repos, sum(stars)::BIGINT AS stars,
    first(id ORDER BY stars DESC, id) AS top_repo_id, count(DISTINCT category)::INT AS categories,
    avg(momentum_score) AS mean_momentum, avg(maintenance_score) AS mean_maintenance,
    (SELECT count(DISTINCT login) FROM ({MEMBERSHIPS}) JOIN scored AS own ON own.id = repo_id
     WHERE own.owner = scored.owner) AS people
FROM scored WHERE owner IS NOT NULL GROUP BY owner"""

TOPIC_PAIRS = f"""
WITH tags AS (
    SELECT DISTINCT id, lower(trim(topic, ' ')) AS tag FROM ({CLEAN_REPOS}), unnest(topics) AS listed(topic)
    WHERE tag != ''),
counted AS (SELECT *, count(*) OVER (PARTITION BY tag) AS repos FROM tags)
SELECT a.tag AS topic_a, b.tag AS topic_b, count(*) AS repos_both, a.repos AS repos_a, b.repos AS repos_b,
    count(*) * (SELECT count(DISTINCT id) FROM tags) / (a.repos * b.repos) AS lift
FROM counted AS a JOIN counted AS b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.repos, b.repos HAVING count(*) >= 3"""

UNMAPPED_TOPICS = f"""
WITH uses AS (
    SELECT DISTINCT id, stars, category, topic FROM ({CATEGORIZED_REPOS}), unnest(topics) AS listed(topic)
    WHERE topic IS NOT NULL),
votes AS (SELECT topic, category, count(*) AS repos FROM uses WHERE category != 'Other AI' GROUP BY ALL),
suggestions AS (
    SELECT topic, sum(repos)::BIGINT AS total, first(category ORDER BY repos DESC, category) AS suggested_category,
        max(repos) / sum(repos) AS support
    FROM votes GROUP BY topic)
SELECT topic, count(*) AS other_repos, sum(stars)::BIGINT AS other_stars, coalesce(total, 0) AS categorised_repos,
    suggested_category, support
FROM uses LEFT JOIN suggestions USING (topic) WHERE category = 'Other AI' GROUP BY ALL"""

ECOSYSTEM_GROWTH = f"""
WITH repos AS (
    SELECT category, date_trunc('month', created_at)::DATE AS born,
        is_archived IS NOT TRUE AND pushed_at > {NOW} - INTERVAL 90 DAYS AS is_active
    FROM ({CATEGORIZED_REPOS}) WHERE created_at <= {NOW}),
months AS (
    SELECT category, unnest(generate_series(min(born), {NOW}, INTERVAL 1 MONTH))::DATE AS month_start
    FROM repos GROUP BY category)
SELECT category, month_start, count(*) FILTER (born = month_start) AS new_repos,
    count(*) FILTER (born <= month_start) AS total_repos,
    count(*) FILTER (born = month_start AND is_active) AS still_active
FROM months JOIN repos USING (category) GROUP BY ALL"""

HEALTH_ROLLUP = f"""
SELECT category, language_key AS language, license, count(*) AS repos, sum(stars)::BIGINT AS stars,
    avg(momentum_score) AS mean_momentum, avg(maintenance_score) AS mean_maintenance,
    median(days_since_push) AS median_days_since_push
FROM (SELECT * REPLACE (coalesce(license, 'none') AS license) FROM ({SCORED_REPOS}))
GROUP BY CUBE (category, language_key, license) HAVING count(*) > 0"""

NEGLECTED_REPOS = f"""
SELECT id, full_name, category, stars, rank() OVER (PARTITION BY category ORDER BY stars DESC) AS star_rank,
    maintenance_score, days_since_push, days_since_release
FROM ({SCORED_REPOS})
QUALIFY star_rank <= ceil(count(*) OVER (PARTITION BY category) / 10)
    AND maintenance_score < 0.3 AND is_archived IS NOT TRUE"""
