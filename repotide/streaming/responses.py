"""Streaming queries over the crawler's raw responses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when, window
from pyspark.sql.streaming import StreamingQuery

from repotide.ingestion import readmes, search_pages
from repotide.operators.changes import diff_snapshots
from repotide.operators.latest import resolve_upserts
from repotide.operators.slices import slice_rows
from repotide.schemas import RAW_REPOS, SEARCH_PAGES, TableSpec
from repotide.sources.store import TableStore
from repotide.streaming.runner import MicroBatch, start

# The inactivity gap that ends a crawl run, and the maximum delay between a search result and its README.
CRAWL_SESSION_GAP = timedelta(minutes=30)
README_MATCH_WINDOW = timedelta(minutes=60)

# HTTP status codes that the code host returns when it rate-limits a client.
_THROTTLED_STATUS_CODES = (403, 429)

LATEST_RESULTS = TableSpec(
    "newest_results",
    {
        "id": "bigint",
        "fetched_at": "timestamp_ntz",
        "response_id": "bigint",
        "item_pos": "int",
    },
    key=("id",),
)
COUNTED_RESPONSES = TableSpec(
    "counted_responses",
    SEARCH_PAGES.types_of("response_id", "fetched_at"),
    key=SEARCH_PAGES.key,
)
_RUN_COUNT_COLUMNS = ("responses", "succeeded", "throttled", "failed")
CRAWL_RUNS = TableSpec(
    "crawl_runs",
    {
        "topic": "string",
        "run_start": "timestamp_ntz",
        "run_end": "timestamp_ntz",
        **dict.fromkeys(_RUN_COUNT_COLUMNS, "bigint"),
    },
    key=("topic", "run_start"),
)
LANDED_READMES = TableSpec(
    "landed_readmes",
    {
        "response_id": "bigint",
        "id": "bigint",
        "fetched_at": "timestamp_ntz",
        "readme_chars": "int",
    },
    key=("response_id",),
)
README_MATCHES = TableSpec(
    "readme_matches",
    {
        "response_id": "bigint",
        "id": "bigint",
        "seen_at": "timestamp_ntz",
        "readme_response_id": "bigint",
        "readme_fetched_at": "timestamp_ntz",
        "readme_chars": "int",
    },
    key=("response_id", "id"),
)


def start_ingest(
    pages: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert search results into ``raw_repos``, preserving stored READMEs, and quarantine invalid records.

    A result never overwrites a later fetch. ``newest_results`` tracks the result selected for each repository, so
    timestamp ties are broken deterministically regardless of arrival order.
    """
    raw_table = store.table(RAW_REPOS)
    latest_table = store.table(LATEST_RESULTS)

    def process_batch(batch: MicroBatch) -> None:
        search_pages.quarantine(batch.rows, store)
        results = search_pages.newest_results(batch.rows)
        upserts, _ = resolve_upserts(
            batch.counterparts(latest_table), results, ["id"], search_pages.RESULT_ORDER
        )
        existing = raw_table.lookup(upserts.select("id"), batch.size)
        merged = upserts.join(
            existing.selectExpr("id", "fetched_at AS stored_at", "readme_content"),
            "id",
            "left",
        )
        raw_table.upsert(merged.filter("stored_at IS NULL OR stored_at <= fetched_at"))
        latest_table.upsert(upserts)

    return start(
        search_pages.page_entries(pages), process_batch, store, RAW_REPOS.name, every
    )


def _aggregate_partial_runs(responses: DataFrame) -> DataFrame:
    """Pre-aggregate responses by topic and tumbling window. A window is one session gap long, so never spans runs."""
    is_success = col("status") == 200
    is_throttled = col("status").isin(*_THROTTLED_STATUS_CODES)
    return (
        responses.groupBy(
            "topic", window("fetched_at", f"{CRAWL_SESSION_GAP.seconds} seconds")
        )
        .agg(
            F.min("fetched_at").alias("run_start"),
            F.max("fetched_at").alias("run_end"),
            count("*").alias("responses"),
            count_if(is_success).alias("succeeded"),
            count_if(is_throttled).alias("throttled"),
            count_if(~is_success & ~is_throttled).alias("failed"),
        )
        .drop("window")
    )


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge a topic's runs that overlap or are within the session gap. A topic has at most a few runs per hour."""
    topic_window = Window.partitionBy("topic").orderBy("run_start", "run_end")
    max_previous_end = F.max("run_end").over(
        topic_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn(
            "is_new", col("run_start") - max_previous_end > CRAWL_SESSION_GAP
        )
        .withColumn("run", count_if("is_new").over(topic_window))
        .groupBy("topic", "run")
        .agg(F.min("run_start"), F.max("run_end"), *map(F.sum, _RUN_COUNT_COLUMNS))
        .drop("run")
        .toDF(*CRAWL_RUNS.names)
    )


def start_crawl_health(
    pages: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain ``crawl_runs``: request sessions per topic, with outcome counts. A late response may merge two runs.

    A redelivered response keeps its original timestamp, so deduplication only needs to read the batch's time range
    from ``counted_responses``.
    """
    counted_table = store.table(COUNTED_RESPONSES)
    runs_table = store.table(CRAWL_RUNS)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_applied_to(runs_table):
            uncounted = batch.rows.join(
                counted_table.read().filter(batch.near("fetched_at")),
                "response_id",
                "left_anti",
            )
            existing = runs_table.read().filter(
                batch.overlaps("run_start", "run_end", CRAWL_SESSION_GAP)
            )
            merged = _merge_adjacent_runs(
                existing.unionByName(_aggregate_partial_runs(uncounted))
            )
            runs_table.upsert(
                diff_snapshots(existing, merged, CRAWL_RUNS.key),
                progress=batch.progress,
            )
        counted_table.upsert(batch.rows)

    stream = pages.select("response_id", "topic", "fetched_at", "status")
    return start(
        stream, process_batch, store, CRAWL_RUNS.name, every, prepare=DataFrame.distinct
    )


def match_readmes(events: DataFrame) -> DataFrame:
    """Match each search result (null ``readme_chars``) to the repository's next README within the match window.

    This is a forward as-of join: both event types are sorted together and each result takes the next README. Unlike a
    range join, it avoids a cross product of a popular repository's results and READMEs.
    """
    is_readme = isnotnull("readme_chars")
    next_readme = col("following")
    tagged = events.withColumn(
        "readme", when(is_readme, struct("response_id", "fetched_at", "readme_chars"))
    )
    timeline = slice_rows(
        tagged, ["fetched_at", is_readme, "response_id"], within=["id"]
    )
    return (
        timeline.with_columns(following=timeline.following("readme"))
        .filter(~is_readme)
        .withColumn(
            "readme",
            when(
                next_readme.fetched_at - col("fetched_at") <= README_MATCH_WINDOW,
                next_readme,
            ),
        )
        .select("response_id", "id", "fetched_at", "readme.*")
        .toDF(*README_MATCHES.names)
    )


def start_readme_matches(
    pages: DataFrame, payloads: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain ``readme_matches``. An unmatched result is written immediately and updated when its README arrives."""
    readmes_table = store.table(LANDED_READMES)
    matches_table = store.table(README_MATCHES)

    def process_batch(batch: MicroBatch) -> None:
        existing = batch.touched(
            matches_table.read().filter(
                batch.near("seen_at", before=README_MATCH_WINDOW)
            )
        )
        events = (
            batch.touched(
                readmes_table.read().filter(
                    batch.near("fetched_at", README_MATCH_WINDOW, README_MATCH_WINDOW)
                )
            )
            .unionByName(
                existing.selectExpr("response_id", "id", "seen_at AS fetched_at"),
                allowMissingColumns=True,
            )
            .unionByName(batch.rows)
        )
        matches_table.upsert(
            diff_snapshots(
                existing, match_readmes(events.distinct()), README_MATCHES.key
            )
        )
        readmes_table.upsert(batch.rows.filter("readme_chars IS NOT NULL"))

    results = search_pages.results(search_pages.page_entries(pages)).select(
        "response_id", "id", "fetched_at"
    )
    readme_events = readmes.decoded(payloads.filter("status = 200")).selectExpr(
        "response_id",
        "repo_id AS id",
        "fetched_at",
        "length(readme_content) AS readme_chars",
    )
    stream = results.unionByName(readme_events, allowMissingColumns=True)
    return start(
        stream,
        process_batch,
        store,
        README_MATCHES.name,
        every,
        prepare=DataFrame.distinct,
    )
