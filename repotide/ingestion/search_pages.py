"""Parse landed search responses into repository rows and quarantine invalid records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    expr,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    md5,
    posexplode_outer,
    substring,
    transform,
    when,
)

from repotide.domain import DESCRIPTION_LENGTH
from repotide.functions.times import parse_iso_time
from repotide.operators.latest import latest
from repotide.operators.lineage import save
from repotide.schemas import QUARANTINE, RAW_REPOS
from repotide.sources.store import TableStore

# Ordering columns for deduplication: the result that sorts highest is the repository's latest.
RESULT_ORDER = ("fetched_at", "response_id", "item_pos")
RESULT_COLUMNS = (
    "response_id",
    "item_pos",
    *(name for name in RAW_REPOS.names if name != "readme_content"),
)

# Numbers, booleans and timestamps are read as strings and cast later, so a value of the wrong type becomes null.
_ITEM_SCHEMA = """struct<
    id string, full_name string, name string, description string, language string, homepage string,
    default_branch string, stargazers_count string, forks_count string, open_issues_count string,
    watchers_count string, size string, created_at string, updated_at string, pushed_at string, fork string,
    archived string, topics array<string>, owner struct<login string>, license struct<spdx_id string>>"""
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# SQL expressions mapping a result to raw repository columns. The description and timestamps are handled separately.
_ITEM_COLUMNS = {
    "id": "try_cast(item.id AS BIGINT)",
    "full_name": "item.full_name",
    "owner": "item.owner.login",
    "name": "item.name",
    "language": "item.language",
    "stars": "coalesce(try_cast(item.stargazers_count AS INT), 0)",
    "forks": "coalesce(try_cast(item.forks_count AS INT), 0)",
    "open_issues": "coalesce(try_cast(item.open_issues_count AS INT), 0)",
    "watchers": "coalesce(try_cast(item.watchers_count AS INT), 0)",
    "size_kb": "coalesce(try_cast(item.size AS INT), 0)",
    "topics": "coalesce(item.topics, array())",
    "license": "item.license.spdx_id",
    "homepage": "item.homepage",
    "default_branch": "item.default_branch",
    "is_fork": "coalesce(try_cast(item.fork AS BOOLEAN), false)",
    "is_archived": "coalesce(try_cast(item.archived AS BOOLEAN), false)",
}


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate redelivered responses by ``response_id``."""
    return latest(responses, ["response_id"])


def _parse_body_items(item_type: str) -> Column:
    """Parse the body into a struct with ``items``, or null unless it is one well-formed object with items of that type.

    ``from_json`` stops after the first value and ignores trailing content. The body is therefore wrapped in an array
    and followed by a sentinel document, which the parser reaches only if the body is one well-formed value. The
    sentinel holds the body's digest, so the body cannot forge it.
    """
    wrapped_json = concat(
        lit('{"documents":['), "body", lit(',{"marker":"'), "digest", lit('"}]}')
    )
    schema = f"documents array<struct<items array<{item_type}>, marker string>>, damage string"

    def unwrap_body(parsed: Column) -> Column:
        is_well_formed = parsed.damage.isNull() & (
            get(parsed.documents, 1).marker == col("digest")
        )
        return when(is_well_formed, get(parsed.documents, 0))

    return transform(array(from_json(wrapped_json, schema, _STRICT_JSON)), unwrap_body)[
        0
    ]


def _with_items(pages: DataFrame) -> DataFrame:
    """Add each page's parsed ``items``, or a ``page_fault`` for an HTTP error or malformed JSON.

    Each page is parsed in a single pass, falling back to per-item parsing only on failure, so that one item with a
    schema mismatch does not invalidate the whole page.
    """

    def parse_each_item(page: Column) -> Column:
        return page.withField(
            "items",
            transform(
                page["items"], lambda item_json: from_json(item_json, _ITEM_SCHEMA)
            ),
        )

    is_http_ok = col("status") == 200
    page = col("page")
    parsed = coalesce(
        _parse_body_items(_ITEM_SCHEMA),
        transform(array(_parse_body_items("string")), parse_each_item)[0],
    )
    page_error = when(~is_http_ok, "http_error").when(page.isNull(), "bad_json")
    return (
        pages.withColumn("digest", md5("body"))
        .withColumn("page", when(is_http_ok, parsed))
        .withColumns({"page_fault": page_error, "items": page["items"]})
    )


def _item_reject_reason(item: Column) -> Column:
    return when(item.id.try_cast("bigint").isNull(), "no_id").when(
        item.full_name.isNull(), "no_full_name"
    )


def page_entries(pages: DataFrame) -> DataFrame:
    """Explode pages into one row per result, or a single row with ``item_pos`` 0 for an invalid page.

    Invalid entries have a ``reason`` and a ``raw_text`` holding the page's body or the result's JSON. Use
    :func:`results` and :func:`rejects` to separate valid and invalid entries. Also supports streaming DataFrames.
    """
    response_cols = [name for name in pages.columns if name != "body"]
    has_page_error = isnotnull("page_fault")
    item = col("item")
    has_invalid_item = exists(
        "items", lambda entry: _item_reject_reason(entry).isNotNull()
    )
    raw_items = from_json("body", "items array<string>")["items"]
    entries = (
        _with_items(pages)
        .select(
            *response_cols,
            "page_fault",
            when(has_page_error, array(lit(None)))
            .otherwise(col("items"))
            .alias("items"),
            when(has_page_error, array("body"))
            .when(has_invalid_item, raw_items)
            .alias("texts"),
        )
        .select("*", posexplode_outer("items").alias("index", "item"))
        .filter("index IS NOT NULL")
        .withColumn("reason", coalesce("page_fault", _item_reject_reason(item)))
    )
    return entries.withColumns(
        {
            "item_pos": when(has_page_error, 0).otherwise(col("index") + 1),
            "raw_text": when(isnotnull("reason"), get("texts", "index")),
            "description": substring(
                coalesce(item.description, lit("")), 1, DESCRIPTION_LENGTH
            ),
            **{
                name: parse_iso_time(item[name])
                for name in ("created_at", "updated_at", "pushed_at")
            },
            **{name: expr(sql_expr) for name, sql_expr in _ITEM_COLUMNS.items()},
        }
    ).drop("page_fault", "items", "texts", "index", "item")


def results(entries: DataFrame) -> DataFrame:
    """Return valid entries as ``response_id``, ``item_pos`` and the raw repository columns except the README."""
    return entries.filter("reason IS NULL").selectExpr(*RESULT_COLUMNS)


def distinct_results(entries: DataFrame) -> DataFrame:
    """Deduplicate :func:`results` from redelivered responses. Doing so after parsing avoids shuffling the bodies."""
    return latest(results(entries), ["response_id", "item_pos"])


def newest_results(entries: DataFrame) -> DataFrame:
    """Return the latest result for each repository. Responses do not need to be deduplicated first."""
    return latest(results(entries), ["id"], RESULT_ORDER)


def rejects(entries: DataFrame) -> DataFrame:
    """Return the deduplicated invalid entries in the quarantine table's schema."""
    return latest(
        entries.filter("reason IS NOT NULL").select(*QUARANTINE.names), QUARANTINE.key
    )


def materialize_entries(pages: DataFrame) -> DataFrame:
    """Materialize :func:`page_entries` as a scratch table so that later reads can prune columns and skip parsing."""
    return save(page_entries(pages))


def quarantine(entries: DataFrame, store: TableStore) -> int:
    """Upsert the :func:`rejects` into the store's quarantine table and return the number of rows upserted."""
    return store.table(QUARANTINE).upsert(rejects(entries))


def crawl_audit(pages: DataFrame, raw_repos: DataFrame) -> DataFrame:
    """Count responses, results, duplicate results and new repositories per day, topic and search pass.

    Responses are deduplicated after parsing to avoid shuffling their bodies.
    """
    group_cols = ["crawl_date", "topic", "search_pass"]
    responses = pages.selectExpr(
        "*",
        "date(fetched_at) AS crawl_date",
        "if(created_after IS NULL, 'top', 'rising') AS search_pass",
    )
    known_ids = raw_repos.select("id").distinct().withColumn("is_known", lit(True))
    result_counts = (
        page_entries(responses)
        .filter("reason IS NULL")
        .select(*group_cols, "id", "response_id", "item_pos")
        .distinct()
        .groupBy(*group_cols, "id")
        .count()
        .join(known_ids, "id", "left")
        .groupBy(*group_cols)
        .agg(
            F.sum("count").alias("results"),
            count("*").alias("distinct_repos"),
            F.sum(col("count") - 1).alias("repeated_results"),
            count_if(isnull("is_known")).alias("new_repos"),
        )
    )
    return (
        responses.select(*group_cols, "response_id", "status")
        .distinct()
        .groupBy(*group_cols)
        .agg(
            count("*").alias("responses"),
            count_if(col("status") != 200).alias("failed"),
        )
        .join(result_counts, group_cols, "left")
        .fillna(0)
    )
