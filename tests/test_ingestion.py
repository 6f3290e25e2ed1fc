"""Test parsing of landed API responses and batch selection."""

from __future__ import annotations

import json
from datetime import datetime
from random import Random

import pytest

from repotide.domain import AS_OF
from repotide.ingestion import discovery, queries, readmes, search_pages
from repotide.ingestion.discovery import SearchConfig
from repotide.schemas import QUARANTINE, RAW_REPOS, README_PAYLOADS, SEARCH_PAGES
from tests.compare import by, column, collect_records
from tests.rows import ago, make_repo_fetch, frame, item, append_rows, page, payload


def parse_page_entries(spark, *pages):
    return search_pages.page_entries(frame(spark, SEARCH_PAGES, list(pages)))


def test_missing_fields_use_defaults_and_long_descriptions_are_truncated(spark):
    minimal = {"id": 1, "full_name": "a/b", "owner": None, "unknown": {"x": [1]}}
    full = item(
        2,
        description="𝒳" * 4_001,
        owner={"login": "o"},
        license={"spdx_id": "MIT"},
        size=3,
        archived=True,
    )
    actual = search_pages.results(parse_page_entries(spark, page(1, [minimal, full])))
    assert by(
        actual,
        "item_pos",
        "owner",
        "license",
        "description",
        "size_kb",
        "topics",
        "is_archived",
    ) == {
        1: (None, None, "", 0, [], False),
        2: ("o", "MIT", "𝒳" * 4_000, 3, ["llm"], True),
    }


def test_timestamps_parse_to_utc_or_null_regardless_of_session_timezone(strained):
    timestamps = {
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-01-01T01:00:00+02:00": datetime(2024, 12, 31, 23),
        "2025-01-01T01:00:00.5-0530": datetime(2025, 1, 1, 6, 30, 0, 500_000),
        "2025-01-01T01:00:00": datetime(2025, 1, 1, 1),
        "2025-06-30T12:00:00,5Z": datetime(2025, 6, 30, 12, 0, 0, 500_000),
        "2025-06-30": datetime(2025, 6, 30),
        **dict.fromkeys(
            ("20250630T120000Z", "2025-06-30T12Z", "2025-07-01T06:00+18:00"),
            datetime(2025, 6, 30, 12),
        ),
        **dict.fromkeys(
            (
                "",
                "yesterday",
                "2025-02-30T00:00:00Z",
                "2025-01-01T01:00:00+25:00",
                "12:30",
            )
        ),
    }
    actual = search_pages.results(
        parse_page_entries(
            strained, page(1, [item(1, pushed_at=text) for text in timestamps])
        )
    )
    assert column(actual, "pushed_at", "item_pos") == list(timestamps.values())


def test_body_is_rejected_unless_it_is_a_single_json_object(spark):
    # The malformed bodies are synthetic test data.
    valid_body = json.dumps({"items": [item(1)]})
    bodies = [
        None,
        "",
        "null",
        "7",
        "[]",
        f"[{valid_body}]",
        "<html>",
        valid_body[:-1],
        valid_body.replace('"', "'"),
        '{"a": NaN}',
    ]
    bodies += [
        valid_body + suffix for suffix in ("x", "}", "]}", valid_body, f",{valid_body}")
    ]
    bodies += [
        f'{valid_body},{{"{name}":"true"}}]}} junk' for name in ("marker", "is_marker")
    ]
    entries = parse_page_entries(
        spark,
        *(page(response_id, body=body) for response_id, body in enumerate(bodies)),
    )
    assert by(entries, "response_id", "item_pos", "reason", "raw_text") == {
        response_id: (0, "bad_json", body) for response_id, body in enumerate(bodies)
    }


def test_empty_pages_are_accepted_and_invalid_items_are_rejected_individually(spark):
    items = [item(1), item(None), {"id": 3}, None, item(5, stargazers_count="many")]
    entries = parse_page_entries(
        spark,
        page(1, items),
        page(2, []),
        page(3),
        page(4, body=" {}\n"),
        page(5, items, status=429),
    )
    assert column(search_pages.results(entries), "id") == [1, 5]
    rejects = by(search_pages.rejects(entries), "item_pos")
    assert {position: row["reason"] for position, row in rejects.items()} == {
        0: "http_error",
        2: "no_id",
        3: "no_full_name",
        4: "no_id",
    }
    assert json.loads(rejects[3]["raw_text"]) == {"id": 3}


def test_schema_mismatch_in_one_item_does_not_affect_others(spark):
    items = [
        item(1, topics="llm", size=4),
        item(2, license="MIT", owner=[1]),
        7,
        item(4, license={"spdx_id": "MIT"}),
    ]
    entries = parse_page_entries(spark, page(1, items))
    assert by(search_pages.results(entries), "id", "topics", "license", "size_kb") == {
        1: ([], None, 4),
        2: (["llm"], None, 0),
        4: (["llm"], "MIT", 0),
    }
    assert by(search_pages.rejects(entries), "item_pos", "reason", "raw_text") == {
        3: ("no_id", "7")
    }


def test_readme_decoding_matches_python(spark):
    # The invalid UTF-8 is synthetic test data.
    rng = Random(2)
    edge_case_bytes = (
        b"a\r\n\x00\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xef\xf0\xf4\xf5\xff"
    )
    samples = [
        bytes(rng.choices(edge_case_bytes, k=rng.randrange(90))) for _ in range(400)
    ] + ["𝒳".encode() * 50_001]
    payloads = frame(
        spark, README_PAYLOADS, [payload(i, 1, data) for i, data in enumerate(samples)]
    )
    expected = [data.decode(errors="replace")[:50_000] for data in samples]
    assert (
        column(readmes.decoded(payloads), "readme_content", "response_id") == expected
    )


def test_readme_is_empty_on_http_or_decode_error(spark):
    # The invalid base64 is synthetic test data.
    outcomes = {
        " Y\tQ\r\n= =": ("ok", "a"),
        "": ("ok", ""),
        **dict.fromkeys(
            (None, "YQ", "YQ=", "Y===", "====", "YQ==YQ==", "-_-_", "éé"),
            ("bad_content", ""),
        ),
    }
    rows = [payload(i, 1, content=content) for i, content in enumerate(outcomes)]
    decoded = readmes.decoded(
        frame(spark, README_PAYLOADS, [*rows, payload(-1, 1, b"a", status=404)])
    )
    expected = {**dict(enumerate(outcomes.values())), -1: ("http_error", "")}
    assert by(decoded, "response_id", "outcome", "readme_content") == expected


def test_readme_cache_uses_only_latest_fetch_within_one_day_ttl(spark):
    stored = [
        make_repo_fetch(1, fetched_at=ago(1), readme_content="cached"),
        make_repo_fetch(2, fetched_at=ago(1, microseconds=1), readme_content="stale"),
        make_repo_fetch(3, fetched_at=ago(0.2), readme_content=""),
        make_repo_fetch(4, fetched_at=ago(0.5), readme_content="superseded"),
        make_repo_fetch(4, fetched_at=ago(0.2)),
    ]
    downloads = [payload(repo, repo, b"new") for repo in (1, 2, 3, 5)] + [
        payload(6, 5, status=502)
    ]
    sources = (
        frame(spark, RAW_REPOS, stored),
        frame(spark, README_PAYLOADS, downloads),
        AS_OF,
    )
    assert by(
        readmes.attach_readmes(spark.range(1, 6), *sources),
        "id",
        "source",
        "readme_content",
    ) == {
        1: ("cache", "cached"),
        2: ("fetched", "new"),
        3: ("cache", ""),
        4: ("missing", ""),
        5: ("fetched", ""),
    }
    requested_repos = frame(
        spark, RAW_REPOS, [make_repo_fetch(repo) for repo in range(1, 6)]
    )
    assert by(readmes.download_queue(requested_repos, *sources), "id", "reason") == {
        4: "never_tried",
        5: "http_error",
    }


def test_rising_list_is_limited_before_deduplicating_against_top_list(spark):
    candidates = [
        make_repo_fetch(1, topics=["rag", "llm", "llm"], stars=900, created_at=ago(10)),
        make_repo_fetch(2, topics=["llm"], stars=500),
        make_repo_fetch(3, topics=["rag"], stars=400, created_at=ago(10)),
        make_repo_fetch(4, topics=["rag"], stars=300, created_at=ago(10)),
        make_repo_fetch(5, topics=["llm"], stars=999, language="Rust"),
    ]
    candidates = frame(spark, RAW_REPOS, candidates)
    batch = discovery.select_batch(
        candidates, SearchConfig(per_topic=1, rising_total=2), AS_OF
    )
    assert by(batch, "id", "source", "topic") == {
        1: ("top", "llm"),
        3: ("rising", "rag"),
    }
    assert column(
        discovery.select_batch(candidates, SearchConfig("RUST"), AS_OF), "id"
    ) == [5]
    assert not collect_records(
        discovery.select_batch(candidates, SearchConfig("go"), AS_OF)
    )


def test_search_config_rejects_zero_per_topic_limit():
    with pytest.raises(ValueError):
        SearchConfig(per_topic=0)


@pytest.mark.parametrize(
    "query", [queries.parse_search_pages, queries.search_page_rejects]
)
def test_rejected_record_is_quarantined_once_with_raw_text(
    spark, store, tmp_path, query
):
    data_dir = append_rows(
        tmp_path / "landed",
        SEARCH_PAGES,
        [page(1, [item(1)]), *[page(2, body="busy", status=429)] * 2],
    )
    for _ in range(2):
        assert query(spark, data_dir, store.folder).count() == 1
    assert by(store.table(QUARANTINE).read(), "response_id", "reason", "raw_text") == {
        2: ("http_error", "busy")
    }


def test_logs_readme_cache_hit_and_miss_counts(spark, tmp_path, caplog):
    append_rows(tmp_path, SEARCH_PAGES, [page(1, [item(1), item(2), item(3)])])
    append_rows(
        tmp_path,
        RAW_REPOS,
        [make_repo_fetch(1, fetched_at=AS_OF, readme_content="cached")],
    )
    with caplog.at_level("INFO", logger="repotide"):
        queries.attach_readmes(
            spark, append_rows(tmp_path, README_PAYLOADS, [payload(1, 2)])
        )
    assert "READMEs: 1 cached, 2 needed a download" in caplog.messages
