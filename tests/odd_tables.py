"""Generate small edge-case tables with nulls, ties, duplicates, extreme values and boundary timestamps.

One hot key accounts for about a third of the rows. All data, including the malformed responses, is synthetic.
"""

from __future__ import annotations

import functools
import json
from datetime import datetime
from random import Random

from tests.rows import ago, item, page, payload

HOT_REPO_ID = 1
_REPO_IDS = range(1, 70)
_COUNTS = (None, 0, 0, 1, 7, 7, 60, 120, 1_500, -3, 2**31 - 1, -(2**31))
_TOPICS = (
    "llm",
    "rag",
    "nlp",
    "yolo",
    "mlops",
    "LLM",
    " rag ",
    "",
    None,
    "cli",
    "web",
    "é",
    "𝒳",
)
_NAMES = (
    None,
    "",
    "brindlevo/Tessavek",
    "marnoq/fenlith_v2",
    "a%/x.py",
    "Lab/É",
    "$1\\/odd",
    "o/p",
    "o/q",
    "o/r",
)
_READMES = (
    None,
    "",
    "plain words",
    '![a](x.png)\r\n<img src="/y.svg"> ![b](https://example.org/z.png) 𝒳',
)
_TIMES = (
    *(
        ago(days)
        for days in (
            -2,
            0,
            0.5,
            1,
            1.5,
            7,
            14,
            15,
            29.5,
            59.5,
            60,
            89.99,
            90,
            91,
            364,
            365,
            366,
        )
    ),
    ago(1, microseconds=1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2019, 1, 31, 23, 59, 59),
)
_ISO_TIMES = (
    None,
    "soon",
    "2025-06-20T10:00:00Z",
    "2025-05-02T01:00:00+02:00",
    "2025-05-01T23:30:00.25-01:00",
)


def _generate_repo_id(draw: Random) -> int:
    return HOT_REPO_ID if draw.random() < 1 / 3 else draw.choice(_REPO_IDS)


def _generate_fetch_time(draw: Random) -> datetime:
    return (
        draw.choice(_TIMES[:9])
        if draw.random() < 0.5
        else ago(hours=draw.randrange(2_000))
    )


def _generate_topics(draw: Random) -> list | None:
    return draw.choices(_TOPICS, k=draw.randrange(7)) if draw.random() < 0.9 else None


def _generate_repo_fetch(draw: Random) -> dict:
    return {
        "id": _generate_repo_id(draw),
        "fetched_at": _generate_fetch_time(draw),
        "full_name": draw.choice(_NAMES),
        "owner": draw.choice((None, "big", "big", "Big", "small")),
        "description": draw.choice((None, "", " ", "𝒳" * 200, "𝒳" * 201)),
        "language": draw.choice((None, "Python", "python", "python", " python", "Go")),
        **{
            name: draw.choice(_COUNTS)
            for name in ("stars", "forks", "open_issues", "watchers", "size_kb")
        },
        **{
            name: draw.choice((None, *_TIMES))
            for name in ("created_at", "updated_at", "pushed_at")
        },
        "topics": _generate_topics(draw),
        "license": draw.choice((None, "", "MIT", "none")),
        "homepage": draw.choice((None, "", "https://example.org")),
        "is_fork": draw.choice((None, True, *[False] * 8)),
        "is_archived": draw.choice((None, True, False, False)),
        "readme_content": draw.choice(_READMES),
    }


def _generate_contributor(draw: Random) -> dict:
    repo_id = _generate_repo_id(draw) + draw.choice((0, 0, 0, 0, 40))
    shared_login = f"p{repo_id // 3 + draw.randrange(2)}-{draw.randrange(2)}"
    frequent_login = (
        "everywhere" if repo_id % 3 == 1 and repo_id < 60 else "helper[bot]"
    )
    login = draw.choice(
        (
            shared_login,
            shared_login,
            shared_login.upper(),
            frequent_login,
            f"passer{draw.randrange(9_999)}",
        )
    )
    return {
        "repo_id": repo_id,
        "login": login,
        "fetched_at": _generate_fetch_time(draw),
        "contributions": draw.choice(_COUNTS),
    }


def _generate_release(draw: Random) -> dict:
    return {
        "id": draw.randrange(200),
        "fetched_at": _generate_fetch_time(draw),
        "repo_id": _generate_repo_id(draw),
        "tag_name": draw.choice((None, "v1", "v2")),
        "published_at": draw.choice(
            (None, draw.choice(_TIMES), ago(hours=draw.randrange(900)))
        ),
        "is_prerelease": draw.choice((None, True, False)),
    }


def _generate_snapshot(draw: Random) -> dict:
    days_ago = draw.randrange(36)
    stars = (
        draw.choice(_COUNTS)
        if draw.random() < 0.15
        else 5 * (40 - days_ago) + draw.choice((0, 0, 30, 90))
    )
    counters = {"stars": stars, "forks": draw.choice(_COUNTS)}
    return {
        "repo_id": draw.randrange(40),
        "snapshot_date": ago(days_ago).date(),
        **counters,
    }


def _generate_search_page(draw: Random) -> dict:
    items = [
        item(
            draw.choice((None, 900, *(_generate_repo_id(draw) for _ in range(8)))),
            full_name=draw.choice(_NAMES),
            stargazers_count=draw.choice(_COUNTS),
            created_at=draw.choice(_ISO_TIMES),
            topics=_generate_topics(draw),
            fork=draw.choice((None, True, False)),
            license=draw.choice((None, {"spdx_id": "MIT"})),
        )
        for _ in range(draw.randrange(6))
    ]
    # The truncated, concatenated and non-JSON bodies are synthetic test data.
    valid_body = json.dumps({"items": items}, indent=draw.choice((None, 1)))
    return page(
        draw.randrange(120),
        body=draw.choice(
            (
                None,
                "",
                "{}",
                "[]",
                "null",
                "<html>",
                valid_body[:-3],
                valid_body + "x",
                valid_body * 2,
                *[valid_body] * 20,
            )
        ),
        status=draw.choice((403, 429, 502, *[200] * 12)),
        topic=draw.choice(("llm", "llm", "LLM", "rag")),
        created_after=draw.choice((None, ago(60).date())),
        fetched_at=ago(minutes=30 * draw.randrange(40), seconds=draw.choice((0, 0, 1))),
    )


def _generate_readme_payload(draw: Random) -> dict:
    # The invalid UTF-8 and base64 values are synthetic test data.
    readme_bytes = draw.choice(
        (b"", b"# Title\r\n", "𝒳é".encode() * 40, b"cut \xf0\x9f\x98 \xff\xed\xa0\x80")
    )
    response = payload(
        draw.randrange(200),
        _generate_repo_id(draw),
        readme_bytes,
        fetched_at=ago(minutes=30 * draw.randrange(40)),
    )
    content = draw.choice((None, "!!!!", "YQ", "YQ==YQ==", *[response["content"]] * 8))
    return {
        **response,
        "content": content,
        "status": draw.choice((403, 404, 200, 200, 200)),
    }


def _generate_download(draw: Random) -> dict:
    package_id = draw.randrange(30)
    return {
        "package": f"package{package_id}",
        "download_date": ago(draw.randrange(32)).date(),
        "reported_at": ago(draw.randrange(2)),
        "repo_id": draw.choice((None, _generate_repo_id(draw), package_id, package_id)),
        "downloads": draw.choice((None, 0, 5, 5, 40, 2**40)),
    }


@functools.cache
def odd_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return the rows of each input table by table name. Rows with the same key are exact duplicates."""
    draw = Random(seed)

    def generate_table(
        row_factory, count: int, *key_columns: str, add_duplicates: bool = True
    ) -> list[dict]:
        generated_rows = (row_factory(draw) for _ in range(count))
        rows = list(
            {
                tuple(row[name] for name in key_columns): row for row in generated_rows
            }.values()
        )
        rows += rows[:20] + rows[-1:] * 30 if add_duplicates else []
        return draw.sample(rows, len(rows))

    return {
        "raw_repos": generate_table(_generate_repo_fetch, 400, "id", "fetched_at"),
        "raw_contributors": generate_table(
            _generate_contributor, 900, "repo_id", "login", "fetched_at"
        ),
        "raw_releases": generate_table(_generate_release, 400, "id", "fetched_at"),
        "repo_snapshots": generate_table(
            _generate_snapshot, 2_600, "repo_id", "snapshot_date", add_duplicates=False
        ),
        "search_pages": generate_table(_generate_search_page, 150, "response_id"),
        "readme_payloads": generate_table(_generate_readme_payload, 200, "response_id"),
        "package_downloads": generate_table(
            _generate_download, 700, "package", "download_date", "reported_at"
        ),
    }
