"""Test the CLI end to end, from argument parsing to printed output."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pytest

from repotide import cli
from repotide.jobs import queries as jobs
from repotide.schemas import RAW_CONTRIBUTORS, RAW_RELEASES, RAW_REPOS, SEARCH_PAGES
from repotide.streaming import queries as streams
from tests.compare import column
from tests.rows import (
    make_repo_fetch,
    item,
    append_rows,
    make_contributor,
    page,
    make_release,
)

AS_OF_ARG = "--as-of 2025-06-30T14:00+02:00"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a CLI runner that expands DATA and STORE to their options and TMP to a temporary directory."""
    data_dir = append_rows(
        tmp_path / "landed", RAW_REPOS, [make_repo_fetch(1, topics=["nlp"], stars=5)]
    )
    append_rows(
        data_dir,
        SEARCH_PAGES,
        [
            page(
                1,
                [
                    item(2),
                    item(3, language="Go", stargazers_count=9),
                    item(4, language="Go"),
                ],
            )
        ],
    )
    append_rows(data_dir, RAW_CONTRIBUTORS, [make_contributor(1, "ada")])
    append_rows(data_dir, RAW_RELEASES, [make_release(1, 1, None)])

    def run_command(line: str):
        options = {
            "DATA": f"--data-dir={data_dir}",
            "STORE": f"--store-dir={tmp_path}/store",
        }
        argv = [
            options.get(token, token.replace("TMP", str(tmp_path)))
            for token in line.split()
        ]
        cli.run(spark, cli.build_parser().parse_args(argv))
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout

    return run_command


def test_daily_workflow_end_to_end(run):
    report = run(
        f"daily DATA STORE --export-dir TMP/export --language go --per-topic 1 {AS_OF_ARG}"
    )
    assert (
        report["ingest"]["rows_ingested"],
        report["repos_written"],
        report["export"]["rows"],
    ) == (1, 2, 2)
    assert run(f"snapshot DATA STORE {AS_OF_ARG}") == {"rows_written": 2}
    assert run("backfill DATA STORE") == {"rows_written": 1}
    assert run("alerts DATA STORE") == {"alerts_changed": 0}
    assert run("publish DATA STORE --dashboard-dir TMP/dashboard")["leaderboard"] == 2
    output = run("view leaderboard --export-dir TMP/export --ticked NLP")
    assert "owner/repo1" in output and "owner/repo3" not in output
    assert run("page --full-name owner/repo1 DATA STORE")["top_logins"] == ["ada"]
    assert run("compact STORE") == {"compacted": ["raw_repos"]}
    assert any(
        "/raw_repos/" in path
        for path in run("unused --folders TMP/store TMP/export")["unused"]
    )


def test_pipeline_stages_run_individually(run):
    assert run("migrate --layout-dirs TMP/landed/raw_repos.parquet STORE") == {
        "rows_written": 1
    }
    assert run(f"ingest DATA STORE {AS_OF_ARG}")["rows_ingested"] == 1
    assert run("stream --name ingest_pages DATA STORE --files-per-batch 1") == {
        "last_micro_batch": 0
    }
    assert run(
        "load_fetches --table raw_contributors DATA STORE --since 2025-06-01"
    ) == {"rows_written": 1}
    assert run("load_releases DATA STORE") == {"months_merged": ["2025-06"]}
    assert run(f"transform DATA STORE {AS_OF_ARG}") == {"repos_written": 4}
    assert run("export STORE --export-dir TMP/export")["rows"] == 4


def test_analytics_and_queue_queries_read_stored_job_output(run, spark, tmp_path):
    run("snapshot DATA STORE --as-of 2025-06-30")
    next_week_arg = "--as-of 2025-07-07"
    append_rows(
        tmp_path / "landed", SEARCH_PAGES, [page(2, [item(1, stargazers_count=12)])]
    )
    assert "owner/repo1" in run(f"query refetch_queue DATA STORE {next_week_arg}")
    run(f"ingest DATA STORE {next_week_arg}")
    assert "owner/repo1" not in run(f"query refetch_queue DATA STORE {next_week_arg}")
    run(f"snapshot DATA STORE {next_week_arg}")
    run("query weekly_star_growth DATA STORE --output TMP/growth")
    assert column(spark.read.parquet(f"{tmp_path}/growth").dropna(), "star_gain") == [7]


def test_query_writes_full_result_to_parquet(run, spark, tmp_path):
    assert (
        run("query search_by_name DATA --terms REPO nothing --output TMP/found")[
            "rows_written"
        ]
        == 1
    )
    assert column(spark.read.parquet(f"{tmp_path}/found"), "term") == ["REPO"]


@pytest.mark.parametrize(
    "line",
    [
        "",
        "daily DATA",
        "query nonsense DATA",
        "query repo_page DATA",
        "transform DATA STORE --as-of soon",
    ],
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit):
        run(line)


def test_catalogue_lists_every_query():
    catalogue = Path(__file__).parents[1].joinpath("docs", "queries.md").read_text()
    modules = (*cli.QUERY_MODULES, jobs, streams)
    query_names = {
        query.__name__ for module in modules for query in cli.public_functions(module)
    }
    assert set(re.findall(r"^\| `(\w+)`", catalogue, re.MULTILINE)) == query_names
