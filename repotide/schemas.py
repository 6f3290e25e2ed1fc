"""Schemas for the input tables and the tables written by the batch jobs.

Timestamps have no time zone and are interpreted as UTC. Parquet does not enforce key or not-null constraints, so they
are declared here and checked by :mod:`repotide.operators.validation`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

SCHEMA_VERSION = "0.1.0"


@dataclass(frozen=True)
class TableSpec:
    """A table's name, ordered columns with their SQL types, and constraints.

    Set ``is_looked_up`` to false to skip sorting the files of a table that is only read by full scan, never by key.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    defaults: Mapping[str, int | bool | str] = field(default_factory=dict)
    is_looked_up: bool = True

    @property
    def names(self) -> list[str]:
        return list(self.columns)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    def types_of(self, *column_names: str) -> dict[str, str]:
        """Return the given columns and their SQL types, for reuse in another table spec."""
        return {name: self.columns[name] for name in column_names}


COUNT_COLUMNS = ("stars", "forks", "open_issues", "watchers", "size_kb")

RAW_REPOS = TableSpec(
    "raw_repos",
    {
        "id": "bigint",
        "full_name": "string",
        "owner": "string",
        "name": "string",
        "description": "string",
        "language": "string",
        "stars": "int",
        "forks": "int",
        "open_issues": "int",
        "watchers": "int",
        "size_kb": "int",
        "created_at": "timestamp_ntz",
        "updated_at": "timestamp_ntz",
        "pushed_at": "timestamp_ntz",
        "fetched_at": "timestamp_ntz",
        "topics": "array<string>",
        "license": "string",
        "homepage": "string",
        "default_branch": "string",
        "is_fork": "boolean",
        "is_archived": "boolean",
        "readme_content": "string",
    },
    key=("id",),
    required=("id", "full_name", "fetched_at"),
    defaults={
        **dict.fromkeys(COUNT_COLUMNS, 0),
        "is_fork": False,
        "is_archived": False,
    },
)

RAW_CONTRIBUTORS = TableSpec(
    "raw_contributors",
    {
        "repo_id": "bigint",
        "login": "string",
        "contributions": "int",
        "fetched_at": "timestamp_ntz",
    },
    key=("repo_id", "login"),
    required=("repo_id", "login", "fetched_at"),
    defaults={"contributions": 0},
)

RAW_RELEASES = TableSpec(
    "raw_releases",
    {
        "id": "bigint",
        "repo_id": "bigint",
        "tag_name": "string",
        "name": "string",
        "published_at": "timestamp_ntz",
        "is_prerelease": "boolean",
        "fetched_at": "timestamp_ntz",
    },
    key=("id",),
    required=("id", "repo_id", "fetched_at"),
    defaults={"is_prerelease": False},
)

REPO_SNAPSHOTS = TableSpec(
    "repo_snapshots",
    {
        "repo_id": "bigint",
        "snapshot_date": "date",
        "stars": "int",
        "forks": "int",
        "open_issues": "int",
    },
    key=("repo_id", "snapshot_date"),
    required=("repo_id", "snapshot_date"),
)

SEARCH_PAGES = TableSpec(
    "search_pages",
    {
        "response_id": "bigint",
        "topic": "string",
        "language": "string",
        "created_after": "date",
        "page_number": "int",
        "fetched_at": "timestamp_ntz",
        "status": "int",
        "body": "string",
    },
    key=("response_id",),
)

README_PAYLOADS = TableSpec(
    "readme_payloads",
    {
        "response_id": "bigint",
        "repo_id": "bigint",
        "full_name": "string",
        "fetched_at": "timestamp_ntz",
        "status": "int",
        "content": "string",
    },
    key=("response_id",),
)

PACKAGE_DOWNLOADS = TableSpec(
    "package_downloads",
    {
        "package": "string",
        "repo_id": "bigint",
        "download_date": "date",
        "downloads": "bigint",
        "reported_at": "timestamp_ntz",
    },
    key=("package", "download_date"),
)

REPOS = TableSpec(
    "repos",
    {
        **RAW_REPOS.types_of(
            "id", "full_name", "owner", "name", "description", "language"
        ),
        **RAW_REPOS.types_of(
            "stars", "forks", "open_issues", "watchers", "topics", "license", "homepage"
        ),
        **RAW_REPOS.types_of("created_at", "pushed_at", "fetched_at"),
        "repo_age_days": "int",
        "days_since_push": "int",
        "stars_per_day": "float",
        "fork_to_star_ratio": "float",
        "contributor_count": "int",
        "release_count": "int",
        "latest_release_date": "timestamp_ntz",
        "days_since_release": "int",
        "momentum_score": "float",
        "maintenance_score": "float",
        "category": "string",
        **RAW_REPOS.types_of("is_archived", "readme_content"),
    },
    key=("id",),
    required=("id", "full_name"),
    defaults={"is_archived": False},
    is_looked_up=False,
)

STORED_RELEASES = TableSpec(
    RAW_RELEASES.name,
    {**RAW_RELEASES.columns, "first_fetched_at": "timestamp_ntz"},
    key=RAW_RELEASES.key,
    required=RAW_RELEASES.required,
)

SNAPSHOT_HISTORY = TableSpec(
    REPO_SNAPSHOTS.name,
    {
        **REPO_SNAPSHOTS.columns,
        **REPOS.types_of("momentum_score", "maintenance_score"),
        "origin": "string",
    },
    key=REPO_SNAPSHOTS.key,
    required=REPO_SNAPSHOTS.required,
    defaults={"origin": "stored"},
)

QUARANTINE = TableSpec(
    "quarantine",
    {
        "response_id": "bigint",
        "item_pos": "int",
        "reason": "string",
        **SEARCH_PAGES.types_of("topic", "status", "fetched_at"),
        "raw_text": "string",
    },
    key=("response_id", "item_pos"),
)

METADATA = TableSpec("metadata", {"key": "string", "value": "string"}, key=("key",))

INPUT_TABLES = (
    RAW_REPOS,
    RAW_CONTRIBUTORS,
    RAW_RELEASES,
    REPO_SNAPSHOTS,
    SEARCH_PAGES,
    README_PAYLOADS,
    PACKAGE_DOWNLOADS,
)
KEYED_TABLES = (
    RAW_REPOS,
    RAW_CONTRIBUTORS,
    STORED_RELEASES,
    REPOS,
    QUARANTINE,
    METADATA,
)
