"""Factories for small test inputs."""

from __future__ import annotations

import base64
import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from repotide.domain import AS_OF
from repotide.schemas import TableSpec

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def ago(days: float = 0, **kwargs: float) -> datetime:
    return AS_OF - timedelta(days, **kwargs)


def _to_arrow_table(spec: TableSpec, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows,
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in spec.columns.items()}),
    )


def frame(spark: SparkSession, spec: TableSpec, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling omitted columns with null."""
    return spark.createDataFrame(_to_arrow_table(spec, rows), spec.ddl)


def append_rows(data_dir: str | Path, spec: TableSpec, rows: list[dict]) -> str:
    """Append the rows to a table in ``data_dir`` as a new Parquet file and return ``data_dir``."""
    table_dir = Path(data_dir, f"{spec.name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(spec, rows), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )
    return str(data_dir)


def make_repo_fetch(repo_id: int, **overrides: object) -> dict:
    """Build a valid repository fetch record."""
    defaults = {
        "full_name": f"owner/repo{repo_id}",
        "created_at": ago(100),
        "fetched_at": ago(2),
        "is_fork": False,
    }
    return {"id": repo_id, "language": "Python", **defaults, **overrides}


def make_contributor(
    repo_id: int, login: str, contributions: int | None = 1, **overrides: object
) -> dict:
    return {
        "repo_id": repo_id,
        "login": login,
        "contributions": contributions,
        "fetched_at": ago(2),
        **overrides,
    }


def make_release(
    release_id: int, repo_id: int, published_at: datetime | None, **overrides: object
) -> dict:
    return {
        "id": release_id,
        "repo_id": repo_id,
        "published_at": published_at,
        "fetched_at": ago(2),
        **overrides,
    }


def make_daily_snapshots(
    repo_id: int, stars: list[int | None], forks: list[int] | None = None
) -> list[dict]:
    """Build one snapshot per day, ending the day before ``AS_OF``."""
    dates = [ago(days_ago).date() for days_ago in range(len(stars), 0, -1)]
    return [
        {
            "repo_id": repo_id,
            "snapshot_date": date,
            "stars": stars[index],
            "forks": forks and forks[index],
        }
        for index, date in enumerate(dates)
    ]


def item(repo_id: int | None, **overrides: object) -> dict:
    """Build a search result that passes the default search filters."""
    defaults = {
        "language": "Python",
        "topics": ["llm"],
        "created_at": "2024-01-01T00:00:00Z",
    }
    return {"id": repo_id, "full_name": f"owner/repo{repo_id}", **defaults, **overrides}


def page(response_id: int, items: list | None = None, **overrides: object) -> dict:
    """Build a successful search response."""
    defaults = {
        "topic": "llm",
        "language": "python",
        "page_number": 1,
        "fetched_at": ago(hours=3),
        "status": 200,
    }
    return {
        "response_id": response_id,
        "body": json.dumps({"items": items}),
        **defaults,
        **overrides,
    }


def payload(
    response_id: int, repo_id: int, data: bytes = b"", **overrides: object
) -> dict:
    """Build a successful README response."""
    defaults = {
        "full_name": f"owner/repo{repo_id}",
        "fetched_at": ago(hours=2),
        "status": 200,
    }
    content = base64.encodebytes(data).decode()
    return {
        "response_id": response_id,
        "repo_id": repo_id,
        "content": content,
        **defaults,
        **overrides,
    }
