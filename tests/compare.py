"""Compare Spark results with each other and with DuckDB."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import redirect_stdout
from io import StringIO
from operator import itemgetter
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB with a view for each table in the data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def collect_records(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def _sort_key(row: dict) -> tuple[str, str]:
    non_floats = [value for value in row.values() if not isinstance(value, float)]
    return repr(non_floats), repr(
        [round(value, 6) for value in row.values() if isinstance(value, float)]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
    return left == right


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(getattr(field.type, "value_type", field.type)))
        for field in table.schema
    ]


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[dict]
) -> None:
    """Assert that the rows match in any order. Also compare schemas, unless ``expected`` is a plain list."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    if isinstance(expected, pa.Table):
        assert _get_column_types(actual) == _get_column_types(expected), (
            _get_column_types(actual),
            _get_column_types(expected),
        )
        expected = expected.to_pylist()
    actual_rows = sorted(actual.to_pylist(), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert left.keys() == right.keys()
        differences = {
            name: (left[name], right[name])
            for name in left
            if not _values_match(left[name], right[name])
        }
        assert not differences, f"{differences} in {left}"


def by(data: DataFrame | pa.Table, key: str, *value_cols: str) -> dict:
    """Index rows by a unique key. Each entry is one column's value, a tuple of several, or by default the whole row."""
    records = collect_records(data)
    get_value = itemgetter(*value_cols) if value_cols else dict
    assert len({row[key] for row in records}) == len(records), f"{key} repeats"
    return {row[key]: get_value(row) for row in records}


def column(df: DataFrame, name: str, order_by: str | None = None) -> list:
    """Collect a column's values, sorted by ``order_by`` or, by default, by the column itself."""
    return [
        row[name]
        for row in sorted(collect_records(df), key=itemgetter(order_by or name))
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_scanned_rows(collected_df: DataFrame) -> int:
    """Count the rows output by the Parquet scans of a DataFrame that has already been collected."""

    def sum_scan_rows(node) -> int:
        name = node.nodeName()
        if name.startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return sum_scan_rows(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        return sum(
            sum_scan_rows(node.children().apply(index))
            for index in range(node.children().size())
        )

    return sum_scan_rows(collected_df._jdf.queryExecution().executedPlan())


def collect_shuffle_metrics(
    build_df: Callable[[], DataFrame],
) -> list[tuple[set[str], int]]:
    """Run a query and return the columns and row count of each shuffle, including those in its checkpoints."""

    def iter_shuffles(node) -> Iterator[tuple[set[str], int]]:
        name = node.nodeName()
        if name == "Exchange":
            yield set(node.schema().fieldNames()), node.metrics().apply(
                "shuffleRecordsWritten"
            ).value()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            yield from iter_shuffles(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        for index in range(node.children().size()):
            yield from iter_shuffles(node.children().apply(index))

    with mock.patch.object(
        ClassicFrame, "checkpoint", autospec=True, side_effect=ClassicFrame.checkpoint
    ) as spy:
        result = build_df()
    result.collect()
    executed_dfs = [*(call.args[0] for call in spy.call_args_list), result]
    return [
        shuffle
        for df in executed_dfs
        for shuffle in iter_shuffles(df._jdf.queryExecution().executedPlan())
    ]
