"""Conform DataFrames to a table's declared schema and validate its constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from repotide.schemas import TableSpec


class ConstraintViolationError(ValueError):
    """Raised when rows violate a table's not-null or unique key constraints."""


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast the declared columns by name. Missing columns get their defaults; existing nulls stay null."""
    existing_cols = set(df.columns)
    missing_cols = {
        name: lit(spec.defaults.get(name))
        for name in spec.columns
        if name not in existing_cols
    }
    return with_declared_types(df.withColumns(missing_cols), spec)


def with_declared_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select the declared columns present in ``df``, in schema order and cast to their declared types."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {dtype})"
            for name, dtype in spec.columns.items()
            if name in existing_cols
        )
    )


def empty(spark: SparkSession, spec: TableSpec) -> DataFrame:
    """Create an empty DataFrame with the declared schema, which the optimizer recognises as empty."""
    return conform_to_schema(spark.range(0).limit(0).drop("id"), spec)


def schema_differences(df: DataFrame, spec: TableSpec) -> list[str]:
    """Return one message for each column that is missing, undeclared or of the wrong type."""
    actual_types = dict(df.dtypes)
    return [
        f"{spec.name}.{name}: declared {spec.columns.get(name, 'nowhere')}, found {actual_types.get(name, 'nowhere')}"
        for name in {**spec.columns, **actual_types}
        if spec.columns.get(name) != actual_types.get(name)
    ]


def constraint_report(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return one row per table constraint with its violation count, computed in a single scan.

    Nulls in a required column are not-null violations. Rows beyond the first for each key are key violations.
    """

    def sum_or_zero(counts: Column | str) -> Column:
        return coalesce(F.sum(counts), lit(0))

    def build_report_row(rule: str, columns: str, violations: Column) -> Column:
        return struct(
            lit(spec.name), lit(rule), lit(columns), sum_or_zero("_rows"), violations
        )

    # Null keys can be counted from the grouping keys, so only non-key columns need null counts in the shuffle.
    null_count_cols = {
        name: f"_null_{name}" for name in spec.required if name not in spec.key
    }
    key_counts_df = df.groupBy(*spec.key).agg(
        count("*").alias("_rows"),
        *(
            count_if(isnull(name)).alias(alias)
            for name, alias in null_count_cols.items()
        ),
    )
    null_counts = {
        name: null_count_cols.get(name) or when(isnull(name), col("_rows"))
        for name in spec.required
    }
    report_rows = [
        build_report_row("not_null", name, sum_or_zero(counts))
        for name, counts in null_counts.items()
    ]
    report_rows.append(
        build_report_row("key", ",".join(spec.key), sum_or_zero("_rows") - count("*"))
    )
    return (
        key_counts_df.agg(inline(array(*report_rows)))
        .toDF("table_name", "rule", "column_names", "checked_rows", "violations")
        .withColumn("passed", col("violations") == 0)
    )


def enforce_constraints(df: DataFrame, spec: TableSpec) -> None:
    """Raise :class:`ConstraintViolationError` if ``df`` violates any of the table's constraints."""
    failed_checks = constraint_report(df, spec).filter("NOT passed").collect()
    if failed_checks:
        details = "; ".join(
            f"{row.rule} on {row.column_names}: {row.violations} rows"
            for row in failed_checks
        )
        raise ConstraintViolationError(f"{spec.name} breaks its rules ({details})")
