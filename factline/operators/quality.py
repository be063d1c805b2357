"""Validation and quality gates.

Every check comes in two parts: a report DataFrame that says what was found
(usable on its own for monitoring) and a thin gate that raises when the report
shows a failure. Reports are single aggregates per table, so a check costs one
pass over each input and only a handful of rows ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factline.contracts import MIN_INPUT_ROWS, TableContract
from factline.errors import ContractError, GateError


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def missing_columns(df: DataFrame, required: Sequence[str]) -> list[str]:
    """Required names absent from ``df``, compared exactly and case-sensitively."""
    present = set(df.columns)
    return [c for c in required if c not in present]


def check_required_columns(df: DataFrame, required: Sequence[str], table_name: str) -> None:
    """Raise ``ContractError`` naming the table and every missing column.

    Extra columns and any column types pass. Runs no Spark job.
    """
    missing = missing_columns(df, required)
    if missing:
        raise ContractError(f"Table {table_name} lacks the columns {', '.join(missing)}")


def required_columns_report(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    required: Mapping[str, Sequence[str]],
) -> DataFrame:
    """One row per (table_name, column_name) required, with ``present``.

    Built from the schemas alone; no data is read.
    """
    rows = [
        (name, column, column in set(tables[name].columns))
        for name in tables
        for column in required.get(name, ())
    ]
    schema = "table_name string, column_name string, present boolean"
    return spark.createDataFrame(rows, schema)


def null_profile(df: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """NULL count per column, one aggregate over ``df``.

    A row NULL in two columns counts in both. Empty text and ``'NaN'`` text
    are not NULL.
    """
    if not columns:
        schema = "table_name string, column_name string, null_count bigint"
        return df.sparkSession.createDataFrame([], schema)
    counts = df.agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    )
    return counts.unpivot([], list(columns), "column_name", "null_count").select(
        F.lit(table_name).alias("table_name"), "column_name", "null_count"
    )


def null_profiles(
    tables: Mapping[str, DataFrame], critical: Mapping[str, Sequence[str]]
) -> DataFrame:
    """``null_profile`` of each table's critical columns, as one report."""
    return _union(
        [null_profile(df, critical[name], name) for name, df in tables.items() if critical.get(name)]
    )


def drop_critical_nulls(df: DataFrame, critical: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any critical column; no columns is a no-op.

    A NaN in a double column counts as missing, as ``na.drop`` treats it.
    """
    if not critical:
        return df
    return df.na.drop(how="any", subset=list(critical))


def validate_tables(
    tables: Mapping[str, DataFrame], contracts: Sequence[TableContract]
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Check required columns, then drop critical NULLs, table by table.

    Stops at the first table that fails the column check (raising
    ``ContractError``). Returns the cleaned tables and a lazy report with one
    row per table: ``rows_before`` and ``rows_after``.
    """
    cleaned: dict[str, DataFrame] = {}
    reports = []
    for contract in contracts:
        df = tables[contract.name]
        check_required_columns(df, contract.required, contract.name)
        kept = drop_critical_nulls(df, contract.critical)
        cleaned[contract.name] = kept
        if contract.critical:
            keep = F.lit(True)
            for c in contract.critical:
                keep = keep & F.col(c).isNotNull()
            after = F.count_if(keep)
        else:
            after = F.count(F.lit(1))
        reports.append(
            df.agg(F.count(F.lit(1)).alias("rows_before"), after.alias("rows_after"))
            .select(F.lit(contract.name).alias("table_name"), "rows_before", "rows_after")
        )
    return cleaned, _union(reports)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(table_name, row_count)`` for each table, as one Spark job."""
    return _union(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    )


def non_empty_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: ``row_count`` and ``is_empty``."""
    return row_counts(tables).withColumn("is_empty", F.col("row_count") == 0)


def check_non_empty(report: DataFrame) -> None:
    """Raise ``GateError`` naming every empty table of a ``non_empty_report``."""
    empty = sorted(r["table_name"] for r in report.where("is_empty").collect())
    if empty:
        raise GateError(f"Empty input tables: {empty}")


def min_input_report(tables: Mapping[str, DataFrame], min_rows: int = MIN_INPUT_ROWS) -> DataFrame:
    """One row: ``total_rows`` over all tables, ``min_rows`` and ``passed``."""
    return (
        row_counts(tables)
        .agg(F.sum("row_count").cast("bigint").alias("total_rows"))
        .select(
            F.coalesce("total_rows", F.lit(0).cast("bigint")).alias("total_rows"),
            F.lit(min_rows).cast("bigint").alias("min_rows"),
        )
        .withColumn("passed", F.col("total_rows") >= F.col("min_rows"))
    )


def check_min_input(report_row) -> None:
    """Raise ``GateError`` when a collected ``min_input_report`` row did not pass."""
    if not report_row["passed"]:
        raise GateError(
            f"Input has {report_row['total_rows']} rows over all tables; "
            f"at least {report_row['min_rows']} required"
        )


def empty_output_report(facts: DataFrame) -> DataFrame:
    """One row: ``fact_rows`` and ``passed`` (at least one row)."""
    return facts.agg(F.count(F.lit(1)).alias("fact_rows")).withColumn(
        "passed", F.col("fact_rows") > 0
    )


def check_output_rows(fact_rows: int) -> None:
    """Raise ``GateError`` when the fact build produced no row."""
    if fact_rows <= 0:
        raise GateError("The fact build produced no rows; nothing is written")

