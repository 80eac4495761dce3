"""Declarative data-quality checks.

Each check returns its violating rows or a failure count; zero is a pass.  Row
checks of one table are evaluated together in a single aggregate, so a suite
scans every table once for all of them.  Grouped checks (uniqueness) need their
own aggregation; referential checks are anti-joins against a size-checked
dimension.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from monthwise.functions import small_dimension

SUMMARY_SCHEMA = "table_name string, check_name string, column_name string, failures bigint"


@dataclass(frozen=True)
class RowCheck:
    """A rule on single rows: ``violates`` is true for a failing row."""

    check_name: str
    column_name: str
    violates: Column


def not_null(column: str) -> RowCheck:
    return RowCheck("not_null", column, F.col(column).isNull())


def between(column: str, low, high, check_name: str = "between") -> RowCheck:
    """Inclusive range; NULL passes."""
    c = F.col(column)
    return RowCheck(check_name, column, c.isNotNull() & ~c.between(low, high))


def accepted_values(column: str, values) -> RowCheck:
    """Membership in a fixed list; NULL passes; exact and case-sensitive."""
    c = F.col(column)
    return RowCheck("accepted_values", column, c.isNotNull() & ~c.isin(*values))


def predicate(check_name: str, column: str, violates: Column) -> RowCheck:
    return RowCheck(check_name, column, violates)


def row_check_summary(df: DataFrame, table_name: str, checks: list[RowCheck]) -> DataFrame:
    """Failure counts of all ``checks`` on ``df`` from one aggregate."""
    return scoped_check_summary(df, [(table_name, F.lit(True), c) for c in checks])


def scoped_check_summary(df: DataFrame, checks: list[tuple[str, Column, RowCheck]]) -> DataFrame:
    """Failure counts of checks on ``df`` and on views that are filters of it.

    Each entry is ``(table_name, scope, check)``: the check counts rows inside
    ``scope`` (the filter that defines the view).  A base table and every view
    filtered from it are thus checked in one scan.
    """
    counts = df.agg(*[F.count_if(scope & c.violates).alias(f"_c{i}") for i, (_, scope, c) in enumerate(checks)])
    rows = F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(c.check_name).alias("check_name"),
                 F.lit(c.column_name).alias("column_name"), F.col(f"_c{i}").cast("long").alias("failures"))
        for i, (table, _, c) in enumerate(checks)
    ])
    return counts.select(F.inline(rows))


def null_counts(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """NULL count of each column: ``(table_name, column_name, failures)``."""
    return row_check_summary(df, table_name, [not_null(c) for c in columns]).drop("check_name")


def repeated_keys(df: DataFrame, columns: list[str]) -> DataFrame:
    """Key values occurring more than once (rows with a NULL key part ignored)."""
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    return (df.where(present).groupBy(*columns).agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def unique_violations(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Repeated keys as ``(table_name, column_name, key_text, occurrences)``."""
    dups = repeated_keys(df, columns)
    return dups.select(
        F.lit(table_name).alias("table_name"), F.lit(",".join(columns)).alias("column_name"),
        F.concat_ws("|", *[F.col(c).cast("string") for c in columns]).alias("key_text"), "occurrences")


def unique_summary(df: DataFrame, table_name: str, columns: list[str], check_name: str = "unique") -> DataFrame:
    """Rows whose key occurs more than once, as one summary row."""
    failures = repeated_keys(df, columns).agg(F.coalesce(F.sum("occurrences"), F.lit(0)).cast("long").alias("f"))
    return failures.select(F.lit(table_name).alias("table_name"), F.lit(check_name).alias("check_name"),
                           F.lit(",".join(columns)).alias("column_name"), F.col("f").alias("failures"))


def orphans(child: DataFrame, parent: DataFrame, column: str, parent_column: str | None = None) -> DataFrame:
    """Child rows whose non-null ``column`` has no match in the parent."""
    keys = parent.select(F.col(parent_column or column).alias(column)).distinct()
    return child.where(F.col(column).isNotNull()).join(small_dimension(keys), column, "left_anti")


def count_summary(df: DataFrame, table_name: str, check_name: str, column_name: str) -> DataFrame:
    """Row count of a violation frame as one summary row."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("failures")).select(
        F.lit(table_name).alias("table_name"), F.lit(check_name).alias("check_name"),
        F.lit(column_name).alias("column_name"), "failures")


def freshness(newest: Column, now: Column, warn_hours: float, error_hours: float):
    """Age in hours of the newest load and its grade: pass, warn or error.

    A source without any load is an error.
    """
    age = F.timestamp_diff("MICROSECOND", newest, now).cast("double") / F.lit(3_600_000_000.0)
    status = (F.when(newest.isNull() | (age > error_hours), F.lit("error"))
              .when(age > warn_hours, F.lit("warn")).otherwise(F.lit("pass")))
    return age, status
