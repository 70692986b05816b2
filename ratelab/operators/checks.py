"""Data-quality gates and duplicate-key audits.

Each rule is computed as a small report DataFrame in one aggregate pass: per-key
counts first (partial aggregation before the shuffle, on keys much finer than a
series), then one total. Reports are bounded by the number of rules, columns or
series, so enforcing a gate collects only that report, never data rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelab.errors import DataQualityError


def any_null(columns: Sequence[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns]) if columns else F.lit(False)


def key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys`` with ``n``, the rows holding each key; null parts group together."""
    return dealt_by_key(df.select(*keys), keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def dealt_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows dealt to tasks by key before they are grouped.

    Raw rows compress so well that one block of a file holds many millions. Nearly all of
    their keys differ, so counting them in the task that reads the block would keep them all.
    The number of tasks is given, as small compressed shuffle blocks would be joined again.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys) if keys else df


def unique_key_report(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``rows`` and ``repeated_keys`` (distinct key values on more than one row)."""
    return key_counts(df, keys).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
    )


def null_count_report(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per listed column: ``column_name, null_count``; an empty list gives no rows."""
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, null_count bigint")
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return counts.unpivot([], list(columns), "column_name", "null_count")


def rows_per_name_report(names: DataFrame, rows: DataFrame, name_col: str = "series_name") -> DataFrame:
    """Every name of ``names`` with the count of ``rows`` carrying exactly that name (0 when none)."""
    counted = rows.groupBy(name_col).agg(F.count(F.lit(1)).alias("rows"))
    return names.select(name_col).join(counted, name_col, "left").select(
        name_col, F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )


def gate_summary(df: DataFrame, dataset: str, required: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """``dataset, rule, failing_count, passed`` for non_empty, no_nulls and unique_key, in one pass."""
    rows = dealt_by_key(df.select(*keys, any_null(required).alias("_null")), keys)
    per_key = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.count_if("_null").alias("nulls"))
    totals = per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("no_nulls"),
        F.count_if(F.col("n") > 1).alias("unique_key"),
    ).withColumn("non_empty", F.when(F.col("rows") == 0, F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
    rules = totals.unpivot([], ["non_empty", "no_nulls", "unique_key"], "rule", "failing_count")
    return rules.select(
        F.lit(dataset).alias("dataset"), "rule", "failing_count", (F.col("failing_count") == 0).alias("passed")
    )


def duplicate_key_report(tables: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """``table_name, row_count, duplicate_key_count`` per (name, table, keys), in one job."""
    parts = [
        unique_key_report(df, keys).select(
            F.lit(name).alias("table_name"),
            F.col("rows").alias("row_count"),
            F.col("repeated_keys").alias("duplicate_key_count"),
        )
        for name, df, keys in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def materialize_report(report: DataFrame) -> DataFrame:
    """Evaluate a small report once and return it as a local DataFrame.

    Reports hold one row per rule, column, table or series, so collecting them is
    bounded; doing so lets a gate both return and enforce the same numbers.
    """
    rows = report.collect()
    return report.sparkSession.createDataFrame(rows, report.schema)


def enforce(report: DataFrame, dataset: str, failed, label_col: str | None = None, count_col: str | None = None):
    """Raise ``DataQualityError`` when any report row meets ``failed``; return the report otherwise."""
    bad = report.where(failed).collect()
    if bad:
        failures = {}
        for i, row in enumerate(bad):
            label = row[label_col] if label_col else (count_col or f"rule{i}")
            failures[str(label)] = row[count_col] if count_col else False
        raise DataQualityError(dataset, failures)
    return report


def enforce_gate_summary(summary: DataFrame, dataset: str) -> DataFrame:
    """Fail with the failing count of every broken rule of a ``gate_summary``."""
    return enforce(summary, dataset, ~F.col("passed"), "rule", "failing_count")
