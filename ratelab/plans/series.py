"""Plans over the typed table (silver) that inspect each series' calendar:
gaps, repeated months, latest values and monthly statistics, plus catalog checks.

The typed table holds one row per series and date, so any per-series window is
bounded by the series' calendar (a few thousand business days), not by the data
volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelab.functions.typing import PERCENT_TYPE
from ratelab.operators.latest import latest_per_key
from ratelab.plans.rates import MONTH, month_start

# 1970-01-05 was a Monday; weekday arithmetic counts whole weeks from it.
MONDAY_EPOCH = "1970-01-05"


def month_gaps(typed: DataFrame) -> DataFrame:
    """Calendar months without an observation inside each series' covered span."""
    months = typed.select("series_name", month_start().alias(MONTH)).distinct()
    spans = months.groupBy("series_name").agg(F.min(MONTH).alias("_first"), F.max(MONTH).alias("_last"))
    calendar = spans.select(
        "series_name",
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias(MONTH),
    )
    return calendar.join(months, ["series_name", MONTH], "left_anti").select(
        "series_name", F.col(MONTH).alias("missing_month")
    )


def _weekdays_before(day) -> F.Column:
    """Weekdays from the Monday epoch up to, not including, ``day``."""
    n = F.datediff(day, F.lit(MONDAY_EPOCH).cast("date"))
    weeks = F.floor(n / F.lit(7))
    rest = n - weeks * 7
    return weeks * 5 + F.least(rest, F.lit(5))


def _next_weekday(day) -> F.Column:
    dow = F.dayofweek(day)  # 1 = Sunday, 7 = Saturday
    return F.when(dow == 7, F.date_add(day, 2)).when(dow == 1, F.date_add(day, 1)).otherwise(day)


def _previous_weekday(day) -> F.Column:
    dow = F.dayofweek(day)
    return F.when(dow == 7, F.date_sub(day, 1)).when(dow == 1, F.date_sub(day, 2)).otherwise(day)


def daily_gap_report(typed: DataFrame, catalog: DataFrame, max_gap: int = 3) -> DataFrame:
    """Runs of missing weekdays between consecutive dates of daily series longer than ``max_gap``."""
    daily = catalog.where(F.col("frequency") == "daily").select("series_name")
    dates = typed.join(daily, "series_name", "left_semi").select("series_name", "reference_date").distinct()
    w = Window.partitionBy("series_name").orderBy("reference_date")
    pairs = dates.select(
        "series_name",
        F.lag("reference_date").over(w).alias("_prev"),
        F.col("reference_date").alias("_next"),
    ).where(F.col("_prev").isNotNull())
    first_missing = F.date_add("_prev", 1)
    missing = _weekdays_before(F.col("_next")) - _weekdays_before(first_missing)
    return pairs.where(missing > F.lit(max_gap)).select(
        "series_name",
        _next_weekday(first_missing).alias("gap_start"),
        _previous_weekday(F.date_sub("_next", 1)).alias("gap_end"),
        missing.cast("int").alias("weekdays_missing"),
    )


def multi_date_months(typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly series holding two or more observations in one calendar month."""
    monthly = catalog.where(F.col("frequency") == "monthly").select("series_name")
    rows = typed.join(monthly, "series_name", "left_semi")
    return (
        rows.groupBy("series_name", month_start().alias(MONTH))
        .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_set("reference_date")).alias("dates"))
        .where(F.col("rows") >= 2)
    )


def latest_value_per_series(typed: DataFrame) -> DataFrame:
    """Each series' most recent observation; ties by later update, then greater file."""
    return latest_per_key(
        typed, ["series_name"], ["reference_date", "updated_at", "source_file"], ["value_pct"]
    ).select("series_name", "reference_date", "value_pct", "source_file")


def monthly_rate_stats(typed: DataFrame) -> DataFrame:
    """Per series and month: days, min, max, mean, first and last value."""
    # Of two rows on the first or last date, the one updated last counts.
    earliest = F.min(F.struct("reference_date", -F.unix_micros("updated_at"), "value_pct"))
    latest = F.max(F.struct("reference_date", "updated_at", "value_pct"))
    return typed.groupBy("series_name", month_start().alias(MONTH)).agg(
        F.count(F.lit(1)).alias("days"),
        F.min("value_pct").alias("min_pct"),
        F.max("value_pct").alias("max_pct"),
        F.avg("value_pct").cast(PERCENT_TYPE).alias("mean_pct"),
        earliest["value_pct"].alias("first_pct"),
        latest["value_pct"].alias("last_pct"),
    )


def deflator_integrity(catalog: DataFrame) -> DataFrame:
    """Whether each rate series names an existing monthly inflation series as deflator."""
    rates = catalog.where(F.col("kind") == "rate").select("series_name", "deflator_id")
    targets = catalog.select(
        F.col("series_id").alias("deflator_id"), F.col("kind").alias("_kind"), F.col("frequency").alias("_freq")
    )
    joined = rates.join(targets, "deflator_id", "left")
    status = (
        F.when(F.col("deflator_id").isNull(), "no_deflator")
        .when(F.col("_kind").isNull(), "unknown")
        .when((F.col("_kind") != "inflation") | (F.col("_freq") != "monthly"), "wrong_kind")
        .otherwise("ok")
    )
    return joined.select("series_name", "deflator_id", status.alias("status"))
