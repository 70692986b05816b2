"""Monthly real rates: mean nominal rate, its deflator's inflation, the Fisher
real rate and trailing compounding, for any number of rate series at once.

Inputs are the typed observations (``series_name, reference_date, value_pct``)
and the series catalog. Every window is partitioned by series, never by a
constant, so no step funnels all rows into one task; the catalog side of each
join is one row per series and is broadcast by the planner on its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelab.functions import rates as R
from ratelab.functions.typing import PERCENT_TYPE

MONTH = "reference_month"


def month_start(col: str = "reference_date"):
    return F.trunc(F.col(col), "month")


def deflated_series(catalog: DataFrame) -> DataFrame:
    """Rate series with the name of the catalog series that deflates them.

    Rate series without a deflator, or naming an unknown one, are left out.
    Columns: ``series_name, deflator_name, entity_id``.
    """
    rates = catalog.where((F.col("kind") == "rate") & F.col("deflator_id").isNotNull()).select(
        "series_name", "deflator_id", "entity_id"
    )
    deflators = catalog.select(
        F.col("series_id").alias("deflator_id"), F.col("series_name").alias("deflator_name")
    )
    return rates.join(deflators, "deflator_id").select("series_name", "deflator_name", "entity_id")


def monthly_mean(typed: DataFrame) -> DataFrame:
    """Unweighted mean of each series' values per calendar month, to 8 places.

    Every row weighs once and missing days are ignored. The aggregate is partial
    per partition first, so a series holding most rows still spreads over tasks.
    """
    return typed.groupBy("series_name", month_start().alias(MONTH)).agg(
        F.avg("value_pct").cast(PERCENT_TYPE).alias("mean_pct")
    )


def month_align(typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Observations of monthly series moved to the first day of their month, unmerged."""
    monthly = catalog.where(F.col("frequency") == "monthly").select("series_name")
    return typed.join(monthly, "series_name", "left_semi").select(
        "series_name", month_start().alias(MONTH), "value_pct"
    )


def paired_months(typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """``series_id, series_name, deflator_name, months``: months in which a rate series and its
    deflator both have rows, for each rate series with any."""
    months = typed.select("series_name", month_start().alias(MONTH)).distinct()
    pairs = deflated_series(catalog).join(catalog.select("series_name", "series_id"), "series_name")
    return (
        months.join(pairs, "series_name")
        .join(months.withColumnRenamed("series_name", "deflator_name"), ["deflator_name", MONTH])
        .groupBy("series_id", "series_name", "deflator_name")
        .agg(F.count(F.lit(1)).alias("months"), F.max(MONTH).alias("last_month"))
    )


def month_join(typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each rate series' monthly mean paired with its deflator's value of that month.

    An inner match on the month: months missing from either side are dropped,
    and a deflator with two rows in a month gives two rows.
    Columns: ``series_name, reference_month, nominal_pct, inflation_pct``.
    """
    pairs = deflated_series(catalog)
    rate_rows = typed.join(pairs.select("series_name"), "series_name", "left_semi")
    nominal = monthly_mean(rate_rows).withColumnRenamed("mean_pct", "nominal_pct")
    deflator_rows = typed.join(
        pairs.select(F.col("deflator_name").alias("series_name")).distinct(), "series_name", "left_semi"
    ).select(
        F.col("series_name").alias("deflator_name"),
        month_start().alias(MONTH),
        F.col("value_pct").alias("inflation_pct"),
    )
    return (
        nominal.join(pairs.select("series_name", "deflator_name"), "series_name")
        .join(deflator_rows, ["deflator_name", MONTH])
        .select("series_name", MONTH, "nominal_pct", "inflation_pct")
    )


def with_real_rate(joined: DataFrame) -> DataFrame:
    """Add the 10-place real rate ``r`` and its 8-place ``real_pct``."""
    return joined.withColumn("r", R.fisher_real_rate("nominal_pct", "inflation_pct")).withColumn(
        "real_pct", F.col("r").try_cast(PERCENT_TYPE)
    )


def rate_lineage(typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each monthly real rate with the files of the nominal and inflation rows behind it."""
    series = catalog.select("series_id", "series_name")
    pairs = deflated_series(catalog).join(series, "series_name")
    rate_rows = typed.join(pairs.select("series_name"), "series_name", "left_semi")
    nominal = rate_rows.groupBy("series_name", month_start().alias(MONTH)).agg(
        F.avg("value_pct").cast(PERCENT_TYPE).alias("nominal_pct"),
        F.array_sort(F.collect_set("source_file")).alias("nominal_files"),
    )
    inflation = typed.select(
        F.col("series_name").alias("deflator_name"),
        month_start().alias(MONTH),
        F.col("value_pct").alias("inflation_pct"),
        F.col("reference_date").alias("inflation_date"),
        F.col("source_file").alias("inflation_file"),
    )
    joined = nominal.join(pairs, "series_name").join(inflation, ["deflator_name", MONTH])
    return with_real_rate(joined).select(
        "series_id",
        "series_name",
        MONTH,
        "nominal_pct",
        "inflation_pct",
        "real_pct",
        "nominal_files",
        F.col("deflator_name").alias("inflation_series"),
        "inflation_date",
        "inflation_file",
    )


def fisher_rate(typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Real rate of every paired month: ``series_name, reference_month, real_pct``."""
    return with_real_rate(month_join(typed, catalog)).select("series_name", MONTH, "real_pct")


def _series_rows_window(frame_rows: int = 11):
    # Ties within a month (two deflator rows) are ordered by inflation so that a
    # recomputation gives the same answer.
    return (
        Window.partitionBy("series_name")
        .orderBy(MONTH, "inflation_pct")
        .rowsBetween(-frame_rows, Window.currentRow)
    )


def real_rate_by_series(typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly real-rate metrics of every deflated rate series, each windowed on its own.

    ``real_12m_pct`` compounds the growth factors of this row and up to 11 earlier
    rows of the series (rows, not calendar months); factors at or below zero add
    nothing and a window without any factor is null.
    """
    rated = with_real_rate(month_join(typed, catalog))
    log_sum = F.sum(R.log_factor("r")).over(_series_rows_window())
    return rated.select(
        "series_name",
        MONTH,
        "nominal_pct",
        "inflation_pct",
        "real_pct",
        R.percent_from_log_sum(log_sum).alias("real_12m_pct"),
    )


def revised_rates(old: DataFrame, new: DataFrame, catalog: DataFrame) -> DataFrame:
    """Months whose real rate or 12-month real rate differs between two typed tables.

    A month that one side lacks is null there. A series with two rows for a month on one
    side, from a deflator with two rows, fails the job.
    """
    key = ["series_name", MONTH]

    def published(typed: DataFrame, side: str) -> DataFrame:
        def only(column: str):
            twice = F.raise_error(F.concat(F.lit("two rates in one month for "), F.col("series_name")))
            return F.when(F.count(F.lit(1)) == 1, F.first(column)).otherwise(twice).alias(f"{side}_{column}")

        rates = real_rate_by_series(typed, catalog).groupBy(*key)
        return rates.agg(only("real_pct"), only("real_12m_pct"), F.lit(True).alias(f"in_{side}"))

    same = F.lit(True)
    for column in ("in_{}", "{}_real_pct", "{}_real_12m_pct"):
        same = same & F.col(column.format("old")).eqNullSafe(F.col(column.format("new")))
    return (
        published(old, "old")
        .join(published(new, "new"), key, "full")
        .where(~same)
        .select(*key, "old_real_pct", "new_real_pct", "old_real_12m_pct", "new_real_12m_pct")
    )


def real_rate_monthly(typed: DataFrame, catalog: DataFrame, series_name: str, deflator_name: str) -> DataFrame:
    """The monthly real-rate metrics of one rate series.

    Only the series and its deflator are read: the names are literals, so the
    filter reaches the Parquet scan and row groups of other series are skipped.
    """
    rows = typed.where(F.col("series_name").isin(series_name, deflator_name))
    return (
        real_rate_by_series(rows, catalog)
        .where(F.col("series_name") == series_name)
        .drop("series_name")
    )


def rolling_compound(typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Trailing 12-row compounded change of every monthly series, as a double.

    Factors ``1 + v/100`` at or below zero are left out; a window without any
    factor gives null.
    """
    aligned = month_align(typed, catalog)
    w = (
        Window.partitionBy("series_name")
        .orderBy(MONTH, "value_pct")
        .rowsBetween(-11, Window.currentRow)
    )
    f = R.plain_factor("value_pct")
    product = F.product(F.when(f > 0, f)).over(w)
    return aligned.select("series_name", MONTH, R.percent_from_product(product).alias("compounded_12m_pct"))


def real_rate_compounded_daily(typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Real rate with the month's daily rates compounded instead of averaged.

    ``nominal_compound_pct`` is null when any daily factor is at or below zero;
    ``real_pct`` is null when inflation is -100.
    """
    pairs = deflated_series(catalog)
    rate_rows = typed.join(pairs.select("series_name"), "series_name", "left_semi")
    f = R.plain_factor("value_pct")
    nominal = rate_rows.groupBy("series_name", month_start().alias(MONTH)).agg(
        F.when(F.count_if(f <= 0) == 0, R.percent_from_product(F.product(f))).alias("nominal_compound_pct")
    )
    deflator_rows = typed.join(
        pairs.select(F.col("deflator_name").alias("series_name")).distinct(), "series_name", "left_semi"
    ).select(F.col("series_name").alias("deflator_name"), month_start().alias(MONTH), F.col("value_pct").alias("inflation_pct"))
    joined = nominal.join(pairs.select("series_name", "deflator_name"), "series_name").join(
        deflator_rows, ["deflator_name", MONTH]
    )
    ratio = F.try_divide(R.plain_factor("nominal_compound_pct"), R.plain_factor("inflation_pct"))
    return joined.select(
        "series_name", MONTH, "nominal_compound_pct", "inflation_pct", R.percent_from_product(ratio).alias("real_pct")
    )


def real_rate_calendar_window(typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Trailing real rate over the 12 calendar months ending at each row's month.

    The frame is a range over a month number, so gaps shorten it instead of
    stretching it; ``months_in_window`` counts the rows it holds.
    """
    rated = with_real_rate(month_join(typed, catalog))
    month_no = F.year(MONTH) * 12 + F.month(MONTH)
    w = Window.partitionBy("series_name").orderBy(month_no).rangeBetween(-11, Window.currentRow)
    return rated.select(
        "series_name",
        MONTH,
        "real_pct",
        R.percent_from_log_sum(F.sum(R.log_factor("r")).over(w)).alias("real_12m_calendar_pct"),
        F.count(F.lit(1)).over(w).alias("months_in_window"),
    )


def annual_real_rate(real_rates: DataFrame) -> DataFrame:
    """Calendar-year real rate per series compounding its 8-place monthly real rates.

    Null when any month's real rate is null or any factor is at or below zero.
    """
    f = R.plain_factor("real_pct")
    bad = F.count_if(F.col("real_pct").isNull() | (f <= 0))
    return real_rates.groupBy("series_name", F.year(MONTH).alias("year")).agg(
        F.when(bad == 0, R.percent_from_product(F.product(f))).alias("real_year_pct"),
        F.count(F.lit(1)).alias("months"),
    )


def inflation_index_level(typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Chain each inflation series into a price index, ``100 * prod(1 + v/100)`` to date.

    Two rows of one series on one date make the index order-dependent, so the
    query fails on them instead of picking one.
    """
    inflation = catalog.where(F.col("kind") == "inflation").select("series_name")
    rows = typed.join(inflation, "series_name", "left_semi")
    same_day = F.count(F.lit(1)).over(Window.partitionBy("series_name", "reference_date"))
    running = F.product(R.plain_factor("value_pct")).over(
        Window.partitionBy("series_name")
        .orderBy("reference_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    index = F.when(
        same_day > 1,
        F.raise_error(F.concat(F.lit("two observations on one date in series "), F.col("series_name"))),
    ).otherwise(F.lit(100.0) * running)
    return rows.select("series_name", "reference_date", index.cast("double").alias("index_level"))


def top_real_rate_series(real_rates: DataFrame, k: int = 5) -> DataFrame:
    """For each month, the ``k`` series with the highest trailing 12-month real rate.

    A series with two rows in a month uses its greatest; ties go to the smaller
    series name. The window is per month, and holds one row per series.
    """
    best = (
        real_rates.where(F.col("real_12m_pct").isNotNull())
        .groupBy(MONTH, "series_name")
        .agg(F.max("real_12m_pct").alias("real_12m_pct"))
    )
    w = Window.partitionBy(MONTH).orderBy(F.col("real_12m_pct").desc(), F.col("series_name").asc())
    return (
        best.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(MONTH, "rank", "series_name", "real_12m_pct")
    )


def entity_real_rate_summary(real_rates: DataFrame, catalog: DataFrame, entities: DataFrame) -> DataFrame:
    """Per entity and year: mean monthly real rate, contributing series and row count."""
    rows = (
        real_rates.where(F.col("real_pct").isNotNull())
        .join(catalog.select("series_name", "entity_id"), "series_name")
        .join(entities.select("entity_id", "entity_code"), "entity_id")
    )
    return rows.groupBy("entity_code", F.year(MONTH).alias("year")).agg(
        F.avg("real_pct").cast("double").alias("avg_real_pct"),
        F.countDistinct("series_name").alias("series_count"),
        F.count(F.lit(1)).alias("months"),
    )
