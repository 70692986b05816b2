"""What inflation means for rates and amounts: expected real rates, decisions in context, old
amounts brought up to date.

Deflators are monthly series of a few hundred rows each. Every window is over one of them, and
what is looked up by month or day goes to the tasks that hold the many rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratelab.functions import rates as R
from ratelab.plans.rates import MONTH, deflated_series, month_start, monthly_mean

LEAST_HISTORY = 24


def month_number(date) -> Column:
    return F.year(date) * 12 + F.month(date)


def _deflator_rows(typed: DataFrame, pairs: DataFrame) -> DataFrame:
    names = pairs.select(F.col("deflator_name").alias("series_name")).distinct()
    return typed.join(names, "series_name", "left_semi").select(
        F.col("series_name").alias("deflator_name"), "reference_date", "value_pct"
    )


def expected_inflation(deflators: DataFrame, months: DataFrame) -> DataFrame:
    """``deflator_name, reference_month, published_pct, expected_pct`` for each of ``months``.

    What is expected lies between the latest earlier value and the mean of all earlier ones: the
    deviation fades each month by as much as it did on average so far. Only rows of
    earlier months count, and months with fewer than ``LEAST_HISTORY`` of them are left out. Two
    rows of a deflator in one of ``months`` fail the job.
    """
    by_date = Window.partitionBy("deflator_name").orderBy("reference_date")
    value = F.col("value_pct").cast("double")
    history = deflators.select(
        "deflator_name", month_number("reference_date").alias("no"), "reference_date", "value_pct",
        value.alias("value"), F.lag(value).over(by_date).alias("previous"),
    )
    wanted = months.select("deflator_name", MONTH).distinct().withColumn("no", month_number(MONTH))
    earlier = Window.partitionBy("deflator_name").orderBy("no").rangeBetween(Window.unboundedPreceding, -1)
    this_month = Window.partitionBy("deflator_name", "no")
    led = F.when(F.col("value").isNotNull(), F.col("previous"))
    slope = F.try_divide(F.covar_pop("previous", "value").over(earlier), F.var_pop(led).over(earlier))
    found = history.unionByName(wanted, allowMissingColumns=True).select(
        "deflator_name",
        MONTH,
        F.max("value_pct").over(this_month).alias("published_pct"),
        F.count("value").over(this_month).alias("rows"),
        F.count("value").over(earlier).alias("history"),
        F.avg("value").over(earlier).alias("mean"),
        F.max_by("value", "reference_date").over(earlier).alias("latest"),
        (F.col("no") - F.max(F.when(F.col("value").isNotNull(), F.col("no"))).over(earlier)).alias("months_since"),
        F.least(F.greatest(F.coalesce(slope, F.lit(0.0)), F.lit(0.0)), F.lit(1.0)).alias("persistence"),
    )
    twice = F.raise_error(F.concat(F.lit("two inflation values in one month for "), F.col("deflator_name")))
    once = F.when(F.col("rows") > 1, twice.cast("decimal(18,8)")).otherwise(F.col("published_pct"))
    expected = F.col("mean") + F.pow("persistence", "months_since") * (F.col("latest") - F.col("mean"))
    return found.where(F.col(MONTH).isNotNull() & (F.col("history") >= LEAST_HISTORY)).select(
        "deflator_name", MONTH, once.alias("published_pct"), expected.alias("expected_pct")
    )


def real_rate_nowcast(typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each rate series' monthly mean deflated by the inflation expected for that month."""
    pairs = deflated_series(catalog).select("series_name", "deflator_name")
    rates = monthly_mean(typed.join(pairs, "series_name", "left_semi")).join(pairs, "series_name")
    expected = expected_inflation(_deflator_rows(typed, pairs), rates)
    ratio = F.try_divide(R.plain_factor("mean_pct"), R.plain_factor("expected_pct"))
    return rates.join(expected, ["deflator_name", MONTH]).select(
        "series_name",
        MONTH,
        F.col("mean_pct").alias("nominal_pct"),
        "published_pct",
        "expected_pct",
        R.percent_from_product(ratio).alias("expected_real_pct"),
    )


def rate_decisions(typed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every change of a rate, with compounded inflation in the 12 months before and after its month.

    Inflation is null unless each of the 12 months has exactly one row.
    """
    deflators = deflated_series(catalog).select("series_name", "deflator_name")
    rates = catalog.where("kind = 'rate'").select("series_name").join(deflators, "series_name", "left")
    before = F.lag("value_pct").over(Window.partitionBy("series_name").orderBy("reference_date"))
    changes = (
        typed.join(rates, "series_name")
        .select("series_name", "deflator_name", "reference_date", "value_pct", before.alias("old_pct"))
        .where(F.col("old_pct") != F.col("value_pct"))
        .withColumn("no", month_number("reference_date"))
    )
    months = _deflator_rows(typed, deflators).groupBy("deflator_name", month_number("reference_date").alias("no")).agg(
        F.when(F.count(F.lit(1)) == 1, R.plain_factor(F.max("value_pct"))).alias("factor")
    )
    asked = changes.where(F.col("deflator_name").isNotNull()).select("deflator_name", "no").distinct()
    by_month = Window.partitionBy("deflator_name").orderBy("no")

    def compounded(first: int, last: int) -> Column:
        frame = by_month.rangeBetween(first, last)
        return F.when(F.count("factor").over(frame) == 12, R.percent_from_product(F.product("factor").over(frame)))

    around = asked.join(months, ["deflator_name", "no"], "full").select(
        "deflator_name",
        "no",
        compounded(-12, -1).alias("inflation_before_pct"),
        compounded(1, 12).alias("inflation_after_pct"),
    )
    return changes.join(around, ["deflator_name", "no"], "left").select(
        "series_name",
        F.col("reference_date").alias("changed_on"),
        "old_pct",
        F.col("value_pct").alias("new_pct"),
        "inflation_before_pct",
        "inflation_after_pct",
    )


def growth_until(typed: DataFrame, series_name: str, deflator_name: str, until: dt.date) -> DataFrame:
    """``due_on, interest, inflation``: growth of an amount due on each day, up to ``until``.

    There is a row for each day from the rate's first row to the day before ``until``. Interest
    compounds the rate's rows from that day on, inflation the deflator's from that month on; it
    is null if a month hasn't exactly one row. Two series are read, and the table is as long as
    the rate's history has days.
    """
    end = F.lit(until).cast("date")
    rate = typed.where((F.col("series_name") == series_name) & (F.col("reference_date") < end))
    prices = typed.where((F.col("series_name") == deflator_name) & (F.col("reference_date") < F.trunc(end, "month")))
    days = rate.agg(F.min("reference_date").alias("first")).where("first IS NOT NULL")
    days = days.select(F.explode(F.sequence("first", F.date_sub(end, 1))).alias("due_on"))
    monthly = prices.groupBy(month_start().alias("month")).agg(
        F.when(F.count(F.lit(1)) == 1, R.plain_factor(F.max("value_pct"))).alias("price_factor")
    )
    months = (
        days.select(F.trunc("due_on", "month").alias("month"))
        .distinct()
        .where(F.col("month") < F.trunc(end, "month"))
        .join(monthly, "month", "left")
    )
    daily = rate.groupBy(F.col("reference_date").alias("due_on")).agg(
        F.product(R.plain_factor("value_pct")).alias("rate_factor")
    )
    # Both run backwards from the end; one series' days and months are a small window.
    on = Window.partitionBy(F.lit(series_name)).orderBy(F.desc("due_on"))
    since = Window.partitionBy(F.lit(deflator_name)).orderBy(F.desc("month"))
    whole = F.count("price_factor").over(since) == F.count(F.lit(1)).over(since)
    growth = months.select("month", F.when(whole, F.product("price_factor").over(since)).alias("inflation"), F.lit(True).alias("counted"))
    return (
        days.join(daily, "due_on", "left")
        .select("due_on", F.coalesce(F.product("rate_factor").over(on), F.lit(1.0)).alias("interest"), F.trunc("due_on", "month").alias("month"))
        .join(growth, "month", "left")
        # Days in the month of the end have no month to compound.
        .select("due_on", "interest", F.when(F.col("counted").isNull(), 1.0).otherwise(F.col("inflation")).alias("inflation"))
    )


def restate_amounts(amounts: DataFrame, growth: DataFrame, keep: list[str]) -> DataFrame:
    """``amount`` on ``due_on`` with interest and with inflation to date, and the real gain of the first.

    ``growth`` is that of ``growth_until``; amounts due on other days give null.
    """
    dated = amounts.join(F.broadcast(growth), "due_on", "left")
    known = F.col("interest").isNotNull() & F.col("inflation").isNotNull()
    with_both = dated.select(
        *keep,
        "due_on",
        F.col("amount").cast("double").alias("amount"),
        F.when(known, F.col("amount").cast("double") * F.col("interest")).alias("with_interest"),
        F.when(known, F.col("amount").cast("double") * F.col("inflation")).alias("with_inflation"),
    )
    gain = R.percent_from_product(F.try_divide("with_interest", "with_inflation"))
    return with_both.withColumn("real_gain_pct", gain)
