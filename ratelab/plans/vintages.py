"""Every published real rate as it stood over time.

A load changes a few values, so only changes are followed: the value in force of each series
date, from it the running sum and count of each month, and from those the monthly rates. Up to
here all grouping is by series and month or finer. A series' 12-month rates need its months side
by side at each instant; one group holds the versions of one series' months, which is far less
than its rows.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelab.functions import rates as R
from ratelab.functions.typing import PERCENT_TYPE
from ratelab.operators.latest import latest_per_key
from ratelab.plans.observations import typed_good_rows
from ratelab.plans.rates import MONTH, deflated_series, month_start, with_real_rate

# Python workers may not have this package on their path: ship this module's functions with the jobs.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FIGURES = ["nominal_pct", "inflation_pct", "real_pct", "real_12m_pct"]
FRAME_ROWS = 12


def month_versions(raw: DataFrame) -> DataFrame:
    """``series_name, reference_month, valid_from, days, total``: each month's number of dates and
    the sum of their values, from each load on that changed them."""
    day = ["series_name", "reference_date"]
    loads = latest_per_key(typed_good_rows(raw), [*day, "ingested_at"], ["source_file", "item_no"], ["value_pct"])
    before = F.lag("value_pct").over(Window.partitionBy(*day).orderBy("ingested_at"))
    changes = loads.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("value_pct")))
    month = ["series_name", MONTH]
    steps = changes.groupBy("series_name", month_start().alias(MONTH), F.col("ingested_at").alias("valid_from")).agg(
        F.count_if(F.col("before").isNull()).alias("days"),
        F.sum(F.col("value_pct") - F.coalesce("before", F.lit(0).cast(PERCENT_TYPE))).alias("total"),
    )
    so_far = Window.partitionBy(*month).orderBy("valid_from").rowsBetween(Window.unboundedPreceding, 0)
    return steps.select(
        *month, "valid_from", F.sum("days").over(so_far).alias("days"), F.sum("total").over(so_far).alias("total")
    )


def monthly_versions(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each month's nominal rate, inflation and real rate (``r`` in full), from each change on."""
    pairs = deflated_series(catalog).select("series_name", "deflator_name")
    months = month_versions(raw)
    # A mean has 12 places before it is rounded to 8.
    mean = (F.col("total").cast("decimal(28,8)") / F.col("days")).cast("decimal(22,12)").cast(PERCENT_TYPE)
    nominal = months.join(pairs.select("series_name"), "series_name", "left_semi").select(
        "series_name", MONTH, "valid_from", mean.alias("nominal_pct")
    )
    inflation = months.withColumnRenamed("series_name", "deflator_name").join(pairs, "deflator_name").select(
        "series_name", MONTH, "valid_from", F.col("total").cast(PERCENT_TYPE).alias("inflation_pct"), "days"
    )
    at = Window.partitionBy("series_name", MONTH).orderBy("valid_from").rowsBetween(Window.unboundedPreceding, 0)
    values = ["nominal_pct", "inflation_pct", "days"]
    known = (
        nominal.unionByName(inflation, allowMissingColumns=True)
        .groupBy("series_name", MONTH, "valid_from")
        .agg(*(F.max(c).alias(c) for c in values))
        .select("series_name", MONTH, "valid_from", *(F.last(c, ignorenulls=True).over(at).alias(c) for c in values))
        .where(F.col("nominal_pct").isNotNull() & F.col("inflation_pct").isNotNull())
    )
    twice = F.raise_error(F.concat(F.lit("two rates in one month for "), F.col("series_name")))
    once = F.when(F.col("days") == 1, F.col("inflation_pct")).otherwise(twice.cast(PERCENT_TYPE))
    return with_real_rate(known.withColumn("inflation_pct", once).drop("days"))


def _trailing_sums(versions: pd.DataFrame) -> pd.DataFrame:
    """One series' month versions, repeated from each instant at which the sum of the logs of their
    last ``FRAME_ROWS`` months changed, with that sum."""
    versions = versions.sort_values("at", kind="stable").reset_index(drop=True)
    instants, when = np.unique(versions["at"], return_inverse=True)
    months, which = np.unique(versions[MONTH], return_inverse=True)
    logs = versions["log"].to_numpy(dtype=float)
    current, published = np.full(len(months), -1), np.full(len(months), -1)
    last_sums = np.full(len(months), np.nan)
    found = []
    for k, instant in enumerate(instants):
        new = np.flatnonzero(when == k)
        current[which[new]] = new
        there = np.flatnonzero(current >= 0)
        own = logs[current[there]]
        sums, terms = np.zeros(len(there)), np.zeros(len(there), dtype=int)
        for back in reversed(range(min(FRAME_ROWS, len(there)))):  # oldest first, as a window adds them
            part = own[: len(own) - back]
            sums[back:] += np.nan_to_num(part)
            terms[back:] += ~np.isnan(part)
        sums[terms == 0] = np.nan
        same = (sums == last_sums[there]) | (np.isnan(sums) & np.isnan(last_sums[there]))
        changed = (published[there] != current[there]) | ~same
        found.append(versions.iloc[current[there][changed]].assign(at=instant, log_sum=sums[changed]))
        published[there], last_sums[there] = current[there], sums
    return pd.concat(found).drop(columns="log")


def real_rate_vintages(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each month's four published figures with the time from ``valid_from`` to ``valid_to`` that they stood.

    The last have no ``valid_to``. A deflator with two dates in a month fails the job.
    """
    versions = monthly_versions(raw, catalog).select(
        "series_name",
        MONTH,
        F.unix_micros("valid_from").alias("at"),
        *FIGURES[:3],
        R.log_factor("r").alias("log"),
    )
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in versions.drop("log").schema)
    compounded = versions.groupBy("series_name").applyInPandas(_trailing_sums, f"{fields}, log_sum double")
    spans = compounded.select(
        "series_name",
        MONTH,
        F.timestamp_micros("at").alias("valid_from"),
        *FIGURES[:3],
        R.percent_from_log_sum(F.when(~F.isnan("log_sum"), F.col("log_sum"))).alias("real_12m_pct"),
    )
    month = Window.partitionBy("series_name", MONTH).orderBy("valid_from")
    same = F.lag(F.lit(True)).over(month).isNotNull()
    for figure in FIGURES:
        same = same & F.col(figure).eqNullSafe(F.lag(figure).over(month))
    return (
        spans.withColumn("same", same)
        .where(~F.col("same"))
        .select("series_name", MONTH, "valid_from", F.lead("valid_from").over(month).alias("valid_to"), *FIGURES)
    )
