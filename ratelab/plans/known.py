"""What was known when: values as they could be looked up at a given moment, and published
figures that rested on values corrected since.

A moment sees only what had been loaded by then, so nothing computed from these rows looks ahead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelab.functions.time import utc_date
from ratelab.operators.latest import latest_per_key
from ratelab.plans.observations import WINNER_ORDER, typed_good_rows
from ratelab.plans.rates import MONTH, deflated_series, month_start
from ratelab.plans.vintages import monthly_versions

STEP = ["reference_date", "value_pct", "known_since", "source_file"]


def _midnight(date):
    """Instant at which a date begins in UTC."""
    return F.timestamp_seconds(F.unix_date(date).cast("long") * 86400)


def latest_known_steps(raw: DataFrame) -> DataFrame:
    """``series_name, valid_from, valid_to`` and ``STEP``: each series' latest observation over time.

    An observation can be known from its load on, but not before its own date begins. Of all that a
    series' loads bring at one instant only the latest date matters, so a series has about as many
    rows to put in order as it had loads. The last step has no ``valid_to``.
    """
    known_from = F.greatest("ingested_at", _midnight("reference_date"))
    rows = typed_good_rows(raw).withColumn("valid_from", known_from)
    order = ["reference_date", *WINNER_ORDER]
    starts = latest_per_key(rows, ["series_name", "valid_from"], order, ["value_pct"])
    by_time = Window.partitionBy("series_name").orderBy("valid_from")
    # The later date wins, then the later load: the greatest row so far is what is known.
    best = F.max(F.struct(*order, "value_pct")).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    steps = starts.select("series_name", "valid_from", best.alias("best"))
    changed = ~F.col("best").eqNullSafe(F.lag("best").over(by_time))
    return (
        steps.withColumn("changed", changed)
        .where("changed")
        .select(
            "series_name",
            "valid_from",
            F.lead("valid_from").over(by_time).alias("valid_to"),
            F.col("best.reference_date").alias("reference_date"),
            F.col("best.value_pct").alias("value_pct"),
            F.col("best.ingested_at").alias("known_since"),
            F.col("best.source_file").alias("source_file"),
        )
    )


def known_at(moments: DataFrame, steps: DataFrame) -> DataFrame:
    """Every row of ``moments`` (``series_name``, ``at`` and others) with the ``STEP`` known then, or nulls.

    Moments meet only the steps of their own day: the one that stood as the day began, and those
    that started during it. So many moments of one series are never compared with its whole
    history, and the table they are joined with has a few rows for each series and day.
    """
    day = utc_date("at")
    days = moments.select("series_name", day.alias("day")).where("day IS NOT NULL").distinct()
    step = F.struct("valid_from", "valid_to", *STEP)
    started = steps.select("series_name", F.col("valid_from").alias("at"), step.alias("step"))
    asked = days.select("series_name", _midnight("day").alias("at"), "day")
    # At an equal instant the step comes first, as it holds from then on.
    by_time = Window.partitionBy("series_name").orderBy("at", F.col("day").asc_nulls_first())
    in_force = F.last("step", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    of_day = (
        started.unionByName(asked, allowMissingColumns=True)
        .select("series_name", "at", "day", in_force.alias("step"))
        .where(F.col("step").isNotNull() & (F.col("day").isNotNull() | (F.col("at") > _midnight(day))))
        .select("series_name", F.coalesce("day", day).alias("day"), "step.*")
    )

    m, s = moments.alias("m"), of_day.alias("s")
    same_day = (F.col("m.series_name") == F.col("s.series_name")) & (utc_date("m.at") == F.col("s.day"))
    standing = (F.col("s.valid_from") <= F.col("m.at")) & (F.col("s.valid_to").isNull() | (F.col("m.at") < F.col("s.valid_to")))
    return m.join(s, same_day & standing, "left").select(
        *(F.col(f"m.`{c}`") for c in moments.columns), *(F.col(f"s.{c}") for c in STEP)
    )


def corrected_values(raw: DataFrame) -> DataFrame:
    """``series_name, reference_date, value_pct, new_pct, valid_from, valid_to``: each value that a later
    load replaced by another, with the time it was in force."""
    day = ["series_name", "reference_date"]
    loads = latest_per_key(typed_good_rows(raw), [*day, "ingested_at"], ["source_file", "item_no"], ["value_pct"])
    by_load = Window.partitionBy(*day).orderBy("ingested_at")
    before = F.lag("value_pct").over(by_load)
    changes = loads.withColumn("before", before).where(~F.col("before").eqNullSafe(F.col("value_pct")))
    return changes.select(
        *day,
        "value_pct",
        F.lead("value_pct").over(by_load).alias("new_pct"),
        F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(by_load).alias("valid_to"),
    ).where(F.col("valid_to").isNotNull())


def correction_exposure(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every monthly real rate that stood while one of its values was one that has been corrected since.

    A row for each such rate, value and stretch of time from ``exposed_from`` to ``exposed_to``: the
    ``published_pct`` of that time, the ``latest_pct`` of the same month, and which observation was
    corrected from what to what. Twelve-month rates aren't followed. Rates and values meet by series
    and month, so one group holds the loads of a single month.
    """
    pairs = deflated_series(catalog).select("series_name", "deflator_name")
    by_month = Window.partitionBy("series_name", MONTH).orderBy("valid_from")
    whole = by_month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rates = monthly_versions(raw, catalog).select(
        "series_name",
        MONTH,
        F.col("valid_from").alias("stood_from"),
        F.lead("valid_from").over(by_month).alias("stood_to"),
        F.col("real_pct").alias("published_pct"),
        F.last("real_pct").over(whole).alias("latest_pct"),
    )
    values = corrected_values(raw).withColumnRenamed("series_name", "corrected_series").withColumn(MONTH, month_start())
    users = pairs.select("series_name", F.explode(F.array("series_name", "deflator_name")).alias("corrected_series"))
    used = values.join(users, "corrected_series")
    start, end = F.greatest("stood_from", "valid_from"), F.least("stood_to", "valid_to")
    return (
        rates.join(used, ["series_name", MONTH])
        .where(start < end)
        .select(
            "series_name",
            MONTH,
            "corrected_series",
            "reference_date",
            F.col("value_pct").alias("old_pct"),
            "new_pct",
            start.alias("exposed_from"),
            end.alias("exposed_to"),
            "published_pct",
            "latest_pct",
        )
    )
