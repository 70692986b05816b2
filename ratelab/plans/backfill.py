"""What the next backfill must fetch: runs of missing dates, per series.

The dates that any series of a frequency has are its calendar. It numbers the dates, so a run of
missing ones is a gap between two numbers, and no row is made for each missing date. The calendars
are as long as the history has days and go to every task; the windows are over one series' dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelab.operators.checks import dealt_by_key
from ratelab.plans.observations import typed_good_rows

LOAD, REQUEST = "load", "request"


def _usable_dates(rows: DataFrame) -> DataFrame:
    """``series_name, reference_date`` of the rows that can be typed, each once.

    One block of a file holds many series with long histories, so a task that reads it
    would keep millions of dates: they are dealt out before repeats are dropped.
    """
    key = ["series_name", "reference_date"]
    lineage = {c: F.lit(None) for c in ("ingested_at", "item_no") if c not in rows.columns}
    return dealt_by_key(typed_good_rows(rows.withColumns(lineage)).select(*key), key).distinct()


def backfill_plan(catalog: DataFrame, landed: DataFrame, offered: DataFrame) -> DataFrame:
    """``series_name, from_date, to_date, action, missing_dates``: the longest runs of dates that a
    series lacks, which the landing zone has (``load``) or hasn't (``request``).

    ``landed`` are the raw rows loaded so far, ``offered`` those that the landing zone's files hold.
    """
    series = catalog.select("series_name", "frequency", "listed_on")
    dates = (
        _usable_dates(landed)
        .withColumn("held", F.lit(True))
        .unionByName(_usable_dates(offered).withColumn("held", F.lit(False)))
        .groupBy("series_name", "reference_date")
        .agg(F.max("held").alias("held"))
        .join(series, "series_name")
    )
    by_date = Window.partitionBy("frequency").orderBy("reference_date")
    calendar = dates.select("frequency", "reference_date").distinct().withColumn("no", F.row_number().over(by_date))
    ends = calendar.groupBy("frequency").agg(F.max("no").alias("last_no"))

    # The first number of a series: of the first date from its listing on.
    listings = series.select("frequency", F.col("listed_on").alias("reference_date")).distinct()
    onwards = by_date.rowsBetween(0, Window.unboundedFollowing)
    first_no = (
        listings.join(calendar, ["frequency", "reference_date"], "full")
        .withColumn("first_no", F.first("no", ignorenulls=True).over(onwards))
        .select("frequency", F.col("reference_date").alias("listed_on"), "first_no")
    )
    spans = series.join(F.broadcast(first_no), ["frequency", "listed_on"]).join(F.broadcast(ends), "frequency")

    points = (
        dates.where(F.col("reference_date") >= F.col("listed_on"))
        .join(F.broadcast(calendar), ["frequency", "reference_date"])
        .select("series_name", "frequency", "no", "held")
    )
    # A mark before the first date and one after the last bound the gaps at either end.
    before = spans.select("series_name", "frequency", (F.col("first_no") - 1).alias("no"), F.lit(True).alias("held"))
    after = spans.select("series_name", "frequency", (F.col("last_no") + 1).alias("no"), F.lit(True).alias("held"))
    marked = points.unionByName(before.where("no IS NOT NULL")).unionByName(
        after.join(before.where("no IS NOT NULL").select("series_name"), "series_name", "left_semi")
    )
    in_series = Window.partitionBy("series_name").orderBy("no")
    gaps = (
        marked.withColumn("next_no", F.lead("no").over(in_series))
        .where(F.col("next_no") - F.col("no") > 1)
        .select(
            "series_name", "frequency", (F.col("no") + 1).alias("from_no"), (F.col("next_no") - 1).alias("to_no"),
            F.lit(REQUEST).alias("action"),
        )
    )
    loads = (
        points.where(~F.col("held"))
        .withColumn("run", F.col("no") - F.row_number().over(in_series))
        .groupBy("series_name", "frequency", "run")
        .agg(F.min("no").alias("from_no"), F.max("no").alias("to_no"))
        .select("series_name", "frequency", "from_no", "to_no", F.lit(LOAD).alias("action"))
    )

    def dated(runs: DataFrame, end: str) -> DataFrame:
        named = calendar.select("frequency", F.col("no").alias(f"{end}_no"), F.col("reference_date").alias(f"{end}_date"))
        return runs.join(F.broadcast(named), ["frequency", f"{end}_no"])

    return dated(dated(gaps.unionByName(loads), "from"), "to").select(
        "series_name",
        "from_date",
        "to_date",
        "action",
        (F.col("to_no") - F.col("from_no") + 1).cast("long").alias("missing_dates"),
    )
