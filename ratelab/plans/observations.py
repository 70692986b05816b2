"""Plans over the raw observation rows (bronze): typing, quarantine, conflicts,
revisions, lineage and freshness.

The raw rows carry ``series_name, data, valor, source_file, ingested_at, item_no``.
Typing is a projection; every grouping is by a key finer than the series (date,
file or file item) or is a plain aggregate that combines partially before the
shuffle, so a series holding a third of all rows does not load one task.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelab.functions.time import utc_date
from ratelab.functions.typing import parse_date_text, parse_value_text, with_typed_columns
from ratelab.operators.checks import key_counts
from ratelab.operators.latest import latest_per_key

RAW_COLUMNS = ["series_name", "data", "valor", "source_file", "ingested_at", "item_no"]


def normalize_series(raw: DataFrame, run_time: dt.datetime) -> DataFrame:
    """One typed row per raw row, repeats kept: dates and values parsed, lineage copied."""
    return with_typed_columns(raw).select(
        "series_name", "reference_date", "value_pct", "source_file", F.lit(run_time).alias("updated_at")
    )


def parse_date_report(raw: DataFrame) -> DataFrame:
    """Every distinct non-null date text, the date it denotes (or null) and its row count.

    Counting first means each distinct text is parsed once.
    """
    counted = raw.where(F.col("data").isNotNull()).groupBy("data").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("data", parse_date_text("data").alias("parsed_date"), "rows")


def parse_value_report(raw: DataFrame) -> DataFrame:
    """Every distinct non-null value text, the percent it denotes (or null) and its row count."""
    counted = raw.where(F.col("valor").isNotNull()).groupBy("valor").agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("valor", parse_value_text("valor").alias("parsed_value"), "rows")


def parse_failure_report(raw: DataFrame) -> DataFrame:
    """Per series: all rows and those whose date, value, or either cannot be typed."""
    typed = with_typed_columns(raw)
    bad_date = F.col("reference_date").isNull()
    bad_value = F.col("value_pct").isNull()
    return typed.groupBy("series_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(bad_date).alias("bad_date"),
        F.count_if(bad_value).alias("bad_value"),
        F.count_if(bad_date | bad_value).alias("bad_any"),
    )


def split_typed(raw: DataFrame):
    """Split raw rows into (good typed rows, quarantine with reason); each row lands once.

    Good rows keep ``series_name, reference_date, value_pct, source_file,
    ingested_at, item_no``; quarantined rows keep the raw columns and ``reason``:
    ``bad_date``, ``bad_value`` or ``bad_date_and_value``.
    """
    return split_rows(with_typed_columns(raw))


def split_rows(typed: DataFrame):
    """``split_typed`` of rows that have their typed columns already."""
    bad_date = F.col("reference_date").isNull()
    bad_value = F.col("value_pct").isNull()
    good = typed.where(~bad_date & ~bad_value).select(
        "series_name", "reference_date", "value_pct", "source_file", "ingested_at", "item_no"
    )
    reason = (
        F.when(bad_date & bad_value, "bad_date_and_value").when(bad_date, "bad_date").otherwise("bad_value")
    )
    quarantine = typed.where(bad_date | bad_value).select(*RAW_COLUMNS, reason.alias("reason"))
    return good, quarantine


def typed_good_rows(raw: DataFrame) -> DataFrame:
    """Raw rows with both date and value typed; the others are left out."""
    return split_typed(raw)[0]


def conflicting_observations(raw: DataFrame) -> DataFrame:
    """Series dates reported with two or more distinct values across reads or files."""
    good = typed_good_rows(raw)
    return (
        good.groupBy("series_name", "reference_date")
        .agg(
            F.size(F.collect_set("value_pct")).cast("long").alias("distinct_values"),
            F.size(F.collect_set("source_file")).cast("long").alias("files"),
            F.min("value_pct").alias("min_value"),
            F.max("value_pct").alias("max_value"),
        )
        .where(F.col("distinct_values") >= 2)
    )


def series_freshness(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalogued series: latest typed date, latest load and row count."""
    per_series = (
        raw.select("series_name", parse_date_text("data").alias("reference_date"), "ingested_at")
        .groupBy("series_name")
        .agg(
            F.max("reference_date").alias("last_reference_date"),
            F.max("ingested_at").alias("last_ingested_at"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    return catalog.select("series_name").join(per_series, "series_name", "left").select(
        "series_name", "last_reference_date", "last_ingested_at", F.coalesce("rows", F.lit(0)).alias("rows")
    )


def late_arrivals(raw: DataFrame, lag_days: int = 30) -> DataFrame:
    """Per series: typed rows, rows loaded more than ``lag_days`` after their date, largest lag."""
    dated = raw.select("series_name", parse_date_text("data").alias("reference_date"), "ingested_at").where(
        F.col("reference_date").isNotNull()
    )
    lag = F.datediff(utc_date("ingested_at"), F.col("reference_date"))
    return dated.groupBy("series_name").agg(
        F.count(F.lit(1)).alias("typed_rows"),
        F.count_if(lag > F.lit(lag_days)).alias("late_rows"),
        F.max(lag).cast("int").alias("max_lag_days"),
    )


def file_lineage_summary(raw: DataFrame) -> DataFrame:
    """Per loaded file: its series, reads, rows, first and last load, and dates covered."""
    dated = raw.select("source_file", "series_name", "ingested_at", parse_date_text("data").alias("reference_date"))
    # Per read first: the greatest of texts is found by sorting, which only these few rows need.
    per_read = dated.groupBy("source_file", "series_name", "ingested_at").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("reference_date").alias("min_date"),
        F.max("reference_date").alias("max_date"),
    )
    return per_read.groupBy("source_file").agg(
        F.max("series_name").alias("series_name"),
        F.countDistinct("ingested_at").alias("reads"),
        F.sum("rows").alias("rows"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
    )


WINNER_ORDER = ["ingested_at", "source_file", "item_no"]


def latest_typed_values(good: DataFrame) -> DataFrame:
    """One row per series date from typed rows: latest load wins, then greatest file, then item."""
    return latest_per_key(good, ["series_name", "reference_date"], WINNER_ORDER, ["value_pct"])


def as_of_values(raw: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each series' observations as known at ``as_of``: latest typed row loaded by then."""
    good = typed_good_rows(raw.where(F.col("ingested_at") <= F.lit(as_of)))
    return latest_typed_values(good).select(
        "series_name", "reference_date", "value_pct", "source_file", F.col("ingested_at").alias("known_since")
    )


def value_revisions(raw: DataFrame) -> DataFrame:
    """Every change of value of each series date, in load order, numbered from 1."""
    good = typed_good_rows(raw)
    key = ["series_name", "reference_date"]
    ordered = Window.partitionBy(*key).orderBy(*WINNER_ORDER)
    changes = good.withColumn("_prev", F.lag("value_pct").over(ordered)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("value_pct"))
    )
    return changes.select(
        *key,
        F.row_number().over(ordered).cast("int").alias("revision_no"),
        "value_pct",
        "ingested_at",
        "source_file",
    )


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Groups of raw rows equal in all six columns, with their size."""
    return (
        raw.groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def ignored_corrections(raw: DataFrame) -> DataFrame:
    """File items read at two or more instants whose value texts differ between reads."""
    # A file is read a few times at most, so its items' read times fit a set.
    first = F.min(F.struct("ingested_at", "data", "valor"))
    last = F.max(F.struct("ingested_at", "valor"))
    differs = (F.min("valor") != F.max("valor")) | (F.count("valor").between(1, F.count(F.lit(1)) - 1))
    return (
        raw.groupBy("source_file", "item_no")
        .agg(
            first["data"].alias("data"),
            first["valor"].alias("first_valor"),
            last["valor"].alias("last_valor"),
            F.size(F.collect_set("ingested_at")).cast("long").alias("reads"),
            differs.alias("differs"),
        )
        .where((F.col("reads") >= 2) & F.col("differs"))
        .drop("differs")
    )


def repeated_keys(raw: DataFrame, keys=("series_name", "data", "source_file")) -> DataFrame:
    """Every key held by more than one row, with its multiplicity; null parts group together."""
    return key_counts(raw, keys).where(F.col("n") > 1)


def landing_retention_audit(raw: DataFrame, landing: DataFrame) -> DataFrame:
    """Loaded files no longer in the landing zone: a replay from landing would miss them."""
    # Counted with the series as a key: the greatest of texts is found by sorting all its rows.
    per_series = raw.groupBy("source_file", "series_name").agg(
        F.count(F.lit(1)).alias("rows"), F.max("ingested_at").alias("last_ingested_at")
    )
    per_file = per_series.groupBy("source_file").agg(
        F.max("series_name").alias("series_name"),
        F.sum("rows").alias("rows"),
        F.max("last_ingested_at").alias("last_ingested_at"),
    )
    present = landing.select(F.col("path").alias("source_file"))
    return per_file.join(present, "source_file", "left_anti")


def snapshot_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of two typed tables by series and date: added, removed, changed or unchanged in value."""
    key = ["series_name", "reference_date"]
    before = old.select(*key, F.col("value_pct").alias("old_value"), F.col("source_file").alias("old_file"))
    after = new.select(*key, F.col("value_pct").alias("new_value"), F.col("source_file").alias("new_file"))
    status = (
        F.when(F.col("old_value").isNull(), "added")
        .when(F.col("new_value").isNull(), "removed")
        .when(F.col("old_value") != F.col("new_value"), "changed")
        .otherwise("unchanged")
    )
    return before.join(after, key, "full").select(
        *key, status.alias("status"), "old_value", "new_value", "old_file", "new_file"
    )


def delivery_reconciliation(manifest: DataFrame, landing: DataFrame, raw: DataFrame) -> DataFrame:
    """Every path of the manifest, the landing zone and the raw rows, with what became of its rows.

    A row read is untypable, superseded by a later row of its series and date, or live.
    """
    typed = with_typed_columns(raw)
    untypable = F.col("reference_date").isNull() | F.col("value_pct").isNull()
    live = latest_typed_values(split_rows(typed)[0])
    zero, no, yes = F.lit(0).cast("long"), F.lit(False), F.lit(True)
    parts = [
        manifest.select(F.col("expected_path").alias("path"), yes, no, zero, zero, zero),
        landing.select("path", no, yes, zero, zero, zero),
        typed.groupBy("source_file").agg(no, no, F.count(F.lit(1)), F.count_if(untypable), zero),
        live.groupBy("source_file").agg(no, no, zero, zero, F.count(F.lit(1))),
    ]
    names = ["path", "expected", "present", "rows_read", "rows_untypable", "rows_live"]
    return (
        reduce(DataFrame.union, [part.toDF(*names) for part in parts])
        .groupBy("path")
        .agg(*(F.max(c).alias(c) for c in names[1:3]), *(F.sum(c).alias(c) for c in names[3:]))
        .select(
            *names[:5],
            (F.col("rows_read") - F.col("rows_untypable") - F.col("rows_live")).alias("rows_superseded"),
            "rows_live",
        )
    )
