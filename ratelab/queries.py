"""Query entry points: each takes a SparkSession and the folder holding the input
tables and returns one lazy DataFrame (jobs that store tables return the stored
table as read back after the run).

The folder holds one Parquet dataset per table: ``series_catalog``, ``entities``,
``typed_observations``, ``landed_observations``, ``landing_files`` and
``landing_manifest``.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.errors import DataQualityError
from ratelab.functions.time import run_timestamp
from ratelab.functions.typing import with_typed_columns
from ratelab.operators import approx as approx_ops
from ratelab.operators import checks as check_ops
from ratelab.plans import backfill as backfill_plans
from ratelab.plans import commit as commit_plans
from ratelab.plans import inflation as inflation_plans
from ratelab.plans import known as known_plans
from ratelab.plans import landing as landing_plans
from ratelab.plans import layers as layer_plans
from ratelab.plans import observations as obs_plans
from ratelab.plans import rates as rate_plans
from ratelab.plans import series as series_plans
from ratelab.plans import vintages as vintage_plans
from ratelab.session import new_run_dir
from ratelab.sources.layers import BRONZE, GOLD, SILVER, as_stored, conform, create_if_absent, read_layer
from ratelab.sources.tables import Tables, read_table


def rate_series_pair(catalog: DataFrame, typed: DataFrame, series_name: str | None = None) -> tuple[str, str]:
    """``(rate series, its deflator)`` from the catalog. By default the rate series listed
    first (smallest series_id) of those that share a month with their deflator, or the first
    of all if none does. A lookup in tables of one row per series."""
    row = None
    if series_name is None:
        row = rate_plans.paired_months(typed, catalog).orderBy("series_id").first()
    if row is None:
        pairs = rate_plans.deflated_series(catalog).join(catalog.select("series_name", "series_id"), "series_name")
        wanted = F.lit(True) if series_name is None else F.col("series_name") == series_name
        row = pairs.where(wanted).orderBy("series_id").first()
    if row is None:
        raise ValueError(f"no deflated rate series {series_name or ''} in the catalog")
    return row.series_name, row.deflator_name


# ---------------------------------------------------------------- monthly real rates


def real_rate_monthly(
    spark: SparkSession, data_dir: str, series_name: str | None = None, silver: str = "typed_observations"
) -> DataFrame:
    """Monthly mean nominal rate, inflation, real rate and 12-month real rate of one series."""
    typed, catalog = read_table(spark, data_dir, silver), read_table(spark, data_dir, "series_catalog")
    name, deflator = rate_series_pair(catalog, typed, series_name)
    return rate_plans.real_rate_monthly(typed, catalog, name, deflator)


def gold_lineage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every monthly real rate of the table under review, traced to the files it came from."""
    t = Tables(spark, data_dir)
    return rate_plans.rate_lineage(t.proposed_observations, t.series_catalog)


def silver_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What publishing the table under review would add, remove and change."""
    t = Tables(spark, data_dir)
    return obs_plans.snapshot_diff(t.typed_observations, t.proposed_observations)


def real_rate_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly real-rate metrics for every deflated rate series."""
    t = Tables(spark, data_dir)
    return rate_plans.real_rate_by_series(t.typed_observations, t.series_catalog)


def backfill_rate_impact(
    spark: SparkSession, data_dir: str, backfill: str = "/mnt/landing/rates/backfill/"
) -> DataFrame:
    """Monthly and 12-month real rates that the files of a backfill directory revise."""
    t = Tables(spark, data_dir)
    rows = t.landed_observations
    before, after = (
        obs_plans.latest_typed_values(obs_plans.typed_good_rows(part))
        for part in (rows.where(~F.col("source_file").startswith(backfill)), rows)
    )
    return rate_plans.revised_rates(before, after, t.series_catalog)


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of dates that each series lacks, and whether the landing zone has them."""
    t = Tables(spark, data_dir)
    offered = landing_plans.json_ingest(t.landing_files)
    return backfill_plans.backfill_plan(t.series_catalog, t.landed_observations, offered)


def real_rate_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published real rate with the time for which it stood."""
    t = Tables(spark, data_dir)
    return vintage_plans.real_rate_vintages(t.landed_observations, t.series_catalog)


def real_rate_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly real rates by the inflation that could be expected before it was published."""
    t = Tables(spark, data_dir)
    return inflation_plans.real_rate_nowcast(t.proposed_observations, t.series_catalog)


def rate_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of an interest rate with inflation in the year before and after."""
    t = Tables(spark, data_dir)
    return inflation_plans.rate_decisions(t.proposed_observations, t.series_catalog)


def amount_restatement(
    spark: SparkSession, data_dir: str, series_name: str | None = None, until: dt.date | None = None, days: int = 8000
) -> DataFrame:
    """Order totals, due ``days`` after the order, with interest and with inflation up to ``until``.

    By default the rate series with the most real-rate months (then the smallest series_id) is
    used, up to the first day of the last month in which it and its deflator have rows.
    """
    t = Tables(spark, data_dir)
    typed = t.proposed_observations
    pairs = rate_plans.paired_months(typed, t.series_catalog)
    pairs = pairs if series_name is None else pairs.where(F.col("series_name") == series_name)
    pair = pairs.orderBy(F.desc("months"), "series_id").first()
    if pair is None:
        raise ValueError(f"no months of a rate series {series_name or ''} and its deflator")
    growth = inflation_plans.growth_until(typed, pair.series_name, pair.deflator_name, until or pair.last_month)
    due = F.date_add(F.col("o_orderdate").cast("date"), days)
    debts = t.orders.select("o_orderkey", due.alias("due_on"), F.col("o_totalprice").alias("amount"))
    return inflation_plans.restate_amounts(debts, growth, ["o_orderkey"])


def rates_known_at_events(spark: SparkSession, data_dir: str, series_name: str | None = None) -> DataFrame:
    """Each event with the latest rate, and the latest inflation, that had been loaded by its time.

    By default the rate series listed first of those that share a month with their deflator is used.
    """
    t = Tables(spark, data_dir)
    names = rate_series_pair(t.series_catalog, t.proposed_observations, series_name)
    steps = known_plans.latest_known_steps(t.landed_observations.where(F.col("series_name").isin(*names)))
    each = F.explode(F.array(*map(F.lit, names))).alias("series_name")
    return known_plans.known_at(t.events.select("event_id", F.col("ts").cast("timestamp").alias("at"), each), steps)


def correction_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly real rates that were published on a value corrected since, and for how long."""
    t = Tables(spark, data_dir)
    return known_plans.correction_exposure(t.landed_observations, t.series_catalog)


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every delivery, from the manifest to the values in force."""
    t = Tables(spark, data_dir)
    return obs_plans.delivery_reconciliation(t.landing_manifest, t.landing_files, t.landed_observations)


def monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted monthly mean of every series."""
    return rate_plans.monthly_mean(Tables(spark, data_dir).typed_observations)


def month_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly series' observations moved to month start, unmerged."""
    t = Tables(spark, data_dir)
    return rate_plans.month_align(t.typed_observations, t.series_catalog)


def month_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate series' monthly means paired with their deflator's monthly values."""
    t = Tables(spark, data_dir)
    return rate_plans.month_join(t.typed_observations, t.series_catalog)


def fisher_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real rate of every paired month."""
    t = Tables(spark, data_dir)
    return rate_plans.fisher_rate(t.typed_observations, t.series_catalog)


def rolling_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 12-row compounded change of every monthly series."""
    t = Tables(spark, data_dir)
    return rate_plans.rolling_compound(t.typed_observations, t.series_catalog)


def real_rate_compounded_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real rate with daily rates compounded over the month."""
    t = Tables(spark, data_dir)
    return rate_plans.real_rate_compounded_daily(t.typed_observations, t.series_catalog)


def real_rate_calendar_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing real rate over 12 calendar months, with the months it holds."""
    t = Tables(spark, data_dir)
    return rate_plans.real_rate_calendar_window(t.typed_observations, t.series_catalog)


def annual_real_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-year real rate per rate series."""
    return rate_plans.annual_real_rate(real_rate_by_series(spark, data_dir))


def inflation_index_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price index level of every inflation series, 100 at its first month."""
    t = Tables(spark, data_dir)
    return rate_plans.inflation_index_level(t.typed_observations, t.series_catalog)


def top_real_rate_series(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per month, the k series with the highest trailing 12-month real rate."""
    return rate_plans.top_real_rate_series(real_rate_by_series(spark, data_dir), k)


def entity_real_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entity and year, the mean monthly real rate across its series."""
    t = Tables(spark, data_dir)
    return rate_plans.entity_real_rate_summary(real_rate_by_series(spark, data_dir), t.series_catalog, t.entities)


# ---------------------------------------------------------------- raw observations

# Instant used by as_of_values when no other is given.
DEFAULT_AS_OF = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)


def normalize_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row typed into a date and a decimal percent, lineage kept."""
    return obs_plans.normalize_series(Tables(spark, data_dir).landed_observations, run_timestamp())


def parse_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date text with the date it denotes and its row count."""
    return obs_plans.parse_date_report(Tables(spark, data_dir).landed_observations)


def parse_value_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct value text with the percent it denotes and its row count."""
    return obs_plans.parse_value_report(Tables(spark, data_dir).landed_observations)


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, raw rows whose date or value cannot be typed."""
    return obs_plans.parse_failure_report(Tables(spark, data_dir).landed_observations)


def conflicting_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series dates reported with different values by different reads or files."""
    return obs_plans.conflicting_observations(Tables(spark, data_dir).landed_observations)


def series_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest observation date and latest load of every catalogued series."""
    t = Tables(spark, data_dir)
    return obs_plans.series_freshness(t.landed_observations, t.series_catalog)


def late_arrivals(spark: SparkSession, data_dir: str, lag_days: int = 30) -> DataFrame:
    """Per series, observations loaded more than lag_days after their date."""
    return obs_plans.late_arrivals(Tables(spark, data_dir).landed_observations, lag_days)


def file_lineage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded file: reads, rows, load times and dates covered."""
    return obs_plans.file_lineage_summary(Tables(spark, data_dir).landed_observations)


def as_of_values(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Each series' observations as they were known at as_of."""
    return obs_plans.as_of_values(Tables(spark, data_dir).landed_observations, as_of)


def value_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change of value of each series date, in load order."""
    return obs_plans.value_revisions(Tables(spark, data_dir).landed_observations)


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows loaded more than once identically."""
    return obs_plans.exact_duplicate_rows(Tables(spark, data_dir).landed_observations)


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """File items read again under the same path with a changed value."""
    return obs_plans.ignored_corrections(Tables(spark, data_dir).landed_observations)


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw keys (series, date text, file) held by more than one row."""
    return obs_plans.repeated_keys(Tables(spark, data_dir).landed_observations)


def landing_retention_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded files that are no longer in the landing zone."""
    t = Tables(spark, data_dir)
    return obs_plans.landing_retention_audit(t.landed_observations, t.landing_files)


# ---------------------------------------------------------------- series calendars


def month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months without observations inside each series' span."""
    return series_plans.month_gaps(Tables(spark, data_dir).typed_observations)


def daily_gap_report(spark: SparkSession, data_dir: str, max_gap: int = 3) -> DataFrame:
    """Runs of missing weekdays in daily series longer than max_gap."""
    t = Tables(spark, data_dir)
    return series_plans.daily_gap_report(t.typed_observations, t.series_catalog, max_gap)


def multi_date_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly series with two or more observations in a month."""
    t = Tables(spark, data_dir)
    return series_plans.multi_date_months(t.typed_observations, t.series_catalog)


def latest_value_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' most recent typed observation."""
    return series_plans.latest_value_per_series(Tables(spark, data_dir).typed_observations)


def monthly_rate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series and month: days, min, max, mean, first and last value."""
    return series_plans.monthly_rate_stats(Tables(spark, data_dir).typed_observations)


def deflator_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each rate series names a monthly inflation series as deflator."""
    return series_plans.deflator_integrity(Tables(spark, data_dir).series_catalog)


# ---------------------------------------------------------------- landing zone


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every landing object's payload."""
    return landing_plans.payload_audit(Tables(spark, data_dir).landing_files)


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every expected file is present, non-empty and a non-empty JSON list."""
    t = Tables(spark, data_dir)
    return landing_plans.landing_audit(t.landing_manifest, t.landing_files)


def json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text row per array item of every landing data file."""
    return landing_plans.json_ingest(Tables(spark, data_dir).landing_files)


def multi_series_lineage(spark: SparkSession, data_dir: str, run_ids=None) -> DataFrame:
    """Items of every file the chosen runs expected, in one scan, with series and load time."""
    t = Tables(spark, data_dir)
    return landing_plans.multi_series_lineage(t.landing_manifest, t.landing_files, run_timestamp(), run_ids)


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data files with extra keys or non-string values."""
    return landing_plans.schema_drift_report(Tables(spark, data_dir).landing_files)


def unexpected_landing_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing objects no run expected."""
    t = Tables(spark, data_dir)
    return landing_plans.unexpected_landing_objects(t.landing_files, t.landing_manifest)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series names across catalog, manifest, landing zone and raw rows."""
    t = Tables(spark, data_dir)
    return landing_plans.catalog_coverage(t.series_catalog, t.landing_manifest, t.landing_files, t.landed_observations)


# ---------------------------------------------------------------- gates and audits


BRONZE_KEY = list(BRONZE.keys)
SILVER_KEY = list(SILVER.keys)


def check_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate: every catalogued series has raw rows; fails naming the empty ones."""
    t = Tables(spark, data_dir)
    counts = check_ops.rows_per_name_report(t.series_catalog, t.landed_observations)
    report = check_ops.materialize_report(counts.withColumn("passed", F.col("rows") > 0))
    return check_ops.enforce(report, "raw rows per catalogued series", ~F.col("passed"), "series_name", "rows")


def check_nulls(spark: SparkSession, data_dir: str, table: str = "landed_observations", columns=None) -> DataFrame:
    """Gate: listed columns hold no null; fails naming the dataset with counts per column."""
    cols = list(BRONZE.required) if columns is None else list(columns)
    report = check_ops.materialize_report(check_ops.null_count_report(Tables(spark, data_dir).__getattr__(table), cols))
    return check_ops.enforce(report, table, F.col("null_count") > 0, "column_name", "null_count")


def check_unique_key(spark: SparkSession, data_dir: str, table: str = "landed_observations", keys=None) -> DataFrame:
    """Gate: a business key never repeats; fails with the count of repeated key values."""
    key = BRONZE_KEY if keys is None else list(keys)
    rep = check_ops.unique_key_report(Tables(spark, data_dir).__getattr__(table), key)
    report = check_ops.materialize_report(rep.withColumn("passed", F.col("repeated_keys") == 0))
    return check_ops.enforce(report, table, ~F.col("passed"), None, "repeated_keys")


def check_row_count(spark: SparkSession, data_dir: str, expected: int = 60) -> DataFrame:
    """Gate: every rate series that names a deflator has exactly ``expected`` monthly rows.

    Gaps are not examined. A series without any row fails too, as does a catalog without
    such series, unless ``expected`` is 0.
    """
    catalog = read_table(spark, data_dir, "series_catalog")
    names = catalog.where("kind = 'rate' AND deflator_id IS NOT NULL").select("series_name").distinct()
    counts = check_ops.rows_per_name_report(names, real_rate_by_series(spark, data_dir))
    counts = counts.withColumnRenamed("rows", "row_count").withColumn("passed", F.col("row_count") == expected)
    report = check_ops.materialize_report(counts)
    if expected and report.isEmpty():
        raise DataQualityError("monthly rows per rate series", {"series": 0})
    return check_ops.enforce(report, "monthly rows per rate series", ~F.col("passed"), "series_name", "row_count")


def dq_gate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every gate rule of bronze and silver with its failing count; never fails."""
    t = Tables(spark, data_dir)
    bronze = check_ops.gate_summary(t.landed_observations, "bronze", BRONZE.required, BRONZE.keys)
    silver = check_ops.gate_summary(t.typed_observations, "silver", SILVER.required, SILVER.keys)
    return bronze.unionByName(silver)


def _raw_layers(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return [("bronze", t.landed_observations, BRONZE_KEY), ("silver", t.typed_observations, SILVER_KEY)]


def idempotency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and repeated keys per layer; prints them, then fails at the first table with repeats."""
    report = check_ops.materialize_report(check_ops.duplicate_key_report(_raw_layers(spark, data_dir)))
    return layer_plans.enforce_layer_report(report)


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated business keys per layer table; never fails."""
    return check_ops.duplicate_key_report(_raw_layers(spark, data_dir)).drop("row_count")


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split raw rows into typed rows and a quarantine with reasons; both are written.

    Returns the quarantine as stored.
    """
    run = new_run_dir(spark, "quarantine_bad_rows")
    good, quarantine = obs_plans.split_typed(Tables(spark, data_dir).landed_observations)
    good.write.parquet(f"{run}/typed")
    quarantine.write.parquet(f"{run}/quarantine")
    return spark.read.schema(quarantine.schema).parquet(f"{run}/quarantine")


# ---------------------------------------------------------------- layer loads


def layer_paths(spark: SparkSession, label: str) -> layer_plans.LayerPaths:
    """Fresh table and staging folders for one run of a job."""
    run = new_run_dir(spark, label)
    return layer_plans.LayerPaths(root=f"{run}/tables", run_dir=f"{run}/staging")


def seed_layer(spark: SparkSession, rows: DataFrame, path: str, layer) -> None:
    """Store ``rows`` as the starting state of a layer table."""
    create_if_absent(spark, path, layer)
    layer = as_stored(spark, path, layer)
    layer.for_write(conform(rows, layer)).write.mode("append").partitionBy(*layer.partition_columns).parquet(path)


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landing data file into bronze after its gates; the table after one run."""
    paths = layer_paths(spark, "bronze_load")
    layer_plans.bronze_load(spark, Tables(spark, data_dir).landing_files, paths, run_timestamp())
    return read_layer(spark, paths.bronze, BRONZE)


def bronze_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze load that quarantines bad files and inserts the rest; the table after one run."""
    paths = layer_paths(spark, "bronze_load_quarantine")
    layer_plans.bronze_load_quarantine(spark, Tables(spark, data_dir).landing_files, paths, run_timestamp())
    return read_layer(spark, paths.bronze, BRONZE)


def silver_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type all raw rows and upsert them into silver (seeded with the typed table) after strict gates."""
    t = Tables(spark, data_dir)
    paths = layer_paths(spark, "silver_load")
    seed_layer(spark, t.typed_observations, paths.silver, SILVER)
    layer_plans.silver_load(spark, t.landed_observations, paths, run_timestamp())
    return read_layer(spark, paths.silver, SILVER)


def silver_load_latest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine untypable rows, resolve repeats by the latest read, upsert silver."""
    t = Tables(spark, data_dir)
    paths = layer_paths(spark, "silver_load_latest_file")
    seed_layer(spark, t.typed_observations, paths.silver, SILVER)
    layer_plans.silver_load_latest_file(spark, t.landed_observations, paths, run_timestamp())
    return read_layer(spark, paths.silver, SILVER)


def gold_load(spark: SparkSession, data_dir: str, expected_months: int | None = None) -> DataFrame:
    """Monthly real-rate metrics of the typed table, gated and upserted into an empty gold."""
    t = Tables(spark, data_dir)
    paths = layer_paths(spark, "gold_load")
    layer_plans.gold_load(spark, t.typed_observations, t.series_catalog, paths, run_timestamp(), expected_months)
    return read_layer(spark, paths.gold, GOLD)


def layered_rerun(
    spark: SparkSession,
    data_dir: str,
    landing_prefix: str | None = None,
    paths=None,
    expected_months: int | None = None,
) -> DataFrame:
    """Bronze, silver and gold over a landing directory, then the duplicate-key report.

    Stops at the first failing gate; the report covers the layers stored and
    fails on a repeated key. Pass the same ``paths`` again to rerun on stored tables.
    """
    t = Tables(spark, data_dir)
    landing = t.landing_files
    if landing_prefix:
        landing = landing.where(F.col("path").startswith(landing_prefix))
    paths = paths or layer_paths(spark, "layered_rerun")
    report, stopped = layer_plans.run_layers(
        spark, landing, t.series_catalog, paths, run_timestamp(), expected_months=expected_months
    )
    return layer_plans.enforce_layer_report(report, stopped)


@contextmanager
def named_database(spark: SparkSession, database: str | None) -> Iterator[str]:
    """``database``, or if there is none a new one that is dropped afterwards."""
    name = database or f"rates_{uuid.uuid4().hex[:12]}"
    try:
        yield name
    finally:
        if database is None:
            spark.sql(f"DROP DATABASE IF EXISTS {name} CASCADE")


# ---------------------------------------------------------------- sketches



def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each series' typed values."""
    typed = with_typed_columns(Tables(spark, data_dir).landed_observations)
    return approx_ops.value_quantiles(typed)


def approx_distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: exact row count and an estimate of its distinct typed dates."""
    typed = with_typed_columns(Tables(spark, data_dir).landed_observations)
    est = approx_ops.distinct_estimate(typed, "series_name", "reference_date")
    return est.withColumnRenamed("distinct", "distinct_dates")


def approx_heavy_series(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Series holding at least ``share`` of all raw rows, to plan around skew."""
    return approx_ops.heavy_groups(Tables(spark, data_dir).landed_observations, "series_name", share)


# ---------------------------------------------------------------- committed runs



def all_layers_atomic_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landing files through bronze, silver and gold as one committed version.

    Returns rows and repeated keys of the committed layers, as readers see them.
    """
    t = Tables(spark, data_dir)
    root = new_run_dir(spark, "all_layers_atomic_commit")
    commit_plans.commit_run(spark, t.landing_files, t.series_catalog, root)
    return check_ops.materialize_report(commit_plans.committed_report(spark, root))
