"""Layer jobs: landing files -> bronze -> silver -> gold, each gated before it
writes, then a duplicate-key report over the stored tables.

Every job stages its batch in the run's folder first (a written table, which
also cuts lineage), evaluates all gates of the batch in one aggregate pass,
and only then merges into the stored table. A failed gate raises
``DataQualityError`` with the failing count per rule and leaves the table as it
was. Reruns of the same files change no key or value: bronze is insert-only,
silver and gold upsert by key (only their ``updated_at`` stamps move).
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.errors import DataQualityError
from ratelab.functions.payload import EMPTY_LIST, MISSING_FIELD, VALID
from ratelab.functions.typing import with_typed_columns
from ratelab.operators import checks
from ratelab.operators.merges import append_new_rows, upsert_into
from ratelab.plans import landing as landing_plans
from ratelab.plans import observations as obs_plans
from ratelab.plans import rates as rate_plans
from ratelab.sources.layers import (
    BRONZE,
    GOLD,
    QUARANTINE_FILES,
    SILVER,
    Layer,
    as_stored,
    conform,
    create_if_absent,
    read_layer,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LayerPaths:
    """Where one pipeline keeps its tables, and a folder for this run's staging."""

    root: str
    run_dir: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def bronze_quarantine(self) -> str:
        return f"{self.root}/bronze_quarantine"

    @property
    def silver_quarantine(self) -> str:
        return f"{self.root}/silver_quarantine"

    def staging(self, name: str) -> str:
        return f"{self.run_dir}/{name}"


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back: later actions reuse it and lineage stops here."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def gate(df: DataFrame, layer: Layer, dataset: str) -> DataFrame:
    """Non-empty, no nulls in required columns and a unique key, evaluated in one pass."""
    summary = checks.materialize_report(checks.gate_summary(df, dataset, layer.required, layer.keys))
    log.info("gates of %s: %s", dataset, summary.collect())
    return checks.enforce_gate_summary(summary, dataset)


def check_stored_keys(spark: SparkSession, path: str, layer: Layer, touched: DataFrame | None = None) -> None:
    """Fail if the stored table repeats a key, looking only where this run could add one.

    ``touched`` holds values of leading key columns the run wrote; rows outside
    them were checked by the run that wrote them.
    """
    stored = read_layer(spark, path, layer, with_partitions=True)
    if touched is not None:
        stored = stored.where(as_stored(spark, path, layer).touched_by(touched))
        stored = stored.join(touched, touched.columns, "left_semi")
    report = checks.materialize_report(checks.unique_key_report(stored, layer.keys))
    checks.enforce(report, f"{layer.name} table", F.col("repeated_keys") > 0, None, "repeated_keys")


# ---------------------------------------------------------------- bronze


def bronze_batch(landing: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Raw text rows of every landing data file, stamped with the run time."""
    items = landing_plans.json_ingest(landing)
    return conform(items.withColumn("ingested_at", F.lit(run_time)), BRONZE)


def bronze_load(spark: SparkSession, landing: DataFrame, paths: LayerPaths, run_time: dt.datetime) -> int:
    """Gate the batch, then insert rows whose (series, date text, file) key is new; returns rows added."""
    staged = stage(spark, bronze_batch(landing, run_time), paths.staging("bronze_batch"))
    gate(staged, BRONZE, "bronze batch")
    create_if_absent(spark, paths.bronze, BRONZE)
    added = append_new_rows(spark, paths.bronze, BRONZE, staged, narrow_by=("series_name", "source_file"))
    check_stored_keys(spark, paths.bronze, BRONZE, staged.select("series_name", "source_file").distinct())
    return added


def file_rejections(landing: DataFrame) -> DataFrame:
    """``path, reason`` of data files bronze must not take, and ``path, series_name, items`` of the rest.

    A file is rejected when it is not a non-empty JSON array of objects, when an
    item lacks data or valor or holds null there, or when one date text repeats.
    """
    files = landing.where(landing_plans.is_data_path()).select(
        "path",
        "modified_at",
        landing_plans.series_from_path().alias("series_name"),
        landing_plans.P.inspect("content").alias("p"),
    )
    items = F.col("p.items")
    null_field = F.exists(items, lambda i: i["data"].isNull() | i["valor"].isNull())
    dates = F.transform(items, lambda i: i["data"])
    repeated_date = F.size(F.array_distinct(dates)) < F.size(dates)
    verdict = F.col("p.verdict")
    reason = (
        F.when(~verdict.isin(VALID, MISSING_FIELD, EMPTY_LIST), verdict)
        .when(verdict == EMPTY_LIST, F.lit(EMPTY_LIST))
        .when(verdict == MISSING_FIELD, F.lit(MISSING_FIELD))
        .when(null_field, F.lit("null_field"))
        .when(repeated_date, F.lit("repeated_date"))
    )
    return files.select("path", "modified_at", "series_name", "p", reason.alias("reason"))


def bronze_load_quarantine(
    spark: SparkSession, landing: DataFrame, paths: LayerPaths, run_time: dt.datetime
) -> DataFrame:
    """Bronze load that quarantines bad files with a reason and inserts the rest by key.

    Returns this run's rejections (``path, reason``). The quarantine table keeps one
    row per rejected path, so a rerun rejects the same paths without repeating them.
    """
    judged = stage(spark, file_rejections(landing), paths.staging("bronze_files"))
    rejected = judged.where(F.col("reason").isNotNull()).select("path", "reason")
    create_if_absent(spark, paths.bronze_quarantine, _QUARANTINE_LAYER)
    known = spark.read.schema(QUARANTINE_FILES).parquet(paths.bronze_quarantine)
    rejected.join(known.select("path"), "path", "left_anti").write.mode("append").parquet(paths.bronze_quarantine)
    accepted = judged.where(F.col("reason").isNull()).select(
        "series_name", F.col("path").alias("source_file"), F.posexplode("p.items").alias("item_no", "item")
    )
    batch = conform(
        accepted.select(
            "series_name", "item.data", "item.valor", "source_file", F.lit(run_time).alias("ingested_at")
        ),
        BRONZE,
    )
    create_if_absent(spark, paths.bronze, BRONZE)
    append_new_rows(spark, paths.bronze, BRONZE, batch, narrow_by=("series_name", "source_file"))
    check_stored_keys(spark, paths.bronze, BRONZE, batch.select("series_name", "source_file").distinct())
    return rejected


_QUARANTINE_LAYER = Layer("bronze_quarantine", QUARANTINE_FILES, keys=("path",), required=("path",))


# ---------------------------------------------------------------- silver


def silver_batch(bronze: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Every bronze row typed, stamped with the run time; nothing dropped."""
    return conform(obs_plans.normalize_series(bronze, run_time), SILVER)


def silver_load(spark: SparkSession, bronze: DataFrame, paths: LayerPaths, run_time: dt.datetime) -> None:
    """Type all of bronze, gate it strictly, then upsert the silver table by series and date."""
    staged = stage(spark, silver_batch(bronze, run_time), paths.staging("silver_batch"))
    gate(staged, SILVER, "silver batch")
    upsert_into(spark, paths.silver, SILVER, staged, paths.staging("silver_rebuilt"))
    check_stored_keys(spark, paths.silver, SILVER, staged.select("series_name").distinct())


def latest_file_batch(spark: SparkSession, bronze: DataFrame, paths: LayerPaths, run_time: dt.datetime) -> DataFrame:
    """Quarantine untypable rows with their reason and stage the latest read per series date.

    A row with neither date nor value is filed under its date.
    """
    typed = stage(spark, with_typed_columns(bronze), paths.staging("silver_typed"))
    good, quarantine = obs_plans.split_rows(typed)
    reason = F.when(F.col("reason") == "bad_date_and_value", "bad_date").otherwise(F.col("reason"))
    quarantine.withColumn("reason", reason).write.mode("append").parquet(paths.silver_quarantine)
    winners = obs_plans.latest_typed_values(good)
    batch = conform(winners.withColumn("updated_at", F.lit(run_time)), SILVER)
    return stage(spark, batch, paths.staging("silver_batch"))


def silver_load_latest_file(spark: SparkSession, bronze: DataFrame, paths: LayerPaths, run_time: dt.datetime) -> DataFrame:
    """Quarantine untypable rows, keep the latest read per series date, then upsert silver.

    Returns the staged batch of winners.
    """
    staged = latest_file_batch(spark, bronze, paths, run_time)
    upsert_into(spark, paths.silver, SILVER, staged, paths.staging("silver_rebuilt"))
    check_stored_keys(spark, paths.silver, SILVER, staged.select("series_name").distinct())
    return staged


# ---------------------------------------------------------------- gold


def gold_batch(silver: DataFrame, catalog: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Monthly real-rate metrics of every deflated rate series, stamped with the run time."""
    metrics = rate_plans.real_rate_by_series(silver, catalog)
    return conform(metrics.withColumn("updated_at", F.lit(run_time)), GOLD)


def gate_month_counts(batch: DataFrame, expected_months: int) -> None:
    """Fail naming every series whose row count differs from ``expected_months``."""
    counts = checks.materialize_report(batch.groupBy("series_name").agg(F.count(F.lit(1)).alias("row_count")))
    checks.enforce(counts, "gold batch month count", F.col("row_count") != expected_months, "series_name", "row_count")


def gold_load(
    spark: SparkSession,
    silver: DataFrame,
    catalog: DataFrame,
    paths: LayerPaths,
    run_time: dt.datetime,
    expected_months: int | None = None,
) -> None:
    """Build gold from silver, gate it (and its month count when given), then upsert it."""
    staged = stage(spark, gold_batch(silver, catalog, run_time), paths.staging("gold_batch"))
    gate(staged, GOLD, "gold batch")
    if expected_months is not None:
        gate_month_counts(staged, expected_months)
    upsert_into(spark, paths.gold, GOLD, staged, paths.staging("gold_rebuilt"))
    check_stored_keys(spark, paths.gold, GOLD, staged.select("series_name").distinct())


# ---------------------------------------------------------------- whole pipeline


def layer_report(spark: SparkSession, paths: LayerPaths, stored: list[str]) -> DataFrame:
    """``table_name, row_count, duplicate_key_count`` of the stored layers, in one job."""
    layers = {"bronze": (paths.bronze, BRONZE), "silver": (paths.silver, SILVER), "gold": (paths.gold, GOLD)}
    tables = [(name, read_layer(spark, layers[name][0], layers[name][1]), layers[name][1].keys) for name in stored]
    if not tables:
        return spark.createDataFrame([], "table_name string, row_count bigint, duplicate_key_count bigint")
    return checks.materialize_report(checks.duplicate_key_report(tables))


def run_layers(
    spark: SparkSession,
    landing: DataFrame,
    catalog: DataFrame,
    paths: LayerPaths,
    run_time: dt.datetime,
    stored: list[str] | None = None,
    expected_months: int | None = None,
) -> tuple[DataFrame, DataQualityError | None]:
    """Bronze, silver and gold loads in order, stopping at the first failing gate.

    Silver reads all of bronze, gold all of silver. Returns the report of the
    layers stored and the gate error that stopped the run, if any.
    """
    stored = list(stored or [])
    stopped = None
    paths = replace(paths, run_dir=f"{paths.run_dir}/{run_time:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}")
    try:
        bronze_load(spark, landing, paths, run_time)
        stored = _add(stored, "bronze")
        silver_load(spark, read_layer(spark, paths.bronze, BRONZE), paths, run_time)
        stored = _add(stored, "silver")
        gold_load(spark, read_layer(spark, paths.silver, SILVER), catalog, paths, run_time, expected_months)
        stored = _add(stored, "gold")
    except DataQualityError as err:
        log.warning("run stopped: %s", err)
        stopped = err
    return layer_report(spark, paths, stored), stopped


def _add(names: list[str], name: str) -> list[str]:
    return names if name in names else names + [name]


def enforce_layer_report(report: DataFrame, stopped: DataQualityError | None = None) -> DataFrame:
    """Print the gate that stopped the run, if any, and the report; fail at the first table with a repeated key."""
    if stopped is not None:
        print(f"run stopped: {stopped}")
    rows = report.collect()
    for row in rows:
        print(f"{row['table_name']}: rows={row['row_count']} duplicate_keys={row['duplicate_key_count']}")
    for row in rows:
        if row["duplicate_key_count"] > 0:
            raise DataQualityError(f"{row['table_name']} table", {"duplicate_key_count": row["duplicate_key_count"]})
    return report
