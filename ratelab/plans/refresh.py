"""Incremental gold: after a silver change, recompute only the rate series it touches.

A rate series is affected when its own rows or its deflator's rows were
inserted or changed value. Each affected series is recomputed whole from the new
silver (its trailing windows reach back 11 rows) and its gold partition is
replaced; other series keep their rows and stamps. Months that a series no longer
produces go, even if none is left.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.operators.merges import replace_groups, upsert_into
from ratelab.plans import layers as layer_plans
from ratelab.plans import rates as rate_plans
from ratelab.sources.layers import GOLD, SILVER, conform, read_layer


def changed_series(old_silver: DataFrame, batch: DataFrame) -> DataFrame:
    """Series with a batch row that is a new key or changes the stored value."""
    keys = list(SILVER.keys)
    old = old_silver.select(*keys, F.col("value_pct").alias("_old")).join(batch.select(*keys), keys, "left_semi")
    changes = batch.join(old, keys, "left").where(F.col("_old").isNull() | (F.col("_old") != F.col("value_pct")))
    return changes.select("series_name").distinct()


def affected_rate_series(changed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rate series that changed themselves or whose deflator changed."""
    pairs = rate_plans.deflated_series(catalog)
    direct = pairs.join(changed, "series_name", "left_semi").select("series_name")
    via_deflator = pairs.join(changed.withColumnRenamed("series_name", "deflator_name"), "deflator_name", "left_semi")
    return direct.unionByName(via_deflator.select("series_name")).distinct()


def recompute_series(silver: DataFrame, catalog: DataFrame, series: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Gold rows of the given rate series, from their rows and their deflators' rows only."""
    pairs = rate_plans.deflated_series(catalog).join(series, "series_name", "left_semi")
    needed = pairs.select("series_name").unionByName(pairs.select(F.col("deflator_name").alias("series_name")))
    rows = rate_plans.real_rate_by_series(silver.join(needed.distinct(), "series_name", "left_semi"), catalog)
    rows = rows.join(series, "series_name", "left_semi")
    return conform(rows.withColumn("updated_at", F.lit(run_time)), GOLD)


def refresh_gold_after_silver_change(
    spark: SparkSession,
    bronze: DataFrame,
    catalog: DataFrame,
    paths: layer_plans.LayerPaths,
    run_time: dt.datetime,
) -> DataFrame:
    """Apply a latest-file silver load, then rewrite gold for the affected series only.

    Returns the affected series (staged).
    """
    batch = layer_plans.latest_file_batch(spark, bronze, paths, run_time)
    old_silver = read_layer(spark, paths.silver, SILVER)
    changed = layer_plans.stage(spark, changed_series(old_silver, batch), paths.staging("changed_series"))
    upsert_into(spark, paths.silver, SILVER, batch, paths.staging("silver_rebuilt"))
    affected = layer_plans.stage(
        spark, affected_rate_series(changed, catalog), paths.staging("affected_series")
    )
    new_silver = read_layer(spark, paths.silver, SILVER)
    rows = layer_plans.stage(
        spark, recompute_series(new_silver, catalog, affected, run_time), paths.staging("gold_rows")
    )
    replace_groups(spark, paths.gold, GOLD, affected, rows, paths.staging("gold_rebuilt"))
    return affected
