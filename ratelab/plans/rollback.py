"""Undo a faulty backfill: withdraw a directory's files from every layer.

Silver names the file behind each value, so the values to withdraw are found there, and
only the raw rows of their series are typed again. Gold is mended first, then silver, then
bronze: a run that breaks off can simply be started again, as what it needs is still there.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratelab.operators.merges import replace_groups
from ratelab.plans import observations as obs_plans
from ratelab.plans.layers import LayerPaths, stage
from ratelab.plans.refresh import affected_rate_series, recompute_series
from ratelab.sources.layers import BRONZE, GOLD, SILVER, conform, read_layer

#: Bronze as a log of every read, with each item's place in its file to settle ties.
BRONZE_READS = replace(BRONZE, schema=T.StructType([*BRONZE.schema.fields, T.StructField("item_no", T.IntegerType())]))


def roll_back(
    spark: SparkSession, directory: str, catalog: DataFrame, paths: LayerPaths, run_time: dt.datetime
) -> DataFrame:
    """Leave bronze, silver and gold as if the files whose path starts with ``directory`` had never been loaded.

    Returns each silver key whose value came from there: ``series_name, reference_date,
    withdrawn_value, restored_value, restored_file``. The last two are null where no other
    file has the date; the key then leaves silver. A second run finds nothing.
    """
    keys = list(SILVER.keys)
    withdrawn_file = F.col("source_file").startswith(directory)
    reads = read_layer(spark, paths.bronze, BRONZE_READS)
    silver = read_layer(spark, paths.silver, SILVER)

    withdrawn = silver.where(withdrawn_file).select(*keys, F.col("value_pct").alias("withdrawn_value"))
    others = reads.where(~withdrawn_file).join(withdrawn.select("series_name").distinct(), "series_name", "left_semi")
    winners = obs_plans.latest_typed_values(obs_plans.typed_good_rows(others)).select(
        *keys, F.col("value_pct").alias("restored_value"), F.col("source_file").alias("restored_file")
    )
    report = stage(spark, withdrawn.join(winners, keys, "left"), paths.staging("withdrawn"))

    series = report.select("series_name").distinct()
    restored = report.where(F.col("restored_file").isNotNull()).select(
        *keys,
        F.col("restored_value").alias("value_pct"),
        F.col("restored_file").alias("source_file"),
        F.lit(run_time).alias("updated_at"),
    )
    standing = silver.join(series, "series_name", "left_semi").join(report, keys, "left_anti")
    mended = stage(spark, conform(standing.unionByName(restored), SILVER), paths.staging("silver_mended"))

    revised = report.where(~F.col("withdrawn_value").eqNullSafe(F.col("restored_value"))).select("series_name").distinct()
    affected = stage(spark, affected_rate_series(revised, catalog), paths.staging("affected_series"))
    new_silver = silver.join(series, "series_name", "left_anti").unionByName(mended)
    rates = stage(spark, recompute_series(new_silver, catalog, affected, run_time), paths.staging("gold_rows"))

    replace_groups(spark, paths.gold, GOLD, affected, rates, paths.staging("gold_rebuilt"))
    replace_groups(spark, paths.silver, SILVER, series, mended, paths.staging("silver_rebuilt"))
    files = stage(spark, reads.where(withdrawn_file).select("source_file").distinct(), paths.staging("withdrawn_files"))
    replace_groups(spark, paths.bronze, BRONZE_READS, files, None, paths.staging("bronze_rebuilt"))
    return report
