"""One run's bronze, silver and gold committed together.

A run writes the bronze rows it adds, and the silver rows of the series they belong to, into
partitions of its own, and gold into its own version folder. Nothing is visible until the run
appends one row to the commit log; readers resolve the layers through the log, so they see the
last committed run whole or not at all. Bronze stays insert-only: its table holds the partitions
of all committed runs. Silver holds each series as the last committed run that touched it left it.
So no run copies rows that it doesn't change. What a failed gate leaves, nobody reads.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from ratelab.operators import checks
from ratelab.operators.merges import insert_new
from ratelab.plans import layers as layer_plans
from ratelab.functions.typing import with_typed_columns
from ratelab.operators.latest import latest_per_key
from ratelab.sources.layers import BRONZE, GOLD, SILVER, conform

COMMIT_LOG = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("version", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


#: Bronze rows with the time their file was written, which decides between files of one run.
BRONZE_VERSION = T.StructType([*BRONZE.schema.fields, T.StructField("modified_at", T.TimestampType())])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _standing_silver(spark: SparkSession, root: str, commits: DataFrame) -> DataFrame:
    """Each series' rows from the last committed run that rebuilt it."""
    run_id = COMMIT_LOG["run_id"]
    names = _read_or_empty(spark, f"{root}/silver_series", T.StructType([SILVER.schema["series_name"], run_id]))
    last = latest_per_key(names.join(commits, "run_id"), ["series_name"], ["committed_at", "run_id"])
    last = last.select("series_name", "run_id")
    # One id for each run at most; with them, the scan skips runs that later ones replaced.
    runs = [r.run_id for r in last.select("run_id").distinct().collect()]
    stored = _read_or_empty(spark, f"{root}/silver", T.StructType([*SILVER.schema.fields, run_id]))
    return stored.where(F.col("run_id").isin(runs)).join(last, ["series_name", "run_id"], "left_semi").select(*SILVER.columns)


def committed_layers(spark: SparkSession, root: str) -> dict:
    """The bronze, silver and gold tables of the last committed run (empty before any), and its ``run_id``."""
    commits = _read_or_empty(spark, f"{root}/_commits", COMMIT_LOG)
    last = commits.orderBy(F.desc("committed_at"), F.desc("run_id")).first()
    added = _read_or_empty(spark, f"{root}/bronze", T.StructType([*BRONZE_VERSION.fields, COMMIT_LOG["run_id"]]))
    gold = _read_or_empty(spark, f"{last.version}/gold", GOLD.schema) if last else spark.createDataFrame([], GOLD.schema)
    bronze = added.join(commits.select("run_id"), "run_id", "left_semi").select(*BRONZE_VERSION.fieldNames())
    silver = _standing_silver(spark, root, commits)
    return {"bronze": bronze, "silver": silver, "gold": gold, "run_id": last and last.run_id}


def commit_run(spark: SparkSession, landing: DataFrame, catalog: DataFrame, root: str) -> str:
    """Load landing files through all layers into a new version, gate each, then commit it.

    Bronze takes good files as the quarantining load does. Silver keeps the latest read of
    each series date; only series with new rows are written. Gold is rebuilt from silver, so that it follows the catalog. Returns the run id. A run that adds
    no row commits nothing and returns the id of the last run that did.
    """
    run_time = dt.datetime.now(dt.timezone.utc)
    run_id = f"{run_time:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    version = f"{root}/versions/{run_id}"
    before = committed_layers(spark, root)

    judged = layer_plans.stage(spark, layer_plans.file_rejections(landing), f"{version}/_files")
    accepted = judged.where(F.col("reason").isNull()).select(
        "series_name", F.col("path").alias("source_file"), "modified_at", F.explode("p.items").alias("item")
    )
    batch = accepted.select(
        "series_name", "item.data", "item.valor", "source_file", F.lit(run_time).alias("ingested_at"), "modified_at"
    )
    # Earlier runs' keys are no part of the new rows, so gating these alone keeps bronze sound.
    added = layer_plans.stage(spark, insert_new(before["bronze"], batch, BRONZE.keys), f"{root}/bronze/run_id={run_id}")
    if before["run_id"] and added.isEmpty():
        return before["run_id"]
    layer_plans.gate(added, BRONZE, "bronze")

    # Accepted files never repeat a date text, so the load, then the file written last decides a key.
    touched = added.select("series_name").distinct()
    rows = before["bronze"].unionByName(added).join(touched, "series_name", "left_semi")
    typed = with_typed_columns(rows).where(F.col("reference_date").isNotNull() & F.col("value_pct").isNotNull())
    winners = latest_per_key(typed, list(SILVER.keys), ["ingested_at", "modified_at", "source_file"], ["value_pct"])
    rebuilt = conform(winners.withColumn("updated_at", F.lit(run_time)), SILVER)
    rebuilt = layer_plans.stage(spark, rebuilt, f"{root}/silver/run_id={run_id}")
    layer_plans.stage(spark, touched, f"{root}/silver_series/run_id={run_id}")
    # The runs that wrote the other series gated them; beside those, new rows may all be untypable.
    if not (before["run_id"] and rebuilt.isEmpty()):
        layer_plans.gate(rebuilt, SILVER, "silver")

    silver = before["silver"].join(touched, "series_name", "left_anti").unionByName(rebuilt)
    gold = layer_plans.stage(spark, layer_plans.gold_batch(silver, catalog, run_time), f"{version}/gold")
    layer_plans.gate(gold, GOLD, "gold")

    spark.createDataFrame([(run_id, version, run_time)], COMMIT_LOG).write.mode("append").parquet(f"{root}/_commits")
    return run_id


def committed_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows and repeated keys of the committed layers."""
    layers = committed_layers(spark, root)
    tables = [("bronze", layers["bronze"], BRONZE.keys), ("silver", layers["silver"], SILVER.keys), ("gold", layers["gold"], GOLD.keys)]
    return checks.duplicate_key_report(tables)
