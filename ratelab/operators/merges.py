"""Merges without a transactional table format.

``insert_new`` and ``upsert`` state the merge as DataFrame algebra (an anti join
plus a union); ``append_new_rows`` and ``upsert_into`` apply them to a stored
layer. An upsert writes the rebuilt partitions to the run's folder first and
then replaces only those partitions of the table (dynamic partition overwrite),
so the table is never read and overwritten by the same job and a lost executor
only costs a task retry. Single writer; not atomic across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratelab.operators.checks import dealt_by_key
from ratelab.operators.latest import earliest_per_key
from ratelab.sources.layers import Layer, as_stored, conform, create_if_absent, read_layer


def insert_new(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key has no equal in the target (plain equality: a null part never matches)."""
    return source.join(target.select(*keys), list(keys), "left_anti")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows without a source key, plus every source row: matched keys take the source row."""
    return target.join(source.select(*keys), list(keys), "left_anti").unionByName(source)


def append_new_rows(spark: SparkSession, path: str, layer: Layer, batch: DataFrame, narrow_by: Sequence[str] = ()) -> int:
    """Insert-only merge of ``batch`` into the stored layer; returns the rows appended.

    ``narrow_by`` lists key columns whose batch values bound the target rows that
    can match (for bronze, the series and file): the target is first cut to
    those values, so a new file is compared with its own earlier rows only.
    """
    create_if_absent(spark, path, layer)
    layer = as_stored(spark, path, layer)
    target = read_layer(spark, path, layer, with_partitions=True).where(layer.touched_by(batch)).select(*layer.columns)
    if narrow_by:
        bounds = batch.select(*narrow_by).distinct()
        target = target.join(bounds, list(narrow_by), "left_semi")
    # Counted as they are written, by the tasks that write them: a repeated task doesn't count twice.
    appended = Observation()
    new_rows = layer.for_write(insert_new(target, batch, layer.keys)).observe(appended, F.count(F.lit(1)).alias("rows"))
    new_rows.write.mode("append").partitionBy(*layer.partition_columns).parquet(path)
    return appended.get["rows"]


def append_first_rows(
    spark: SparkSession, path: str, layer: Layer, batch: DataFrame, order: Sequence[str], narrow_by: Sequence[str]
) -> None:
    """Insert-only merge of a batch that may repeat keys: of each new key, the row least by ``order`` is stored.

    ``narrow_by`` works as in ``append_new_rows`` and holds the column that partitions derive from.
    Stored and new rows are grouped together, dealt to tasks as they are written, so that rows
    move once and no join sorts them again.
    """
    create_if_absent(spark, path, layer)
    layer = as_stored(spark, path, layer)
    # Grouping sorts the rows; names of series and files begin alike, so other keys come first.
    keys = sorted(layer.keys, key=lambda c: c in layer.spread)
    bounds = batch.select(*narrow_by).distinct()
    stored = read_layer(spark, path, layer, with_partitions=True).where(layer.touched_by(bounds))
    stored = stored.join(bounds, list(narrow_by), "left_semi").select(*keys, F.lit(False).alias("_new"))
    fields = ["_new", *order, *[c for c in layer.columns if c not in keys and c not in order]]
    rows = batch.select(*keys, F.lit(True).alias("_new"), *fields[1:]).unionByName(stored, allowMissingColumns=True)
    first = earliest_per_key(dealt_by_key(rows, layer.spread), keys, fields).where("_new")
    new_rows = layer.with_partition_columns(conform(first, layer))
    new_rows.write.mode("append").partitionBy(*layer.partition_columns).parquet(path)


def upsert_into(spark: SparkSession, path: str, layer: Layer, batch: DataFrame, staging_path: str) -> None:
    """Upsert ``batch`` by the layer's key, rewriting only the partitions it touches."""
    create_if_absent(spark, path, layer)
    layer = as_stored(spark, path, layer)
    parts = layer.partition_columns
    source = layer.with_partition_columns(batch)
    target = read_layer(spark, path, layer, with_partitions=True).where(layer.touched_by(batch))
    rebuilt = upsert(target, source, layer.keys)
    rebuilt = rebuilt.repartition(*layer.spread) if layer.spread else rebuilt
    rebuilt.write.mode("overwrite").partitionBy(*parts).parquet(staging_path)
    staged = spark.read.schema(layer.stored_schema()).parquet(staging_path)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def replace_groups(
    spark: SparkSession, path: str, layer: Layer, groups: DataFrame, rows: DataFrame | None, staging_path: str
) -> None:
    """Replace all stored rows of some series (bronze: files) with ``rows``, which may lack some of them.

    ``groups`` names them in the column that the layer's partitions derive from. Only their
    partitions are rewritten, where other series keep their rows; a partition left without
    any is overwritten with an empty file.
    """
    create_if_absent(spark, path, layer)
    layer = as_stored(spark, path, layer)
    parts = layer.partition_columns
    stored = read_layer(spark, path, layer, with_partitions=True).where(layer.touched_by(groups))
    rebuilt = stored.join(groups, layer.bucket_by, "left_anti").select(*layer.columns)
    rebuilt = rebuilt if rows is None else rebuilt.unionByName(rows)
    layer.for_write(rebuilt).write.mode("overwrite").partitionBy(*parts).parquet(staging_path)
    staged = spark.read.schema(layer.stored_schema()).parquet(staging_path)
    emptied = stored.select(*parts).distinct().exceptAll(staged.select(*parts).distinct()).collect()
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
    for row in emptied:
        spark.createDataFrame([], layer.schema).write.mode("overwrite").parquet(f"{path}/bucket={row.bucket}")
