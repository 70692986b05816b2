"""Plans over the landing zone: payload verdicts, manifest checks, raw ingest and
reconciliation of series names.

The landing zone is a listing: ``path, modified_at, length, content`` per object
(a table, or the rows ``sources.landing.read_landing_directory`` lists from real
files), and the manifest says which ``expected_path`` each run wanted. Every
payload is inspected once, where it lies; joins move only small verdict rows,
never file contents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratelab.functions import payload as P

DATA_SUFFIX = ".json"


def is_data_path(path="path"):
    return F.col(path).endswith(DATA_SUFFIX) if isinstance(path, str) else path.endswith(DATA_SUFFIX)


def series_from_path(path="path"):
    """The file name without ``.json``."""
    c = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(c, r"([^/]*)\.json\z", 1)


def inspected(landing: DataFrame) -> DataFrame:
    """Landing rows with the payload struct ``p`` (see ``functions.payload.inspect``)."""
    return landing.select("path", "length", "modified_at", P.inspect("content").alias("p"))


def payload_audit(landing: DataFrame) -> DataFrame:
    """Verdict of every landing object: the first payload rule it fails, or valid."""
    return landing.select("path", P.judge("content").alias("p")).select("path", "p.*")


def landing_audit(manifest: DataFrame, landing: DataFrame) -> DataFrame:
    """Whether every file each run expected is present, has bytes and holds a non-empty list."""
    judged = landing.select(F.col("path").alias("expected_path"), "length", P.judge("content").alias("p"))
    verdicts = judged.select("expected_path", "length", F.col("p.verdict").alias("_v"))
    joined = manifest.select("run_id", "expected_path").join(verdicts, "expected_path", "left")
    verdict = (
        F.when(F.col("length").isNull(), "missing")
        .when(F.col("length") == 0, "empty_file")
        .when(F.col("_v").isin(P.BLANK, P.INVALID_JSON), "invalid_json")
        .when(F.col("_v").isin(P.NOT_A_LIST, P.EMPTY_LIST), "not_a_non_empty_list")
        .otherwise("ok")
    )
    return joined.select("run_id", "expected_path", verdict.alias("verdict"))


def _items(files: DataFrame, series_col) -> DataFrame:
    """One row per item of files that are JSON arrays of objects."""
    parsed = files.select(series_col.alias("series_name"), F.col("path").alias("source_file"), P.inspect("content").alias("p"))
    return parsed.where(F.col("p.items").isNotNull()).select(
        "series_name", "source_file", F.posexplode("p.items").alias("item_no", "item")
    ).select("series_name", "item.data", "item.valor", "source_file", F.col("item_no").cast("int"))


def json_ingest(landing: DataFrame) -> DataFrame:
    """One text row per array item of every landing data file, text kept as written."""
    files = landing.where(is_data_path())
    return _items(files, series_from_path())


def multi_series_lineage(manifest: DataFrame, landing: DataFrame, run_time: dt.datetime, run_ids=None) -> DataFrame:
    """Items of every file the chosen runs expected, labelled with the manifest's series."""
    wanted = manifest if run_ids is None else manifest.where(F.col("run_id").isin(list(run_ids)))
    expected = wanted.select(F.col("expected_path").alias("path"), F.col("series_name").alias("_series")).distinct()
    files = landing.join(expected, "path")
    return _items(files, F.col("_series")).select(
        "series_name", "data", "valor", "source_file", F.lit(run_time).alias("ingested_at")
    )


def schema_drift_report(landing: DataFrame) -> DataFrame:
    """Data files whose items carry keys other than data and valor, or non-string values."""
    files = inspected(landing.where(is_data_path()))
    arrays = files.where(F.col("p.items").isNotNull())
    return arrays.select(
        "path", F.col("p.extra_keys").alias("extra_keys"), F.col("p.non_string_items").alias("non_string_items")
    ).where((F.size("extra_keys") > 0) | (F.col("non_string_items") > 0))


def unexpected_landing_objects(landing: DataFrame, manifest: DataFrame) -> DataFrame:
    """Landing objects that no run expected: markers, notes, partial uploads."""
    expected = manifest.select(F.col("expected_path").alias("path"))
    return landing.select("path", "length", "modified_at").join(expected, "path", "left_anti").select(
        "path", "length", "modified_at", is_data_path().alias("is_data_file")
    )


def catalog_coverage(catalog: DataFrame, manifest: DataFrame, landing: DataFrame, raw: DataFrame) -> DataFrame:
    """Series names across catalog, manifest, landing zone and raw rows, with counts in each."""
    zero = F.lit(0).cast("bigint")
    parts = [
        catalog.select("series_name", F.lit(True).alias("c"), zero.alias("e"), zero.alias("p"), zero.alias("l")),
        manifest.groupBy("series_name").agg(F.count(F.lit(1)).alias("e")).select(
            "series_name", F.lit(False).alias("c"), "e", zero.alias("p"), zero.alias("l")
        ),
        landing.where(is_data_path()).select(series_from_path().alias("series_name")).groupBy("series_name")
        .agg(F.count(F.lit(1)).alias("p")).select("series_name", F.lit(False).alias("c"), zero.alias("e"), "p", zero.alias("l")),
        raw.groupBy("series_name").agg(F.count(F.lit(1)).alias("l")).select(
            "series_name", F.lit(False).alias("c"), zero.alias("e"), zero.alias("p"), "l"
        ),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("series_name").agg(
        F.max("c").alias("in_catalog"),
        F.sum("e").alias("expected_files"),
        F.sum("p").alias("present_files"),
        F.sum("l").alias("landed_rows"),
    )
