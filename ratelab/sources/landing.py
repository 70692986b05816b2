"""Real landing directories: list every object under a root with its bytes.

``binaryFile`` lists files recursively and reads each whole (JSON arrays of one
series are not splittable anyway). It leaves out zero-byte files and names that begin
with ``_`` or ``.``, so expected paths that it didn't return are looked up in the
folder's own file system before they are called missing. The listing has the same
columns as the landing table (``path, modified_at, length, content``), with
paths made relative to the root so they compare with the manifest.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratelab.functions import payload as P

# Python workers may not have this package on their path: ship this module's functions with the jobs.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_landing_directory(spark: SparkSession, root: str) -> DataFrame:
    """The readable files under ``root`` as landing rows; ``path`` is ``/`` plus its path below the root."""
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    below = len(qualified(spark, root))
    relative = F.substring(F.col("path"), below + 1, 1 << 30)
    return listed.select(
        relative.alias("path"), F.col("modificationTime").alias("modified_at"), "length", "content"
    )


def qualified(spark: SparkSession, root: str) -> str:
    """The full path of ``root`` in its file system, as listings write it."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def unread_lengths(spark: SparkSession, root: str, paths: DataFrame) -> DataFrame:
    """``path, length`` of those of ``paths`` below ``root`` that exist after all, looked up in the tasks."""
    folder = qualified(spark, root).replace("s3a://", "s3://", 1)
    folder = folder if "://" in folder else folder.replace("file:", "file://", 1)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        system, below = fs.FileSystem.from_uri(folder)
        for batch in batches:
            found = system.get_file_info([below + path for path in batch["path"]])
            sizes = [info.size if info.type == fs.FileType.File else None for info in found]
            yield pd.DataFrame({"path": batch["path"], "length": pd.array(sizes, dtype="Int64")}).dropna()

    return paths.select("path").where("path IS NOT NULL").mapInPandas(look_up, "path string, length long")


def scan_landing_directory(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    """For every file expected under ``root``: ``missing``, ``zero_byte``, ``unreadable`` (not a
    non-empty JSON list of observation objects, with the payload verdict as detail) or ``ok``.
    A hidden file that has bytes is unreadable, with the detail ``hidden``."""
    listing = read_landing_directory(spark, root)
    absent = manifest.select(F.col("expected_path").alias("path")).distinct().join(
        listing.select("path"), "path", "left_anti"
    )
    unread = unread_lengths(spark, root, absent).select(
        F.col("path").alias("expected_path"), "length", F.lit("hidden").alias("verdict")
    )
    judged = (
        listing.select(F.col("path").alias("expected_path"), "length", P.judge("content").alias("p"))
        .select("expected_path", "length", "p.verdict")
        .unionByName(unread)
    )
    joined = manifest.select("run_id", "series_name", "expected_path").join(judged, "expected_path", "left")
    verdict = (
        F.when(F.col("length").isNull(), "missing")
        .when(F.col("length") == 0, "zero_byte")
        .when(F.col("verdict") != P.VALID, "unreadable")
        .otherwise("ok")
    )
    return joined.select(
        "run_id",
        "series_name",
        "expected_path",
        verdict.alias("status"),
        F.when(verdict == "unreadable", F.col("verdict")).alias("detail"),
        "length",
    )
