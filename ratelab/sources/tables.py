"""Reading the input tables of a data folder.

Each table is one Parquet dataset named ``<name>.parquet`` under the folder. The
readers select only the columns a plan needs, so scans prune columns and
Catalyst can push filters into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The whole table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Named access to the tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
