"""Intermediate tables in the shared folder, so that a lost executor costs no earlier work."""

from pyspark.sql import DataFrame

from ratelab.session import new_run_dir


def stored(table: DataFrame, label: str, partition_by: str | None = None) -> DataFrame:
    """The same rows, written once under the cluster's shared folder and read from there.

    With ``partition_by``, each value of that column has a folder of its own.
    """
    path = new_run_dir(table.sparkSession, label)
    writer = table.write.partitionBy(partition_by) if partition_by else table.write
    writer.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)
