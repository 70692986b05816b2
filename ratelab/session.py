"""Where jobs keep their tables and lineage cuts.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``.
When a session has none (a laptop, a test), one is set under the SQL warehouse
folder. On a cluster that folder must be shared storage: a local one is refused. No machine-local temporary folder
is used.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, setting one under the warehouse if unset."""
    found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        try:
            found = spark.sparkContext.getCheckpointDir()
        except Exception:
            found = None
    if found:
        return found.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    local = spark.sparkContext.master.startswith("local") and not spark.sparkContext.master.startswith("local-cluster")
    if not local and (base.startswith("file:") or "://" not in base):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    chosen = f"{base}/_ratelab_checkpoints"
    spark.sparkContext.setCheckpointDir(chosen)
    return chosen


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job: ``<shared>/ratelab-runs/<label>-<time>-<id>``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/ratelab-runs/{label}-{stamp}-{uuid.uuid4().hex[:8]}"
