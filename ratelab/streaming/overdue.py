"""Alerts for expected files that haven't arrived by their deadline, while runs are under way.

Expectations and arrivals are two streams. What is known of a path is kept as state: when its file
came, and the expectations that it didn't meet so far. An expectation whose deadline lies ahead sets
a timer, so its alert comes with the first micro-batch after the deadline, whether or not the file
ever does. A file that comes later is noted on the alert. As the streams are read in any order, a
file that was in time may be read after the alert went out; then the alert is withdrawn.

Each micro-batch writes its notes to a folder of its own name. One that is repeated after a failure
overwrites them, so no alert is lost or told twice.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ratelab.streaming.jobs import start_stream

# Python workers may not have this package on their path: ship this module's functions with the jobs.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRACE = dt.timedelta(minutes=30)
MICROSECOND = dt.timedelta(microseconds=1)
OVERDUE, ARRIVED, WITHDRAWN = "overdue", "arrived", "withdrawn"
NOTES = "run_id long, series_name string, expected_path string, deadline long, arrived_at long, note string"
# ``unmet`` is a JSON list of [run_id, series_name, deadline, what the last note on it was].
STATE = "arrived_at long, unmet string"


def judge_path(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Notes on the expectations of one path, from its new rows or its timer. Times are in microseconds."""
    arrived, unmet = state.get if state.exists else (None, "[]")
    unmet = json.loads(unmet)
    for batch in batches:
        for row in batch.itertuples():
            if row.is_expectation:
                unmet.append([int(row.run_id), row.series_name, int(row.at), None])
            else:
                arrived = int(row.at) if arrived is None else min(arrived, int(row.at))
    now = state.getCurrentProcessingTimeMs() * 1000
    notes, still, timers = [], [], []
    for run_id, series, deadline, told in unmet:
        if arrived is not None and arrived <= deadline:
            note = WITHDRAWN if told else None
        else:
            note = ARRIVED if arrived is not None else OVERDUE if deadline < now else None
            still.append([run_id, series, deadline, note])
            timers += [] if note else [deadline]
        if note and note != told:
            notes.append((run_id, series, key[0], deadline, arrived, note))
    state.update((arrived, json.dumps(still)))
    if timers:
        state.setTimeoutDuration(max(1, (min(timers) - now) // 1000 + 1))
    yield pd.DataFrame(notes, columns=["run_id", "series_name", "expected_path", "deadline", "arrived_at", "note"]).astype(
        {"run_id": "int64", "deadline": "int64", "arrived_at": "Int64"}
    )


def overdue_deliveries_stream(
    manifest_stream: DataFrame,
    landing_stream: DataFrame,
    output: str,
    checkpoint: str,
    grace: dt.timedelta = GRACE,
    until_done: bool = True,
):
    """Keep notes on overdue deliveries in ``output``; ``grace`` is the time a run waits for its files.

    With ``until_done`` the stream stops after the rows there are by now. It has no micro-batch, and
    so looks at no timer, if there are none: let it run on for prompt alerts.
    """
    expectations = manifest_stream.select(
        F.col("expected_path").alias("path"),
        F.lit(True).alias("is_expectation"),
        "run_id",
        "series_name",
        (F.unix_micros(F.col("scheduled_at").cast("timestamp")) + grace // MICROSECOND).alias("at"),
    )
    arrivals = landing_stream.select(
        "path",
        F.lit(False).alias("is_expectation"),
        F.lit(-1).cast("long").alias("run_id"),
        F.lit(None).cast("string").alias("series_name"),
        F.unix_micros(F.col("modified_at").cast("timestamp")).alias("at"),
    )
    notes = (
        expectations.unionByName(arrivals)
        .groupBy("path")
        .applyInPandasWithState(judge_path, NOTES, STATE, "append", GroupStateTimeout.ProcessingTimeTimeout)
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch_id={batch_id}")

    writer = notes.writeStream.outputMode("append").foreachBatch(write)
    if not until_done:
        return start_stream(writer, checkpoint, until_done=False)
    # Timers always call for one more micro-batch, so a run that is to end takes all there is in one.
    query = start_stream(writer.trigger(once=True), checkpoint, until_done=False)
    query.awaitTermination()
    return query


def overdue_deliveries(spark: SparkSession, output: str) -> DataFrame:
    """The overdue deliveries by the notes so far, with the time at which the file came after all."""
    delivery = ["run_id", "series_name", "expected_path", "deadline"]
    return (
        spark.read.schema(NOTES).parquet(output)
        .groupBy(*delivery)
        .agg(F.min("arrived_at").alias("arrived_at"), F.count_if(F.col("note") == WITHDRAWN).alias("withdrawn"))
        .where(F.col("withdrawn") == 0)
        .select(*delivery[:3], *(F.timestamp_micros(c).alias(c) for c in ("deadline", "arrived_at")))
    )
