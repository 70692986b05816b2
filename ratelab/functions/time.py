"""Time helpers: run stamps and UTC calendar dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratelab.functions.util import as_col


def run_timestamp() -> dt.datetime:
    """One UTC instant for a whole job, so every row it stamps carries the same time."""
    return dt.datetime.now(dt.timezone.utc)


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_col(ts)) / F.lit(86400)).cast("int"))
