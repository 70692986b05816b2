"""Latest-wins resolution of repeated keys.

``max`` over a struct orders by its fields left to right, so one grouped
aggregate picks the winner per key. It aggregates partially on each partition
before the shuffle, so a key repeated on many rows costs one row per
partition, and no sort of whole groups is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row greatest by ``order`` (left to right), with ``carry`` columns.

    Output columns: keys, then the order columns, then the carried ones.
    """
    fields = list(order) + [c for c in carry if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """One row per key: the row least by ``order`` (left to right), with ``carry`` columns."""
    fields = list(order) + [c for c in carry if c not in order]
    best = F.min(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])
