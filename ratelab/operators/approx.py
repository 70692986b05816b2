"""Approximate per-series statistics for range checks and skew planning at scale.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``) and
distinct counts a mergeable HLL sketch; both aggregate partially on each
partition, so a series holding a third of all rows still spreads over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rank error of the quantile sketch is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# HLL sketch size (2^k registers): about 0.8% relative error; exact for small counts.
HLL_LG_CONFIG_K = 14


def value_quantiles(typed: DataFrame, group: str = "series_name", value: str = "value_pct") -> DataFrame:
    """Per group: exact ``n`` and approximate ``p50``, ``p90``, ``p99`` of the non-null values."""
    rows = typed.where(F.col(value).isNotNull())
    q = F.percentile_approx(F.col(value).cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        group, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def distinct_estimate(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: exact ``rows`` and an HLL estimate ``distinct`` of a non-null date ``value``; 0 when all null."""
    sketch = F.hll_sketch_agg(F.unix_date(F.col(value)), HLL_LG_CONFIG_K)
    return df.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), sketch.alias("_s")).select(
        group, "rows", F.coalesce(F.hll_sketch_estimate("_s"), F.lit(0)).cast("bigint").alias("distinct")
    )


def heavy_groups(df: DataFrame, group: str = "series_name", share: float = 0.01) -> DataFrame:
    """Groups holding at least ``share`` of all rows, with their row count.

    Counting per group is the cheapest exact answer here: partial aggregation
    leaves one row per group and partition before the shuffle, and the group
    count (series) is small. The total is a scalar subquery over the same counts.
    """
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows")).scalar()
    return counts.where(F.col("est_rows") >= F.lit(share) * total)
