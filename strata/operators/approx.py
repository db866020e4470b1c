"""Approximate summaries built on Spark's mergeable sketches.

``approx_count_distinct`` (HyperLogLog++) and ``percentile_approx``
(Greenwald-Khanna) keep a small fixed-size state per group that merges
across partitions, so a hot group costs no more memory than a cold one.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_estimate(df: DataFrame, group: Sequence[str], col: str, name: str,
                      rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ``col`` values per group, relative standard deviation ``rsd``."""
    return df.groupBy(*group).agg(F.approx_count_distinct(col, rsd).cast("double").alias(name))


def quantile_estimates(df: DataFrame, group: Sequence[str], col: str,
                       quantiles: dict[str, float], count_name: str,
                       accuracy: int = 10000) -> DataFrame:
    """Exact non-NULL count and estimated quantiles of ``col`` per group.

    Each estimate is a value of the group whose rank is within
    ``1 / accuracy`` of the requested quantile.
    """
    rows = df.filter(F.col(col).isNotNull())
    qs = list(quantiles.values())
    est = rows.groupBy(*group).agg(F.count(F.lit(1)).alias(count_name),
                                   F.percentile_approx(col, qs, accuracy).alias("__q"))
    return est.select(*group, count_name,
                      *[F.col("__q")[i].alias(name) for i, name in enumerate(quantiles)])


def frequent_values(df: DataFrame, col: str, min_share: float, count_name: str,
                    share_name: str) -> DataFrame:
    """Values of ``col`` (NULL included) holding at least ``min_share`` of the rows.

    Counts come from a partial-then-final aggregation, so they are exact.
    The row total is one number computed by its own action (a Parquet count
    reads only footers) and enters the plan as a literal.
    """
    total = df.count()
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    return (counts.filter(F.col("__n") >= F.lit(total) * F.lit(min_share))
                  .select(col, F.col("__n").cast("double").alias(count_name),
                          (F.col("__n") / F.lit(max(total, 1))).cast("double").alias(share_name)))
