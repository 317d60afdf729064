"""Summaries that combine partial results: distinct counts, quantiles and heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_count(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """The exact number of distinct non-null ``value`` per group (``distinct`` column).

    Pairs are made distinct first, in each partition and then by group and value, so a
    group of any size is spread over all tasks and only its partial counts meet.
    """
    pairs = df.where(F.col(value).isNotNull()).select(*group_cols, value).distinct()
    return pairs.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("distinct"))


def approx_quantiles(df: DataFrame, group_cols: list[str], value: str, quantiles: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Per group, ``percentile_approx`` of ``value`` (rank error <= n / accuracy) and the exact count.

    Each quantile is a value of the group; the sketch is mergeable, so groups
    are reduced map-side before the shuffle.
    """
    agg = F.percentile_approx(value, quantiles, accuracy)
    g = df.where(F.col(value).isNotNull()).groupBy(*group_cols).agg(
        F.count(value).alias("n"), agg.alias("_q"))
    return g.select(*group_cols, "n", *[F.col("_q")[i].alias(f"q{i}") for i in range(len(quantiles))])


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Keys holding more than ``share`` of all rows, with their row counts (``rows``).

    Counting per key is a combinable aggregate (partial counts per partition), so
    a key holding a third of the table still costs one small record per task.
    The comparison is exact (decimal arithmetic).
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    # The grand total is a scalar subquery: computed once, then used as a constant.
    total = df.agg(F.count(F.lit(1))).scalar()
    bound = total.cast("decimal(38,0)") * F.lit(str(share)).cast("decimal(38,18)")
    return counts.where(F.col("rows").cast("decimal(38,0)") > bound).select(key, "rows")
