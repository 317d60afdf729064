"""Competition ranking ("1, 1, 3") without funnelling a whole group into one task.

``rank() OVER (PARTITION BY season ORDER BY points DESC)`` sends every row of a
season to one task; a season (or, for a global ranking, the whole table) can be
arbitrarily large.  Here the rank is computed on the histogram of distinct
ordering values instead: rank = 1 + number of rows in the same partition whose
ordering values are strictly better.  The histogram is built with map-side
partial aggregation and is usually orders of magnitude smaller than the input;
the rank is then joined back on the (partition, ordering) values.  The ordering
values must be deterministic (integers, dates, decimals or values derived from
them), which every caller guarantees.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sort(name: str, direction: str) -> Column:
    if direction == "desc":
        return F.col(name).desc_nulls_last()
    return F.col(name).asc_nulls_last()


def competition_rank(df: DataFrame, partition_by: list[str], order_by: list[tuple[str, str]],
                     name: str = "rank") -> DataFrame:
    """Add ``name`` = 1 + count of rows in the same partition ordered strictly before this row.

    ``order_by`` is a list of ``(column, "asc"|"desc")``; NULLs sort last and tie with each other.
    """
    order_cols = [c for c, _ in order_by]
    keys = list(partition_by) + order_cols
    hist = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*partition_by).orderBy(*[_sort(c, d) for c, d in order_by]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = hist.withColumn(name, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")).drop("_n")
    renamed = ranked.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col(name))
    cond = None
    for i, k in enumerate(keys):
        c = df[k].eqNullSafe(renamed[f"_k{i}"])
        cond = c if cond is None else cond & c
    joined = df.join(renamed, cond, "inner")
    return joined.select(*[df[c] for c in df.columns], renamed[name])


def top_k_with_ties(df: DataFrame, rank_col: str, k: int) -> DataFrame:
    """Rows ranked ``<= k``; ties at the boundary are all kept, so more than k rows may return."""
    return df.where(F.col(rank_col) <= k)
