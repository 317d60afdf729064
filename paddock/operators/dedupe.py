"""Keyed dedupe, surplus rows, conflict quarantine and latest-version selection.

All of these are window or aggregate plans keyed on fine-grained keys, so no
single task receives a hot group: the partition key always includes the full
business key (race, driver, lap ...), never a coarse attribute.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: list[str | Column]) -> list[Column]:
    out = []
    for c in cols:
        out.append(F.col(c).asc_nulls_last() if isinstance(c, str) else c)
    return out


def first_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """One row per key: the first by ``order`` (ascending, NULLs last unless a Column says otherwise).

    ``row_number() = 1`` lets Spark insert a partial group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def surplus_per_key(df: DataFrame, keys: list[str], order: list[str | Column]) -> DataFrame:
    """Every row after the first of its key: exactly what :func:`first_per_key` drops."""
    w = Window.partitionBy(*keys).orderBy(*_order(order))
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") > 1).drop("_rn")


def flag_conflicts(df: DataFrame, keys: list[str], flag: str = "_conflict", version: str | None = None) -> DataFrame:
    """Collapse exact repeats, then flag keys that still hold more than one distinct row.

    With ``version`` only rows of the same version are in conflict. One sort then brings repeats together,
    without a hash table of all rows, and leaves them in the order that :func:`latest_per_key` needs.
    The caller routes flagged rows to quarantine and loads the rest.
    """
    w = Window.partitionBy(*keys)
    if not version:
        return df.distinct().withColumn(flag, F.count(F.lit(1)).over(w) > 1)
    rest = [c for c in df.columns if c not in (*keys, version)]
    before = w.orderBy(F.col(version).desc(), *rest)
    repeat = F.lag(F.lit(True), 1, False).over(before)
    for c in (version, *rest):
        repeat &= F.col(c).eqNullSafe(F.lag(c).over(before))
    distinct_rows = df.withColumn("_repeat", repeat).where(~F.col("_repeat")).drop("_repeat")
    same_version = w.orderBy(F.col(version).desc()).rangeBetween(Window.currentRow, Window.currentRow)
    return distinct_rows.withColumn(flag, F.count(F.lit(1)).over(same_version) > 1)


def flag_latest(df: DataFrame, keys: list[str], counts: Column, flag: str, version: str = "file_date") -> DataFrame:
    """Flag the rows that :func:`latest_per_key` keeps of those where ``counts`` holds; all rows stay."""
    so_far = Window.partitionBy(*keys).orderBy(F.col(version).desc()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    newest = F.max(F.when(counts, F.col(version))).over(so_far)
    return df.withColumn(flag, counts & newest.eqNullSafe(F.col(version)))


def latest_per_key(df: DataFrame, keys: list[str], version: str = "file_date") -> DataFrame:
    """Rows of each key's newest version; several rows survive only if that version holds several."""
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1).drop("_rk")


def fail_on_conflicting_rows(df: DataFrame, keys: list[str], what: str) -> DataFrame:
    """Distinct rows of ``df``; the job fails if two different rows share a key.

    The check is part of the plan (a filter that raises), so nothing is collected.
    """
    # Clustering on the key first lets the distinct and the per-key count share one shuffle.
    distinct_rows = df.repartition(*keys).distinct()
    w = Window.partitionBy(*keys)
    n = F.count(F.lit(1)).over(w)
    checked = distinct_rows.withColumn("_n", n)
    message = F.concat(F.lit(f"{what}: two different rows for key "),
                       F.concat_ws("|", *[F.col(k).cast("string") for k in keys]))
    return checked.where(F.when(F.col("_n") > 1, F.raise_error(message)).otherwise(F.lit(True))).drop("_n")
