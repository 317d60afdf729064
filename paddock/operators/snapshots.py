"""Pairing each full snapshot with the one delivered just before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def batch_sequence(df: DataFrame, date_col: str = "file_date") -> DataFrame:
    """Distinct batch dates with the previous date (``_prev``); one row per batch."""
    dates = df.select(date_col).where(F.col(date_col).isNotNull()).distinct()
    # One row per delivered batch: ordering this small set in one partition is cheap.
    w = Window.orderBy(date_col)
    return dates.withColumn("_prev", F.lag(date_col).over(w))


def consecutive_pairs(df: DataFrame, keys: list[str], date_col: str = "file_date") -> DataFrame:
    """Full outer pairing of each snapshot with the previous snapshot on ``keys``.

    Output: ``date_col`` (the later batch), the keys, ``_new`` and ``_old`` structs
    of the remaining columns (NULL on the side where the key is absent).  Batches
    without a predecessor produce no rows.
    """
    seq = F.broadcast(batch_sequence(df, date_col))  # one short row per delivered batch
    rest = [c for c in df.columns if c not in keys and c != date_col]
    new = (df.join(seq.where(F.col("_prev").isNotNull()), date_col)
           .select(date_col, *keys, F.struct(*rest).alias("_new")))
    old = (df.join(seq.select(F.col(date_col).alias("_next"), F.col("_prev")),
                   df[date_col] == F.col("_prev"))
           .select(F.col("_next").alias(date_col), *keys, F.struct(*rest).alias("_old")))
    return new.join(old, [date_col, *keys], "full_outer")
