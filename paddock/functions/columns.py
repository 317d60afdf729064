"""Column expressions shared by the jobs; all built from JVM-side functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(forename: Column, surname: Column) -> Column:
    """Forename, one space, surname, byte for byte; NULL when either part is NULL."""
    return F.concat(forename, F.lit(" "), surname)


def race_timestamp(date: Column, time: Column) -> Column:
    """Race start as an instant in UTC, or NULL when the clock time is absent or malformed.

    The feed marks unknown times with the text ``\\N``; any value that is not an
    exact ``HH:mm:ss`` clock time yields NULL instead of failing the load.
    """
    text = F.concat(F.date_format(date, "yyyy-MM-dd"), F.lit(" "), time, F.lit("+00:00"))
    return F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ssXXX"))


def lineage(source: Column | str, now: Column | None = None, with_file_date: bool = True) -> list[Column]:
    """``ingestion_date``, ``datasource`` and (optionally) ``file_date`` columns."""
    stamp = now if now is not None else F.current_timestamp()
    src = source if isinstance(source, Column) else F.lit(source)
    cols = [stamp.cast("timestamp").alias("ingestion_date"), src.cast("string").alias("datasource")]
    if with_file_date:
        cols.append(F.col("file_date"))
    return cols


def era_neutral_points(position: Column, base: int = 11) -> Column:
    """Points on one scale for every era: ``base - position`` (10 for a win with base 11)."""
    return (F.lit(base) - position).cast("int")


def truncate_to_int(value: Column) -> Column:
    """Assignment cast to INT that cuts toward zero (12.5 gives 12); NULL where no INT can hold it."""
    return value.try_cast("int")


def exact_points(value: Column) -> Column:
    """Points as a decimal, so sums are exact and do not depend on the order rows are added in."""
    return value.try_cast("decimal(30,8)")


def round_half_away_2dp(total: Column, count: Column) -> Column:
    """``total / count`` rounded to two decimals, halves away from zero, computed exactly.

    Integer arithmetic avoids binary floating-point ties: for s >= 0,
    ``floor((200*s + n) / (2*n)) / 100``; negative sums mirror it.
    """
    s = total.cast("long")
    n = count.cast("long")
    num = F.abs(s) * 200 + n
    den = n * 2
    mag = ((num - F.pmod(num, den)) / den).cast("long")
    signed = F.when(s < 0, -mag).otherwise(mag)
    return F.when(n > 0, (signed / F.lit(100.0)).cast("double"))
