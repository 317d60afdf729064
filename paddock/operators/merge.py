"""Row changes as DataFrame transformations: upsert, audited merge, update and delete.

A merge is a join on the key with presence markers, never ``coalesce(source,
target)``, so a NULL in the source overwrites the stored value.  Keys compare
with ``=``: a source row with a NULL key never matches and is inserted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class MergeConflict(ValueError):
    """Several source rows match one target row."""


def _no_null_key(keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return cond


def check_single_match(target: DataFrame, source: DataFrame, keys: list[str]) -> None:
    """Fail when a target row is matched by more than one source row (only a small count is collected)."""
    dup = source.where(_no_null_key(keys)) \
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    hits = dup.join(target.select(*keys), keys, "left_semi")
    if not hits.isEmpty():
        raise MergeConflict(f"several source rows match one target row on {keys}")


def upsert(target: DataFrame, source: DataFrame, keys: list[str], strict: bool = False) -> DataFrame:
    """Replace matched rows wholly, insert new keys, keep every other target row.

    All target rows of a matched key give way to all source rows of that key;
    with ``strict`` the merge fails instead when a target row meets two source rows.
    """
    if strict:
        check_single_match(target, source, keys)
    src_keys = source.select(*keys).where(_no_null_key(keys)).distinct()
    kept = target.join(src_keys, keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def merge_with_audit(target: DataFrame, source: DataFrame, keys: list[str], update: dict[str, Column],
                     insert: dict[str, Column], created_col: str, updated_col: str, now: Column,
                     strict: bool = True) -> DataFrame:
    """Audited merge: a match updates only the ``update`` columns and stamps ``updated_col``;
    a new key is inserted from ``insert`` with ``created_col`` stamped and ``updated_col`` NULL.

    ``update`` and ``insert`` expressions refer to source columns as ``s.<name>``
    and to stored values as ``t.<name>``; results are cast to the target's types.
    """
    if strict:
        check_single_match(target, source, keys)
    types = dict(target.dtypes)
    t = target.withColumn("_t", F.lit(True)).alias("t")
    s = source.withColumn("_s", F.lit(True)).alias("s")
    cond = None
    for k in keys:
        c = F.col(f"t.{k}") == F.col(f"s.{k}")
        cond = c if cond is None else cond & c
    j = t.join(s, cond, "full_outer")
    matched = F.col("t._t").isNotNull() & F.col("s._s").isNotNull()
    new = F.col("t._t").isNull()
    out = []
    for c in target.columns:
        if c == updated_col:
            value = F.when(matched, now).when(new, F.lit(None)).otherwise(F.col(f"t.{c}"))
        elif c == created_col:
            value = F.when(new, now).otherwise(F.col(f"t.{c}"))
        else:
            on_insert = insert.get(c, F.lit(None))
            on_update = update.get(c, F.col(f"t.{c}"))
            value = F.when(matched, on_update).when(new, on_insert).otherwise(F.col(f"t.{c}"))
        out.append(value.cast(types[c]).alias(c))
    return j.select(*out)


def update_where(df: DataFrame, predicate: Column, assignments: dict[str, Column]) -> DataFrame:
    """Assign expressions where ``predicate`` is true; a false or NULL predicate leaves the row as is."""
    types = dict(df.dtypes)
    cols = []
    for c in df.columns:
        if c in assignments:
            cols.append(F.when(predicate, assignments[c].cast(types[c])).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; a NULL predicate keeps the row."""
    return df.where(~F.coalesce(predicate, F.lit(False)))
