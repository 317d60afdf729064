"""What every load changed in the stored tables, and the way back to an earlier state.

A load of a batch is a *run*. Before a run changes a table, it writes the rows it is about to store, and markers
for keys that lose theirs, to ``<table>_changes``. The newest rows of each key therefore are the table as it
stands, and those of earlier runs are what it was. ``run_log`` says which runs were finished. A run that was cut
short is taken back before the next one begins, so a table needs no second copy of the rows that a run replaces.
"""

from __future__ import annotations

import time
import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators import history as V
from paddock.sources.catalog import Lakehouse, in_values, partition_values

LOG = "run_log"
RUN, BATCH, OP = "_run", "_batch", "_op"
SET, GONE, EXPIRED = "set", "gone", "expired"  # what a change did; expiry leaves "insert" or "update" for SET
FIRST = "r0"  # the run that stands for rows stored before a table had a history
BUCKET_COLUMN = "race_bucket"


@dataclass(frozen=True)
class Stored:
    """Where a table lies and which rows replace which: those of the same keys, or all if there are none."""

    layer: str
    keys: tuple[str, ...] = ()
    partition: str | None = None

    @property
    def fixed(self) -> bool:
        """Whether a key fixes the partition, which every change of it then names."""
        return self.partition in self.keys or self.partition == BUCKET_COLUMN and "race_id" in self.keys


STORED = {
    "circuits": Stored("processed"), "races": Stored("processed"),
    "constructors": Stored("processed"), "drivers": Stored("processed"),
    "results": Stored("processed", ("result_id", "race_id"), BUCKET_COLUMN),
    "pit_stops": Stored("processed", ("race_id", "driver_id", "stop"), BUCKET_COLUMN),
    "lap_times": Stored("processed", ("race_id", "driver_id", "lap"), BUCKET_COLUMN),
    "qualifying": Stored("processed", ("qualify_id",), BUCKET_COLUMN),
    "results_duplicate_keys": Stored("processed", (BUCKET_COLUMN,), BUCKET_COLUMN),
    "pit_stops_quarantine": Stored("processed", ("file_date",), "file_date"),
    "lap_times_quarantine": Stored("processed", ("file_date",), "file_date"),
    "qualifying_quarantine": Stored("processed", ("file_date",), "file_date"),
    "race_results": Stored("presentation", ("race_id", "driver_name"), "race_year"),
    "driver_standings": Stored("presentation", ("race_year", "driver_name", "driver_nationality"), "race_year"),
    "constructor_standings": Stored("presentation", ("race_year", "team"), "race_year"),
    "calculated_race_results": Stored("presentation", ("driver_id", "race_id"), "race_year"),
}


# ---------------------------------------------------------------- runs

@dataclass
class Timeline:
    """The finished runs that still count, oldest first, and what was begun last but not finished."""

    runs: list[tuple[str, str, str]] = field(default_factory=list)  # (run, batch, what it did)
    void: set[str] = field(default_factory=set)
    open: tuple[str, str, str] | None = None

    def processed(self) -> set[str]:
        """The batches that all tables hold."""
        return {batch for _, batch, event in self.runs if event == "processed"}


def _now_id() -> str:
    return f"r{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"


def _log(lake: Lakehouse, run: str, batch: str, event: str) -> None:
    row = [(_now_id(), run, batch, event)]
    lake.append("processed", LOG, lake.spark.createDataFrame(row, "entry string, run string, file_date string, event string"))


def timeline(lake: Lakehouse) -> Timeline:
    """Read the log: a few short rows for each batch ever loaded."""
    out = Timeline()
    if not lake.exists("processed", LOG):
        return out
    for _, run, batch, event in sorted(map(tuple, lake.read("processed", LOG).collect())):
        out.open = (run, batch, event) if event in ("started", "restoring") else None
        if event == "undone":
            out.void.add(run)
        elif event == "restored":
            out.void |= {r for r, *_ in out.runs if r > run}
            out.runs = [r for r in out.runs if r[0] <= run]
        elif out.open is None:
            out.runs.append((run, batch, event))
    return out


@contextmanager
def run(lake: Lakehouse, batch: str, event: str = "loaded"):
    """Record what happens to ``lake`` inside the ``with`` block; part of the surrounding run, if there is one."""
    if lake.run:
        yield
        return
    recover(lake)
    name = _now_id()
    _log(lake, name, batch, "started")
    lake.run = (name, batch)
    mode = lake.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    # Steps of a run may write at the same time, so none may change the session's setting.
    lake.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        with lake.scratch():
            yield
        _log(lake, name, batch, event)
    finally:
        lake.run = None
        lake.spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)


def recover(lake: Lakehouse) -> None:
    """Take back a run, or complete a restore, that was cut short."""
    line = timeline(lake)
    if line.open:
        name, batch, event = line.open
        keep = name if event == "restoring" else line.runs[-1][0] if line.runs else FIRST
        _go_back(lake, line, keep)
        _log(lake, name, batch, "restored" if event == "restoring" else "undone")


def restore(lake: Lakehouse, batch: str) -> None:
    """Return every recorded table to its state right after ``batch`` was last processed, audit times included.

    Later batches then count as not processed. Tables change only if ``batch`` was processed; a restore that is
    cut short is completed before anything else is loaded.
    """
    recover(lake)
    line = timeline(lake)
    ends = [name for name, day, event in line.runs if day == batch and event == "processed"]
    if not ends:
        raise ValueError(f"{batch} is not a processed batch")
    expired = [table for table in STORED if (cutoff := _cutoff_date(lake, table)) and cutoff > batch]
    if expired:
        raise V.ExpiredVersion(f"the history of {', '.join(expired)} no longer reaches back to {batch}")
    _return_to(lake, line, ends[-1], batch)


def take_back(lake: Lakehouse, batch: str) -> list[str]:
    """Return to the state before ``batch`` or any later one was processed; the dates of those taken back."""
    recover(lake)
    line = timeline(lake)
    later = [i for i, (_, day, event) in enumerate(line.runs) if event == "processed" and day >= batch]
    if not later:
        return []
    _return_to(lake, line, line.runs[later[0] - 1][0] if later[0] else FIRST, batch)
    return sorted({day for _, day, event in line.runs[later[0]:] if event == "processed"})


def _return_to(lake: Lakehouse, line: Timeline, name: str, batch: str) -> None:
    _log(lake, name, batch, "restoring")
    _go_back(lake, line, name)
    _log(lake, name, batch, "restored")


# ---------------------------------------------------------------- records

def _changes(table: str) -> str:
    return f"{table}_changes"


def record(lake: Lakehouse, table: str, rows: DataFrame, gone: DataFrame | None = None) -> DataFrame:
    """Write the rows that the present run stores in ``table``, and return them as read back.

    ``gone`` has keys whose rows go; keys that also have new rows may be among them. Outside a run the rows
    are only staged.
    """
    if not lake.run:
        return lake.stage(rows)
    stored = STORED[table]
    name, batch = lake.run
    if lake.exists(stored.layer, table) and not lake.exists(stored.layer, _changes(table)):
        _append(lake, table, _marked(lake.read(stored.layer, table), FIRST, ""))
    changes = _marked(rows, name, batch)
    if gone is None and not stored.keys:
        gone = lake.spark.range(1).select()  # a snapshot replaces all rows, even if it has none itself
    if gone is not None:
        changes = changes.unionByName(_marked(gone, name, batch, GONE), allowMissingColumns=True)
    _append(lake, table, changes)
    written = lake.read(stored.layer, _changes(table)).where((F.col(RUN) == name) & (F.col(OP) == SET))
    return written.select(*rows.columns)


def _marked(rows: DataFrame, name: str, batch: str, op: str = SET) -> DataFrame:
    return rows.select("*", F.lit(batch).alias(BATCH), F.lit(op).alias(OP), F.lit(name).alias(RUN))


def _append(lake: Lakehouse, table: str, changes: DataFrame) -> None:
    layer = STORED[table].layer
    if lake.exists(layer, _changes(table)):
        lake.append(layer, _changes(table), changes)
    else:
        lake.replace(layer, _changes(table), changes, partition_by=RUN, complete=True)


def recorded(lake: Lakehouse, table: str, runs: set[str] | None = None) -> DataFrame:
    """The changes that ``runs`` recorded; by default all finished runs that were not taken back."""
    if runs is None:
        runs = {FIRST, *(name for name, *_ in timeline(lake).runs)}
    return lake.read(STORED[table].layer, _changes(table)).where(F.col(RUN).isin(sorted(runs)) & (F.col(OP) != EXPIRED))


def _runs_in(lake: Lakehouse, table: str) -> set[str]:
    parts = lake.spark.sql(f"SHOW PARTITIONS {lake.table(STORED[table].layer, _changes(table))}").collect()
    return {r[0].split("=", 1)[1] for r in parts}


def newest(changes: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The rows of each key's newest change; null is a key like any other."""
    window = Window.partitionBy(*keys).orderBy(F.desc(RUN))
    rows = changes.withColumn("_rank", F.rank().over(window)).where((F.col("_rank") == 1) & (F.col(OP) != GONE))
    return rows.drop("_rank", RUN, BATCH, OP)


def same(left: DataFrame, right: DataFrame, keys: tuple[str, ...]) -> Column:
    """Whether rows of two tables have equal keys; null equals null."""
    condition = F.lit(True)
    for key in keys:
        condition &= left[key].eqNullSafe(right[key])
    return condition


def _go_back(lake: Lakehouse, line: Timeline, last: str) -> None:
    """Give every table the rows it had after the run ``last``.

    Only partitions that later runs touched are rewritten, each as a whole and from the record alone, so it does
    not matter what those runs left there.
    """
    kept = {FIRST, *(name for name, *_ in line.runs if name <= last)}
    with lake.scratch():
        _rebuild(lake, line, kept)


def _rebuild(lake: Lakehouse, line: Timeline, kept: set[str]) -> None:
    for table, stored in STORED.items():
        if not lake.exists(stored.layer, _changes(table)):
            continue
        present = _runs_in(lake, table)
        later, there = present - kept - line.void, lake.exists(stored.layer, table)
        if not later or not there and not present & kept:
            continue
        before, undone = recorded(lake, table, kept), recorded(lake, table, later)
        columns = [c for c in before.columns if c not in (RUN, BATCH, OP)]
        if not there:  # it was cut down to nothing
            lake.replace(stored.layer, table, newest(before, stored.keys).select(*columns), partition_by=stored.partition)
            continue
        if not stored.keys:
            last_one = max(present & kept, default="")
            rows = before.where((F.col(RUN) == last_one) & (F.col(OP) != GONE)).select(*columns)
            lake.replace(stored.layer, table, rows, complete=True)
            continue
        if stored.fixed:  # all rows of a key lie in one partition, so no other one needs to be read
            touched = partition_values(undone.select(stored.partition), stored.partition)
            old = newest(before.where(in_values(stored.partition, touched)), stored.keys)
        else:
            old, keys = newest(before, stored.keys), undone.select(*stored.keys).distinct()
            homes = old.join(keys, same(old, keys, stored.keys), "left_semi").select(stored.partition)
            touched = partition_values(homes.union(undone.where(F.col(OP) != GONE).select(stored.partition)), stored.partition)
        rows = lake.stage(old.where(in_values(stored.partition, touched)).select(*columns))
        filled = partition_values(rows, stored.partition)
        lake.overwrite_partitions(stored.layer, table, rows, stored.partition, [v for v in touched if v not in filled])


# ---------------------------------------------------------------- versions by batch date

CUTOFFS = "history_cutoffs"


def by_date(lake: Lakehouse, table: str) -> DataFrame:
    """The record of ``table`` with a version number: version k is the k-th batch, by date, that changed it.

    A batch that comes late takes its place by date, and one loaded again counts as loaded last.
    """
    present, latest = _runs_in(lake, table), {}
    for name, batch, event in timeline(lake).runs:
        if name in present:  # corrections add to what a load of the batch recorded
            latest[batch] = [name] if event in ("loaded", "processed") else [*latest.get(batch, []), name]
    numbered = [(name, number) for number, batch in enumerate(sorted(latest), start=1) for name in latest[batch]]
    numbers = lake.spark.createDataFrame(numbered, f"{RUN} string, {V.VERSION} int")
    return recorded(lake, table, {name for name, _ in numbered}).join(F.broadcast(numbers), RUN)


def versions(lake: Lakehouse, table: str) -> DataFrame:
    """The record of a keyed table as a change log; changes carry midnight (UTC) of their batch's date as their time."""
    changes = by_date(lake, table).withColumnRenamed(OP, "_did")
    opened = F.min(V.VERSION).over(Window.partitionBy(*STORED[table].keys)) == F.col(V.VERSION)
    op = (F.when(F.col("_did") == GONE, "delete").when(F.col("_did") != SET, F.col("_did"))
          .when(opened, "insert").otherwise("update"))
    return changes.select("*", F.to_timestamp(F.concat(BATCH, F.lit(" 00:00:00+00:00")), "yyyy-MM-dd HH:mm:ssXXX")
                          .alias(V.CHANGED_AT), op.alias(V.OP)).drop("_did")


def _cutoff_date(lake: Lakehouse, table: str) -> str | None:
    if not lake.exists("processed", CUTOFFS):
        return None
    return lake.read("processed", CUTOFFS).where(F.col("table_name") == table).agg(F.max("file_date")).first()[0]


def read_as_of(lake: Lakehouse, table: str, version: int | None = None, instant: Column | None = None) -> DataFrame:
    """A table as it stood after ``version`` or at ``instant``; refused when expiry removed what it needs."""
    log, date = versions(lake, table), _cutoff_date(lake, table)
    cutoff = date and log.where(F.col(BATCH) <= date).agg(F.max(V.VERSION)).first()[0]
    return V.state_as_of(log, list(STORED[table].keys), version, instant, cutoff).drop(RUN, BATCH)


def expire(lake: Lakehouse, table: str, cutoff: int) -> DataFrame:
    """Drop changes superseded before version ``cutoff``; reads from it on stay exact, older ones are refused.

    Returns the change log that is left.
    """
    layer, log = STORED[table].layer, versions(lake, table)
    date = log.where(F.col(V.VERSION) <= cutoff).agg(F.max(BATCH)).first()[0]
    # The cutoff is stored first, so that no read meets a history already cut.
    lake.append("processed", CUTOFFS, lake.spark.createDataFrame([(table, date)], "table_name string, file_date string"))
    old = log.where(F.col(V.VERSION) <= cutoff)
    kept = V.expire(log, list(STORED[table].keys), cutoff).where(F.col(V.VERSION) <= cutoff)
    marks = old.select(RUN, BATCH).distinct().select("*", F.lit(EXPIRED).alias(V.OP))  # keep the number of emptied versions
    rows = kept.drop(V.VERSION, V.CHANGED_AT).unionByName(marks, allowMissingColumns=True)
    lake.overwrite_partitions(layer, _changes(table), lake.stage(rows), RUN)
    return versions(lake, table)
