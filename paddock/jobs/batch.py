"""Per-batch jobs over a :class:`~paddock.sources.catalog.Lakehouse`.

``process_batch`` is the production unit of work: ingest the eight feeds of one
dated batch, then refresh the presentation marts for that batch.  A batch cut
short is taken back before the next run, and every step is idempotent, so
re-running a batch changes only audit times.  ``rebuild_layers`` replays every batch into new layers;
``write_closed_form`` computes the same tables from all batches at once.

Storage layout:

* reference tables are replaced whole by each batch's snapshot;
* fact tables are partitioned by ``race_bucket`` = race_id divided by a
  configurable width (contiguous ranges of races), so partitions stay bounded in
  size as data grows and a batch, which mostly carries the newest races plus a
  few corrections, rewrites only the few ranges its keys live in;
* race_results, both standings tables and calculated results are partitioned by
  ``race_year``, so recomputing the seasons a batch touched rewrites only those.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.jobs import history as H
from paddock.jobs.history import BUCKET_COLUMN
from paddock.operators import merge as Mg
from paddock.plans import marts as M
from paddock.plans import processed as P
from paddock.sources.catalog import Lakehouse, clustered_for_write, in_values, partition_values
from paddock.sources.feeds import DEFAULT_SOURCE, FACT_FEEDS, FEED_NAMES, REFERENCE_FEEDS, SPECS, Feeds, \
    processed_columns

BUCKET_WIDTH_CONF = "paddock.fact.racesPerPartition"
DEFAULT_BUCKET_WIDTH = 4096
BROADCAST_RACES = 1_000_000  # one number each
MART_TABLES = ["race_results", "driver_standings", "constructor_standings", "calculated_race_results"]
ALL_TABLES = FEED_NAMES + MART_TABLES
AUDIT_COLUMNS = {"ingestion_date", "created_date", "updated_date"}

PROCESSED_COLUMNS = {name: list(spec.renames.values()) + (["race_timestamp"] if name == "races" else [])
                     + ["ingestion_date", "datasource"] + (["file_date"] if spec.with_file_date else [])
                     for name, spec in SPECS.items()}
STANDINGS_COLUMNS = {
    "driver_standings": ["race_year", "driver_name", "driver_nationality", "total_points", "wins", "rank"],
    "constructor_standings": ["race_year", "team", "total_points", "wins", "rank"],
}
TABLE_COLUMNS = dict(PROCESSED_COLUMNS, race_results=M.RACE_RESULTS_COLUMNS,
                     calculated_race_results=M.CALCULATED_COLUMNS, **STANDINGS_COLUMNS)


def layer_of(table: str) -> str:
    return "processed" if table in FEED_NAMES else "presentation"


def read_table(lake: Lakehouse, table: str) -> DataFrame:
    """A stored table with its public columns, in their documented order."""
    return lake.read(layer_of(table), table).select(*TABLE_COLUMNS[table])


def _buckets(lake: Lakehouse) -> int:
    """Races per fact-table partition (session setting ``paddock.fact.racesPerPartition``)."""
    return int(lake.spark.conf.get(BUCKET_WIDTH_CONF, str(DEFAULT_BUCKET_WIDTH)))


def _with_bucket(df: DataFrame, width: int) -> DataFrame:
    return df.withColumn(BUCKET_COLUMN, F.floor(F.col("race_id") / F.lit(width)).cast("int"))


# ---------------------------------------------------------------- table maintenance

def rewrite_partitions(lake: Lakehouse, layer: str, name: str, new_state: DataFrame, partition_col: str,
                       source_parts: list, touched: list, grouped: bool = False) -> None:
    """Write ``new_state`` over the touched partitions; drop touched partitions left with no rows.

    ``grouped`` says that rows of a partition lie in few tasks already.

    Only partitions that received no source rows can end up empty, so only those
    are checked (before the write, while the old files are still in place).
    """
    maybe_empty = [v for v in touched if v not in set(source_parts)]
    empties: list = []
    if maybe_empty:
        left = partition_values(new_state.where(in_values(partition_col, maybe_empty)), partition_col)
        empties = [v for v in maybe_empty if v not in set(left)]
    lake.overwrite_partitions(layer, name, new_state, partition_col, drop_values=empties, grouped=grouped)


def replaced_rows(old: DataFrame, rows: DataFrame, src_keys: DataFrame, keys: list[str], partition_col: str,
                  null_safe: bool) -> DataFrame | None:
    """``old`` without the rows of ``src_keys``, and ``rows``, grouped by partition as the stored files are.

    Only stored rows of the races in ``src_keys`` are shuffled to find those that go; all others stay in the
    task that reads them. None if the races are too many to be sent to every task.
    """
    races = src_keys.select("race_id").distinct()
    if races.count() > BROADCAST_RACES:
        return None
    same_race = H.same(old, races, ["race_id"])
    near, away = (old.join(F.broadcast(races), same_race, how) for how in ("left_semi", "left_anti"))
    left = near.join(src_keys, H.same(near, src_keys, keys) if null_safe else keys, "left_anti")
    return away.unionByName(clustered_for_write(left.unionByName(rows.select(*old.columns)), partition_col))


def touched_partitions(rows: DataFrame, homes: DataFrame, partition_col: str) -> tuple[list, list]:
    """Partition values receiving new rows, and those plus where the affected keys live now (one job)."""
    tagged = (rows.select(F.col(partition_col).alias("_p"), F.lit(True).alias("_src"))
              .unionByName(homes.select(F.col(partition_col).alias("_p"), F.lit(False).alias("_src")))
              .groupBy("_p").agg(F.max("_src").alias("_src")))
    found = tagged.collect()
    order = lambda v: (v is None, v)
    return sorted((r._p for r in found if r._src), key=order), sorted((r._p for r in found), key=order)


def upsert_partitioned(lake: Lakehouse, layer: str, name: str, rows: DataFrame, keys: list[str],
                       partition_col: str, null_safe: bool = False, key_fixes_partition: bool = False,
                       gone: DataFrame | None = None, grouped: bool = False) -> tuple[list, list]:
    """Replace stored rows of the keys in ``rows``, insert new keys; rewrite only touched partitions.

    Touched partitions are those of the new rows plus those where the keys live
    now (a corrected row may move).  When the partition is a function of the key
    (``key_fixes_partition``), a key cannot live elsewhere and the stored table is
    not searched.  Stored rows of the keys in ``gone`` are deleted.  ``grouped`` says
    that the rows of a partition lie close together in ``rows``.  Partition
    values are the only data collected; returns the values that received rows and
    all values rewritten.
    """
    exists = lake.exists(layer, name)
    rows = H.record(lake, name, rows, gone)  # read for its partitions, for its keys and for the write
    if not exists:
        lake.replace(layer, name, rows, partition_by=partition_col, complete=grouped)
        parts = partition_values(lake.read(layer, name), partition_col)
        return parts, parts
    target = lake.read(layer, name)
    src_keys = rows.select(*keys)
    src_keys = (src_keys if gone is None else src_keys.unionByName(gone.select(*keys))).distinct()
    match = lambda df: H.same(df, src_keys, keys) if null_safe else keys
    if key_fixes_partition:
        homes = rows.where(F.lit(False))
    else:
        homes = target.join(src_keys, match(target), "left_semi")
    source_parts, touched = touched_partitions(rows, homes, partition_col)
    old = target.where(in_values(partition_col, touched))
    new_state = replaced_rows(old, rows, src_keys, keys, partition_col, null_safe) if "race_id" in keys else None
    near_files = new_state is not None
    if not near_files:
        new_state = old.join(src_keys, match(old), "left_anti").unionByName(rows.select(*old.columns))
    rewrite_partitions(lake, layer, name, new_state, partition_col, source_parts, touched, grouped=near_files)
    return source_parts, touched


# ---------------------------------------------------------------- ingestion

@dataclass
class FeedLoad:
    feed: str
    rows: int
    quarantined: int


def ingest_reference(lake: Lakehouse, feeds: Feeds, name: str, file_date: str, source: str = DEFAULT_SOURCE,
                     now: Column | None = None, counts: bool = True) -> FeedLoad:
    """Replace a reference table with batch ``file_date``'s snapshot (empty if the batch has none)."""
    return ingest_reference_rows(lake, name, feeds.get(name), file_date, source, now, counts)


def ingest_reference_rows(lake: Lakehouse, name: str, feed: DataFrame, file_date: str,
                          source: str = DEFAULT_SOURCE, now: Column | None = None, counts: bool = True) -> FeedLoad:
    """Replace a reference table with the rows of ``feed`` delivered in batch ``file_date``."""
    rows = H.record(lake, name, P.reference_table(feed, name, file_date, source, now))
    lake.replace("processed", name, rows, complete=True)
    return FeedLoad(name, lake.row_count("processed", name) if counts else -1, 0)


def ingest_fact(lake: Lakehouse, feeds: Feeds, name: str, file_date: str, source: str = DEFAULT_SOURCE,
                now: Column | None = None, counts: bool = True) -> FeedLoad:
    """Dedupe or quarantine one batch of a fact feed, then upsert it into the processed table."""
    return ingest_fact_rows(lake, name, feeds.get(name), file_date, source, now, counts)


def ingest_fact_rows(lake: Lakehouse, name: str, feed: DataFrame, file_date: str, source: str = DEFAULT_SOURCE,
                     now: Column | None = None, counts: bool = True) -> FeedLoad:
    """Upsert the rows of ``feed`` delivered in batch ``file_date`` into a processed fact table.

    Idempotent: applying the same batch twice leaves the same rows (only
    ingestion times change), so a retried or replayed batch is harmless.
    """
    spec = SPECS[name]
    batch = feed.where(F.col("file_date") == F.lit(file_date))
    if spec.quarantine_conflicts:  # staged, as both parts are written
        clean, quarantine = P.split_conflicts(lake.stage(P.flagged_fact_rows(batch, name)))
    else:
        clean, quarantine = P.clean_fact_batches(batch, name)
    rows = _with_bucket(clean.select(*processed_columns(spec, source, now)), _buckets(lake))
    quarantined = 0
    if quarantine is not None:
        table = f"{name}_quarantine"
        held = H.record(lake, table, quarantine, lake.spark.range(1).select(F.lit(file_date).alias("file_date")))
        lake.overwrite_partitions("processed", table, held, "file_date")
        if counts:
            quarantined = lake.read("processed", table).where(F.col("file_date") == F.lit(file_date)).count()
    # The bucket is derived from race_id; only qualifying's key (qualify_id) leaves the race open.
    fixed = "race_id" in spec.table_key
    _, touched = upsert_partitioned(lake, "processed", name, rows, list(spec.table_key), BUCKET_COLUMN,
                                    key_fixes_partition=fixed, grouped=by_race(name))
    if name == "results":
        report_duplicate_keys(lake, touched)
    return FeedLoad(name, lake.row_count("processed", name) if counts else -1, quarantined)


def by_race(name: str) -> bool:
    """Whether cleaning a fact feed leaves rows of neighbouring races together."""
    return SPECS[name].quarantine_conflicts and SPECS[name].table_key[0] == "race_id"


def write_fact_state(lake: Lakehouse, feed: DataFrame, name: str, source: str = DEFAULT_SOURCE,
                     now: Column | None = None, table: bool = True, quarantine: bool = True) -> None:
    """Write a fact table, its quarantine or both as they stand after all batches of ``feed``."""
    spec = SPECS[name]
    with lake.scratch():
        if spec.quarantine_conflicts:  # both come from one pass over the feed
            flagged = lake.stage(P.flagged_fact_state(feed, name))
            state = flagged.where("_newest").select(*processed_columns(spec, source, now))
        else:
            state = P.fact_table(feed, name, source=source, now=now)
        if table:
            lake.replace("processed", name, _with_bucket(state, _buckets(lake)), partition_by=BUCKET_COLUMN,
                         complete=by_race(name))
        if quarantine and spec.quarantine_conflicts:
            lake.replace("processed", f"{name}_quarantine", flagged.where("_conflict").drop("_conflict", "_newest"),
                         partition_by="file_date")


def report_duplicate_keys(lake: Lakehouse, touched: list | None = None) -> None:
    """Store the result keys that occur more than once after a load (none when the load is clean).

    A key's rows share one bucket, so after an upsert only the touched buckets
    are re-examined and their part of the report replaced.
    """
    table = "results_duplicate_keys"
    stored = lake.read("processed", "results")
    if not lake.exists("processed", table):
        touched = None  # the first report covers the whole table
    if touched is not None:
        stored = stored.where(in_values(BUCKET_COLUMN, touched))
    dup = stored.groupBy(BUCKET_COLUMN, "result_id", "race_id").agg(F.count(F.lit(1)).alias("occurrences")) \
        .where(F.col("occurrences") > 1).select("result_id", "race_id", "occurrences", BUCKET_COLUMN)
    if touched is None:
        lake.replace("processed", table, H.record(lake, table, dup), partition_by=BUCKET_COLUMN)
        return
    buckets = lake.spark.createDataFrame([(v,) for v in touched], f"{BUCKET_COLUMN} int")
    found = H.record(lake, table, dup, buckets)
    still = set(partition_values(found, BUCKET_COLUMN))
    lake.overwrite_partitions("processed", table, found, BUCKET_COLUMN,
                              drop_values=[v for v in touched if v not in still and v is not None])


def ingest_batch(lake: Lakehouse, feeds: Feeds, file_date: str, source: str = DEFAULT_SOURCE,
                 now: Column | None = None, counts: bool = True, facts: list[str] = FACT_FEEDS) -> list[FeedLoad]:
    """Load all eight feeds of one batch: replace the reference tables, upsert the fact tables.

    With ``counts`` each table's size (and the batch's quarantined rows) is reported.
    """
    if not lake.run:
        with H.run(lake, file_date):
            return ingest_batch(lake, feeds, file_date, source, now, counts, facts)
    return together(*[partial(ingest_reference, lake, feeds, name, file_date, source, now, counts) for name in REFERENCE_FEEDS],
                    *[partial(ingest_fact, lake, feeds, name, file_date, source, now, counts) for name in facts])


def together(*steps: Callable) -> list:
    """Run steps that write different tables at the same time; waits for all, then fails if one did."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [f.result() for f in [pool.submit(step) for step in steps]]


# ---------------------------------------------------------------- presentation refresh

def _batch_dims(lake: Lakehouse) -> dict[str, DataFrame]:
    return {n: lake.read("processed", n) for n in REFERENCE_FEEDS}


def refresh_race_results(lake: Lakehouse, file_date: str, now: Column | None = None) -> list:
    """Join the batch's result rows to the batch's snapshots; replace mart rows of the same race and name.

    Returns the seasons that gained or lost rows.
    """
    results = lake.read("processed", "results").where(F.col("file_date") == F.lit(file_date))
    dims = _batch_dims(lake)
    rows = M.race_result_rows(results, dims["races"], dims["circuits"], dims["drivers"], dims["constructors"],
                              now=now)
    _, touched = upsert_partitioned(lake, "presentation", "race_results", rows, M.RACE_RESULTS_KEY, "race_year",
                                    null_safe=True)
    return touched


def refresh_standings(lake: Lakehouse, file_date: str, seasons: list | None = None) -> None:
    """Recompute only the seasons the batch touched, from the whole mart, for both standings tables.

    ``seasons`` are the batch's seasons when the caller knows them; otherwise they
    are read from the mart rows the batch wrote.  The season list prunes the
    mart's partitions before it is read.
    """
    mart = lake.read("presentation", "race_results")
    if seasons is None:
        seasons = partition_values(mart.where(F.col("file_date") == F.lit(file_date)), "race_year")
    season_rows = mart.where(in_values("race_year", seasons))

    def refresh(table: str, fn: Callable[[DataFrame], DataFrame]) -> None:
        if not lake.exists("presentation", table):
            lake.replace("presentation", table, H.record(lake, table, fn(season_rows)), partition_by="race_year")
            return
        old = lake.read("presentation", table).where(in_values("race_year", seasons))
        fresh = H.record(lake, table, fn(season_rows), old.select(*H.STORED[table].keys))
        left = set(partition_values(fresh, "race_year"))
        lake.overwrite_partitions("presentation", table, fresh, "race_year",
                                  drop_values=[s for s in seasons if s not in left])

    steps = partial(refresh, "driver_standings", M.driver_standings_from_mart), \
        partial(refresh, "constructor_standings", M.constructor_standings_from_mart)
    if lake.run:
        together(*steps)
    else:  # outside a run each write sets the session's overwrite mode
        for step in steps:
            step()


def refresh_calculated(lake: Lakehouse, file_date: str, now: Column | None = None) -> None:
    """Merge the batch's top-ten finishes on (driver, race) with audit dates; delete keys that left."""
    stamp = now if now is not None else F.current_timestamp()
    results = lake.read("processed", "results").where(F.col("file_date") == F.lit(file_date))
    dims = _batch_dims(lake)
    events = lake.stage(M.calculated_events(results, dims["races"], dims["drivers"], dims["constructors"]))
    candidates = with_audit_dates(events.where(F.col("_candidate")).drop("_candidate", "file_date"), stamp)
    merge_calculated(lake, candidates, events.where(~F.col("_candidate")).select(*M.CALCULATED_KEY), stamp)


def with_audit_dates(candidates: DataFrame, stamp: Column) -> DataFrame:
    return (candidates.withColumn("created_date", stamp.cast("timestamp"))
            .withColumn("updated_date", F.lit(None).cast("timestamp")))


def merge_calculated(lake: Lakehouse, candidates: DataFrame, deletes: DataFrame | None, stamp: Column) -> None:
    """Merge top-ten finishes into the calculated results; matched keys keep their creation date."""
    table, key = "calculated_race_results", M.CALCULATED_KEY
    Mg.check_single_match(candidates, candidates, key)
    rows = candidates.select(*M.CALCULATED_COLUMNS)
    if lake.exists("presentation", table):
        matched = lake.read("presentation", table).join(rows.select(*key), key, "left_semi")
        update = {c: F.col(f"s.{c}") for c in ("position", "points", "calculated_points")}
        insert = {c: F.col(f"s.{c}") for c in M.CALCULATED_COLUMNS}
        rows = Mg.merge_with_audit(matched.select(*rows.columns), rows, key, update, insert, "created_date",
                                   "updated_date", stamp.cast("timestamp"), strict=False)
    upsert_partitioned(lake, "presentation", table, rows, key, "race_year", gone=deletes)


def process_batch(lake: Lakehouse, feeds: Feeds, file_date: str, source: str = DEFAULT_SOURCE,
                  now: Column | None = None, counts: bool = True,
                  facts: list[str] = FACT_FEEDS) -> list[tuple[str, int]]:
    """Ingest one batch, refresh all four presentation tables and record what changed.

    ``facts`` names the fact feeds to load; the presentation tables need results only.
    Returns each table's row count.
    """
    if not file_date:
        raise ValueError("a batch date is needed")
    with H.run(lake, file_date, "processed"):
        loads = ingest_batch(lake, feeds, file_date, source, now, counts, facts)
        together(lambda: refresh_standings(lake, file_date, refresh_race_results(lake, file_date, now)),
                 lambda: refresh_calculated(lake, file_date, now))
    if not counts:
        return []
    sizes = [(load.feed, load.rows) for load in loads]
    sizes += [(t, lake.row_count("presentation", t)) for t in MART_TABLES]
    return sizes


# ---------------------------------------------------------------- full rebuild

def closed_form_tables(feeds: Feeds, upto: str | None, source: str = DEFAULT_SOURCE,
                       now: Column | None = None) -> dict[str, DataFrame]:
    """Every table as it stands after loading all batches ``<= upto`` in date order."""
    last = upto or feeds.latest_date()
    out: dict[str, DataFrame] = {}
    for name in REFERENCE_FEEDS:
        out[name] = P.reference_table(feeds.get(name), name, last, source, now)
    for name in FACT_FEEDS:
        out[name] = P.fact_table(feeds.get(name), name, upto, source, now)
    mart = M.build_race_results(feeds, upto, now)
    out["race_results"] = mart
    out["driver_standings"] = M.driver_standings_from_mart(mart)
    out["constructor_standings"] = M.constructor_standings_from_mart(mart)
    out["calculated_race_results"] = M.build_calculated(feeds, upto, now)
    return out


def write_closed_form(lake: Lakehouse, feeds: Feeds, upto: str | None, source: str = DEFAULT_SOURCE,
                      now: Column | None = None, reference: bool = True,
                      only: set[str] | None = None) -> None:
    """Write every table (and the quarantine tables) in closed form, using the same layouts as the jobs.

    The standings are computed from the written race-results table rather than
    by planning the mart again.  ``reference=False`` skips the four snapshot
    tables, for a caller about to replace them with the next batch anyway;
    ``only`` restricts the writes to the named tables.
    """
    def wanted(name: str) -> bool:
        return only is None or name in only

    if reference:
        last = upto or feeds.latest_date()
        for name in REFERENCE_FEEDS:
            if wanted(name):
                lake.replace("processed", name, P.reference_table(feeds.get(name), name, last, source, now))
    for name in FACT_FEEDS:
        if wanted(name) or wanted(f"{name}_quarantine"):
            delivered = feeds.get(name) if upto is None else feeds.get(name).where(F.col("file_date") <= F.lit(upto))
            write_fact_state(lake, delivered, name, source, now, wanted(name), wanted(f"{name}_quarantine"))
    if wanted("race_results") or wanted("driver_standings") or wanted("constructor_standings"):
        lake.replace("presentation", "race_results", M.build_race_results(feeds, upto, now),
                     partition_by="race_year")
    mart = lake.read("presentation", "race_results") if lake.exists("presentation", "race_results") else None
    if mart is not None and wanted("driver_standings"):
        lake.replace("presentation", "driver_standings", M.driver_standings_from_mart(mart),
                     partition_by="race_year")
    if mart is not None and wanted("constructor_standings"):
        lake.replace("presentation", "constructor_standings", M.constructor_standings_from_mart(mart),
                     partition_by="race_year")
    if wanted("calculated_race_results"):
        lake.replace("presentation", "calculated_race_results", M.build_calculated(feeds, upto, now),
                     partition_by="race_year")
    if wanted("results"):
        report_duplicate_keys(lake)


def rebuild_layers(lake: Lakehouse, feeds: Feeds, source: str = DEFAULT_SOURCE) -> list[tuple[str, int]]:
    """Drop and recreate the processed and presentation layers, then process every batch in date order."""
    lake.drop(("processed", "presentation"))
    lake.create(("processed", "presentation"))
    for day in feeds.batch_dates():
        process_batch(lake, feeds, day, source, counts=False)
    return [(t, lake.row_count(layer_of(t), t)) for t in ALL_TABLES]


# ---------------------------------------------------------------- restartable catch-up

def resume_batches(lake: Lakehouse, feeds: Feeds, upto: str, source: str = DEFAULT_SOURCE) -> list[tuple[str, str]]:
    """Process, in date order, every batch ``<= upto`` not yet recorded as finished.

    A batch counts as finished only after all twelve tables are written; a
    half-done one is taken back and processed again.
    """
    H.recover(lake)
    done = H.timeline(lake).processed()
    actions = []
    for day in [d for d in feeds.batch_dates() if d <= upto]:
        if day in done:
            actions.append((day, "skipped"))
            continue
        process_batch(lake, feeds, day, source, counts=False)
        actions.append((day, "processed"))
    return actions


# ---------------------------------------------------------------- comparisons

def multiset_difference(a: DataFrame, b: DataFrame) -> tuple[int, int]:
    """Rows only in ``a`` and only in ``b``, counting multiplicity (audit columns ignored)."""
    cols = [c for c in a.columns if c not in AUDIT_COLUMNS]
    both = a.select(*cols, F.lit(1).alias("_more")).union(b.select(*cols, F.lit(-1).alias("_more")))
    more = both.groupBy(*cols).agg(F.sum("_more").alias("_more")).where("_more != 0")
    only = lambda n: F.coalesce(F.sum(F.greatest(n, F.lit(0))), F.lit(0))
    return tuple(more.agg(only(F.col("_more")), only(-F.col("_more"))).first())
