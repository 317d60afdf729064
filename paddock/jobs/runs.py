"""Runnable jobs over a data folder: ingestion, batch processing, rebuilds and their checks.

Each function takes ``(spark, data_dir)`` plus optional parameters and returns a
DataFrame.  Jobs that apply one batch start from the state after all earlier
batches, written in closed form (see :func:`paddock.jobs.batch.write_closed_form`);
the closed form and the batch-by-batch replay are checked against each other by
:func:`incremental_equals_rebuild`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.jobs import batch as B
from paddock.jobs import corrections as K
from paddock.jobs import history as H
from paddock.plans import processed as P
from paddock.plans.marts import CONSTRUCTOR_STANDINGS_SQL, DRIVER_STANDINGS_SQL
from paddock.plans.seasons import champions
from paddock.sources.catalog import Lakehouse
from paddock.sources.feeds import DEFAULT_SOURCE, FACT_FEEDS, REFERENCE_FEEDS, Feeds
from paddock.sources.files import DeliveredBatch, delivered_dates


def _previous(feeds: Feeds, day: str, name: str | None = None) -> str | None:
    earlier = [d for d in feeds.batch_dates(name) if d < day]
    return earlier[-1] if earlier else None


def seed_processed(lake: Lakehouse, feeds: Feeds, name: str, day: str, source: str = DEFAULT_SOURCE) -> None:
    """Write table ``name`` as it stood after every batch before ``day`` (nothing if there is none).

    A fact table comes with its quarantine, results with the report of their repeated keys.
    """
    if name in REFERENCE_FEEDS:
        prev = _previous(feeds, day, name)
        if prev is None:
            return
        lake.replace("processed", name, P.reference_table(feeds.get(name), name, prev, source))
        return
    before = feeds.get(name).where(F.col("file_date") < F.lit(day))
    if before.isEmpty():
        return
    B.write_fact_state(lake, before, name, source)
    if name == "results":
        B.report_duplicate_keys(lake)


def _ingest_one(spark: SparkSession, data_dir: str, name: str, file_date: str | None, source: str) -> DataFrame:
    feeds = Feeds(spark, data_dir)
    day = file_date or feeds.latest_date(name)
    lake = Lakehouse(spark).create(("processed",))
    seed_processed(lake, feeds, name, day, source)
    if name in REFERENCE_FEEDS:
        B.ingest_reference(lake, feeds, name, day, source)
    else:
        B.ingest_fact(lake, feeds, name, day, source)
    return B.read_table(lake, name)


def ingest_circuits(spark: SparkSession, data_dir: str, file_date: str | None = None,
                    source: str = DEFAULT_SOURCE) -> DataFrame:
    """The processed circuits table after loading batch ``file_date`` (default: the latest)."""
    return _ingest_one(spark, data_dir, "circuits", file_date, source)


def ingest_races(spark: SparkSession, data_dir: str, file_date: str | None = None,
                 source: str = DEFAULT_SOURCE) -> DataFrame:
    """The processed races table after loading batch ``file_date``, with the combined start timestamp."""
    return _ingest_one(spark, data_dir, "races", file_date, source)


def ingest_constructors(spark: SparkSession, data_dir: str, file_date: str | None = None,
                        source: str = DEFAULT_SOURCE) -> DataFrame:
    """The processed constructors table after loading batch ``file_date``."""
    return _ingest_one(spark, data_dir, "constructors", file_date, source)


def ingest_drivers(spark: SparkSession, data_dir: str, file_date: str | None = None,
                   source: str = DEFAULT_SOURCE) -> DataFrame:
    """The processed drivers table after loading batch ``file_date``, names flattened."""
    return _ingest_one(spark, data_dir, "drivers", file_date, source)


def ingest_results(spark: SparkSession, data_dir: str, file_date: str | None = None,
                   source: str = DEFAULT_SOURCE) -> DataFrame:
    """The processed results table after loading every batch up to ``file_date`` in order."""
    return _ingest_one(spark, data_dir, "results", file_date, source)


def ingest_pit_stops(spark: SparkSession, data_dir: str, file_date: str | None = None,
                     source: str = DEFAULT_SOURCE) -> DataFrame:
    """The processed pit_stops table after loading every batch up to ``file_date``; conflicts quarantined."""
    return _ingest_one(spark, data_dir, "pit_stops", file_date, source)


def ingest_lap_times(spark: SparkSession, data_dir: str, file_date: str | None = None,
                     source: str = DEFAULT_SOURCE) -> DataFrame:
    """The processed lap_times table after loading every batch up to ``file_date``; conflicts quarantined."""
    return _ingest_one(spark, data_dir, "lap_times", file_date, source)


def ingest_qualifying(spark: SparkSession, data_dir: str, file_date: str | None = None,
                      source: str = DEFAULT_SOURCE) -> DataFrame:
    """The processed qualifying table after loading every batch up to ``file_date``; rows may change race."""
    return _ingest_one(spark, data_dir, "qualifying", file_date, source)


def ingest_batch(spark: SparkSession, data_dir: str, file_date: str | None = None,
                 source: str = DEFAULT_SOURCE) -> DataFrame:
    """Load all eight feeds of one batch; one row per feed with its size and quarantined rows."""
    feeds = Feeds(spark, data_dir)
    day = file_date or feeds.latest_date()
    lake = Lakehouse(spark).create(("processed",))
    for name in REFERENCE_FEEDS + FACT_FEEDS:
        seed_processed(lake, feeds, name, day, source)
    loads = B.ingest_batch(lake, feeds, day, source)
    return spark.createDataFrame([(x.feed, x.rows, x.quarantined) for x in loads],
                                 "feed string, rows bigint, quarantined bigint")


def _counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def process_batch(spark: SparkSession, data_dir: str, file_date: str | None = None,
                  source: str = DEFAULT_SOURCE) -> DataFrame:
    """Ingest one batch and refresh the marts, starting from the state after all earlier batches."""
    feeds = Feeds(spark, data_dir)
    day = file_date or feeds.latest_date()
    lake = Lakehouse(spark).create()
    prev = _previous(feeds, day)
    if prev is not None:
        # The four snapshot tables are replaced by the batch itself, so they need no seed.
        B.write_closed_form(lake, feeds, prev, source, reference=False)
    return _counts_frame(spark, B.process_batch(lake, feeds, day, source))


def refresh_marts(spark: SparkSession, data_dir: str, steps: tuple[str, ...], file_date: str | None = None,
                  source: str = DEFAULT_SOURCE) -> Lakehouse:
    """Apply one batch's presentation refresh to the marts as they stood after all earlier batches.

    The state before the batch is written in closed form (results and the marts
    the steps maintain); the batch is then ingested (its four snapshots and its
    results) and the requested per-batch steps run: ``race_results`` replaces
    mart rows of the same race and driver name, ``standings`` recomputes only the
    seasons the batch touched, ``calculated`` merges the batch's top-ten
    finishes and deletes keys that left the top ten.
    """
    feeds = Feeds(spark, data_dir)
    day = file_date or feeds.latest_date()
    lake = Lakehouse(spark).create()
    prev = _previous(feeds, day)
    if prev is not None:
        seed = {"results"}
        if "race_results" in steps or "standings" in steps:
            seed |= {"race_results"}
        if "standings" in steps:
            seed |= {"driver_standings", "constructor_standings"}
        if "calculated" in steps:
            seed |= {"calculated_race_results"}
        B.write_closed_form(lake, feeds, prev, source, reference=False, only=seed)
    for name in REFERENCE_FEEDS:
        B.ingest_reference(lake, feeds, name, day, source, counts=False)
    B.ingest_fact(lake, feeds, "results", day, source, counts=False)
    if "race_results" in steps or "standings" in steps:
        seasons = B.refresh_race_results(lake, day)
        if "standings" in steps:
            B.refresh_standings(lake, day, seasons)
    if "calculated" in steps:
        B.refresh_calculated(lake, day)
    return lake


def race_results(spark: SparkSession, data_dir: str, file_date: str | None = None) -> DataFrame:
    """The race-results mart after batch ``file_date`` (default: the latest), maintained batch by batch."""
    return B.read_table(refresh_marts(spark, data_dir, ("race_results",), file_date), "race_results")


def driver_standings(spark: SparkSession, data_dir: str, file_date: str | None = None) -> DataFrame:
    """Driver standings after batch ``file_date``, with only the batch's seasons recomputed."""
    return B.read_table(refresh_marts(spark, data_dir, ("standings",), file_date), "driver_standings")


def constructor_standings(spark: SparkSession, data_dir: str, file_date: str | None = None) -> DataFrame:
    """Team standings after batch ``file_date``, with only the batch's seasons recomputed."""
    return B.read_table(refresh_marts(spark, data_dir, ("standings",), file_date), "constructor_standings")


def calculated_race_results(spark: SparkSession, data_dir: str, file_date: str | None = None) -> DataFrame:
    """Era-neutral top-ten results after batch ``file_date``, merged batch by batch with audit dates."""
    return B.read_table(refresh_marts(spark, data_dir, ("calculated",), file_date), "calculated_race_results")


def rebuild_layers(spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Drop the processed and presentation layers and replay every batch into new ones; table sizes."""
    lake = Lakehouse(spark).create()
    return _counts_frame(spark, B.rebuild_layers(lake, Feeds(spark, data_dir), source))


def replay_all(spark: SparkSession, data_dir: str, source: str = DEFAULT_SOURCE, facts: list[str] = FACT_FEEDS) -> Lakehouse:
    """Process every batch one at a time, in date order, into a fresh set of layers, with the ``facts`` named."""
    feeds = Feeds(spark, data_dir)
    lake = Lakehouse(spark).create()
    for day in feeds.batch_dates():
        B.process_batch(lake, feeds, day, source, counts=False, facts=facts)
    return lake


def incremental_equals_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, rows only in the batch-by-batch replay and only in the closed form (both must be 0)."""
    incremental = replay_all(spark, data_dir)
    rebuilt = Lakehouse(spark).create()
    B.write_closed_form(rebuilt, Feeds(spark, data_dir), None)
    out = []
    for t in B.ALL_TABLES:
        a, b = B.multiset_difference(B.read_table(incremental, t), B.read_table(rebuilt, t))
        out.append((t, a, b))
    return spark.createDataFrame(out, "table_name string, only_incremental bigint, only_rebuild bigint")


def replay_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the latest batch a second time; per table, sizes before and after and rows changed."""
    feeds = Feeds(spark, data_dir)
    lake = replay_all(spark, data_dir)
    before = {t: lake.stage(B.read_table(lake, t)) for t in B.ALL_TABLES}
    B.process_batch(lake, feeds, feeds.latest_date())
    out = []
    for t in B.ALL_TABLES:
        after = B.read_table(lake, t)
        a, b = B.multiset_difference(before[t], after)
        out.append((t, before[t].count(), after.count(), a + b))
    return spark.createDataFrame(out, "table_name string, rows_before bigint, rows_after bigint, changed bigint")


def resume_batches(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None, upto: str | None = None,
                   source: str = DEFAULT_SOURCE) -> DataFrame:
    """Catch up on every unrecorded batch up to ``upto`` in ``lake``; one row per batch and its action.

    Without a lakehouse, a new one is created and every batch is processed.
    """
    feeds = Feeds(spark, data_dir)
    lake = lake or Lakehouse(spark).create()
    day = upto or feeds.latest_date()
    actions = B.resume_batches(lake, feeds, day, source)
    return spark.createDataFrame(actions, "file_date string, action string")


# ---------------------------------------------------------------- corrections

def restore_to_batch(spark: SparkSession, data_dir: str, file_date: str = "2021-08-29") -> DataFrame:
    """Driver standings after every batch was processed and all after ``file_date`` were taken back."""
    lake = replay_all(spark, data_dir)
    H.restore(lake, file_date)
    return B.read_table(lake, "driver_standings")


def standings_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each batch but the first changed in the published driver standings."""
    return K.standings_revisions(replay_all(spark, data_dir, facts=["results"]))


def late_reference_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The results that enter the marts once their race, circuit, driver and team are all known."""
    return K.backfill_late_references(replay_all(spark, data_dir, facts=["results"]))


def season_champions(spark: SparkSession, data_dir: str, lake: Lakehouse | None = None) -> DataFrame:
    """Every season's driver and team champions with their winning margin, from the stored standings."""
    lake = lake or refresh_marts(spark, data_dir, ("standings",))
    drivers, teams = (B.read_table(lake, f"{who}_standings") for who in ("driver", "constructor"))
    return champions(drivers, "driver", "driver_name", "driver_nationality").union(champions(teams, "team", "team"))


def process_delivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Process the dated folders of delivered files under ``root`` in date order; the race-results mart afterwards."""
    lake = Lakehouse(spark).create()
    for day in delivered_dates(spark, root):
        B.process_batch(lake, DeliveredBatch(spark, root, day), day, counts=False)
    return B.read_table(lake, "race_results").drop("created_date")


SEASON_CHAMPIONS_SQL = f"""WITH driver_table AS ({DRIVER_STANDINGS_SQL}), team_table AS ({CONSTRUCTOR_STANDINGS_SQL}),
entries AS (SELECT race_year, 'driver' AS title, driver_name AS name, driver_nationality AS nationality, total_points, wins, rank
            FROM driver_table UNION ALL SELECT race_year, 'team', team, NULL, total_points, wins, rank FROM team_table)
SELECT race_year, title, name, nationality, total_points, wins, total_points - following AS margin FROM (
  SELECT *, max(total_points) FILTER (WHERE rank > 1) OVER (PARTITION BY title, race_year) AS following FROM entries)
WHERE rank = 1"""
