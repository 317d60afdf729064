"""The processed layer as a function of the delivered batches.

Loading batches one at a time in date order is a fold; for these load rules the
fold has a closed form that Spark evaluates in one pass over all batches:

* a reference table after batch D is batch D's snapshot (exact repeats collapsed);
* a fact table after batch D holds, for every key, the row(s) of the newest batch
  <= D that delivered the key, after that batch's own dedupe or quarantine.

The same functions serve a full rebuild and the per-batch jobs (which apply them
to a single batch), so both paths share one definition of every rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paddock.operators.dedupe import fail_on_conflicting_rows, first_per_key, flag_conflicts, flag_latest, \
    latest_per_key
from paddock.sources.feeds import DEFAULT_SOURCE, SPECS, processed_columns


def _upto(df: DataFrame, upto: str | None) -> DataFrame:
    return df if upto is None else df.where(F.col("file_date") <= F.lit(upto))


# ---------------------------------------------------------------- reference feeds

def reference_snapshots(feed: DataFrame, name: str, upto: str | None = None, only: str | None = None,
                        source: Column | str = DEFAULT_SOURCE, now: Column | None = None) -> DataFrame:
    """Processed rows of every reference snapshot (one per batch), with ``file_date``.

    Exact repeats collapse; two different rows for one id in one batch fail the job.
    """
    spec = SPECS[name]
    rows = feed if only is None else feed.where(F.col("file_date") == F.lit(only))
    rows = _upto(rows, upto)
    checked = fail_on_conflicting_rows(rows, list(spec.feed_key) + ["file_date"], f"{name} snapshot")
    return checked.select(*processed_columns(spec, source, now))


def reference_table(feed: DataFrame, name: str, file_date: str, source: Column | str = DEFAULT_SOURCE,
                    now: Column | None = None) -> DataFrame:
    """The processed reference table after loading batch ``file_date`` (a full replacement)."""
    return reference_snapshots(feed, name, only=file_date, source=source, now=now)


# ---------------------------------------------------------------- fact feeds

def clean_fact_batches(feed: DataFrame, name: str, upto: str | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Per-batch cleaned fact rows (feed columns) and the quarantined rows, if the feed quarantines.

    results: one row per (batch, race, driver), the lowest ``positionOrder`` then ``resultId``.
    pit_stops, lap_times, qualifying: exact repeats collapse; a key holding two
    different rows in one batch is held back and its rows are quarantined.
    """
    spec = SPECS[name]
    rows = _upto(feed, upto)
    if spec.dedupe_key:
        kept = first_per_key(rows, ["file_date", *spec.dedupe_key], list(spec.dedupe_order))
        return kept, None
    if spec.quarantine_conflicts:
        return split_conflicts(flagged_fact_rows(rows, name))
    return rows.distinct(), None


def flagged_fact_rows(rows: DataFrame, name: str) -> DataFrame:
    """The distinct rows of a quarantining feed, with ``_conflict`` where a batch has another row of the same key."""
    key = list(SPECS[name].feed_key)
    # Repeats and conflicts are both found among the rows of a feed key: one shuffle serves both. Ranges of keys
    # keep the rows of neighbouring races together, so tables partitioned by race need no further shuffle.
    return flag_conflicts(rows.repartitionByRange(*key), key, version="file_date")


def flagged_fact_state(rows: DataFrame, name: str) -> DataFrame:
    """As :func:`flagged_fact_rows`, with ``_newest`` where a row is in the table after all batches."""
    flagged = flagged_fact_rows(rows, name)
    return flag_latest(flagged, list(SPECS[name].feed_key), ~F.col("_conflict"), "_newest")


def split_conflicts(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows to load and those to hold back."""
    return tuple(flagged.where(F.col("_conflict") == held).drop("_conflict") for held in (False, True))


def fact_table(feed: DataFrame, name: str, upto: str | None = None, source: Column | str = DEFAULT_SOURCE,
               now: Column | None = None) -> DataFrame:
    """The processed fact table after loading every batch ``<= upto`` in date order."""
    spec = SPECS[name]
    clean, _ = clean_fact_batches(feed, name, upto)
    latest = latest_per_key(clean, list(spec.feed_key), "file_date")
    return latest.select(*processed_columns(spec, source, now))


def fact_quarantine(feed: DataFrame, name: str, upto: str | None = None) -> DataFrame:
    """Distinct conflicting rows of every batch ``<= upto`` (feed columns plus file_date)."""
    _, quarantine = clean_fact_batches(feed, name, upto)
    if quarantine is None:
        return feed.limit(0)
    return quarantine


def result_batch_rows(results_feed: DataFrame, upto: str | None = None, only: str | None = None,
                      source: Column | str = DEFAULT_SOURCE, now: Column | None = None) -> DataFrame:
    """Processed rows each results batch wrote (its deduped rows), with their ``file_date``.

    After loading batch B, the processed rows with ``file_date = B`` are exactly these rows.
    """
    rows = results_feed if only is None else results_feed.where(F.col("file_date") == F.lit(only))
    kept, _ = clean_fact_batches(rows, "results", upto)
    return kept.select(*processed_columns(SPECS["results"], source, now))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Common table expressions stating the same load rules in SQL, used by the tests.

RESULT_ORDER_SQL = "ORDER BY " + ", ".join(f"{c} ASC NULLS LAST" for c in SPECS["results"].dedupe_order)

RESULTS_BATCH_ROWS_SQL = """
results_batch_rows AS (
  SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
         number, grid, position, positionText AS position_text, positionOrder AS position_order, points, laps,
         time, milliseconds, fastestLap AS fastest_lap, rank, fastestLapTime AS fastest_lap_time,
         fastestLapSpeed AS fastest_lap_speed, file_date
  FROM (SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId
                                     """ + RESULT_ORDER_SQL + """) AS rn
        FROM results) WHERE rn = 1
)"""

PROCESSED_RESULTS_SQL = RESULTS_BATCH_ROWS_SQL + """,
processed_results AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, rank() OVER (PARTITION BY result_id, race_id ORDER BY file_date DESC) AS rk
    FROM results_batch_rows) WHERE rk = 1
)"""


def quarantine_fact_sql(feed: str, keys: str, columns: str, cte: str) -> str:
    """SQL CTE for a quarantining fact feed after all batches (``columns`` = processed projection)."""
    return f"""
{cte} AS (
  SELECT {columns} FROM (
    SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY file_date DESC) AS rk FROM (
      SELECT *, count(*) OVER (PARTITION BY file_date, {keys}) AS n FROM (SELECT DISTINCT * FROM {feed})
    ) WHERE n = 1
  ) WHERE rk = 1
)"""


PROCESSED_LAP_TIMES_SQL = quarantine_fact_sql(
    "lap_times", "raceId, driverId, lap",
    "raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds", "processed_lap_times")

PROCESSED_PIT_STOPS_SQL = quarantine_fact_sql(
    "pit_stops", "raceId, driverId, stop",
    "raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds", "processed_pit_stops")

PROCESSED_QUALIFYING_SQL = quarantine_fact_sql(
    "qualifying", "qualifyId",
    "qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, number, "
    "position, q1, q2, q3", "processed_qualifying")

# Reference snapshots of every batch, processed names (duplicates are exact copies).
SNAPSHOTS_SQL = """
races_b AS (SELECT DISTINCT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name, date, time,
                   url, file_date FROM races),
circuits_b AS (SELECT DISTINCT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country,
                      lat AS latitude, lng AS longitude, alt AS altitude, file_date FROM circuits),
drivers_b AS (SELECT DISTINCT driverId AS driver_id, driverRef AS driver_ref, number, code,
                     name.forename || ' ' || name.surname AS name, nationality, dob, file_date FROM drivers),
constructors_b AS (SELECT DISTINCT constructorId AS constructor_id, constructorRef AS constructor_ref, name,
                          nationality, file_date FROM constructors)"""

LATEST_SNAPSHOTS_SQL = SNAPSHOTS_SQL + """,
races_last AS (SELECT * FROM races_b WHERE file_date = (SELECT max(file_date) FROM races)),
circuits_last AS (SELECT * FROM circuits_b WHERE file_date = (SELECT max(file_date) FROM circuits)),
drivers_last AS (SELECT * FROM drivers_b WHERE file_date = (SELECT max(file_date) FROM drivers)),
constructors_last AS (SELECT * FROM constructors_b WHERE file_date = (SELECT max(file_date) FROM constructors))"""
