"""Presentation marts: race results, season standings and era-neutral calculated results.

Each mart is stated over *all* batches at once: the rows a batch contributes
are joined to the reference snapshots of the same batch (an equi-join on id and
``file_date``), and the per-batch replacement rule becomes "keep the newest
batch per mart key".  The per-batch jobs in :mod:`paddock.jobs` apply the same
rules to one batch at a time and must agree with these plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from paddock.functions import columns as C
from paddock.operators.dedupe import latest_per_key
from paddock.operators.ranking import competition_rank
from paddock.plans import processed as P
from paddock.sources.feeds import Feeds

RACE_RESULTS_COLUMNS = ["race_id", "race_year", "race_name", "circuit_location", "driver_name", "driver_number",
                        "driver_nationality", "team", "grid", "fastest_lap", "race_time", "points", "position",
                        "file_date", "created_date"]
RACE_RESULTS_KEY = ["race_id", "driver_name"]


def _dims(races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame):
    ra = races.select("race_id", "race_year", F.col("name").alias("race_name"), "circuit_id", "file_date")
    ci = circuits.select("circuit_id", F.col("location").alias("circuit_location"), "file_date")
    dr = drivers.select("driver_id", F.col("name").alias("driver_name"), F.col("number").alias("driver_number"),
                        F.col("nationality").alias("driver_nationality"), "file_date")
    co = constructors.select("constructor_id", F.col("name").alias("team"), "file_date")
    return ra, ci, dr, co


def race_result_rows(batch_rows: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                     constructors: DataFrame, now: Column | None = None, same_batch: bool = True) -> DataFrame:
    """Mart rows contributed by result batches: each batch row joined to the same batch's snapshots.

    Without ``same_batch`` the snapshots are one state of each table, whatever its date.
    Inner joins: a result whose race, circuit, driver or team is missing from its batch is left out.
    ``race_time`` is the result's time, not the race's.
    """
    dims = _dims(races, circuits, drivers, constructors)
    ra, ci, dr, co = dims if same_batch else (d.drop("file_date") for d in dims)
    on = lambda key: [key, "file_date"] if same_batch else [key]
    r = batch_rows.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                          F.col("time").alias("race_time"), "points", "position", "file_date")
    joined = (r.join(ra, on("race_id")).join(ci, on("circuit_id")).join(dr, on("driver_id"))
              .join(co, on("constructor_id")))
    stamp = now if now is not None else F.current_timestamp()
    return joined.select(*[c for c in RACE_RESULTS_COLUMNS if c != "created_date"],
                         stamp.cast("timestamp").alias("created_date"))


def race_results_from_rows(rows: DataFrame) -> DataFrame:
    """The mart after all batches: for each (race, driver name) the rows of the newest batch.

    Name comparison is exact and NULL names form one key, matching a null-safe replacement.
    """
    return latest_per_key(rows, RACE_RESULTS_KEY, "file_date").select(*RACE_RESULTS_COLUMNS)


def build_race_results(feeds: Feeds, upto: str | None = None, now: Column | None = None) -> DataFrame:
    rows = P.result_batch_rows(feeds.results, upto=upto)
    dims = [P.reference_snapshots(feeds.get(n), n, upto=upto) for n in ("races", "circuits", "drivers",
                                                                         "constructors")]
    return race_results_from_rows(race_result_rows(rows, *dims, now=now))


# ---------------------------------------------------------------- standings

def _points_total(col: str = "points") -> Column:
    # Decimal sum: exact and independent of summation order, so equal totals compare equal.
    return F.sum(C.exact_points(F.col(col)))


def driver_standings_from_mart(mart: DataFrame) -> DataFrame:
    """Per (season, driver name, nationality): points, wins and rank by points then wins."""
    g = mart.groupBy("race_year", "driver_name", "driver_nationality").agg(
        _points_total().alias("_pts"),
        F.count_if(F.col("position") == 1).alias("wins"))
    ranked = competition_rank(g, ["race_year"], [("_pts", "desc"), ("wins", "desc")], "rank")
    return ranked.select("race_year", "driver_name", "driver_nationality",
                         F.col("_pts").cast("double").alias("total_points"), "wins", "rank")


def constructor_standings_from_mart(mart: DataFrame) -> DataFrame:
    """Per (season, team name): points, wins and rank; teams sharing a name form one group."""
    g = mart.groupBy("race_year", "team").agg(
        _points_total().alias("_pts"),
        F.count_if(F.col("position") == 1).alias("wins"))
    ranked = competition_rank(g, ["race_year"], [("_pts", "desc"), ("wins", "desc")], "rank")
    return ranked.select("race_year", "team", F.col("_pts").cast("double").alias("total_points"), "wins", "rank")


# ---------------------------------------------------------------- calculated race results

CALCULATED_COLUMNS = ["race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
                      "calculated_points", "created_date", "updated_date"]
CALCULATED_KEY = ["driver_id", "race_id"]


def calculated_events(batch_rows: DataFrame, races: DataFrame, drivers: DataFrame,
                      constructors: DataFrame, same_batch: bool = True) -> DataFrame:
    """One event per (driver, race, batch) that a result batch delivered.

    ``_candidate`` is true for a top-ten finish whose driver, team and race are in
    the batch's snapshots; any other delivered key is a delete for that batch.
    Without ``same_batch`` the snapshots are one state of each table.
    """
    date = ["file_date"] if same_batch else []
    ra = races.select("race_id", "race_year", *date)
    dr = drivers.select("driver_id", F.col("name").alias("driver_name"), *date)
    co = constructors.select("constructor_id", F.col("name").alias("team_name"), *date)
    r = batch_rows.select("race_id", "driver_id", "constructor_id", "position", "points", "file_date")
    j = (r.join(ra.withColumn("_ra", F.lit(True)), ["race_id", *date], "left")
         .join(dr.withColumn("_dr", F.lit(True)), ["driver_id", *date], "left")
         .join(co.withColumn("_co", F.lit(True)), ["constructor_id", *date], "left"))
    candidate = (F.coalesce(F.col("position") <= 10, F.lit(False)) & F.col("_ra").isNotNull()
                 & F.col("_dr").isNotNull() & F.col("_co").isNotNull())
    return j.select("race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
                    C.truncate_to_int(F.col("points")).alias("points"),
                    C.era_neutral_points(F.col("position")).alias("calculated_points"),
                    "file_date", candidate.alias("_candidate"))


def calculated_from_events(events: DataFrame, now: Column | None = None) -> DataFrame:
    """Fold the merge/delete events of all batches per key in date order.

    A key survives if its newest event is a candidate.  Values come from that
    newest event; race_year, team and driver name from the insert that opened
    the key's current run; ``updated_date`` is set once the key was matched again.
    """
    w = Window.partitionBy(*CALCULATED_KEY)
    e = (events
         .withColumn("_last_del", F.max(F.when(~F.col("_candidate"), F.col("file_date"))).over(w))
         .withColumn("_last_ev", F.max("file_date").over(w)))
    live = e.where(F.col("_candidate")
                   & (F.col("_last_del").isNull() | (F.col("file_date") > F.col("_last_del")))
                   & (F.col("_last_del").isNull() | (F.col("_last_del") < F.col("_last_ev"))))
    stamp = now if now is not None else F.current_timestamp()
    g = live.groupBy(*CALCULATED_KEY).agg(
        F.max_by(F.struct("position", "points", "calculated_points"), F.col("file_date")).alias("_new"),
        F.min_by(F.struct("race_year", "team_name", "driver_name"), F.col("file_date")).alias("_ins"),
        F.count(F.lit(1)).alias("_n"))
    return g.select(F.col("_ins.race_year").alias("race_year"), F.col("_ins.team_name").alias("team_name"),
                    "driver_id", F.col("_ins.driver_name").alias("driver_name"), "race_id",
                    F.col("_new.position").alias("position"), F.col("_new.points").alias("points"),
                    F.col("_new.calculated_points").alias("calculated_points"),
                    stamp.cast("timestamp").alias("created_date"),
                    F.when(F.col("_n") > 1, stamp).cast("timestamp").alias("updated_date"))


def build_calculated(feeds: Feeds, upto: str | None = None, now: Column | None = None) -> DataFrame:
    rows = P.result_batch_rows(feeds.results, upto=upto)
    races = P.reference_snapshots(feeds.races, "races", upto=upto)
    drivers = P.reference_snapshots(feeds.drivers, "drivers", upto=upto)
    constructors = P.reference_snapshots(feeds.constructors, "constructors", upto=upto)
    return calculated_from_events(calculated_events(rows, races, drivers, constructors), now)


# ---------------------------------------------------------------- registered queries

def race_results(spark: SparkSession, data_dir: str, upto: str | None = None) -> DataFrame:
    """The wide race-results mart after every batch up to ``upto`` (default: all).

    Computed in closed form over all batches; ``jobs.batch.refresh_race_results``
    maintains the stored table batch by batch (reading only the batch's result
    rows and replacing rows of the same race and driver name), and the two agree.
    """
    return build_race_results(Feeds(spark, data_dir), upto)


def driver_standings(spark: SparkSession, data_dir: str, upto: str | None = None) -> DataFrame:
    """Season driver standings after every batch up to ``upto``.

    Closed form over the whole mart; ``jobs.batch.refresh_standings`` keeps the
    stored table current by recomputing only the seasons a batch touches.
    """
    return driver_standings_from_mart(build_race_results(Feeds(spark, data_dir), upto))


def constructor_standings(spark: SparkSession, data_dir: str, upto: str | None = None) -> DataFrame:
    """Season team standings after every batch up to ``upto``.

    Closed form over the whole mart; ``jobs.batch.refresh_standings`` replaces
    only the seasons a batch touches and never drops the others.
    """
    return constructor_standings_from_mart(build_race_results(Feeds(spark, data_dir), upto))


def calculated_race_results(spark: SparkSession, data_dir: str, upto: str | None = None) -> DataFrame:
    """Top-ten finishes with era-neutral points after every batch up to ``upto``.

    Closed form of the per-batch audited merge in ``jobs.batch.refresh_calculated``
    (insert, update of position and points, delete of keys that left the top ten).
    """
    return build_calculated(Feeds(spark, data_dir), upto)


# ---------------------------------------------------------------- reference SQL (DuckDB)

RACE_RESULTS_MART_SQL = P.RESULTS_BATCH_ROWS_SQL + "," + P.SNAPSHOTS_SQL + """,
mart_rows AS (
  SELECT r.race_id, ra.race_year, ra.name AS race_name, ci.location AS circuit_location, dr.name AS driver_name,
         dr.number AS driver_number, dr.nationality AS driver_nationality, co.name AS team, r.grid, r.fastest_lap,
         r.time AS race_time, r.points, r.position, r.file_date
  FROM results_batch_rows r
  JOIN races_b ra ON ra.race_id = r.race_id AND ra.file_date = r.file_date
  JOIN circuits_b ci ON ci.circuit_id = ra.circuit_id AND ci.file_date = r.file_date
  JOIN drivers_b dr ON dr.driver_id = r.driver_id AND dr.file_date = r.file_date
  JOIN constructors_b co ON co.constructor_id = r.constructor_id AND co.file_date = r.file_date
),
race_results_mart AS (
  SELECT * EXCLUDE (rk) FROM (
    SELECT *, rank() OVER (PARTITION BY race_id, driver_name ORDER BY file_date DESC) AS rk FROM mart_rows
  ) WHERE rk = 1
)"""

RACE_RESULTS_SQL = "WITH " + RACE_RESULTS_MART_SQL + "\nSELECT * FROM race_results_mart"

DRIVER_STANDINGS_SQL = "WITH " + RACE_RESULTS_MART_SQL + """,
g AS (SELECT race_year, driver_name, driver_nationality, sum(points)::DOUBLE AS total_points,
             count(*) FILTER (WHERE position = 1) AS wins
      FROM race_results_mart GROUP BY ALL)
SELECT race_year, driver_name, driver_nationality, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM g"""

CONSTRUCTOR_STANDINGS_SQL = "WITH " + RACE_RESULTS_MART_SQL + """,
g AS (SELECT race_year, team, sum(points)::DOUBLE AS total_points, count(*) FILTER (WHERE position = 1) AS wins
      FROM race_results_mart GROUP BY ALL)
SELECT race_year, team, total_points, wins,
       CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
FROM g"""

CALCULATED_EVENTS_SQL = P.RESULTS_BATCH_ROWS_SQL + "," + P.SNAPSHOTS_SQL + """,
calc_events AS (
  SELECT ra.race_year, co.name AS team_name, r.driver_id, dr.name AS driver_name, r.race_id, r.position,
         CAST(trunc(r.points) AS INTEGER) AS points, CAST(11 - r.position AS INTEGER) AS calculated_points,
         r.file_date,
         coalesce(r.position <= 10, false) AND ra.race_id IS NOT NULL AND dr.driver_id IS NOT NULL
           AND co.constructor_id IS NOT NULL AS candidate
  FROM results_batch_rows r
  LEFT JOIN races_b ra ON ra.race_id = r.race_id AND ra.file_date = r.file_date
  LEFT JOIN drivers_b dr ON dr.driver_id = r.driver_id AND dr.file_date = r.file_date
  LEFT JOIN constructors_b co ON co.constructor_id = r.constructor_id AND co.file_date = r.file_date
),
calc_marked AS (
  SELECT *, max(CASE WHEN NOT candidate THEN file_date END) OVER (PARTITION BY driver_id, race_id) AS last_del,
         max(file_date) OVER (PARTITION BY driver_id, race_id) AS last_ev
  FROM calc_events
),
calc_live AS (
  SELECT * FROM calc_marked
  WHERE candidate AND (last_del IS NULL OR (file_date > last_del AND last_del < last_ev))
),
calculated AS (
  SELECT arg_min_null(race_year, file_date) AS race_year, arg_min_null(team_name, file_date) AS team_name, driver_id,
         arg_min_null(driver_name, file_date) AS driver_name, race_id, arg_max_null(position, file_date) AS position,
         arg_max_null(points, file_date) AS points, arg_max_null(calculated_points, file_date) AS calculated_points,
         count(*) > 1 AS was_updated
  FROM calc_live GROUP BY driver_id, race_id
)"""

CALCULATED_RACE_RESULTS_SQL = "WITH " + CALCULATED_EVENTS_SQL + """
SELECT race_year, team_name, driver_id, driver_name, race_id, position, points, calculated_points
FROM calculated"""
