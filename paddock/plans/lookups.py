"""Circuit and race lookups over the latest snapshots: inner, outer, semi and anti joins,
plus the estimate reports that read the processed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import sketches
from paddock.plans import processed as P
from paddock.sources.feeds import Feeds

# The join demos keep circuits with an id up to this value.
CIRCUIT_ID_LIMIT = 50


def _snapshots(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    feeds = Feeds(spark, data_dir)
    circuits = P.reference_table(feeds.circuits, "circuits", feeds.latest_date("circuits"))
    races = P.reference_table(feeds.races, "races", feeds.latest_date("races"))
    return circuits, races


def _pair_columns(c: DataFrame, r: DataFrame) -> list:
    return [c["name"].alias("circuit_name"), c["location"], c["country"], r["name"].alias("race_name"), r["round"]]


CIRCUIT_COLUMNS = ["circuit_id", "circuit_name", "location", "country", "latitude", "longitude", "altitude"]


def circuits_races_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every circuit paired with each race held there (latest snapshots)."""
    c, r = _snapshots(spark, data_dir)
    return c.join(r, c.circuit_id == r.circuit_id, "inner").select(*_pair_columns(c, r))


def circuits_races_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circuits with id up to the limit and their races, keeping circuits that hosted none."""
    c, r = _snapshots(spark, data_dir)
    c = c.where(F.col("circuit_id") <= CIRCUIT_ID_LIMIT)
    return c.join(r, c.circuit_id == r.circuit_id, "left").select(*_pair_columns(c, r))


def circuits_races_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every race, with its circuit's columns when that circuit is within the id limit."""
    c, r = _snapshots(spark, data_dir)
    c = c.where(F.col("circuit_id") <= CIRCUIT_ID_LIMIT)
    return c.join(r, c.circuit_id == r.circuit_id, "right").select(*_pair_columns(c, r))


def circuits_with_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circuits within the id limit that hosted at least one race, once each (semi join)."""
    c, r = _snapshots(spark, data_dir)
    c = c.where(F.col("circuit_id") <= CIRCUIT_ID_LIMIT).withColumnRenamed("name", "circuit_name")
    return c.join(r, c.circuit_id == r.circuit_id, "left_semi").select(*CIRCUIT_COLUMNS)


def circuits_without_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Circuits within the id limit that never hosted a race (anti join; NULL race circuits match nothing)."""
    c, r = _snapshots(spark, data_dir)
    c = c.where(F.col("circuit_id") <= CIRCUIT_ID_LIMIT).withColumnRenamed("name", "circuit_name")
    return c.join(r, c.circuit_id == r.circuit_id, "left_anti").select(*CIRCUIT_COLUMNS)


# ---------------------------------------------------------------- estimates

def approx_drivers_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct drivers per season, counted exactly."""
    feeds = Feeds(spark, data_dir)
    results = P.fact_table(feeds.results, "results").select("race_id", "driver_id")
    races = P.reference_table(feeds.races, "races", feeds.latest_date("races")).select("race_id", "race_year")
    counts = sketches.distinct_count(results.join(races, "race_id"), ["race_year"], "driver_id")
    return counts.select("race_year", F.col("distinct").alias("drivers"))


def approx_lap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th-percentile lap time per race, rank error within 0.01% of the race's laps."""
    laps = P.fact_table(Feeds(spark, data_dir).lap_times, "lap_times").select("race_id", "milliseconds")
    q = sketches.approx_quantiles(laps, ["race_id"], "milliseconds", [0.5, 0.9])
    return q.select("race_id", F.col("n").alias("laps"), F.col("q0").alias("p50_ms"), F.col("q1").alias("p90_ms"))


def approx_heavy_lap_drivers(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Drivers holding more than ``share`` of all processed lap rows, with their row counts."""
    laps = P.fact_table(Feeds(spark, data_dir).lap_times, "lap_times").select("driver_id")
    return sketches.heavy_hitters(laps, "driver_id", share).select("driver_id", F.col("rows").alias("est_rows"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

CIRCUITS_RACES_INNER_SQL = "WITH " + P.LATEST_SNAPSHOTS_SQL + """
SELECT c.name AS circuit_name, c.location, c.country, r.name AS race_name, r.round
FROM circuits_last c JOIN races_last r ON r.circuit_id = c.circuit_id"""

CIRCUITS_RACES_LEFT_SQL = "WITH " + P.LATEST_SNAPSHOTS_SQL + """
SELECT c.name AS circuit_name, c.location, c.country, r.name AS race_name, r.round
FROM (SELECT * FROM circuits_last WHERE circuit_id <= 50) c LEFT JOIN races_last r ON r.circuit_id = c.circuit_id"""

CIRCUITS_RACES_RIGHT_SQL = "WITH " + P.LATEST_SNAPSHOTS_SQL + """
SELECT c.name AS circuit_name, c.location, c.country, r.name AS race_name, r.round
FROM (SELECT * FROM circuits_last WHERE circuit_id <= 50) c RIGHT JOIN races_last r ON r.circuit_id = c.circuit_id"""

CIRCUITS_WITH_RACES_SQL = "WITH " + P.LATEST_SNAPSHOTS_SQL + """
SELECT circuit_id, name AS circuit_name, location, country, latitude, longitude, altitude
FROM circuits_last c WHERE circuit_id <= 50 AND EXISTS (SELECT 1 FROM races_last r WHERE r.circuit_id = c.circuit_id)"""

CIRCUITS_WITHOUT_RACES_SQL = "WITH " + P.LATEST_SNAPSHOTS_SQL + """
SELECT circuit_id, name AS circuit_name, location, country, latitude, longitude, altitude
FROM circuits_last c
WHERE circuit_id <= 50 AND NOT EXISTS (SELECT 1 FROM races_last r WHERE r.circuit_id = c.circuit_id)"""
