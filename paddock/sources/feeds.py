"""The eight raw feeds: declared schemas, keys and how each lands in the processed layer.

A feed table holds every delivered batch, told apart by the ``file_date`` column
(``yyyy-MM-dd`` text).  Reference feeds (circuits, races, constructors, drivers)
are full snapshots; fact feeds (results, pit stops, lap times, qualifying) are
keyed increments that are upserted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import columns as C

# Declared schema of each feed file, in feed order (ids are 64-bit integers).
FEED_SCHEMAS = {
    "circuits": "circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
                "lat DOUBLE, lng DOUBLE, alt INT, url STRING",
    "races": "raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
             "time STRING, url STRING",
    "constructors": "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING",
    "drivers": "driverId BIGINT, driverRef STRING, number INT, code STRING, "
               "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING",
    "results": "resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, grid INT, "
               "position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, time STRING, "
               "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, fastestLapSpeed FLOAT, "
               "statusId STRING",
    "pit_stops": "raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
                 "milliseconds INT",
    "lap_times": "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT",
    "qualifying": "qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
                  "position INT, q1 STRING, q2 STRING, q3 STRING",
}

FEED_NAMES = ["circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying"]
REFERENCE_FEEDS = ["circuits", "races", "constructors", "drivers"]
FACT_FEEDS = ["results", "pit_stops", "lap_times", "qualifying"]

DEFAULT_SOURCE = "Ergast API"


@dataclass(frozen=True)
class FeedSpec:
    name: str
    feed_key: tuple[str, ...]          # key in feed (camel-case) names
    table_key: tuple[str, ...]         # key in processed (snake-case) names
    renames: dict[str, str]            # feed column -> processed column, in output order
    with_file_date: bool = True        # processed table carries file_date
    dedupe_key: tuple[str, ...] = ()   # per-batch "keep one row per" key (results only)
    dedupe_order: tuple[str, ...] = ()
    quarantine_conflicts: bool = False  # per-batch conflicting rows of one key are held back


SPECS: dict[str, FeedSpec] = {
    "circuits": FeedSpec(
        "circuits", ("circuitId",), ("circuit_id",),
        {"circuitId": "circuit_id", "circuitRef": "circuit_ref", "name": "name", "location": "location",
         "country": "country", "lat": "latitude", "lng": "longitude", "alt": "altitude"}),
    "races": FeedSpec(
        "races", ("raceId",), ("race_id",),
        {"raceId": "race_id", "year": "race_year", "round": "round", "circuitId": "circuit_id", "name": "name",
         "date": "date", "time": "time", "url": "url"}),
    "constructors": FeedSpec(
        "constructors", ("constructorId",), ("constructor_id",),
        {"constructorId": "constructor_id", "constructorRef": "constructor_ref", "name": "name",
         "nationality": "nationality"}),
    "drivers": FeedSpec(
        "drivers", ("driverId",), ("driver_id",),
        {"driverId": "driver_id", "driverRef": "driver_ref", "number": "number", "code": "code", "name": "name",
         "nationality": "nationality", "dob": "dob"}),
    "results": FeedSpec(
        "results", ("resultId", "raceId"), ("result_id", "race_id"),
        {"resultId": "result_id", "raceId": "race_id", "driverId": "driver_id", "constructorId": "constructor_id",
         "number": "number", "grid": "grid", "position": "position", "positionText": "position_text",
         "positionOrder": "position_order", "points": "points", "laps": "laps", "time": "time",
         "milliseconds": "milliseconds", "fastestLap": "fastest_lap", "rank": "rank",
         "fastestLapTime": "fastest_lap_time", "fastestLapSpeed": "fastest_lap_speed"},
        dedupe_key=("raceId", "driverId"),
        # Lowest positionOrder, then lowest resultId; the remaining columns only break
        # ties between rows that differ elsewhere, so the survivor is the same on every run.
        dedupe_order=("positionOrder", "resultId", "constructorId", "number", "grid", "position", "positionText",
                      "points", "laps", "time", "milliseconds", "fastestLap", "rank", "fastestLapTime",
                      "fastestLapSpeed", "statusId")),
    "pit_stops": FeedSpec(
        "pit_stops", ("raceId", "driverId", "stop"), ("race_id", "driver_id", "stop"),
        {"raceId": "race_id", "driverId": "driver_id", "stop": "stop", "lap": "lap", "time": "time",
         "duration": "duration", "milliseconds": "milliseconds"},
        with_file_date=False, quarantine_conflicts=True),
    "lap_times": FeedSpec(
        "lap_times", ("raceId", "driverId", "lap"), ("race_id", "driver_id", "lap"),
        {"raceId": "race_id", "driverId": "driver_id", "lap": "lap", "position": "position", "time": "time",
         "milliseconds": "milliseconds"},
        with_file_date=False, quarantine_conflicts=True),
    "qualifying": FeedSpec(
        "qualifying", ("qualifyId",), ("qualify_id",),
        {"qualifyId": "qualify_id", "raceId": "race_id", "driverId": "driver_id",
         "constructorId": "constructor_id", "number": "number", "position": "position", "q1": "q1", "q2": "q2",
         "q3": "q3"},
        with_file_date=False, quarantine_conflicts=True),
}


def dated_schema(name: str) -> str:
    """The declared schema of a feed together with the date of the batch a row came in."""
    return f"{FEED_SCHEMAS[name]}, file_date STRING"


def feed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """All delivered batches of one feed, as stored in ``<data_dir>/<name>.parquet``, by its declared schema."""
    return spark.read.schema(dated_schema(name)).parquet(feed_path(data_dir, name))


class Feeds:
    """Lazy access to the eight feeds of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SPECS:
            return self.get(name)
        raise AttributeError(name)

    def get(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.data_dir, name)

    def _dates(self, names: list[str]) -> DataFrame:
        dates = None
        for name in names:
            d = self.get(name).select("file_date")
            dates = d if dates is None else dates.unionByName(d)
        return dates.where(F.col("file_date").isNotNull())

    def batch_dates(self, name: str | None = None) -> list[str]:
        """Delivered batch dates of one feed, or of all feeds, ascending (one distinct aggregate)."""
        return sorted(r.file_date for r in self._dates([name] if name else FEED_NAMES).distinct().collect())

    def latest_date(self, name: str | None = None) -> str:
        """The newest batch date of one feed, or of all feeds (one aggregate job)."""
        return self._dates([name] if name else FEED_NAMES).agg(F.max("file_date").alias("d")).first().d


def processed_columns(spec: FeedSpec, source: Column | str = DEFAULT_SOURCE,
                      now: Column | None = None) -> list[Column]:
    """Projection of feed columns to the processed table's columns, lineage last."""
    out: list[Column] = []
    for feed_col, table_col in spec.renames.items():
        if spec.name == "drivers" and feed_col == "name":
            out.append(C.full_name(F.col("name.forename"), F.col("name.surname")).alias("name"))
        else:
            out.append(F.col(feed_col).alias(table_col))
    if spec.name == "races":
        out.append(C.race_timestamp(F.col("date"), F.col("time")).alias("race_timestamp"))
    out.extend(C.lineage(source, now, with_file_date=spec.with_file_date))
    return out
