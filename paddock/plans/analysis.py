"""Analysis over the marts: dominance rankings, season points and top-k reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import columns as C
from paddock.operators.ranking import competition_rank, top_k_with_ties
from paddock.plans import marts as M
from paddock.plans import processed as P
from paddock.sources.catalog import Lakehouse
from paddock.sources.feeds import Feeds


# Reports read the marts stored in ``lake``, pruned by season, or compute them from the feeds without one.

def _race_results(spark: SparkSession, data_dir: str, lake: Lakehouse | None) -> DataFrame:
    return lake.read("presentation", "race_results") if lake else M.build_race_results(Feeds(spark, data_dir))


def _calculated(spark: SparkSession, data_dir: str, lake: Lakehouse | None) -> DataFrame:
    return lake.read("presentation", "calculated_race_results") if lake else M.build_calculated(Feeds(spark, data_dir))


# ---------------------------------------------------------------- dominance

def dominance(calculated: DataFrame, name_col: str, min_races: int) -> DataFrame:
    """Mean era-neutral points per name over top-ten finishes, for names with more than ``min_races``.

    The threshold applies before ranking; the rank uses the rounded mean, so
    near-equal means tie.  The ranking histogram holds at most one row per
    distinct rounded mean (a few thousand values), so the global rank never
    gathers the per-name rows into one task.
    """
    g = (calculated.groupBy(name_col)
         .agg(F.sum("calculated_points").cast("long").alias("total_points"),
              F.count(F.lit(1)).alias("total_races"))
         .where(F.col("total_races") > min_races))
    g = g.withColumn("avg_points", C.round_half_away_2dp(F.col("total_points"), F.col("total_races")))
    ranked = competition_rank(g, [], [("avg_points", "desc")], "ranking")
    return ranked.select(name_col, "total_points", "total_races", "avg_points", "ranking")


def dominance_by_year(calculated: DataFrame, ranking: DataFrame, name_col: str, k: int) -> DataFrame:
    """Yearly totals for the names ranked ``<= k`` (ties at k included), with no yearly minimum."""
    top = top_k_with_ties(ranking, "ranking", k).select(F.col(name_col).alias("_name"))
    chosen = calculated.join(top, calculated[name_col].eqNullSafe(top["_name"]), "left_semi")
    g = chosen.groupBy("race_year", name_col).agg(
        F.sum("calculated_points").cast("long").alias("total_points"),
        F.count(F.lit(1)).alias("total_races"))
    return g.withColumn("avg_points", C.round_half_away_2dp(F.col("total_points"), F.col("total_races")))


def dominance_view_sql(source_table: str, name_col: str, min_races: int) -> str:
    """Spark SQL for a stored dominance view over a calculated-results table.

    Same rules as :func:`dominance`; the rank is taken over the histogram of
    rounded means and joined back, so the view never ranks all names in one task.
    """
    return f"""
WITH dom AS (
  SELECT {name_col}, CAST(sum(calculated_points) AS BIGINT) AS total_points, count(1) AS total_races
  FROM {source_table} GROUP BY {name_col} HAVING count(1) > {int(min_races)}
), scored AS (
  SELECT *, CAST(CASE WHEN total_points < 0
                      THEN -((-total_points * 200 + total_races) div (2 * total_races))
                      ELSE (total_points * 200 + total_races) div (2 * total_races) END AS DOUBLE) / 100
            AS avg_points
  FROM dom
), hist AS (
  SELECT avg_points, count(1) AS n FROM scored GROUP BY avg_points
), ranked AS (
  SELECT avg_points, CAST(1 + coalesce(sum(n) OVER (ORDER BY avg_points DESC
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS INT)
         AS ranking
  FROM hist
)
SELECT s.{name_col}, s.total_points, s.total_races, s.avg_points, r.ranking
FROM scored s JOIN ranked r ON s.avg_points <=> r.avg_points"""


def stored_dominance(spark: SparkSession, data_dir: str, name_col: str, min_races: int, view: str) -> DataFrame:
    """Store calculated results, define the dominance ranking as a permanent view over them, query it."""
    lake = Lakehouse(spark).create(("presentation",))
    lake.replace("presentation", "calculated_race_results", M.build_calculated(Feeds(spark, data_dir)),
                 partition_by="race_year")
    source = lake.table("presentation", "calculated_race_results")
    target = lake.table("presentation", view)
    spark.sql(f"CREATE OR REPLACE VIEW {target} AS {dominance_view_sql(source, name_col, min_races)}")
    return spark.table(target).orderBy("ranking", name_col)


def dominant_drivers(spark: SparkSession, data_dir: str, min_races: int = 50) -> DataFrame:
    """All-time dominant drivers by mean era-neutral points, among names with > ``min_races`` finishes.

    The ranking is stored as the permanent view ``v_dominant_drivers``.
    """
    return stored_dominance(spark, data_dir, "driver_name", min_races, "v_dominant_drivers")


def dominant_teams(spark: SparkSession, data_dir: str, min_races: int = 100) -> DataFrame:
    """All-time dominant teams by mean era-neutral points, among names with > ``min_races`` finishes.

    The ranking is stored as the permanent view ``v_dominant_teams``.
    """
    return stored_dominance(spark, data_dir, "team_name", min_races, "v_dominant_teams")


def dominant_drivers_by_year(spark: SparkSession, data_dir: str, k: int = 10, min_races: int = 50,
                             lake: Lakehouse | None = None) -> DataFrame:
    """Year-by-year scoring of the top-``k`` dominant drivers."""
    calc = _calculated(spark, data_dir, lake)
    return dominance_by_year(calc, dominance(calc, "driver_name", min_races), "driver_name", k)


def dominant_teams_by_year(spark: SparkSession, data_dir: str, k: int = 5, min_races: int = 100,
                           lake: Lakehouse | None = None) -> DataFrame:
    """Year-by-year scoring of the top-``k`` dominant teams."""
    calc = _calculated(spark, data_dir, lake)
    return dominance_by_year(calc, dominance(calc, "team_name", min_races), "team_name", k)


# ---------------------------------------------------------------- season points over the mart

def season_points(mart: DataFrame) -> DataFrame:
    """Per (season, driver name): points as DOUBLE and the number of distinct race names scored in."""
    g = mart.groupBy("race_year", "driver_name").agg(
        F.sum(C.exact_points(F.col("points"))).alias("_pts"),
        F.count_distinct("race_name").alias("number_of_races"))
    return g


def driver_points_2020(spark: SparkSession, data_dir: str, year: int = 2020,
                       lake: Lakehouse | None = None) -> DataFrame:
    """Every driver's points and distinct race names in one season (default 2020)."""
    mart = _race_results(spark, data_dir, lake).where(F.col("race_year") == year)
    g = season_points(mart)
    return g.select("driver_name", F.col("_pts").cast("double").alias("total_points"), "number_of_races")


# The demo season report looks up this driver by default.
DEFAULT_DRIVER_NAME = "Lewis Hamilton"


def driver_points_one_season(spark: SparkSession, data_dir: str, driver_name: str = DEFAULT_DRIVER_NAME,
                             year: int = 2020,
                             lake: Lakehouse | None = None) -> DataFrame:
    """One named driver's points and distinct race names in one season: exactly one row.

    The name matches exactly (no trimming or case folding); namesakes are summed
    together; with no matching rows the points are NULL and the race count 0.
    """
    mart = _race_results(spark, data_dir, lake)
    rows = mart.where((F.col("race_year") == year) & (F.col("driver_name") == F.lit(driver_name)))
    return rows.agg(F.sum(C.exact_points(F.col("points"))).cast("double").alias("total_points"),
                    F.count_distinct("race_name").alias("number_of_races"))


def driver_season_rank(spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2019, 2020),
                       lake: Lakehouse | None = None) -> DataFrame:
    """Drivers ranked by season points (no tiebreak) in the given seasons, with distinct race names."""
    mart = _race_results(spark, data_dir, lake).where(F.col("race_year").isin(list(years)))
    g = season_points(mart)
    ranked = competition_rank(g, ["race_year"], [("_pts", "desc")], "rank")
    return ranked.select("race_year", "driver_name", F.col("_pts").cast("double").alias("total_points"),
                         "number_of_races", "rank")


def race_results_2020_counts(spark: SparkSession, data_dir: str, year: int = 2020,
                             lake: Lakehouse | None = None) -> DataFrame:
    """Rows of one season in the mart and the number of distinct race names among them."""
    mart = _race_results(spark, data_dir, lake).where(F.col("race_year") == year)
    return mart.agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("race_name").alias("race_names"))


def top_drivers_with_ties(spark: SparkSession, data_dir: str, k: int = 10,
                          lake: Lakehouse | None = None) -> DataFrame:
    """The top ``k`` of every season's driver standings, everyone tied at the boundary kept."""
    standings = M.driver_standings_from_mart(_race_results(spark, data_dir, lake))
    return top_k_with_ties(standings, "rank", k)


def affected_season_rows(spark: SparkSession, data_dir: str, file_date: str | None = None) -> DataFrame:
    """Every mart row of the seasons that batch ``file_date`` touched, across all batches.

    The touched seasons come from a semi join with the batch's own mart rows, so
    the season list never travels through the driver.
    """
    feeds = Feeds(spark, data_dir)
    day = file_date or feeds.latest_date()
    mart = M.build_race_results(feeds, upto=day)
    touched = mart.where(F.col("file_date") == F.lit(day)).select("race_year").distinct()
    return mart.join(touched, "race_year", "left_semi").select(
        *[c for c in M.RACE_RESULTS_COLUMNS if c != "created_date"])


def drivers_age_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers of the latest snapshot ranked by age within nationality, youngest first, unknown dob last."""
    feeds = Feeds(spark, data_dir)
    day = feeds.latest_date("drivers")
    drivers = P.reference_table(feeds.drivers, "drivers", day)
    ranked = competition_rank(drivers, ["nationality"], [("dob", "desc")], "age_order")
    return ranked.select("driver_id", "name", "nationality", "dob", "age_order")


# ---------------------------------------------------------------- reference SQL (DuckDB)

CALCULATED_SQL_PREFIX = "WITH " + M.CALCULATED_EVENTS_SQL


def _dominance_sql(name: str, threshold: int) -> str:
    return f""",
dom AS (
  SELECT {name}, sum(calculated_points)::BIGINT AS total_points, count(*) AS total_races,
         ((200 * sum(calculated_points) + count(*)) // (2 * count(*))) / 100.0 AS avg_points
  FROM calculated GROUP BY {name} HAVING count(*) > {threshold}
),
ranked AS (SELECT *, CAST(rank() OVER (ORDER BY avg_points DESC) AS INTEGER) AS ranking FROM dom)"""


DOMINANT_DRIVERS_SQL = CALCULATED_SQL_PREFIX + _dominance_sql("driver_name", 50) + """
SELECT driver_name, total_points, total_races, avg_points::DOUBLE AS avg_points, ranking FROM ranked"""

DOMINANT_TEAMS_SQL = CALCULATED_SQL_PREFIX + _dominance_sql("team_name", 100) + """
SELECT team_name, total_points, total_races, avg_points::DOUBLE AS avg_points, ranking FROM ranked"""

DOMINANT_DRIVERS_BY_YEAR_SQL = CALCULATED_SQL_PREFIX + _dominance_sql("driver_name", 50) + """
SELECT race_year, driver_name, sum(calculated_points)::BIGINT AS total_points, count(*) AS total_races,
       (((200 * sum(calculated_points) + count(*)) // (2 * count(*))) / 100.0)::DOUBLE AS avg_points
FROM calculated
WHERE driver_name IN (SELECT driver_name FROM ranked WHERE ranking <= 10)
   OR (driver_name IS NULL AND EXISTS (SELECT 1 FROM ranked WHERE ranking <= 10 AND driver_name IS NULL))
GROUP BY race_year, driver_name"""

DOMINANT_TEAMS_BY_YEAR_SQL = CALCULATED_SQL_PREFIX + _dominance_sql("team_name", 100) + """
SELECT race_year, team_name, sum(calculated_points)::BIGINT AS total_points, count(*) AS total_races,
       (((200 * sum(calculated_points) + count(*)) // (2 * count(*))) / 100.0)::DOUBLE AS avg_points
FROM calculated
WHERE team_name IN (SELECT team_name FROM ranked WHERE ranking <= 5)
   OR (team_name IS NULL AND EXISTS (SELECT 1 FROM ranked WHERE ranking <= 5 AND team_name IS NULL))
GROUP BY race_year, team_name"""

MART_SQL_PREFIX = "WITH " + M.RACE_RESULTS_MART_SQL

DRIVER_POINTS_2020_SQL = MART_SQL_PREFIX + """
SELECT driver_name, sum(points)::DOUBLE AS total_points, count(DISTINCT race_name) AS number_of_races
FROM race_results_mart WHERE race_year = 2020 GROUP BY driver_name"""

DRIVER_POINTS_ONE_SEASON_SQL = MART_SQL_PREFIX + """
SELECT sum(points)::DOUBLE AS total_points, count(DISTINCT race_name) AS number_of_races
FROM race_results_mart WHERE race_year = 2020 AND driver_name = 'Lewis Hamilton'"""

RACE_RESULTS_2020_COUNTS_SQL = MART_SQL_PREFIX + """
SELECT count(*) AS row_count, count(DISTINCT race_name) AS race_names
FROM race_results_mart WHERE race_year = 2020"""

DRIVER_SEASON_RANK_SQL = MART_SQL_PREFIX + """,
g AS (SELECT race_year, driver_name, sum(points)::DOUBLE AS total_points,
             count(DISTINCT race_name) AS number_of_races
      FROM race_results_mart WHERE race_year IN (2019, 2020) GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC) AS INTEGER) AS rank FROM g"""

TOP_DRIVERS_WITH_TIES_SQL = MART_SQL_PREFIX + """,
g AS (SELECT race_year, driver_name, driver_nationality, sum(points)::DOUBLE AS total_points,
             count(*) FILTER (WHERE position = 1) AS wins
      FROM race_results_mart GROUP BY ALL),
s AS (SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC, wins DESC) AS INTEGER) AS rank
      FROM g)
SELECT * FROM s WHERE rank <= 10"""

AFFECTED_SEASON_ROWS_SQL = MART_SQL_PREFIX + """
SELECT * FROM race_results_mart
WHERE race_year IN (SELECT race_year FROM race_results_mart
                    WHERE file_date = (SELECT max(file_date) FROM (SELECT file_date FROM circuits UNION ALL
                      SELECT file_date FROM races UNION ALL SELECT file_date FROM constructors UNION ALL
                      SELECT file_date FROM drivers UNION ALL SELECT file_date FROM results UNION ALL
                      SELECT file_date FROM pit_stops UNION ALL SELECT file_date FROM lap_times UNION ALL
                      SELECT file_date FROM qualifying)))"""

DRIVERS_AGE_ORDER_SQL = "WITH " + P.LATEST_SNAPSHOTS_SQL + """
SELECT driver_id, name, nationality, dob,
       CAST(rank() OVER (PARTITION BY nationality ORDER BY dob DESC NULLS LAST) AS INTEGER) AS age_order
FROM drivers_last"""
