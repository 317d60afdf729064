"""The race-results mart stored and exposed through the catalog: external and managed tables,
column-aligned inserts, and session, global and permanent views."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import marts as M
from paddock.session import new_run_dir
from paddock.sources.catalog import Lakehouse
from paddock.sources.feeds import Feeds
from paddock.sources.files import write_partitioned_table

VIEW_COLUMNS = ["race_id", "race_year", "race_name", "driver_name", "team", "points", "position"]
MART_COLUMNS_NO_AUDIT = [c for c in M.RACE_RESULTS_COLUMNS if c != "created_date"]
MART_DDL = {
    "race_id": "BIGINT", "race_year": "INT", "race_name": "STRING", "circuit_location": "STRING",
    "driver_name": "STRING", "driver_number": "INT", "driver_nationality": "STRING", "team": "STRING",
    "grid": "INT", "fastest_lap": "INT", "race_time": "STRING", "points": "FLOAT", "position": "INT",
    "file_date": "STRING", "created_date": "TIMESTAMP",
}


def _mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.build_race_results(Feeds(spark, data_dir))


def _stored_mart(spark: SparkSession, data_dir: str) -> Lakehouse:
    lake = Lakehouse(spark).create(("presentation",))
    lake.replace("presentation", "race_results", _mart(spark, data_dir), partition_by="race_year")
    return lake


def race_results_external_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the mart as an external table at ``path``, drop it (files stay), re-declare it and read it.

    The re-declared table discovers its schema from the files; it is dropped
    again at the end and the rows are returned read by path.
    """
    lake = Lakehouse(spark).create(("presentation",))
    where = path or os.path.join(new_run_dir(spark, "external"), "race_results")
    name = lake.table("presentation", "race_results_ext")
    _mart(spark, data_dir).write.mode("overwrite").format("parquet").option("path", where).saveAsTable(name)
    spark.sql(f"DROP TABLE {name}")
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{where}'")
    declared = spark.table(name).select(*M.RACE_RESULTS_COLUMNS)
    if declared.isEmpty() and not spark.read.parquet(where).isEmpty():
        raise RuntimeError("the re-declared table does not see the stored files")
    spark.sql(f"DROP TABLE {name}")
    return spark.read.parquet(where).select(*M.RACE_RESULTS_COLUMNS)


def race_results_2020_table(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Materialise one season of the mart as a managed table, replacing any earlier one."""
    lake = _stored_mart(spark, data_dir)
    source = lake.table("presentation", "race_results")
    target = lake.table("presentation", f"race_results_{year}")
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    spark.sql(f"CREATE TABLE {target} USING parquet AS SELECT * FROM {source} WHERE race_year = {int(year)}")
    return spark.table(target).select(*M.RACE_RESULTS_COLUMNS)


def race_results_insert_select(spark: SparkSession, data_dir: str, year: int = 2020) -> DataFrame:
    """Declare an external table with the mart's columns minus created_date, then append one season
    aligned by column name (an insert by position would shift values)."""
    lake = _stored_mart(spark, data_dir)
    where = os.path.join(new_run_dir(spark, "external"), "race_results_insert")
    target = lake.table("presentation", "race_results_copy")
    ddl = ", ".join(f"{c} {MART_DDL[c]}" for c in MART_COLUMNS_NO_AUDIT)
    spark.sql(f"CREATE TABLE {target} ({ddl}) USING parquet LOCATION '{where}'")
    season = lake.read("presentation", "race_results").where(F.col("race_year") == year)
    target_columns = spark.table(target).columns
    season.select(*target_columns).write.insertInto(target)
    return spark.table(target)


def results_partitioned_by_team(spark: SparkSession, data_dir: str, file_date: str = "2021-03-28") -> DataFrame:
    """Write one results batch, as delivered, to a managed table partitioned by constructor; list partitions."""
    lake = Lakehouse(spark).create(("processed",))
    batch = Feeds(spark, data_dir).results.where(F.col("file_date") == F.lit(file_date))
    return write_partitioned_table(lake, "processed", "results_by_team", batch, "constructorId")


def race_results_temp_view(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Register one season as the session view ``v_race_results`` and query it with SQL."""
    _mart(spark, data_dir).where(F.col("race_year") == year).createOrReplaceTempView("v_race_results")
    return spark.sql(f"SELECT {', '.join(VIEW_COLUMNS)} FROM v_race_results")


def race_results_global_view(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Register one season as the application-wide view ``gv_race_results``; read it from a second session."""
    _mart(spark, data_dir).where(F.col("race_year") == year).createOrReplaceGlobalTempView("gv_race_results")
    other = spark.newSession()
    schema = spark.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return other.sql(f"SELECT {', '.join(VIEW_COLUMNS)} FROM {schema}.gv_race_results")


def race_results_permanent_view(spark: SparkSession, data_dir: str, year: int = 2019) -> DataFrame:
    """Store a catalog view over one season of the stored mart; it keeps the query, not the rows."""
    lake = _stored_mart(spark, data_dir)
    view = lake.table("presentation", "v_race_results")
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT {', '.join(VIEW_COLUMNS)} "
              f"FROM {lake.table('presentation', 'race_results')} WHERE race_year = {int(year)}")
    return spark.table(view)


# ---------------------------------------------------------------- reference SQL (DuckDB)

_MART = "WITH " + M.RACE_RESULTS_MART_SQL
RACE_RESULTS_EXTERNAL_TABLE_SQL = _MART + "\nSELECT * FROM race_results_mart"
RACE_RESULTS_2020_TABLE_SQL = _MART + "\nSELECT * FROM race_results_mart WHERE race_year = 2020"
RACE_RESULTS_INSERT_SELECT_SQL = _MART + "\nSELECT * FROM race_results_mart WHERE race_year = 2020"
SEASON_2019_VIEW_SQL = _MART + f"\nSELECT {', '.join(VIEW_COLUMNS)} FROM race_results_mart WHERE race_year = 2019"

RESULTS_PARTITIONED_BY_TEAM_SQL = """
SELECT DISTINCT 'constructorId=' || coalesce(CAST(constructorId AS VARCHAR), '__HIVE_DEFAULT_PARTITION__')
       AS partition
FROM results WHERE file_date = '2021-03-28'"""
