"""Stored tables after failed, interrupted and repeated loads, on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from paddock.__main__ import main
from paddock.jobs import batch as B
from paddock.sources.catalog import Lakehouse


@pytest.fixture
def lake(spark):
    return Lakehouse(spark).create()


def rows(lake, name="t"):
    return sorted(map(tuple, lake.read("processed", name).collect()), key=str)


def test_rows_that_cannot_be_computed_leave_the_table_as_it_was(spark, lake):
    lake.replace("processed", "t", spark.createDataFrame([(1, "a")], "k int, v string"))
    bad = spark.range(1).select(F.raise_error(F.lit("two rows for one id")).cast("int").alias("k"), F.lit("b").alias("v"))
    with pytest.raises(Exception, match="two rows for one id"):
        lake.replace("processed", "t", bad)
    assert rows(lake) == [(1, "a")]


def test_a_null_partition_can_be_dropped(spark, lake):
    lake.replace("processed", "t", spark.createDataFrame([("a", None), ("b", 2)], "v string, p int"), partition_by="p")
    lake.drop_partitions("processed", "t", "p", [None])
    assert rows(lake) == [("b", 2)]


def test_standings_drop_a_season_that_lost_its_rows(spark, lake, monkeypatch):
    mart = "race_name string, driver_name string, file_date string, race_year int"
    count = lambda df: (df.groupBy("driver_name", "race_year").agg(F.count("*").alias("n")).select(
        "driver_name", F.lit(None).cast("string").alias("driver_nationality"), F.lit(None).cast("string").alias("team"), "n", "race_year"))
    monkeypatch.setattr(B.M, "driver_standings_from_mart", count)
    monkeypatch.setattr(B.M, "constructor_standings_from_mart", count)
    lake.replace("presentation", "race_results", spark.createDataFrame([("r", "d", "1", 2020)], mart), partition_by="race_year")
    B.refresh_standings(lake, "1")
    moved = spark.createDataFrame([("r", "d", "2", 2021)], mart)
    _, touched = B.upsert_partitioned(lake, "presentation", "race_results", moved, ["race_name", "driver_name"],
                                      "race_year", null_safe=True)
    assert touched == [2020, 2021]
    B.refresh_standings(lake, "2", touched)
    assert lake.read("presentation", "driver_standings").collect() == [("d", None, None, 1, 2021)]


def test_processing_needs_a_date(spark, lake):
    with pytest.raises(SystemExit):
        main(["process", "--data", "nowhere"])
    with pytest.raises(ValueError):
        B.process_batch(lake, None, None)
