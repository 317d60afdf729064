"""Operators and column functions on small hand-built rows, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paddock.functions import columns as C
from paddock.operators import dedupe, merge, ranking, sketches, snapshots


def test_full_name_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ana", "Søre"), (None, "X"), (" Lead", "Trail ")], "f string, s string")
    got = [r.n for r in df.select(C.full_name(F.col("f"), F.col("s")).alias("n")).collect()]
    assert got == ["Ana Søre", None, " Lead Trail "]


def test_race_timestamp_accepts_only_clock_times(spark):
    rows = [(dt.date(2020, 7, 5), "13:10:00"), (dt.date(2020, 7, 5), "\\N"), (dt.date(2020, 7, 5), ""),
            (dt.date(2020, 7, 5), "25:00:00"), (dt.date(2020, 7, 5), None), (None, "13:10:00"),
            (dt.date(2020, 7, 5), "3:10:00")]
    df = spark.createDataFrame(rows, "d date, t string")
    got = [r.ts for r in df.select(C.race_timestamp(F.col("d"), F.col("t")).alias("ts")).collect()]
    assert got[0] == dt.datetime(2020, 7, 5, 13, 10)
    assert got[1:] == [None] * 6


@pytest.mark.parametrize("s,n,expected", [(41, 40, 1.03), (1, 3, 0.33), (2, 3, 0.67), (7001, 1000, 7.0),
                                          (7004, 1000, 7.0), (7005, 1000, 7.01), (0, 5, 0.0), (-41, 40, -1.03)])
def test_round_half_away_from_zero_is_exact(spark, s, n, expected):
    df = spark.createDataFrame([(s, n)], "s long, n long")
    assert df.select(C.round_half_away_2dp(F.col("s"), F.col("n")).alias("a")).first().a == expected


def test_first_per_key_orders_nulls_last_and_is_stable(spark):
    rows = [(1, 1, None, 10), (1, 1, 2, 11), (1, 1, 2, 9), (2, 1, 5, 1), (2, 1, 5, 1)]
    df = spark.createDataFrame(rows, "race long, driver long, pos int, rid long")
    kept = dedupe.first_per_key(df, ["race", "driver"], ["pos", "rid"]).orderBy("race").collect()
    assert [(r.race, r.pos, r.rid) for r in kept] == [(1, 2, 9), (2, 5, 1)]
    surplus = dedupe.surplus_per_key(df, ["race", "driver"], ["pos", "rid"])
    assert surplus.count() == 3


def test_flag_conflicts_collapses_repeats_then_flags(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, None), (3, None)]
    df = spark.createDataFrame(rows, "k long, v string")
    got = sorted((r.k, r.v, r._conflict) for r in dedupe.flag_conflicts(df, ["k"]).collect())
    assert got == [(1, "a", False), (2, "b", True), (2, "c", True), (3, None, False)]


def test_fail_on_conflicting_rows_raises(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b")], "k long, v string")
    with pytest.raises(Exception, match="two different rows"):
        dedupe.fail_on_conflicting_rows(df, ["k"], "demo").collect()
    ok = spark.createDataFrame([(1, "a"), (1, "a")], "k long, v string")
    assert dedupe.fail_on_conflicting_rows(ok, ["k"], "demo").count() == 1


def test_competition_rank_ties_and_gaps(spark):
    rows = [(2020, "a", 10.0, 2), (2020, "b", 10.0, 2), (2020, "c", 9.0, 5), (2020, "d", 10.0, 1),
            (2021, "e", None, 0), (2021, "f", 1.0, 0), (2021, "g", None, 0)]
    df = spark.createDataFrame(rows, "y int, n string, p double, w long")
    got = {r.n: r.rank for r in ranking.competition_rank(df, ["y"], [("p", "desc"), ("w", "desc")]).collect()}
    assert got == {"a": 1, "b": 1, "d": 3, "c": 4, "f": 1, "e": 2, "g": 2}


def test_competition_rank_matches_window_rank_on_random_rows(spark):
    import random
    rnd = random.Random(5)
    rows = [(rnd.randint(1, 3), i, rnd.choice([None, 1, 2, 3, 4])) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, id int, v int")
    from pyspark.sql import Window
    brute = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())))
    ours = ranking.competition_rank(df, ["g"], [("v", "desc")], "r")
    assert sorted(brute.collect()) == sorted(ours.collect())


def test_upsert_replaces_wholly_and_inserts_null_keys(spark):
    target = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0), (None, "n", 0.0)], "k long, v string, x double")
    source = spark.createDataFrame([(2, None, 5.0), (3, "c", 3.0), (None, "m", 9.0)], "k long, v string, x double")
    got = sorted(merge.upsert(target, source, ["k"]).collect(), key=lambda r: (r.k is None, r.k or 0, r.v or ""))
    assert [(r.k, r.v, r.x) for r in got] == [(1, "a", 1.0), (2, None, 5.0), (3, "c", 3.0),
                                              (None, "m", 9.0), (None, "n", 0.0)]


def test_merge_with_audit_updates_listed_columns_only(spark):
    target = spark.createDataFrame([(1, "a", "x", dt.date(2021, 1, 1), None)],
                                   "k long, v string, keep string, created_date date, updated_date date")
    source = spark.createDataFrame([(1, None, "y"), (2, "b", "z")], "k long, v string, keep string")
    now = F.lit(dt.date(2021, 2, 2))
    out = merge.merge_with_audit(target, source, ["k"], {"v": F.col("s.v")},
                                 {c: F.col(f"s.{c}") for c in source.columns}, "created_date", "updated_date", now)
    got = {r.k: r for r in out.collect()}
    assert got[1].v is None and got[1].keep == "x" and got[1].created_date == dt.date(2021, 1, 1)
    assert got[1].updated_date == dt.date(2021, 2, 2)
    assert got[2].v == "b" and got[2].created_date == dt.date(2021, 2, 2) and got[2].updated_date is None


def test_merge_rejects_two_source_rows_for_one_target_row(spark):
    target = spark.createDataFrame([(1, "a")], "k long, v string")
    source = spark.createDataFrame([(1, "b"), (1, "c")], "k long, v string")
    with pytest.raises(merge.MergeConflict):
        merge.upsert(target, source, ["k"], strict=True)


def test_update_and_delete_keep_rows_with_unknown_predicate(spark):
    df = spark.createDataFrame([(1, 3, 15.0), (2, 12, 0.0), (3, None, 0.0)], "id long, position int, points float")
    upd = merge.update_where(df, F.col("position") <= 10, {"points": F.lit(11) - F.col("position")})
    assert sorted((r.id, r.points) for r in upd.collect()) == [(1, 8.0), (2, 0.0), (3, 0.0)]
    kept = merge.delete_where(df, F.col("position") > 10)
    assert sorted(r.id for r in kept.collect()) == [1, 3]


def test_distinct_count_is_exact_at_every_size(spark):
    df = spark.range(0, 200000).select((F.col("id") % 7).alias("g"), (F.col("id") % 140007).alias("v"))
    small = spark.createDataFrame([(1, 5), (1, 5), (1, None), (2, 7)], "g int, v long")
    assert {r.g: r.distinct for r in sketches.distinct_count(small, ["g"], "v").collect()} == {1: 1, 2: 1}
    exact = {r.g: r.n for r in df.groupBy("g").agg(F.count_distinct("v").alias("n")).collect()}
    assert {r.g: r.distinct for r in sketches.distinct_count(df, ["g"], "v").collect()} == exact


def test_heavy_hitters_match_brute_force(spark):
    rows = [(1,)] * 40 + [(2,)] * 9 + [(3,)] * 51 + [(None,)] * 2
    df = spark.createDataFrame(rows, "d long")
    got = {r.d: r.rows for r in sketches.heavy_hitters(df, "d", 0.1).collect()}
    assert got == {1: 40, 3: 51}


def test_quantiles_are_values_within_rank_error(spark):
    import math
    rows = [(1, v) for v in range(1, 1001)] + [(2, 5), (2, None)]
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r.g: r for r in sketches.approx_quantiles(df, ["g"], "v", [0.5, 0.9]).collect()}
    assert got[2].n == 1 and got[2].q0 == 5
    assert got[1].n == 1000
    for q, val in ((0.5, got[1].q0), (0.9, got[1].q1)):
        assert abs(val - math.ceil(q * 1000)) <= 10


def test_consecutive_pairs_marks_added_and_removed(spark):
    rows = [(1, "a", "d1"), (2, "b", "d1"), (1, "a", "d2"), (3, "c", "d2"), (1, "z", "d3")]
    df = spark.createDataFrame(rows, "k long, v string, file_date string")
    got = sorted((r.file_date, r.k, r._old is None, r._new is None)
                 for r in snapshots.consecutive_pairs(df, ["k"]).collect())
    assert got == [("d2", 1, False, False), ("d2", 2, False, True), ("d2", 3, True, False),
                   ("d3", 1, False, False), ("d3", 3, False, True)]


def test_dominance_threshold_is_strict_and_rank_uses_rounded_means(spark):
    from paddock.plans import analysis

    # Made-up finishes: A has 50 (excluded), B 51; C and D have means 7.001 and 7.004, both 7.00 rounded.
    rows = [("A", 2000, 10)] * 50 + [("B", 2000, 9)] * 51
    rows += [("C", 2001, p) for p in [8] * 1 + [7] * 999]
    rows += [("D", 2001, p) for p in [8] * 4 + [7] * 996]
    df = spark.createDataFrame(rows, "driver_name string, race_year int, calculated_points int")
    got = {r.driver_name: r for r in analysis.dominance(df, "driver_name", 50).collect()}
    assert "A" not in got and got["B"].total_races == 51
    assert got["C"].avg_points == 7.0 and got["D"].avg_points == 7.0
    assert got["B"].ranking == 1 and got["C"].ranking == got["D"].ranking == 2


def test_standings_rank_by_points_then_wins(spark):
    from paddock.plans import marts

    # Made-up season: X and Y tie on points and Y has a win; Z and W tie on both; a nameless driver leads.
    rows = [(2020, "X", "n", 10.0, 2), (2020, "Y", "n", 6.0, 1), (2020, "Y", "n", 4.0, 3),
            (2020, "Z", "n", 4.5, 4), (2020, "W", "n", 4.5, 4), (2020, None, "n", 12.5, 1),
            (2020, "V", "n", 1.0, None)]
    df = spark.createDataFrame(rows, "race_year int, driver_name string, driver_nationality string, "
                                     "points float, position int")
    got = {r.driver_name: (r.total_points, r.wins, r.rank)
           for r in marts.driver_standings_from_mart(df).collect()}
    assert got == {None: (12.5, 1, 1), "Y": (10.0, 1, 2), "X": (10.0, 0, 3), "Z": (4.5, 0, 4),
                   "W": (4.5, 0, 4), "V": (1.0, 0, 6)}
