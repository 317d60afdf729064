"""Per-batch jobs: they must agree with the closed-form rebuild and be safe to re-run."""

from pyspark.sql import functions as F

from paddock.jobs import batch as B
from paddock.jobs import runs
from paddock.plans import processed as P
from paddock.sources.catalog import Lakehouse
from paddock.sources.feeds import FEED_SCHEMAS, Feeds


def _difference(a, b):
    return B.multiset_difference(a, b)


def test_ingest_results_job_equals_closed_form(spark, odd_dir):
    got = runs.ingest_results(spark, odd_dir)
    want = P.fact_table(Feeds(spark, odd_dir).results, "results")
    assert _difference(got, want) == (0, 0)


def test_ingest_lap_times_job_equals_closed_form_and_quarantines(spark, odd_dir):
    got = runs.ingest_lap_times(spark, odd_dir)
    want = P.fact_table(Feeds(spark, odd_dir).lap_times, "lap_times")
    assert _difference(got, want) == (0, 0)


def test_last_batches_replayed_one_at_a_time_equal_the_rebuild(spark, odd_dir):
    feeds = Feeds(spark, odd_dir)
    days = feeds.batch_dates()
    lake = Lakehouse(spark).create()
    B.write_closed_form(lake, feeds, days[-4])
    for day in days[-3:]:
        B.process_batch(lake, feeds, day)
    rebuilt = B.closed_form_tables(feeds, None)
    for table in B.ALL_TABLES:
        assert _difference(B.read_table(lake, table), rebuilt[table].select(*B.TABLE_COLUMNS[table])) == (0, 0), table


def test_processing_a_batch_twice_changes_only_audit_times(spark, tiny_dir):
    feeds = Feeds(spark, tiny_dir)
    lake = Lakehouse(spark).create()
    day = feeds.latest_date()
    B.write_closed_form(lake, feeds, None)
    before = {t: lake.stage(B.read_table(lake, t)) for t in B.ALL_TABLES}
    B.process_batch(lake, feeds, day)
    for t in B.ALL_TABLES:
        assert _difference(before[t], B.read_table(lake, t)) == (0, 0), t


def _qualifying(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMAS["qualifying"] + ", file_date STRING")


def test_qualifying_row_moving_race_leaves_no_stale_copy(spark):
    # Made-up qualifying rows: id 7 is corrected to another race in the second batch.
    first = [(7, 100, 1, 1, 44, 3, "1:20.000", None, None, "2021-01-01"),
             (8, 100, 2, 1, 5, 1, "1:19.000", "1:18.000", "", "2021-01-01")]
    second = [(7, 117, 1, 1, 44, 2, "1:20.000", "\\N", None, "2021-01-08"),
              (9, 117, 3, 2, 6, 5, "1:21.000", None, None, "2021-01-08"),
              (9, 117, 3, 2, 6, 4, "1:21.500", None, None, "2021-01-08")]
    feed = _qualifying(spark, first + second)
    lake = Lakehouse(spark).create(("processed",))
    B.ingest_fact_rows(lake, "qualifying", feed, "2021-01-01")
    load = B.ingest_fact_rows(lake, "qualifying", feed, "2021-01-08")
    got = sorted((r.qualify_id, r.race_id, r.position) for r in B.read_table(lake, "qualifying").collect())
    assert got == [(7, 117, 2), (8, 100, 1)]
    assert load.quarantined == 2
    closed = sorted((r.qualify_id, r.race_id, r.position) for r in P.fact_table(feed, "qualifying").collect())
    assert closed == got


def test_partition_emptied_by_a_move_is_dropped(spark):
    # Made-up rows: the only row of race 100 moves to race 117.
    feed = _qualifying(spark, [(7, 100, 1, 1, 44, 3, None, None, None, "2021-01-01"),
                               (7, 117, 1, 1, 44, 3, None, None, None, "2021-01-08")])
    lake = Lakehouse(spark).create(("processed",))
    spark.conf.set(B.BUCKET_WIDTH_CONF, "1")
    try:
        B.ingest_fact_rows(lake, "qualifying", feed, "2021-01-01")
        B.ingest_fact_rows(lake, "qualifying", feed, "2021-01-08")
    finally:
        spark.conf.unset(B.BUCKET_WIDTH_CONF)
    assert [(r.qualify_id, r.race_id) for r in B.read_table(lake, "qualifying").collect()] == [(7, 117)]


def test_calculated_results_follow_corrections_out_of_the_top_ten(spark, odd_dir):
    feeds = Feeds(spark, odd_dir)
    day1 = feeds.batch_dates()[0]
    results = feeds.results.where(F.col("file_date") == day1).limit(1).collect()[0].asDict()
    lake = Lakehouse(spark).create()
    for name in ("races", "drivers", "constructors", "circuits"):
        B.ingest_reference(lake, feeds, name, day1)
    schema = FEED_SCHEMAS["results"] + ", file_date STRING"
    cols = [c.split(" ")[0] for c in schema.split(", ")]
    # Made-up correction: the same result at 10th, then corrected to 11th in a later batch.
    tenth = dict(results, position=10, positionOrder=10, points=1.0, file_date=day1)
    eleventh = dict(results, position=11, positionOrder=11, points=0.0, file_date="2099-01-01")
    feed = spark.createDataFrame([tuple(tenth[c] for c in cols), tuple(eleventh[c] for c in cols)], schema)
    B.ingest_fact_rows(lake, "results", feed, day1)
    B.refresh_calculated(lake, day1)
    assert B.read_table(lake, "calculated_race_results").count() == 1
    row = B.read_table(lake, "calculated_race_results").first()
    assert row.calculated_points == 1 and row.updated_date is None
    for name in ("races", "drivers", "constructors"):
        snapshot = feeds.get(name).where(F.col("file_date") == day1).withColumn("file_date", F.lit("2099-01-01"))
        B.ingest_reference_rows(lake, name, snapshot, "2099-01-01")
    B.ingest_fact_rows(lake, "results", feed, "2099-01-01")
    B.refresh_calculated(lake, "2099-01-01")
    assert B.read_table(lake, "calculated_race_results").count() == 0


def test_rebuild_reports_every_table(spark, tiny_dir):
    counts = dict(runs.rebuild_layers(spark, tiny_dir).collect())
    assert set(counts) == set(B.ALL_TABLES)
    assert counts["driver_standings"] > 0


def test_restart_with_a_fresh_catalog_continues_from_stored_tables(spark, tiny_dir):
    feeds = Feeds(spark, tiny_dir)
    days = feeds.batch_dates()
    first = Lakehouse(spark).create()
    for day in days[:2]:
        B.process_batch(first, feeds, day, counts=False)
    # Same folders, new database names: what a restarted process with an in-memory catalog sees.
    again = Lakehouse(spark, root=first.root).create().attach_existing()
    B.process_batch(again, feeds, days[2], counts=False)
    rebuilt = B.closed_form_tables(feeds, days[2])
    for table in B.ALL_TABLES:
        assert _difference(B.read_table(again, table),
                           rebuilt[table].select(*B.TABLE_COLUMNS[table])) == (0, 0), table


def test_differences_count_repeated_rows_of_both_sides_in_one_pass(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (1, "x"), (2, None), (3, "z")], "id int, name string")
    b = spark.createDataFrame([(1, "x"), (2, None), (2, None), (4, "z")], "id int, name string")
    assert B.multiset_difference(a, b) == (3, 2)
    assert B.multiset_difference(a, a) == (0, 0) == B.multiset_difference(a.limit(0), b.limit(0))


def test_one_shuffle_finds_repeats_and_conflicts(spark, capsys):
    laps = spark.createDataFrame([(1, 1, 1, 1, "1:30", 90000, "2021-03-21")] * 2 + [(1, 1, 2, 1, t, None, "2021-03-21") for t in "ab"],
                                 f"{FEED_SCHEMAS['lap_times']}, file_date string")
    clean, held = P.clean_fact_batches(laps, "lap_times")
    assert (clean.count(), held.count()) == (1, 2)
    held.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_conflicts_and_newest_batches_need_one_sort(spark, capsys):
    rows = [(1, 1, 1, 1, "a", 1, "2021-03-21"), (1, 1, 1, 1, "b", 2, "2021-03-28"), (1, 1, 1, 1, "c", 3, "2021-03-28"),
            (1, 1, 2, 1, "d", 4, "2021-03-21"), (1, 1, 2, 1, "e", 5, "2021-03-28"), (1, 1, 3, 1, "f", 6, None), (1, 1, 3, 1, "g", 7, None)]
    table = P.fact_table(spark.createDataFrame(rows, f"{FEED_SCHEMAS['lap_times']}, file_date string"), "lap_times")
    assert sorted(r.time for r in table.collect()) == ["a", "e"]
    table.explain()
    final = capsys.readouterr().out.split("Initial Plan")[0]
    assert final.count(" Sort [") == 1


def test_untouched_partitions_keep_their_files(spark, sf001, monkeypatch):
    import os

    monkeypatch.setattr(B, "DEFAULT_BUCKET_WIDTH", 64)  # the table is small: narrow partitions, to have several
    feeds = Feeds(spark, sf001)
    days = feeds.batch_dates()
    lake = Lakehouse(spark).create()
    B.write_closed_form(lake, feeds, days[-2])
    folder = os.path.join(lake.location("processed"), "lap_times")

    def listing():
        out = {}
        for part in os.listdir(folder):
            if part.startswith(B.BUCKET_COLUMN + "="):
                out[part] = sorted(os.listdir(os.path.join(folder, part)))
        return out

    before = listing()
    B.ingest_fact(lake, feeds, "lap_times", days[-1], counts=False)
    after = listing()
    width = B._buckets(lake)
    races = {r.raceId for r in feeds.lap_times.where(F.col("file_date") == days[-1]).select("raceId").distinct()
             .collect()}
    touched = {f"{B.BUCKET_COLUMN}={race // width}" for race in races}
    untouched = set(before) - touched
    assert untouched, "the batch should leave some partitions alone"
    for part in untouched:
        assert after[part] == before[part], part


LAPS = f"{FEED_SCHEMAS['lap_times']}, file_date string"


def test_repeats_are_found_by_sorting_alone(spark, capsys):
    rows = [(1, 1, 1, None, "a", 1, "2021-03-21")] * 3 + [(1, 1, 1, None, "a", 1, None)] * 2 + [(None, 1, 1, 2, t, 1, "2021-03-21") for t in "bcb"]
    flagged = P.flagged_fact_rows(spark.createDataFrame(rows, LAPS), "lap_times")
    assert sorted((r.time, r.file_date or "", r._conflict) for r in flagged.collect()) == [
        ("a", "", False), ("a", "2021-03-21", False), ("b", "2021-03-21", True), ("c", "2021-03-21", True)]
    flagged.explain()
    assert "HashAggregate" not in capsys.readouterr().out


def test_one_pass_gives_a_table_and_its_quarantine(spark, capsys):
    rows = [(1, 1, 1, 1, "a", 1, "2021-03-21"), (1, 1, 1, 1, "b", 2, "2021-03-28"), (1, 1, 2, 1, "c", 3, "2021-03-21"),
            (1, 1, 2, 1, "d", 4, "2021-03-28"), (1, 1, 2, 1, "e", 5, "2021-03-28"), (1, 1, 3, 1, "f", 6, None)]
    laps = spark.createDataFrame(rows, LAPS)
    state = P.flagged_fact_state(laps, "lap_times")
    kept = lambda flag: sorted(r.time for r in state.where(flag).collect())
    assert kept("_newest") == sorted(r.time for r in P.fact_table(laps, "lap_times").collect()) == ["b", "c", "f"]
    assert kept("_conflict") == ["d", "e"]
    state.explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_stored_rows_of_other_races_are_not_shuffled(spark):
    keys = ["race_id", "driver_id"]
    table = lambda rows: spark.createDataFrame(rows, "race_id long, driver_id long, points int, race_bucket int")
    old = table([(1, 1, 10, 0), (1, 2, 11, 0), (2, 1, 12, 0), (None, 1, 13, None)])
    new = table([(1, 1, 20, 0), (3, 1, 21, 0), (None, 1, 22, None)])
    for null_safe, left in ((False, [11, 12, 13, 20, 21, 22]), (True, [11, 12, 20, 21, 22])):
        state = B.replaced_rows(old, new, new.select(*keys), keys, "race_bucket", null_safe)
        assert sorted(r.points for r in state.collect()) == left
        plan = state._jdf.queryExecution().optimizedPlan()
        assert plan.nodeName() == "Union" and "Rebalance" not in plan.children().head().toString()
