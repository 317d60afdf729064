"""Batches delivered as dated folders of files. All rows are made up for the tests."""

import json

import pytest

from paddock.jobs import batch as B
from paddock.jobs import runs
from paddock.sources.catalog import Lakehouse
from paddock.sources.feeds import FEED_NAMES
from paddock.streaming.feeds import stream_fact, stream_standings

DAYS = ["2021-01-01", "2021-01-08"]
SNAPSHOTS = ["circuits", "races", "constructors", "drivers"]


def files(day):
    """One batch: driver 1 wins race 1; a week later driver 2 is given that win."""
    winner = 1 if day == DAYS[0] else 2
    person = lambda i, name: {"driverId": i, "name": {"forename": name, "surname": "Test"}, "nationality": "X"}
    result = lambda i: {"resultId": i, "raceId": 1, "driverId": i, "constructorId": 1, "position": 1 if i == winner else 2,
                        "positionOrder": 1 if i == winner else 2, "points": 25.0 if i == winner else 18.0}
    lines = lambda rows: "\n".join(map(json.dumps, rows))
    return {
        "circuits": "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n1,c,Ring,Town,Land,1.5,2.5,3,u",
        "races": "raceId,year,round,circuitId,name,date,time,url\n1,2021,1,1,Prix,2021-01-01,12:00:00,u",
        "constructors": lines([{"constructorId": 1, "name": "Team", "nationality": "X"}]),
        "drivers": lines([person(1, "Ann"), person(2, "Bo")]),
        "results": lines([result(1), result(2)]),
        "pit_stops": json.dumps([{"raceId": 1, "driverId": 1, "stop": "1", "lap": 9, "milliseconds": 20000}], indent=1),
        "lap_times": "1,1,1,1,1:20.000,80000\n1,2,1,2,1:21.000,81000",
        "qualifying": json.dumps([{"qualifyId": 7, "raceId": 1, "driverId": 1, "position": p} for p in (1, 2)], indent=1),
    }


def deliver(folder, day, names):
    for name in names:
        target = folder / name / f"file_date={day}"
        target.mkdir(parents=True)
        (target / "part").write_text(files(day)[name])


def standings(lake):
    return sorted((r.driver_name, r.total_points, r.wins) for r in B.read_table(lake, "driver_standings").collect())


@pytest.fixture
def delivered(tmp_path):
    for day in DAYS:
        deliver(tmp_path / "files", day, FEED_NAMES)
    return str(tmp_path / "files")


def test_results_wait_for_their_snapshots(spark, tmp_path):
    lake, landing, checkpoint = Lakehouse(spark).create(), tmp_path / "landing", str(tmp_path / "checkpoint")
    run = lambda: stream_standings(spark, lake, str(landing), checkpoint)
    deliver(landing, DAYS[0], [*SNAPSHOTS, "results"])
    deliver(landing, DAYS[1], ["results", "races", "circuits"])
    run()
    assert standings(lake) == [("Ann Test", 25.0, 1), ("Bo Test", 18.0, 0)]
    deliver(landing, DAYS[1], ["drivers", "constructors"])
    run()
    assert standings(lake) == [("Ann Test", 18.0, 0), ("Bo Test", 25.0, 1)]


def test_a_restarted_stream_takes_each_batch_once(spark, tmp_path):
    lake, landing = Lakehouse(spark).create(), tmp_path / "landing"
    for day in DAYS:
        deliver(landing, day, ["lap_times"])
        stream_fact(spark, lake, str(landing), "lap_times", str(tmp_path / "checkpoint"))
    assert B.read_table(lake, "lap_times").count() == 2


def test_arrived_files_are_parsed_once_for_all_their_batches(spark, tmp_path, monkeypatch):
    for day in DAYS:
        deliver(tmp_path / "landing", day, ["lap_times"])
    lake, load, sources = Lakehouse(spark).create(), B.ingest_fact_rows, []

    def watched(lake, name, feed, *more):
        sources.extend(feed.inputFiles())
        return load(lake, name, feed, *more)

    monkeypatch.setattr(B, "ingest_fact_rows", watched)
    stream_fact(spark, lake, str(tmp_path / "landing"), "lap_times", str(tmp_path / "checkpoint"))
    assert sources and all(path.endswith(".parquet") for path in sources)
    assert B.read_table(lake, "lap_times").count() == 2
