"""Going back to earlier batches, and corrections after the fact. All batches are made up for the tests."""

import pytest
from pyspark.sql import types as T

from paddock.jobs import batch as B
from paddock.jobs import history as H
from paddock.sources.catalog import Lakehouse
from paddock.sources.feeds import Feeds, dated_schema

DAYS = ["2021-01-01", "2021-01-08", "2021-01-15"]


class MadeFeeds(Feeds):
    """Feeds from lists of rows; columns that a row leaves out are null."""

    def __init__(self, spark, rows):
        super().__init__(spark, "unused")
        self.rows = rows

    def get(self, name):
        return self.spark.createDataFrame(self.rows.get(name, []), T.StructType.fromDDL(dated_schema(name)))


def result(number, race, driver, position, day, team=1):
    return {"resultId": number, "raceId": race, "driverId": driver, "constructorId": team, "position": position,
            "positionOrder": position, "points": float(26 - position), "file_date": day}


def batches():
    """Races of 2020 and 2021; the second batch corrects the first, and driver 3 is unknown before the third."""
    rows = {name: [] for name in ("circuits", "races", "constructors", "drivers")}
    for day in DAYS:
        rows["circuits"].append({"circuitId": 1, "name": "Ring", "location": "Town", "file_date": day})
        rows["races"] += [{"raceId": r, "year": 2019 + r, "round": r, "circuitId": 1, "name": f"Prix {r}", "file_date": day} for r in (1, 2)]
        rows["constructors"].append({"constructorId": 1, "name": "Team", "file_date": day})
        rows["drivers"] += [{"driverId": d, "name": {"forename": n, "surname": "Test"}, "nationality": "X", "file_date": day}
                            for d, n in ((1, "Ann"), (2, "Bo"), (3, "Cy")) if d < 3 or day == DAYS[2]]
    rows["results"] = [result(1, 1, 1, 1, DAYS[0]), result(2, 1, 2, 2, DAYS[0]), result(3, 1, 3, 3, DAYS[0]),
                       result(1, 1, 1, 12, DAYS[1]), result(4, 2, 1, 1, DAYS[1]), result(5, 2, 2, 2, DAYS[2])]
    lap = lambda n, time, day: {"raceId": 1, "driverId": 1, "lap": n, "milliseconds": time, "file_date": day}
    rows["lap_times"] = [lap(1, 80, DAYS[0]), lap(2, 81, DAYS[0]), lap(2, 79, DAYS[1]), lap(3, 1, DAYS[2]), lap(3, 2, DAYS[2])]
    quali = lambda race, day: {"qualifyId": 7, "raceId": race, "driverId": 1, "position": 1, "file_date": day}
    rows["qualifying"] = [quali(1, DAYS[0]), quali(2, DAYS[2])]
    return rows


def state(lake, audit=False):
    drop = [] if audit else sorted(B.AUDIT_COLUMNS)
    return {t: sorted(map(str, B.read_table(lake, t).drop(*drop).collect())) for t in B.ALL_TABLES}


def process(spark, rows, days=DAYS, lake=None):
    lake = lake or Lakehouse(spark).create()
    for day in days:
        B.process_batch(lake, MadeFeeds(spark, rows), day, counts=False)
    return lake


@pytest.fixture(scope="module")
def whole(spark):
    return state(process(spark, batches()))


def test_restoring_a_batch_and_going_on_again(spark, whole):
    lake = process(spark, batches(), DAYS[:2])
    before = state(lake, audit=True)
    process(spark, batches(), DAYS[2:], lake)
    after = state(lake, audit=True)
    with pytest.raises(ValueError, match="not a processed batch"):
        H.restore(lake, "2021-01-02")
    assert state(lake, audit=True) == after != before
    for _ in range(2):
        H.restore(lake, DAYS[1])
        assert state(lake, audit=True) == before and H.timeline(lake).processed() == set(DAYS[:2])
    assert B.resume_batches(lake, MadeFeeds(spark, batches()), DAYS[2])[2] == (DAYS[2], "processed")
    assert state(lake) == whole


def test_a_batch_cut_short_is_taken_back(spark, whole, monkeypatch):
    lake = process(spark, batches(), DAYS[:1])

    def stopped(*_):  # as if the machine failed while old partitions were being replaced
        lake.drop_partitions("processed", "lap_times", B.BUCKET_COLUMN, [0])
        lake.drop_partitions("presentation", "race_results", "race_year", [2020])
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(B, "refresh_standings", stopped)
        process(spark, batches(), DAYS[1:2], lake)
    again = Lakehouse(spark, root=lake.root).create().attach_existing()
    assert state(process(spark, batches(), DAYS[1:], again)) == whole


def test_a_restore_reads_only_the_partitions_that_changed(spark, monkeypatch):
    monkeypatch.setattr(B, "DEFAULT_BUCKET_WIDTH", 2)  # races 1 and 2 lie in partitions of their own
    lake = process(spark, batches(), DAYS[:2])
    before, read, newest = state(lake, audit=True), {}, H.newest
    process(spark, batches(), DAYS[2:], lake)

    def watched(changes, keys):
        if keys == H.STORED["results"].keys:
            read["races"] = {r.race_id for r in changes.select("race_id").collect()}
        return newest(changes, keys)

    monkeypatch.setattr(H, "newest", watched)
    H.restore(lake, DAYS[1])
    assert state(lake, audit=True) == before and read["races"] == {2}
