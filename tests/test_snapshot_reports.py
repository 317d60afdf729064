"""Snapshot diff reports on small made-up feed tables written to a temporary folder."""

import datetime as dt
from paddock.sources.feeds import FEED_SCHEMAS


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, FEED_SCHEMAS[name] + ", file_date STRING") \
        .write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_ingest_races_keeps_rows_with_unusable_start_times(spark, tmp_path):
    from paddock.jobs import runs

    folder = str(tmp_path)
    # Made-up calendar rows: one clock time, then \N, empty text, an impossible hour and a missing date.
    rows = [(1, 2021, 1, 5, "A GP", dt.date(2021, 4, 4), "13:00:00", "u", "2021-01-01"),
            (2, 2021, 2, 5, "B GP", dt.date(2021, 4, 11), "\\N", "u", "2021-01-01"),
            (3, 2021, 3, 5, "C GP", dt.date(2021, 4, 18), "", "u", "2021-01-01"),
            (4, 2021, 4, 5, "D GP", dt.date(2021, 4, 25), "25:00:00", "u", "2021-01-01"),
            (5, 2021, 5, 5, "E GP", None, "13:00:00", "u", "2021-01-01"),
            (5, 2021, 5, 5, "E GP", None, "13:00:00", "u", "2021-01-01")]
    _write(spark, folder, "races", rows)
    got = {r.race_id: (r.time, r.race_timestamp) for r in runs.ingest_races(spark, folder).collect()}
    assert got[1] == ("13:00:00", dt.datetime(2021, 4, 4, 13, 0))
    assert {k: v[1] for k, v in got.items() if k != 1} == {2: None, 3: None, 4: None, 5: None}
    assert got[2][0] == "\\N" and got[3][0] == ""


def test_ingest_fails_on_two_different_rows_for_one_id(spark, tmp_path):
    import pytest

    from paddock.jobs import runs

    folder = str(tmp_path)
    # Made-up snapshot with two different rows for circuit 9.
    rows = [(9, "x", "X", "Here", "C", 1.0, 2.0, 10, "u", "2021-01-01"),
            (9, "x", "X", "There", "C", 1.0, 2.0, 10, "u", "2021-01-01")]
    _write(spark, folder, "circuits", rows)
    with pytest.raises(Exception, match="two different rows"):
        runs.ingest_circuits(spark, folder).collect()
