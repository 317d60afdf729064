"""Command line: run a batch job or a report against a folder of feed tables.

    python -m paddock process  --data /feeds --date 2021-12-12 --root /shared/lakehouse
    python -m paddock resume   --data /feeds --root /shared/lakehouse
    python -m paddock rebuild  --data /feeds --root /shared/lakehouse
    python -m paddock report   --data /feeds --name driver_standings [--out /path/out.parquet]
    python -m paddock report   --data /feeds --name driver_standings --root /shared/lakehouse

``--files`` says that ``--data`` holds dated folders of delivered files instead of Parquet tables. With
``--root``, reports over the marts read the stored ones.
``--root`` names the lakehouse folder (it must be reachable by every executor);
rerunning with the same root and ``--suffix`` continues with the same tables.
"""

from __future__ import annotations

import argparse

from paddock.jobs import batch as B
from paddock.plans import analysis, lookups, marts, reports
from paddock.session import build_session
from paddock.sources.catalog import Lakehouse
from paddock.sources.feeds import DEFAULT_SOURCE, Feeds
from paddock.sources.files import DeliveredFeeds

REPORTS = {
    "race_results": marts.race_results,
    "driver_standings": marts.driver_standings,
    "constructor_standings": marts.constructor_standings,
    "calculated_race_results": marts.calculated_race_results,
    "dominant_drivers_by_year": analysis.dominant_drivers_by_year,
    "dominant_teams_by_year": analysis.dominant_teams_by_year,
    "top_drivers_with_ties": analysis.top_drivers_with_ties,
    "driver_points_2020": analysis.driver_points_2020,
    "driver_season_rank": analysis.driver_season_rank,
    "race_results_2020_counts": analysis.race_results_2020_counts,
    "driver_career_summary": reports.driver_career_summary,
    "constructor_career_summary": reports.constructor_career_summary,
    "fastest_lap_per_race": reports.fastest_lap_per_race,
    "circuit_lap_records": reports.circuit_lap_records,
    "lap_summary_by_driver": reports.lap_summary_by_driver,
    "pit_stop_summary": reports.pit_stop_summary,
    "feed_key_counts": reports.feed_key_counts,
    "feed_duplicate_keys": reports.feed_duplicate_keys,
    "quarantine_report": reports.quarantine_report,
    "qualifying_to_grid": reports.qualifying_to_grid,
    "driver_snapshot_changes": reports.driver_snapshot_changes,
    "race_date_changes": reports.race_date_changes,
    "approx_drivers_per_season": lookups.approx_drivers_per_season,
    "approx_lap_quantiles": lookups.approx_lap_quantiles,
}


STORED_REPORTS = {"dominant_drivers_by_year", "dominant_teams_by_year", "driver_points_2020", "driver_season_rank",
                  "race_results_2020_counts", "top_drivers_with_ties"}


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="paddock")
    parser.add_argument("command", choices=["process", "resume", "rebuild", "report"])
    parser.add_argument("--data", required=True, help="folder holding <feed>.parquet tables")
    parser.add_argument("--files", action="store_true", help="--data holds <feed>/file_date=<date>/ folders of files")
    parser.add_argument("--date", help="batch date (process: required; resume: last date to catch up to)")
    parser.add_argument("--root", help="lakehouse folder for written tables")
    parser.add_argument("--suffix", default="main", help="database name suffix of the lakehouse")
    parser.add_argument("--source", default=DEFAULT_SOURCE, help="data source label recorded on every row")
    parser.add_argument("--name", choices=sorted(REPORTS), help="report to run")
    parser.add_argument("--out", help="write the report to this Parquet path instead of printing it")
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    args = parser.parse_args(argv)
    if args.files and args.command == "report":
        parser.error("reports read Parquet tables, not delivered files")
    if args.command == "process" and not args.date:
        parser.error("process needs --date")

    spark = build_session(args.master)
    feeds = (DeliveredFeeds if args.files else Feeds)(spark, args.data)
    if args.command == "report":
        if args.root and args.name in [*B.MART_TABLES, *STORED_REPORTS]:
            lake = Lakehouse(spark, root=args.root, suffix=args.suffix).create().attach_existing()
            df = (B.read_table(lake, args.name) if args.name in B.MART_TABLES
                  else REPORTS[args.name](spark, args.data, lake=lake))
        else:
            df = REPORTS[args.name](spark, args.data)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(50, truncate=False)
        return
    if args.command == "rebuild" and args.root and _exists(spark, args.root):
        parser.error("rebuild writes a new lakehouse: --root must not exist yet")
    lake = Lakehouse(spark, root=args.root, suffix=args.suffix).create().attach_existing()
    if args.command == "process":
        counts = B.process_batch(lake, feeds, args.date, args.source)
        for table, rows in counts:
            print(f"{table}\t{rows}")
    elif args.command == "resume":
        for day, action in B.resume_batches(lake, feeds, args.date or feeds.latest_date(), args.source):
            print(f"{day}\t{action}")
    else:
        for table, rows in B.rebuild_layers(lake, feeds, args.source):
            print(f"{table}\t{rows}")


if __name__ == "__main__":
    main()
