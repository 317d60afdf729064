"""Continuous ingestion: batch folders arriving in a landing area drive the per-batch jobs.

A feed's landing folder receives one sub-folder per batch (``file_date=<date>``),
each arriving whole.  A Structured Streaming file source tracks which files were
consumed in its checkpoint; ``foreachBatch`` applies the batches of each
micro-batch in date order with the same idempotent jobs as the batch pipeline,
so a stop at any moment followed by a restart neither loses nor double-applies
a batch: an unfinished micro-batch is simply run again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.jobs import batch as B
from paddock.sources.catalog import Lakehouse, partition_values
from paddock.sources.feeds import DEFAULT_SOURCE, REFERENCE_FEEDS
from paddock.sources.files import scan_deliveries

STANDINGS_DAYS = "standings_days"


def run_stream(spark: SparkSession, landing: str, feed: str, checkpoint: str, handle) -> None:
    """Hand every micro-batch available now to ``handle``, then stop; progress lives in ``checkpoint``."""
    query = (scan_deliveries(spark, landing, feed, streaming=True).writeStream
             .foreachBatch(lambda micro, _: handle(micro)).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_fact(spark: SparkSession, lake: Lakehouse, landing: str, feed: str, checkpoint: str,
                source: str = DEFAULT_SOURCE) -> None:
    """Upsert every arriving batch of a fact feed (dedupe or quarantine included)."""

    def handle(micro: DataFrame) -> None:
        with lake.scratch():
            rows = lake.stage(micro)  # the arrived files are parsed once, not for every batch in them
            for day in partition_values(rows, "file_date"):
                B.ingest_fact_rows(lake, feed, rows, day, source)

    run_stream(spark, landing, feed, checkpoint, handle)


def _days(lake: Lakehouse, table: str) -> set[str]:
    return set(partition_values(lake.read("processed", table), "file_date")) if lake.exists("processed", table) else set()


def stream_standings(spark: SparkSession, lake: Lakehouse, landing: str, checkpoint: str,
                     source: str = DEFAULT_SOURCE) -> None:
    """Keep the race-results mart and the driver standings current as results and snapshots arrive.

    All five feeds are streams, each with its own checkpoint; their rows are kept in ``<feed>_landed``
    tables. Result batches are then applied in date order. One whose four snapshots have not all landed
    waits, and so do later ones, until a run finds them. A snapshot without rows counts as not landed.
    """
    for feed in ["results", *REFERENCE_FEEDS]:
        if lake.path_exists(os.path.join(landing, feed)):
            run_stream(spark, landing, feed, os.path.join(checkpoint, feed),
                       lambda micro, table=f"{feed}_landed": lake.overwrite_partitions("processed", table, micro, "file_date"))
    ready = set.intersection(*(_days(lake, f"{name}_landed") for name in REFERENCE_FEEDS))
    for day in sorted(_days(lake, "results_landed") - _days(lake, STANDINGS_DAYS)):
        if day not in ready:
            break
        with lake.scratch():
            for name in REFERENCE_FEEDS:
                B.ingest_reference_rows(lake, name, lake.read("processed", f"{name}_landed"), day, source)
            B.ingest_fact_rows(lake, "results", lake.read("processed", "results_landed"), day, source)
            B.refresh_standings(lake, day, B.refresh_race_results(lake, day))
        lake.append("processed", STANDINGS_DAYS, spark.range(1).select(F.lit(day).alias("file_date")))
