"""The three storage layers (raw, processed, presentation) as catalog databases of Parquet tables.

Every layer is a database with its own location under one root folder, so
managed tables live under that root and dropping a database removes its files.
The rows of an overwrite are complete before old ones go, so a plan may read what it
replaces and a failed plan changes nothing.  Overwrites that were cut short are taken
back from the record in :mod:`paddock.jobs.history`.
"""

from __future__ import annotations

import os
import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.session import checkpoint_root, new_run_dir, run_suffix

LAYERS = ("raw", "processed", "presentation")


class Lakehouse:
    """Names, locations and write helpers for one set of layers."""

    def __init__(self, spark: SparkSession, root: str | None = None, suffix: str | None = None):
        self.spark = spark
        checkpoint_root(spark)
        self.root = root or new_run_dir(spark, "lakehouse")
        self.suffix = suffix or run_suffix()
        self.run: tuple[str, str] | None = None  # the load under way, as (name, batch)
        self._staged: list[str] = []

    # -- names
    def db(self, layer: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer}")
        return f"f1_{layer}_{self.suffix}"

    def table(self, layer: str, name: str) -> str:
        return f"{self.db(layer)}.{name}"

    def location(self, layer: str) -> str:
        return os.path.join(self.root, layer)

    # -- databases
    def create(self, layers=LAYERS) -> "Lakehouse":
        for layer in layers:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.db(layer)} LOCATION '{self.location(layer)}'")
        return self

    def attach_existing(self, layers=LAYERS) -> "Lakehouse":
        """Register tables already stored under the root (after a restart with a non-persistent catalog).

        Every table folder of each layer is declared at its location with the
        schema and partitions found in its files.  Tables the catalog already
        knows are left as they are.
        """
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for layer in layers:
            base = jvm.org.apache.hadoop.fs.Path(self.location(layer))
            fs = base.getFileSystem(conf)
            if not fs.exists(base):
                continue
            for status in fs.listStatus(base):
                name = status.getPath().getName()
                if not status.isDirectory() or name.startswith(("_", ".")) or self.exists(layer, name):
                    continue
                location = status.getPath().toString()
                # Batch-date partitions are text; let only other partition columns be typed from their values.
                text_partitions = any(c.getPath().getName().startswith("file_date=")
                                      for c in fs.listStatus(status.getPath()))
                previous = self.spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
                self.spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled",
                                    "false" if text_partitions else "true")
                try:
                    self.spark.sql(f"CREATE TABLE {self.table(layer, name)} USING parquet LOCATION '{location}'")
                except AnalysisException:
                    # A folder without data files holds an empty table: the next write recreates it.
                    continue
                finally:
                    self.spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", previous)
                if self._is_partitioned(layer, name):
                    self.spark.sql(f"ALTER TABLE {self.table(layer, name)} RECOVER PARTITIONS")
        return self

    def _is_partitioned(self, layer: str, name: str) -> bool:
        rows = self.spark.sql(f"DESCRIBE TABLE {self.table(layer, name)}").collect()
        return any(r.col_name == "# Partition Information" for r in rows)

    def drop(self, layers=LAYERS) -> None:
        for layer in layers:
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.db(layer)} CASCADE")

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(self.table(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table(layer, name))

    # -- writes
    def replace(self, layer: str, name: str, df: DataFrame, partition_by: str | None = None,
                reads_itself: bool = False, complete: bool = False) -> None:
        """Create or fully replace a table.

        A new table is created as a managed table; an existing one (managed, or
        re-attached after a restart) keeps its definition and has all its rows
        replaced, once the new ones are complete.  ``reads_itself`` says that the
        plan reads files of the folder the table will lie in, ``complete`` that the
        rows are stored elsewhere already, grouped as they shall be written.
        """
        full = self.table(layer, name)
        if self.exists(layer, name):
            mode = "static" if self._is_partitioned(layer, name) else "dynamic"  # without partitions they do the same
            self._insert(layer, name, df if complete else self.stage(df), partition_by, mode)
            return
        if reads_itself:
            df = self.stage(df)
        if partition_by and not complete:
            df = clustered_for_write(df, partition_by)
        writer = df.write.mode("overwrite").format("parquet")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        folder = os.path.join(self.location(layer), name)
        if self.path_exists(folder):
            # The folder is left from an earlier run with an empty table: declare the table there.
            writer = writer.option("path", folder)
        writer.saveAsTable(full)

    def _insert(self, layer: str, name: str, df: DataFrame, partition_by: str | None, mode: str) -> None:
        """Overwrite rows of a stored table (``mode`` static: all, dynamic: the partitions in ``df``)."""
        full = self.table(layer, name)
        rows = df.select(*self.spark.table(full).columns)
        previous = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        try:
            (clustered_for_write(rows, partition_by) if partition_by else rows).write.insertInto(full, overwrite=True)
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)

    def _fs(self, path: str):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def path_exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return fs.exists(p)

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` under the lakehouse root and return a DataFrame reading it back."""
        path = os.path.join(self.root, "_staging", uuid.uuid4().hex)
        df.write.parquet(path)
        self._staged.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    @contextmanager
    def scratch(self):
        """Remove what is staged inside the ``with`` block when the block ends."""
        before = len(self._staged)
        try:
            yield
        finally:
            for path in self._staged[before:]:
                fs, p = self._fs(path)
                fs.delete(p, True)
            del self._staged[before:]

    def overwrite_partitions(self, layer: str, name: str, df: DataFrame, partition_col: str,
                             drop_values: list | tuple = (), grouped: bool = False) -> None:
        """Replace only the partitions present in ``df`` (creating the table if missing).

        Spark moves the new partitions into place once all are written, so ``df`` may
        read the partitions it replaces.  Partitions in
        ``drop_values`` (rewritten to no rows, which a dynamic overwrite would
        leave untouched) are dropped afterwards.  Columns follow the stored
        order, where the partition column comes last.  ``grouped`` says that the
        rows of a partition lie in few tasks already.
        """
        if not self.exists(layer, name):
            self.replace(layer, name, df, partition_by=partition_col, complete=grouped)
            return
        self._insert(layer, name, df, None if grouped else partition_col, "dynamic")
        if drop_values:
            self.drop_partitions(layer, name, partition_col, list(drop_values))

    def drop_partition(self, layer: str, name: str, partition_col: str, value) -> None:
        self.drop_partitions(layer, name, partition_col, [value])

    def drop_partitions(self, layer: str, name: str, partition_col: str, values: list, chunk: int = 500) -> None:
        """Drop the listed partitions (Spark removes their files), several per statement."""
        for i in range(0, len(values), chunk):
            specs = ", ".join(f"PARTITION ({partition_col} = {_literal(v)})" for v in values[i:i + chunk])
            self.spark.sql(f"ALTER TABLE {self.table(layer, name)} DROP IF EXISTS {specs}")

    def append(self, layer: str, name: str, df: DataFrame) -> None:
        full = self.table(layer, name)
        if not self.exists(layer, name):
            df.write.mode("overwrite").format("parquet").saveAsTable(full)
        else:
            df.select(*self.spark.table(full).columns).write.insertInto(full)

    def row_count(self, layer: str, name: str) -> int:
        if not self.exists(layer, name):
            return 0
        return self.read(layer, name).count()


def clustered_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Cluster rows by the partition column before a partitioned write.

    A rebalance hint: adaptive execution groups each partition value into few
    tasks (few files per partition) and splits any value too large for one task.
    """
    return df.hint("rebalance", partition_col)


def dealt_for_write(df: DataFrame, partition_col: str) -> DataFrame:
    """Deal the values of a partition column over all tasks of a shuffle, each value to one task.

    For partitions so many and small that their number, not their size, sets how long a write takes.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), partition_col)


def in_values(column: str, values: list) -> Column:
    """Whether a column has one of ``values``, which may include None."""
    found = F.col(column).isin([v for v in values if v is not None])
    return found | F.col(column).isNull() if None in values else found


def _literal(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def partition_values(df: DataFrame, column: str) -> list:
    """Distinct values of a partition column (a bounded list, the only data collected to the driver)."""
    return sorted((r[0] for r in df.select(column).distinct().collect()), key=lambda v: (v is None, v))
