"""Intermediate results written to the shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from paddock.session import new_run_dir


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and return a DataFrame that reads it back.

    Cuts the lineage like a checkpoint, but keeps the columns readable one by one.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a variant of it that ``df`` does not use yet (column names ignore case)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def squeezed(values: np.ndarray) -> bytes:
    """Compressed numbers, for arrays that are mostly 0 or small."""
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values))


def unsqueezed(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``squeezed`` was given."""
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)
