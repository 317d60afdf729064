"""Place rows on shards with a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table. The shards take
turns, and each claims the first slot of its order that is still free, until the table is full. All
shards so get the same number of slots within one, and when a shard joins or leaves, few slots change
hands. The table depends on the shards alone and is small whatever the data; rows are placed by a
broadcast join on their slot, without a shuffle.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.store import free_name

SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The position in ``shards`` of the owner of each slot.

    ``slots`` must be prime, so that every step size visits all slots, and is best a hundred times the
    number of shards or more. Names must be distinct. No shards or too many for the table: ValueError.
    """
    if not 0 < len(set(shards)) == len(shards) <= slots:
        raise ValueError("shards must have distinct names, one at least and no more than there are slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    next_slot = [int.from_bytes(d[:8], "big") % slots for d in digests]
    step = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owner = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[next_slot[shard]] >= 0:
            next_slot[shard] = (next_slot[shard] + step[shard]) % slots
        owner[next_slot[shard]] = shard
    return owner


def lookup_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The filled table as rows (slot int, shard string)."""
    names = F.from_json(F.lit(json.dumps(shards)), "array<string>")
    owners = F.from_json(F.lit(json.dumps(fill_table(shards, slots))), "array<int>")
    return (spark.range(1).select(names.alias("names"), F.posexplode(owners).alias("slot", "owner"))
            .select("slot", F.element_at("names", F.col("owner") + 1).alias("shard")))


def place(df: DataFrame, key: Column, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``df`` with the columns ``slot`` and ``shard`` of each row's key.

    Equal keys share a shard and a null key is a key like any other. Repeated rows stay repeated, an
    empty table stays empty, and columns of ``df`` named ``slot`` or ``shard`` keep their names: the
    new ones then start with an underscore.
    """
    slot, shard = free_name(df, "slot"), free_name(df, "shard")
    table = lookup_table(df.sparkSession, shards, slots).toDF(slot, shard)
    hashed = F.pmod(F.xxhash64(key.cast("string")), F.lit(slots)).cast("int")
    return df.withColumn(slot, hashed).join(F.broadcast(table), slot).select(*df.columns, slot, shard)


def document_shards(spark: SparkSession, sf_dir: str, shards: int = 64) -> DataFrame:
    """The training shard of every document, by its id: even shards although one source dominates."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source")
    return place(docs, F.col("doc_id"), [f"shard-{k:05d}" for k in range(shards)])
