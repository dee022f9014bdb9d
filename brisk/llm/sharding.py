"""Even, stable placement of documents on shards.

Every shard has its own order of preference over the slots of a table whose
size is a prime number, and the shards take turns claiming the next free slot
they prefer (Maglev hashing, Eisenbud and others, 2016). Shards own equally
many slots, give or take one, and adding or removing a shard moves few
documents besides its own. A document's key hashes to a slot; the table is
small and fixed, so it is broadcast and a placement is one lookup.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brisk.llm.workspace import Workspace
from brisk.session import table_path

#: Slots in the table, a prime; at least a hundred times the number of shards.
SLOTS = 65537


def slot_owners(shards: list[str], slots: int = SLOTS) -> list[int]:
    """For every slot the position of its owner in ``shards``."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be different names, one at least and no more than there are slots")
    digests = [hashlib.sha256(name.encode()).digest() for name in shards]
    at = [int.from_bytes(d[:8], "big") % slots for d in digests]
    skip = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    owners, free = [-1] * slots, slots
    while True:
        for shard in range(len(shards)):
            while owners[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % slots
            owners[at[shard]] = shard
            free -= 1
            if not free:
                return owners


def place(df: DataFrame, shards: list[str], key: Column, slots: int = SLOTS) -> DataFrame:
    """``df`` with the ``slot`` and the ``shard`` of each row's ``key``. Equal
    keys share a shard. Columns of ``df`` with these names are replaced."""
    owners = F.split(F.lit(",".join(map(str, slot_owners(shards, slots)))), ",")
    names = F.array(*map(F.lit, shards))
    table = df.sparkSession.range(1).select(F.posexplode(owners).alias("slot", "owner"))
    table = table.select("slot", F.element_at(names, F.col("owner").cast("int") + 1).alias("shard"))
    table = Workspace(df.sparkSession, "sharding").save(table, "slots")
    rows = df.drop("shard").withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))
    return rows.join(F.broadcast(table), "slot").select(*[c for c in rows.columns if c != "slot"], "slot", "shard")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 256) -> DataFrame:
    """The shard of every document by its id; documents without an id are
    placed by their text."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    key = F.coalesce("doc_id", F.xxhash64("text"))
    placed = place(docs, [f"shard-{i:05d}" for i in range(shards)], key)
    return placed.select("doc_id", "slot", "shard", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
