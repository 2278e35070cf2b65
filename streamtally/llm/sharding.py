"""Dealing documents out to shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose size
is a prime. The shards take turns, each claiming its next free slot, until the
table is full; so their numbers of slots differ by one at most. A document goes to
the shard at the slot of its hashed id. When a shard is added or removed, few of
the other slots change hands, so most documents stay where they are.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamtally.session import new_run_folder

SLOTS = 65537


def slot_table(shards: list[str], slots: int = SLOTS) -> list[str]:
    """The shard of every slot. ``slots`` must be a prime over the number of shards."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shards must be named, each once")
    place = [xxhash.xxh64_intdigest(s, 1) % slots for s in shards]
    stride = [xxhash.xxh64_intdigest(s, 2) % (slots - 1) + 1 for s in shards]
    table: list[str | None] = [None] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while table[place[shard]] is not None:
            place[shard] = (place[shard] + stride[shard]) % slots
        table[place[shard]] = shards[shard]
    return table


def assign_shards(docs: DataFrame, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """``docs`` with the columns ``slot`` and ``shard``, which replace such columns.

    The lookup table has a fixed number of rows and is broadcast. Equal ids share
    a shard; rows without an id all get the same one.
    """
    lookup = docs.sparkSession.createDataFrame(list(enumerate(slot_table(shards, slots))), "slot int, shard string")
    rows = docs.drop("slot", "shard").withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.lit(slots)).cast("int"))
    return rows.join(F.broadcast(lookup), "slot").select(*(c for c in rows.columns if c != "slot"), "slot", "shard")


def write_shards(docs: DataFrame, shards: list[str], slots: int = SLOTS) -> str:
    """Write ``docs`` as Parquet with a folder per shard below the shared folder, and
    return the path. Rows of a shard come together; a large one is split over tasks.
    An empty table gives a folder without shards, which ``read_shards`` reads as empty."""
    path = new_run_folder(docs.sparkSession, "shards")
    dealt = assign_shards(docs, shards, slots)
    dealt.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return path


def read_shards(docs: DataFrame, path: str) -> DataFrame:
    """What ``write_shards`` wrote at ``path`` for a table with the columns of ``docs``."""
    fields = [f for f in docs.schema.fields if f.name not in ("slot", "shard")]
    schema = T.StructType([*fields, T.StructField("slot", T.IntegerType()), T.StructField("shard", T.StringType())])
    return docs.sparkSession.read.schema(schema).parquet(path)
