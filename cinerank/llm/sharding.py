"""Placement of rows on shards by a lookup table that shards fill in turn.

Every shard has its own order of preference over the slots of a table whose size is prime.
The shards take turns, each claiming the first free slot of its order, until the table is
full. Shards thus own equal shares of the slots, to within one, and when a shard joins or
leaves, few slots change hands. A row's key is hashed to a slot, and the broadcast table
names the shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Prime, and well over a hundred slots for each of a few hundred shards.
TABLE_SIZE = 65_537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The number of the shard that owns each slot. ``size`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards need different names and a slot each")
    seeds = [hashlib.sha256(name.encode()).digest() for name in shards]
    place = [int.from_bytes(s[:8], "big") % size for s in seeds]
    skip = [int.from_bytes(s[8:16], "big") % (size - 1) + 1 for s in seeds]
    table, left = [-1] * size, size
    while left:
        for shard in range(min(len(shards), left)):
            while table[place[shard]] >= 0:
                place[shard] = (place[shard] + skip[shard]) % size
            table[place[shard]] = shard
            left -= 1
    return table


def assign_shards(rows: DataFrame, shards: Sequence[str], key_col: str = "doc_id", spread_col: str = "text",
                  size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with columns ``slot`` and ``shard``, which replace any of those names.

    Rows with one key share a slot. Rows without a key are dealt out by ``spread_col``
    instead, so that they don't crowd one shard; rows without either share a slot.
    """
    names = F.split(F.lit("\n".join(shards)), "\n")
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, size)))), ",")
    table = rows.sparkSession.range(1).select(F.posexplode(owners).alias("slot", "owner")).select(
        "slot", F.get(names, F.col("owner").cast("int")).alias("shard"))
    key = F.when(F.col(key_col).isNull(), F.xxhash64(spread_col)).otherwise(F.xxhash64(key_col))
    # The table has ``size`` rows, whatever the data.
    return (rows.drop("slot", "shard").withColumn("slot", F.pmod(key, F.lit(size)).cast("int"))
            .join(F.broadcast(table), "slot").select(*[c for c in rows.columns if c not in ("slot", "shard")], "slot", "shard"))


def write_shards(rows: DataFrame, path: str, shards: Sequence[str], files: int = 4, key_col: str = "doc_id",
                 spread_col: str = "text") -> None:
    """Write a folder for each shard under ``path``, in about ``files`` files each."""
    placed = assign_shards(rows, shards, key_col, spread_col)
    file = F.pmod(F.xxhash64(key_col, spread_col), F.lit(files))
    placed.repartition(len(shards) * files, "shard", file).write.partitionBy("shard").parquet(path)
