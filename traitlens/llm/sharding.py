"""Rendezvous hashing of records over weighted shards, and writing them.

Every shard draws a number for every record key; the record goes to the shard with
the best draw. A draw depends on the key, the shard's number and its weight alone.
So when a shard is added, the only records that move are those that it wins, and
when one is taken away, only its own records do.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from traitlens.session import stored


def winning_shard(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard, out of ``weights`` by shard number, that wins records with ``key``.

    A shard gets a share of the keys in proportion to its weight, which must be
    positive. The key counts as text, so that its number type doesn't matter. Null
    is a key like any other; an equal draw goes to the smaller shard number.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("there must be shards, each with a weight above 0")
    shards = F.array(
        *(
            F.struct(F.lit(shard).alias("shard"), F.lit(float(weight)).alias("weight"))
            for shard, weight in sorted(weights.items())
        )
    )

    def draw(shard: Column) -> Column:
        # 53 bits of the hash make a number between 0 and 1.
        bits = F.shiftrightunsigned(F.xxhash64(key.cast("string"), shard["shard"]), 11)
        waited = -F.ln((bits + 0.5) / float(1 << 53)) / shard["weight"]
        return F.struct(waited.alias("waited"), shard["shard"].alias("shard"))

    return F.array_min(F.transform(shards, draw))["shard"]


def shard_records(records: DataFrame, key: str, weights: Mapping[int, float]) -> DataFrame:
    """Add ``shard`` and ``slot``, a record's place in its shard, gapless from 0.

    All records with one key, repeated rows and nulls included, are in one shard. They
    are numbered by the input part they lie in, so that neither a shard nor a frequent
    key has to pass through one task. ``records`` is written once, so that a lost
    executor can't change the order; leave large columns out if the places alone matter.
    """
    rows = records.drop("shard", "slot").select(
        F.struct("*").alias("record"),
        winning_shard(F.col(key), weights).alias("shard"),
        F.monotonically_increasing_id().alias("row"),
    )
    # The upper bits of a row number are those of its input part.
    rows = stored(rows, "sharded").withColumn("part", F.shiftright("row", 33))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy("shard", "part")
        .agg(F.count("row").alias("records"))
        .select("shard", "part", F.coalesce(F.sum("records").over(before), F.lit(0)).alias("first"))
    )
    within = Window.partitionBy("shard", "part").orderBy("row")
    return (
        rows.withColumn("place", F.row_number().over(within) - 1)
        .join(parts, ["shard", "part"])
        .select("record.*", "shard", (F.col("first") + F.col("place")).alias("slot"))
    )


def write_shards(records: DataFrame, key: str, weights: Mapping[int, float], path: str) -> None:
    """Write ``records`` as Parquet to ``path``, one ``shard=<number>`` folder for each shard.

    Shards are written by as many tasks as hold their records; nothing is shuffled.
    """
    sharded = records.drop("shard").withColumn("shard", winning_shard(F.col(key), weights))
    sharded.write.partitionBy("shard").parquet(path)
