"""Properties of rendezvous sharding: stable, in proportion to weights, and gapless."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from odd_rows import no_documents
from pyspark.sql import functions as F

from traitlens.llm.sharding import shard_records, winning_shard, write_shards


def test_slots_are_gapless_and_equal_keys_stay_together(spark):
    rows = spark.range(3000).selectExpr(
        "case when id % 3 = 0 then null when id % 3 = 1 then 7 else id end as doc_id",
        "id as row",
        "'old' as shard",
        "1 as part",
        "id as record",
    )
    found = shard_records(rows.repartition(6), "doc_id", dict.fromkeys(range(5), 1.0)).collect()
    assert sorted(row.row for row in found) == list(range(3000))
    shards, slots = defaultdict(set), defaultdict(list)
    for row in found:
        assert row.part == 1 and row.record == row.row
        shards[row.doc_id].add(row.shard)
        slots[row.shard].append(row.slot)
    assert all(len(x) == 1 for x in shards.values())
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert shard_records(no_documents(spark), "doc_id", {0: 1}).count() == 0


def test_changed_shards_move_few_records(spark):
    keys = spark.range(20_000)
    weights = {0: 1.0, 1: 1.0, 2: 2.0, 5: 4.0}
    found = keys.select(
        winning_shard(F.col("id"), weights).alias("before"),
        winning_shard(F.col("id").cast("int"), weights).alias("same"),
        winning_shard(F.col("id"), weights | {6: 2.0}).alias("more"),
        winning_shard(F.col("id"), {k: w for k, w in weights.items() if k != 2}).alias("fewer"),
    ).collect()
    assert all(row.same == row.before for row in found)
    assert all(row.more in (row.before, 6) for row in found)
    assert all(row.fewer == row.before for row in found if row.before != 2)
    shares = Counter(row.before for row in found)
    assert all(abs(shares[k] / 20_000 - w / 8) < 0.02 for k, w in weights.items())
    assert abs(sum(row.more == 6 for row in found) / 20_000 - 0.2) < 0.02
    with pytest.raises(ValueError):
        winning_shard(F.col("id"), {0: 0.0})


def test_written_shards_hold_every_record(spark, tmp_path):
    weights = dict.fromkeys(range(4), 1.0)
    docs = spark.range(200).selectExpr("id as doc_id", "'text' as text")
    write_shards(docs, "doc_id", weights, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == 200
    assert back.filter(F.col("shard") != winning_shard(F.col("doc_id"), weights)).count() == 0
