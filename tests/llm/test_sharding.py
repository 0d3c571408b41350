"""Sharding: even sizes, gapless rows, whole records, and small edits when the map changes."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lottoflow.llm import sharding

def size():
    return F.octet_length(F.coalesce("text", F.lit(""))) + F.lit(1).cast("long")



@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of very different length, with null ids and texts, a repeated row and a column that the shards replace."""
    chosen = random.Random(1)
    rows = [(k, "x" * int(chosen.paretovariate(1.2) * 50), "old") for k in range(5000)]
    rows += [(None, "no id", "old"), (7000, None, "old"), (1, rows[1][1], "old")]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string").repartition(3)


def loads(spark, path):
    return {row["shard"]: row["size"] for row in spark.read.parquet(path).groupBy("shard").agg(F.sum(size()).alias("size")).collect()}


def test_shards_hold_everything_evenly_and_growth_moves_little(spark, docs, tmp_path):
    first, second, slots = (str(tmp_path / name) for name in ("first", "second", "map"))
    sharding.write_shards(docs, first, slots, ["doc_id"], size(), 4)
    written = spark.read.parquet(first)
    assert written.select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).isEmpty() and written.count() == docs.count()
    rows = {}
    for row in written.select("shard", "shard_row").collect():
        rows.setdefault(row["shard"], []).append(row["shard_row"])
    assert all(sorted(found) == list(range(len(found))) for found in rows.values())
    sizes = loads(spark, first)
    assert len(sizes) == 4 and max(sizes.values()) < 1.01 * min(sizes.values())

    sharding.write_shards(docs, second, slots, ["doc_id"], size(), 5)
    sizes = loads(spark, second)
    assert len(sizes) == 5 and max(sizes.values()) < 1.01 * min(sizes.values())
    before, after = sharding.read_map(spark, slots, version=1), sharding.read_map(spark, slots)
    moved = before != after
    assert moved.mean() < 0.25 and (after[moved] == 4).mean() > 0.8


def test_map_versions_hold_only_the_edits(spark, tmp_path):
    path = str(tmp_path / "map")
    old = np.arange(sharding.SLOTS) % 3
    new = old.copy()
    new[[5, 9]] = 0, 1
    sharding.save_map(spark, path, 0, old)
    for _ in range(2):  # a repeated save, as after a failure, changes nothing
        sharding.save_map(spark, path, 1, new, old)
    assert spark.read.parquet(path).where("version = 1").distinct().count() == 2
    assert (sharding.read_map(spark, path) == new).all() and (sharding.read_map(spark, path, version=0) == old).all()


def test_slots_of_a_removed_shard_find_new_owners():
    weights = np.ones(sharding.SLOTS)
    owner = sharding.rebalance(np.arange(sharding.SLOTS) % 5, weights, 4)
    assert np.bincount(owner).tolist() == [1024] * 4


def test_one_giant_slot_and_no_records(spark, docs, tmp_path):
    weights = np.zeros(sharding.SLOTS)
    weights[:3] = 1000, 1, 1
    owner = sharding.rebalance(np.zeros(sharding.SLOTS, np.int64), weights, 3)
    assert sorted(np.bincount(owner, weights).tolist()) == [1, 1, 1000]
    path = str(tmp_path / "empty")
    sharding.write_shards(docs.limit(0), path, str(tmp_path / "map"), ["doc_id"], size(), 3)
    assert spark.read.schema("doc_id long").parquet(path).count() == 0
