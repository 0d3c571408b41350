"""Shards of even size that can be rebalanced by moving little.

Records are hashed into a fixed number of virtual slots, and a small map says which shard owns each
slot. The map is a table of edits: version 0 deals the slots out in turn, and each later version
holds only the slots that moved. Hashes never change, so a rebalance or a new shard moves
whole slots and leaves all other records where they are.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def virtual_slot(*keys: str) -> Column:
    """The slot of a record. Equal keys share one, so the keys should tell nearly all records apart."""
    return F.pmod(F.xxhash64(*keys), F.lit(SLOTS)).cast("int")


def rebalance(owner: np.ndarray, size: np.ndarray, shards: int, tolerance: float = 0.001) -> np.ndarray:
    """Edit the slot-to-shard map ``owner`` until the shards differ by less than ``tolerance`` of their mean size.

    Moves one slot at a time from the fullest shard that has a fitting one to the emptiest. Slots of
    shards that no longer exist go to the emptiest first. Ends early when no move evens the shards out.
    """
    owner = owner.copy()
    load = np.bincount(owner[owner < shards], size[owner < shards], minlength=shards)
    for slot in sorted(np.flatnonzero(owner >= shards), key=lambda slot: -size[slot]):
        owner[slot] = load.argmin()
        load[owner[slot]] += size[slot]
    while np.ptp(load) > tolerance * load.mean():
        low = load.argmin()
        for high in np.argsort(-load, kind="stable"):
            gap = load[high] - load[low]
            fitting = np.flatnonzero((owner == high) & (size > 0) & (size < gap))
            if len(fitting):
                slot = fitting[np.abs(size[fitting] - gap / 2).argmin()]
                owner[slot] = low
                load[high] -= size[slot]
                load[low] += size[slot]
                break
        else:
            break
    return owner


def read_map(spark: SparkSession, path: str, version: int | None = None) -> np.ndarray:
    """The owner of every slot after the newest version of the map at ``path``, or after the given one."""
    edits = spark.read.schema("slot int, shard int, version int").parquet(path)
    if version is not None:
        edits = edits.where(F.col("version") <= version)
    newest = edits.groupBy("slot").agg(F.max_by("shard", "version").alias("shard")).orderBy("slot").collect()
    return np.array([row["shard"] for row in newest], np.int64)


def save_map(spark: SparkSession, path: str, version: int, owner: np.ndarray, before: np.ndarray | None = None) -> None:
    """Add a version to the map at ``path``: the slots whose owner differs from ``before``, or all.

    Saving a version again after a failure repeats its rows, which changes nothing.
    """
    moved = range(len(owner)) if before is None else np.flatnonzero(owner != before).tolist()
    rows = spark.createDataFrame([(slot, int(owner[slot])) for slot in moved], "slot int, shard int")
    rows.coalesce(1).write.mode("append").parquet(f"{path}/version={version}")


def slot_sizes(records: DataFrame, slot: Column, size: Column) -> tuple[np.ndarray, np.ndarray]:
    """Total size and number of records of every slot; at most one row a slot reaches the driver."""
    sizes, counts = np.zeros(SLOTS), np.zeros(SLOTS, np.int64)
    for row in records.groupBy(slot.alias("slot")).agg(F.sum(size).alias("size"), F.count("*").alias("n")).collect():
        sizes[row["slot"]], counts[row["slot"]] = row["size"], row["n"]
    return sizes, counts


def write_shards(records: DataFrame, path: str, map_path: str, keys: list[str], size: Column, shards: int,
                 file_bytes: int = 128 << 20) -> None:
    """Write ``records`` as Parquet with one folder ``shard=N`` for each shard, and keep the slot map at ``map_path``.

    A map that exists there is rebalanced for the present sizes and shard count and gets a new version
    if slots move; else a first one is made. Every record gets ``shard_row``, its gapless number from 0 in
    its shard. A shard has several files, each of whole slots and about ``file_bytes``. Columns of
    the records named ``shard`` or ``shard_row`` are replaced.
    """
    spark = records.sparkSession
    records = records.drop("shard", "shard_row")
    sizes, counts = slot_sizes(records, virtual_slot(*keys), size)
    try:
        before = read_map(spark, map_path)
        version = spark.read.parquet(map_path).agg(F.max("version")).first()[0]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        before, version = np.arange(SLOTS) % shards, 0
        save_map(spark, map_path, version, before)
    owner = rebalance(before, sizes, shards)
    if (owner != before).any():
        save_map(spark, map_path, version + 1, owner, before)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plan = []
    for shard in range(shards):
        slots = np.flatnonzero(owner == shard)
        starts, ends = np.cumsum(counts[slots]) - counts[slots], np.cumsum(sizes[slots])
        files = max(math.ceil(ends[-1] / file_bytes), math.ceil(tasks / shards)) if len(slots) else 1
        part = np.minimum(files - 1, (ends * files / max(1, ends[-1])).astype(np.int64)) if len(slots) else slots
        plan += [(int(slot), shard, f"{shard}-{p}", int(start)) for slot, p, start in zip(slots, part, starts)]
    plan = spark.createDataFrame(plan, "_slot int, shard int, _file string, _start long")
    within = Window.partitionBy("_file", "_slot").orderBy(*keys)
    (records.withColumn("_slot", virtual_slot(*keys)).join(F.broadcast(plan), "_slot").repartition("_file")
     .withColumn("shard_row", F.col("_start") + F.row_number().over(within) - 1).drop("_slot", "_file", "_start")
     .write.partitionBy("shard").option("compression", "zstd").parquet(path))
