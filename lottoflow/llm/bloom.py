"""Blocked Bloom filters of bounded size: built by a grouped aggregation, probed in NumPy.

Every key owns one 64-bit block of its shard's filter and sets up to four bits there, so
a probe reads a single word. A filter never loses a key; a false positive costs only work,
as all users check their hits against the stored keys or texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BIT_SHIFTS = (0, 6, 12, 18)


class BlockedFilter:
    """One array of 64-bit blocks for each shard."""

    def __init__(self, blocks: dict[int, np.ndarray]):
        self.blocks = blocks

    def contains(self, shard: int, hashes: np.ndarray) -> np.ndarray:
        """Which of the 64-bit ``hashes`` may be keys of ``shard``; false for all if the shard has no keys."""
        blocks = self.blocks.get(shard)
        if blocks is None:
            return np.zeros(hashes.shape, bool)
        mask = np.zeros(hashes.shape, np.uint64)
        for shift in BIT_SHIFTS:
            mask |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
        own = blocks[(hashes >> np.uint64(32)) * np.uint64(len(blocks)) >> np.uint64(32)]
        return own & mask == mask


def build_filter(keys: DataFrame, shard: str, hashed: str, bits_per_key: int = 16, max_bytes: int = 16 << 20) -> BlockedFilter:
    """A filter over the 64-bit hashes in column ``hashed``, with few distinct values in ``shard``.

    Blocks are combined in Spark, so the driver receives at most ``max_bytes`` of them. Beyond
    that size the filters get denser and let more false positives through; no key is lost.
    """
    counts = {row[shard]: row["count"] for row in keys.groupBy(shard).count().collect()}
    if not counts:
        return BlockedFilter({})
    wanted = {k: n * bits_per_key / 64 for k, n in counts.items()}
    fit = min(1, max_bytes / 8 / sum(wanted.values()))
    sizes = {k: max(1, int(n * fit)) for k, n in wanted.items()}
    size = F.create_map(*(F.lit(x).cast("long") for pair in sizes.items() for x in pair))[F.col(shard).cast("long")]
    bits = [F.expr(f"shiftleft(1L, cast(shiftright({hashed}, {shift}) & 63 as int))") for shift in BIT_SHIFTS]
    mask = bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])
    block = F.shiftright(F.shiftrightunsigned(hashed, 32) * size, 32)
    merged = (keys.select(F.col(shard).alias("shard"), block.alias("block"), mask.alias("mask"))
              .groupBy("shard", "block").agg(F.bit_or("mask").alias("mask")).toArrow())
    shards, places, masks = (merged[c].to_numpy() for c in ("shard", "block", "mask"))
    blocks = {}
    for key, count in sizes.items():
        own = shards == key
        blocks[key] = np.zeros(count, np.uint64)
        blocks[key][places[own]] = masks[own].view(np.uint64)
    return BlockedFilter(blocks)
