"""Jaccard self-join of documents on word shingles with signature trees.

1. Documents with equal shingle sets form one class; only classes are compared.
2. Each class cuts its set into parts by hash. Linked sets differ in few
   shingles, so they agree on a whole part; classes that share a part form a block.
3. In a block, a tree over the classes holds OR-combined bitmaps and size ranges.
   Two subtrees are compared only if their largest possible overlap suffices,
   and pairs that are connected already are skipped. Remaining pairs are counted
   exactly. A large block is cut into chunks, and each pair of chunks is a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lottoflow.llm import bytetext as B
from lottoflow.llm.components import connected_components
from lottoflow.llm.storage import store

CLASS_RATIO = 1.5
SURE_PARTS = 45
LEAF = 8
CHUNK_SHINGLES = 1 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct shingle hashes of all rows, per-row offsets); A-Z count as a-z.

    A text with fewer words than a shingle has its whole sequence as the only one.
    """
    data = _LOWER[data]
    start, end, by_row = B.find_words(data, offsets)
    hashes, rows = B.span_hash(B.running_hash(data), start, end), B.row_of(by_row)
    at, shingles = B.word_windows(hashes, rows, words)
    owner, count = rows[at], np.diff(by_row)
    for size in range(1, words):
        short = np.flatnonzero(count == size)
        whole = hashes[by_row[:-1][short]].copy()
        for k in range(1, size):
            whole = whole * np.uint64(B.BASE) + hashes[by_row[:-1][short] + k]
        owner, shingles = np.append(owner, short), np.append(shingles, B.mix(whole + np.uint64(size)))
    order = np.lexsort((shingles, owner))
    owner, shingles = owner[order], shingles[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (shingles[1:] != shingles[:-1])
    return shingles[fresh], np.searchsorted(owner[fresh], np.arange(len(offsets)))


def class_ids(shingles: np.ndarray, by_row: np.ndarray) -> np.ndarray:
    """One number per distinct set, from an order-free sum over its shingles."""
    total = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(B.mix(shingles + np.uint64(1)), out=total[1:])
    return B.mix(total[by_row[1:]] - total[by_row[:-1]] + np.diff(by_row).astype(np.uint64)).view(np.int64)


def part_signatures(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set, such that any two linked sets share at least one.

    Sets fall in size classes. Two linked sets in a class of sizes up to ``u`` differ in
    at most ``d = 2u(1-t)/(1+t)`` shingles, so of ``d + spare + 1`` parts they agree on more
    than ``spare``. Near its upper end a set also joins the next class, to meet
    larger partners. Parts with very few shingles would match by chance; a set leaves out
    up to ``spare`` of them.

    From nine tenths on, that loses no link. Below, parts are so small that many sets have
    more tiny ones than that. Sets of at least ``SURE_PARTS`` parts then leave out all of them:
    hashing spreads the differences so that linked sets agree on a third of all parts, and the
    chance that no larger part is among these is below one in 10,000.
    """
    size, t = len(shingles), percent / 100
    tiny = 3 if percent >= 90 else 2
    level = int(np.floor(np.log(size) / np.log(CLASS_RATIO) + 1e-9))
    found = []
    for own in (level, level + 1):
        if own > level and size < np.ceil(CLASS_RATIO ** own - 1e-6) * t:
            break
        limit = CLASS_RATIO ** (own + 1)
        differ = int(2 * limit * (1 - t) / (1 + t))
        spare = differ // (12 if percent >= 90 else 5) + (differ > 3)
        parts = differ + spare + 1
        part = ((B.mix(shingles ^ np.uint64(own)) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        counts = np.bincount(part, minlength=parts)
        order = np.argsort(part, kind="stable")
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(B.mix(shingles[order] + np.uint64(7)), out=total[1:])
        ends = np.cumsum(counts)
        signature = total[ends] - total[ends - counts] + np.arange(parts).astype(np.uint64) * np.uint64(B.BASE)
        least = tiny
        while (counts <= least).sum() > spare and least >= 0 and (percent >= 90 or parts < SURE_PARTS):
            least -= 1
        keep = counts > least
        found.append(B.mix(signature[keep] + np.uint64(own << 20)))
    return np.concatenate(found)


def _sets_of(batch: pa.RecordBatch, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row, data, offsets in B.text_blocks(batch.column("text")):
        yield row, *shingle_sets(data, offsets, words)


class SignatureTree:
    """Sets in order of size, and above them levels of nodes with OR-combined bitmaps and size ranges."""

    def __init__(self, sets: list[np.ndarray]):
        self.order = sorted(range(len(sets)), key=lambda k: (len(sets[k]), sets[k][0]))
        self.sets = [sets[k] for k in self.order]
        bits = 1 << int(np.ceil(np.log2(16 * max(map(len, sets)) + 64)))
        bitmaps = np.zeros((len(sets), bits // 64), np.uint64)
        for bitmap, one in zip(bitmaps, self.sets):
            place = (one & np.uint64(bits - 1)).astype(np.int64)
            np.bitwise_or.at(bitmap, place >> 6, np.uint64(1) << (place & 63).astype(np.uint64))
        sizes = np.array([len(one) for one in self.sets])
        # Shingles that fall on a bit twice hide this much overlap at most.
        hidden = sizes - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
        self.levels = [(bitmaps, sizes, sizes, hidden)]
        while len(self.levels[-1][0]) > 1:
            bitmaps, low, high, hidden = self.levels[-1]
            cuts = np.arange(0, len(bitmaps), LEAF)
            self.levels.append((np.bitwise_or.reduceat(bitmaps, cuts), np.minimum.reduceat(low, cuts),
                                np.maximum.reduceat(high, cuts), np.maximum.reduceat(hidden, cuts)))

    def links(self, percent: int) -> list[tuple[int, int]]:
        """Links that join the sets into the same groups as all their links would."""
        root = np.arange(len(self.sets))
        found, stack = [], [(len(self.levels) - 1, 0, 0)]
        while stack:
            level, a, b = stack.pop()
            if level == 0:
                if a != b and root[a] != root[b]:
                    both = len(np.intersect1d(self.sets[a], self.sets[b], assume_unique=True))
                    if 100 * both >= percent * (len(self.sets[a]) + len(self.sets[b]) - both):
                        found.append((self.order[a], self.order[b]))
                        root[root == root[b]] = root[a]
                continue
            span = LEAF ** level
            around = np.r_[root[a * span:(a + 1) * span], root[b * span:(b + 1) * span]]
            if len(around) > 2 and (around == around[0]).all():
                continue
            bitmaps, low, high, hidden = self.levels[level - 1]
            left = np.arange(a * LEAF, min((a + 1) * LEAF, len(low)))
            right = np.arange(b * LEAF, min((b + 1) * LEAF, len(low)))
            overlap = np.bitwise_count(bitmaps[left][:, None] & bitmaps[right][None]).sum(axis=2, dtype=np.int64)
            overlap += np.minimum(hidden[left][:, None], hidden[right][None])
            overlap = np.minimum(overlap, np.minimum(high[left][:, None], high[right][None]))
            fits = (100 + percent) * overlap >= percent * (low[left][:, None] + low[right][None])
            fits &= (100 * high[left][:, None] >= percent * low[right][None]) & (100 * high[right][None] >= percent * low[left][:, None])
            if a == b:
                fits &= left[:, None] <= right[None]
            stack += [(level - 1, int(left[i]), int(right[j])) for i, j in zip(*np.nonzero(fits))][::-1]
        return found


def _blocks(spark_docs: DataFrame, words: int, percent: int) -> DataFrame:
    """(class_id, block): classes that share a part with another class, and the connected block they lie in."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task sign once
        for batch in batches:
            for _, shingles, by_row in _sets_of(batch, words):
                owners, signatures = [], []
                for k, own in enumerate(class_ids(shingles, by_row).tolist()):
                    if by_row[k] < by_row[k + 1] and own not in seen:
                        seen.add(own)
                        signatures.append(part_signatures(shingles[by_row[k]:by_row[k + 1]], percent))
                        owners.append(np.full(len(signatures[-1]), own))
                if owners:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(signatures).view(np.int64)),
                                                      pa.array(np.concatenate(owners))], names=["signature", "class_id"])

    signed = spark_docs.select("text").mapInArrow(sign, "signature long, class_id long")
    hub = F.min("class_id").over(Window.partitionBy("signature"))
    edges = signed.withColumn("hub", hub).where("class_id > hub").select(F.col("class_id").alias("a"), F.col("hub").alias("b"))
    return connected_components(edges).withColumnsRenamed({"node": "class_id", "root": "block"})


def _tasks(members: DataFrame, percent: int) -> DataFrame:
    """(doc_id, class_id, task): each block, or each pair of its chunks whose sizes can match, is a task."""
    # Chunks are cut along the sizes that occur in a block; classes of one size are dealt over its chunks by hash.
    smaller = Window.partitionBy("block").orderBy("n_shingles").rowsBetween(Window.unboundedPreceding, -1)
    sizes = members.groupBy("block", "n_shingles").agg(F.sum("n_shingles").alias("weight"))
    sizes = sizes.withColumn("before", F.coalesce(F.sum("weight").over(smaller), F.lit(0)))
    share = F.pmod(F.xxhash64("class_id"), F.lit(1 << 30)) / (1 << 30)
    chunk = F.floor((F.col("before") + share * F.col("weight")) / CHUNK_SHINGLES)
    members = members.join(sizes, ["block", "n_shingles"]).withColumn("chunk", chunk)
    chunks = members.groupBy("block", "chunk").agg(F.min("n_shingles").alias("low"), F.max("n_shingles").alias("high"))
    other = chunks.select("block", F.col("chunk").alias("partner"), F.col("low").alias("other_low"), F.col("high").alias("other_high"))
    can_match = (100 * F.col("high") >= percent * F.col("other_low")) & (100 * F.col("other_high") >= percent * F.col("low"))
    pairs = chunks.join(other, "block").where(can_match).select(
        "block", "chunk", F.xxhash64("block", F.least("chunk", "partner"), F.greatest("chunk", "partner")).alias("task"))
    return members.join(pairs, ["block", "chunk"]).select("doc_id", "class_id", "task")


def _tree_links(sets: DataFrame, words: int, percent: int) -> DataFrame:
    """(a, b): links between classes, from one signature tree per task."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            found = SignatureTree(sets).links(percent) if len(sets) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([ids[a] for a, _ in found], pa.int64()),
                                               pa.array([ids[b] for _, b in found], pa.int64())], names=["a", "b"])

        for batch in batches:
            tasks, owners = batch.column("task").to_pylist(), batch.column("class_id").to_pylist()
            for row, shingles, by_row in _sets_of(batch, words):
                for k in range(len(by_row) - 1):
                    if tasks[row + k] != task:
                        yield links()
                        task, ids, sets = tasks[row + k], [], []
                    ids.append(owners[row + k])
                    sets.append(shingles[by_row[k]:by_row[k + 1]].copy())
        yield links()

    return sets.repartition("task").sortWithinPartitions("task").mapInArrow(join, "a long, b long")


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents are linked when their sets of distinct shingles share at least
    ``percent`` of their union. component_id is the smallest doc_id reachable by links.
    A null or empty text has no shingles and no links. Repeated rows are kept.
    """
    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(np.diff(by_row), class_ids(shingles, by_row)) for _, shingles, by_row in _sets_of(batch, words)]
            sizes, ids = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(ids)],
                                             names=["doc_id", "n_shingles", "class_id"])

    docs = docs.select("doc_id", "text")
    classes = store(docs.mapInArrow(classify, "doc_id long, n_shingles long, class_id long"), "shingle-classes")
    firsts = classes.where("n_shingles > 0").groupBy("class_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))
    tasks = _tasks(_blocks(docs, words, percent).join(firsts, "class_id"), percent)
    roots = connected_components(_tree_links(docs.join(tasks, "doc_id"), words, percent))
    named = (firsts.join(roots, firsts["class_id"] == roots["node"]).select("class_id", "root", "doc_id"))
    names = named.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    of_class = firsts.join(named.select("class_id", "root").join(names, "root"), "class_id", "left").select(
        "class_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    return classes.join(of_class, "class_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
