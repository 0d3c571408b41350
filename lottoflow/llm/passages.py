"""Removal of repeated passages, byte by byte, with longest-previous-factor arrays over suffix arrays.

Every window of ``length`` bytes has one smallest 32-byte gram (the rightmost on
ties), so equal windows share it, wherever they stand. Windows that follow each other
mostly share it too and travel together as one segment.

1. Grams that occur once in the corpus are dropped; their windows cannot repeat.
2. Of equal whole texts only the one with the smallest id is searched on; the others repeat as a whole.
3. Segments of the other grams are grouped by gram. Suffix arrays over these groups give,
   for each window, the previous one with the same bytes.
4. Windows of a gram with very many segments are grouped by their own digest
   instead, so no group has to fit in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lottoflow.llm import bytetext as B
from lottoflow.llm.storage import store

GRAM = 32
#: Searching a group takes about 120 times its size in memory, so small groups are joined only up to this size.
GROUP_BYTES = 1 << 19
SPAN = "doc_id long, first long, last long"


def window_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first window, last window, gram hash) of each run of neighbouring windows with the same smallest gram.

    Windows are named by their start and never cross rows.
    """
    windows = len(data) - length + 1
    if windows < 1:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    running = B.running_hash(data)
    at = np.arange(len(data) - GRAM + 1)
    hashes = B.span_hash(running, at, at + GRAM)
    # The low bits count down with the position, so ties go to the right; the position is read back from them.
    low = np.uint64((1 << 24) - 1)
    least = (hashes & ~low) | (low - at.astype(np.uint64) % (low + np.uint64(1)))
    span, reach = length - GRAM + 1, 1
    while reach < span:
        move = min(reach, span - reach)
        least = np.minimum(least[:-move], least[move:])
        reach += move
    inside = np.ones(windows, bool)
    edges = np.zeros(len(data) + 1, np.int32)
    np.add.at(edges, np.maximum(offsets[1:-1] - length + 1, 0), 1)
    np.add.at(edges, offsets[1:-1], -1)
    inside &= np.cumsum(edges)[:windows] == 0
    change = np.ones(windows, bool)
    change[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    first = np.flatnonzero(change)
    last = np.append(first[1:], windows) - 1
    keep = inside[first]
    first, last = first[keep], last[keep]
    gram = (low - (least[first] & low)).astype(np.int64)
    gram += (first - gram + (1 << 24) - 1 >> 24) << 24
    return first, last, hashes[gram]


def _rank(keys: np.ndarray) -> np.ndarray:
    """Rank of each key among the distinct keys."""
    order = np.argsort(keys)
    fresh = np.zeros(len(keys), np.int64)
    fresh[1:] = keys[order][1:] != keys[order][:-1]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(fresh)
    return rank


def nearest_smaller(values: np.ndarray) -> np.ndarray:
    """For each place, the nearest place before it with a smaller value, or -1; the values are distinct.

    A tree of minima is climbed up to the first smaller node on the left, and down again to its last smaller leaf.
    """
    tree = [values]
    while len(tree[-1]) > 1:
        if len(tree[-1]) % 2:
            tree[-1] = np.append(tree[-1], np.iinfo(values.dtype).max)
        tree.append(np.minimum(tree[-1][::2], tree[-1][1::2]))
    own = node = np.arange(len(values))
    turns = []
    for level in tree[:-1]:
        turn = (node % 2 == 1) & (level[node - 1] < values[own])
        turns.append((own[turn], node[turn] - 1))
        own, node = own[~turn], node[~turn] >> 1
    own = node = np.zeros(0, np.int64)
    for level, (new, at) in zip(tree[-2::-1], turns[::-1]):
        node = 2 * node + 1
        node -= level[node] >= values[own]
        own, node = np.append(own, new), np.append(node, at)
    found = np.full(len(values), -1)
    found[own] = node
    return found


def longest_previous_factor(data: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each start, the length of the longest string that also begins at an earlier start, and the index of that start or -1.

    Strings count up to ``length`` bytes (8 or more), which every start must have; ``starts`` are in ascending order.
    Suffixes are sorted by doubling, ties by position. The longest previous factor of a suffix begins at the
    nearest earlier start before or after it in suffix order.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = sum(padded[k:k + len(data)].astype(np.uint64) << np.uint64(56 - 8 * k) for k in range(8))
    rank, known, ranks = _rank(eight), 8, []
    while known < length:
        ranks.append((known, rank.astype(np.int32)))
        move = min(known, length - known)
        ahead = np.concatenate([rank[move:], np.zeros(move, np.int64)])
        rank, known = _rank(rank * (rank.max() + 1) + ahead), known + move
    order = np.argsort(rank[starts] * len(starts) + np.arange(len(starts)))

    def shared(one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Length of the common prefix of the suffixes at two lists of places."""
        common = np.where(rank[one] == rank[two], length, 0)
        differ = np.flatnonzero(common == 0)
        one, two = one[differ], two[differ]
        begin = one
        for size, ranked in ranks[::-1]:
            step = size * (ranked[one] == ranked[two])
            one, two = one + step, two + step
        rest = eight[one] ^ eight[two]
        common[differ] = one - begin + sum((rest >> np.uint64(64 - 8 * k) == 0).astype(np.int64) for k in range(1, 8))
        return common

    lengths, sources = np.zeros(len(starts), np.int64), np.full(len(starts), -1)
    for suffixes in (order, order[::-1]):
        near = nearest_smaller(suffixes)
        own, source = suffixes[near >= 0], suffixes[near[near >= 0]]
        common = shared(starts[own], starts[source])
        longer = common > lengths[own]
        lengths[own[longer]], sources[own[longer]] = common[longer], source[longer]
    return lengths, sources


def _spans(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of set flags."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return edges[::2], edges[1::2] - 1


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, data, offsets in B.text_blocks(batch.column("text")):
                first, last, gram = window_runs(data, offsets, length)
                owner = np.searchsorted(offsets, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(gram.view(np.int64)), pa.array(ids[row + owner]), pa.array((first - offsets[owner]).astype(np.int32)),
                     pa.array((last - offsets[owner]).astype(np.int32))], names=["gram", "doc_id", "first", "last"])

    return docs.mapInArrow(find, "gram long, doc_id long, first int, last int")


def _segments(docs: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    """The bytes of each run: (gram, doc_id, first, frequent, bytes)."""
    listed = runs.groupBy("doc_id").agg(F.collect_list(F.struct("gram", "first", "last", "frequent")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary())
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                rows = [(run["gram"], row["doc_id"], run["first"], run["frequent"], row["text"][run["first"]:run["last"] + length])
                        for row in batch.slice(at, 64).to_pylist() for run in row["runs"]]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                 names=["gram", "doc_id", "first", "frequent", "bytes"])

    return docs.join(listed, "doc_id").select("doc_id", F.col("text").cast("binary").alias("text"), "runs").mapInArrow(
        cut, "gram long, doc_id long, first long, frequent boolean, bytes binary")


def repeats_in_group(values: list[bytes], length: int, keep_first: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(segment, first, last): runs of repeated windows in segments given in document order.

    Equal segments are searched once: a later copy repeats as a whole. Of the rest, only segments
    with a window whose hash occurs elsewhere go into the suffix array.
    """
    places: dict[bytes, int] = {}
    distinct = np.fromiter((places.setdefault(value, len(places)) for value in values), np.int64, len(values))
    own, where = np.unique(distinct, return_index=True)
    copied = np.bincount(distinct) > 1
    whole = np.ones(len(values), bool)
    whole[where] = copied & (not keep_first)
    owners, firsts, lasts = [np.flatnonzero(whole)], [np.zeros(whole.sum(), np.int64)], [
        np.array([len(values[k]) - length for k in np.flatnonzero(whole)], np.int64)]

    def joined(chosen: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.array([len(values[k]) for k in chosen], np.int64)
        begins, windows = np.cumsum(sizes) - sizes, sizes - length + 1
        starts = np.repeat(begins - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        return np.frombuffer(b"".join(values[k] for k in chosen), np.uint8), begins, starts

    data, begins, starts = joined(where)
    hashes = B.span_hash(B.running_hash(data), starts, starts + length)
    hashes_in_order = np.sort(hashes)
    twice = hashes_in_order[1:][hashes_in_order[1:] == hashes_in_order[:-1]]
    if len(twice):
        found = twice[np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)] == hashes
        chosen = where[np.unique(np.searchsorted(begins, starts[found], "right") - 1)]
        data, begins, starts = joined(chosen)
        lengths, sources = longest_previous_factor(data, starts, length)
        flags = np.zeros(len(data) + 1, bool)
        flags[starts[lengths == length]] = True
        if not keep_first:
            flags[starts[sources[lengths == length]]] = True
        first, last = _spans(flags)
        owner = np.searchsorted(begins, first, "right") - 1
        owners.append(chosen[owner]), firsts.append(first - begins[owner]), lasts.append(last - begins[owner])
    return np.concatenate(owners), np.concatenate(firsts), np.concatenate(lasts)


def _repeats_in_groups(segments: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Spans of repeated windows, from suffix arrays over whole groups of segments."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, begins, values, size, gram = [], [], [], 0, None

        def repeats() -> pa.RecordBatch:
            owner, first, last = repeats_in_group(values, length, keep_first)
            shift = np.array(begins, np.int64)[owner]
            return pa.RecordBatch.from_arrays([pa.array(np.array(docs, np.int64)[owner]), pa.array(first + shift),
                                               pa.array(last + shift)], names=["doc_id", "first", "last"])

        for batch in batches:
            for own, doc, begin, value in zip(*(column.to_pylist() for column in batch.columns)):
                if own != gram and size > GROUP_BYTES:
                    yield repeats()
                    docs, begins, values, size = [], [], [], 0
                gram = own
                docs.append(doc), begins.append(begin), values.append(value)
                size += len(value)
        if docs:
            yield repeats()

    return (segments.select("gram", "doc_id", "first", "bytes").repartition("gram")
            .sortWithinPartitions("gram", "doc_id", "first").mapInArrow(search, SPAN))


def _copies(places: DataFrame, copied: DataFrame) -> DataFrame:
    """(original, doc_id, first, last): the ``places`` (content, doc_id, first, last) whose content is ``copied`` (content, original).

    Places of neighbouring documents are matched as one list. Lists are short, so tasks share those of a large group evenly.
    """
    near = [F.floor(F.col("doc_id") / 32).alias("doc_range"), F.floor(F.col("first") / 1024).alias("text_range")]
    lists = places.groupBy("content", *near).agg(F.collect_list(F.struct("doc_id", "first", "last")).alias("places"))
    return (lists.join(copied, "content").repartition("content", "doc_range", "text_range")
            .select("original", F.inline("places")))


def _repeats_by_digest(segments: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Spans of repeated windows of very frequent grams: each window of the distinct segments is a row with a 128-bit digest."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, begin, value in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "first", "bytes"))):
                data = np.frombuffer(value, np.uint8)
                at = np.arange(len(data) - length + 1)
                one, two = (B.span_hash(B.running_hash(x), at, at + length).view(np.int64) for x in (data, data ^ np.uint8(0x55)))
                yield pa.RecordBatch.from_arrays([pa.array(one), pa.array(two), pa.array(np.full(len(at), doc)), pa.array(at + begin)],
                                                 names=["one", "two", "doc_id", "first"])

    # Equal segments go once: each later copy repeats as a whole.
    place = F.struct("doc_id", "first")
    named = segments.withColumn("content", F.sha2("bytes", 256))
    contents = named.groupBy("content").agg(F.count("*").alias("copies"), F.min(place).alias("original"), F.first("bytes").alias("bytes"))
    copies = _copies(named.select("content", "doc_id", "first", (F.col("first") + F.octet_length("bytes") - length).alias("last")),
                     contents.where("copies > 1").select("content", "original"))
    if keep_first:
        copies = copies.where(place != F.col("original"))
    windows = contents.select("original.*", "bytes").mapInArrow(digest, "one long, two long, doc_id long, first long")
    groups = windows.groupBy("one", "two").agg(F.count("*").alias("n"), F.min(place).alias("earliest")).where("n > 1")
    repeated = windows.join(groups, ["one", "two"])
    if keep_first:
        repeated = repeated.where(place != F.col("earliest"))
    return (copies.select("doc_id", "first", "last")
            .union(repeated.select("doc_id", "first", F.col("first").alias("last"))))


def _whole_copies(docs: DataFrame, length: int) -> DataFrame:
    """(doc_id, last, original): ``original`` is the smallest id with the same text, or null if no other text is equal.

    The join moves ids and digests only, one row for each document, so a large group of copies can be split.
    """
    named = docs.select("doc_id", (F.octet_length("text") - length).cast("long").alias("last"), F.sha2("text", 256).alias("content"))
    copied = named.groupBy("content").agg(F.min("doc_id").alias("original"), F.count("*").alias("n")).where("n > 1")
    return store(named.join(copied, "content", "left").select("doc_id", "last", "original"), "whole-copies")


def repeated_spans(docs: DataFrame, length: int = 200, keep_first: bool = True, max_group: int = 5000) -> DataFrame:
    """(doc_id, spans): the windows of ``length`` bytes that repeat, as runs (first, last) of window starts.

    With ``keep_first`` the first occurrence in order of (doc_id, position) is spared.
    Grams with more than ``max_group`` segments take the path by digests; results are the same.
    """
    copies = _whole_copies(docs, length)
    later = copies.where("doc_id != original")
    runs = store(_runs(docs, length), "window-runs")
    grams = runs.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1")
    shared = runs.join(grams, "gram").select("doc_id", "first", "last", "gram", (F.col("n") > max_group).alias("frequent"))
    # Here only positions are left to move; leaving the copies out earlier would shuffle all texts once more.
    shared = shared.join(later, "doc_id", "left_anti")
    segments = store(_segments(docs, shared, length), "segments")
    spans = _repeats_in_groups(segments.where("not frequent"), length, keep_first)
    frequent = segments.where("frequent")
    if not frequent.isEmpty():
        spans = spans.union(_repeats_by_digest(frequent, length, keep_first))
    whole = later if keep_first else copies.where("original is not null")
    spans = spans.union(whole.select("doc_id", F.lit(0).cast("long").alias("first"), "last"))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 200, keep_first: bool = True, max_group: int = 5000,
                   as_text: bool = False) -> DataFrame:
    """Add ``n_removed``, ``n_spans`` and ``kept`` (the remaining bytes) to ``docs``, which needs unique doc_ids.

    Every byte covered by a repeated string of ``length`` bytes goes; matches never cross
    documents, and all are judged on the input. A null text counts as empty. With ``as_text``, ``kept`` is a string
    without the characters that a cut went through.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = repeated_spans(texts.where(F.octet_length("text") >= length), length, keep_first, max_group)
    joined = docs.drop("n_removed", "n_spans", "kept").join(found, "doc_id", "left")
    names = [name for name in joined.columns if name != "spans"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch.slice(at, 512) for batch in batches for at in range(0, batch.num_rows, 512)):
            removed, counts, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                parts, end, gone, runs = [], 0, 0, 0
                for first, last in sorted((span["first"], span["last"]) for span in spans or ()):
                    if first > end or not runs:
                        parts.append(data[end:first])
                        runs += 1
                        end = first
                    gone += max(0, last + length - end)
                    end = max(end, last + length)
                removed.append(gone), counts.append(runs)
                parts.append(data[end:])
                kept.append("".join(part.decode("utf-8", "ignore") for part in parts) if as_text else b"".join(parts))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names), pa.array(removed, pa.int64()), pa.array(counts, pa.int64()),
                 pa.array(kept, pa.string() if as_text else pa.binary())], names=[*names, "n_removed", "n_spans", "kept"])

    schema = T.StructType([*joined.drop("spans").schema.fields, T.StructField("n_removed", T.LongType()),
                           T.StructField("n_spans", T.LongType()),
                           T.StructField("kept", T.StringType() if as_text else T.BinaryType())])
    return joined.mapInArrow(cut, schema)
