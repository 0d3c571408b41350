"""Phrase collocations: word sequences that occur together more often than their parts suggest.

Rolling fingerprints count every sequence before any of them is spelled:

1. Each task hashes words once, and all sequences of words by prefix polynomials over these hashes.
2. Counts are added up by fingerprint, the shortest sequences first. A sequence is counted only if
   the shorter ones in it are frequent, which a Bloom filter of bounded size tells.
3. Sequences with a frequent fingerprint are read from the text. Each occurrence is compared with the
   one its fingerprint points to, so colliding phrases part, and the final counts are by text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lottoflow.llm import bytetext as B
from lottoflow.llm.bloom import BlockedFilter, build_filter
from lottoflow.llm.storage import store

UNKNOWN = "und"
BREAK = ord("\n")
#: Words need about thirty times the memory of their text while a block is in work.
BLOCK_BYTES = 1 << 20
#: Byte by byte: A-Z to lower case, marks that end a piece to line breaks.
NORMAL = np.arange(256, dtype=np.uint8)
NORMAL[ord("A"):ord("Z") + 1] += 32
NORMAL[[*b".,;:!?\x0b\x0c\r"]] = BREAK


class WordBlock:
    """The words of some texts: exact codes, fingerprints of their sequences, and which share a piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, langs: np.ndarray, lang_hashes: np.ndarray, hash_bits: int):
        data = NORMAL[data]
        start, end, per_row = B.find_words(data, offsets)
        row = B.row_of(per_row)
        self.count = len(start)
        self.lang = langs[row]
        self.piece = np.cumsum(data == BREAK)[start] + row
        letters = np.ascontiguousarray(data[~B.SPACE[data]])
        ends = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int64)
        words = pa.Array.from_buffers(pa.large_binary(), self.count, [None, pa.py_buffer(ends), pa.py_buffer(letters)]).dictionary_encode()
        self.codes, self.words = words.indices.to_numpy(), words.dictionary.to_numpy(zero_copy_only=False).tolist()
        joined = np.frombuffer(b"".join(self.words), np.uint8)
        borders = np.concatenate([[0], np.cumsum([len(word) for word in self.words])]).astype(np.int64)
        hashes = B.span_hash(B.running_hash(joined), borders[:-1], borders[1:])
        self.running = np.zeros(self.count + 1, np.uint64)
        np.cumsum(hashes[self.codes] * B.powers(self.count)[0][:self.count], out=self.running[1:])
        self.seed = lang_hashes[self.lang]
        self.keep = np.uint64((1 << 64) - (1 << 64 - hash_bits))

    def fingerprints(self, at: np.ndarray, size: int) -> np.ndarray:
        """Hashes of the ``size`` words from each position ``at`` on, different for each language."""
        span = (self.running[at + size] - self.running[at]) * B.powers(self.count)[1][at]
        return B.mix(span ^ self.seed[at]) & self.keep

    def sequences(self, known: BlockedFilter, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(size, positions, fingerprints) of the sequences whose shorter parts are frequent, by all that ``known`` tells."""
        at = np.arange(self.count)
        for size in range(1, longest + 1):
            if size > 1:
                at = at[:-1][np.diff(at) == 1] if len(at) else at
                at = at[self.piece[at] == self.piece[at + size - 1]]
            found = self.fingerprints(at, size)
            if size in known.blocks:
                frequent = known.contains(size, found)
                at, found = at[frequent], found[frequent]
            yield size, at, found

    def spelled(self, at: np.ndarray, found: np.ndarray, size: int) -> Iterator[tuple[int, str, int]]:
        """(language, phrase, count) of the sequences at the positions.

        Each fingerprint points to its first occurrence. Occurrences that read differently are
        left for another pass among themselves.
        """
        while len(at):
            _, first, group, counts = np.unique(found, return_index=True, return_inverse=True, return_counts=True)
            pointer = at[first]
            same = self.lang[at] == self.lang[pointer][group]
            for k in range(size):
                same &= self.codes[at + k] == self.codes[pointer + k][group]
            counts = np.bincount(group[same], minlength=len(pointer))
            for place, count in zip(pointer.tolist(), counts.tolist()):
                yield self.lang[place], b" ".join([self.words[code] for code in self.codes[place:place + size]]).decode(), count
            at, found = at[~same], found[~same]


def _blocks(batches: Iterator[pa.RecordBatch], hash_bits: int) -> Iterator[tuple[list[str], WordBlock]]:
    """The languages' names and the words of each block of whole texts."""
    for batch in batches:
        langs = pc.fill_null(batch["lang"], UNKNOWN).dictionary_encode()
        names, codes = langs.dictionary.to_pylist(), langs.indices.to_numpy()
        hashes = np.array([int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest(), "little") for name in names], np.uint64)
        for at in range(0, len(batch), 256):  # texts are copied once more while in work, so in small parts
            for row, data, offsets in B.text_blocks(batch["text"].slice(at, 256), BLOCK_BYTES):
                yield names, WordBlock(data, offsets, codes[at + row:at + row + len(offsets) - 1], hashes, hash_bits)
        pa.default_memory_pool().release_unused()


def _frequent_fingerprints(docs: DataFrame, sizes: range, known: BlockedFilter, min_count: int, hash_bits: int) -> DataFrame:
    """(size, found) of the fingerprints that occur at least ``min_count`` times."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in _blocks(batches, hash_bits):
            for size, _, found in block.sequences(known, sizes[-1]):
                if size in sizes:
                    found, counts = np.unique(found, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), size, np.int32)), pa.array(found.view(np.int64)), pa.array(counts, pa.int64())],
                        names=["size", "found", "n"])

    counted = docs.mapInArrow(count, "size int, found long, n long").groupBy("size", "found").agg(F.sum("n").alias("n"))
    return store(counted.where(F.col("n") >= min_count).select("size", "found"), "frequent-fingerprints")


def count_phrases(docs: DataFrame, longest: int = 5, min_count: int = 100, hash_bits: int = 64) -> DataFrame:
    """(lang, size, phrase, n) of all phrases of up to ``longest`` words with at least ``min_count`` occurrences in a language.

    ``docs`` has text and lang; a null language counts as ``und``, a null text as empty. The row of
    size 0 holds the number of all words of its language. ``hash_bits`` narrows the fingerprints; the
    result does not depend on it.
    """
    docs = docs.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    known = BlockedFilter({})
    for sizes in (range(1, 2), range(2, 3), range(3, longest + 1)):
        if sizes and sizes[0] <= longest:
            frequent = build_filter(_frequent_fingerprints(docs, sizes, known, min_count, hash_bits), "size", "found")
            known = BlockedFilter(known.blocks | {size: frequent.blocks.get(size, np.zeros(1, np.uint64)) for size in sizes})

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, block in _blocks(batches, hash_bits):
            rows = [(names[lang], 0, "", count) for lang, count in enumerate(np.bincount(block.lang, minlength=len(names)).tolist()) if count]
            for size, at, found in block.sequences(known, longest):
                rows += [(names[lang], size, phrase, count) for lang, phrase, count in block.spelled(at, found, size)]
            lang, size, phrase, count = zip(*rows) if rows else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang, pa.string()), pa.array(size, pa.int32()), pa.array(phrase, pa.string()), pa.array(count, pa.int64())],
                names=["lang", "size", "phrase", "n"])

    counted = (docs.mapInArrow(spell, "lang string, size int, phrase string, n long")
               .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")))
    return counted.where((F.col("size") == 0) | (F.col("n") >= min_count))


def collocations(counted: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than the parts suggest.

    Takes the result of :func:`count_phrases`. A phrase is cut in two at every place; the cut with the
    lowest score ``1000 a n / (l r)`` counts, the earliest on ties, with a, l and r the occurrences of
    the phrase and of both parts, and n the language's words. A phrase that never occurs outside a
    longer one is left out: then one of its extensions by a single word is as frequent.
    """
    counted = store(counted, "phrase-counts")
    phrases = counted.where("size > 0").select("lang", "phrase", "n")
    words = F.split("phrase", " ")
    cuts = (counted.where("size > 1").withColumnRenamed("n", "a").withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
            .withColumn("left", F.array_join(F.slice(words, 1, F.col("k")), " "))
            .withColumn("right", F.array_join(F.slice(words, F.col("k") + 1, F.col("size")), " "))
            .join(phrases.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(phrases.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    cuts = store(cuts, "phrase-cuts")
    inner = cuts.where("k = size - 1 and l = a").select("lang", F.col("left").alias("phrase")).union(
        cuts.where("k = 1 and r = a").select("lang", F.col("right").alias("phrase"))).distinct()
    totals = counted.where("size = 0").select("lang", "n")
    score = F.expr("(1000 * cast(a as decimal(17, 0)) * cast(n as decimal(17, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    best = (cuts.join(totals, "lang").groupBy("lang", "phrase", "a", "n")
            .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).join(inner, ["lang", "phrase"], "left_anti"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
