"""Spelling variants: words one edit apart, and the common form that a rare word stands for.

Comparing all words with each other is out of the question, so each word looks around
itself: all its edits are hashed without being spelled out and looked up in Bloom filters of
the vocabulary, one filter for each word length. Only hits are spelled and joined with the
vocabulary, which removes the false ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lottoflow.llm import bytetext as B
from lottoflow.llm.bloom import BlockedFilter, build_filter
from lottoflow.llm.storage import store

#: Lower-case ASCII letters and the upper half of Latin-1.
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint32)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of this length and more share one filter.
LONG = 64


def count_words(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): maximal runs of Latin letters with A-Z in lower case, at least so long and so frequent.

    Null and empty texts have no words. Repeated rows count again.
    """
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"[a-zÀ-ÿ]{{{min_length},}}"), F.lit(0))
    return (docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= min_count))


def letter_terms(letters: np.ndarray) -> np.ndarray:
    """Terms of the polynomial hash of equally long words, given as rows of code points; a row's sum is its hash."""
    size = letters.shape[1]
    return B.mix(letters.astype(np.uint64) + np.uint64(1)) * B.powers(size)[0][:size][::-1]


def by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, matrix of code points) for the words of each length."""
    words = words.to_pylist()
    lengths = np.array([len(word) for word in words], np.int64)
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        joined = "".join(words[row] for row in rows).encode("utf-32-le", "surrogatepass")
        yield rows, np.frombuffer(joined, np.uint32).reshape(len(rows), length)


def _hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shard, hashed = np.zeros(len(batch), np.int32), np.zeros(len(batch), np.int64)
        for rows, letters in by_length(batch["word"]):
            shard[rows] = min(letters.shape[1], LONG)
            hashed[rows] = B.mix(letter_terms(letters).sum(1)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(hashed)], names=["shard", "hashed"])


def edit_hits(letters: np.ndarray, known: BlockedFilter) -> Iterator[tuple[int, int, str]]:
    """(row, position, letter) of the edits of equally long words that ``known`` may hold.

    An edit deletes the letter at the position (the new one is empty) or replaces it with a
    later one of the alphabet. Each pair of near words is then found from one side only, and
    once: of equal neighbours just the first can be deleted.
    """
    size = letters.shape[1]
    terms = letter_terms(letters)
    total = terms.sum(1, keepdims=True)
    before = np.cumsum(terms, 1) - terms
    shorter = before * B.powers(2)[1][1] + (total - before - terms)
    fresh = np.ones(letters.shape, bool)
    fresh[:, 1:] = letters[:, 1:] != letters[:, :-1]
    for row, place in np.argwhere(fresh & known.contains(min(size - 1, LONG), B.mix(shorter))):
        yield row, place, ""
    for letter in ALPHABET:
        row, place = np.nonzero(letters < letter)
        new = B.mix(np.full(1, letter, np.uint64) + np.uint64(1)) * B.powers(size)[0][size - 1 - place]
        hit = known.contains(min(size, LONG), B.mix(total[row, 0] - terms[row, place] + new))
        for k in np.flatnonzero(hit):
            yield row[k], place[k], chr(letter)


def near_pairs(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all ordered pairs of ``words`` (word, n) that one insertion, deletion or replacement parts."""
    known = build_filter(words.select("word").mapInArrow(_hash_words, "shard int, hashed long"), "shard", "hashed")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = batch["word"].to_pylist(), batch["n"].to_numpy()
            for rows, letters in by_length(batch["word"]):
                step = max(1, (1 << 20) // letters.shape[1])
                for first in range(0, len(rows), step):
                    own, edits = [], []
                    for row, place, letter in edit_hits(letters[first:first + step], known):
                        own.append(rows[first + row])
                        text = texts[own[-1]]
                        edits.append(text[:place] + letter + text[place + 1:])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([texts[row] for row in own], pa.string()), pa.array(counts[np.array(own, np.int64)], pa.int64()),
                         pa.array(edits, pa.string())], names=["word", "n", "near"])

    found = words.mapInArrow(probe, "word string, n long, near string")
    pairs = found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    sides = F.array(F.struct("word", "n", "near", "near_n"),
                    F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(sides))


def group_variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """Name each word's usual form: its most frequent near word, if that is ``factor`` times as frequent.

    Takes distinct words with their counts n. Returns word, form, root, n, n_near and form_n. Ties
    between near words go to the smallest in code-point order; root follows forms to the last one,
    and is the word itself where there is no form. An empty table gives an empty one.
    """
    words = store(words.select("word", "n"), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("word")))
    near = near_pairs(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = (F.col("best").isNotNull()) & (-F.col("best.order") >= factor * F.col("n"))
    forms = store(words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, -F.col("best.order")).alias("form_n")), "word-forms")
    # Counts grow by the factor along a chain of forms, which bounds its length; each step doubles the way covered.
    most = forms.agg(F.max("n")).first()[0] or 1
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(1 + math.log(most, factor)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = store(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")
    return (forms.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
