"""Document fingerprints by winnowing, in Spark SQL functions alone.

Every run of five words is hashed; of each eight neighbouring hashes the
smallest is kept, the rightmost on ties. Two texts that share twelve words in a
row share at least one mark, wherever the passage stands.

A mark is one long: the upper 34 bits of the hash, then 30 bits that count the
word position down from 2**30 - 1. So the smallest mark of a window is the one
with the smallest hash and, among equal hashes, the rightmost position. No text
that fits in memory has 2**30 words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM_WORDS = 5
WINDOW = 8
POSITION_BITS = 30
POSITION_MASK = (1 << POSITION_BITS) - 1


def _beside(values: str, distance: int, combine) -> Column:
    """Combine each element with the one ``distance`` further on (null past the end)."""
    return F.zip_with(values, F.slice(values, distance + 1, F.size(values)), combine)


def with_fingerprint(df: DataFrame, text: str, column: str) -> DataFrame:
    """Add ``column``: the text's marks as an array of longs, in order of position.

    A text with fewer than five words has one gram, the whole text. A text that is null
    or has no word has no marks. Equal texts have equal fingerprints. Longer grams and
    windows are put together from shorter ones, so the cost per word stays the same.
    """
    pair, smaller = (lambda x, y: F.xxhash64(x, y)), (lambda x, y: F.least(x, y))
    step, size = "_fingerprint_step", F.size("_fingerprint_step")
    first = lambda drop: F.slice(step, 1, F.greatest(size - drop, F.least(size, F.lit(1))))
    words = F.split(F.trim(F.coalesce(F.col(text), F.lit("")), F.lit(" \t\n\x0b\f\r")), "[\\x20\\x09-\\x0D]+")
    df = df.withColumn(step, F.filter(words, lambda w: w != ""))
    df = df.withColumn("_fingerprint_words", F.transform(step, lambda w: F.xxhash64(w)))
    df = df.withColumn(step, _beside("_fingerprint_words", 1, pair))
    df = df.withColumn(step, _beside(step, 2, pair))
    df = df.withColumn(step, F.zip_with(step, F.slice("_fingerprint_words", GRAM_WORDS, size), pair))
    df = df.withColumn(step, first(GRAM_WORDS - 1))
    df = df.withColumn(step, F.transform(step, lambda h, at: h.bitwiseAND(F.lit(~POSITION_MASK)).bitwiseOR(F.lit(POSITION_MASK) - at)))
    for distance in (1, 2, 4):
        df = df.withColumn(step, _beside(step, distance, smaller))
    return df.withColumn(column, F.array_distinct(first(WINDOW - 1))).drop(step, "_fingerprint_words")


def mark_positions(marks: Column | str) -> Column:
    """Word position of each mark."""
    return F.transform(marks, lambda m: F.lit(POSITION_MASK) - m.bitwiseAND(F.lit(POSITION_MASK)))


def mark_hashes(marks: Column | str) -> Column:
    """The distinct hashes of the marks, without their positions."""
    return F.array_distinct(F.transform(marks, lambda m: F.shiftright(m, POSITION_BITS)))


def render(marks: Column | str) -> Column:
    """A fingerprint as text: its marks in hexadecimal, joined by spaces."""
    return F.array_join(F.transform(marks, lambda m: F.hex(m)), " ")


def likeness(left: Column | str, right: Column | str) -> Column:
    """Jaccard similarity of two sets of mark hashes; two empty sets are alike."""
    union = F.size(F.array_union(left, right))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(left, right)) / union)


def with_next(df: DataFrame, key: str, columns: list[str], ranges: int) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller ``key``; after the last comes the first.

    The keys are cut into ranges at some of their own values. The row at each cut also
    travels to the range above it as its end, so every range finds its successors alone:
    one shuffle, and no task sees more than its range. Rows with a null key come after all
    others; rows with equal keys follow each other in an arbitrary order.
    """
    cuts = df.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)] + [1.0], 100 * ranges), F.max(key)).first()
    cuts = sorted({*(cuts[0] or ()), cuts[1]} - {None})
    width = max(1, int(len(cuts) ** 0.5))
    below = lambda values: F.size(F.filter(values, lambda cut: cut < F.col(key)))
    cut_array = lambda values: F.array(*map(F.lit, values)).cast("array<bigint>")
    coarse = below(cut_array(cuts[::width]))
    start = F.greatest(coarse - 1, F.lit(0)) * width
    df = df.withColumn("_range", F.when(F.col(key).isNull(), 0).otherwise(
        start + below(F.slice(cut_array(cuts), start + 1, F.lit(width)))))
    homes = F.array(F.struct(F.col("_range").alias("range"), F.lit(False).alias("guest")))
    above = F.array(F.struct(((F.col("_range") + 1) % max(1, len(cuts))).alias("range"), F.lit(True).alias("guest")))
    at_cut = F.array_contains(F.slice(cut_array(cuts), F.col("_range") + 1, F.lit(1)), F.col(key))
    df = df.withColumn("_place", F.explode(F.when(at_cut, F.concat(homes, above)).otherwise(homes)))
    order = Window.partitionBy("_place.range").orderBy("_place.guest", F.desc_nulls_last(key))
    df = df.withColumn("_next", F.lead(F.struct(*columns)).over(order)).where(~F.col("_place.guest"))
    return df.withColumns({f"next_{column}": F.col(f"_next.{column}") for column in columns}).drop("_range", "_place", "_next")
