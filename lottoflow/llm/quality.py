"""Quality rules: text statistics, and decision lists learned from labelled documents.

A decision list is an ordered list of threshold conjunctions. Sequential covering
grows one rule at a time on two thirds of the labelled documents, prunes it on the
rest, removes what it covers and goes on. The result is a plain Spark expression
that people can read, review and edit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lottoflow.llm import bytetext as B
from lottoflow.llm.storage import bounded_sample

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_upper", "n_digits", "n_punctuation")
#: What rules may test, as (numerator, denominator) of the counts; None stands for the count itself.
MEASURES = {
    "n_words": ("n_words", None),
    "mean_word_chars": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "repeat_share": ("n_repeat_words", "n_words"),
    "distinct_share": ("n_distinct_words", "n_words"),
    "upper_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "dup_lines_per_word": ("n_dup_lines", "n_words"),
}


def _byte_set(values: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(values)] = True
    return table


_SYMBOL = _byte_set(SYMBOLS.encode())
_UPPER = _byte_set(bytes(range(ord("A"), ord("Z") + 1)))
_DIGIT = _byte_set(b"0123456789")
_PUNCTUATION = _byte_set(b"!?.,;:()[]{}\"'/\\=+-_~^@`")


def _later_equals(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(items that equal an item of the same row found before them, items with any equal in their row)."""
    key = B.mix(hashes + rows.astype(np.uint64) * np.uint64(B.BASE))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    later, shared = np.zeros(len(key), bool), np.zeros(len(key), bool)
    later[order[1:][same]] = True
    shared[order[1:][same]] = shared[order[:-1][same]] = True
    return later, shared


def count_block(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The counts of each row of one block of texts."""
    start, end, by_row = B.find_words(data, offsets)
    rows, running = B.row_of(by_row), B.running_hash(data)
    words = B.span_hash(running, start, end)
    again, _ = _later_equals(words, rows)
    at, windows = B.word_windows(words, rows, WINDOW_WORDS)
    _, repeated = _later_equals(windows, rows[at])
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, at[repeated], 1)
    np.add.at(edges, at[repeated] + WINDOW_WORDS, -1)
    covered = np.cumsum(edges)[:-1] > 0
    # Lines end at a newline or where the text does.
    breaks = np.flatnonzero(data == 0x0A)
    line_start = np.union1d(breaks + 1, offsets[:-1])
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))
    line_end = line_end - ((line_end > line_start) & (data[line_end - 1] == 0x0A))
    has_word = np.searchsorted(start, line_end) > np.searchsorted(start, line_start)
    line_start, line_end = line_start[has_word], line_end[has_word]
    line_rows = np.searchsorted(offsets, line_start, "right") - 1
    copies, _ = _later_equals(B.span_hash(running, line_start, line_end), line_rows)
    count = lambda flags: B.count_by_row(flags, offsets)
    return {
        "n_words": np.diff(by_row),
        "word_chars": count(~B.SPACE[data] & ((data & 0xC0) != 0x80)),
        "n_symbols": count(_SYMBOL[data]),
        "n_dup_lines": np.bincount(line_rows[copies], minlength=len(offsets) - 1),
        "n_repeat_words": B.count_by_row(covered, by_row),
        "n_distinct_words": B.count_by_row(~again, by_row),
        "n_upper": count(_UPPER[data]),
        "n_digits": count(_DIGIT[data]),
        "n_punctuation": count(_PUNCTUATION[data]),
    }


def with_statistics(docs: DataFrame, column: str = "statistics", text: str = "text") -> DataFrame:
    """Add a struct column with the counts of every whole text; a column of that name is replaced.

    A null text counts as empty: all counts are 0. Words are runs without ASCII white space.
    """
    docs = docs.drop(column)
    kind = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [count_block(data, offsets) for _, data, offsets in B.text_blocks(batch.column(text))]
            columns = [pa.array(np.concatenate([b[name] for b in blocks]) if blocks else [], pa.int64())
                       for name in COUNTS]
            counts = pa.StructArray.from_arrays(columns, names=list(COUNTS))
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], names=[*batch.schema.names, column])

    return docs.mapInArrow(count, T.StructType([*docs.schema.fields, T.StructField(column, kind)]))


@dataclass(frozen=True)
class Condition:
    """``measure <= limit`` or, with ``above``, ``measure > limit``."""

    measure: str
    above: bool
    limit: float

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.limit:.6g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction that rejects what it covers."""

    conditions: tuple[Condition, ...]
    precision: float
    covered: int

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions)) + f"  ({self.precision:.2f} of {self.covered})"


def measure_arrays(counts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """The measures of many documents from their counts, in the arithmetic of :func:`measure_column`."""
    return {name: counts[top].astype(float) / np.maximum(counts[under], 1) if under else counts[top].astype(float)
            for name, (top, under) in MEASURES.items()}


def measure_column(statistics: str, measure: str) -> Column:
    """One measure as a Spark column over a statistics struct."""
    top, under = MEASURES[measure]
    value = F.col(f"{statistics}.{top}").cast("double")
    return value / F.greatest(F.col(f"{statistics}.{under}"), F.lit(1)) if under else value


def _covers(conditions: list[Condition], values: dict[str, np.ndarray]) -> np.ndarray:
    size = len(next(iter(values.values())))
    return reduce(np.logical_and, ((values[c.measure] > c.limit) == c.above for c in conditions), np.ones(size, bool))


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, max_conditions: int) -> list[Condition]:
    """Add the condition with the best information gain until only bad documents are covered."""
    conditions: list[Condition] = []
    inside = np.ones(len(bad), bool)
    while len(conditions) < max_conditions and (inside & ~bad).any():
        base = np.log2(bad[inside].mean())
        best, gain = None, 1e-9
        for name, value in values.items():
            x, y = value[inside], bad[inside]
            order = np.argsort(x, kind="stable")
            x, hits = x[order], np.cumsum(y[order])
            cuts = np.flatnonzero(x[1:] > x[:-1])
            for above in (False, True):
                right = hits[-1] - hits[cuts] if above else hits[cuts]
                all_ = len(x) - cuts - 1 if above else cuts + 1
                gains = np.where(right > 0, right * (np.log2(np.maximum(right, 1) / all_) - base), 0)
                if len(gains) and gains.max() > gain:
                    k = cuts[gains.argmax()]
                    best, gain = Condition(name, above, float((x[k] + x[k + 1]) / 2)), gains.max()
        if best is None:
            break
        conditions.append(best)
        inside &= (values[best.measure] > best.limit) == best.above
    return conditions


def learn_rules(counts: dict[str, np.ndarray], bad: np.ndarray, min_precision: float = 0.8,
                min_covered: int = 10, max_conditions: int = 4, max_rules: int = 20) -> list[Rule]:
    """Learn an ordered list of rules that reject bad documents.

    A rule is kept only if at least ``min_precision`` of what it covers in the
    pruning third, and overall, is bad. The list ends with the first rule that
    falls short, so few good documents are lost. No bad examples: no rules.
    """
    values, rules = measure_arrays(counts), []
    fold = np.arange(len(bad)) % 3 == 2
    left = np.ones(len(bad), bool)
    while len(rules) < max_rules and (left & bad & ~fold).sum() >= min_covered:
        pick = left & ~fold
        conditions = _grow({k: v[pick] for k, v in values.items()}, bad[pick], max_conditions)
        check = left & fold
        held = {k: v[check] for k, v in values.items()}

        def worth(length: int) -> float:
            inside = _covers(conditions[:length], held)
            return (2 * bad[check][inside].sum() - inside.sum()) / max(inside.sum(), 1)

        if not conditions:
            break
        conditions = conditions[:max(range(1, len(conditions) + 1), key=worth)]
        inside = _covers(conditions, values) & left
        hits, hits_held = bad[inside], bad[inside & fold]
        if len(hits) < min_covered or hits.mean() < min_precision or not len(hits_held) or hits_held.mean() < min_precision:
            break
        rules.append(Rule(tuple(conditions), float(hits.mean()), len(hits)))
        left &= ~inside
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000, **options) -> list[Rule]:
    """Learn the list from ``labels`` (doc_id, quality: 0 is bad) and the documents' statistics.

    At most ``max_labelled`` labelled documents, spread evenly by a hash of their id, reach
    the driver, as counts only. Rows with a null id or quality are left out.
    """
    known = labels.select("doc_id", "quality").where("doc_id is not null and quality is not null")
    known = bounded_sample(known, "doc_id", max_labelled)
    sample = (with_statistics(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))
              .select("doc_id", "quality", "statistics.*").orderBy(F.xxhash64("doc_id"), *COUNTS, "quality").toPandas())
    return learn_rules({c: sample[c].to_numpy() for c in COUNTS}, sample["quality"].to_numpy() == 0, **options)


def rejected_by(rules: list[Rule], statistics: str = "statistics") -> Column:
    """Number (from 1) of the first rule that covers a document, else null: one ordered ``when`` chain."""
    chain = F.when(F.lit(False), F.lit(0))
    for number, rule in enumerate(rules, 1):
        tests = [(measure_column(statistics, c.measure) > c.limit) if c.above
                 else (measure_column(statistics, c.measure) <= c.limit) for c in rule.conditions]
        chain = chain.when(reduce(Column.__and__, tests), F.lit(number))
    return chain


def fails_base(statistics: str = "statistics", min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """Too short, or too many words in repeated five-word windows."""
    words, repeated = F.col(f"{statistics}.n_words"), F.col(f"{statistics}.n_repeat_words")
    return (words < min_words) | (100 * repeated > max_repeat_percent * words)
