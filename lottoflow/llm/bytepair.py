"""Byte-level BPE as relational work: recursive DuckDB queries inside each Spark task.

A word is a set of rows (word, position, token), one per byte at first. Each
round joins neighbouring tokens with the merge table and contracts the word's
pair of lowest rank, until no pair is left. Decoding looks up the bytes of each id
and strings them together. Words are merged once per task, however often they occur.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from lottoflow.llm.tokens import code_pieces

#: How texts are cut into words before any merge; part of the vocabulary's definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A merge of rank r only makes tokens whose own merges rank higher, so all places of the lowest pair contract in
#: one round; where they overlap, as in "aaa", every second one counts from the left. Rows stay in the order of
#: (word, spot): one thread, the merge table always on the build side, and windows that stream.
ENCODE_SQL = """
WITH RECURSIVE parts(word, spot, token, open) AS (
    SELECT word, spot, token, true FROM bytes
  UNION ALL
    (WITH pairs AS MATERIALIZED (
        SELECT p.word, p.token, m.merged
        FROM (SELECT word, token, CASE WHEN lead(word) OVER () = word THEN lead(token) OVER () END AS following
              FROM parts WHERE open) p
        LEFT JOIN merges m ON m.first = p.token AND m.second = p.following),
    lowest AS (SELECT word, min(merged) AS merged FROM pairs GROUP BY word),
    hits AS (
        SELECT p.word, p.token, p.merged, l.merged IS NOT NULL AS open, row_number() OVER () AS spot,
               coalesce(p.merged = l.merged, false) AS hit
        FROM pairs p LEFT JOIN lowest l ON l.word = p.word),
    runs AS (
        SELECT *, max(CASE WHEN hit THEN 0 ELSE spot END) OVER (ROWS UNBOUNDED PRECEDING) AS before_run FROM hits),
    chosen AS (SELECT *, hit AND (spot - before_run) % 2 = 1 AS contract FROM runs),
    after AS (SELECT *, lag(contract, 1, false) OVER () AS swallowed FROM chosen)
    SELECT word, spot, CASE WHEN contract THEN merged ELSE token END, open FROM after WHERE NOT swallowed))
SELECT word, token FROM parts WHERE NOT open ORDER BY word, spot
"""

def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairCoder:
    """Encodes and decodes batches of texts; remembers up to ``max_words`` encoded words."""

    def __init__(self, path: str, max_words: int = 300_000, words_per_query: int = 60_000):
        ranks = load_ranks(path)
        self.byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        merges = [(ranks[token[:k]], ranks[token[k:]], rank) for token, rank in ranks.items()
                  for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        self.db.execute("SET disabled_optimizers = 'join_order,build_side_probe_side'")
        first, second, merged = (pa.array(column, pa.int32()) for column in zip(*merges))
        self._table("merges", first=first, second=second, merged=merged)
        tokens = dict(zip(ranks.values(), ranks))
        self.letters = pa.array([tokens.get(k) for k in range(max(tokens) + 1)], pa.large_binary())
        self.numerals = pa.array([b"%d " % k for k in range(max(tokens) + 1)], pa.large_binary())
        self.pattern = regex.compile(SPLIT_PATTERN)
        self.max_words, self.words_per_query = max_words, words_per_query
        self.words: dict[str, bytes] = {}  # and longer pieces

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TEMP TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def _merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word, from one recursive query."""
        data = [word.encode() for word in words]
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        position = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        self._table("bytes", word=pa.array(np.repeat(np.arange(len(data)), sizes)), spot=pa.array(position),
                    token=pa.array(self.byte_ids[np.frombuffer(b"".join(data), np.uint8)]))
        found = self.db.execute(ENCODE_SQL).fetchnumpy()
        ends = np.searchsorted(found["word"], np.arange(len(data) + 1))
        ids = np.asarray(found["token"], np.int32).tobytes()
        return [ids[4 * a:4 * b] for a, b in zip(ends[:-1], ends[1:])]

    def _codes(self, pieces: pa.Array) -> pa.Array:
        """The ids of each piece of a text: a word with what stands around it."""
        if len(self.words) > self.max_words:
            self.words.clear()
        texts = pieces.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        found = {text: self.pattern.findall(text) for text in texts if text not in self.words}
        new = list({word for words in found.values() for word in words}.difference(self.words))
        for at in range(0, len(new), self.words_per_query):
            some = new[at:at + self.words_per_query]
            self.words.update(zip(some, self._merge(some)))
        self.words.update((text, b"".join([self.words[word] for word in words])) for text, words in found.items() if len(words) > 1)
        return pa.array([self.words[text] for text in texts], pa.large_binary())

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, ids, row offsets) for blocks of whole texts."""
        for row, ends, codes in code_pieces(column, self._codes):
            yield row, np.frombuffer(codes, np.int32), ends // 4


def spell(ids: np.ndarray, offsets: np.ndarray, names: pa.Array) -> list[memoryview]:
    """The names of each row's ids, strung together."""
    if not len(ids):
        return [memoryview(b"")] * (len(offsets) - 1)
    _, ends, joined = names.take(pa.array(ids)).buffers()
    ends, joined = np.frombuffer(ends, np.int64)[offsets].tolist(), memoryview(joined)
    return [joined[start:end] for start, end in zip(ends[:-1], ends[1:])]


@lru_cache(maxsize=1)
def coder(path: str) -> BytePairCoder:
    """One coder per Python worker and file, kept from task to task."""
    return BytePairCoder(path)


def encode_and_decode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, ids, decoded): whole texts encoded, and their ids decoded again.

    A null text counts as empty and has no ids. ``ids_sha256`` is taken over the decimal ids with one space between.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = coder(ranks_path)
        for batch in batches:
            for row, ids, offsets in known.encode(batch.column("text")):
                digests = [hashlib.sha256(decimals[:-1]).hexdigest() for decimals in spell(ids, offsets, known.numerals)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(digests)), pa.array(np.diff(offsets)), pa.array(digests),
                     pa.array([ids[start:end].tobytes() for start, end in zip(offsets[:-1], offsets[1:])], pa.binary()),
                     pa.array(map(bytes, spell(ids, offsets, known.letters)), pa.binary())],
                    names=["doc_id", "n_tokens", "ids_sha256", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, ids binary, decoded binary")
