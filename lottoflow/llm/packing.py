"""Pack token sequences along a Hilbert curve, so that neighbours in a training sequence are alike.

Each document becomes a point: its hashed words are projected to a few
dimensions. Documents are ordered by the point's place on a Hilbert curve, and
the stream of their ids is cut every ``length`` tokens. Only the last sequence
needs padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lottoflow.llm import bytetext as B
from lottoflow.llm.storage import running_start, store
from lottoflow.llm.token_files import read_ids, tokenize

DIMENSIONS = 3
BITS = 16


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each point (rows of unsigned ints below 2**bits) on the Hilbert curve through the grid."""
    x = points.astype(np.int64).T.copy()
    # Undo the rotations from the coarsest cell down, then read the bits as a Gray code.
    for level in range(bits - 1, 0, -1):
        bit, below = 1 << level, (1 << level) - 1
        for axis in range(len(x)):
            flip = (x[axis] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[axis]) & below)
            x[0] = np.where(flip, x[0] ^ below, x[0] ^ swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    carry = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        carry ^= np.where((x[-1] >> level) & 1, (1 << level) - 1, 0)
    x ^= carry
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(len(x)):
            key = (key << 1) | ((x[axis] >> level) & 1)
    return key


def document_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Grid point of each text: mean of its words' random directions, scaled by the spread of such a mean."""
    start, end, by_row = B.find_words(data, offsets)
    words, count = B.span_hash(B.running_hash(data), start, end), np.diff(by_row)
    axes = []
    for axis in range(DIMENSIONS):
        total = np.zeros(len(words) + 1)
        np.cumsum(((words >> np.uint64(16 * axis)) & np.uint64(0xFFFF)).astype(float) / 0xFFFF - 0.5, out=total[1:])
        mean = (total[by_row[1:]] - total[by_row[:-1]]) / np.maximum(count, 1)
        axes.append(np.clip((mean / 0.5 + 1) / 2 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64))
    return np.stack(axes, axis=1)


def curve_keys(docs: DataFrame) -> DataFrame:
    """(doc_id, curve_key) of every whole text; texts without words share one key."""
    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [hilbert_key(document_points(data, offsets)) for _, data, offsets in B.text_blocks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(keys) if keys else [], pa.int64())],
                names=["doc_id", "curve_key"])

    return docs.select("doc_id", "text").mapInArrow(locate, "doc_id long, curve_key long")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048) -> DataFrame:
    """Cut all documents, in curve order, into sequences of ``length`` tokens.

    Returns one row per piece: doc_id, start (the document's ids before it),
    length, ids_crc32 (of 32-bit little-endian ids), doc_tokens, sequence_id,
    offset and the ids. Each id lies in one piece. A null text is the end id
    alone. Document ids must be unique; a null id is left out.
    """
    docs = docs.where("doc_id is not null")
    tokens = store(tokenize(docs, tokenizer_path, end_id), "packing-ids")
    sizes = tokens.select("doc_id", "n_tokens").join(curve_keys(docs), "doc_id")
    places = running_start(sizes, ["curve_key", "doc_id"], "n_tokens", "place").select("doc_id", "place")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids")
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part, pieces = batch.slice(at, 256), []
                for doc, size, value, place in zip(*(part.column(c).to_pylist() for c in ("doc_id", "n_tokens", "ids", "place"))):
                    ids, start = read_ids(value, size).astype("<u4"), 0
                    while start < size:
                        sequence, offset = divmod(place + start, length)
                        piece = ids[start:start + length - offset].tobytes()
                        pieces.append((doc, start, len(piece) // 4, zlib.crc32(piece), size, sequence, offset, piece))
                        start += length - offset
                kinds = [pa.int64()] * 7 + [pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*pieces), kinds)], names=list(names))

    return tokens.join(places, "doc_id").select("doc_id", "n_tokens", "ids", "place").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary")
