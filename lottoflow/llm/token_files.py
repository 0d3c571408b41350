"""Token files: the ids of a corpus in document order, Huffman-coded in independent blocks.

A token file is a Parquet folder with one row per block. A block holds whole
documents: their ids and sizes, the packed codes, and a bit position for every
few hundred ids. The code lengths lie in a second folder beside it. Any block
decodes with these lengths alone, so readers can split the work at will.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottoflow.llm import huffman
from lottoflow.llm.storage import running_start
from lottoflow.llm.tokens import encoder

BLOCK_IDS = 1 << 16


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """(doc_id, n_tokens, ids): whole texts as binary ids, each text followed by ``end_id``.

    Ids take 16 bits if the vocabulary fits, else 32; :func:`read_ids` reads both. A null text counts as empty and gives the end id alone. Repeated rows are kept.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer_path)
        end = np.array([end_id], known.dtype).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                ids = [found + end for found in known.encode(part.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array([len(x) // len(end) for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "n_tokens", "ids"])
                pa.default_memory_pool().release_unused()  # else each worker holds on to some 80 MB, in later jobs too

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def read_ids(value: bytes, count: int) -> np.ndarray:
    """The ``count`` ids of a binary value, as unsigned numbers of 16 or 32 bits."""
    return np.frombuffer(value, "<u2" if len(value) < 4 * count else "<u4")


def count_ids(tokens: DataFrame) -> dict[int, int]:
    """How often each id occurs in the whole table; at most one entry per vocabulary item."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                values = part.column("ids").to_pylist()
                new = np.bincount(read_ids(b"".join(values), sum(part.column("n_tokens").to_pylist())), minlength=len(total))
                new[:len(total)] += total
                total = new
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], names=["id", "n"])

    counts = tokens.select("n_tokens", "ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return {row["id"]: row["n"] for row in counts.collect()}


def write_token_file(tokens: DataFrame, path: str, max_bits: int = huffman.MAX_BITS) -> None:
    """Write tokenized documents in ascending doc_id order; see the module's text for the format."""
    counts = count_ids(tokens)
    lengths = np.zeros(max(counts, default=0) + 1, np.uint8)
    if counts:
        dense = np.bincount(list(counts), list(counts.values()))
        lengths = huffman.code_lengths(dense, max_bits)
    codes = huffman.canonical_codes(lengths)

    def block(ids: list, sizes: list, parts: list) -> pa.RecordBatch:
        packed, checkpoints = huffman.pack(read_ids(b"".join(parts), sum(sizes)), lengths, codes)
        return pa.RecordBatch.from_pylist([{
            "first_doc": ids[0], "n_tokens": sum(sizes), "doc_ids": ids, "sizes": sizes,
            "checkpoints": checkpoints.tobytes(), "packed": packed}], schema=schema)

    schema = pa.schema([("first_doc", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("sizes", pa.list_(pa.int64())), ("checkpoints", pa.binary()), ("packed", pa.binary())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sizes, parts = [], [], []
        for batch in batches:
            for doc, size, value in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "n_tokens", "ids"))):
                ids.append(doc), sizes.append(size), parts.append(value)
                if sum(sizes) >= BLOCK_IDS:
                    yield block(ids, sizes, parts)
                    ids, sizes, parts = [], [], []
        if ids:
            yield block(ids, sizes, parts)

    (tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(pack, "first_doc long, n_tokens long, doc_ids array<long>, sizes array<long>, checkpoints binary, "
                       "packed binary").write.parquet(f"{path}/blocks"))
    spark = tokens.sparkSession
    spark.createDataFrame([(bytes(lengths),)], "code_lengths binary").write.parquet(f"{path}/code")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): every document, with the number of ids before it in the file."""
    blocks = spark.read.parquet(f"{path}/blocks").withColumn("block", F.struct("first_doc", F.xxhash64("packed", "doc_ids")))
    lengths = np.frombuffer(spark.read.parquet(f"{path}/code").first()["code_lengths"], np.uint8)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(lengths)
        for batch in batches:
            for at in range(0, batch.num_rows, 8):
                rows = batch.slice(at, 8).to_pylist()
                found = huffman.unpack_blocks([row["packed"] for row in rows], [np.frombuffer(row["checkpoints"], np.int64) for row in rows],
                                              [sum(row["sizes"]) for row in rows], table)
                for row, ids in zip(rows, found):
                    sizes = np.array(row["sizes"], np.int64)
                    ends = np.cumsum(sizes)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - sizes), pa.array(sizes),
                         pa.array([ids[e - s:e].tobytes() for s, e in zip(sizes, ends)], pa.binary())],
                        names=["doc_id", "start", "n_tokens", "ids"])

    starts = running_start(blocks.select("block", "n_tokens"), ["block"], "n_tokens", "start")
    return (blocks.drop("n_tokens").join(starts, "block")
            .select("doc_ids", "sizes", "checkpoints", "packed", "start")
            .mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary"))


def with_crc32(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the unsigned CRC-32 of their bytes."""
    return tokens.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
