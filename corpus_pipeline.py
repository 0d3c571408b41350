"""From raw documents to packed training sequences: filter, remove copies and repeated passages, pack.

Every stage takes all that the one before it kept, as a stored table, and returns
documents with the same columns; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lottoflow.llm import language, packing, passages, quality, setjoin
from lottoflow.llm.storage import store
from lottoflow.sources.tables import table_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that a decision list learned from ``labels`` rejects."""
    rules = quality.fit_rules(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    judged = quality.with_statistics(docs, "_statistics")
    return judged.where(quality.rejected_by(rules, "_statistics").isNull()).drop("_statistics")


def keep_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str, min_share: float = 0.4) -> DataFrame:
    """Drop texts without letters, and texts in which no language holds ``min_share`` of the words.

    If no document has a ``lang`` to learn from, none can be judged and all stay.
    """
    model = language.fit(docs)
    if not model.languages:
        return docs
    judged = language.with_language(docs, model, "_language")
    return judged.where((F.col("_language.name") != language.UNKNOWN) & (F.col("_language.score") >= min_share)).drop("_language")


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the longest text of each doc_id; rows without an id all stay.

    If no id repeats, this costs a count by id, and the texts are not moved.
    """
    known = docs.where("doc_id is not null")
    if known.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    row = F.struct(F.octet_length("text").alias("size"), F.struct(*docs.columns).alias("row"))
    chosen = known.groupBy("doc_id").agg(F.max(row).alias("longest")).select("longest.row.*")
    return store(chosen.union(docs.where("doc_id is null")), "one-row-per-id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies (five-word shingles, four fifths alike).

    Repeated rows of a doc_id count as one document, and only one of them stays. Documents without an id all stay.
    """
    docs = one_row_per_id(docs)
    copies = setjoin.link_documents(docs, words=5, percent=80).where("doc_id != component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 200 bytes and more that an earlier document has, and drop documents of which nothing is left.

    Repeated rows of a doc_id count as one document, so they do not cut each other.
    """
    docs = one_row_per_id(docs)
    cut = passages.remove_repeats(docs, length=200, keep_first=True, as_text=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return (cut.withColumn("text", text).where("n_removed = 0 or trim(text) != ''")
            .withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenize and pack into sequences of 2048 tokens, alike documents next to each other; repeated rows go in once."""
    return packing.pack_documents(one_row_per_id(docs), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("quality rules", keep_good_quality),
    ("language", keep_known_language),
    ("near copies", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing each result before the next stage reads it."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
