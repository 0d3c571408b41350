"""Whole-table jobs over ``documents`` and ``pages``: each applies one operator and returns a digest per row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lottoflow.llm import bytepair, language, packing, passages, phrases, quality, setjoin, sharding, token_files, urls, warc
from lottoflow.llm.storage import new_folder, store, text_or_empty
from lottoflow.sources.tables import table_path


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def _tokenizer(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def compressed_token_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokenize every document, write the ids as a Huffman-coded token file and read it back.

    Returns doc_id, start (ids of all documents before it), n_tokens and a checksum of the ids.
    """
    docs = _read(spark, tables_dir, "documents")
    tokens = store(token_files.tokenize(docs, _tokenizer("word_bpe_49k.json"), end_id=2), "token-ids")
    path = new_folder(spark, "token-file")
    token_files.write_token_file(tokens, path)
    return token_files.with_crc32(token_files.read_token_file(spark, path))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by fixed limits and by a decision list learned from ``labels``.

    Returns the word and line counts, whether the fixed limits fail, whether the
    document is kept, and the number of the learned rule that rejects it.
    """
    docs = _read(spark, tables_dir, "documents")
    rules = quality.fit_rules(docs, _read(spark, tables_dir, "labels"))
    judged = quality.with_statistics(docs.select("doc_id", "text")).drop("text")
    return (judged.withColumn("base_failed", quality.fails_base()).withColumn("rule", quality.rejected_by(rules))
            .select("doc_id", *(f"statistics.{c}" for c in quality.COUNTS[:5]), "base_failed",
                    (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens along a curve of alike documents; one row per piece."""
    docs = _read(spark, tables_dir, "documents")
    return packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json"), end_id=1).drop("ids")


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode the ids; returns the size and a checksum of both."""
    docs = _read(spark, tables_dir, "documents")
    coded = bytepair.encode_and_decode(docs, _tokenizer("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


#: Hosts and paths that people have decided on; the longest rule that fits a page wins.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL: fixed rules first, mined rules for the rest.

    A page's label is that of the document whose number stands in its path; a document
    of low quality or with toxic text counts as bad.
    """
    pages = (_read(spark, tables_dir, "pages").select("page_id", urls.url_host().alias("host"), urls.url_path().alias("path"))
             .withColumn("tokens", urls.url_tokens()))
    bad = (F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("bad")
    labels = _read(spark, tables_dir, "labels").select("doc_id", bad)
    number = F.expr("try_cast(regexp_extract(path, '/([0-9]+)[^/]*/?$', 1) as bigint)")
    rules = urls.mine_rules(pages.withColumn("doc_id", number).join(labels, "doc_id"))
    matched = urls.match_rules(pages, store(rules, "url-rules"), "page_id")
    rule = urls.fixed_rule(URL_RULES)
    verdict = F.coalesce(F.create_map(*(F.lit(x) for pair in URL_RULES.items() for x in pair))[F.col("rule")],
                         F.when(F.col("confidence").isNotNull(), "block").otherwise("allow"))
    return (pages.join(matched, "page_id", "left").withColumn("rule", rule)
            .select("page_id", "host", "path", "rule", verdict.alias("verdict"), "confidence", "rule_tokens"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives, read these back and merge their indexes into one capture history.

    The table has no capture times, so pages count as captured one second apart, in order of their number,
    which starts over after 2^32.
    """
    path = new_folder(spark, "archives")
    captured_at = F.timestamp_seconds(F.pmod("page_id", F.lit(1 << 32)))
    warc.write_archives(_read(spark, tables_dir, "pages").withColumn("captured_at", captured_at), path)
    entries = store(warc.read_archives(spark, path), "archive-index")
    return warc.merge_indexes(entries).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the language of every document with a model learned from four fifths of the labelled ones."""
    docs = _read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = language.fit(docs.where(~held_out))
    return (language.with_language(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out.alias("held_out"), F.col("language.name").alias("lang_pred"), "language.score"))


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link documents whose three-word shingles agree to nine tenths, and name each group after its smallest id."""
    return setjoin.link_documents(_read(spark, tables_dir, "documents"), words=3, percent=90)


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every byte that a 200-byte string found elsewhere covers, all copies included; returns what is left as a checksum."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", text_or_empty().alias("text"))
    cut = passages.remove_repeats(docs, length=200, keep_first=False)
    return cut.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_removed", "n_spans",
                      F.sha2("kept", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Write all documents into shards of nearly equal bytes and read these back; returns each document's shard and row there.

    A document's size is that of its text plus one byte, so that empty ones count too.
    """
    size = F.octet_length(text_or_empty()) + F.lit(1).cast("long")
    path = new_folder(spark, "shards")
    docs = _read(spark, tables_dir, "documents")
    sharding.write_shards(docs, path, new_folder(spark, "shard-map"), ["doc_id"], size, shards)
    written = spark.read.schema(T.StructType([*docs.schema, T.StructField("shard_row", T.LongType()), T.StructField("shard", T.IntegerType())])).parquet(path)
    return written.select("doc_id", size.alias("size"), F.crc32(text_or_empty()).alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
                          F.col("shard_row").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                          sharding.virtual_slot("doc_id").alias("virtual_slot"))


def top_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest collocations of two to five words in each language, from all occurrences in all documents."""
    return phrases.collocations(phrases.count_phrases(_read(spark, tables_dir, "documents")))
