"""Stages of the corpus pipeline on small made-up tables."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("stage", [corpus_pipeline.keep_one_of_each_group, corpus_pipeline.cut_repeated_passages,
                                   corpus_pipeline.pack_sequences])
def test_a_repeated_row_counts_once(spark, stage):
    rows = [(k, " ".join(f"word{k}x{n}" for n in range(60))) for k in (1, 2)]
    rows = [(k, text, len(text)) for k, text in rows]
    once, twice = (spark.createDataFrame(x, "doc_id long, text string, n_chars long") for x in (rows, [*rows, rows[0]]))
    found = sorted(stage(spark, twice, "").collect())
    assert {r["doc_id"] for r in found} == {1, 2}
    assert found == sorted(stage(spark, once, "").collect())


def test_documents_without_an_id_stay(spark):
    text = " ".join(f"word{n}" for n in range(60))
    rows = [(1, text), (2, text), (None, text), (None, "other words " * 30), (3, None)]
    docs = spark.createDataFrame([(k, t, len(t or "")) for k, t in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "3", "None", "None"]


def test_without_language_labels_all_documents_stay(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_language(spark, docs, "").count() == 2
