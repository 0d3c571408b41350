"""Spelling variants against a comparison of all words with each other."""

import random

import pytest

from lottoflow.llm import spelling

WORDS = "word string, n long"


def one_edit_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_variants(counts: dict[str, int]) -> dict:
    near = {word: sorted((b for b in counts if one_edit_apart(word, b)), key=lambda b: (-counts[b], b)) for word in counts}
    form = {word: found[0] if found and counts[found[0]] >= 5 * counts[word] else None for word, found in near.items()}
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = form[word], root, counts[word], len(near[word]), counts.get(form[word])
    return out


def found(df) -> dict:
    return {row["word"]: (row["form"], row["root"], row["n"], row["n_near"], row["form_n"]) for row in df.collect()}


@pytest.mark.parametrize("letters", ["abc", "aéÿ÷"])
def test_variants_equal_a_comparison_of_all_words(spark, letters):
    chosen = random.Random(3)
    counts = {"".join(chosen.choices(letters, k=chosen.randint(6, 8))): 5 ** chosen.randint(1, 6) + chosen.randint(0, 1) for _ in range(400)}
    words = spark.createDataFrame(list(counts.items()), WORDS).repartition(3)
    assert found(spelling.group_variants(words)) == plain_variants(counts)


def test_forms_are_followed_to_the_last_one(spark):
    chain = {"abcdefghij"[:k] + "zzzzzzzzzz"[k:]: 5 ** (k + 1) for k in range(11)}
    result = found(spelling.group_variants(spark.createDataFrame(list(chain.items()), WORDS)))
    assert {row[1] for row in result.values()} == {"abcdefghij"}
    assert result == plain_variants(chain)


def test_very_long_words_and_no_words(spark):
    counts = {"x" * 3000: 5, "x" * 2999: 30, "x" * 64: 5, "x" * 63: 25, "x" * 65: 25}
    assert found(spelling.group_variants(spark.createDataFrame(list(counts.items()), WORDS))) == plain_variants(counts)
    assert spelling.group_variants(spark.createDataFrame([], WORDS)).count() == 0


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Straße-straßE strasse1 ÉCOLES école" for _ in range(5)] + [None, "", "STRASSE rare-word"]
    docs = spark.createDataFrame([(text, 1) for text in texts], "text string, word int")
    assert {tuple(row) for row in spelling.count_words(docs).collect()} == {("straße", 10), ("strasse", 6), ("Écoles", 5)}
