"""Phrase counts and collocations against plain counting of every word sequence."""

import random
import re
from collections import Counter

import pytest

from lottoflow.llm import phrases

SCHEMA = "text string, lang string, phrase int"


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain_counts(docs: list) -> dict[str, Counter]:
    """Occurrences of every phrase of one to five words, by language."""
    counts = {}
    for text, lang in docs:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower(text or "")):
            words = re.findall("[^\x20\x09]+", piece)
            found.update(tuple(words[k:k + size]) for size in range(1, 6) for k in range(len(words) - size + 1))
    return counts


def plain_collocations(docs: list, min_count: int, top: int) -> set:
    out = set()
    for lang, f in plain_counts(docs).items():
        n = sum(count for phrase, count in f.items() if len(phrase) == 1)
        candidates = {phrase: a for phrase, a in f.items() if len(phrase) > 1 and a >= min_count}
        inner = {phrase[i:j] for phrase, a in candidates.items() for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)
                 if j - i < len(phrase) and a >= f[phrase[i:j]]}
        scored = []
        for phrase, a in candidates.items():
            if phrase not in inner:
                score, _, left, right = min((1000 * a * n // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                            for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        out |= {(lang, rank, phrase.decode(), -a, left, right, n, -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)}
    return out


@pytest.fixture(scope="module")
def texts():
    """Invented texts with a common passage, repeated words, marks next to words, and odd rows."""
    chosen = random.Random(5)
    words = ["a", "B", "ça", "Ça", "d e", "f-g", "日本", "the", "of", "x" * 50]
    marks = [" ", "  ", "\t", " ", ", ", ".", "\n", " \r\n"]
    rows = [("".join(w + s for w, s in zip(chosen.choices(words, k=400), chosen.choices(marks, [30, 3, 3, 30, 2, 1, 1, 1], k=400))),
             chosen.choice(["en", "en", "de", None, "und"])) for _ in range(25)]
    return rows + [("one two three four five six", "en")] * 30 + [("a a a a", "fr")] * 10 + [(None, "en"), ("", None), (" \n.", "it")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*row, 7) for row in texts], SCHEMA).repartition(4)


@pytest.mark.parametrize("hash_bits", [64, 7])
def test_counts_equal_plain_counts_even_if_fingerprints_collide(docs, texts, hash_bits):
    found = {(row["lang"], row["phrase"]): row["n"] for row in phrases.count_phrases(docs, min_count=20, hash_bits=hash_bits).collect() if row["size"]}
    assert found == {(lang, " ".join(phrase)): n for lang, f in plain_counts(texts).items() for phrase, n in f.items() if n >= 20}


def test_collocations_equal_plain_scores(docs, texts):
    found = phrases.collocations(phrases.count_phrases(docs, min_count=20), top=40)
    assert {tuple(row) for row in found.collect()} == plain_collocations(texts, 20, 40)


def test_large_counts_stay_exact(spark):
    rows = [("en", 0, "", 10 ** 13), ("en", 1, "a", 10 ** 11 + 3), ("en", 1, "b", 10 ** 11 + 1), ("en", 2, "a b", 10 ** 11)]
    row, = phrases.collocations(spark.createDataFrame(rows, "lang string, size int, phrase string, n long")).collect()
    assert row["score"] == 1000 * 10 ** 11 * 10 ** 13 // ((10 ** 11 + 3) * (10 ** 11 + 1))


def test_no_texts(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert phrases.collocations(phrases.count_phrases(nothing)).count() == 0
