"""Language identification word by word with a linear-chain conditional random field.

Each word has weights from its prefixes, suffixes, letter trigrams and, for words
seen in training, itself. Learned transitions tie neighbours together, and
forward-backward gives the probability of each language at each word, so mixed
texts get a language per passage and a share for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lottoflow.llm import bytetext as B
from lottoflow.llm.storage import bounded_sample

HASH_BITS = 16
AFFIXES = (1, 2, 3, 4)
UNKNOWN = "und"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True


@dataclass(frozen=True)
class Features:
    """Hashed features of a block of texts: ``slots`` has one row per word, trigrams come as (word, slot) pairs."""

    slots: np.ndarray
    trigram_words: np.ndarray
    trigram_slots: np.ndarray
    by_row: np.ndarray


def extract(data: np.ndarray, offsets: np.ndarray) -> Features:
    """Features of all words that have a letter; others are skipped. Words end at white space, digits and punctuation."""
    data = _LOWER[data]
    data = np.where(_LETTER[data], data, np.uint8(0x20))
    start, end, by_row = B.find_words(data, offsets)
    running = B.running_hash(data)
    kinds = iter(range(1, 99))

    def slot(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        tagged = B.span_hash(running, first, last) + np.uint64(next(kinds) * B.BASE % (1 << 64))
        return (B.mix(tagged) >> np.uint64(64 - HASH_BITS)).astype(np.int32)

    slots = [slot(start, end)]
    slots += [slot(start, np.minimum(start + k, end)) for k in AFFIXES]
    slots += [slot(np.maximum(end - k, start), end) for k in AFFIXES]
    sizes = np.maximum(end - start - 2, 0)
    words = np.repeat(np.arange(len(start)), sizes)
    at = np.arange(len(words)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + start[words]
    return Features(np.stack(slots, axis=1), words, slot(at, at + 3), by_row)


@dataclass(frozen=True)
class Model:
    """Emission weights per feature slot and language, transition scores, and scores of the first word."""

    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray
    first: np.ndarray

    def emissions(self, features: Features) -> np.ndarray:
        scores = self.weights[features.slots].sum(axis=1)
        for k in range(len(self.languages)):
            scores[:, k] += np.bincount(features.trigram_words, self.weights[features.trigram_slots, k], len(scores))
        return scores


def _run(weights: np.ndarray, fresh: np.ndarray, links: np.ndarray, reset: np.ndarray) -> np.ndarray:
    """Normalized v[t] = (v[t-1] * weights[t]) @ links, or ``reset`` where ``fresh[t]``, in one scan of stretches.

    All stretches first run side by side from every unit vector; then one vector
    walks over their results; then all stretches run again from what enters them.
    """
    count, size = weights.shape
    stretch = max(1, int(count ** 0.5))
    rows = -(-count // stretch)
    padded, first = np.ones((rows * stretch, size)), np.zeros(rows * stretch, bool)
    padded[:count], first[:count] = weights, fresh
    padded, first = padded.reshape(rows, stretch, size), first.reshape(rows, stretch)

    def step(vectors: np.ndarray, k: int) -> np.ndarray:
        moved = ((vectors * padded[:, k, None]).reshape(-1, size) @ links).reshape(vectors.shape)
        moved[first[:, k]] = vectors[first[:, k]].sum(axis=2, keepdims=True) * reset
        return moved / moved.max(axis=(1, 2), keepdims=True)

    product = np.broadcast_to(np.eye(size), (rows, size, size))
    for k in range(stretch):
        product = step(product, k)
    vector, entering = np.full(size, 1 / size), np.zeros((rows, 1, size))
    for row in range(rows):
        entering[row] = vector
        vector = vector @ product[row]
        vector /= vector.sum()
    out = np.zeros((rows, stretch, size))
    for k in range(stretch):
        entering = step(entering, k)
        out[:, k] = entering[:, 0]
    return out.reshape(-1, size)[:count]


def forward_backward(model: Model, emissions: np.ndarray, by_row: np.ndarray) -> np.ndarray:
    """Probability of each language at each word, given the whole text around it. Texts do not touch each other."""
    if not len(emissions):
        return emissions
    local = np.exp(np.clip(emissions - emissions.max(axis=1, keepdims=True), -60, 0))
    starts = by_row[:-1][np.diff(by_row) > 0]
    fresh = np.zeros(len(local), bool)
    fresh[starts] = True
    links = np.exp(model.transitions)
    ahead = _run(np.roll(local, 1, axis=0), fresh, links, np.exp(model.first))
    back = _run(np.roll(local[::-1], 1, axis=0), np.roll(fresh[::-1], 1), links.T, np.ones(len(links)))[::-1]
    both = ahead * local * back
    return both / both.sum(axis=1, keepdims=True)


def train(texts: list[str], languages: list[str], epochs: int = 4, batch_bytes: int = 100_000, rate: float = 0.05) -> Model:
    """Fit weights and transitions by adaptive gradient ascent on the likelihood of each text's language at all its words."""
    names = tuple(sorted(set(languages)))
    size = len(names)
    model = Model(names, np.zeros((1 << HASH_BITS, size), np.float32), np.eye(size) * 3, np.zeros(size))
    if not names:
        return model
    squares = {name: np.full_like(getattr(model, name), 1e-2) for name in ("weights", "transitions", "first")}
    target = np.array([names.index(name) for name in languages])
    batches = [(row, extract(data, offsets)) for row, data, offsets in B.text_blocks(pa.array(texts, pa.string()), batch_bytes)]
    for _ in range(epochs):
        for row, features in batches:
            by_row = features.by_row
            if not by_row[-1]:
                continue
            truth = np.repeat(target[row:row + len(by_row) - 1], np.diff(by_row))
            posterior = forward_backward(model, model.emissions(features), by_row)
            miss = np.eye(size)[truth] - posterior
            gradient = np.zeros_like(model.weights)
            flat = features.slots.ravel()
            for k in range(size):
                gradient[:, k] = np.bincount(flat, np.repeat(miss[:, k], features.slots.shape[1]), 1 << HASH_BITS)
                gradient[:, k] += np.bincount(features.trigram_slots, miss[features.trigram_words, k], 1 << HASH_BITS)
            inside = np.ones(len(truth), bool)
            inside[by_row[:-1][np.diff(by_row) > 0]] = False
            seen = np.eye(size)[truth]
            links = seen[:-1][inside[1:]].T @ seen[1:][inside[1:]] - posterior[:-1][inside[1:]].T @ posterior[1:][inside[1:]]
            for name, change in (("weights", gradient), ("transitions", links), ("first", miss[~inside].sum(axis=0))):
                change = change / len(truth) ** 0.5
                squares[name] += change ** 2
                getattr(model, name)[...] += rate * change / np.sqrt(squares[name])
            np.clip(model.transitions, -4, 4, out=model.transitions)
    return model


def fit(docs: DataFrame, max_documents: int = 1500) -> Model:
    """Train on at most ``max_documents`` texts of ``docs`` (doc_id, text, lang), spread evenly by a hash of the id.

    Rows with a null id, text or lang are left out. Without any labelled text the model knows no language.
    """
    known = docs.where("doc_id is not null and text is not null and lang is not null")
    ids = bounded_sample(known.select("doc_id"), "doc_id", max_documents)
    rows = known.join(F.broadcast(ids), "doc_id").select("doc_id", "text", "lang").toPandas().sort_values(["doc_id", "lang", "text"])
    rows = rows.sample(frac=1, random_state=1)
    return train(list(rows["text"]), list(rows["lang"]))


def with_language(docs: DataFrame, model: Model, column: str = "language") -> DataFrame:
    """Add a struct column (name, score): the language with the largest share of a whole text's words, and that share.

    A text that is null or has no letter gets ``und`` and 0, and so does every text if the model knows no language.
    A column of that name is replaced.
    """
    docs = docs.drop(column)
    if not model.languages:
        return docs.withColumn(column, F.struct(F.lit(UNKNOWN).alias("name"), F.lit(0.0).alias("score")))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = T.StructType([T.StructField("name", T.StringType()), T.StructField("score", T.DoubleType())])
    schema = T.StructType([*docs.schema.fields, T.StructField(column, kind)])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            names, scores = [], []
            texts = batch.column("text")
            for row, data, offsets in B.text_blocks(texts, 1 << 19):
                features = extract(data, offsets)
                share = np.zeros((len(features.by_row) - 1, len(model.languages)))
                np.add.at(share, B.row_of(features.by_row), forward_backward(model, model.emissions(features), features.by_row))
                for k, total in enumerate(share.sum(axis=1)):
                    # Bytes beyond ASCII need a second look: they may be symbols.
                    known = total > 0 and any(map(str.isalpha, texts[row + k].as_py()))
                    names.append(model.languages[share[k].argmax()] if known else UNKNOWN)
                    scores.append(float(share[k].max() / total) if known else 0.0)
            found = pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["name", "score"])
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, column])

    return docs.mapInArrow(label, schema)
