"""Each operator against a plain version of itself, an exact round trip or held-out rows, on small made-up tables."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lottoflow.llm import (bytepair, bytetext, components, fingerprints, huffman, language, packing, passages, quality, setjoin,
                           token_files, tokens, urls, warc)

SCHEMA = "doc_id long, text string, lang string, statistics string"
SPACES = re.compile("[^\x20\x09-\x0D]+")


def sentence(seed: int, words: int) -> str:
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdeé", k=chosen.randint(1, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, near copies, shared passages, and odd rows (null, empty, blank, symbols, one long run)."""
    base, passage = sentence(1, 120), sentence(2, 60)
    return [base, base, base.replace(" a ", " b ", 1), base + " end", passage + "\n" + sentence(3, 40), sentence(4, 50) + passage,
            None, "", " \n\t", "###  $$$ 12", "one", "Two words", "x" * 3000, "a\n" * 9, sentence(5, 2000), "ß ü  é\r\nΣ 日本"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """``statistics`` is an extra column whose name clashes with an operator's own."""
    return spark.createDataFrame([(k, text, "en", "extra") for k, text in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_statistics_match_a_plain_count(docs, texts, nothing):
    rows = {r["doc_id"]: r["statistics"] for r in quality.with_statistics(docs).collect()}
    for key, text in enumerate(texts):
        words, lines = SPACES.findall(text or ""), [x for x in (text or "").split("\n") if SPACES.search(x)]
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        repeated = {k + d for k, w in enumerate(windows) if windows.count(w) > 1 for d in range(5)} if len(windows) < 500 else set()
        assert rows[key]["n_words"] == len(words)
        assert rows[key]["word_chars"] == sum(map(len, words))
        assert rows[key]["n_dup_lines"] == len(lines) - len(set(lines))
        assert rows[key]["n_repeat_words"] == len(repeated)
    assert quality.with_statistics(nothing).count() == 0


def test_rules_separate_what_a_threshold_separates():
    counts = {name: np.full(300, 100) for name in quality.COUNTS}
    counts["n_symbols"] = np.arange(300) % 50
    rules = quality.learn_rules(counts, counts["n_symbols"] > 40)
    assert [c.measure for c in rules[0].conditions] == ["symbol_share"] and rules[0].precision == 1
    assert quality.learn_rules(counts, np.zeros(300, bool)) == []


def test_fingerprints_keep_marks_of_shared_passages(docs, texts, nothing):
    rows = {r["doc_id"]: r for r in fingerprints.with_fingerprint(docs, "text", "marks").select(
        "doc_id", fingerprints.mark_hashes("marks").alias("hashes"), fingerprints.mark_positions("marks").alias("at")).collect()}
    assert rows[0]["hashes"] == rows[1]["hashes"] and rows[0]["at"] == sorted(rows[0]["at"])
    assert set(rows[4]["hashes"]) & set(rows[5]["hashes"])
    assert rows[6]["hashes"] == rows[7]["hashes"] == rows[8]["hashes"] == []
    assert fingerprints.with_fingerprint(nothing, "text", "marks").count() == 0


def test_next_row_wraps_around(spark):
    keys = random.Random(3).sample(range(-10**12, 10**12), 200)
    df = spark.createDataFrame([(k, str(k)) for k in keys], "k long, v string").repartition(4)
    found = {r["k"]: r["next_v"] for r in fingerprints.with_next(df, "k", ["v"], 7).collect()}
    ordered = sorted(keys, reverse=True)
    assert found == {a: str(b) for a, b in zip(ordered, ordered[1:] + ordered[:1])}


def test_fixed_url_rules_take_the_longest(spark):
    rules = {"net/": "block", "a.net/en/": "allow"}
    rows = spark.createDataFrame([("http://x.A.net/en/1?q",), ("http://a.net",), ("ftp://b.net/#x",), ("a.net/en/",), (None,)], "url string")
    found = rows.select(urls.url_host().alias("host"), urls.url_path().alias("path")).withColumn("rule", urls.fixed_rule(rules)).collect()
    assert [tuple(r) for r in found] == [("x.a.net", "/en/1", "a.net/en/"), ("a.net", "", None), ("b.net", "/", "net/"), ("", "", None), ("", "", None)]


def test_mined_rules_find_the_bad_host(spark):
    pages = spark.createDataFrame([(k, [f"host:h{k % 4}", "path:en"], k % 4 == 1) for k in range(400)], "id long, tokens array<string>, bad boolean")
    rules = urls.mine_rules(pages)
    assert [r["rule_tokens"] for r in rules.collect()] == [["host:h1"]]
    assert {r["id"] % 4 for r in urls.match_rules(pages, rules, "id").collect()} == {1}


def test_mined_rules_need_the_same_pages_at_every_size(spark):
    for size in (400, 60000):
        host = F.when(F.col("id") < 20, "host:bad").when(F.col("id") < 39, "host:rare").otherwise("host:good")
        pages = spark.range(size).select(F.array(host).alias("tokens"), (F.col("id") < 39).alias("bad"))
        assert [r["rule_tokens"] for r in urls.mine_rules(pages).collect()] == [["host:bad"]]


def test_archives_read_back_in_order(spark, tmp_path):
    html = ["<p>a</p>", None, "", "<p>a</p>", "x\r\n\r\ny", "é" * 5000]
    pages = spark.createDataFrame([(k, f"http://h{k % 2}.org/{k}", text, None) for k, text in enumerate(html)],
                                  "page_id long, url string, html string, captured_at timestamp").repartition(3)
    warc.write_archives(pages, str(tmp_path / "archives"))
    rows = warc.merge_indexes(warc.read_archives(spark, str(tmp_path / "archives"))).collect()
    assert [r["url_key"] for r in rows] == sorted(r["url_key"] for r in rows)
    found = {r["page_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in rows}
    for key, text in enumerate(html):
        first = html.index(text) if text else 1
        payload = (text or "").encode()
        assert found[key] == ("response" if first == key else "revisit", None if first == key else first, len(payload), warc.payload_digest(payload))


def test_archives_are_dated_in_utc(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        pages = spark.range(86400, 86401).select(F.col("id").alias("page_id"), F.lit("http://a.org").alias("url"), F.lit("x").alias("html"),
                                                 F.timestamp_seconds("id").alias("captured_at"))
        warc.write_archives(pages, str(tmp_path / "archives"))
        found = warc.read_archives(spark, str(tmp_path / "archives")).select(F.unix_timestamp("captured_at")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == 86400


def test_loser_tree_merges_any_number_of_runs():
    chosen = random.Random(1)
    for count in range(8):
        runs = [sorted((chosen.randrange(9), k) for _ in range(chosen.randrange(9))) for k in range(count)]
        assert list(warc.merge_sorted(runs)) == sorted(itertools.chain(*runs))


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40) if k != 20] + [(7, 7), (None, 3)], "a long, b long")
    found = {r["node"]: r["root"] for r in components.connected_components(edges).collect()}
    assert found == {k: 0 if k <= 20 else 21 for k in range(41)}


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_linked_documents_match_all_pairs(docs, texts, nothing, words, percent):
    sets = []
    for text in texts:
        found = SPACES.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set())
    root = list(range(len(sets)))
    for a, b in itertools.combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    rows = setjoin.link_documents(docs, words, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {k: (len(sets[k]), root[k]) for k in range(len(sets))}
    assert setjoin.link_documents(nothing).count() == 0


def test_byte_pairs_match_the_library_and_decode(docs, texts):
    import tiktoken
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=bytepair.SPLIT_PATTERN, mergeable_ranks=bytepair.load_ranks(path), special_tokens={})
    for row in bytepair.encode_and_decode(docs, path).collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], np.int32).tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()


@pytest.mark.parametrize("keep_first,max_group", [(True, 5000), (False, 5000), (True, 1), (False, 1)])
def test_removed_bytes_match_a_plain_search(docs, texts, nothing, keep_first, max_group):
    data, seen, total = [(t or "").encode() for t in texts], set(), {}
    for text in data:
        for k in range(len(text) - 199):
            total[text[k:k + 200]] = total.get(text[k:k + 200], 0) + 1
    rows = {r["doc_id"]: r for r in passages.remove_repeats(docs, 200, keep_first, max_group).collect()}
    for key, text in enumerate(data):
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            window = text[k:k + 200]
            if window in seen if keep_first else total[window] > 1:
                gone[k:k + 200] = b"\1" * 200
            seen.add(window)
        assert bytes(rows[key]["kept"]) == bytes(b for b, g in zip(text, gone) if not g)
        assert (rows[key]["n_removed"], rows[key]["n_spans"]) == (sum(gone), len(re.findall(b"\1+", bytes(gone))))
    assert passages.remove_repeats(nothing).count() == 0


def test_hashing_a_block_of_texts_takes_little_memory():
    """Two workers share an executor with Spark, so a block's arrays must stay well below 100 MB."""
    import tracemalloc

    import pyarrow as pa
    column = pa.array([sentence(seed, 400) for seed in range(2)] * 1500)
    tracemalloc.start()
    for _, data, offsets in bytetext.text_blocks(column):
        setjoin.shingle_sets(data, offsets, 5)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 60 << 20


def test_searching_groups_of_passages_takes_little_memory():
    """As many groups as are joined, made of random pairs that share a passage; nothing large may stay behind."""
    import tracemalloc
    chosen, values = random.Random(4), []
    while sum(map(len, values)) < passages.GROUP_BYTES:
        shared = chosen.randbytes(300)
        values += [chosen.randbytes(29) + b"a" + shared, chosen.randbytes(29) + b"b" + shared]
    tracemalloc.start()
    owner, first, last = passages.repeats_in_group(values, 200, True)
    bytetext.powers(4 << 20)
    left, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 150 << 20 and left < 20 << 20
    assert sorted(zip(owner.tolist(), first.tolist(), last.tolist())) == [(k, 30, 130) for k in range(1, len(values), 2)]


def test_blocks_of_codes_decode_together():
    chosen = np.random.default_rng(3)
    blocks = [chosen.integers(0, 50, size) ** 2 for size in (1, 255, 256, 257, 5000)]
    lengths = huffman.code_lengths(np.bincount(np.concatenate(blocks)))
    packed, checkpoints = zip(*(huffman.pack(ids, lengths, huffman.canonical_codes(lengths)) for ids in blocks))
    found = huffman.unpack_blocks(list(packed), list(checkpoints), list(map(len, blocks)), huffman.decoding_table(lengths))
    assert [ids.tolist() for ids in found] == [ids.tolist() for ids in blocks]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_spaced_words_are_encoded_in_one_text_without_separators(name):
    known, words = tokens.Encoder(tokenizer_file(name)), [" " + word for word in sentence(8, 500).split()]
    assert known._encode_words(words, spaced=True) == [ids.tobytes() for ids in known._ids(words)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_spaced_words_skip_the_splitting_of_text_and_known_ones_the_model(name, monkeypatch):
    import pyarrow as pa
    known, split = tokens.Encoder(tokenizer_file(name)), []
    text = pa.array([" École of Zürich" + " " + sentence(9, 300)])
    monkeypatch.setattr(known, "_ids", lambda texts, ids=known._ids: [split.extend(texts), ids(texts)][1])
    first = known.encode(text)
    assert split == []
    monkeypatch.setattr(known, "_learn", None)
    assert known.encode(text) == first == [known._ids(text.to_pylist())[0].tobytes()]


def test_words_with_equal_hashes_keep_their_own_ids(monkeypatch):
    import pyarrow as pa
    known, texts = tokens.Encoder(tokenizer_file("word_bpe_49k.json"), max_pieces=50), [sentence(seed, 40) for seed in range(9)]
    monkeypatch.setattr(tokens, "span_hash", lambda running, start, end: (end - start).astype(np.uint64))
    assert [known.encode(pa.array([text]))[0] for text in texts] == [ids.tobytes() for ids in known._ids(texts)]


def test_punctuation_does_not_make_new_words_to_merge():
    import pyarrow as pa
    coder = bytepair.BytePairCoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    list(coder.encode(pa.array(["Word word. word, word; word! word? word: word"])))
    assert set(coder.words) == {"Word", " word", *".,;!?:"}


def test_copies_of_a_passage_are_matched_as_lists(spark):
    """A group of 600 equal segments must not make a joined row for each."""
    places = spark.range(600).selectExpr("'same' AS content", "id AS doc_id", "0L AS first", "9L AS last")
    copied = spark.sql("SELECT 'same' AS content, 0L AS original")
    found = passages._copies(places.union(spark.sql("SELECT 'other', 7L, 50L, 60L")), copied)
    assert sorted(map(tuple, found.collect())) == [(0, k, 0, 9) for k in range(600)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate inline") < plan.index("Join Inner") < plan.index("collect_list")


@pytest.mark.parametrize("length", [8, 13, 21, 50])
def test_longest_previous_factors_match_all_pairs(length):
    chosen = random.Random(length)
    for text in (bytes(chosen.choices(b"ab\0", k=300)), b"a" * 120, b"abcabcab" * 20, bytes(chosen.choices(b"ab", k=60)) * 4):
        starts = np.array([k for k in range(len(text) - length + 1) if chosen.random() < 0.8])
        lengths, sources = passages.longest_previous_factor(np.frombuffer(text, np.uint8), starts, length)
        for k, start in enumerate(starts):
            shared = [len(os.path.commonprefix([text[start:start + length], text[j:j + length]])) for j in starts[:k]]
            assert lengths[k] == max(shared, default=0)
            assert shared[sources[k]] == lengths[k] if lengths[k] else sources[k] == -1


def test_language_of_held_out_and_odd_texts(spark):
    words = {"en": "the of and with that this from".split(), "de": "der die und nicht mit ein auf".split()}
    make = lambda lang, seed: " ".join(random.Random(seed).choices(words[lang], k=30))
    model = language.train([make(lang, k) for k in range(60) for lang in words], list(words) * 60)
    rows = [("en", make("en", 900)), ("de", make("de", 901)), ("und", None), ("und", ""), ("und", "12 – 3"), ("de", "DER UND " + "x" * 9)]
    found = language.with_language(spark.createDataFrame(rows, "expected string, text string"), model).collect()
    assert [r["language"]["name"] for r in found] == [expected for expected, _ in rows]


def test_without_labels_no_language_is_known(spark):
    texts = spark.createDataFrame([(1, "the of", None), (2, None, "en")], "doc_id long, text string, lang string")
    found = language.with_language(texts, language.fit(texts)).collect()
    assert [tuple(r["language"]) for r in found] == [("und", 0.0)] * 2


def test_chain_probabilities_match_all_labelings():
    chosen = np.random.default_rng(0)
    model = language.Model(("a", "b", "c"), np.zeros((1, 3)), chosen.normal(size=(3, 3)), chosen.normal(size=3))
    by_row, scores = np.array([0, 3, 3, 4, 8]), chosen.normal(size=(8, 3))
    found = language.forward_backward(model, scores, by_row)
    for low, high in zip(by_row[:-1], by_row[1:]):
        total = np.zeros((high - low, 3))
        for labels in itertools.product(range(3), repeat=high - low):
            score = sum(scores[low + k, y] for k, y in enumerate(labels)) + sum(model.transitions[p, q] for p, q in zip(labels, labels[1:]))
            for k, y in enumerate(labels):
                total[k, y] += np.exp(score + model.first[labels[0]])
        if high > low:
            assert np.allclose(found[low:high], total / total.sum(axis=1, keepdims=True))


def test_code_lengths_are_limited_and_decode():
    ids = np.minimum(np.random.default_rng(2).geometric(0.4, 5000), 30)
    counts = np.bincount(ids)
    for limit in (6, 20):
        lengths = huffman.code_lengths(counts, limit)
        packed, checkpoints = huffman.pack(ids, lengths, huffman.canonical_codes(lengths))
        assert lengths.max() <= limit
        assert (huffman.unpack(packed, checkpoints, len(ids), huffman.decoding_table(lengths)) == ids).all()


def test_token_file_and_packing_hold_every_id_once(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer
    for name, end in (("word_bpe_49k.json", 2), ("byte_bpe_50k.json", 1)):
        library = Tokenizer.from_file(tokenizer_file(name))
        expected = [[*library.encode(text or "", add_special_tokens=False).ids, end] for text in texts]
        token_files.write_token_file(token_files.tokenize(docs, tokenizer_file(name), end), str(tmp_path / name))
        rows = sorted(token_files.read_token_file(spark, str(tmp_path / name)).collect())
        assert [np.frombuffer(r["ids"], np.uint32).tolist() for r in rows] == expected
        assert [r["start"] for r in rows] == [sum(map(len, expected[:k])) for k in range(len(texts))]
    pieces = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), 1, length=128).orderBy("sequence_id", "offset").collect()
    for key, ids in enumerate(expected):
        own = sorted((p["start"], p["ids"]) for p in pieces if p["doc_id"] == key)
        assert np.frombuffer(b"".join(value for _, value in own), np.uint32).tolist() == ids
    place = 0
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(place, 128)
        place += piece["length"]


def test_hilbert_neighbours_touch():
    points = np.array(list(itertools.product(range(8), repeat=3)))
    walk = points[np.argsort(packing.hilbert_key(points, bits=3))]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_the_library_on_odd_spaces_and_a_small_memory(name):
    import pyarrow as pa
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(tokenizer_file(name))
    library.encode_special_tokens = True
    chosen = random.Random(11)
    parts = ["a", "Word", "ÉCOLE", "é", "×÷", "'s", "don't", "1", "12", ",", "...", " ", "  ", "\n", "\n\n", "\t", "\r\n", "\x1f", "\0", "\xa0", "\x85", "\u2003", "\u3000",
             "\u0301", "日本", "語", "👍🏽", "<|endoftext|>", "ß", "ſ", "İ", "_", "-", " x", " Y!", "\u200b"]
    texts = ["".join(chosen.choices(parts, k=chosen.randint(0, 30))) for _ in range(4000)] + [None, ""]
    known = tokens.Encoder(tokenizer_file(name), max_pieces=300)
    found = [ids for at in range(0, len(texts), 97) for ids in known.encode(pa.array(texts[at:at + 97], pa.string()))]
    for text, ids in zip(texts, found, strict=True):
        assert np.frombuffer(ids, known.dtype).tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)
