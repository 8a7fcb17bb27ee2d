"""Resampling, byte-pair encoding and spelling variants against brute force.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import struct
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken

from gatewarden.llm import byte_bpe, ranks, resampling, secret_scan, sharding, spelling, token_output

ODD = [None, "", " \n\t ", "one", "Straße ÑANDÚ ñandú ñandu", "日本語 テキスト", "x" * 3000, " " * 500 + "end", "don't we'll\r\n\r\n  it's", "՘\U00010940 á"]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(4)
    words = ["".join(rng.choices("abdeilnorst", k=rng.randint(3, 9))) for _ in range(60)]
    return ODD + [" ".join(rng.choices(words, k=rng.randint(5, 60))).capitalize() + "." for _ in range(120)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, 1, "clash") for i, text in enumerate(texts)]
    rows += [rows[20], rows[20], (None, "a row without an id but with enough words to be drawn " * 3, 1, "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, score int, word string").repartition(4).cache()


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANKS)


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda found: found[0].lower(), text or "")


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (3, 55), (1, 100), (1, 0)])
def test_resampling_equals_brute_force(spark, documents, longest, percent):
    target = ["nation rates", "Strasse lions ñandú", None]
    rows = [(r.doc_id, r.text) for r in documents.collect()]

    def runs(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        return words, [zlib.crc32(" ".join(words[i : i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    source, wanted = Counter(b for _, t in rows for b in runs(t)[1]), Counter(b for t in target for b in runs(t)[1])
    all_source, all_wanted = source.total() + 50, wanted.total() + 50
    gains = [math.floor(1000 * math.log((wanted[b] + 1) * all_source / ((source[b] + 1) * all_wanted))) for b in range(50)]
    scored = []
    for key, text in rows:
        words, features = runs(text)
        weight = sum(gains[b] for b in features) // len(features) if features else 0
        noise = int(hashlib.sha256(f"7:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        scored.append((key, len(words), len(features), weight, weight + math.floor(-1000 * math.log(-math.log((noise + 0.5) / 2**32)))))
    eligible = sorted((r for r in scored if r[1] >= 20), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    drawn = [(*r, k + 1) for k, r in enumerate(eligible[: len(eligible) * percent // 100])]
    rest = eligible[len(drawn) :] + [r for r in scored if r[1] < 20]
    found = resampling.resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), percent, 20, longest, 50, seed=7)
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, drawn + [(*r, None) for r in rest]))


def test_threshold_with_ties(spark):
    values = [random.Random(1).randint(-5, 5) for _ in range(200)] + [-(1 << 63), (1 << 63) - 1]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for wanted in (1, 2, 77, 201, 202):
        cut = sorted(values, reverse=True)[wanted - 1]
        assert resampling.threshold(rows, rows.v, wanted) == (cut, sum(v > cut for v in values))


def test_ranks_follow_the_order(spark):
    rows = spark.range(5000).selectExpr("id % 700 as a", "id as b").repartition(7)
    found = ranks.ranked(rows, rows.a.desc(), rows.b.asc()).collect()
    assert [(r.a, r.b) for r in sorted(found, key=lambda r: r["rank"])] == sorted(((i % 700, i) for i in range(5000)), key=lambda r: (-r[0], r[1]))
    assert sorted(r["rank"] for r in found) == list(range(1, 5001))


@pytest.fixture(scope="module")
def library(ranks_path) -> tiktoken.Encoding:
    mergeable = {token: rank for rank, token in byte_bpe.read_tokens(ranks_path).items()}
    return tiktoken.Encoding("library", pat_str=secret_scan.SPLIT, mergeable_ranks=mergeable, special_tokens={})


def test_encoded_documents_equal_the_library(documents, texts, library):
    rows = byte_bpe.decode_documents(byte_bpe.encode_documents(documents)).collect()
    assert len(rows) == documents.count()
    for row in rows:
        if row.doc_id is not None:
            text = texts[row.doc_id] or ""
            ids = library.encode_ordinary(text)
            assert (bytes(row.ids), bytes(row.decoded)) == (struct.pack(f"<{len(ids)}I", *ids), text.encode())


def test_edits_keep_the_ids_right(ranks_path, library):
    rng, encoder = random.Random(3), byte_bpe.text_encoder(ranks_path)
    letters = [*"ab  \n'slé1.x", "՘", "ll", "tion"]
    for _ in range(300):
        text = byte_bpe.EditedText(encoder, "".join(rng.choices(letters, k=rng.randint(0, 20))))
        for _ in range(5):
            start = rng.randint(0, len(text.text))
            text.replace(start, rng.randint(start, min(len(text.text), start + 4)), "".join(rng.choices(letters, k=rng.randint(0, 4))))
            text.append(rng.choice(letters))
            assert text.ids() == library.encode_ordinary(text.text)


def test_untrained_vocabularies_are_refused():
    single = {b: bytes([b]) for b in range(256)}
    with pytest.raises(ValueError, match="lower rank"):
        byte_bpe.PrefixEncoder(single | {300: b"abc"})


def test_very_long_white_space_is_encoded():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokenizer = secret_scan.encoding(path)
    assert tokenizer.decode(token_output.text_ids(tokenizer, path, "a" + " " * 5_000_000 + "b").tolist()) == "a" + " " * 5_000_000 + "b"
    text = "a \n" + " " * 200_000 + "b  c"
    assert token_output.text_ids(tokenizer, path, text).tolist() == tokenizer.encode_ordinary(text)


@pytest.mark.parametrize("symbols", [2, 8])
def test_spelling_groups_equal_brute_force(spark, documents, symbols):
    rows = [(r.doc_id, r.text) for r in documents.collect()] + [(900, "colour color colors " * 4 + "color " * 20), (901, "straße strasse straßen " * 3)]
    counts = Counter()
    for key, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = lower(word)
            place = zlib.crc32(f"{'' if key is None else key}:{word}".encode())
            counts[word if place % 97 else word[: place % len(word)] + word[place % len(word) + 1 :]] += 1
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    partners = {a: sorted((b for b in words if near(a, b)), key=lambda b: (-words[b], b)) for a in words}
    forms = {a: found[0] for a, found in partners.items() if found and words[found[0]] >= 2 * words[a]}

    def root(word):
        return root(forms[word]) if word in forms else word

    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = {tuple(r) for r in spelling.spelling_groups(table, symbols=symbols).collect()}
    assert found == {(w, forms.get(w), root(w), n, len(partners[w]), words.get(forms.get(w))) for w, n in words.items()}
    assert forms["colour"] == "color" and len(found) > 50


def test_chains_of_forms_end_at_their_last(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, 101)], "id long, form_id long")
    assert {tuple(r) for r in spelling.last_forms(links).collect()} == {(i, 40) for i in range(1, 40)} | {(100, 101)}


def test_neighbours_of_a_very_long_word():
    word = spelling.symbols_of("ab" * 5000, 8)
    near = spelling.neighbour_keys(word, 8)
    assert {spelling.reduced_key(np.delete(word, 77)), spelling.reduced_key(np.insert(word, 9000, 3)), spelling.reduced_key(word)} <= set(near.tolist())


def test_shuffle_is_uniform(spark):
    rows = spark.range(60).selectExpr("id as doc_id", "'kept' as part", "id as first")
    hits = np.zeros((60, 4))
    for seed in range(40):
        for row in sharding.shuffle_into_shards(rows, shards=4, seed=seed, parts=5).collect():
            assert row.part == "kept" and row.first == row.doc_id
            hits[row.doc_id, row.shard] += 1
    assert (hits.sum(axis=0) == 600).all()
    assert ((hits - 10) ** 2 / 10).sum() < 260  # chi-squared with about 177 degrees of freedom


@pytest.mark.parametrize(("good", "bad", "count"), [(5, 7, 4), (40, 300, 90), (3 * 10**10, 9 * 10**10, 10**7), (1000, 10**12, 10**11)])
def test_hypergeometric_draws(good, bad, count):
    draw = np.random.default_rng(1)
    found = np.array([sharding.hypergeometric(draw, good, bad, count) for _ in range(4000)])
    mean, total = count * good / (good + bad), good + bad
    spread = (mean * bad / total * (total - count) / (total - 1)) ** 0.5
    assert abs(found.mean() - mean) < 4 * spread / 4000**0.5 and abs(found.std() / spread - 1) < 0.05


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    encoded = byte_bpe.encode_documents(documents)
    assert [r.count() for r in (resampling.resample(documents, documents), encoded, byte_bpe.decode_documents(encoded), spelling.spelling_groups(documents))] == [0] * 4


def test_word_ids_of_other_scripts():
    from tokenizers import Tokenizer

    from gatewarden.llm.tokenizing import WordTokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own, library = WordTokenizer(path), Tokenizer.from_file(path)
    for text in ("ΟΔΟΣ ΟΔΟΣ.", "İstanbul", "Café ÀÉ", "ǅ ﬁn"):
        assert np.frombuffer(own(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_secrets_are_masked_beside_a_column_of_that_name(spark):
    # a made-up key
    rows = spark.createDataFrame([("api_key = abc123def", 5)], "text string, secrets int")
    assert [tuple(r) for r in secret_scan.redact(rows).collect()] == [("[SECRET]", 5)]


def test_texts_without_words_are_never_toxic(spark):
    from gatewarden.llm import toxicity

    rows = [(i, "calm words here" if i % 2 else "", i % 2 == 0) for i in range(80)] + [(90, None, False), (91, " ?! ", False)]
    documents = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(empty)) for i, _, empty in rows[:80]], "doc_id long, toxic int")
    assert not any(r.toxic for r in toxicity.classify(documents, labels, ["toxic"]).collect())
    assert not any(r.toxic for r in toxicity.classify(documents, labels.limit(0), ["toxic"]).collect())
