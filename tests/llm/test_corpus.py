"""Corpus operators against brute force, on small tables with odd rows.

All texts, credentials and labels here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from gatewarden.llm import embedding_dedup, lm_scoring, mixing, ngram_join, packing, quality_rules, secret_scan, sharding, token_output, toxicity

SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sol", "ve", "dar", "pi", "no"]
ODD = [None, "", "  \n\t ", "one", "One  two", "one two", "ünï çødé ñandú über", "x" * 5000]


def prose(seed: int, count: int = 80) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng, rows = random.Random(1), list(ODD)
    for seed in range(20):
        words = prose(seed).split()
        rows.append(" ".join(words))
        for _ in range(seed % 4):  # near copies with up to four changed words
            copy = list(words)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "changed"
            rows.append(" ".join(copy))
    return rows


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, text, f"host{i % 2}", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, class string").repartition(3).cache()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def smallest_reachable(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    label = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize(("width", "percent", "longest"), [(4, 85, 64), (5, 80, 2), (2, 60, 3)])
def test_near_duplicates_equal_brute_force(documents, texts, width, percent, longest):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)} or ({tuple(words)} if words else set())

    sets = [shingles(text) for text in texts]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    wanted = smallest_reachable(list(range(len(sets))), links)
    found = ngram_join.near_duplicates(documents, width=width, percent=percent, longest_posting=longest).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), wanted[i]) for i in wanted}


def test_model_scores(documents, texts):
    rows = {r.doc_id: r for r in lm_scoring.score_documents(documents).collect()}
    assert len(rows) == len(texts)
    training = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 5 != 1]
    assert rows[0].train_tokens == sum(len(split(t)) + 1 for t in training)
    assert all(r.score < 0 and r.base_score < 0 for r in rows.values())
    noise = "".join(random.Random(5).choices("qxzwj", k=300))
    likely, unlikely = (lm_scoring.score_documents(documents.unionByName(documents.sparkSession.createDataFrame([(1000003, t, "h", "c")], documents.schema)), held_out="doc_id = 1000003").where("held_out").first() for t in (prose(99, 60)[:300], noise))
    assert likely.score > unlikely.score + 100


def test_byte_model_is_a_distribution():
    import pyarrow as pa

    strings, _ = lm_scoring.byte_strings(pa.array(["abracadabra", "abba", None, ""]))
    values, counts = np.unique(strings, return_counts=True)
    trie = lm_scoring.Trie(values, counts)
    for context in strings[[2, 5, 12]] >> np.uint64(8):
        following = (context << np.uint64(8)) + np.arange(256, dtype=np.uint64)
        assert abs((10 ** trie.score(following)).sum() - 1) < 1e-9


def test_model_keeps_rare_strings(documents, texts):
    import pyarrow as pa

    training = [t for i, t in enumerate(texts) if zlib.crc32(str(i).encode()) % 5 != 1]
    whole = lm_scoring.Trie(*np.unique(lm_scoring.byte_strings(pa.array(training))[0], return_counts=True))
    for most_strings in (50, 1 << 21):
        found = {r.doc_id: r.score for r in lm_scoring.score_documents(documents, most_strings=most_strings).collect()}
        assert all(abs(found[i] - whole.score(lm_scoring.byte_strings(pa.array([t], pa.string()))[0]).sum()) < 1e-6 for i, t in enumerate(texts))


def test_secrets_are_found_and_masked(spark):
    key = "aZ3kQ9xV7bT2mN8cR5wY1pL6"
    rows = [(1, f"see {key} here", 1), (2, 'é api_key = "abc123def" end', 2), (3, None, 3), (4, "internationalisation of names", 4), (5, "d41d8cd98f00b204e9800998ecf8427e", 5)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, secrets int")
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secret_scan.with_secrets(documents).collect()}
    assert spans == {1: [("random", 4, 28)], 2: [("assign", 2, 22)], 3: [], 4: [], 5: [("hex", 0, 32)]}
    masked = {r.doc_id: r.text for r in secret_scan.redact(documents.drop("secrets")).collect()}
    assert masked == {1: "see [SECRET] here", 2: 'é [SECRET]" end', 3: None, 4: rows[3][1], 5: "[SECRET]"}


def test_random_letters_are_secrets():
    tokenizer = secret_scan.encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    # made-up keys, then names, paths and numbers
    for text in ("qZxVkJwPqMzBtRfHgDnC", "XKQJZVWPHGTRMBDFNCLS", "qzxvkjwpqmzbtrfhgdn7"):
        assert secret_scan.find_spans(text, tokenizer, 2.0) == [(0, 3, 20)]
    for text in ("AbstractSingletonProxyFactoryBean", "rechtsschutzversicherungsgesellschaften", "src/a/b/c/d/e/f/g/h/i/j", "abcdefghijklmnopqrstuvwxyz", "31415926535897932384626"):
        assert secret_scan.find_spans(text, tokenizer, 2.0) == []


def test_embedding_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 8))
    vectors = np.concatenate([base, base[:20] + rng.normal(size=(20, 8)) * 0.12, base[:5] * 7])
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0]]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(100 + i, v) for i, v in enumerate(odd)]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = [(a, b) for a, b in combinations(range(len(unit)), 2) if unit[a] @ unit[b] >= 0.95]
    wanted = smallest_reachable([r[0] for r in rows], links)
    degrees = {i: sum(i in pair for pair in links) for i in wanted}
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (degrees[i], wanted[i], wanted[i] == i) for i in wanted}


def test_mixing_reaches_its_targets(spark, documents):
    labels = spark.createDataFrame([(i, i % 2) for i in range(8, 40)], "doc_id long, domain int")
    rates = mixing.mixing_rates(documents, labels, [0.7, 0.3]).collect()
    assert len(rates) == documents.count()
    tokens = [sum(r.rate * r.tokens * r.shares[k] for r in rates if r.shares) for k in (0, 1)]
    assert abs(tokens[0] / sum(tokens) - 0.7) < 0.01 and min(r.rate for r in rates) >= 0
    assert all(r.rate == 1 and r.shares is None for r in rates if r.tokens == 0)
    kept = mixing.mixing_rates(documents, labels, [0.2, 0.8], kept=[0]).collect()
    assert all(r.rate >= 1 for r in kept if r.shares and r.shares[0] >= 0.5)
    assert len(mixing.resample(documents, documents.select("doc_id", (documents.doc_id % 3).alias("rate"))).collect()) == sum(i % 3 for i in range(documents.count()))


def test_few_telling_words_mark_a_long_text(spark):
    rows = [(i, prose(i, 400) + (" vilify scorn" if i % 8 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 8 == 0)) for i in range(300)], "doc_id long, domain int")
    rates = mixing.mixing_rates(spark.createDataFrame(rows, "doc_id long, text string"), labels, [0.98, 0.02], kept=[0]).collect()
    assert all((r.shares[1] > 0.5) == (r.doc_id % 8 == 0) for r in rates if r.doc_id >= 300)


def test_packing_round_trip(documents, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack_documents(documents, capacity=64).collect()
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [p.start for p in own] == [0, *np.cumsum([p.length for p in own])[:-1]]
        assert all(zlib.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32 and p.doc_tokens == len(ids) for p in own)
    windows = {}
    for p in pieces:
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for parts in windows.values():
        parts.sort()
        assert [o for o, _ in parts] == [0, *np.cumsum([n for _, n in parts])[:-1]] and sum(parts[-1]) <= 64


def test_fill_comes_closest():
    rng = random.Random(2)
    for _ in range(50):
        items = [rng.randint(3, 30) for _ in range(8)]
        counts = {n: items.count(n) for n in items}
        best = max(sum(s) for k in range(9) for s in combinations(items, k) if sum(s) <= 50)
        used = packing.fill(50, counts)
        assert sum(n * c for n, c in used.items()) == best and all(c <= counts[n] for n, c in used.items())


def test_toxicity_on_held_out_rows(spark):
    rows = [(i, prose(i) + (" vilify scorn" if i % 3 == 0 else ""), int(i % 3 == 0), int(i % 2)) for i in range(300)]
    documents = spark.createDataFrame([*((i, t) for i, t, _, _ in rows), (900, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, a, b) for i, _, a, b in rows[:200]], "doc_id long, insult int, other int")
    flags = {r.doc_id: r.insult for r in toxicity.classify(documents, labels, ["insult", "other"]).collect()}
    assert sum(flags[i] == bool(a) for i, _, a, _ in rows[200:]) >= 95 and len(flags) == 301


def test_quality_measures_equal_brute_force(spark):
    repeated = "a b c d e f g h i j k l m n o p q r s t u v w x y z a b c d e f a b c d e f"
    rows = [(0, None), (1, ""), (2, repeated), (3, "x # y\nx # y\n\n|&"), *((10 + i, prose(i) + "\nshared footer") for i in range(30)), (50, "shared footer\n" * 2 + prose(50, 12))]
    documents = spark.createDataFrame([(i, t, "h") for i, t in rows], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in quality_rules.judge(documents, at_least=5).collect()}
    for i, text in rows:
        words, row = split(text), found[i]
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, run in enumerate(runs) if runs.count(run) > 1 for j in range(5)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert row.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert found[3].n_symbols == 4 and found[3].n_dup_lines == 1
    assert found[10].lost_words == 2 and found[10].kept and not found[2].kept


def test_numbered_and_spaced_lines_are_one(spark):
    rows = [(i, f"{prose(i)}\n Page {i}  of\t{'  ' * (i % 3)}30 ", "h") for i in range(30)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert {r.lost_words for r in quality_rules.judge(documents, at_least=5).collect()} == {4}


def test_pipeline_removes_boilerplate_lines(spark):
    rows = [(i, f"{prose(i)}\nPage {i}  of 30\n\n{prose(i + 100)}", "en", "h", 1) for i in range(30)] + [(90, "too short", "en", "h", 9), (91, prose(91), "en", None, 1)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    found = {r.doc_id: r for r in corpus_pipeline.drop_poor_text(spark, documents, "").collect()}
    wanted = {i: f"{prose(i)}\n\n{prose(i + 100)}" for i in range(30)} | {91: prose(91)}
    assert {i: (r.text, r.n_chars) for i, r in found.items()} == {i: (text, len(text)) for i, text in wanted.items()}


def test_shards_have_exact_sizes(spark):
    rows = spark.range(1003).selectExpr("id as doc_id", "'same' as shard")
    placed = sharding.shuffle_into_shards(rows, shards=40).collect()
    slots = [sorted(r.slot for r in placed if r.shard == k) for k in range(40)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {25, 26}


def test_token_rows_round_trip(documents, texts):
    encoding = secret_scan.encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    parts = {}
    for row in token_output.token_rows(documents, capacity=64).collect():
        ids, positions = np.frombuffer(row.ids, "<u2"), np.frombuffer(row.position_ids, "<u2")
        for key, start, a, b in zip(row.doc_ids, row.starts, row.cu_seqlens, row.cu_seqlens[1:]):
            assert positions[a:b].tolist() == list(range(b - a))
            parts.setdefault(key, []).append((start, ids[a:b].tolist()))
    for i, text in enumerate(texts):
        assert encoding.decode([t for _, ids in sorted(parts[i]) for t in ids][:-1]) == (text or "")


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, domain int")
    results = [
        ngram_join.near_duplicates(documents),
        lm_scoring.score_documents(documents),
        secret_scan.with_secrets(documents),
        embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        mixing.mixing_rates(documents, labels, [0.5, 0.5]),
        packing.pack_documents(documents),
        toxicity.classify(documents, labels, ["domain"]),
        quality_rules.judge(documents),
        sharding.shuffle_into_shards(documents, shards=3),
        token_output.token_rows(documents),
    ]
    assert [r.count() for r in results] == [0] * 10
