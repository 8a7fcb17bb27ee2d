"""Near copies in groups that need several blocks, against a comparison of all pairs."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gatewarden.llm import ngram_join, words
from tests.llm.test_corpus import prose, smallest_reachable


def shingles(text: str, width: int) -> set[tuple[str, ...]]:
    found = text.split()
    return {tuple(found[i : i + width]) for i in range(len(found) - width + 1)}


def edited(rng: random.Random, text: str, changes: int) -> str:
    found = text.split()
    for place in rng.sample(range(len(found)), changes):
        found[place] = rng.choice("abcdefgh")
    return " ".join(found)


@pytest.fixture(scope="module")
def copies() -> list[str]:
    """Copies of templates that share a passage, and a chain in which only neighbours link."""
    rng, passage = random.Random(3), prose(900, 60)
    texts = []
    for seed in range(4):
        template = f"{passage} {prose(seed, 50)}"
        texts += [edited(rng, template, rng.choice([0, 1, 1, 2, 3, 5])) for _ in range(25)]
    chain = prose(50, 140).split()
    texts += [" ".join(chain[i : i + 100]) for i in range(0, 40, 4)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 60)])
def test_large_groups_equal_brute_force(spark, monkeypatch, copies, width, percent):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 8)
    monkeypatch.setattr(ngram_join, "REPRESENTATIVES", 6)
    sets = [shingles(text, width) for text in copies]
    links = [(a, b) for a, b in combinations(range(len(sets)), 2) if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    documents = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    found = ngram_join.near_duplicates(documents, width=width, percent=percent, longest_posting=4).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest_reachable(list(range(len(sets))), links)


def test_joined_cells_are_not_compared_again(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 16)
    rng, passage = random.Random(4), prose(901, 60)
    templates = [f"{passage} {prose(seed, 140)}" for seed in (60, 61)]
    rows = [(i, i, 200, 7, edited(rng, templates[i % 2], 1)) for i in range(200)]
    rows = [(ngram_join.class_key(words.shingle_sets(words.hash_words(pa.array([r[4]])), 5)[0]), *r[1:]) for r in rows]
    frame = spark.createDataFrame(rows, "class long, doc_id long, size long, component long, text string")
    links, unsettled = ngram_join.settle_copies(frame.select("doc_id", "text"), frame.drop("text"), 5, 80)
    assert links.count() > 0 and unsettled.isEmpty()


def test_texts_with_a_common_passage_are_not_compared(spark, monkeypatch):
    def compared(*_):
        raise AssertionError("none of these texts can link to another")

    monkeypatch.setattr(ngram_join, "BLOCK_ROWS", 8)
    monkeypatch.setattr(ngram_join, "settle_copies", compared)
    passage = prose(902, 130)
    rows = [(i, f"{passage} {prose(1000 + i, 70)}") for i in range(40)]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), longest_posting=4).collect()
    assert all(r.component_id == r.doc_id for r in found)


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = pa.array([prose(5, 300), None, "x" * 500 + " y", ""])
    whole = words.hash_words(text)
    monkeypatch.setattr(words, "BLOCK_BYTES", 7)
    pieces = words.hash_words(text)
    assert np.array_equal(whole.hashes, pieces.hashes) and np.array_equal(whole.bounds, pieces.bounds)


def test_long_words_with_a_pattern_differ():
    # made up: sums of powers modulo 2^64 are equal for such words, whatever the base
    one, other = ("".join("ab"[(place.bit_count() + turn) % 2] for place in range(4096)) for turn in (0, 1))
    found = words.hash_words(pa.array([f"{one} {other}", other.upper(), "a", "a\0", "12345678", "12345678\0", "1234567812345678"]))
    assert len(set(found.hashes.tolist())) == 7 and found.hashes[1] == found.hashes[2]
