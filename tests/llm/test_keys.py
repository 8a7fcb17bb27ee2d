"""Rows selected by key: the same rows as by a join, and no shuffle of the others."""

import os

import pytest

import corpus_pipeline
from gatewarden.llm import ngram_join
from gatewarden.llm.keys import possible_matches, without_matches
from gatewarden.llm.tables import stored
from tests.llm.test_corpus import prose


@pytest.fixture()
def no_broadcast(spark):
    """As with tables whose keys are too many for Spark to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_same_rows_as_joins(spark, no_broadcast):
    rows = spark.createDataFrame([(i % 900 or None, f"text {i}") for i in range(2000)], "doc_id long, text string")
    keys = spark.createDataFrame([(i,) for i in [None, *range(0, 1200, 7), 7]], "doc_id long")
    wanted = rows.join(keys, "doc_id", "left_semi").select("text").collect()
    possible = {r.text for r in possible_matches(rows, keys, "doc_id").collect()}
    assert {r.text for r in wanted} <= possible and len(possible) < 400
    left = rows.join(keys, "doc_id", "left_anti").select(*rows.columns).collect()
    assert sorted(without_matches(rows, keys, "doc_id").collect(), key=str) == sorted(left, key=str)


def test_texts_stay_in_place_until_they_match(spark, monkeypatch, capsys, no_broadcast):
    plans, stored = [], ngram_join.stored

    def noted(frame):
        if frame.columns == ["doc_id", "text"]:
            frame.explain()
            plans.append(capsys.readouterr().out)
        return stored(frame)

    monkeypatch.setattr(ngram_join, "stored", noted)
    rows = [(i, prose(i // 2 if i < 10 else i)) for i in range(40)]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sum(r.component_id != r.doc_id for r in found) == 5
    assert len(plans) == 1 and "SortMergeJoin" not in plans[0]


def test_documents_without_copies_stay_in_place(spark, capsys, no_broadcast):
    rows = [(i, prose(i // 2 if i < 10 else i)) for i in range(40)]
    left = corpus_pipeline.drop_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    left.explain()
    assert "LeftAnti, BuildRight" in capsys.readouterr().out
    assert sorted(r.doc_id for r in left.collect()) == [0, 2, 4, 6, 8, *range(10, 40)]


def shuffle_files(spark) -> set[str]:
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    return {name for folder in folders for _, _, names in os.walk(str(folder)) for name in names if name.startswith("shuffle_")}


def test_stored_tables_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = stored(spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count())
    assert not shuffle_files(spark) - before
    assert sorted(r["count"] for r in counts.collect()) == [142] * 1 + [143] * 6


def test_lone_shingles_are_packed(spark, monkeypatch, capsys):
    """Classes 0 to 9 share all shingles but one, class 10 shares a tenth, the others none; copies change nothing."""
    shared = [i * 0x9E3779B97F4A7C15 % 2**63 for i in range(1, 21)]
    own = {c: [(c * 100 + i) * 0xD6E8FEB86659FD93 % 2**63 for i in range(1, 21)] for c in range(40)}
    sets = {c: shared[:19] + own[c][:1] if c < 10 else shared[:2] + own[c][:18] if c == 10 else own[c] for c in range(40)}
    samples = spark.createDataFrame([(c, 20, sorted(s)) for c, s in sets.items() for _ in range(3)], "class long, size long, sample array<long>")
    plans = []

    def noted(frame):
        frame.explain()
        plans.append(capsys.readouterr().out)
        return stored(frame)

    monkeypatch.setattr(ngram_join, "stored", noted)
    for rows in (samples, samples.coalesce(1), samples.repartition(16)):
        left = ngram_join.drop_lone(rows, 80, ngram_join.PARTS).groupBy("class").count().collect()
        assert sorted(tuple(r) for r in left) == [(c, 3) for c in range(10)]
    assert all("Generate explode" not in plan for plan in plans)  # no row for each shingle
