"""Mixing a corpus to target token shares per domain, with DataFrame functions only.

Documents seldom belong wholly to one domain. A naive Bayes classifier, trained on
a table of labelled documents, gives each document a probability for every domain.
It looks at which hashed words a document holds, and weighs down those whose link to
a domain may be chance: a few telling words can mark a long text. A nonnegative least-squares fit then finds a rate
for each document such that the expected tokens of every domain match its target.

The fit is a projected gradient descent over all documents. In each step Spark
sums the expected tokens per domain, a few numbers, and every document moves its
rate against the gap between these sums and the targets, but not below zero. A
rate therefore follows from the gaps so far, and no rates need to be stored
between steps. Nothing is shuffled but these sums.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewarden.llm.quality_rules import words
from gatewarden.llm.tables import stored

BUCKETS = 1 << 16
EVIDENCE = 8.0  # of the log-likelihood ratio test: a word with this much counts half


def word_buckets(text: str = "text") -> Column:
    """A text's words as hash buckets from 0."""
    return F.transform(words(F.lower(F.coalesce(text, F.lit("")))), lambda word: F.pmod(F.hash(word), F.lit(BUCKETS)))


def train_domains(documents: DataFrame, labelled: DataFrame, domains: int, most_rows: int) -> tuple[list[float], list[list[float]]]:
    """Per domain: the log odds of a document without words, and what each word bucket adds.

    Learns from the documents of the `most_rows` labels with the lowest hash of
    their doc_id; these labels, at most `most_rows` pairs of numbers, are broadcast.
    """
    sample = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    buckets = F.concat(F.array(F.lit(-1)), F.array_distinct(word_buckets()))
    texts = documents.join(F.broadcast(sample), "doc_id").select("domain", F.explode(buckets).alias("bucket"))
    rows, counts = np.zeros((domains, 1)), np.zeros((domains, BUCKETS))
    for domain, bucket, n in texts.groupBy("domain", "bucket").agg(F.count("*")).collect():
        if bucket < 0:  # one such row stands for each document
            rows[domain] = n
        else:
            counts[domain, bucket] = n
    trust = bucket_trust(rows, counts)
    chance = (counts + 0.5) / (rows + 1)
    start = np.log((rows[:, 0] + 1) / (rows.sum() + domains)) + (trust * np.log(1 - chance)).sum(axis=1)
    return start.tolist(), (trust * np.log(chance / (1 - chance))).tolist()


def bucket_trust(rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Per bucket, from 0 to 1: how surely its share of documents differs between domains."""
    held, share = counts.sum(axis=0), rows / max(rows.sum(), 1)

    def term(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))

    ratio = 2 * (term(counts, held * share) + term(held - counts, held * (1 - share))).max(axis=0)
    power = np.maximum(ratio, 0) ** 2
    return power / (power + EVIDENCE**2)


def evidence(weights: list[float]) -> Column:
    """The sum of the weights of a document's buckets."""
    # one text constant, folded when planning, instead of a column for each number
    table = F.split(F.lit(",".join(f"{weight:.3g}" for weight in weights)), ",").cast("array<double>")
    return F.aggregate("buckets", F.lit(0.0), lambda total, bucket: total + F.get(table, bucket))


def memberships(documents: DataFrame, model: tuple[list[float], list[list[float]]]) -> DataFrame:
    """(doc_id, tokens, shares): each document's words and domain probabilities.

    Texts without words have null shares.
    """
    starts, weights = model
    counted = documents.select("doc_id", word_buckets().alias("all"))
    distinct = counted.select("doc_id", F.size("all").cast("long").alias("tokens"), F.array_distinct("all").alias("buckets"))
    sums = distinct.select("doc_id", "tokens", F.array(*map(evidence, weights)).alias("sums"))
    scores = F.array(*(F.lit(start) + F.get("sums", F.lit(k)) for k, start in enumerate(starts)))
    scored = sums.select("doc_id", "tokens", F.when(F.col("tokens") > 0, scores).alias("scores"))
    powers = scored.select("doc_id", "tokens", F.transform("scores", lambda s: F.exp(s - F.array_max("scores"))).alias("powers"))
    total = F.aggregate("powers", F.lit(0.0), lambda a, b: a + b)
    return powers.withColumn("total", total).select("doc_id", "tokens", F.transform("powers", lambda p: p / F.col("total")).alias("shares"))


def share(domain: int) -> Column:
    """A document's probability for one domain."""
    return F.get("shares", F.lit(domain))


def least_rate(kept: list[int]) -> Column:
    """1 for documents that belong mainly to the kept domains, else 0."""
    return F.when(sum(map(share, kept), F.lit(0.0)) >= 0.5, 1.0).otherwise(0.0)


def descend(steps: list[list[float]], least: Column) -> Column:
    """A document's rate after moving against these steps from 1, never below `least`."""
    rate = F.lit(1.0)
    for step in steps:
        rate = F.greatest(least, rate - sum((share(k) * F.lit(s) for k, s in enumerate(step)), F.lit(0.0)))
    return rate


def fit_rates(members: DataFrame, targets: list[float], size: float, least: Column, tolerance: float, most_steps: int) -> Column:
    """The rate column that brings domain totals to the target shares.

    Minimises the squared gaps between expected and wanted tokens, scaled by how
    much the domains overlap. With that scale one step closes the gaps if no rate
    is bounded, and no step can overshoot. Ends when the gaps are within the
    tolerance or a step hardly lessens them, which is the case if bounds keep the
    targets out of reach.
    """
    domains = range(len(targets))
    used = members.where("tokens > 0")

    def totals(*weights: Column) -> np.ndarray:
        return np.array([x or 0.0 for x in used.agg(*(F.sum(weight * F.col("tokens")) for weight in weights)).first()])

    present = totals(*map(share, domains))
    scale = np.linalg.pinv(totals(*(share(a) * share(b) for a in domains for b in domains)).reshape(len(targets), -1), hermitian=True)
    wanted = size * present.sum() * np.array(targets)
    steps, gap, before = [], present - wanted, math.inf
    while len(steps) < most_steps and np.abs(gap).max() > tolerance * wanted.sum() and gap @ scale @ gap < 0.98 * before:
        before = gap @ scale @ gap
        steps.append((scale @ gap).tolist())
        rate = descend(steps, least)
        gap = totals(*(rate * share(k) for k in domains)) - wanted
    return descend(steps, least)


def mixing_rates(
    documents: DataFrame,
    labelled: DataFrame,
    targets: list[float],
    kept: list[int] | None = None,
    size: float = 1.0,
    most_labelled: int = 20_000,
    tolerance: float = 0.001,
    most_steps: int = 30,
) -> DataFrame:
    """How often to use each document so that domains reach their target shares.

    `documents` has doc_id and text, `labelled` has doc_id and domain, an integer
    below len(targets); other columns are ignored. `targets` are shares of all
    tokens and sum to one. The classifier learns from at most `most_labelled`
    labelled documents; the fit uses all documents. The mix has `size` times the
    present tokens. Documents mainly of the domains in `kept` get rates of at
    least 1, even where the targets are missed for it; a larger size helps then.

    Returns one row for each input row: doc_id, tokens, shares (an array of
    domain probabilities) and rate, 0 or more, with mean about `size` over tokens.
    Null, empty and blank texts have no tokens, null shares and rate 1. Labels
    outside the range, null labels and labels of unknown documents are ignored.
    """
    documents = documents.select("doc_id", "text")
    known = labelled.select("doc_id", F.col("domain").cast("int").alias("domain")).where(F.col("domain").between(0, len(targets) - 1))
    model = train_domains(documents, known.dropDuplicates(["doc_id"]), len(targets), most_labelled)
    members = stored(memberships(documents, model))
    return members.withColumn("rate", F.when(F.col("tokens") > 0, fit_rates(members, targets, size, least_rate(kept or []), tolerance, most_steps)).otherwise(1.0))


def resample(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat or leave out documents by their rates.

    A document with rate 2.3 is used twice, and a third time with probability
    0.3, decided by a hash of its doc_id. Keeps the columns of documents.
    """
    rates = rates.groupBy(F.col("doc_id").alias("_id")).agg(F.max("rate").alias("_rate"))
    chance = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    joined = documents.join(rates, F.col("doc_id").eqNullSafe(F.col("_id")), "left").withColumn("_times", F.floor(F.coalesce("_rate", F.lit(1.0)) + chance).cast("int"))
    return joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("_times")))).select(*documents.columns)
