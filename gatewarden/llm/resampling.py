"""Draw documents that resemble a target collection.

Every word (or short run of words) falls into one of a fixed number of hash
buckets. A bucket that is more frequent in the target than in the documents has a
positive gain. A document's weight is the mean gain of its words, and adding
Gumbel noise to the weights and taking the highest sums draws documents without
replacement, in proportion to their importance.

The gains are one small array, so texts are scored where they lie. The cut-off is
found by counting: each job counts the stored scores above a few thresholds and
narrows the range. Only the drawn rows are sorted, by ranges and never in one task.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewarden.llm.ranks import ranked
from gatewarden.llm.tables import stored
from gatewarden.llm.words import Remembered, each_text, split_words

# Letters, digits and all bytes of other scripts; A-Z become lower case, the rest spaces.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
MOST_WORDS = 1 << 18  # remembered per task
SCORE_SCALE = 1000


def features(data: bytes, longest: int) -> Iterator[tuple[int, list[bytes]]]:
    """(number of words, all runs of 1 to `longest` words) of each part of a text."""
    before: list[bytes] = []
    for words in split_words(data.translate(WORD_BYTES)):
        runs = list(words)
        line = before + words
        for width in range(2, longest + 1):
            first = max(0, len(before) - width + 1)
            runs += [b" ".join(line[i : i + width]) for i in range(first, len(line) - width + 1)]
        before = line[max(0, len(line) - longest + 1) :]
        yield len(words), runs


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> list[int]:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, seen = [0] * buckets, Counter()

        def fold() -> None:
            for feature, n in seen.items():
                totals[zlib.crc32(feature) % buckets] += n
            seen.clear()

        for batch in batches:
            for data in each_text(batch):
                for _, runs in features(data, longest):
                    seen.update(runs)
                    if len(seen) >= MOST_WORDS:
                        fold()
        fold()
        used = [b for b, n in enumerate(totals) if n]
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int32()), "n": pa.array([totals[b] for b in used], pa.int64())})

    totals = [0] * buckets
    for row in texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row.bucket] = row.n
    return totals


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """Log ratio of each bucket's share in the target to its share in the source,
    with one more feature in every bucket, in thousandths, rounded down."""
    all_source, all_target = float(sum(source) + len(source)), float(sum(target) + len(target))
    return [math.floor(SCORE_SCALE * math.log((t + 1) * all_source / ((s + 1) * all_target))) for s, t in zip(source, target)]


def weigh(documents: DataFrame, gains: list[int], longest: int) -> DataFrame:
    """Each document's doc_id, n_words, n_features and weight, the mean gain rounded down."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = Remembered(lambda feature: gains[zlib.crc32(feature) % len(gains)], MOST_WORDS)
        for batch in batches:
            out = []
            for data in each_text(batch):
                n_words = n_features = total = 0
                for n, runs in features(data, longest):
                    n_words += n
                    n_features += len(runs)
                    total += sum(map(gain.__getitem__, runs))
                out.append((n_words, n_features, total // n_features if n_features else 0))
            columns = [pa.array(values, pa.int64()) for values in zip(*out)] or [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_words", "n_features", "weight"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def gumbel_noise(seed: int) -> Column:
    """Noise fixed by the seed and doc_id, in thousandths, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-SCORE_SCALE * F.log(-F.log(uniform))).cast("long")


def threshold(rows: DataFrame, value: Column, wanted: int, ways: int = 16) -> tuple[int, int]:
    """The highest v for which at least `wanted` rows have a value of v or more,
    and how many rows are above v.

    `rows` must hold at least `wanted` rows, and `wanted` be 1 or more. Each job
    counts the rows above several thresholds at once, which does the work of four
    bisection steps.
    """
    low, high = rows.agg(F.min(value), F.max(value)).first()
    above, high = 0, high + 1  # count(low) >= wanted > count(high)
    while high - low > 1:
        between = sorted({low + (high - low) * k // ways for k in range(1, ways)} - {low})
        counts = rows.agg(*[F.count_if(value >= v) for v in between]).first()
        for v, count in zip(between, counts):
            if count >= wanted:
                low = v
            else:
                above, high = count, v
                break
    return low, above


def resample(
    documents: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024
) -> DataFrame:
    """Draw `percent` of the documents with at least `least_words` words, by likeness to `target`.

    Takes doc_id and text of the documents and text of the target; other columns
    are ignored. A word is a run of ASCII letters, digits and any other characters
    beyond ASCII; features are all runs of 1 to `longest` words. Returns for every
    document doc_id, n_words, n_features, weight, score, and rank, which is null
    unless the document was drawn. Equal scores rank by doc_id.

    Null and empty texts have no words and are never drawn. Repeated rows are
    separate documents with the same score; a null doc_id ranks last among equals.
    """
    gains = bucket_gains(bucket_counts(documents, buckets, longest), bucket_counts(target, buckets, longest))
    scored = stored(weigh(documents, gains, longest).withColumn("score", F.col("weight") + gumbel_noise(seed)))
    long_enough = F.col("n_words") >= least_words
    eligible = scored.where(long_enough)
    wanted = eligible.count() * percent // 100
    no_rank = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select("*", no_rank)
    score, above = threshold(eligible, F.col("score"), wanted)
    # Complemented ids fall as ids rise, so the smallest ids of a tie are the highest values.
    smaller = F.coalesce(F.bitwise_not("doc_id"), F.lit(-(1 << 63)))
    last, _ = threshold(eligible.where(F.col("score") == score), smaller, wanted - above)
    drawn = long_enough & ((F.col("score") > score) | ((F.col("score") == score) & (smaller >= last)))
    ranks = ranked(scored.where(drawn), F.desc("score"), F.asc_nulls_last("doc_id"))
    # Repeated rows of the last id may go beyond the wanted number.
    return ranks.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank"))).unionByName(scored.where(~drawn).select("*", no_rank))
