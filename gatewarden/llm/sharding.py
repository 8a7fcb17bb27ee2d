"""A uniform random shuffle of a table into shards of exact sizes.

Sending each row to a random shard gives uneven shards. Here a communication
matrix fixes beforehand how many rows go from each source part to each shard: it
is drawn from the multivariate hypergeometric distribution, which is how the
counts of a uniform shuffle are distributed. Rows are permuted within their
source part, dealt out by the matrix, and permuted again within their shard.
Every arrangement with these shard sizes is then equally likely.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewarden.llm.tables import stored

PARTS = 1024


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """How many of each part's rows go to each shard.

    Shard sizes differ by at most one row. Each part draws from what the shards
    still have room for.
    """
    total = sum(rows)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    draw = np.random.default_rng(seed)
    matrix = np.zeros((len(rows), shards), dtype=np.int64)
    for part, left in enumerate(rows):
        others = sum(room)
        for shard in range(shards):
            others -= room[shard]
            taken = hypergeometric(draw, room[shard], others, left)
            matrix[part, shard] = taken
            room[shard] -= taken
            left -= taken
    return matrix


def log_factorial_change(start: int, end: int) -> float:
    """log(end!) - log(start!), without the cancellation of large logarithms."""
    if min(start, end) < 32:
        return math.lgamma(end + 1) - math.lgamma(start + 1)
    step = end - start
    series = (1 / end - 1 / start) / 12 - (1 / end**3 - 1 / start**3) / 360
    return step * math.log(end) + (start + 0.5) * math.log1p(step / start) - step + series


def hypergeometric(draw: np.random.Generator, good: int, bad: int, count: int) -> int:
    """How many of `count` rows drawn from good + bad rows are good; for any table size.

    Rejection sampling for log-concave distributions (Devroye, 1987): a flat top
    with exponential tails lies above the probabilities, relative to the likeliest
    number. Proposals are accepted by their exact probability.
    """
    low, high = max(0, count - bad), min(good, count)
    if low == high:
        return low
    mode = (count + 1) * (good + 1) // (good + bad + 2)

    def relative(k: int) -> float:
        """log of the probability of k over that of the mode."""
        changes = ((mode, k), (good - mode, good - k), (count - mode, count - k), (bad - count + mode, bad - count + k))
        return -sum(log_factorial_change(a, b) for a, b in changes)

    def choices(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    # Slightly too low a top only widens the tails.
    top = 0.99 * math.exp(choices(good, mode) + choices(bad, count - mode) - choices(good + bad, count))
    flat = 1 + top / 2
    while True:
        if draw.random() <= flat / (1 + flat):
            distance = draw.random() * flat / top
        else:
            distance = (flat + draw.exponential()) / top
        k = mode + (1 if draw.random() < 0.5 else -1) * round(distance)
        height = math.log(max(draw.random(), 1e-300)) + min(0.0, flat - top * distance)
        if low <= k <= high and height <= relative(k):
            return k


def shuffle_into_shards(rows: DataFrame, shards: int, key: str = "doc_id", seed: int = 0, parts: int = PARTS) -> DataFrame:
    """Deal all rows into `shards` shards, uniformly at random with exact sizes.

    Adds `shard` (0 to shards - 1) and `slot`, the row's place in its shard,
    gapless from 0; columns with these names are replaced, all others are kept.
    The number of rows in two shards differs by at most one. `key` is hashed
    together with the other columns to order rows, so a run with the same rows and
    seed gives the same result; repeated rows are dealt out like any others, and
    null keys are allowed. Rows are cut into `parts` source parts by hash, at every
    size; the driver draws parts * shards numbers.
    """
    rows = rows.drop("shard", "slot")
    first = F.xxhash64(F.lit(seed), key, *(c for c in rows.columns if c != key))
    marked = rows.select(F.struct("*").alias("row"), first.alias("first"), F.col(key).alias("key"))
    marked = marked.select("row", "first", F.xxhash64(F.lit(~seed), "first", "key").alias("second"))
    marked = marked.withColumn("part", F.pmod(F.hash("first", F.lit(1)), F.lit(parts)))
    sizes = sorted(tuple(size) for size in marked.groupBy("part").count().collect())
    matrix = communication_matrix([n for _, n in sizes], shards, seed)
    ends = [(part, np.cumsum(dealt).tolist()) for (part, _), dealt in zip(sizes, matrix)]
    plan = rows.sparkSession.createDataFrame(ends, "part int, ends array<long>")

    permuted = marked.withColumn("place", F.row_number().over(Window.partitionBy("part").orderBy("first", "second")))
    dealt = permuted.join(plan, "part").withColumn("shard", F.size(F.filter("ends", lambda end: end < F.col("place"))))
    bins = F.pmod(F.hash("second", F.lit(2)), F.lit(parts // shards + 1)).alias("bin")
    dealt = stored(dealt.select("row", "first", "second", "shard", bins))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1))
    starts = dealt.groupBy("shard", "bin").agg(F.count("*").alias("rows")).select("shard", "bin", F.coalesce(before, F.lit(0)).alias("before"))
    place = F.row_number().over(Window.partitionBy("shard", "bin").orderBy("second", "first"))
    placed = dealt.withColumn("place", place).join(starts, ["shard", "bin"])
    return placed.select("row.*", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
