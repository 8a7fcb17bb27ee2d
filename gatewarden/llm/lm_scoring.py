"""Language-model scores: prediction by partial matching over bytes.

The model is a trie of byte contexts. Each context predicts the bytes seen after
it and an escape to the next shorter context, with half a count for the escape
from each distinct successor (method D). A byte reached through escapes is
predicted among those that the longer context did not offer, since these would
have been coded there (symbol exclusion). For the same reason a shorter context
counts a byte once for each longer context that it followed (update exclusion). A text's score is the log10
probability of its lower-cased bytes and an end mark.

The corpus is counted by Spark, and all its strings stay in the model. Because a
trained model no longer changes, the score of a byte depends only on the bytes
just before it: it is worked out once for each string. Tasks look up the scores of
frequent strings in a table of their own; those of all others are joined. The trie
is never in one place: strings that share the last bytes of their context lie
together, and they need no others but the few short ones.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatewarden.llm.tables import stored
from gatewarden.llm.words import hash_words, list_column, text_blocks, text_bytes

ORDER = 5  # bytes of context
EDGE = 0xFF  # pads a text's start and marks its end; no UTF-8 text holds it
SHORT = 3  # bytes of the strings that every part of the trie holds; UTF-8 allows few of them
SYMBOLS = 256  # 255 byte values that UTF-8 texts may hold, and the end mark
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def byte_strings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte and end mark: the byte with its ORDER predecessors, packed
    into an integer with the oldest first; and where each text's begin."""
    data, at = text_bytes(texts)
    rows = len(at) - 1
    gap = ORDER + 1
    padded = np.full(len(data) + gap * rows + ORDER, EDGE, dtype=np.uint8)
    padded[np.arange(len(data)) + np.repeat(np.arange(rows) * gap, np.diff(at)) + ORDER] = LOWER[data]
    packed = np.zeros(len(padded) - ORDER, dtype=np.uint64)
    for back in range(ORDER + 1):
        packed |= padded[ORDER - back : len(padded) - back].astype(np.uint64) << np.uint64(8 * back)
    # a text's bytes and end mark, without the padding that follows them
    begins = at[:-1] + np.arange(rows) * gap
    lengths = np.diff(at) + 1
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    keep = np.arange(bounds[-1]) + np.repeat(begins - bounds[:-1], lengths)
    return packed[keep], bounds


class Trie:
    """A trained model: strings of ORDER + 1 bytes with their counts.

    A part of a model holds all strings with certain last SHORT bytes of context.
    It also needs `short`, the whole model's strings of SHORT bytes, sorted, and
    their counts.
    """

    def __init__(self, strings: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray] | None = None):
        order = np.argsort(strings)
        self.strings, self.counts, self.short = strings[order], counts[order].astype(np.float64), short

    @cached_property
    def levels(self) -> list[dict[str, np.ndarray]]:
        """Per context length 0 to ORDER: strings (context and successor) and contexts."""
        seen = [(self.strings, self.counts)]
        for length in range(ORDER, 0, -1):
            if length == SHORT and self.short:
                strings, counts = self.short
            else:
                strings, counts = np.unique(seen[-1][0] & np.uint64((1 << 8 * length) - 1), return_counts=True)
            seen.append((strings, counts.astype(np.float64)))
        levels = []
        for length, (strings, counts) in enumerate(reversed(seen)):
            mask = np.uint64((1 << 8 * (length + 1)) - 1)
            contexts, own = np.unique(strings >> np.uint64(8), return_inverse=True)
            level = {"strings": strings, "counts": counts, "contexts": contexts, "total": np.bincount(own, weights=counts, minlength=len(contexts)), "kinds": np.bincount(own, minlength=len(contexts)).astype(np.float64)}
            if length:  # how much of the shorter context this one excludes
                shorter = levels[-1]
                there = np.searchsorted(shorter["strings"], strings & (mask >> np.uint64(8)))
                left = np.bincount(own, weights=shorter["counts"][there], minlength=len(contexts))
                parent = np.searchsorted(shorter["contexts"], contexts & (mask >> np.uint64(16)) if length > 1 else np.zeros_like(contexts))
                level["rest"] = shorter["total"][parent] - left
                level["rest_kinds"] = shorter["kinds"][parent] - level["kinds"]
            levels.append(level)
        return levels

    def score(self, strings: np.ndarray) -> np.ndarray:
        """Log10 probability of each string's last byte after the others."""
        score = np.zeros(len(strings))
        open_rows = np.arange(len(strings))
        above = np.full(len(strings), -1)  # the longer context that was escaped from
        for length in range(ORDER, -1, -1):
            level = self.levels[length]
            if not len(level["strings"]):
                continue
            text = strings[open_rows] & np.uint64((1 << 8 * (length + 1)) - 1)
            context = text >> np.uint64(8)
            node = np.minimum(np.searchsorted(level["contexts"], context), len(level["contexts"]) - 1)
            known = level["contexts"][node] == context
            place = np.minimum(np.searchsorted(level["strings"], text), len(level["strings"]) - 1)
            found = known & (level["strings"][place] == text)
            total, kinds = level["total"][node], level["kinds"][node]
            came = above[open_rows]
            if length < ORDER and len(self.levels[length + 1]["strings"]):
                longer = self.levels[length + 1]
                total = np.where(came >= 0, longer["rest"][came], total)
                kinds = np.where(came >= 0, longer["rest_kinds"][came], kinds)
            score[open_rows[found]] += np.log10((2 * level["counts"][place[found]] - 1) / (2 * total[found]))
            escaped = known & ~found & (kinds > 0)
            score[open_rows[escaped]] += np.log10(kinds[escaped] / (2 * total[escaped]))
            above[open_rows] = np.where(known, node, -1)
            open_rows = open_rows[~found]
        seen = self.levels[0]["kinds"][0] if len(self.levels[0]["strings"]) else 0
        score[open_rows] -= math.log10(max(SYMBOLS - seen, 1))
        return score


class ScoreTable:
    """Scores of frequent strings, each in a slot given by its hash; of strings
    that share a slot, the first one is there and the rest are searched for."""

    def __init__(self, strings: np.ndarray, scores: np.ndarray):
        bits = max(10, len(strings).bit_length() + 1)
        self.shift = np.uint64(64 - bits)
        self.keys, self.values = np.full(1 << bits, np.iinfo(np.uint64).max, dtype=np.uint64), np.zeros(1 << bits)
        slot = (strings[::-1] * SPREAD) >> self.shift
        self.keys[slot], self.values[slot] = strings[::-1], scores[::-1]
        hidden = self.keys[(strings * SPREAD) >> self.shift] != strings
        order = np.argsort(strings[hidden])
        self.strings, self.scores = strings[hidden][order], scores[hidden][order]

    def find(self, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each string's score, zero for those that the table lacks, and the places of these."""
        slot = (strings * SPREAD) >> self.shift
        result = self.values[slot]
        missed = np.flatnonzero(self.keys[slot] != strings)
        result[missed] = 0
        if len(self.strings):
            place = np.minimum(np.searchsorted(self.strings, strings[missed]), len(self.strings) - 1)
            found = self.strings[place] == strings[missed]
            result[missed[found]] = self.scores[place[found]]
            missed = missed[~found]
        return result, missed


def count_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (kind 0) and byte strings (kind 1), summed over blocks of texts."""
    for block in text_blocks(batches, limit=1 << 23):
        for kind, values in ((0, hash_words(block.column("text")).hashes), (1, byte_strings(block.column("text"))[0])):
            values, counts = np.unique(values, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(values), kind, np.int32)), pa.array(values.view(np.int64)), pa.array(counts.astype(np.int64))], names=["kind", "value", "count"]
            )


def score_strings(short, most_rows: int = 1 << 20):
    """(value, score) of the strings without a count, from rows sorted by `part`.

    Works on whole parts of the trie, as many at once as `most_rows` rows hold.
    """

    def score(rows: pa.Table) -> pa.RecordBatch:
        values, counts = rows.column("value").to_numpy().view(np.uint64), rows.column("count").to_numpy()
        wanted = values[counts == 0]
        trie = Trie(values[counts > 0], counts[counts > 0], short.value)
        return pa.RecordBatch.from_arrays([pa.array(wanted.view(np.int64)), pa.array(trie.score(wanted))], names=["value", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.num_rows
            if size >= most_rows:
                rows = pa.Table.from_batches(held)
                parts = rows.column("part").to_numpy()
                whole = int(np.searchsorted(parts, parts[-1]))  # the last part may go on
                if whole:
                    yield score(rows.slice(0, whole))
                held, size = rows.slice(whole).to_batches(), size - whole
        if size:
            yield score(pa.Table.from_batches(held))

    return run


_tables: dict[str, ScoreTable] = {}


def score_table(name: str, scores) -> ScoreTable:
    """The table of a run, built once by each Python worker."""
    if name not in _tables:
        _tables.clear()
        _tables[name] = ScoreTable(*scores.value)
    return _tables[name]


def score_texts(name: str, known_strings, known_words):
    """Per document: tokens, summed scores of its frequent strings, summed log of
    its frequent words' counts, and its other words and strings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = score_table(name, known_strings)
        words, logs = known_words.value
        for block in text_blocks(batches):
            strings, bounds = byte_strings(block.column("text"))
            scores, missed = table.find(strings)
            score = np.add.reduceat(scores, bounds[:-1])
            cuts = np.searchsorted(missed, bounds).tolist()
            missed = strings[missed]
            tokens = hash_words(block.column("text"))
            place = np.minimum(np.searchsorted(words, tokens.hashes), len(words) - 1)
            common = words[place] == tokens.hashes
            sums = np.concatenate([[0.0], np.cumsum(np.where(common, logs[place], 0.0))])
            hits = np.concatenate([[0], np.cumsum(common)])
            first, last = tokens.bounds[:-1], tokens.bounds[1:]
            others = [tokens.hashes[a:b][~common[a:b]] for a, b in zip(first.tolist(), last.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    block.column("doc_id"),
                    block.column("held_out"),
                    pa.array(last - first + 1, pa.int64()),
                    pa.array(hits[last] - hits[first], pa.int64()),
                    pa.array(sums[last] - sums[first]),
                    pa.array(score),
                    list_column(others, pa.int64()),
                    list_column([missed[a:b] for a, b in zip(cuts, cuts[1:])], pa.int64()),
                ],
                names=["doc_id", "held_out", "n_tokens", "n_common", "common_sum", "common_score", "words", "strings"],
            )

    return run


def score_documents(documents: DataFrame, held_out: str = "pmod(crc32(cast(doc_id as string)), 5) = 1", most_strings: int = 1 << 21, common_words: int = 1 << 18) -> DataFrame:
    """Score every document with a model trained on those that are not held out.

    Takes doc_id and text; other columns are ignored. Returns one row for each
    input row: doc_id, held_out, n_tokens (words and one end), n_known (tokens
    seen in training), train_tokens, base_score (log10 probability under smoothed
    word frequencies) and score (log10 probability under the byte model).

    The model holds all strings and words of the training texts. Scores of up
    to `most_strings` frequent strings and counts of up to `common_words` frequent
    words go to every task, those of all others are joined; neither
    number changes a result. Null and empty texts hold the end alone. A null
    doc_id is trained on.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text", F.coalesce(F.expr(held_out), F.lit(False)).alias("held_out"))
    training = documents.where("not held_out")
    counted = training.select("text").mapInArrow(count_strings, "kind int, value long, count long")
    counts = stored(counted.groupBy("kind", "value").agg(F.sum("count").alias("count")))
    words, strings = (counts.where(F.col("kind") == kind).select("value", "count") for kind in (0, 1))

    ends = training.count()
    total, kinds = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, kinds = total + ends, kinds + (ends > 0)
    below = math.log10(total + 0.5 * (kinds + 1))

    def top(frame: DataFrame, most: int, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Rows with the highest counts, at most `most`, from the highest count down.
        Counts go by steps of 2%, whose sizes tell where to stop; nothing is sorted."""
        step = F.floor(F.log2("count") * 32)
        lowest, room = None, most
        for number, size in sorted(frame.groupBy(step).count().collect(), reverse=True):
            room -= size
            if room < 0:
                break
            lowest = number
        best = frame.where(step >= lowest if lowest is not None else F.lit(False)).select("value", "count", F.col(column).alias("kept")).toArrow()
        order = np.argsort(-best.column("count").to_numpy(), kind="stable")
        return best.column("value").to_numpy().view(np.uint64)[order], best.column("kept").to_numpy()[order]

    # a string seen in training needs no escape, only its context's total
    in_context = F.sum("count").over(Window.partitionBy(F.shiftright("value", 8)))
    seen = strings.withColumn("score", F.log10((2 * F.col("count") - 1) / (2 * in_context)))
    frequent = spark.sparkContext.broadcast(top(seen, most_strings, "score"))
    common, frequency = top(words, common_words, "count")
    order = np.argsort(common)
    common, logs = (common[order], np.log10(frequency[order] + 0.5)) if len(common) else (np.zeros(1, np.uint64), np.zeros(1))
    known = spark.sparkContext.broadcast((common, logs))

    schema = "doc_id long, held_out boolean, n_tokens long, n_common long, common_sum double, common_score double, words array<long>, strings array<long>"
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "held_out", "text")
    scored = stored(texts.mapInArrow(score_texts(uuid.uuid4().hex, frequent, known), schema).withColumn("row", F.expr("uuid()")))

    def last_bytes(count: int) -> Column:
        return F.col("value").bitwiseAND(F.lit((1 << 8 * count) - 1))

    longer = strings.select(last_bytes(SHORT + 1).alias("value")).distinct()
    short = longer.groupBy(last_bytes(SHORT).alias("value")).agg(F.count("*").alias("count")).orderBy("value").toArrow()
    short = spark.sparkContext.broadcast((short.column("value").to_numpy().view(np.uint64), short.column("count").to_numpy().astype(np.float64)))
    wanted = scored.select(F.explode("strings").alias("value")).distinct().withColumn("count", F.lit(0).cast("long"))
    parts = strings.unionByName(wanted).withColumn("part", F.shiftright("value", 8).bitwiseAND(F.lit((1 << 8 * SHORT) - 1)))
    found = parts.repartition("part").sortWithinPartitions("part").mapInArrow(score_strings(short), "value long, score double")

    known_words = words.select(F.lit(0).alias("kind"), "value", F.log10(F.col("count") + 0.5).alias("score"))
    weights = known_words.unionByName(found.withColumn("kind", F.lit(1)))
    rare = scored.select("row", F.lit(0).alias("kind"), F.explode("words").alias("value")).unionByName(scored.select("row", F.lit(1).alias("kind"), F.explode("strings").alias("value")))
    rare = rare.groupBy("row", "kind", "value").agg(F.count("*").alias("times")).join(weights, ["kind", "value"])

    def summed(kind: int, value: Column) -> Column:
        return F.sum(F.when(F.col("kind") == kind, value))

    sums = F.col("times") * F.col("score")
    rare = rare.groupBy("row").agg(summed(0, F.col("times")).alias("n_rare"), summed(0, sums).alias("rare_sum"), summed(1, sums).alias("rare_score"))
    end = math.log10(ends + 0.5)
    known_tokens = F.col("n_common") + F.coalesce("n_rare", F.lit(0)) + int(ends > 0)
    unknown = F.col("n_tokens") - known_tokens - int(ends == 0)
    base = F.col("common_sum") + F.coalesce("rare_sum", F.lit(0.0)) + end + unknown * math.log10(0.5) - F.col("n_tokens") * below
    score = F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))
    columns = ["doc_id", "held_out", "n_tokens", known_tokens.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), score.alias("score")]
    return scored.join(rare, "row", "left").select(*columns)
