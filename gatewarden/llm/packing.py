"""Packing token sequences into windows by minimum bin slack.

Documents longer than a window fill whole windows; what remains of each is a
piece shorter than a window. Pieces of equal length are interchangeable, so the
packing is decided on the number of pieces per length alone, a table with at
most one row per possible length. Each step seeds a window with the longest
piece left and finds the multiset of other lengths that fills it closest to
capacity: a subset-sum program whose reachable sums are the bits of one integer,
backtracked to the counts used. The pattern is repeated as often as the pieces
allow, which uses up a length each time, so there are at most as many patterns
as lengths. Pieces are then numbered within their length and take their places
in a distributed join.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gatewarden.llm.tables import stored
from gatewarden.llm.tokenizing import vocabulary, word_tokenizer

ROWS_PER_BIN = 1 << 17


class Pattern(NamedTuple):
    """Lengths that share a window with how many pieces of each, and for how many windows."""

    parts: list[tuple[int, int]]
    windows: int


def fill(room: int, counts: dict[int, int]) -> dict[int, int]:
    """The counts of lengths whose sum comes closest to `room` without exceeding it.

    Longer pieces come first, so that short ones remain for the gaps. Bit s of
    `sums` says whether the sum s can be reached; each step adds one, two, four
    and so on pieces of a length, which covers every count.
    """
    sums, steps = 1, []
    mask = (1 << room + 1) - 1
    for length in sorted((n for n in counts if n <= room and counts[n]), reverse=True):
        left, lot = min(counts[length], room // length), 1
        while left > 0:
            lot = min(lot, left)
            steps.append((length, lot, sums))
            sums |= sums << length * lot & mask
            left -= lot
            lot *= 2
        if sums >> room & 1:
            break
    total, used = sums.bit_length() - 1, {}
    for length, lot, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + lot
            total -= length * lot
    return used


def plan_windows(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that place every piece."""
    counts = {length: count for length, count in counts.items() if count > 0}
    patterns = []
    while counts:
        longest = max(counts)
        rest = {**counts, longest: counts[longest] - 1}
        parts = fill(capacity - longest, rest)
        parts[longest] = parts.get(longest, 0) + 1
        windows = min(counts[length] // count for length, count in parts.items())
        patterns.append(Pattern(sorted(parts.items(), reverse=True), windows))
        for length, count in parts.items():
            counts[length] -= count * windows
            if not counts[length]:
                del counts[length]
    return patterns


def cut_documents(path: str, capacity: int, end_id: int):
    """Per document: its pieces, none longer than a window, with checksums of their ids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(path)
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            out = {name: [] for name in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")}
            for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = tokenizer(text) + end
                for start in range(0, len(ids), 4 * capacity):
                    piece = ids[start : start + 4 * capacity]
                    for name, value in zip(out, (key, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)):
                        out[name].append(value)
            yield pa.RecordBatch.from_pydict({name: pa.array(values, pa.int64()) for name, values in out.items()})

    return run


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add sequence_id and offset to pieces with a `length` of 1 to `capacity`.

    No two pieces overlap in a sequence and no gap lies between them. Which of
    several equal lengths goes where follows from the rows themselves, so a
    recomputed task places them alike.
    """
    columns = pieces.columns
    bins = pieces.count() // ROWS_PER_BIN + 1
    order = F.xxhash64(*columns)
    binned = pieces.withColumn("_bin", F.pmod(order, F.lit(bins)))
    sizes = binned.groupBy("length", "_bin").agg(F.count("*").alias("_rows"))
    earlier = F.sum("_rows").over(Window.partitionBy("length").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1))
    sizes = stored(sizes.select("length", "_bin", "_rows", F.coalesce(earlier, F.lit(0)).alias("_before")))
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("_rows").alias("n")).collect()}

    # slots: ranks first to first + per * windows - 1 of a length go to `windows` windows, `per` to each
    used, window, slots = dict.fromkeys(counts, 0), 0, {length: [] for length in counts}
    for pattern in plan_windows(counts, capacity):
        offset = 0
        for length, per in pattern.parts:
            slots[length].append((used[length], per, window, offset))
            used[length] += per * pattern.windows
            offset += length * per
        window += pattern.windows
    schema = "length long, _slots array<struct<first: long, per: long, window: long, offset: long>>"
    plan = pieces.sparkSession.createDataFrame(list(slots.items()), schema)

    place = F.row_number().over(Window.partitionBy("length", "_bin").orderBy(order, *columns))
    ranked = binned.withColumn("_place", place).join(sizes.drop("_rows"), ["length", "_bin"]).withColumn("_rank", F.col("_before") + F.col("_place") - 1)
    slot = F.element_at(F.filter("_slots", lambda s: s["first"] <= F.col("_rank")), -1)
    placed = ranked.join(plan, "length").withColumn("_slot", slot).withColumn("_nth", F.col("_rank") - F.col("_slot.first"))
    sequence = F.expr("_slot.window + _nth div _slot.per")
    offset = F.expr("_slot.offset + length * (_nth % _slot.per)")
    return placed.select(*columns, sequence.alias("sequence_id"), offset.alias("offset"))


def pack_documents(documents: DataFrame, capacity: int = 2048, end_id: int = 1, vocabulary_path: str | None = None) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most `capacity` tokens.

    Takes doc_id and text; other columns are ignored. A document's ids are those
    of its text, then `end_id`. Returns one row per piece: doc_id, start (ids of
    its document before it), length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit numbers), doc_tokens, sequence_id and offset. Null and empty
    texts have the end id alone. Repeated rows are packed as often as given.
    """
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return pack_pieces(stored(texts.mapInArrow(cut_documents(vocabulary(vocabulary_path), capacity, end_id), schema)), capacity)
