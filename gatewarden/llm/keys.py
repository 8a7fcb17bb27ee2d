"""Selecting rows of a large table by key without moving the others.

A join whose keys are too many to broadcast shuffles every row, texts included, even
if it keeps few. Here one bit for each key's hash is broadcast instead, in a table
of bounded size. Rows whose bit is not set stay where they are; only the others
need an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 25  # at most half a million numbers of 64 bits


def match_bits(keys: DataFrame, column: str) -> tuple[DataFrame, Column]:
    """A small table of the keys' bits, and the condition under which a row's bit is set."""
    slot = F.pmod(F.xxhash64(column), F.lit(SLOTS))
    bit = F.expr("shiftleft(1L, cast(_slot & 63 as int))")
    bits = keys.select(slot.alias("_slot")).groupBy(F.shiftright("_slot", 6).alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return F.broadcast(bits), (F.shiftright(slot, 6) == F.col("_word")) & (F.getbit("_bits", slot.bitwiseAND(F.lit(63))) == 1)


def possible_matches(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """All rows whose key is among `keys`, and a few others, without a shuffle of rows."""
    return rows.join(*match_bits(keys, column), "left_semi")


def without_matches(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose key is not among `keys`; null is among none."""
    others = rows.join(*match_bits(keys, column), "left_anti")
    return others.union(possible_matches(rows, keys, column).join(keys, column, "left_anti").select(*rows.columns))
