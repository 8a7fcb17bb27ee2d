"""Vectorised splitting and hashing of Arrow text columns.

A word is a run of bytes other than ASCII white space. Words are compared by a
64-bit hash of their bytes with A-Z lower-cased. Whole batches are hashed eight
bytes at a time, so no step runs once per word in Python.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit affects every output bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


WHITE = np.zeros(256, dtype=bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)  # masks for the first k of eight bytes
STEP = np.uint64(0x9E3779B97F4A7C15)
BASE = 0xD6E8FEB86659FD93
PLACE = mix(np.arange(1001, 1065, dtype=np.uint64)) | np.uint64(1)

_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """The first `count` powers of an odd base, modulo 2^64."""
    if len(_powers.get(base, ())) < count:
        steps = np.full(max(count, BLOCK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:count]


class Remembered(dict):
    """The values of a function for recent keys; once it holds `most`, it forgets them all."""

    def __init__(self, function: Callable, most: int):
        self.function, self.most = function, most

    def __missing__(self, key):
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.function(key)
        return value


class Words(NamedTuple):
    """Hashes of all words; those of text i are hashes[bounds[i]:bounds[i + 1]]."""

    hashes: np.ndarray
    bounds: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each begins; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]], at - at[0]


def text_blocks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches with at most `limit` bytes of text, or one row if it is longer."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
        first = 0
        while first < len(ends):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last


def each_text(batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
    """A batch's texts as UTF-8; null is empty."""
    for text in pc.fill_null(batch.column(column).cast(pa.large_binary()), b""):
        yield text.as_py()


def word_places(data: np.ndarray, at: np.ndarray, breaks: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """The first and last byte of every word; `breaks` tells for each byte value whether it separates words."""
    inside = ~breaks[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = at[1:] > at[:-1]
    begins, ends = at[:-1][filled], at[1:][filled] - 1
    opens[begins] = inside[begins]
    closes[ends] = inside[ends]
    return np.flatnonzero(opens), np.flatnonzero(closes)


def hash_words(texts: pa.Array) -> Words:
    """Hash every word of every text."""
    data, at = text_bytes(texts)
    if len(data) == 0:
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(at), dtype=np.int64))
    first, last = word_places(data, at)
    lower = np.zeros(len(data) + 8, dtype=np.uint8)
    np.take(LOWER, data, out=lower[:-8])
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=lower, strides=(1,))  # the eight bytes from each place on
    # Each eight bytes are mixed before they are added up: sums of powers alone can be equal for unequal words.
    lengths = last - first + 1
    ends = np.cumsum((lengths + 7) // 8)
    begins = np.concatenate([[0], ends[:-1]]) if len(ends) else ends
    hashes = lengths.astype(np.uint64) * STEP
    for start in range(0, int(ends[-1]) if len(ends) else 0, BLOCK_BYTES):  # a word may go on in the next piece
        number = np.arange(start, min(start + BLOCK_BYTES, int(ends[-1])))
        some = slice(int(np.searchsorted(ends, start, side="right")), int(np.searchsorted(begins, number[-1], side="right")))
        cuts = np.maximum(begins[some], start) - start
        word = np.repeat(np.arange(some.start, some.stop), np.diff(cuts, append=len(number)))
        place = number - begins[word]
        values = eight[first[word] + 8 * place] & FIRST_BYTES[np.minimum(lengths[word] - 8 * place, 8)]
        hashes[some] += np.add.reduceat(mix(values + place.astype(np.uint64) * STEP), cuts)
    return Words(mix(hashes), np.searchsorted(first, at))


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of `width` words.

    A text with fewer words has its whole sequence as one shingle; a text
    without words has none.
    """
    count = len(words.hashes) - width + 1
    runs = np.zeros(max(count, 0), dtype=np.uint64)
    for place in range(width if count > 0 else 0):
        runs += words.hashes[place : place + count] * PLACE[place]
    runs = mix(runs)
    sets = []
    for first, last in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if last - first >= width:
            sets.append(np.unique(runs[first : last - width + 1]))
        elif last > first:
            short = words.hashes[first:last] * PLACE[: last - first]
            sets.append(mix(short.sum(dtype=np.uint64, keepdims=True) + PLACE[32 + last - first]))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def list_column(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column from one array per row."""
    offsets = np.zeros(len(arrays) + 1, dtype=np.int32)
    np.cumsum([len(x) for x in arrays], out=offsets[1:])
    values = np.concatenate(arrays) if arrays else np.zeros(0, dtype=np.uint64)
    if values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


def split_words(data: bytes, limit: int = 1 << 22) -> Iterator[list[bytes]]:
    """The words of a text whose separators are all spaces, about `limit` bytes at a time.

    A text of any length needs no more memory than its longest word or `limit`.
    """
    first = 0
    while first < len(data):
        last = data.find(b" ", first + limit)
        last = len(data) if last < 0 else last
        yield data[first:last].split()
        first = last
