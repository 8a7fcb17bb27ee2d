"""Packed token matrices for training, written in binary form.

Each partition tokenizes its documents, splits those longer than a row without
losing a token, and packs the pieces best-fit decreasing: the longest piece goes
first, each into the fullest row that still has room for it. A segment tree over
the possible amounts of room finds that row in a number of steps that depends on
the row length only.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewarden.llm.byte_bpe import text_encoder
from gatewarden.llm.secret_scan import encoding
from gatewarden.llm.tokenizing import vocabulary

LONG_BLANK = 1 << 17
BLANK = re.compile(rf"\s{{{LONG_BLANK}}}")


class RoomTree:
    """Which amounts of room open rows have, for finding the least one that suffices.

    Leaf r counts the rows with room r; an inner node sums its children.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += change
            node >>= 1

    def put(self, room: int, row: int) -> None:
        """Record that a row has this much room."""
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, row) for the fullest row with room for `length`."""
        node = self.leaves + length
        while not self.counts[node]:
            while node & 1:  # a right child: look beyond its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.counts[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return room, self.rows[room].pop()


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Rows of piece indices, each with a total length of at most `capacity`."""
    tree, rows = RoomTree(capacity), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room, row = tree.take(length) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > length:
            tree.put(room - length, row)
    return rows


def text_ids(tokenizer: tiktoken.Encoding, ranks_path: str, text: str) -> np.ndarray:
    """A text's ids. The library can't split very long runs of white space; texts
    with such runs take the slower encoder."""
    if len(text) > LONG_BLANK and BLANK.search(text):
        return np.frombuffer(text_encoder(ranks_path)(text), dtype="<u4")
    return np.array(tokenizer.encode_ordinary(text), dtype=np.uint32)


def pack_rows(ranks_path: str, capacity: int, end_id: int, group_tokens: int):
    """Rows of packed ids from a stream of documents, one group of documents at a time."""

    def packed(pieces: list[np.ndarray], owners: list[tuple[int, int]], kind: str) -> Iterator[pa.RecordBatch]:
        out = {"ids": [], "cu_seqlens": [], "position_ids": [], "doc_ids": [], "starts": []}
        for row in best_fit(np.array([len(p) for p in pieces]), capacity):
            ids = np.full(capacity, end_id, dtype=kind)
            ends = np.cumsum([0] + [len(pieces[k]) for k in row])
            ids[: ends[-1]] = np.concatenate([pieces[k] for k in row])
            bounds = ends if ends[-1] == capacity else np.append(ends, capacity)
            out["ids"].append(ids.tobytes())
            out["cu_seqlens"].append(bounds.astype(np.int32))
            positions = np.arange(capacity, dtype="<u2" if capacity <= 1 << 16 else "<u4") - np.repeat(bounds[:-1], np.diff(bounds)).astype("<u2" if capacity <= 1 << 16 else "<u4")
            out["position_ids"].append(positions.tobytes())
            out["doc_ids"].append([owners[k][0] for k in row])
            out["starts"].append([owners[k][1] for k in row])
        kinds = {"ids": pa.binary(), "cu_seqlens": pa.list_(pa.int32()), "position_ids": pa.binary(), "doc_ids": pa.list_(pa.int64()), "starts": pa.list_(pa.int64())}
        yield pa.RecordBatch.from_pydict({name: pa.array(values, kinds[name]) for name, values in out.items()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks_path)
        kind = "<u2" if max(tokenizer.max_token_value, end_id) < 1 << 16 else "<u4"
        pieces, owners, held = [], [], 0
        for batch in batches:
            for key, text in zip(batch.column("doc_id").to_pylist(), pc.fill_null(batch.column("text"), "").to_pylist()):
                ids = np.append(text_ids(tokenizer, ranks_path, text), np.uint32(end_id))
                for start in range(0, len(ids), capacity):
                    pieces.append(ids[start : start + capacity])
                    owners.append((key, start))
                held += len(ids)
                if held >= group_tokens:
                    yield from packed(pieces, owners, kind)
                    pieces, owners, held = [], [], 0
        if pieces:
            yield from packed(pieces, owners, kind)

    return run


def token_rows(documents: DataFrame, capacity: int = 2048, end_id: int = 50256, ranks_path: str | None = None, group_tokens: int = 1 << 22) -> DataFrame:
    """Tokenize documents and pack them into rows of exactly `capacity` ids.

    Takes doc_id and text; other columns are ignored. Each document's ids are
    followed by `end_id`. Returns one row per packed row:

    - ids: little-endian unsigned 16-bit numbers (32-bit if the vocabulary or end_id needs them),
      padded with end_id;
    - cu_seqlens: where each segment begins, then `capacity`; padding is a last
      segment of its own;
    - position_ids: positions that restart at 0 with each segment, unsigned 16-bit;
    - doc_ids and starts: each segment's document and its place in there, from
      which the documents can be put together again.

    Groups of about `group_tokens` tokens are packed together, which bounds a
    task's memory. Null and empty texts hold the end id alone.
    """
    path = vocabulary(ranks_path, "byte_bpe_50k.tiktoken")
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    schema = "ids binary, cu_seqlens array<int>, position_ids binary, doc_ids array<long>, starts array<long>"
    return texts.mapInArrow(pack_rows(path, capacity, end_id, group_tokens), schema)


def write_token_rows(documents: DataFrame, path: str, **options) -> None:
    """Write packed rows as Parquet files to a new folder."""
    token_rows(documents, **options).write.parquet(path)
