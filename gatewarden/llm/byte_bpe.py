"""Exact byte-level BPE encoding with a table of last tokens.

Merging the most frequent pair first gives every byte string one encoding, and
each part of an encoding is itself the encoding of its bytes. Hence each prefix of
a string has exactly one valid last token: the token that may follow the last token
of what remains before it. The table of these tokens grows byte by byte. It gives
exact ids after an append without looking at earlier bytes again, and an edit
leaves the table before it as it is.
"""

from __future__ import annotations

import base64
import os
import struct
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewarden.llm.tokenizing import vocabulary
from gatewarden.llm.words import BLOCK_BYTES, Remembered, text_blocks

RANKS = "byte_bpe_multi_50k.tiktoken"

# How a text is cut into pieces before its bytes are merged; LETTER and DIGIT are classes.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[LETTER]+| ?[DIGIT]+| ?[^\s[LETTER][DIGIT]]+|\s+(?!\S)|\s+"
MOST_PIECES = 1 << 19  # remembered per Python worker
LONGEST_REMEMBERED = 64
LONG_TEXT = 1 << 22  # characters; longer texts are cut piece by piece
NEVER = 1 << 62


@lru_cache(maxsize=2)
def read_tokens(path: str) -> dict[int, bytes]:
    """The tokens of a file of ranks."""
    with open(path, "rb") as lines:
        return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}


def ranges(characters: set[str]) -> str:
    """Characters as the inside of a regular expression's class."""
    spans: list[list[int]] = []
    for code in sorted(map(ord, characters)):
        if spans and spans[-1][1] == code - 1:
            spans[-1][1] = code
        else:
            spans.append([code, code])
    return "".join(rf"\U{a:08x}-\U{b:08x}" for a, b in spans)


class Splitter:
    """Cuts texts into the same pieces as the tokenizer library.

    The library and Python's regex module follow different Unicode versions.
    Characters that only one of them knows are taken out of the letters and digits
    for the texts that hold any.
    """

    def __init__(self) -> None:
        every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
        single = {bytes([b]): b for b in range(256)}
        self.unknown: set[str] = set()
        for kind in (r"\p{L}", r"\p{N}"):
            library = tiktoken.Encoding("class", pat_str=f"{kind}+", mergeable_ranks=single, special_tokens={})
            self.unknown |= set(regex.findall(kind, every)) ^ set(library.decode(library.encode_ordinary(every)))
        self.usual = self._pattern(r"\p{L}", r"\p{N}")
        unknown = ranges(self.unknown)
        self.strict = self._pattern(rf"\p{{L}}--[{unknown}]", rf"\p{{N}}--[{unknown}]") if unknown else self.usual

    @staticmethod
    def _pattern(letter: str, digit: str) -> regex.Pattern:
        return regex.compile("(?V1)" + PIECES.replace("LETTER", letter).replace("DIGIT", digit))

    def pattern(self, text: str) -> regex.Pattern:
        """The pattern that is right for a text."""
        return self.usual if text.isascii() or self.unknown.isdisjoint(text) else self.strict


class PrefixEncoder:
    """Ids of byte strings by a vocabulary of merge ranks.

    Every token must come from merging two tokens of lower rank, as in any
    vocabulary that was trained by merging.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in tokens.items()}
        # The tokens at the right and left end of a token while it is being merged, and when each appears.
        self.right: dict[int, tuple[int, ...]] = {}
        self.left: dict[int, tuple[int, ...]] = {}
        lengths: dict[bytes, set[int]] = defaultdict(lambda: {1})
        for rank, token in sorted(self.tokens.items(), key=lambda item: (len(item[1]) > 1, item[0])):
            lengths[token[-2:]].add(len(token))
            self.right[rank] = self.left[rank] = (rank,)
            if len(token) > 1:
                first, second = self._halves(token, rank)
                self.right[rank] = (*self.right[second], rank)
                self.left[rank] = (*self.left[first], rank)
        self.fitting = Remembered(lambda pair: self.follows(*pair), MOST_PIECES)
        # How long the tokens with the same last two bytes are.
        self.lengths = {end: sorted(found) for end, found in lengths.items()}

    def _halves(self, token: bytes, rank: int) -> tuple[int, int]:
        """The two tokens that are merged last when a token is formed."""
        for cut in range(1, len(token)):
            first, second = self.ranks.get(token[:cut], NEVER), self.ranks.get(token[cut:], NEVER)
            if first in self.right and second in self.left and self.follows(first, second, rank):
                return first, second
        raise ValueError(f"token {rank} can't be merged from tokens of lower rank")

    def follows(self, first: int, second: int, before: int = NEVER) -> bool:
        """Whether two tokens stay apart when their bytes are merged, at least until rank `before`.

        Replays the merges at the border of the two. They stay apart if no token
        across the border would be formed before both are complete. Of equal ranks,
        the leftmost pair is merged first.
        """
        ends, starts, tokens, ranks = self.right[first], self.left[second], self.tokens, self.ranks
        i = j = 0
        while True:
            across = ranks.get(tokens[ends[i]] + tokens[starts[j]], NEVER)
            end = ends[i + 1] if i + 1 < len(ends) else NEVER
            start = starts[j + 1] if j + 1 < len(starts) else NEVER
            if across < before and across < end and across <= start:
                return False
            if end == start == NEVER:
                return True
            if end <= start:
                i += 1
            else:
                j += 1

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Complete the table of last tokens: last[i] ends the encoding of data[: i + 1].

        Only one token is valid, so the likeliest is tried first: the token before, one byte longer.
        """
        ranks, tokens, lengths, fitting = self.ranks, self.tokens, self.lengths, self.fitting
        for end in range(len(last) + 1, len(data) + 1):
            longer = (len(tokens[last[-1]]) + 1,) if last else ()
            for length in (*longer, *lengths.get(data[max(0, end - 2) : end], (1,))):
                token = ranks.get(data[end - length : end]) if length <= end else None
                if token is not None and (length == end or fitting[last[end - length - 1], token]):
                    last.append(token)
                    break
        return last

    def read(self, last: list[int]) -> list[int]:
        """The ids of the whole string, read backwards from its table."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def encode(self, data: bytes) -> list[int]:
        """The ids of one piece."""
        return [self.ranks[data]] if data in self.ranks else self.read(self.extend(data, []))


class TextEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit numbers; remembers short pieces."""

    def __init__(self, path: str):
        self.bytes = PrefixEncoder(read_tokens(path))
        self.splitter = Splitter()
        self.known = Remembered(self.piece, MOST_PIECES)

    def piece(self, piece: str) -> bytes:
        """One piece's ids."""
        ids = self.bytes.encode(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: str) -> bytes:
        pattern = self.splitter.pattern(text)
        pieces = pattern.findall(text) if len(text) <= LONG_TEXT else (found[0] for found in pattern.finditer(text))
        return b"".join([self.known[piece] if len(piece) <= LONGEST_REMEMBERED else self.piece(piece) for piece in pieces])


class EditedText:
    """A text that keeps its ids while it is edited.

    A change is encoded from the piece it touches to the next old border between
    pieces; within the first piece, the table of last tokens is kept up to the change.
    """

    def __init__(self, encoder: TextEncoder, text: str = ""):
        self.encoder, self.text = encoder, ""
        self.starts: list[int] = []
        self.tables: list[list[int]] = []
        self.append(text)

    def append(self, text: str) -> None:
        """Add to the end."""
        self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put `new` in place of text[start:end]."""
        old, self.text = self.text, self.text[:start] + new + self.text[end:]
        shift = len(self.text) - len(old)
        # Where a piece ends can depend on the two characters that follow it.
        first = max(0, bisect_right(self.starts, start - 2) - 1)
        begin = self.starts[first] if self.starts else 0
        starts, tables, after = self.starts[:first], self.tables[:first], len(self.starts)
        for found in self.encoder.splitter.strict.finditer(self.text, begin):
            at = found.start()
            if at >= start + len(new):
                after = bisect_left(self.starts, at - shift)
                if after < len(self.starts) and self.starts[after] == at - shift:
                    break
                after = len(self.starts)
            table: list[int] = []
            if at == begin and self.tables:
                stop = self.starts[first + 1] if first + 1 < len(self.starts) else len(old)
                same = os.path.commonprefix([old[at:stop], found[0]])
                table = self.tables[first][: len(same.encode())]
            starts.append(at)
            tables.append(self.encoder.bytes.extend(found[0].encode(), table))
        self.starts = starts + [at + shift for at in self.starts[after:]]
        self.tables = tables + self.tables[after:]

    def ids(self) -> list[int]:
        """The ids of the text as it is now."""
        return [token for table in self.tables for token in self.encoder.bytes.read(table)]


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a file of ranks, kept by each Python worker."""
    return TextEncoder(path)


def encode_documents(documents: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode whole texts: each document's doc_id and ids.

    Takes doc_id and text; other columns are ignored. `ids` holds little-endian
    unsigned 32-bit numbers, one per token, without special tokens. Null and empty
    texts have no ids. Repeated rows stay separate rows.
    """
    path = vocabulary(ranks_path, RANKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        for batch in text_blocks(batches, limit=BLOCK_BYTES):
            ids = [encoder(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add `decoded`, the UTF-8 bytes that a document's ids stand for, to the
    result of `encode_documents`."""
    path = vocabulary(ranks_path, RANKS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = read_tokens(path)
        for batch in text_blocks(batches, column="ids", limit=BLOCK_BYTES):
            texts = [b"".join([tokens[i] for i in memoryview(ids.as_py()).cast("I")]) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")
