"""Fast exact token ids for a lower-casing vocabulary with word ends.

Such a vocabulary drops white space, so each word's ids depend on the word alone
and can be remembered. A new word is merged by tiktoken, from ranks derived from
the vocabulary: the word end is written as the byte 0xFF, which no UTF-8 text
holds. Words beyond Latin-1 go through the tokenizers library itself, since its
rules for lower case and for joining accents are not Python's.
"""

from __future__ import annotations

import json
import os
import struct
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

END = b"\xff"
LAST_LATIN = "\xff"
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+""")
MOST_WORDS = 1 << 20  # remembered per Python worker


def byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable Latin-1
    characters stand for themselves, the others follow from code point 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Ids of texts as packed little-endian unsigned 32-bit numbers."""

    def __init__(self, path: str):
        self.exact = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            definition = json.load(file)
        letters, special = byte_letters(), {token["content"] for token in definition["added_tokens"]}
        ranks = {}
        for token, rank in definition["model"]["vocab"].items():
            if token not in special:
                ends = token.endswith("</w>")
                ranks[bytes(letters[c] for c in (token[:-4] if ends else token)) + END * ends] = rank
        # only pieces are encoded, never whole texts, hence the pattern isn't used
        self.merges = tiktoken.Encoding("words", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
        self.known: dict[bytes, bytes] = {}

    def word(self, word: bytes) -> bytes:
        """One word's ids."""
        text = word.decode()
        if "<|" in text or max(text) > LAST_LATIN or not text.isprintable():
            ids = self.exact.encode(text, add_special_tokens=False).ids
        else:
            ids = [i for piece in PIECE.findall(text.lower()) for i in self.merges._encode_single_piece(piece.encode() + END)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def __call__(self, text: str | None) -> bytes:
        data = (text or "").encode()
        words = (data if b"<|" in data else data.lower()).split()  # special tokens keep their case
        known = self.known
        try:
            return b"".join([known[word] for word in words])
        except KeyError:
            if len(known) > MOST_WORDS:
                known.clear()
            for word in {word for word in words if word not in known}:
                known[word] = self.word(word)
            return b"".join([known[word] for word in words])


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a vocabulary file, kept by each Python worker."""
    return WordTokenizer(path)


def vocabulary(path: str | None, name: str = "word_bpe_49k.json") -> str:
    """The given path, or a file in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)
