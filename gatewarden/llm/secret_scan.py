"""Credentials and other random strings in texts.

Three patterns find secrets by their form: assignments to a name such as
`api_key`, cloud access keys and long hexadecimal strings. Beyond these, a
token-efficiency test finds random strings by what they are: a tokenizer's
vocabulary has long tokens for the pieces that texts repeat, so ordinary words
have many characters per token and random strings have few. Digests of the usual
lengths, UUIDs, numbers, paths and alphabets are excluded.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
LONG_HEXADECIMAL = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

# A string that could be random: 20 or more characters of base64 or URL-safe base64.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
NAME = "(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)(?:[_-](?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+))*"
PATH = re.compile(f"/?{NAME}(?:/{NAME})+/?")
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}  # MD5, SHA-1, SHA-224, SHA-256, SHA-384, SHA-512
# The vocabulary's pattern for splitting texts before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoding(path: str) -> tiktoken.Encoding:
    """The tokenizer of a file of ranks."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def is_identifier(text: str) -> bool:
    """Whether a string is a known kind of digest, identifier, number, path or alphabet.

    Words and names need no rule of their own, as they have long tokens.
    """
    if UUID.fullmatch(text) or (len(text) in DIGEST_LENGTHS and re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text)):
        return True
    in_order = sum(ord(b) - ord(a) == 1 for a, b in zip(text, text[1:]))
    return not re.search("[A-Za-z]", text) or PATH.fullmatch(text) is not None or 2 * in_order > len(text)


def find_spans(text: str, tokenizer: tiktoken.Encoding, most_per_token: float) -> list[tuple[int, int, str]]:
    """(start, kind index, end) of every secret, in order of start, then kind."""
    spans = []
    for match in ASSIGNED.finditer(text):
        if match.end(2) - match.start(2) >= 6:
            spans.append((match.start(), 0, match.end()))
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 20]
    # Matches of the pattern are whole runs, so those long enough can be searched for directly.
    spans += [(m.start(), 2, m.end()) for m in LONG_HEXADECIMAL.finditer(text)]
    for match in CANDIDATE.finditer(text):
        found = match.group()
        if not is_identifier(found) and len(found) < most_per_token * len(tokenizer.encode_ordinary(found)):
            spans.append((match.start(), 3, match.end()))
    return sorted(spans)


def scan(ranks_path: str, most_per_token: float, column: str):
    """Per document: the columns of `find_secrets`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoding(ranks_path)
        for batch in batches:
            found = [find_spans(text or "", tokenizer, most_per_token) for text in batch.column("text").to_pylist()]
            spans = pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in row] for row in found], pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([*batch.columns, spans], names=[*batch.schema.names, column])

    return run


def with_secrets(documents: DataFrame, ranks_path: str | None = None, most_per_token: float = 2.0, column: str = "secrets") -> DataFrame:
    """Add `column`, an array of (kind, start, end) by code points, to documents.

    Kinds are assign, access, hex and random; a random string has fewer than
    `most_per_token` characters per token under the vocabulary in `ranks_path`
    (byte_bpe_50k.tiktoken in the folder named by TOKENIZER_DIR unless given).
    Spans of different kinds may overlap. Null and empty texts have none. Other
    columns are kept; one that already has the name `column` is replaced.
    """
    ranks_path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    documents = documents.drop(column)
    kind = "array<struct<kind: string, start: bigint, end: bigint>>"
    schema = documents.select("*", F.lit(None).cast(kind).alias(column)).schema
    return documents.mapInArrow(scan(ranks_path, most_per_token, column), schema)


def redact(documents: DataFrame, mark: str = "[SECRET]", **options) -> DataFrame:
    """Replace every secret in `text` by a mark and keep all rows and other columns.

    Overlapping spans become one mark.
    """
    secrets = "secrets"
    while secrets in documents.columns:
        secrets += "_"
    found = with_secrets(documents, column=secrets, **options)
    # Pieces between secrets, built from left to right; `done` is the end of the last secret.
    masked = F.aggregate(
        secrets,
        F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("done")),
        lambda state, span: F.when(span["end"] <= state["done"], state)
        .when(span["start"] < state["done"], F.struct(state["text"].alias("text"), span["end"].alias("done")))
        .otherwise(
            F.struct(
                F.concat(state["text"], F.substring("text", (state["done"] + 1).cast("int"), (span["start"] - state["done"]).cast("int")), F.lit(mark)).alias("text"),
                span["end"].alias("done"),
            )
        ),
        lambda state: F.concat(state["text"], F.substring("text", (state["done"] + 1).cast("int"), F.length("text"))),
    )
    return found.withColumn("text", F.when(F.size(secrets) > 0, masked).otherwise(F.col("text"))).drop(secrets)


def secret_digest(secrets: str = "secrets") -> dict:
    """Columns that summarise the found spans: counts per kind, a hash of the
    pattern matches and all spans as text."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(secrets, lambda s: s["kind"] == kind)).cast("long")
    return {
        "n_assign": count("assign"),
        "n_access": count("access"),
        "n_hex": count("hex"),
        "base_sha256": F.sha2(joined(F.filter(secrets, lambda s: s["kind"] != "random")), 256),
        "spans": joined(F.col(secrets)),
    }
