"""Group words with their more frequent near spellings.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. To find them without comparing all words, letters are hashed to a few
symbols. Each reduced word has a short list of all strings one edit away, and near
words are always on each other's lists. Joining the lists with the reduced
vocabulary gives few candidates, which are then compared letter by letter.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatewarden.llm.ranks import ranked
from gatewarden.llm.tables import stored
from gatewarden.llm.words import BASE, each_text, mix, powers, split_words

# Latin-1 letters; A-Z become lower case, other characters spaces.
LETTER_BYTES = bytes(b if b >= 0xC0 or chr(b).isalpha() and b < 128 else 32 for b in range(256)).lower()
MOST_WORDS = 1 << 18  # counted in a task before they are passed on
MOST_KEYS = 1 << 20  # neighbours in one batch
DROPPED_OF = 97


def dropped_letter(word: bytes, start: int) -> bytes:
    """The word, without one letter if the checksum that `start` begins says so."""
    place = zlib.crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
    return word if place % DROPPED_OF else word[: place % len(word)] + word[place % len(word) + 1 :]


def count_words(documents: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """How often each word occurs (n), for words of enough letters and occurrences.

    One in 97 words of each document, chosen by a checksum of doc_id and word, is
    read with a letter missing. This adds misspellings at a known rate.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter = Counter()

        def counted() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in totals]
            return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array(totals.values(), pa.int64())})

        for batch in batches:
            for key, data in zip(batch.column("doc_id"), each_text(batch)):
                start = zlib.crc32(f"{key.as_py() or ''}:".encode())
                found: Counter = Counter()
                # One byte per character; what Latin-1 lacks becomes a question mark.
                for words in split_words(data.decode().encode("latin-1", "replace").translate(LETTER_BYTES)):
                    found.update(words)
                for word, n in found.items():
                    word = dropped_letter(word, start)
                    if len(word) >= least_letters:
                        totals[word] += n
                if len(totals) >= MOST_WORDS:
                    yield counted()
                    totals.clear()
        yield counted()

    rows = documents.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    counts = rows.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least_count)


def symbols_of(word: str, symbols: int) -> np.ndarray:
    """A word's letters as numbers from 1 to `symbols`."""
    letters = np.frombuffer(word.encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    return mix(letters) % np.uint64(symbols) + np.uint64(1)


def reduced_key(reduced: np.ndarray) -> np.uint64:
    """A number that stands for a reduced word."""
    return (reduced * powers(BASE, len(reduced))).sum(dtype=np.uint64)


def neighbour_keys(reduced: np.ndarray, symbols: int) -> np.ndarray:
    """The distinct keys of a reduced word and of all strings one edit away."""
    size, base, inverse = len(reduced), np.uint64(BASE), np.uint64(pow(BASE, -1, 1 << 64))
    places, every = powers(BASE, size + 1), np.arange(1, symbols + 1, dtype=np.uint64)[:, None]
    before = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(reduced * places[:-1], out=before[1:])
    after = before[-1] - before
    replaced = before[-1] + (every - reduced) * places[:-1]
    deleted = before[:-1] + after[1:] * inverse
    inserted = before + every * places + after * base
    return np.unique(np.concatenate([replaced.ravel(), deleted, inserted.ravel()]))


def with_keys(words: DataFrame, symbols: int) -> DataFrame:
    """Add the key of each word's reduced form."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.array([reduced_key(symbols_of(word, symbols)) for word in batch.column("word").to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys.view(np.int64))], [*batch.schema.names, "key"])

    return words.select("id", "word").mapInArrow(run, "id long, word string, key long")


def neighbours(keyed: DataFrame, symbols: int) -> DataFrame:
    """Rows (key, near_key) for every string within one edit of each distinct reduced word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def listed(keys: list[int], near: list[np.ndarray]) -> pa.RecordBatch:
            owners = np.repeat(np.array(keys, dtype=np.int64), [len(found) for found in near])
            return pa.RecordBatch.from_arrays([pa.array(owners), pa.array(np.concatenate(near).view(np.int64))], ["key", "near_key"])

        keys, near, held = [], [], 0
        for batch in batches:
            for key, word in zip(batch.column("key").to_pylist(), batch.column("word").to_pylist()):
                keys.append(key)
                near.append(neighbour_keys(symbols_of(word, symbols), symbols))
                held += len(near[-1])
                if held >= MOST_KEYS:
                    yield listed(keys, near)
                    keys, near, held = [], [], 0
        if keys:
            yield listed(keys, near)

    return keyed.select("key", "word").dropDuplicates(["key"]).mapInArrow(run, "key long, near_key long")


def near_words(words: DataFrame, symbols: int = 8) -> DataFrame:
    """For each word of (id, word) with near words: their number and their smallest id.

    Candidates are gathered by the reduced word they may be near to, so the words
    compared with them, and their results, stay in the same task.
    """
    keyed = stored(with_keys(words, symbols))
    others = keyed.select(F.col("key").alias("near_key"), F.col("id").alias("near_id"), F.col("word").alias("near_word"))
    candidates = neighbours(keyed, symbols).join(others, "near_key").drop("near_key")
    near = keyed.join(candidates, "key").where(F.levenshtein("word", "near_word", 1) == 1)
    return near.groupBy("key", "id").agg(F.count("*").alias("n_near"), F.min("near_id").alias("first_near")).drop("key")


def last_forms(forms: DataFrame) -> DataFrame:
    """Follow each link (id, form_id) to the end of its chain: (id, root_id).

    Each pass doubles how far the links reach. A form is at least twice as frequent
    as its word, so chains are short.
    """
    roots = stored(forms.select("id", F.col("form_id").alias("root_id")))
    while True:
        further = roots.select(F.col("id").alias("root_id"), F.col("root_id").alias("next_id"))
        joined = stored(roots.join(further, "root_id", "left"))
        roots = joined.select("id", F.coalesce("next_id", "root_id").alias("root_id"))
        if joined.where("next_id IS NOT NULL").isEmpty():
            return roots


def spelling_groups(documents: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2, symbols: int = 8) -> DataFrame:
    """Find the usual spelling of every word in the texts.

    Takes doc_id and text; other columns are ignored. Words are runs of Latin
    letters with A-Z in lower case; those with fewer than `least_letters` letters or
    `least_count` occurrences are left out. Returns for each word:

    - n: its occurrences; n_near: the number of near words;
    - form, form_n: its most frequent near word and that word's occurrences, if these
      are at least `ratio` times n, else null. Of equally frequent words, the first
      in code-point order counts;
    - root: where following the forms ends; the word itself if it has none.

    Null and empty texts hold no words. Repeated rows count each time.
    """
    counted = ranked(count_words(documents, least_letters, least_count), F.desc("n"), F.asc("word"))
    words = stored(counted.withColumnRenamed("rank", "id"))
    near = words.join(near_words(words, symbols), "id", "left")
    best = words.select(F.col("id").alias("first_near"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    usual = F.col("form_n") >= ratio * F.col("n")
    judged = stored(
        near.join(best, "first_near", "left").select(
            "id", "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            *[F.when(usual, F.col(name)).alias(alias) for name, alias in (("form", "form"), ("form_n", "form_n"), ("first_near", "form_id"))],
        )
    )
    roots = last_forms(judged.where("form_id IS NOT NULL"))
    names = words.select(F.col("id").alias("root_id"), F.col("word").alias("root"))
    rooted = judged.join(roots, "id", "left").join(names, "root_id", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
