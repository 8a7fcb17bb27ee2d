"""Quality rules for documents, with DataFrame functions only.

Rules on a document's own words reject very short and repetitive texts. A rule
across documents finds boilerplate: lines are normalised and hashed, and a line
that too many documents of one host share is removed. A document of which too
little remains is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatewarden.llm.tables import stored

SPACE = "[\\x20\\x09-\\x0D]+"
WINDOW = 5


def words(text: Column) -> Column:
    """A text's words: runs of characters other than ASCII white space."""
    return F.filter(F.split(text, SPACE), lambda word: word != "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often `use` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def covered_words(runs: Column) -> Column:
    """How many words lie in runs that occur twice or more.

    Sorts the runs with their places, in which equal neighbours are repeats, and
    merges the places of these from left to right, counting each word once.
    """
    placed = F.sort_array(F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("at"))))

    def merge(placed: Column) -> Column:
        repeats = F.filter(placed, lambda item, i: item["run"].eqNullSafe(F.get(placed, i + 1)["run"]) | item["run"].eqNullSafe(F.get(placed, i - 1)["run"]))
        merged = F.aggregate(
            F.sort_array(F.transform(repeats, lambda item: item["at"])),
            F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
            lambda state, at: F.struct((state["words"] + at + WINDOW - F.greatest(at, state["end"])).alias("words"), (at + WINDOW).alias("end")),
        )
        return merged["words"]

    return bound(placed, merge)


def repeated_words(hashes: Column) -> Column:
    """How many words lie in a run of WINDOW words that occurs twice or more.

    `hashes` has one number per word. Texts without a repeated run, which are
    most, end with the comparison of two sizes.
    """
    runs = F.transform(F.slice(hashes, 1, F.size(hashes) - (WINDOW - 1)), lambda first, i: F.xxhash64(first, *(F.get(hashes, i + k) for k in range(1, WINDOW))))
    counted = bound(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(covered_words(r)))
    return F.when(F.size(hashes) > WINDOW, counted).otherwise(F.lit(0)).cast("long")


def text_measures(documents: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    measured = documents.withColumns(
        {
            "_hashes": F.transform(words(text), lambda word: F.xxhash64(word)),
            "word_chars": F.length(F.translate(text, " \t\n\u000b\f\r", "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
            "_lines": F.transform(lines, lambda line: F.xxhash64(line)),
        }
    )
    measured = measured.withColumns(
        {
            "n_words": F.size("_hashes").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": bound(F.col("_hashes"), repeated_words),
        }
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).drop("_hashes", "_lines")


def normal_line(line: Column) -> Column:
    """A line as it is compared: case, digits and spacing don't tell boilerplate apart."""
    # single spaces, which are most, are left as they are
    spaced = F.regexp_replace(line, "[\\x09-\\x0D][\\x20\\x09-\\x0D]*|\\x20[\\x20\\x09-\\x0D]+", " ")
    return F.trim(F.regexp_replace(F.lower(spaced), "[0-9]+", "0"))


def document_lines(documents: DataFrame) -> DataFrame:
    """(doc_id, host, copy, line, n) for every line with a word: its normalised
    hash and number of words. Equal texts have the same `copy`."""
    text = F.coalesce("text", F.lit(""))
    lines = documents.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), F.xxhash64("text").alias("copy"), F.explode(F.split(text, "\n")).alias("raw"))
    filled = lines.where(F.btrim("raw", F.lit(" \t\n\u000b\f\r")) != "")
    lines = filled.select("doc_id", "host", "copy", normal_line(F.col("raw")).alias("normal"))
    spaces = F.length("normal") - F.length(F.replace("normal", F.lit(" "), F.lit("")))
    return lines.select("doc_id", "host", "copy", F.xxhash64("normal").alias("line"), (spaces + 1).cast("long").alias("n"))


def boilerplate_lines(lines: DataFrame, most_percent: int, at_least: int) -> DataFrame:
    """(host, line) of lines in more than `most_percent` of a host's distinct
    texts, and in more than `at_least` of them."""
    distinct = lines.select("host", "line", "copy").distinct()
    counts = distinct.groupBy("host", "line").agg(F.count("*").alias("texts")).where(F.col("texts") > at_least)
    sizes = lines.select("host", "copy").distinct().groupBy("host").agg(F.count("*").alias("of"))
    return counts.join(sizes, "host").where(F.col("texts") * 100 > F.col("of") * most_percent).select("host", "line")


def judged(documents: DataFrame, most_percent: int = 5, at_least: int = 20, least_words: int = 10, least_percent: int = 30) -> DataFrame:
    """All columns of documents and of `judge`, and lost_lines: the normalised hashes of removed lines, or null."""
    lines = document_lines(documents)
    boilerplate = stored(boilerplate_lines(lines, most_percent, at_least))
    lost = lines.join(boilerplate, ["host", "line"]).groupBy("doc_id", "copy").agg(F.sum("n").alias("lost_words"), F.collect_set("line").alias("lost_lines"))
    measured = text_measures(documents.withColumn("copy", F.xxhash64("text")))
    left = F.col("n_words") - F.col("lost_words")
    depleted = (F.col("lost_words") > 0) & ((left < least_words) | (100 * left < least_percent * F.col("n_words")))
    found = measured.join(lost, ["doc_id", "copy"], "left").withColumn("lost_words", F.coalesce("lost_words", F.lit(0).cast("long")))
    return found.withColumn("kept", ~F.col("base_failed") & ~depleted)


def judge(documents: DataFrame, **limits: int) -> DataFrame:
    """Measure and judge every document.

    Takes doc_id, text and source, the host; other columns are ignored. Returns
    one row for each input row: doc_id, n_words, word_chars (code points in
    words), n_symbols, n_dup_lines (lines equal to an earlier one),
    n_repeat_words, base_failed (fewer than 10 words, or over a fifth of them in
    repeated runs), lost_words (in removed lines) and kept.

    A line is removed if over `most_percent` % (5) of its host's texts, and over
    `at_least` (20), hold it. Copies of one text count once, so a text isn't rejected for
    being copied. A document is rejected if that leaves fewer than
    `least_words` (10) words or under `least_percent` % (30) of them. Null and empty texts
    have no words and fail; a null source is a host of its own; documents that
    share a doc_id share their lost words.
    """
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "lost_words", "kept"]
    return judged(documents.select("doc_id", "text", "source"), **limits).select(*columns)


def clean(documents: DataFrame, **limits: int) -> DataFrame:
    """The documents that `judge` keeps, without the lines that it removes.

    Other columns, and texts without such lines, stay as they are.
    """
    rows = documents.select("doc_id", "text", "source", F.struct(*(F.col(name) for name in documents.columns if name != "text")).alias("others"))
    good = judged(rows, **limits).where("kept")
    lines = F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("lost_lines", F.xxhash64(normal_line(line))))
    text = F.when(F.col("lost_lines").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    return good.select(*(text.alias(name) if name == "text" else F.col("others")[name].alias(name) for name in documents.columns))
