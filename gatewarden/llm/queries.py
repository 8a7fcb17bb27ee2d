"""Corpus reports: each function applies one operator to a whole stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewarden.llm import (
    byte_bpe,
    embedding_dedup,
    lm_scoring,
    mixing,
    ngram_join,
    packing,
    quality_rules,
    resampling,
    secret_scan,
    sharding,
    spelling,
    token_output,
    toxicity,
)


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return ngram_join.near_duplicates(read(spark, tables_dir, "documents"), width=4, percent=85)


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability under word frequencies and under a byte model,
    both learned from four fifths of the documents."""
    return lm_scoring.score_documents(read(spark, tables_dir, "documents"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds credentials or random strings."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return secret_scan.with_secrets(documents).select("doc_id", *(column.alias(name) for name, column in secret_scan.secret_digest().items()))


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return embedding_dedup.near_duplicates(read(spark, tables_dir, "embeddings"), least=0.95)


def domain_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to use each document so that clean, poor and toxic text make up
    90%, 8% and 2% of all tokens."""
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).otherwise(0)
    labels = read(spark, tables_dir, "labels").select("doc_id", domain.alias("domain"))
    return mixing.mixing_rates(read(spark, tables_dir, "documents"), labels, [0.9, 0.08, 0.02])


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are poor and which are toxic, predicted from labelled ones."""
    labels = read(spark, tables_dir, "labels").select("doc_id", (1 - F.col("quality")).alias("poor"), "toxic")
    return toxicity.classify(read(spark, tables_dir, "documents"), labels, ["poor", "toxic"])


def token_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of 2048 token ids with segment bounds and positions."""
    return token_output.token_rows(read(spark, tables_dir, "documents"), capacity=2048)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of 2048."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), capacity=2048, end_id=1)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether it is worth keeping."""
    return quality_rules.judge(read(spark, tables_dir, "documents"))


def shard_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A uniform random place for every document in 40 shards of equal row counts."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, tables_dir, "documents").select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shuffle_into_shards(rows, shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def drawn_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A tenth of the longer documents, drawn by how much they resemble the benchmark."""
    return resampling.resample(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"), percent=10, least_words=20)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-pair ids and of the text they decode to."""
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(read(spark, tables_dir, "documents")))
    return decoded.select(
        "doc_id", F.floor(F.octet_length("ids") / 4).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def usual_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of the documents with its most frequent near spelling."""
    return spelling.spelling_groups(read(spark, tables_dir, "documents"))
