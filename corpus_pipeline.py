"""Prepare a stored corpus for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns documents for the next;
its result is written and read again, so a lost executor never repeats more than
one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewarden.llm import mixing, ngram_join, packing, quality_rules, secret_scan
from gatewarden.llm.keys import without_matches
from gatewarden.llm.tables import stored

# Shares of all tokens: clean prose, low-quality text, toxic text.
TARGET_SHARES = [0.9, 0.08, 0.02]


def count_chars(docs: DataFrame) -> DataFrame:
    """Set n_chars anew after texts have changed."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_poor_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out boilerplate lines, and documents that fail the quality rules."""
    return count_chars(quality_rules.clean(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    groups = ngram_join.near_duplicates(docs, width=5, percent=80)
    copies = stored(groups.where("component_id <> doc_id").select("doc_id"))
    return without_matches(docs, copies, "doc_id")


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials by a mark; all documents stay."""
    return count_chars(secret_scan.redact(docs)).select(*docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that clean, poor and toxic text reach their target shares.

    Every document that is mainly clean is used at least once.
    """
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    domain = F.when(F.col("toxic") == 1, 2).when(F.col("quality") == 0, 1).otherwise(0)
    rates = mixing.mixing_rates(docs, labels.select("doc_id", domain.alias("domain")), TARGET_SHARES, kept=[0], size=1.25)
    return mixing.resample(docs, rates)


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack all tokens into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", drop_poor_text),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("mixing", mix_domains),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
