"""A training corpus from raw documents: clean, remove copies and leaks, hide personal data, tokenise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm import bpe, decontamination, near_duplicates, pseudonyms, toxicity
from restock.llm.queries import pseudonym_secret
from restock.session import stored, table_path

# Fewer equal words than these, as in an item of one common word, are no reason to drop a document.
EVIDENCE_WORDS = 8


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score under 0.5; those without a text stay."""
    model = toxicity.fit(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return toxicity.score(docs, model, output="__toxicity").where("__toxicity < 0.5").drop("__toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles; rows without a doc_id stay."""
    groups = near_duplicates.near_duplicates(docs, shingle=5, percent=80)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share no passage of EVIDENCE_WORDS words with a benchmark item; rows without a doc_id stay."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    leaks = decontamination.benchmark_overlaps(docs, benchmark, min_words=EVIDENCE_WORDS).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data and n_chars counted anew."""
    return pseudonyms.pseudonymise(docs, pseudonym_secret(), count=None).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with their token ids."""
    return bpe.encode(docs, bpe.read_ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
