"""Corpus jobs over a folder of tables: each is (spark, data folder) -> DataFrame with its full result."""

from __future__ import annotations

import os
import secrets
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from restock.llm import (bpe, decontamination, exact_search, language, near_duplicates, phrases, pseudonyms,
                         repeated_passages, token_files, toxicity, web_archives, word_bpe)
from restock.session import output_root, table_path

END_OF_TEXT = 2
CRAWL_DATE = "2024-01-01T00:00:00Z"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _new_folder(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def _fold(key: str, folds: int) -> Column:
    """A fixed split of documents for held-out tests."""
    return F.crc32(F.col(key).cast("string")) % folds


def pseudonym_secret() -> str:
    """The key of all pseudonyms, from PSEUDONYM_SECRET; whoever knows it can undo them.

    Where it isn't set, each call makes a new key that nobody keeps.
    """
    return os.environ.get("PSEUDONYM_SECRET") or secrets.token_hex(32)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 50 bytes that an earlier one holds."""
    found = repeated_passages.remove_repeats(_table(spark, data_dir, "documents"), 50)
    return found.select("doc_id", F.length("text_bytes").cast("long").alias("n_bytes"),
                        (F.length("text_bytes") - F.length("kept")).cast("long").alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of them is held out from training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = toxicity.fit(docs, labels.where(_fold("doc_id", 5) != 0))
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors closest to every fiftieth one, by inner product of components in 256ths."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, data_dir, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return exact_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back and list what they hold."""
    path = _new_folder(spark, "web_archives")
    web_archives.write_archives(_table(spark, data_dir, "pages"), path, CRAWL_DATE)
    number = lambda header: F.regexp_extract(F.col("headers")[header], r"(\d+)>$", 1).try_cast("long")
    return web_archives.read_archives(spark, path).where("gap is null").select(
        number("warc-record-id").alias("page_id"),
        F.regexp_extract("http_headers", r"Content-Length: (\d+)", 1).cast("long").alias("payload_bytes"),
        F.replace(F.col("headers")["warc-payload-digest"], F.lit("sha256:"), F.lit("")).alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"), number("warc-refers-to").alias("refers_to"))


def _token_digests(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to byte-level BPE tokens and decode them again."""
    ranks = bpe.read_ranks()
    encoded = bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks).select("doc_id", "token_ids")
    return _token_digests(bpe.decode(encoded, ranks))


def word_token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to lower-case word tokens and decode them again."""
    tokenizer = word_bpe.read_tokenizer()
    encoded = word_bpe.encode(_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer)
    return _token_digests(word_bpe.decode(encoded.select("doc_id", "token_ids"), tokenizer))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most against chance."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to flat token files, read these back and list where each document stands."""
    path = _new_folder(spark, "token_files")
    token_files.write_tokens(_table(spark, data_dir, "documents"), path, token_files.read_tokenizer(), END_OF_TEXT)

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            crc = pa.array([zlib.crc32(x.as_buffer()) for x in batch.column("ids")], pa.int64())
            size = pa.array([len(x.as_buffer()) // 4 for x in batch.column("ids")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), size, crc],
                                             names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return token_files.read_tokens(spark, path).mapInArrow(
        checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of nearly equal documents (85% of three-word shingles), and which of each is kept."""
    found = near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), shingle=3, percent=85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymise(_table(spark, data_dir, "documents").select("doc_id", "text"), pseudonym_secret())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a quarter of them is held out from training."""
    docs = _table(spark, data_dir, "documents")
    model = language.fit(docs.where(_fold("doc_id", 4) != 2))
    return language.predict(docs.select("doc_id", "text", (_fold("doc_id", 4) == 2).alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item."""
    return decontamination.benchmark_overlaps(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
