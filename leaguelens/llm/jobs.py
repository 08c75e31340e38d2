"""The training-data jobs over a folder of tables (`<root>/<name>.parquet`).

Each function takes `(spark, root)`, runs one operator over a whole table and returns its result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm import (byte_bpe, chat_format, embedding_dedup, language_id, personal_data, phrase_fingerprint,
                            secret_scan, shingle_join, source_mix, substring_dedup, token_alignment, warc)
from leaguelens.sources.tables import read_table

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]
MAX_EPOCHS = 3.0


def rank_file(name: str = "byte_bpe_50k", folder: str | None = None) -> str:
    """A byte-level vocabulary's rank file in a tokenizer folder (default: `TOKENIZER_DIR`)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages as WARC records, read the archives back and describe each page's record."""
    pages = read_table(spark, root, "pages").select("page_id", "url", F.coalesce(
        F.encode("html", "UTF-8"), F.lit(b"")).alias("payload"))
    return warc.read_archives(warc.write_archives(pages)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def format_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Rendered text of every conversation that no longer one begins with."""
    return chat_format.format_chats(read_table(spark, root, "conversations"))


def tokenize_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token count per document, with digests of its token ids and of the bytes they decode to."""
    return byte_bpe.round_trip_digests(spark, read_table(spark, root, "documents"), rank_file())


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each document, by source weight and at most three epochs."""
    return source_mix.mix_sources(read_table(spark, root, "documents"), SOURCE_WEIGHTS, MAX_EPOCHS)


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", language_id.held_out("doc_id"))
    model = language_id.train(spark, docs.filter("not held_out"), rank_file("byte_bpe_multi_50k"))
    return language_id.identify(spark, docs.select("doc_id", "held_out", "text"), model).drop("text")


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their half-edited copies, with their likenesses."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return phrase_fingerprint.fingerprint_documents(spark, docs).withColumn("edited", F.sha2("edited", 256)).withColumnRenamed(
        "edited", "edited_sha256")


def link_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embedding vectors, one vector of each group kept."""
    return embedding_dedup.link_vectors(spark, read_table(spark, root, "embeddings"))


def find_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in all documents: counts per kind and the spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(spark, docs, personal_data.train(docs))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in personal_data.KINDS],
                        F.sha2(personal_data.spans_text("base"), 256).alias("base_sha256"),
                        personal_data.spans_text("found").alias("spans"))


def drop_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that repeat an earlier passage of twenty words or more, removed."""
    kept = substring_dedup.drop_repeats(spark, read_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def link_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Shingle count of every document and the near-duplicate group it belongs to."""
    return shingle_join.link_documents(spark, read_table(spark, root, "documents").select("doc_id", "text"))


def align_tokenizers(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a sentence-piece vocabulary correspond in each document."""
    file = lambda name: os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = token_alignment.align_documents(spark, docs, file("byte_bpe_50k.json"), file("piece_bpe_32k.model"))
    return found.withColumn("groups", F.coalesce(F.sha2("groups", 256), F.lit(""))).withColumnRenamed("groups", "groups_sha256")


def find_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents: counts per pattern and the spans."""
    found = secret_scan.find_secrets(spark, read_table(spark, root, "documents").select("doc_id", "text"), rank_file())
    kinds = secret_scan.KINDS[:3]
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[count(kind) for kind in kinds], F.sha2(secret_scan.spans_text(base), 256).alias("base_sha256"),
                        secret_scan.spans_text(F.col("secrets")).alias("spans"))
