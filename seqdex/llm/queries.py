"""The text operators applied to a folder of tables, one ``(spark, data_dir)`` function each.

``data_dir`` holds ``documents``, ``pages``, ``benchmark``, ``labels`` and ``conversations`` as
Parquet. Vocabulary files are read from the folder in the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdex.llm import (
    byte_bpe,
    decontaminate,
    fingerprints,
    jaccard_join,
    license_scan,
    main_text,
    pii,
    quality,
    ranked_search,
    secret_scan,
    token_files,
    warc,
)
from seqdex.session import scratch_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def span_text(spans: str, name: str = "kind"):
    """A column of spans as ``kind:start:end`` items, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s[name], s["start"], s["end"])), ",")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents, write the packed token table, and describe each document as read back from it."""
    path = scratch_dir(spark, "tokens")
    token_files.write_tokens(read(spark, data_dir, "documents"), path, vocabulary("word_bpe_49k.json"), end_id=1)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages of 13 words and more in every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("hit_items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
                        "contaminated", "hit_items", "hit_spans")


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by known form, a digest of those, and all spans."""
    found = secret_scan.find_secrets(read(spark, data_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return (found.withColumn("known", F.filter("secrets", lambda s: s["kind"] != "random"))
            .select("doc_id", of("assign").alias("n_assign"), of("access").alias("n_access"), of("hex").alias("n_hex"),
                    F.sha2(span_text("known").cast("binary"), 256).alias("base_sha256"), span_text("secrets").alias("spans")))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint, and its likeness to those of an edited copy and of the next document."""
    return fingerprints.compare_with_edits(read(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by sharing nine tenths of their three-word shingles."""
    return jaccard_join.group_similar(read(spark, data_dir, "documents"), shingle_words=3, similarity=0.9)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with the multilingual byte-level vocabulary, and decoded again."""
    found = byte_bpe.encode_texts(read(spark, data_dir, "documents"), vocabulary("byte_bpe_multi_50k.tiktoken"))
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by known form, a digest of those, and all spans with disclosing words."""
    found = pii.find_personal_data(read(spark, data_dir, "documents"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return (found.withColumn("known", F.filter("spans", lambda s: s["kind"] != "term"))
            .select("doc_id", of("email"), of("ip"), of("card"), of("phone"),
                    F.sha2(span_text("known").cast("binary"), 256).alias("base_sha256"), span_text("spans").alias("spans")))


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    pages = read(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def licenses_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence wording in every document: how much of it is there, and where."""
    found = license_scan.find_licenses(read(spark, data_dir, "documents"))
    return found.select("doc_id", F.size("licenses").cast("long").alias("n_licenses"), "licenses")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones that aren't held out."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return quality.score_quality(docs, read(spark, data_dir, "labels")).select("doc_id", "held_out", "score", "predicted")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all web pages to WARC archives and describe each record as read back from them."""
    folder = scratch_dir(spark, "warc")
    warc.write_warc(read(spark, data_dir, "pages"), folder)
    return warc.read_records(spark, folder).select(
        F.col("source_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to_source").cast("long").alias("refers_to"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item."""
    return ranked_search.rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
