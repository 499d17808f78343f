"""Turn a table of raw documents into token ids for training a language model.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents that the
stage before it kept. All but the last return the columns of ``documents``, and
leave further columns as they are, whatever their names. An empty table gives an
empty one. Repeated rows are judged alike, so they stay or go together. A row
without an id is judged by its text, but never goes for being like another.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqdex.llm import byte_bpe, decontaminate, jaccard_join, pii, quality
from seqdex.llm.queries import read, vocabulary
from seqdex.session import scratch_dir


def _keep(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows for which ``condition`` holds on what ``judge`` adds to ids and texts."""
    judged = judge(docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("others")))
    return judged.where(condition).select(*("text" if c == "text" else F.col("others")[c].alias(c) for c in docs.columns))


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects; a null text is judged as an empty one."""
    labels = read(spark, data_dir, "labels")
    return _keep(docs, lambda rows: quality.score_quality(rows, labels), "predicted = 1")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, keep the one with the smallest id.

    Texts without words are like no other and stay.
    """
    groups = jaccard_join.group_similar(docs, shingle_words=5, similarity=0.8)
    others = groups.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text; texts without words stay."""
    benchmark = read(spark, data_dir, "benchmark")
    return _keep(docs, lambda rows: decontaminate.find_contamination(rows, benchmark), "not contaminated")


def remove_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data, and words that give it away, by general names; a null text stays null."""
    return pii.remove_personal_data(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document: ``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    A null text has none, like an empty one.
    """
    return byte_bpe.encode_texts(docs, vocabulary("byte_bpe_multi_50k.tiktoken")).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_text),
    ("personal data", remove_personal_data),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stages to ``documents``; each result is written as Parquet and read again by the next."""
    docs = read(spark, data_dir, "documents")
    base = scratch_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{base}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
