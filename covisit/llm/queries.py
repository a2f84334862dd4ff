"""One query per operator, each taking ``(spark, tables_dir)`` and returning a DataFrame.

``tables_dir`` holds ``documents``, ``labels``, ``pages``, ``conversations`` and
``embeddings`` as Parquet. Every query runs over its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covisit.llm import (chat_views, html_text, impact_index, mixing, order_minhash, phrases, ppm,
                         quality_classifier, quality_rules, secret_scan, sentencepiece_codec, sorted_projections)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def fold_is(folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == fold


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level language-model and single-word scores of all documents; one fold of seven is held out."""
    return ppm.score_texts(table(spark, tables_dir, "documents"), fold_is(7, 2))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of all documents, checked against the original library."""
    return sentencepiece_codec.encode_texts(table(spark, tables_dir, "documents"), sentencepiece_codec.read_model())


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality statistics of all documents and whether the quality rules keep them."""
    return quality_rules.judge_quality(table(spark, tables_dir, "documents"))


def classify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that a document is of good quality; one fold of five is held out."""
    labels = table(spark, tables_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality_classifier.score_quality(table(spark, tables_dir, "documents"), labels, fold_is(5, 0))


def rotate_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as each of its participants sees it."""
    return chat_views.perspective_views(table(spark, tables_dir, "conversations"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mix_report(table(spark, tables_dir, "documents"))


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All candidates for secrets in the documents, with the forest's verdict."""
    return secret_scan.secret_report(table(spark, tables_dir, "documents"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all web pages."""
    return html_text.extract_text(table(spark, tables_dir, "pages"))


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal embeddings within each label."""
    return sorted_projections.link_vectors(table(spark, tables_dir, "embeddings"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return order_minhash.near_duplicate_classes(table(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = table(spark, tables_dir, "embeddings")
    return impact_index.top_k(vectors, vectors.where("vec_id % 50 = 0"))


def find_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of each language of the documents."""
    return phrases.collocations(table(spark, tables_dir, "documents"))
