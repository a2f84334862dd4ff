"""Prepare a text corpus for training: filter, deduplicate, mask, mix and encode.

Each stage takes the documents that the one before kept. :func:`run` writes each
stage's result as Parquet to the session's shared folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from covisit.llm import mixing, order_minhash, quality_rules, secret_scan, sentencepiece_codec
from covisit.llm.queries import table
from covisit.sources import fs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return order_minhash.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return sentencepiece_codec.encode_texts(docs, sentencepiece_codec.read_model())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicate removal", drop_near_copies),
    ("secret masking", mask_secrets),
    ("source mixing", mix_sources),
    ("token encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of the prepared ``documents`` table of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = fs.materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
