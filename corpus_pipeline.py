"""Prepare a training corpus: each stage keeps, drops or repeats documents, and the last encodes them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinemetrics.llm import languages, mixing, pieces, shingles, toxicity
from cinemetrics.llm.tables import read_documents, read_table
from cinemetrics.session import work_dir

#: A text is kept when one language holds at least this part of its words.
LEAST_SHARE = 0.5


def in_one_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without words and texts in which no language holds half of the words."""
    told = languages.language(F.col("text"), languages.fitted(docs))
    kept = docs.withColumn("_told", told).where(
        (F.col("_told.language") != languages.UNKNOWN) & (F.col("_told.share") >= LEAST_SHARE)
    )
    return kept.drop("_told")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are more likely toxic than not, by a model of the labelled documents."""
    model = toxicity.fitted(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    groups = shingles.near_copies(docs)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the target weights of the sources ask for."""
    return mixing.mixed_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document: ``doc_id, n_tokens, ids``."""
    return pieces.encoded_documents(docs)


STAGES = [
    ("languages", in_one_language),
    ("toxicity", not_toxic),
    ("near copies", without_near_copies),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each writes a table in the shared folder that the next one reads."""
    docs, folder = read_documents(spark, sf_dir), f"{work_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name.replace(' ', '-')}")
        docs = spark.read.parquet(f"{folder}/{name.replace(' ', '-')}")
    return docs
