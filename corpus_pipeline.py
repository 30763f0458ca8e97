"""Prepares a document corpus for language-model training, stage by stage.

Every stage takes the documents that its predecessor kept and returns them in the same columns; the
last one replaces the text by token ids. Between stages the documents are written as Parquet to the
session's shared folder, so a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lustra.llm import bpe, exact, mixing, near, quality
from lustra.llm.frames import documents
from lustra.session import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop short, repetitive and depleted documents, and boilerplate lines from the others."""
    return quality.clean_documents(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.distinct_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near.one_of_each_group(docs)


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents so that their sources share the words by weight; some are taken twice."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the text by its byte-level BPE ids."""
    return bpe.encode(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("source mix", source_mix),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus/{name.replace(' ', '-')}")
    return docs
