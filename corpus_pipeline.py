"""Turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, folder)`` and returns the next stage's documents; its
result is written as Parquet before the next stage reads it, so a lost executor never
costs more than the running stage.  The last stage returns packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from docnorm.llm.corpus import stored, table
from docnorm.llm.exact_dedup import without_exact_duplicates
from docnorm.llm.mixing import mixed_documents
from docnorm.llm.packing import pack_documents
from docnorm.llm.quality_rules import good_documents
from docnorm.llm.simhash import without_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base test or a rule learned from the folder's labels."""
    return good_documents(docs, table(spark, folder, "labels"))


def exact_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text, white space aside."""
    return without_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose SimHashes over 4-word shingles link within 4 bits."""
    return without_near_duplicates(docs, shingle=4, radius=4)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target shares."""
    return mixed_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("source mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
