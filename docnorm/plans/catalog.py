"""Load the collections of a data folder under their declared schemas.

A data folder holds one Parquet export per collection, named after it
(``passages.parquet``, ``user_lists.parquet``, ...).  Callers pass the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docnorm.mappings import COLLECTIONS
from docnorm.sources.documents import read_collection, read_documents

FEED_SCHEMA = "lsn BIGINT, partition_key STRING, operation STRING, doc_id STRING, received_at TIMESTAMP, body STRING"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Collection ``name`` from folder ``root`` under its declared schema."""
    return read_collection(spark, root, COLLECTIONS[name])


def passages(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "passages")


def passages_one_level(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "passages_one_level")


def user_lists(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "user_lists")


def denials(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "denials")


def evidence(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "evidence")


def tag_codes(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "tag_codes")


def passage_feed(spark: SparkSession, root: str) -> DataFrame:
    """The passage change feed as a batch table."""
    return read_documents(spark, f"{root.rstrip('/')}/passage_feed.parquet", FEED_SCHEMA)
