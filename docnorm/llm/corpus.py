"""Reading corpus tables, storing intermediate tables, and splitting texts into words inside Arrow tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docnorm.session import work_folder

#: White space that separates words; every other character belongs to a word.
SPACE = r"[\x20\x09-\x0D]"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once beside the session's checkpoints and read back.

    Several later steps can read the table without computing it again, and a lost
    executor costs only the tasks that were reading.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_hash() -> Column:
    """A hash of ``text`` that tells rows of one ``doc_id`` apart."""
    return F.xxhash64(F.col("text").cast("string")).alias("text_hash")


def _same_rows(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    named = rows.select("doc_id", "text_hash").distinct().alias("named")
    return docs.alias("docs").join(
        named, F.col("docs.doc_id").cast("long").eqNullSafe(F.col("named.doc_id")) & (F.xxhash64(F.col("docs.text").cast("string")) == F.col("named.text_hash")), how
    )


def without_rows(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` (null included) and ``text_hash`` are among ``rows``."""
    return _same_rows(docs, rows, "left_anti")


def one_of_each_group(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``group``.

    ``rows`` gives every row's ``doc_id``, ``text_hash``, ``group`` and whether it is the
    ``best`` of its group.  Several rows are best only if they share a ``doc_id`` or have
    none: the one with the smallest ``text_hash`` then stays, and any one of equal texts.
    """
    rows = stored(rows.select("doc_id", "text_hash", "group", "best"), "grouped-rows")
    best = rows.where("best").groupBy("group").agg(F.count("*").alias("n"), F.min(F.struct("text_hash", "doc_id")).alias("row"))
    tied = stored(best.where("n > 1").select("group", "row.*"), "tied-rows")
    gone = rows.where("NOT best").select("doc_id", "text_hash")
    if tied.isEmpty():
        return without_rows(docs, gone)
    gone = gone.union(rows.where("best").join(tied.select("group"), "group", "left_semi").select("doc_id", "text_hash"))
    return without_rows(docs, gone).union(_same_rows(docs, tied, "left_semi").dropDuplicates(["doc_id", "text"]))


def text_batches(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text (or one row), to bound a worker's memory."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(size, before + most, "right")))
            yield batch.slice(start, end - start)
            start = end
    pa.default_memory_pool().release_unused()  # the worker waits for its next task without it


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``(codes, bounds, words)``: document i has the words ``words[codes[bounds[i]:bounds[i + 1]]]``.

    Words are separated by ASCII white space.  A null text has no words.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    flat = lists.flatten()
    coded = flat.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False), out=bounds[1:])
    blank = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if blank >= 0:  # leading and trailing white space leaves empty strings
        real = codes != blank
        kept = np.zeros(len(codes) + 1, np.int64)
        np.cumsum(real, out=kept[1:])
        codes, bounds = codes[real], kept[bounds]
    return codes, bounds, coded.dictionary


def word_count(text: str = "text"):
    """Column expression: number of white-space separated words of a text; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
