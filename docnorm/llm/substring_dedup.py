"""Remove long passages that an earlier document already has, word for word.

The corpus is read as a de Bruijn graph whose edges are its ``window``-word sequences.
Neighbouring edges of a document that share a minimizer (the smallest hash among their
``seed``-word parts) are compacted into one path as soon as they are read, so the graph
holds a row for every twenty edges or so instead of one for each.  Equal stretches of text
cut into equal paths, and the joins work on those:

* A path that an earlier document has too is repeated as a whole.
* Where documents with one minimizer hold different paths, the graph branches.  Only the
  edges of the first copy of each such path are compared one by one.  That is enough: the
  earliest document with an edge is also the earliest one with the path around it.
* Minimizers found in one document only are dropped.

These joins give each repeated path or edge the coordinates of its earliest copy.  As long
as both the document and that copy go on without a branch, neighbours are compacted into one
long span.  Before a span is cut, its words are verified against those that stand at its
source's coordinates.  Hot passages are collapsed by partial aggregation before they are
shuffled, and the joins have plain keys, which adaptive execution can split.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docnorm.llm.corpus import stored, table, text_batches, word_codes

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Spans of one source document that are looked up together; a source of more is read again for each such part.
SPANS_AT_ONCE = 100_000


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """An invertible scrambling of 64-bit numbers, so that their order says nothing about the text."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SequenceHashes:
    """Hashes of any word sequence within a batch of texts, from one running sum."""

    def __init__(self, texts: pa.Array):
        codes, self.bounds, words = word_codes(texts)
        digest = xxhash.xxh64_intdigest
        of_word = np.fromiter(map(digest, words.to_pylist()), np.uint64, len(words))
        self.total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(of_word[codes] * _powers(_BASE, len(codes)), out=self.total[1:])
        self.back = _powers(_INVERSE, len(codes) + 1)

    def __call__(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return _mixed((self.total[start + length] - self.total[start]) * self.back[start] + np.uint64(1) * np.asarray(length, np.uint64))


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        x, span = np.minimum(x[:-span], x[span:]), span * 2
    rest = width - span
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def _paths(window: int, seed: int):
    """Arrow function: the paths of each document, ``doc_id, start, edges, minimizer, path``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            hashes = SequenceHashes(batch.column("text"))
            n = int(hashes.bounds[-1])
            if n < window:
                continue
            least = _sliding_min(hashes(np.arange(n - seed + 1), seed), window - seed + 1)
            doc = np.repeat(np.arange(batch.num_rows), np.diff(hashes.bounds))[: len(least)]
            inside = np.arange(len(least)) + window <= hashes.bounds[doc + 1]
            new = np.ones(len(least), bool)
            new[1:] = (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])
            begin = np.flatnonzero(new)
            edges = np.add.reduceat(inside, begin, dtype=np.int64)
            begin, edges = begin[edges > 0], edges[edges > 0]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc[begin])),
                    pa.array((begin - hashes.bounds[doc[begin]]).astype(np.int32)),
                    pa.array(edges.astype(np.int32)),
                    pa.array(least[begin].view(np.int64)),
                    pa.array(hashes(begin, edges + window - 1).view(np.int64)),
                ],
                ["doc_id", "start", "edges", "minimizer", "path"],
            )

    return run


def _edges(window: int):
    """Arrow function: every edge of the listed paths, ``doc_id, start, minimizer, edge``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            hashes = SequenceHashes(batch.column("text"))
            paths = batch.column("paths")
            doc = np.repeat(np.arange(batch.num_rows), paths.value_lengths().to_numpy(zero_copy_only=False))
            start, edges, minimizer = (x.to_numpy(zero_copy_only=False) for x in paths.flatten().flatten())
            ends = np.cumsum(edges)
            of_path = np.repeat(np.arange(len(edges)), edges)
            place = start[of_path] + np.arange(len(of_path)) - (ends - edges)[of_path]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc[of_path])),
                    pa.array(place.astype(np.int32)),
                    pa.array(minimizer[of_path]),
                    pa.array(hashes(hashes.bounds[doc[of_path]] + place, window).view(np.int64)),
                ],
                ["doc_id", "start", "minimizer", "edge"],
            )

    return run


def repeated_spans(docs: DataFrame, window: int = 50, seed: int = 12) -> DataFrame:
    """``doc_id, start, length, source, source_start``: long spans of words that an earlier document has too.

    Spans of one document may overlap; positions count words from 0.  They rest on hashes:
    ``verified_spans`` adds what the words at the source have to be.
    """
    texts = _texts(docs)
    paths = stored(
        texts.mapInArrow(_paths(window, seed), "doc_id bigint, start int, edges int, minimizer bigint, path bigint"), "paths"
    )
    first = F.min("doc_id").alias("source"), F.min_by("start", "doc_id").alias("source_start"), F.max("doc_id").alias("last")
    distinct = paths.groupBy("minimizer", "path").agg(*first)
    nodes = distinct.groupBy("minimizer").agg(
        F.min("source").alias("lowest"), F.max("last").alias("highest"), (F.count("*") > 1).alias("branches")
    ).where("lowest < highest")
    known = distinct.join(nodes, "minimizer").where("branches OR source < last").drop("last", "lowest", "highest")
    found = stored(paths.join(known, ["minimizer", "path"]).where("branches OR source < doc_id"), "repeated-paths")
    whole = found.where("source < doc_id").select("doc_id", "start", "edges", "source", "source_start")

    unsettled = found.where("source = doc_id").groupBy("doc_id").agg(F.collect_list(F.struct("start", "edges", "minimizer")).alias("paths"))
    edges = stored(
        texts.join(unsettled, "doc_id").select("doc_id", "text", "paths").mapInArrow(
            _edges(window), "doc_id bigint, start int, minimizer bigint, edge bigint"
        ),
        "edges",
    )
    earliest = edges.groupBy("minimizer", "edge").agg(*first).where("source < last")
    # Written first, so that the join deals out both sides and can split a passage that many documents share.
    earliest = stored(earliest.drop("last"), "earliest-edges")
    single = edges.join(earliest, ["minimizer", "edge"]).where("source < doc_id").select("doc_id", "start", F.lit(1).alias("edges"), "source", "source_start")
    return _compacted(whole.union(single)).select("doc_id", "start", (F.col("edges") + (window - 1)).alias("length"), "source", "source_start")


def _texts(docs: DataFrame) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.where("doc_id IS NOT NULL AND text IS NOT NULL")


def _compacted(paths: DataFrame) -> DataFrame:
    """Neighbouring repeated paths as one, as long as their sources are neighbours too."""
    lag = F.col("start") - F.col("source_start")
    along = Window.partitionBy("doc_id", "source", "lag").orderBy("start")
    begins = F.coalesce(F.col("start") != F.lag(F.col("start") + F.col("edges")).over(along), F.lit(True))
    marked = paths.withColumn("lag", lag).withColumn("begins", begins.cast("int"))
    return marked.withColumn("span", F.sum("begins").over(along)).groupBy("doc_id", "source", "lag", "span").agg(
        F.min("start").cast("int").alias("start"), F.sum("edges").cast("int").alias("edges"), F.min("source_start").alias("source_start")
    )


def _digest(words: list[bytes], start: int, length: int) -> bytes:
    return hashlib.sha256(b" ".join(words[start : start + length])).digest()


def _source_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: the digest of the words at each of a text's ``spans``."""
    for batch in text_batches(batches):
        spans = batch.column("spans")
        start, length = spans.flatten().flatten()
        digests = []
        for text, places in zip(batch.column("text"), spans):
            words = text.as_py().encode().split()
            digests += [_digest(words, *place.values()) for place in places.as_py()]
        doc = np.repeat(np.arange(batch.num_rows), spans.value_lengths().to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(doc)), start, length, pa.array(digests, pa.binary())], ["source", "source_start", "length", "words"]
        )


def verified_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``spans`` with ``words``, the SHA-256 of the words that stand at the source's coordinates."""
    spans = stored(spans, "repeated-spans")
    places = spans.select("source", "source_start", "length").distinct()
    number = F.row_number().over(Window.partitionBy("source").orderBy("source_start", "length"))
    parts = places.withColumn("part", F.floor(number / SPANS_AT_ONCE)).groupBy("source", "part").agg(
        F.collect_list(F.struct("source_start", "length")).alias("spans")
    )
    sources = _texts(docs).join(parts, F.col("doc_id") == F.col("source")).select("doc_id", "text", "spans").mapInArrow(
        _source_words, "source bigint, source_start int, length int, words binary"
    )
    # Written first, so that the join can split a passage that many documents share.
    return spans.join(stored(sources, "source-words"), ["source", "source_start", "length"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Arrow function: each text without those of its spans whose words are the source's."""
    for batch in text_batches(batches):
        total, removed, kept = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = (text.as_py() or "").encode().split()
            total.append(len(words))
            if spans.is_valid:
                stay = np.ones(len(words), bool)
                for start, length, digest in (span.values() for span in spans.as_py()):
                    if _digest(words, start, length) == digest:
                        stay[start : start + length] = False
                words = [words[i] for i in np.flatnonzero(stay).tolist()]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "text"],
        )


def without_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` of every row of ``docs`` without those ``spans`` that hold their ``words``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    by_doc = spans.groupBy("doc_id").agg(F.collect_set(F.struct("start", "length", "words")).alias("spans"))
    return texts.join(by_doc, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut, "doc_id bigint, n_words bigint, n_removed bigint, text string"
    )


def without_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Every row of ``docs`` (``doc_id``, ``text``) without the words that repeat an earlier document.

    A word goes if it lies in ``window`` consecutive words that also stand, in that order,
    in a document with a smaller ``doc_id``.  All windows are judged on the given texts.
    Returns ``doc_id, n_words, n_removed, text``; ``text`` has the remaining words joined by
    one space.  A null text has no words.  Rows without ``doc_id`` come back whole and
    remove nothing; rows with one ``doc_id`` count as one document and should hold one text.
    Repeats within a document stay.  Other columns are ignored; an empty table gives no rows.
    """
    return without_spans(docs, verified_spans(docs, repeated_spans(docs, window)))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps once 50-word passages of earlier documents are removed."""
    cleaned = without_repeated_passages(table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
