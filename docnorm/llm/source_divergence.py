"""Audit how far the sources of each language differ in the words they use.

Counting is nearly all of the work.  Inside each task the terms of a batch are dealt into
buckets by length: up to 8 bytes become one 64-bit word and up to 16 bytes two, which a
radix sort orders 16 bits at a time; longer terms go to buckets of fixed-width byte strings.
Equal terms are then neighbours, so their occurrences and documents are lengths of runs.
Spark adds the batches' counts up.

All probabilities are whole numbers of billionths, so the results are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docnorm.llm.corpus import stored, table, text_batches

#: Probabilities are counted in these parts of one.
UNIT = 1_000_000_000

COUNTS = "lang string, source string, term string, count bigint, docs bigint"


def _term_bytes() -> np.ndarray:
    """What each byte of a text becomes: letters in lower case and bytes beyond ASCII stay, all others separate terms (0)."""
    byte = np.arange(256, dtype=np.uint8)
    upper, lower = (byte >= 65) & (byte <= 90), (byte >= 97) & (byte <= 122)
    return np.where(upper, byte + 32, np.where(lower | (byte >= 128), byte, 0)).astype(np.uint8)


TERM_BYTES = _term_bytes()


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(data, start, length, text)``: term i is ``data[start[i]:start[i] + length[i]]`` and stands in text number ``text[i]``."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, bounds, chars = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = TERM_BYTES[np.frombuffer(chars, np.uint8)[bounds[0] : bounds[-1]]] if chars else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    inside = data != 0
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    begins, ends = bounds[:-1][bounds[:-1] < len(data)], bounds[1:][bounds[1:] > 0] - 1  # terms never cross texts
    first[begins], last[ends] = inside[begins], inside[ends]
    start = np.flatnonzero(first)
    return data, start, np.flatnonzero(last) + 1 - start, np.searchsorted(bounds, start, "right") - 1


def _packed(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> list[np.ndarray]:
    """Terms of at most 16 bytes as one or two 64-bit words that sort like their bytes; ``data`` goes on for 16 bytes after the last."""
    eight = np.lib.stride_tricks.sliding_window_view(data, 8)
    words = []
    for skip in range(0, int(length.max()), 8):
        unused = (8 * (8 - np.minimum(length - skip, 8))).astype(np.uint64)
        words.append(eight[start + skip].view(">u8").ravel().astype(np.uint64) >> unused << unused)
    return words


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """The stable order of rows by 64-bit ``words``, the first being the most significant."""
    order = np.arange(len(words[0]))
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if digit.any():  # numpy sorts 16-bit numbers stably in one counting pass
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _byte_strings(data: np.ndarray, start: np.ndarray, length: np.ndarray, width: int) -> np.ndarray:
    at = np.arange(width)
    inside = at < length[:, None]
    return np.where(inside, data[np.where(inside, start[:, None] + at, 0)], 0).astype(np.uint8).view(f"S{width}").ravel()


def _buckets(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bucket of lengths: its terms, ordered by their bytes, and where a term differs from the one before."""
    data = np.append(data, np.zeros(16, np.uint8))
    low, high = 0, 2
    while low < length.max(initial=0):
        bucket = np.flatnonzero((length > low) & (length <= high))
        if len(bucket):
            if high <= 16:
                keys = _packed(data, start[bucket], length[bucket])
                order = radix_order(keys)
            else:
                keys = [_byte_strings(data, start[bucket], length[bucket], high)]
                order = np.argsort(keys[0], kind="stable")
            changed = np.ones(len(bucket), bool)
            changed[1:] = np.logical_or.reduce([key[order][1:] != key[order][:-1] for key in keys])
            yield bucket[order], changed
        low, high = high, high + 2 if high < 8 else 2 * high


def count_terms(texts: pa.Array, group: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """``(terms, groups, counts, documents)`` of texts whose ``group`` numbers ascend, bucket by bucket."""
    data, start, length, text = _terms(texts)
    for at, changed in _buckets(data, start, length):
        doc, own = text[at], group[text[at]]
        changed[1:] |= own[1:] != own[:-1]
        new_doc = changed.copy()
        new_doc[1:] |= doc[1:] != doc[:-1]
        runs = np.flatnonzero(changed)
        begin, size = start[at[runs]], length[at[runs]]
        ends = np.cumsum(size)
        chars = data[np.repeat(begin - (ends - size), size) + np.arange(ends[-1])]
        terms = pa.StringArray.from_buffers(len(runs), pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(chars))
        yield terms, own[runs], np.diff(np.append(runs, len(at))), np.add.reduceat(new_doc.astype(np.int64), runs)


def _count_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches, most=4 << 20):
        lang, source = batch.column("lang").dictionary_encode(), batch.column("source").dictionary_encode()
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        order = np.argsort(group, kind="stable")
        group = group[order]
        # An empty term without occurrences stands for each group, also for one that has no terms.
        own = np.unique(group)
        none = np.zeros(len(own), np.int64)
        found = [(pa.array([""] * len(own), pa.string()), own, none, none), *count_terms(batch.column("text").take(pa.array(order)), group)]
        for terms, groups, counts, docs in found:
            yield pa.RecordBatch.from_arrays(
                [
                    lang.dictionary.take(pa.array(groups // len(source.dictionary))), source.dictionary.take(pa.array(groups % len(source.dictionary))),
                    terms, pa.array(counts), pa.array(docs),
                ],
                ["lang", "source", "term", "count", "docs"],
            )


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, count, docs`` over all texts; an empty ``term`` with count 0 stands for the group itself."""
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return rows.mapInArrow(_count_batches, COUNTS).groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def _shares(counts: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed shares of a group with ``total`` occurrences of ``terms`` terms, in parts of ``UNIT``."""
    each, at = np.unique(counts, return_inverse=True)
    return np.array([1 + UNIT * (int(c) + 1) // (total + terms) for c in each], np.int64)[at]


def _pair_sums(groups: dict[str, tuple[list[str], list[int], int]]):
    """The function that adds up each pair of sources' differences over the terms of its batches."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(sources), len(sources)), np.int64) for lang, (sources, *_) in groups.items()}
        for whole in batches:
            for batch in (whole.slice(i, 4096) for i in range(0, whole.num_rows, 4096)):
                for lang in pc.unique(batch.column("lang")).to_pylist():
                    sources, totals, terms = groups[lang]
                    found = batch.filter(pc.equal(batch.column("lang"), lang)).column("by_source")
                    source = pc.index_in(found.flatten().field("source"), pa.array(sources, pa.string())).to_numpy()
                    term = np.repeat(np.arange(len(found)), pc.list_value_length(found).to_numpy())
                    counts = np.zeros((len(sources), len(found)), np.int64)
                    counts[source, term] = found.flatten().field("count").to_numpy()
                    shares = np.array([_shares(c, n, terms) for c, n in zip(counts, totals)])
                    for other, q in enumerate(shares):
                        sums[lang][:, other] += ((shares - q) ** 2 // q).sum(axis=1)
        for lang, values in sums.items():
            one, other = np.nonzero(values)
            sources = pa.array(groups[lang][0], pa.string())
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(one), pa.string()), sources.take(pa.array(one)), sources.take(pa.array(other)), pa.array(values[one, other])],
                ["lang", "source", "item", "value"],
            )

    return run


def _share(count: str, total: str) -> Column:
    return F.expr(f"1 + (CAST({count} + 1 AS DECIMAL(20, 0)) * {UNIT}) DIV CAST({total} + terms AS DECIMAL(20, 0))")


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame, least_docs: int = 3, top: int = 200) -> DataFrame:
    """``lang, source, part, item, value, rank``: how each source's use of words differs within its language.

    A term is a run of letters or other non-ASCII characters, with A-Z in lower case.  Each
    language keeps the terms of at least ``least_docs`` documents.  A group's share of a term
    is smoothed by one occurrence and counted in billionths; two shares p and q differ by
    ``(p - q) ** 2 / q``, rounded down.  Part ``pair`` gives each other source of the language
    and the sum over all kept terms (0 if there are none).  Part ``term`` gives the ``top``
    terms that the source uses more than its whole language does.

    Null texts, languages and sources count as empty ones, repeated rows count each time,
    other columns are ignored, and an empty table gives no rows.  Ties go to the first item
    by its UTF-8 bytes.  The number of sources of one language has to fit a square table in memory,
    as it does in the result.
    """
    counts = stored(term_counts(docs), "term-counts")
    by_term = counts.where("term <> ''").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("count").alias("count"), F.collect_list(F.struct("source", "count")).alias("by_source")
    )
    kept = stored(by_term.where(F.col("docs") >= least_docs), "kept-terms")
    occurring = kept.select("lang", F.inline("by_source"))
    totals = occurring.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    terms = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("count").alias("lang_total"))
    groups = stored(
        counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(terms, "lang", "left").na.fill(0), "source-totals"
    )

    languages: dict[str, tuple[list[str], list[int], int]] = {}
    for g in groups.where("terms > 0").toLocalIterator():
        sources, sizes, _ = languages.setdefault(g.lang, ([], [], g.terms))
        sources.append(g.source)
        sizes.append(g.total)
    sums = kept.select("lang", "by_source").mapInArrow(_pair_sums(languages), "lang string, source string, item string, value bigint")
    sums = sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("source").alias("item"))
    pairs = groups.select("lang", "source").join(others, "lang").where("source <> item").join(sums, ["lang", "source", "item"], "left").na.fill(0)

    uses = kept.select("lang", "term", F.col("count").alias("lang_count"), F.inline("by_source")).join(groups, ["lang", "source"])
    uses = uses.withColumns({"p": _share("count", "total"), "q": _share("lang_count", "lang_total")}).where("p > q")
    typical = _ranked(uses.select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) DIV q").alias("value")), "term")
    return _ranked(pairs, "pair").unionByName(typical.where(F.col("rank") <= top))


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Every source of the folder's documents against the others of its language, and its 200 most typical terms."""
    return source_divergence(table(spark, folder, "documents"))
