"""The language of web pages from several kinds of evidence.

Four sources speak for each language: the page's text under character n-gram models, the
language its markup declares, the suffix of its address, and what else its host publishes.
Each gives a likelihood or a prior, and Bayes' rule multiplies them.

How far a declaration can be trusted is counted over all pages, by the languages their
texts suggest.  A host's prior shrinks towards that of its suffix, and that
one towards the prior of all pages, so that hosts with few pages borrow from the rest; the
page in question is left out of its own host's counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnorm.llm.corpus import stored, table, text_batches
from docnorm.llm.html_extraction import blocks

BUCKETS = 1 << 14


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(grams, bounds)``: hashed character trigrams of each text in lower case."""
    plain = [f" {x.as_py() or ''} ".lower() for x in texts]
    length = np.fromiter(map(len, plain), np.int64, len(plain))
    chars = np.frombuffer("".join(plain).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    hashed = (chars[:-2] * np.uint64(0x1F123BB5) + chars[1:-1]) * np.uint64(0x1F123BB5) + chars[2:] if len(chars) > 2 else chars[:0]
    grams = (hashed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(50)).astype(np.int64)
    return np.append(grams, [0, 0]), np.concatenate([[0], np.cumsum(length)])


def language_models(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages of ``docs`` (``lang``, ``text``) and the log-probability of each trigram in them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in text_batches(batches, most=1 << 20):
            for lang in pc.unique(batch.column("lang")).to_pylist():
                grams, _ = _trigrams(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
                total[lang] = total.get(lang, 0) + np.bincount(grams, minlength=BUCKETS)
        for lang, counts in total.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(counts[at])], ["lang", "gram", "n"])

    counted = docs.select(F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text")).where("lang IS NOT NULL")
    rows = counted.mapInArrow(run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(pc.unique(rows["lang"]).to_pylist())
    counts = np.full((len(langs), BUCKETS), 0.5)
    counts[pc.index_in(rows["lang"], pa.array(langs, pa.string())).to_numpy(), rows["gram"].to_numpy()] += rows["n"].to_numpy()
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def visible_text(page: str) -> str:
    """What a page shows: no scripts, styles, comments or tags."""
    return " ".join(b.text for b in blocks(page, lambda _: None))


def _text_likelihoods(langs: list[str], models: np.ndarray, trust: float):
    """Arrow function: adds ``text_share``, each language's share of the text likelihood.

    Neighbouring trigrams are not independent, so the likelihood counts as that of ``trust`` trigrams at most.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "html", 1 << 20):
            grams, bounds = _trigrams(pa.array([visible_text(page.as_py()) for page in batch.column("html")], pa.string()))
            total = np.concatenate([np.zeros((len(langs), 1)), np.cumsum(models[:, grams], axis=1, dtype=np.float64)], axis=1)
            # A text's own trigrams lie two short of its end; a blank text has nothing to say.
            n = np.maximum(np.diff(bounds) - 2, 0)
            score = (total[:, bounds[:-1] + n] - total[:, bounds[:-1]]) * np.minimum(1, trust / np.maximum(n, 1)) * (n > 1)
            share = np.exp(score - score.max(axis=0))
            share /= share.sum(axis=0)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(share.T.ravel()), len(langs)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("page_id", "host", "suffix", "declared")), lists], ["page_id", "host", "suffix", "declared", "text_share"])

    return run


def page_languages(pages: DataFrame, langs: list[str], models: np.ndarray, trust: float = 40.0, borrowed: float = 5.0) -> DataFrame:
    """Language of every row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns ``page_id, host, suffix, declared, text_lang, lang, confidence``.  ``borrowed`` is
    how many pages of its parent's kind a host or suffix is given.  Missing evidence (a null
    or unreadable address, no declaration, no text) is itself a value that pages can share,
    so the other evidence decides.  Repeated rows count each time; other columns are ignored;
    an empty table gives no rows.  Without any known language, languages and confidence are null.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^\w+://(?:[^/@]*@)?([^/:?#]+)", 1))
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    first_tag = F.regexp_extract(html, r"(?is)\A.*?<html\b([^>]*+)", 1)
    read = pages.select(
        F.col("page_id").cast("long").alias("page_id"), host.alias("host"), F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"),
        F.lower(F.regexp_extract(first_tag, r"(?i)\blang\s*+=\s*+[\"']?([a-z]+)", 1)).alias("declared"), html.alias("html"),
    )
    if not langs:
        unknown = F.lit(None).cast("string")
        return read.select("page_id", "host", "suffix", "declared", unknown.alias("text_lang"), unknown.alias("lang"), F.lit(None).cast("double").alias("confidence"))
    seen = stored(
        read.mapInArrow(_text_likelihoods(langs, models, trust), "page_id bigint, host string, suffix string, declared string, text_share array<double>"),
        "text-languages",
    )
    shares = [F.get("text_share", F.lit(i)) for i in range(len(langs))]
    sums = F.array(*(F.sum(x) for x in shares))
    totals = [x or 0.0 for x in seen.agg(sums.alias("n")).first()["n"]]
    all_pages = F.array(*map(F.lit, totals))
    of_all = F.array(*(F.lit((x + 1) / (sum(totals) + len(langs))) for x in totals))
    both = F.zip_with

    # P(declaration | language), P(language | suffix) and the languages of each host's pages.
    declared = stored(seen.groupBy("declared").agg(sums.alias("n")).select(
        "declared", both("n", all_pages, lambda n, total: (n + 0.01) / (total + 1)).alias("declared_evidence")
    ), "declared")
    suffixes = stored(seen.groupBy("suffix").agg(sums.alias("n"), F.count("*").alias("pages")).select(
        "suffix", both("n", of_all, lambda n, p: (n + borrowed * p) / (F.col("pages") + borrowed)).alias("suffix_prior")
    ), "suffixes")
    hosts = stored(seen.groupBy("host").agg(sums.alias("host_sum"), F.count("*").alias("host_pages")), "hosts")
    joined = seen.join(hosts, "host").join(suffixes, "suffix").join(declared, "declared")
    others = both("host_sum", "text_share", lambda total, own: F.greatest(total - own, F.lit(0.0)))
    prior = both(others, "suffix_prior", lambda n, p: (n + borrowed * p) / (F.col("host_pages") - 1 + borrowed))
    weight = both(both("text_share", prior, lambda a, b: (a + 1e-9) * b), "declared_evidence", lambda a, b: a * b)
    total = F.aggregate("weight", F.lit(0.0), lambda s, x: s + x)
    posterior = F.transform("weight", lambda x: x / total)
    named = lambda a: F.get(F.array(*map(F.lit, langs)), (F.array_position(a, F.array_max(a)) - 1).cast("int"))
    return joined.withColumn("weight", weight).withColumn("posterior", posterior).select(
        "page_id", "host", "suffix", "declared", named(F.col("text_share")).alias("text_lang"), named(F.col("posterior")).alias("lang"), F.array_max("posterior").alias("confidence")
    )


def web_page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every web page, with text models learned from the documents' languages."""
    langs, models = language_models(table(spark, folder, "documents"))
    return page_languages(table(spark, folder, "pages"), langs, models)
