"""Toxicity scores from character n-grams.

A word is the mean of its n-gram vectors, a text the mean of its words, and a linear
softmax over that mean gives the score.  Vectors and softmax are trained together, so a
misspelling that training never saw still shares most n-grams with the word it stands for.

Everything before the softmax is linear.  Training therefore works with one running
product per n-gram, and scoring needs a single number for each of them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docnorm.llm.corpus import table, text_batches, word_codes

SHORTEST, LONGEST = 3, 5


def word_grams(words: list[str], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """``(grams, ends)``: word i has the n-gram buckets ``grams[ends[i - 1]:ends[i]]``.

    N-grams run over the word in lower case without outer punctuation, set between ``<`` and ``>``.
    """
    marked = [f"<{w.lower().strip('.,;:!?\"()')}>" for w in words]
    length = np.fromiter(map(len, marked), np.int64, len(marked))
    chars = np.frombuffer("".join(marked).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    end = np.repeat(np.cumsum(length), length)
    place = np.arange(len(chars))
    word = np.repeat(np.arange(len(words), dtype=np.int32), length)
    hashed, found, of = chars.copy(), [], []
    for n in range(2, LONGEST + 1):
        hashed = hashed[:-1] * np.uint64(0x100000001B3) + chars[n - 1 :]
        if n >= SHORTEST:
            fits = place[: len(hashed)] + n <= end[: len(hashed)]
            found.append(((hashed[fits] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int32) % buckets)
            of.append(word[: len(hashed)][fits])
    grams, of = np.concatenate(found), np.concatenate(of)
    return grams[np.argsort(of, kind="stable")], np.cumsum(np.bincount(of, minlength=len(words)))


def _means(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean of ``values[bounds[i]:bounds[i + 1]]``; 0 for an empty stretch."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)


@dataclass
class ToxicityModel:
    """``weight[g]`` is n-gram g's vector times the softmax weights; ``bias`` the score of no words."""

    weight: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; null and empty texts get the bias alone."""
        codes, bounds, words = word_codes(texts)
        grams, ends = word_grams(words.to_pylist(), len(self.weight)) if len(words) else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        of_word = _means(self.weight[grams], np.concatenate([[0], ends]))
        return 1 / (1 + np.exp(-np.clip(_means(of_word[codes], bounds) + self.bias, -30, 30)))


def _telling(codes: np.ndarray, bounds: np.ndarray, grams: np.ndarray, begins: np.ndarray, toxic: np.ndarray, buckets: int, least: float) -> np.ndarray:
    """Which n-grams occur in clearly more texts of one class than of the other.

    ``least`` is the number of standard errors by which the shares of texts must differ.
    """
    texts = np.zeros((2, buckets))
    for i, label in enumerate(toxic):
        words = np.unique(codes[bounds[i] : bounds[i + 1]])
        if len(words):
            length = begins[words + 1] - begins[words]
            ends = np.cumsum(length)
            texts[int(label), np.unique(grams[np.repeat(begins[words] - (ends - length), length) + np.arange(ends[-1])])] += 1
    sizes = np.array([[max((~toxic).sum(), 1)], [max(toxic.sum(), 1)]])
    overall = (texts.sum(axis=0) + 1) / (len(toxic) + 2)
    error = np.sqrt(overall * (1 - overall) * (1 / sizes).sum())
    return np.abs(np.subtract(*(texts / sizes))) > least * error


def train(
    texts: list[str], toxic: np.ndarray, share: float, buckets: int = 1 << 19, width: int = 8, rounds: int = 150, least: float = 4.0, seed: int = 5
) -> ToxicityModel:
    """Fit n-gram vectors and softmax together by Adam, on all texts at once.

    N-grams that don't tell the classes apart keep a zero vector, or rare words would be
    learned by heart.  Both classes weigh the same in training; ``share``, the portion of
    toxic texts where the model is used, then sets the bias.
    """
    codes, bounds, words = word_codes(pa.array(texts, pa.string()))
    grams, ends = word_grams(words.to_pylist(), buckets)
    begins = np.concatenate([[0], ends])
    telling = _telling(codes, bounds, grams, begins, toxic, buckets, least)
    n = int(telling.sum())
    per_word = 1 / np.maximum(np.diff(begins), 1)
    gram_word, kept = np.repeat(np.arange(len(words)), np.diff(begins)), telling[grams]
    grams, gram_word = (np.cumsum(telling) - 1)[grams[kept]], gram_word[kept]
    doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
    per_doc = 1 / np.maximum(np.diff(bounds), 1)
    balance = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))

    random = np.random.default_rng(seed)
    vectors, softmax = random.normal(0, 0.1, (n, width)), random.normal(0, 1, width)  # softmax: toxic minus not toxic
    bias = 0.0
    moments = [[np.zeros_like(x), np.zeros_like(x)] for x in (vectors, softmax)]
    pace, stretch = 0.05, 60.0  # toxic words are few among a text's words, so what they add has to be stretched
    for turn in range(1, rounds + 1):
        of_word = np.bincount(gram_word, (vectors @ softmax)[grams], len(words)) * per_word
        logit = stretch * np.bincount(doc, of_word[codes], len(texts)) * per_doc + bias
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - toxic) * balance
        of_word = np.bincount(codes, (error * per_doc)[doc], len(words)) * per_word
        of_gram = stretch * np.bincount(grams, of_word[gram_word], n)
        slopes = (np.outer(of_gram, softmax) + 1e-7 * vectors, of_gram @ vectors)
        bias -= 2.0 * error.sum()
        for value, slope, (mean, spread) in zip((vectors, softmax), slopes, moments):
            mean += 0.1 * (slope - mean)
            spread += 0.01 * (slope**2 - spread)
            value -= pace * (mean / (1 - 0.9**turn)) / (np.sqrt(spread / (1 - 0.99**turn)) + 1e-6)
    weight = np.zeros(buckets, np.float32)
    weight[telling] = stretch * (vectors @ softmax)
    share = min(max(share, 1e-3), 1 - 1e-3)
    return ToxicityModel(weight, float(bias + np.log(share / (1 - share))))


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample: int = 1500, most_characters: int = 50_000_000) -> ToxicityModel:
    """Train on the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) names.

    At most ``sample`` labels of each class are used, chosen by the hash of ``doc_id``, and of
    their texts as many whole ones as have ``most_characters`` together, so what reaches the
    driver is bounded.  Without any toxic text every score is near 0.
    """
    counts = dict(labels.where("toxic IN (0, 1)").groupBy("toxic").count().collect())
    if not counts.get(1):
        return ToxicityModel(np.zeros(1, np.float32), -7.0)
    zero, one = (labels.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for c in (0, 1))
    chosen = zero.union(one).select(F.col("doc_id").alias("labelled"), "toxic")
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    upto = F.sum(F.coalesce(F.length("text"), F.lit(0))).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    rows = texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled")).withColumn("upto", upto)
    rows = rows.where(F.col("upto") <= most_characters).select("text", "toxic").toArrow()
    return train(rows["text"].to_pylist(), rows["toxic"].to_numpy() == 1, counts[1] / sum(counts.values()))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` of every row of ``docs`` (``doc_id``, ``text``), over the whole text.

    Repeated rows get equal scores; other columns are ignored; an empty table gives no rows.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, most=8 << 20):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(batch.column("text")), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labels."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    scores = toxicity_scores(docs, learn_toxicity(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
