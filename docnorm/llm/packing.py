"""Pack tokenized documents into fixed-length training windows without reordering them.

Documents are laid end to end in input order.  A window may end at a document end
(free), at a sentence end (small penalty) or inside a sentence (large penalty), and
every window shorter than the limit costs its padding.  Dynamic programming finds the
cuts of least total cost: the best start of a window ending at position ``j`` is the
cheapest earlier cut among those within one window length, which a monotone queue
gives in constant time per candidate cut.

Each Spark task packs the documents it reads, so nothing is shuffled.  Only the last
window of a batch is padded for want of documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnorm.llm.corpus import table, text_batches, word_codes

PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


class WordTokens:
    """Token ids of white-space separated words, each word encoded once and remembered.

    Usable with tokenizers that never join characters across white space, so that a
    text's ids are its words' ids in order.
    """

    def __init__(self, tokenizer, most_words: int = 1_000_000):
        self.tokenizer, self.most_words = tokenizer, most_words
        self._forget()

    def _forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.start, self.length = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(ids, start, length)``: word i has the ids ``ids[start[i]:start[i] + length[i]]``."""
        if len(self.index) > self.most_words:
            self._forget()
        new = [w for w in words if w not in self.index]
        if new:
            ids, lengths = [self.ids], [self.length]
            for i in range(0, len(new), 8192):
                some = new[i : i + 8192]
                encoding = self.tokenizer.encode(" ".join(some), add_special_tokens=False)
                starts = np.cumsum([0, *(len(w) + 1 for w in some)])
                at = np.array(encoding.offsets, np.int64).reshape(-1, 2)[:, 0]
                ids.append(np.array(encoding.ids, np.uint32))
                lengths.append(np.bincount(np.searchsorted(starts, at, "right") - 1, minlength=len(some)))
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            self.ids, self.length = np.concatenate(ids), np.concatenate(lengths)
            self.start = np.cumsum(self.length) - self.length
        at = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        return self.ids, self.start[at], self.length[at]


@lru_cache(maxsize=2)
def _word_tokens(definition: str) -> WordTokens:
    from tokenizers import Tokenizer

    return WordTokens(Tokenizer.from_str(definition))


def choose_cuts(at: list[int], penalty: list[int], window: int) -> list[int]:
    """Ends of the windows, a subset of the candidate positions ``at`` (ascending, the last is the end).

    Minimises padding plus the penalties of the chosen ends.  Neighbouring candidates
    (and the first one and 0) must be at most ``window`` apart.
    """
    # With best[j] the least cost up to j, best[j] + at[j] = window + penalty[j] + min(best[i] + at[i]).
    came, places, values, queue, head = [0] * len(at), [0], [0], [-1], 0
    for j, (end, extra) in enumerate(zip(at, penalty)):
        while places[head] < end - window:
            head += 1
        came[j] = queue[head]
        value = values[head] + window + extra
        while len(values) > head and values[-1] >= value:
            values.pop()
            places.pop()
            queue.pop()
        values.append(value)
        places.append(end)
        queue.append(j)
    cuts, j = [], len(at) - 1
    while j >= 0:
        cuts.append(at[j])
        j = came[j]
    return cuts[::-1]


def _gather(ids: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """``ids[start[i]:start[i] + length[i]]`` for every i, one after the other."""
    ends = np.cumsum(length)
    return ids[np.repeat(start - (ends - length), length) + np.arange(ends[-1] if len(ends) else 0)]


def _pack(batch: pa.RecordBatch, encoder: WordTokens, window: int, end_id: int, sentence: int, inside: int, first: int):
    """The pieces of one batch as an Arrow batch, and how many sequences they fill."""
    codes, bounds, dictionary = word_codes(batch.column("text"))
    words = dictionary.to_pylist()
    ids, start, length = encoder.encode(words)
    # One more entry in the word tables stands for the end of a document.
    ids = np.append(ids, np.uint32(end_id))
    start, length = np.append(start, len(ids) - 1), np.append(length, 1)
    stops = np.array([w.endswith((".", "!", "?", "…", "。", "！", "？")) for w in words] + [True])
    n = batch.num_rows
    stream = np.insert(codes.astype(np.int64), bounds[1:], len(words))
    is_end = np.zeros(len(stream), bool)
    is_end[bounds[1:] + np.arange(n)] = True
    position = np.cumsum(length[stream])
    tokens = _gather(ids, start[stream], length[stream])

    at, cost = position[stops[stream]], np.where(is_end, 0, sentence)[stops[stream]]
    gap, most = np.diff(at, prepend=0), max(1, window // 16)
    extra = np.maximum(gap - 1, 0) // most  # long stretches without a sentence end get cuts of their own
    if extra.any():
        steps = np.arange(extra.sum()) - np.repeat(np.cumsum(extra) - extra, extra) + 1
        at = np.concatenate([at, np.repeat(at - gap, extra) + steps * most])
        cost = np.concatenate([cost, np.full(len(steps), inside)])
        order = np.argsort(at, kind="stable")
        at, cost = at[order], cost[order]
    cuts = np.array(choose_cuts(at.tolist(), cost.tolist(), window), np.int64)

    doc_end = position[is_end]
    ends = np.union1d(cuts, doc_end)
    begins = np.concatenate([[0], ends[:-1]])
    doc, sequence = np.searchsorted(doc_end, begins, "right"), np.searchsorted(cuts, begins, "right")
    doc_start = np.concatenate([[0], doc_end[:-1]])
    pieces = [
        batch.column("doc_id").take(pa.array(doc)),
        pa.array(begins - doc_start[doc]),
        pa.array(ends - begins),
        pa.array((doc_end - doc_start)[doc]),
        pa.array(sequence + first),
        pa.array(begins - np.concatenate([[0], cuts[:-1]])[sequence]),
        pa.BinaryArray.from_buffers(
            pa.binary(), len(ends),
            [None, pa.py_buffer((np.concatenate([[0], ends]) * 4).astype(np.int32)), pa.py_buffer(tokens.astype("<u4"))],
        ),
    ]
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    return pa.RecordBatch.from_arrays(pieces, names), len(cuts)


def pack_documents(
    docs: DataFrame, tokenizer_file: str, window: int = 2048, end_id: int = 1, sentence: int = 4, inside: int = 64
) -> DataFrame:
    """Cut and pack ``docs`` (``doc_id``, ``text``) into sequences of at most ``window`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (its document's ids
    before it), ``length``, ``doc_tokens`` (the whole document's ids), ``sequence_id``,
    ``offset`` in the sequence, and ``ids``: the token ids as unsigned little-endian
    32-bit numbers.  Every document ends with ``end_id``; a null or empty text is that id
    alone.  ``sentence`` and ``inside`` are the penalties, in tokens of padding, of
    cutting after a sentence and within one.  Repeated rows are packed as often as they
    occur, other columns are ignored, and an empty table gives no pieces.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, sequence = _word_tokens(definition), TaskContext.get().partitionId() << 40
        for batch in text_batches(batches):
            pieces, n = _pack(batch, encoder, window, end_id, sentence, inside, sequence)
            sequence += n
            yield pieces

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, PIECES)


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into 2048-token sequences; the ids of each piece appear as their CRC-32."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
