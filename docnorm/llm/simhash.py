"""Near-duplicate documents by SimHash, compared bit plane by bit plane.

Every text gets a 64-bit fingerprint of its word shingles.  Two fingerprints within the
radius agree on whole blocks of bits, so each fingerprint is filed under the values of a
few block combinations and only compared with those filed alike.  Inside a bucket the
fingerprints are stored as 64 vertical bit planes: one machine word holds one bit of 64
fingerprints, and one carry-save counter update per plane advances 64 distances at once.
A word whose 64 distances have all passed the radius is dropped before the remaining
planes are read.

Copies share one fingerprint and count once.  Buckets beyond ``bucket_size`` are dealt
over cells of bounded size that together hold every pair, and each task returns a
spanning forest of the links it found instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docnorm.llm.corpus import one_of_each_group, stored, table, text_batches, text_hash
from docnorm.operators.components import connected_components

#: Bits of a byte, each in a byte of its own.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").copy().view(np.uint64).ravel()


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of a text: bit i is set if over half the shingle hashes have it; 0 without words.

    Words are separated by ASCII white space, with A-Z in lower case; a text with fewer
    than ``shingle`` words has one shingle of them all.  Shingles hash with XXH64, seed 42.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, n = b" ".join(words), max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[: n - 1].tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, (ends[len(words) - n :] - 1).tolist())], np.uint64)
    lanes = hashes.view(np.uint8).reshape(n, 8)
    counts = np.zeros(64, np.int64)
    for i in range(0, n, 255):  # a byte counts up to 255
        counts += _SPREAD[lanes[i : i + 255]].sum(axis=0, dtype=np.uint64).view(np.uint8)
    return int(np.packbits(counts * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id, text_hash, simhash`` of every row; the 64 bits are read as a signed long."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_batches([batch]):
                bits = np.array([fingerprint(x.as_py(), shingle) for x in part.column("text")], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("text_hash"), pa.array(bits.view(np.int64))], ["doc_id", "text_hash", "simhash"]
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash(), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id bigint, text_hash bigint, simhash bigint"
    )


def block_keys(simhash: Column, radius: int, agreeing: int = 2) -> list[Column]:
    """Keys such that two fingerprints within ``radius`` bits share at least one.

    The bits are cut into ``radius + agreeing`` blocks.  Differences touch at most
    ``radius`` of them, so some ``agreeing`` blocks are equal; there is a key for each choice.
    """
    edges = [64 * i // (radius + agreeing) for i in range(radius + agreeing + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(edges, edges[1:])]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [
        F.xxhash64(F.lit(i), simhash.bitwiseAND(F.lit(signed(sum(chosen)))))
        for i, chosen in enumerate(combinations(masks, agreeing))
    ]


def _joined(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (each node's smallest known partner) after linking ``a[i]`` with ``b[i]``."""
    while len(a):
        x, y = labels[a], labels[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(further := labels[labels], labels):
            labels = further
    return labels


def near_links(key: np.ndarray, bits: np.ndarray, radius: int, block: int = 1 << 15) -> np.ndarray:
    """For rows sorted by ``key``: the first row of each row's group of links among rows with its key.

    ``bits`` are unsigned 64-bit fingerprints; rows of one key link within ``radius`` bits.
    """
    n = len(key)
    labels = np.arange(n)
    if n < 2:
        return labels
    # planes[b, w]: bit b of the rows 64 w to 64 w + 63.
    padded = np.zeros(-(-n // 64) * 64, np.uint64)
    padded[:n] = bits
    planes = np.ascontiguousarray(
        np.packbits(np.unpackbits(padded.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T, axis=1, bitorder="little")
    ).view(np.uint64)
    # Each row meets the words from its own to the one with the last row of its key.
    last = np.searchsorted(key, key, "right") - 1
    rows = np.flatnonzero(last > np.arange(n))
    words = last[rows] // 64 - rows // 64 + 1
    ends = np.cumsum(words)
    counters = (radius + 1).bit_length()
    for start in range(0, int(ends[-1]) if len(ends) else 0, block):
        at = np.arange(start, min(start + block, int(ends[-1])))
        which = np.searchsorted(ends, at, "right")
        row = rows[which]
        word = row // 64 + at - (ends[which] - words[which])
        value = bits[row]
        count = [np.zeros(len(at), np.uint64) for _ in range(counters)]
        far = np.zeros(len(at), np.uint64)  # lanes beyond the radius
        for b in range(64):
            carry = planes[b][word] ^ (np.uint64(0) - ((value >> np.uint64(b)) & np.uint64(1)))
            for i in range(counters):
                count[i], carry = count[i] ^ carry, count[i] & carry
            far |= carry
            if b % 8 == 7:
                over, same = np.zeros(len(far), np.uint64), ~np.zeros(len(far), np.uint64)
                for i in reversed(range(counters)):  # vertical comparison: count > radius
                    if radius >> i & 1:
                        same &= count[i]
                    else:
                        over |= same & count[i]
                        same &= ~count[i]
                far |= over
                alive = far != ~np.uint64(0)
                if not alive.all():
                    row, word, value, far = row[alive], word[alive], value[alive], far[alive]
                    count = [c[alive] for c in count]
        near = np.unpackbits((~far).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        pair, lane = np.nonzero(near)
        left, right = row[pair], word[pair] * 64 + lane
        real = (right > left) & (right <= last[left])
        labels = _joined(labels, left[real], right[real])
    return labels


def _links(radius: int, most: int = 1 << 20):
    """An Arrow function from rows (``cell, simhash``) sorted by cell to the links found in each cell."""

    def found(cell, bits):
        first = near_links(cell, bits.view(np.uint64), radius)
        linked = first != np.arange(len(first))
        return pa.RecordBatch.from_arrays([pa.array(bits[first[linked]]), pa.array(bits[linked])], ["src", "dst"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 2
        waiting: list[list[np.ndarray]] = []
        rows = 0
        for batch in batches:
            waiting.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows += batch.num_rows
            if rows < most:
                continue
            held = [np.concatenate(c) for c in zip(held, *waiting)]
            waiting, rows = [], 0
            whole = np.searchsorted(held[0], held[0][-1])  # the last cell may go on
            yield found(*(c[:whole] for c in held))
            held = [c[whole:] for c in held]
        yield found(*(np.concatenate(c) for c in zip(held, *waiting)))

    return run


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, radius: int = 4, bucket_size: int = 2048) -> DataFrame:
    """``doc_id, text_hash, simhash, group, component_id`` of every row of ``docs`` (``doc_id``, ``text``).

    Documents link when their fingerprints differ in at most ``radius`` bits;
    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own
    included, and ``group`` one of the fingerprints so reached.  Null and empty texts have
    fingerprint 0 and link like any other.  Repeated rows stay repeated.  Rows without
    ``doc_id`` link too, and a group of only such rows has no ``component_id``.  Other
    columns are ignored, and an empty table gives no rows.
    """
    marked = stored(fingerprints(docs, shingle), "simhash")
    # Copies share a fingerprint and are compared once.
    nodes = stored(marked.groupBy("simhash").agg(F.min("doc_id").alias("smallest")), "simhash-nodes")
    filed = nodes.select(F.explode(F.array(*block_keys(F.col("simhash"), radius))).alias("bucket"), "simhash")
    large = filed.groupBy("bucket").agg(F.count("*").alias("n")).where(F.col("n") > bucket_size)
    parts = F.ceil(F.coalesce("n", F.lit(1)) / bucket_size).cast("int")
    own = F.pmod(F.xxhash64("simhash"), F.col("parts")).cast("int")
    # A split bucket has a cell for each pair of its parts.
    cells = F.when(F.col("parts") == 1, F.array("bucket")).otherwise(
        F.transform(
            F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda j: j != F.col("own")),
            lambda j: F.xxhash64("bucket", F.least(j, F.col("own")), F.greatest(j, F.col("own"))),
        )
    )
    dealt = (
        filed.join(large, "bucket", "left").withColumn("parts", parts).withColumn("own", own)
        .select(F.explode(cells).alias("cell"), "simhash")
    )
    links = dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(_links(radius), "src bigint, dst bigint")
    linked = connected_components(links).select(F.col("node").alias("simhash"), F.col("component").alias("group"))
    # Written first, so that the join below can split a group with very many fingerprints.
    named = stored(linked.join(nodes, "simhash").groupBy("group").agg(F.min("smallest").alias("component_id")), "group-names")
    alone = nodes.join(linked, "simhash", "left_anti").select("simhash", F.col("simhash").alias("group"), F.col("smallest").alias("component_id"))
    grouped = linked.join(named, "group").select("simhash", "group", "component_id").union(alone)
    return marked.join(grouped, "simhash").select("doc_id", "text_hash", "simhash", "group", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest ``doc_id``."""
    groups = near_duplicate_groups(docs, shingle, radius)
    return one_of_each_group(docs, groups.withColumn("best", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash over 4-word shingles and its group of documents within 4 bits."""
    groups = near_duplicate_groups(table(spark, folder, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
