"""Exact duplicates through an index of live text digests guarded by cuckoo filters.

The index is cut into shards by digest.  Each shard holds its entries (digest, how many
documents have it, which one to keep) and a cuckoo filter of their digests.  An arriving
digest that the filter doesn't know is new and is entered at once; one that it seems to
know is verified against the shard's stored digests, then merged.  Digests can also be
deleted.  A filter that overflows is built again, twice as large, from the stored digests.

Copies of a text are collapsed into at most ``SALTS`` rows before they reach its shard, and
the number of shards follows the number of digests, so that neither a hot text nor a
large corpus fills one task.
"""

from __future__ import annotations

from array import array

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnorm.llm.corpus import one_of_each_group, stored, table, text_hash

#: Rows that one hot digest can have on its way to its shard, per update.
SALTS = 32


class CuckooFilter:
    """Approximate set of 64-bit keys with deletion: four 16-bit fingerprints to a bucket, two buckets to a key.

    Add a key once, and only discard keys that were added.
    """

    def __init__(self, buckets: int = 256, slots: bytes = b""):
        """``buckets`` is a power of two; ``slots`` restores a filter saved with ``bytes(filter)``."""
        self.slots = array("H", slots) if slots else array("H", bytes(8 * buckets))
        self.mask = len(self.slots) // 4 - 1

    def __bytes__(self) -> bytes:
        return self.slots.tobytes()

    def _places(self, key: int) -> tuple[int, int, int]:
        mark = key & 0xFFFF or 1
        first = (key >> 16) & self.mask
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return bucket ^ (mark * 0x5BD1E995 & self.mask)

    def _swap(self, bucket: int, old: int, new: int) -> bool:
        for i in range(4 * bucket, 4 * bucket + 4):
            if self.slots[i] == old:
                self.slots[i] = new
                return True
        return False

    def __contains__(self, key: int) -> bool:
        mark, first, second = self._places(key)
        return mark in self.slots[4 * first : 4 * first + 4] or mark in self.slots[4 * second : 4 * second + 4]

    def add(self, key: int) -> bool:
        """False if there was no room; some key is then lost and the filter has to be built anew."""
        mark, bucket, second = self._places(key)
        if self._swap(bucket, 0, mark) or self._swap(second, 0, mark):
            return True
        for turn in range(500):
            i = 4 * bucket + turn % 4
            mark, self.slots[i] = self.slots[i], mark
            bucket = self._other(bucket, mark)
            if self._swap(bucket, 0, mark):
                return True
        return False

    def discard(self, key: int) -> bool:
        mark, first, second = self._places(key)
        return self._swap(first, mark, 0) or self._swap(second, mark, 0)


class Shard:
    """The live digests of one shard: ``entries[digest] = (documents, -length, keep_id)`` and their filter."""

    def __init__(self, entries: dict[bytes, tuple], slots: bytes = b""):
        self.entries = entries
        if slots:
            self.filter = CuckooFilter(slots=slots)
        else:
            self._rebuild(256)

    def _rebuild(self, buckets: int) -> None:
        self.filter = CuckooFilter(buckets)
        while not all(self.filter.add(int.from_bytes(digest[:8])) for digest in self.entries):
            buckets *= 2
            self.filter = CuckooFilter(buckets)

    def insert(self, digest: bytes, documents: int, best: tuple) -> None:
        """``best`` sorts first for the document to keep."""
        key = int.from_bytes(digest[:8])
        if key in self.filter and digest in self.entries:
            count, *known = self.entries[digest]
            self.entries[digest] = (count + documents, *min(tuple(known), best))
            return
        self.entries[digest] = (documents, *best)
        if not self.filter.add(key):
            self._rebuild(2 * (self.filter.mask + 1))

    def delete(self, digest: bytes) -> None:
        if (key := int.from_bytes(digest[:8])) in self.filter and self.entries.pop(digest, None):
            self.filter.discard(key)


NO_ID = (1 << 63) - 1  # sorts rows without doc_id last
ENTRY = "digest binary, documents bigint, shorter bigint, keep_id bigint"
STATE = f"shard int, {ENTRY}, slots binary"


def _update(key: tuple[pa.Scalar, ...], changes: pa.Table, state: pa.Table) -> pa.Table:
    columns = ["digest", "documents", "shorter", "keep_id"]
    rows = lambda t: zip(*(t[c].to_pylist() for c in columns))
    live, filters = state.filter(pc.field("digest").is_valid()), state.filter(pc.field("digest").is_null())
    shard = Shard({digest: tuple(entry) for digest, *entry in rows(live)}, filters["slots"][0].as_py() if len(filters) else b"")
    for digest, documents, shorter, keep_id in rows(changes):
        if documents:
            shard.insert(digest, documents, (shorter, keep_id))
        else:
            shard.delete(digest)
    entries = list(zip(*shard.entries.values())) or [(), (), ()]
    out = [pa.array([*shard.entries, None], pa.binary()), *(pa.array([*values, 0], pa.int64()) for values in entries)]
    slots = pa.array([None] * len(shard.entries) + [bytes(shard.filter)], pa.binary())
    return pa.Table.from_arrays([pa.array([key[0].as_py()] * len(slots), pa.int32()), *out, slots], ["shard", *columns, "slots"])


class DigestIndex:
    """Live text digests with the document to keep for each, updated in batches.

    Every update writes a new version of the index beside the session's checkpoints.
    """

    def __init__(self, spark: SparkSession, shard_size: int = 20_000):
        self.spark, self.shard_size = spark, shard_size
        self.shards, self.state = 0, spark.createDataFrame([], STATE)

    def _apply(self, changes: DataFrame) -> None:
        size = changes.count() + self.state.where("digest IS NOT NULL").count()
        shards = 1 << max(0, (size // self.shard_size).bit_length())
        state = self.state
        if shards > self.shards:  # the digests move to other shards, whose filters are built from them
            self.shards, state = shards, state.where("digest IS NOT NULL").drop("slots").withColumn("slots", F.lit(None).cast("binary"))
        shard = F.pmod(F.xxhash64("digest"), F.lit(self.shards)).cast("int")
        state = state.withColumn("shard", F.when(F.col("digest").isNotNull(), shard).otherwise(F.col("shard")))
        joined = changes.withColumn("shard", shard).groupBy("shard").cogroup(state.groupBy("shard"))
        self.state = stored(joined.applyInArrow(_update, STATE), "digest-index")

    def insert(self, digests: DataFrame) -> None:
        """Enter documents: ``doc_id, digest, length``."""
        salted = digests.groupBy("digest", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")).agg(
            F.count("*").alias("documents"),
            F.min(F.struct((-F.col("length")).alias("shorter"), F.coalesce("doc_id", F.lit(NO_ID)).alias("keep_id"))).alias("best"),
        )
        self._apply(stored(salted.select("digest", "documents", "best.*"), "arriving-digests"))

    def delete(self, digests: DataFrame) -> None:
        """Forget every text whose ``digest`` is listed."""
        gone = digests.select("digest").distinct()
        self._apply(gone.select("digest", *(F.lit(0).cast("long").alias(c) for c in ("documents", "shorter", "keep_id"))))

    def entries(self) -> DataFrame:
        """``digest, documents, longest, keep_id`` of every live text."""
        live = self.state.where("digest IS NOT NULL")
        return live.select("digest", "documents", (-F.col("shorter")).alias("longest"), F.when(F.col("keep_id") != NO_ID, F.col("keep_id")).alias("keep_id"))


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest, length, text_hash``: SHA-256 of each text without ASCII white space, and its code points."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bare = F.translate(text, "\t\n\x0b\x0c\r ", "")
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.unhex(F.sha2(bare, 256)).alias("digest"), F.length(text).cast("long").alias("length"), text_hash(),
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, digest, text_hash, best`` of every row of ``docs`` (``doc_id``, ``text``).

    Texts are equal if they are identical without ASCII white space; null counts as empty.
    ``keep_id`` names the longest original among equal texts, the smallest ``doc_id`` on a
    tie; of equally long texts, one with ``doc_id`` goes before one without.  ``best`` marks
    the row it names, and every repetition of it.  Repeated rows count each time.  Other columns are ignored; an empty table gives no rows.
    """
    digests = stored(text_digests(docs), "digests")
    index = DigestIndex(docs.sparkSession)
    index.insert(digests)
    best = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("length") == F.col("longest"))
    return digests.join(index.entries(), "digest").select(
        "doc_id", "keep_id", F.col("documents").alias("group_size"), "digest", "text_hash", best.alias("best")
    )


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each text, chosen as in ``exact_duplicates``."""
    return one_of_each_group(docs, exact_duplicates(docs).withColumnRenamed("digest", "group"))


def document_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stands for its text."""
    found = exact_duplicates(table(spark, folder, "documents"))
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )
