"""Line deduplication that can be undone: exact reference counts behind cuckoo filters.

A *reference* says that a document holds a line, compared without case (A-Z) and outer white
space. Lines that enough documents hold are boilerplate: they stay only in the document with the
largest id. References are exact rows, so a deleted document takes its own away and a line that
falls below the limit comes back. Sharded cuckoo filters of the frequent lines stand in front of
the exact table: a line that no filter knows needs no lookup, a hit is always verified. The filters are broadcast in
groups of bounded size.

To keep a corpus up to date, store its references. :func:`update_references` applies added and deleted documents to them,
:func:`dropped_lines` works on the result, and :func:`changed` names the documents whose text has to be written anew.

Null and empty texts are one empty line. Rows with the same id count as separate holders of a line
but lose the same lines. Rows without an id never hold the kept copy unless no holder has an id.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.texts import utf8
from statloom.session import run_dir

MIN_CHARS = 20
MIN_DOCS = 3
#: Frequent lines behind one filter, about 3 bytes each.
SHARD_LINES = 200_000
#: Filters that are broadcast at a time.
GROUP = 100
SLOTS = 4


def line_key(line: bytes, min_chars: int = MIN_CHARS) -> bytes | None:
    """128-bit hash of a line's key, or None for a line too short to count."""
    key = line.strip().lower()
    if len(key) < min_chars or len(key) < 4 * min_chars and len(key.decode("utf-8", "replace")) < min_chars:
        return None
    return xxhash.xxh3_128_digest(key)


class CuckooFilter:
    """Approximate set of 16-byte keys with deletion; it never misses a key that was inserted."""

    def __init__(self, capacity: int):
        self.size = 1 << max(4, int(capacity / SLOTS / 0.85)).bit_length()
        self.table = np.zeros((self.size, SLOTS), np.uint16)

    def places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprint, first and second bucket of keys given as rows of two uint64."""
        mark = (keys[:, 1] >> np.uint64(48)).astype(np.uint16) | np.uint16(1)
        first = (keys[:, 1] & np.uint64(self.size - 1)).astype(np.int64)
        return mark, first, first ^ self._jump(mark)

    def _jump(self, mark):
        return (mark.astype(np.int64) * 0x5BD1E995) & (self.size - 1)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        mark, first, second = self.places(keys)
        return ((self.table[first] == mark[:, None]) | (self.table[second] == mark[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; False if the filter is too full and must be built anew with more room."""
        for mark, first, second in zip(*self.places(keys), strict=True):
            if not (self._put(mark, first) or self._put(mark, second)):
                bucket = second
                for turn in range(500):
                    slot = turn % SLOTS
                    mark, self.table[bucket, slot] = self.table[bucket, slot], mark
                    bucket = bucket ^ self._jump(mark)
                    if self._put(mark, bucket):
                        break
                else:
                    return False
        return True

    def delete(self, keys: np.ndarray) -> None:
        """Remove keys that were inserted before."""
        for mark, first, second in zip(*self.places(keys), strict=True):
            for bucket in (first, second):
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break

    def _put(self, mark, bucket) -> bool:
        free = np.flatnonzero(self.table[bucket] == 0)
        if len(free):
            self.table[bucket, free[0]] = mark
        return len(free) > 0

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        out = cls.__new__(cls)
        out.table = np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy()
        out.size = len(out.table)
        return out

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        room = max(len(keys), 1)
        while not (out := cls(room)).insert(keys):
            room *= 2
        return out


def as_words(keys: list[bytes]) -> np.ndarray:
    """16-byte keys as rows of two uint64."""
    return np.frombuffer(b"".join(keys), "<u8").reshape(-1, 2)


def shard_of(words: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each key: its first two bytes, read as a big-endian number, scaled to the shards."""
    head = (words[:, 0] & np.uint64(0xFF)) << np.uint64(8) | words[:, 0] >> np.uint64(8) & np.uint64(0xFF)
    return (head.astype(np.int64) * shards) >> 16


def _shard_column(line: str, shards: int) -> Column:
    head = F.conv(F.hex(F.substring(line, 1, 2)), 16, 10).cast("long")
    return F.shiftright(head * shards, 16).alias("shard")


def references(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS) -> DataFrame:
    """One row (doc_id, line) for each distinct line key of each document."""

    @F.arrow_udf("array<binary>")
    def keys(texts: pa.Array) -> pa.Array:
        found = [list({k for line in t.split(b"\n") if (k := line_key(line, min_chars))}) for t in utf8(texts)]
        return pa.array(found, pa.list_(pa.binary()))

    return docs.select(F.col(id_col).alias("doc_id"), F.explode(keys(F.col(text_col))).alias("line"))


def may_hold(filters: Broadcast, shards: int) -> Callable[[str], Column]:
    """Whether one of the filters (bytes by shard) may hold a line key."""
    held: dict[int, CuckooFilter] = {}

    @F.arrow_udf("boolean")
    def known(lines: pa.Array) -> pa.Array:
        if not held:
            held.update((s, CuckooFilter.from_bytes(f)) for s, f in filters.value.items())
        words = as_words(lines.to_pylist())
        shard, hit = shard_of(words, shards), np.zeros(len(words), bool)
        for s in np.unique(shard):
            if s in held:
                own = shard == s
                hit[own] = held[s].contains(words[own])
        return pa.array(hit)

    return known


def update_references(refs: DataFrame, added: DataFrame, deleted: DataFrame) -> DataFrame:
    """Stored references with those of ``added`` documents, and without the documents whose doc_id is in ``deleted``.

    A changed document is deleted and added.
    """
    return refs.join(deleted.select("doc_id").distinct(), "doc_id", "left_anti").unionByName(added)


def changed(before: DataFrame, after: DataFrame) -> DataFrame:
    """Ids of documents that lose other lines than before, from both results of :func:`dropped_lines`."""
    old, new = (df.select("doc_id", F.array_sort("dropped").alias(name)) for df, name in ((before, "old"), (after, "new")))
    return old.join(new, "doc_id", "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("doc_id")


def frequent_lines(refs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Exact count of holders (``n_docs``) and the document that keeps the line (``keeper``)."""
    counts = refs.groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("keeper"))
    return counts.where(F.col("n_docs") >= min_docs)


def build_filters(frequent: DataFrame, shards: int) -> DataFrame:
    """One cuckoo filter (``shard``, ``filter``) over the frequent lines of each shard."""

    def build(lines: pa.Table) -> pa.Table:
        held = CuckooFilter.of(as_words(lines["line"].to_pylist()))
        return pa.table({"shard": lines["shard"].slice(0, 1), "filter": [held.to_bytes()]})

    return frequent.select(_shard_column("line", shards), "line").groupBy("shard").applyInArrow(build, "shard long, filter binary")


def update_filters(filters: DataFrame, before: DataFrame, after: DataFrame, shards: int) -> DataFrame:
    """Filters brought up to date after documents came or went.

    ``before`` and ``after`` are the frequent lines at both times: lines that left are deleted from
    their shard's filter, new ones inserted. A filter that has no room left is built anew.
    """
    gone = before.select("line").join(after.select("line"), "line", "left_anti").withColumn("change", F.lit(-1))
    kept = after.select("line").join(before.select("line"), "line", "left_semi").withColumn("change", F.lit(0))
    new = after.select("line").join(before.select("line"), "line", "left_anti").withColumn("change", F.lit(1))
    changes = reduce(DataFrame.unionByName, (gone, kept, new)).withColumn("shard", _shard_column("line", shards))

    def update(old: pa.Table, lines: pa.Table) -> pa.Table:
        by = {c: as_words([k for k, v in zip(lines["line"].to_pylist(), lines["change"].to_pylist(), strict=True) if v == c]) for c in (-1, 0, 1)}
        if old.num_rows:
            held = CuckooFilter.from_bytes(old["filter"][0].as_py())
            held.delete(by[-1])
            if not held.insert(by[1]):
                held = CuckooFilter.of(np.concatenate([by[0], by[1]]))
        else:
            held = CuckooFilter.of(np.concatenate([by[0], by[1]]))
        shard = old["shard"][0].as_py() if old.num_rows else lines["shard"][0].as_py()
        return pa.table({"shard": pa.array([shard], pa.int64()), "filter": pa.array([held.to_bytes()], pa.binary())})

    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInArrow(update, "shard long, filter binary")


def dropped_lines(refs: DataFrame, min_docs: int = MIN_DOCS, filters: DataFrame | None = None, shards: int = 0) -> DataFrame:
    """Per document that loses lines: ``doc_id`` and the keys of those lines (``dropped``). ``refs`` must be stored.

    ``filters``, for ``shards`` shards, are stored ones that :func:`update_filters` has brought up to date; without them new ones are built.
    """
    spark, folder = refs.sparkSession, run_dir(refs.sparkSession, "lines")
    # Stored once: the exact table is small beside the texts, and a join with a stored table can be split at hot lines.
    frequent_lines(refs, min_docs).write.parquet(f"{folder}/frequent")
    frequent = spark.read.parquet(f"{folder}/frequent")
    if filters is None:
        shards = max(1, -(-frequent.count() // SHARD_LINES))
        build_filters(frequent, shards).write.parquet(f"{folder}/filters")
        filters = spark.read.schema("shard long, filter binary").parquet(f"{folder}/filters")
    for first in range(0, shards, GROUP):
        group = filters.where(F.col("shard").between(first, first + GROUP - 1)).toLocalIterator()
        known = may_hold(spark.sparkContext.broadcast({r["shard"]: bytes(r["filter"]) for r in group}), shards)
        refs.where(known("line")).join(frequent, "line").write.parquet(f"{folder}/hits/{first}")
    hits = spark.read.parquet(*(f"{folder}/hits/{first}" for first in range(0, shards, GROUP)))
    lost = hits.where(F.col("keeper").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("keeper")))
    return lost.groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))


def remove_lines(text: Column, dropped: Column, min_chars: int = MIN_CHARS) -> Column:
    """The text without the lines whose keys are in ``dropped``, with line counts: (text, n_lines, n_dropped)."""

    @F.arrow_udf("text string, n_lines long, n_dropped long")
    def rewrite(texts: pa.Array, keys: pa.Array) -> pa.Array:
        out, n_lines, n_dropped = [], [], []
        for t, lost in zip(utf8(texts), keys.to_pylist(), strict=True):
            lines = t.split(b"\n")
            n_lines.append(len(lines))
            if lost:
                lost = set(lost)
                left = [line for line in lines if line_key(line, min_chars) not in lost]
                t = b"\n".join(left)
                n_dropped.append(len(lines) - len(left))
            else:
                n_dropped.append(0)
            out.append(t)
        return pa.StructArray.from_arrays([pa.array(out, pa.binary()).cast(pa.string()), pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], ["text", "n_lines", "n_dropped"])

    return rewrite(text, dropped)


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_docs: int = MIN_DOCS, min_chars: int = MIN_CHARS, out: str = "lines") -> DataFrame:
    """All rows and columns of ``docs`` with a struct ``out`` (text, n_lines, n_dropped) added.

    The struct replaces a column of that name, if there is one.
    """
    refs = references(docs, id_col, text_col, min_chars).checkpoint()
    lost = dropped_lines(refs, min_docs).select(F.col("doc_id").alias("__id"), F.col("dropped").alias("__dropped"))
    joined = docs.join(lost.hint("shuffle_hash"), F.col(id_col).eqNullSafe(F.col("__id")), "left")
    return joined.withColumn(out, remove_lines(F.col(text_col), F.col("__dropped"), min_chars)).drop("__id", "__dropped")
