"""SimHash near-duplicate detection with a covering code as meeting points.

A text's 64-bit fingerprint has a bit set where over half of the hashes of its word shingles have
it. Two texts are linked if their fingerprints differ in at most four bits, and links chain into
components.

Links are found without comparing all pairs. Fingerprints that differ in at most four bits differ
in at most two in their first 32-bit half or in at most one in their second. The anchors of a half are a
covering code: the perfect binary Golay code on 23 bits, with every value of the other nine bits. Each half
lies within three bits (the covering radius) of exactly one anchor that agrees on the nine bits, its home. A
half at most two bits away lies within 3 + 2 bits of that home. Of two linked fingerprints, the one with the higher
home visits the other's: each fingerprint visits the anchors below its home at that distance, and is compared
only with the fingerprints whose home it visits or shares.

Equal fingerprints are compared once, whatever their number. A null or empty text has fingerprint
zero and is linked like any other. Rows with the same id are separate members of a component.
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from statloom.llm.texts import segments, utf8

SHINGLE = 4
MAX_BITS = 4
SEED = 42
GOLAY = 0b110001110101  # generator polynomial of the binary Golay code of length 23
RADIUS = 3
HALF_BITS = 2  # at most, by which linked fingerprints differ in one of their halves


def bit_majority(text: bytes, shingle: int = SHINGLE) -> int:
    """The fingerprint of one text, computed in pieces of bounded size."""
    ones, n, tail = np.zeros(64, np.int64), 0, []
    digest, join = xxhash.xxh64_digest, b" ".join
    for part in segments(text.lower(), 1 << 20):
        words = tail + part.split()
        hashes = b"".join([digest(join(words[i : i + shingle]), SEED) for i in range(len(words) - shingle + 1)])
        if hashes:
            bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
            ones += bits.sum(axis=0, dtype=np.int64)
            n += len(bits)
        tail = words[-(shingle - 1) :] if shingle > 1 else []
    if not n:
        return xxhash.xxh64_intdigest(join(tail), SEED) if tail else 0
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big")


def fingerprint(text: Column, shingle: int = SHINGLE) -> Column:
    """64-bit SimHash of a text's word shingles, as a long."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([bit_majority(t, shingle) for t in utf8(texts)], np.uint64).view(np.int64))

    return simhash(text)


def syndromes(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the Golay polynomial: equal for words that differ by a codeword."""
    words = words.astype(np.int64)
    for bit in range(22, 10, -1):
        words = np.where(words >> bit & 1, words ^ (GOLAY << bit - 11), words)
    return words


def _light(length: int, most: int) -> np.ndarray:
    """All words of so many bits with at most ``most`` ones."""
    return np.array([sum(1 << b for b in ones) for k in range(most + 1) for ones in combinations(range(length), k)], np.int64)


@cache
def steps(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The way from a half to the homes of halves at most ``bits`` bits away, by syndrome: (first step of each syndrome, steps).

    A step is the XOR of a half and an anchor, of at most RADIUS + bits bits. Since the home of
    a near half agrees on its nine outer bits, at most ``bits`` of those change.
    """
    inner, outer = _light(23, RADIUS + bits), _light(9, bits)
    every = (inner[:, None] | outer[None, :] << 23).ravel()
    every = every[np.bitwise_count(every) <= RADIUS + bits]
    syndrome = syndromes(every & (1 << 23) - 1)
    return np.concatenate([[0], np.cumsum(np.bincount(syndrome, minlength=1 << 11))]), every[np.argsort(syndrome, kind="stable")]


def _halves(prints: pa.Array) -> np.ndarray:
    values = prints.to_numpy(zero_copy_only=False).view(np.uint64)
    return np.stack([values & np.uint64(0xFFFFFFFF), values >> np.uint64(32)], axis=1).astype(np.int64)


def _home(half: np.ndarray) -> np.ndarray:
    return half ^ steps(0)[1][syndromes(half & (1 << 23) - 1)]


@F.arrow_udf(ArrayType(LongType()))
def homes(prints: pa.Array) -> pa.Array:
    """The anchor of each half; the second half's anchors are numbered behind the first's."""
    anchors = _home(_halves(prints)) | np.arange(2) << 32
    return pa.ListArray.from_arrays(pa.array(np.arange(0, anchors.size + 1, 2, dtype=np.int32)), pa.array(anchors.ravel()))


def visits(prints: Column, which: int, bits: int) -> Column:
    """The anchors below the home of a fingerprint's half (0 or 1) that halves at most ``bits`` bits away can have as home."""

    @F.arrow_udf(ArrayType(LongType()))
    def lower(prints: pa.Array) -> pa.Array:
        first, every = steps(bits)
        half = _halves(prints)[:, which]
        syndrome = syndromes(half & (1 << 23) - 1)
        n = first[syndrome + 1] - first[syndrome]
        end = np.cumsum(n)
        at = np.arange(n.sum()) + np.repeat(first[syndrome] - (end - n), n)
        anchors = np.repeat(half, n) ^ every[at]
        below = anchors < np.repeat(_home(half), n)
        ends = np.concatenate([[0], np.cumsum(below)])[np.concatenate([[0], end])]
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(anchors[below] | which << 32))

    return lower(prints)


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints in column ``fingerprint`` that differ in at most ``max_bits`` bits.

    A fingerprint has at most as many links as there are
    fingerprints so near, so copies of a text never multiply.
    """
    if not 0 <= max_bits <= 2 * HALF_BITS + 1:
        raise ValueError(f"max_bits must be from 0 to {2 * HALF_BITS + 1}")
    a = prints.select(F.explode(homes("fingerprint")).alias("anchor"), F.col("fingerprint").alias("a"))
    # Were more bits different in both halves, it would be more than max_bits in all.
    most = max_bits // 2, max((max_bits - 1) // 2, 0)
    visited = F.concat(*(visits(F.col("fingerprint"), which, bits) for which, bits in enumerate(most)))
    b = prints.select(F.explode(visited).alias("anchor"), F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    apart = a.join(b, "anchor").where(near)
    together = a.join(a.withColumnRenamed("a", "b"), "anchor").where((F.col("a") < F.col("b")) & near)
    return apart.unionByName(together).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def components(pairs: DataFrame) -> DataFrame:
    """Connected components of the pairs (a, b): one row (node, root) per node but the root, its smallest member.

    Alternates two contractions until nothing changes: every node links its larger neighbours to
    its smallest one, then its smaller neighbours. Each turn is checkpointed.
    """
    edges = pairs.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct().checkpoint()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = edges.join(lowest, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")).select("e.*").where("u != v").distinct().checkpoint()
        last, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == last:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (long) and component_id, the smallest id reachable over links."""
    prints = docs.select(F.col(id_col).alias("doc_id"), fingerprint(F.col(text_col), shingle).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    root = components(links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(root, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    # Stored, so that the join below can be split where one fingerprint has many documents.
    of = rooted.join(smallest, "root").select("fingerprint", "component_id").checkpoint()
    return prints.join(of, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_first(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each component the document with the smallest id.

    Rows that share an id stay or go together. Rows without an id cannot be named, so they stay.
    """
    others = near_duplicates(docs, id_col, text_col, **options).where(F.col("doc_id") != F.col("component_id"))
    gone = others.select(F.col("doc_id").alias("__id")).distinct()
    return docs.join(gone.hint("shuffle_hash"), F.col(id_col) == F.col("__id"), "left_anti")
