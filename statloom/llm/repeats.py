"""Removal of byte strings that occur more than once, anywhere in the corpus.

Every start of a ``length``-byte string is assigned to the string's smallest hashed 48-byte gram, so
equal strings always meet at equal grams. Consecutive starts with the same gram form a piece of
text. Pieces whose gram occurs once cannot repeat and go no further. The others are collapsed to
distinct pieces (by the hashed gram and a 64-bit hash of the whole piece) with a number of
occurrences, and shards of them, by gram, get a Burrows-Wheeler transform each.

On the transform, intervals of suffixes with a common prefix are extended backwards, breadth first,
so that common prefixes come up by increasing length; the expansion stops at ``length``. What it has
not told apart by then shares at least ``length`` bytes, and is repeated if it occurs at least twice.

Where a gram has one distinct piece, all its strings are repeated, and nothing is sorted. A gram with very many
distinct pieces, as of a common line with other text around it each time, would make a shard too large for one task. Its
pieces are taken apart once more as texts of their own, by longer grams, which soon hold some of the other text.

A null text is empty; texts shorter than ``length`` lose nothing. Equal texts are told by a 128-bit hash.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.texts import utf8
from statloom.session import run_dir

LENGTH = 200
#: Bytes in a gram: long enough that common phrases seldom make a piece look repeated, and longer where one has many pieces.
GRAMS = (48, 104, 160)
BLOCK = 1 << 17
#: Distinct pieces per transform, of about 300 bytes each. Small ones sort faster.
SHARD_PIECES = 150
#: A gram with more distinct pieces is taken apart by longer grams.
CROWDED = 4000


def pieces_of(text: bytes, length: int = LENGTH, gram: int = GRAMS[0]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(gram hash, first start, number of starts) of every piece of a text."""
    found = [_block(text[at : at + BLOCK + length - 1], at, length, gram) for at in range(0, len(text) - length + 1, BLOCK)]
    return tuple(np.concatenate(x) if found else np.zeros(0, np.int64) for x in (zip(*found, strict=True) if found else ((), (), ())))


def gram_hashes(text: bytes, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes (8 at least) from each place on."""
    x = np.frombuffer(text, np.uint8).astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] | x[step:] << np.uint64(8 * step)
    grams = len(text) - size + 1
    mixed = x[:grams].copy()
    for step in sorted({*range(8, size - 7, 8), size - 8} - {0}):
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed += x[step : grams + step]
    mixed *= np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed ^ mixed >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)


def _block(text: bytes, at: int, length: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    mixed, grams = gram_hashes(text, size), len(text) - size + 1
    # The place in the low bits makes the first of equal grams the smallest.
    low, places = mixed & ~np.uint64((1 << 18) - 1) | np.arange(grams, dtype=np.uint64), length - size + 1
    span = 1
    while 2 * span <= places:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    if places > span:
        low = np.minimum(low[: span - places], low[places - span :])
    gram = (low & np.uint64((1 << 18) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(gram, prepend=-1))
    return mixed[gram[first]].view(np.int64), first + at, np.diff(first, append=len(gram))


def heads(text: np.ndarray) -> np.ndarray:
    """The first eight bytes of each rotation of ``text``, as a number in their order."""
    head = text.astype(np.uint64)
    for step in (1, 2, 4):
        head = head << np.uint64(8 * step) | np.roll(head, -step)
    return head


def suffix_order(text: np.ndarray, length: int) -> np.ndarray:
    """Rotations of ``text`` in order of at least their first ``length`` bytes."""
    n, known, key = len(text), 8, heads(text)
    bits, places, rank = np.uint64(n.bit_length()), np.arange(n, dtype=np.uint64), np.empty(n, np.uint64)
    order = np.argsort(key)
    ranked = key[order]
    while known < length:
        rank[order] = np.cumsum(np.concatenate([[False], ranked[1:] != ranked[:-1]]), dtype=np.uint64)
        # As many ranks side by side as fit into 64 bits with the place, which sorts faster than an index.
        joined = max(2, 64 // int(bits) - 1)
        key = rank
        for k in range(1, joined):
            key = key << bits | np.roll(rank, -k * known)
        known *= joined
        if (joined + 1) * bits <= 64:
            key = np.sort(key << bits | places)
            order, ranked = (key & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64), key >> bits
        else:
            order = np.argsort(key)
            ranked = key[order]
    return order


def told_apart(transform: np.ndarray, head: np.ndarray, length: int) -> np.ndarray:
    """For each row of a Burrows-Wheeler transform, whether it shares less than ``length`` bytes with the row before.

    ``head`` has the rows' first eight bytes, which spare the first eight rounds.
    """
    n = len(transform)
    rows = np.argsort(transform, kind="stable")  # by last byte, then row: where each row's longer suffix lies
    longer = np.empty(n, np.int64)
    longer[rows] = np.arange(n)
    byte = transform[rows].astype(np.int64)
    following = np.full(n, n)  # the next row with the same last byte
    following[rows[:-1]] = np.where(byte[1:] == byte[:-1], rows[1:], n)
    place = byte * n + rows
    apart = np.zeros(n + 1, bool)
    apart[[0, n]] = True
    apart[1:n] = head[1:] != head[:-1]
    # The expansion goes on from the intervals that the eighth byte has told apart from the next.
    right = np.flatnonzero(apart[1:n] & (head[1:] >> np.uint64(8) == head[:-1] >> np.uint64(8))) + 1
    edges = np.flatnonzero(apart)
    left = edges[np.searchsorted(edges, right) - 1]
    for _ in range(8, length):
        if not len(right):
            break
        size = right - left
        end = np.cumsum(size)
        row = np.arange(end[-1]) + np.repeat(left - (end - size), size)
        # The last row of each byte in an interval gives the end of the interval extended by that byte.
        last = following[row] >= np.repeat(right, size)
        row, start = row[last], np.repeat(left, size)[last]
        stop = longer[row] + 1
        new = ~apart[stop]
        row, start, stop = row[new], start[new], stop[new]
        apart[stop] = True
        left, right = np.searchsorted(place, transform[row].astype(np.int64) * n + start), stop
    return apart[:n]


def repeated_starts(pieces: list[bytes], copies: np.ndarray, length: int = LENGTH) -> list[list[tuple[int, int]]]:
    """Per distinct piece, the (from, to) ranges of starts whose string occurs at least twice."""
    # A string that runs over a piece's end is no start and counts for nothing.
    text = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    sizes = np.array([len(p) + 1 for p in pieces])
    begin = np.cumsum(sizes) - sizes
    weight = np.zeros(len(text), np.int64)
    for b, s, c in zip(begin.tolist(), sizes.tolist(), copies.tolist(), strict=True):
        weight[b : b + s - length] = c
    order = suffix_order(text, length)
    group = np.cumsum(told_apart(text[order - 1], heads(text)[order], length)) - 1
    repeated = np.zeros(len(text) + 1, bool)
    repeated[order] = np.bincount(group, weight[order])[group] >= 2
    repeated[:-1] &= weight > 0
    edge = np.flatnonzero(np.diff(repeated.view(np.int8), prepend=0)).reshape(-1, 2)
    out: list[list[tuple[int, int]]] = [[] for _ in pieces]
    for piece, (a, b) in zip((np.searchsorted(begin, edge[:, 0], side="right") - 1).tolist(), edge.tolist(), strict=True):
        out[piece].append((a - int(begin[piece]), b - int(begin[piece])))
    return out


def cut_pieces(texts: pa.Array, wanted: pa.Array, length: int = LENGTH) -> pa.Array:
    """Per text its ``wanted`` pieces, with their ``bytes`` in place of where they lie.

    Only one text's pieces are Python objects at a time; those of a whole batch would take many times its size.
    """
    own, sizes = wanted.flatten(), pc.list_value_length(wanted).to_numpy()
    ends = np.concatenate([[0], np.cumsum(sizes)])
    start = own.field("at").to_numpy()
    stop = start + own.field("n").to_numpy() + length - 1
    parts = [pa.array([t[i:j] for i, j in zip(start[a:b].tolist(), stop[a:b].tolist(), strict=True)], pa.binary()) for t, a, b in zip(utf8(texts), ends[:-1], ends[1:], strict=True)]
    kept = ["gram", "piece", "copies", "crowded"]
    columns = [*(own.field(k) for k in kept), pa.concat_arrays([pa.array([], pa.binary()), *parts])]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, [*kept, "bytes"]))


def repeated_ranges(texts: DataFrame, folder: str, length: int = LENGTH, grams: tuple[int, ...] = GRAMS) -> DataFrame:
    """Per text (``text_hash``) with repeated strings: ``starts``, the (from, to) ranges where they start.

    ``texts`` has text_hash, text and copies, how often the text counts. Pieces travel as hashes; the bytes of each
    distinct one are cut from a single text. Intermediate tables are written below ``folder``.
    """
    gram = min(grams[0] if grams else length, length)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{gram}/{name}")
        return texts.sparkSession.read.parquet(f"{folder}/{gram}/{name}")

    @F.arrow_udf("array<struct<gram:long,piece:long,at:long,n:int>>")
    def places_of(found: pa.Array) -> pa.Array:
        ends, parts = [0], []
        for text in utf8(found):
            own, at, n = pieces_of(text, length, gram)
            hashes = (xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(at.tolist(), (at + n + length - 1).tolist(), strict=True))
            parts.append((own, np.fromiter(hashes, np.uint64, len(at)).view(np.int64), at, n.astype(np.int32)))
            ends.append(ends[-1] + len(at))
        types = {"gram": np.int64, "piece": np.int64, "at": np.int64, "n": np.int32}
        columns = [pa.array(np.concatenate([np.zeros(0, t), *(f[i] for f in parts)])) for i, t in enumerate(types.values())]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, list(types)))

    @F.arrow_udf("array<struct<gram:long,piece:long,copies:long,crowded:boolean,bytes:binary>>")
    def cut(found: pa.Array, wanted: pa.Array) -> pa.Array:
        return cut_pieces(found, wanted, length)

    def transform(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("bytes")
        found = repeated_starts(shard["bytes"].to_pylist(), shard["copies"].to_numpy(), length)
        spans = pa.array([[{"from": a, "to": b} for a, b in own] for own in found], pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))
        return pa.table({"gram": shard["gram"], "piece": shard["piece"], "ranges": spans})

    # Stored, so that texts are taken apart once and the joins can be split at frequent grams and pieces.
    places = stored(texts.select("text_hash", "copies", F.explode(places_of("text")).alias("p")).select("text_hash", "copies", "p.*"), "all_places")
    shared = stored(places.groupBy("gram").agg(F.sum("copies").alias("n")).where("n > 1").select("gram"), "grams")
    wanted = stored(places.join(shared, "gram"), "shared_places")
    distinct = stored(wanted.groupBy("gram", "piece").agg(F.sum("copies").alias("copies"), F.min(F.struct("text_hash", "at", "n")).alias("p")).select("gram", "piece", "copies", "p.*"), "distinct")
    several = stored(distinct.groupBy("gram").agg(F.count("*").alias("pieces")).where("pieces > 1"), "several")
    total = several.agg(F.coalesce(F.sum("pieces"), F.lit(0)).alias("pieces"), F.count_if(F.col("pieces") > CROWDED).alias("crowded")).first()

    # The only piece of a shared gram occurs again, and so do all its strings.
    whole = F.array(F.struct(F.lit(0).cast("long").alias("from"), F.col("n").cast("long").alias("to")))
    ranges = distinct.join(several, "gram", "left_anti").select("gram", "piece", whole.alias("ranges"))
    if total["pieces"]:
        parted = distinct.join(several, "gram").withColumn("crowded", F.col("pieces") > CROWDED)
        sources = parted.groupBy("text_hash").agg(F.collect_list(F.struct("gram", "piece", "copies", "crowded", "at", "n")).alias("found"))
        pieces = texts.select("text_hash", "text").dropDuplicates(["text_hash"]).join(sources.hint("shuffle_hash"), "text_hash").select(F.explode(cut("text", "found")).alias("p")).select("p.*")
        if total["crowded"]:
            pieces = stored(pieces, "pieces")
            again = pieces.where("crowded").select(F.struct("gram", "piece").alias("text_hash"), F.col("bytes").alias("text"), "copies")
            ranges = ranges.unionByName(repeated_ranges(again, folder, length, grams[1:]).select("text_hash.*", F.col("starts").alias("ranges")))
            pieces = pieces.where("not crowded")
        sharded = pieces.withColumn("shard", F.pmod(F.xxhash64("gram"), F.lit(1 + total["pieces"] // SHARD_PIECES)))
        transformed = sharded.drop("crowded").groupBy("shard").applyInArrow(transform, "gram long, piece long, ranges array<struct<from:long,to:long>>")
        ranges = ranges.unionByName(transformed.where(F.size("ranges") > 0))
    moved = F.transform("ranges", lambda r: F.struct((r["from"] + F.col("at")).alias("from"), (r["to"] + F.col("at")).alias("to")))
    # A set, since equal texts bring the same ranges.
    return wanted.join(stored(ranges, "ranges"), ["gram", "piece"]).groupBy("text_hash").agg(F.flatten(F.collect_set(moved)).alias("starts"))


def text_hash(text: Column) -> Column:
    """128 bits that stand for a text; a null text is empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def remove_repeats(docs: DataFrame, text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """Rows of ``docs`` with a struct ``repeats`` added: n_bytes, n_removed, n_spans and ``kept``, the remaining bytes.

    The struct replaces a column of that name. Cutting at byte positions can split a character, so what remains is binary.
    """

    @F.arrow_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def remove(texts: pa.Array, starts: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(utf8(texts), starts.to_pylist(), strict=True):
            spans: list[list[int]] = []
            for a, b in sorted((r["from"], r["to"] + length - 1) for r in own or ()):
                if spans and a <= spans[-1][1]:
                    spans[-1][1] = max(b, spans[-1][1])
                else:
                    spans.append([a, b])
            edges = [0, *(e for s in spans for e in s), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            out.append({"n_bytes": len(text), "n_removed": len(text) - len(kept), "n_spans": len(spans), "kept": kept})
        return pa.array(out, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    texts = docs.select(text_hash(F.col(text_col)).alias("text_hash"), F.col(text_col).alias("text"), F.lit(1).alias("copies"))
    found = repeated_ranges(texts, run_dir(docs.sparkSession, "repeats"), length).select(F.col("text_hash").alias("__hash"), F.col("starts").alias("__starts")).checkpoint()
    joined = docs.withColumn("__own", text_hash(F.col(text_col))).join(found.hint("shuffle_hash"), F.col("__own") == F.col("__hash"), "left")
    return joined.withColumn("repeats", remove(F.col(text_col), F.col("__starts"))).drop("__own", "__hash", "__starts")
