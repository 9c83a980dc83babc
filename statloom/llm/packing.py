"""Best-two-fit packing of tokenized documents into training sequences.

Every document becomes its token ids and an end id. Documents longer than a sequence are cut into
full pieces (the first piece takes the remainder). Pieces are spread over shards by a hash of
their id; each shard fills one sequence at a time: longest piece first, then the longest that
still fits, and so on. If a gap is left, the smallest piece is replaced with two unpacked ones
that fit the expanded gap more tightly. A shard wastes at most a few partly filled sequences, so
tens of thousands of pieces per shard pack as well as one list would.

A null or empty text is a document of just the end id. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import base64
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SEQUENCE = 1024
END_ID = 2
SHARD_PIECES = 50_000
#: Text of this marker is one token, with the id behind the last ranked one.
SPECIAL = {"<|endoftext|>": 50256}
#: How the vocabulary's byte-pair encoder splits text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECES = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]))


def cut(n_ids: int, size: int = SEQUENCE) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: full ones behind a first piece with the remainder."""
    first = (n_ids - 1) % size + 1
    return [(0, first), *((s, size) for s in range(first, n_ids, size))]


def token_pieces(spark: SparkSession, text: Column, tokenizer: str | None = None, size: int = SEQUENCE, end_id: int = END_ID) -> Column:
    """Array of a text's pieces (piece, start, length, ids_crc32).

    ``tokenizer`` is a folder with ``byte_bpe_50k.tiktoken``, by default the environment's
    ``TOKENIZER_DIR``. The file is read once, where the job is planned, and broadcast (under 1 MB).
    """
    with open(os.path.join(tokenizer or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = spark.sparkContext.broadcast(f.read())
    held = []

    @F.arrow_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long>>")
    def pieces(texts: pa.Array) -> pa.Array:
        if not held:
            held.append(encoder(ranks.value))
        out = []
        for t in texts:
            ids = np.array([*encode(held[0], t.as_py() or ""), end_id], "<u4")
            out.append([{"piece": k, "start": s, "length": n, "ids_crc32": zlib.crc32(ids[s : s + n].tobytes())} for k, (s, n) in enumerate(cut(len(ids), size))])
        return pa.array(out, _PIECES)

    return pieces(text)


def encoder(ranks: bytes):
    """Byte-pair encoder from a rank file's content."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=table, special_tokens=SPECIAL)


def encode(enc, text: str) -> list[int]:
    return enc.encode(text, allowed_special="all")


def best_two_fit(lengths: np.ndarray, size: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, for lengths from 1 to ``size``."""
    order = np.argsort(-lengths, kind="stable")
    ends = np.searchsorted(-lengths[order], -np.arange(size + 1), side="right").tolist()
    left = np.bincount(lengths, minlength=size + 1).tolist()
    # Bit n of ``have`` and bit size - n of ``mirror`` say that a piece of length n is unpacked.
    have = sum(1 << n for n in range(1, size + 1) if left[n])
    mirror = sum(1 << size - n for n in range(1, size + 1) if left[n])
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    number = 0

    def take(n: int, by: int = 1) -> None:
        nonlocal have, mirror
        left[n] -= by
        if left[n] == (0 if by > 0 else 1):
            have ^= 1 << n
            mirror ^= 1 << size - n

    while have:
        packed, gap = [], size
        while fits := have & (2 << gap) - 1:
            n = fits.bit_length() - 1
            take(n)
            packed.append(n)
            gap -= n
        if gap and (two := _two(have, mirror, left, gap + packed[-1], packed[-1], size)):
            take(packed.pop(), -1)
            for n in two:
                take(n)
            packed += two
        at = 0
        for n in packed:
            # Pieces of one length are used from the end of their run, once each.
            ends[n] -= 1
            i = order[ends[n]]
            sequence[i], offset[i] = number, at
            at += n
        number += 1
    return sequence, offset


def _two(have: int, mirror: int, left: list[int], room: int, more_than: int, size: int) -> list[int] | None:
    """Two unpacked lengths with the largest sum in (more_than, room]."""
    for total in range(room, more_than, -1):
        pairs = have & (mirror >> size - total)  # bit n: n and total - n are both unpacked
        if total % 2 == 0 and left[total // 2] < 2:
            pairs &= ~(1 << total // 2)
        if pairs:
            n = pairs.bit_length() - 1
            return [n, total - n]
    return None


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", tokenizer: str | None = None, size: int = SEQUENCE) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    # About four bytes a token; the estimate only sets how many pieces a shard gets.
    total = docs.agg(F.count("*").alias("docs"), F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0)).alias("bytes")).first()
    shards = 1 + (total["docs"] + total["bytes"] // (4 * size)) // SHARD_PIECES
    cut_up = docs.select(F.col(id_col).alias("doc_id"), F.explode(token_pieces(docs.sparkSession, F.col(text_col), tokenizer, size)).alias("p")).select("doc_id", "p.*")
    spread = cut_up.withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece", "length", "ids_crc32"), F.lit(shards)))

    def fill(pieces: pa.Table) -> pa.Table:
        # Sorted, so that a repeated task packs alike.
        pieces = pieces.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        sequence, offset = best_two_fit(pieces["length"].to_numpy(), size)
        base = pieces["shard"][0].as_py() << 40
        return pieces.drop_columns("shard").append_column("sequence_id", pa.array(sequence + base)).append_column("offset", pa.array(offset))

    kind = next(t for c, t in docs.dtypes if c.lower() == id_col.lower())
    return spread.groupBy("shard").applyInArrow(fill, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
