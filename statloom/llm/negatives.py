"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives.

A score is the inner product of two vectors in whole numbers (components times ``SCALE``, rounded down), so
that ties are exact. An anchor's positives are the best other rows of its label; a positive's negatives are the
best rows of other labels whose score lies in a band below the positive's.

Most rows are ruled out without a full score. For each segment of a vector its mean and its deviation (the
length of what is left without the mean) are stored, for one segment, for 4 and for 16. The product of two means,
times the segment's width, plus or minus the product of the deviations bounds the segment's share of the score. Whole
vectors are tried first, then what remains with finer segments; only the rest is scored.

Anchors are worked off in blocks of bounded size against all rows. Every task keeps the best rows that it has
seen for each anchor, which also raises the bound that later rows must reach; the tasks' bests are then merged.

Rows with a null id, label, vector or component, or with an infinite component or NaN, take no part. A shorter vector
is filled up with zeros. Equal scores go by id. Repeated rows are rows of their own, but never an anchor's own partners;
of anchors with one id the one with the smallest label and vector counts. A table without anchors gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statloom.session import run_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative's score lies between these percentages of the positive's.
BAND = (50, 95)
#: Numbers of segments, coarse to fine.
LEVELS = (1, 4, 16)
BLOCK = 8192
#: Rows that are scored at a time.
STEP = 512
TOP = (1 << 63) - 1
FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def summaries(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Per level and row: the means of its segments, times the root of their width, and their deviations."""
    out = []
    for n in LEVELS:
        parts = vectors.reshape(len(vectors), n, -1)
        mean = parts.mean(axis=2)
        out.append((mean * np.sqrt(parts.shape[2]), np.linalg.norm(parts - mean[:, :, None], axis=2)))
    return out


def best(k: int, slot: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> np.ndarray:
    """Indices of the first ``k`` of each slot, by falling score, then id."""
    order = np.lexsort((row_id, -score, slot))
    ranked = slot[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


class Search:
    """The best ``k`` rows seen so far for every anchor and band of scores."""

    def __init__(self, anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, same_label: bool, k: int):
        self.anchors, self.low, self.high, self.same_label, self.k = anchors, low.copy(), high, same_label, k
        self.summaries = summaries(anchors["vector"])
        self.slot, self.score, self.row_id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, row_id: np.ndarray, label: np.ndarray, vector: np.ndarray, stored: list[tuple[np.ndarray, np.ndarray]]) -> None:
        a, r = np.arange(len(self.low)), np.arange(len(row_id))
        least, most = self.low.min(axis=1), self.high.max(axis=1)
        for (a_mean, a_rest), (r_mean, r_rest) in zip(self.summaries, stored, strict=True):
            middle, spread = a_mean[a] @ r_mean[r].T, a_rest[a] @ r_rest[r].T + 0.5  # whole scores: half a point covers rounding
            possible = (middle + spread >= least[a, None]) & (middle - spread <= most[a, None])
            possible &= (self.anchors["label"][a, None] == label[r]) == self.same_label
            a, r = a[possible.any(axis=1)], r[possible.any(axis=0)]
            if not len(a):
                return
        mine, theirs = self.anchors["vector"][a], vector[r]
        # Whole numbers are exact in floating point up to 2^53.
        small = np.linalg.norm(mine, axis=1).max() * np.linalg.norm(theirs, axis=1).max() < 1 << 52
        score = mine @ theirs.T if small else mine.astype(np.int64) @ theirs.astype(np.int64).T
        allowed = ((self.anchors["label"][a, None] == label[r]) == self.same_label) & (self.anchors["id"][a, None] != row_id[r])
        bands = self.low.shape[1]
        for band in range(bands):
            i, j = np.nonzero(allowed & (score >= self.low[a, band, None]) & (score <= self.high[a, band, None]))
            self.slot = np.concatenate([self.slot, a[i] * bands + band])
            self.score = np.concatenate([self.score, score[i, j].astype(np.int64)])
            self.row_id = np.concatenate([self.row_id, row_id[r[j]]])
        keep = best(self.k, self.slot, self.score, self.row_id)
        self.slot, self.score, self.row_id = self.slot[keep], self.score[keep], self.row_id[keep]
        # A full slot only takes rows at least as good as its last one.
        slots, first, n = np.unique(self.slot, return_index=True, return_counts=True)
        full = n == self.k
        self.low.reshape(-1)[slots[full]] = self.score[(first + n - 1)[full]]


def matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of one length as rows."""
    flat = (lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists).flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lists), -1) if len(lists) else np.zeros((0, max(LEVELS)))


def prepared(vectors: DataFrame, id_col: str, label_col: str, vector_col: str, anchor: str) -> DataFrame:
    """Stored rows (id, label, is_anchor, vector, means, rests) of all that take part: whole numbers and segment summaries."""

    @F.arrow_udf("vector array<double>, means array<double>, rests array<double>")
    def summarize(vector: pa.Array) -> pa.Array:
        values = matrix(vector)
        levels = summaries(values)
        columns = [values, *(np.concatenate(x, axis=1) for x in zip(*levels, strict=True))]
        lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(c) + 1, dtype=np.int32) * c.shape[1]), pa.array(c.ravel())) for c in columns]
        return pa.StructArray.from_arrays(lists, ["vector", "means", "rests"])

    x = F.col("vector")
    sound = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"), F.expr(anchor).alias("is_anchor"))
    sound = sound.where(F.col("id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf"))))
    width = sound.agg(F.max(F.size("vector"))).first()[0] or 1
    width += -width % max(LEVELS)
    whole = F.transform(x, lambda v: F.floor(v * SCALE).cast("double"))
    padded = F.concat(whole, F.array_repeat(F.lit(0.0), F.lit(width) - F.size(x)))
    # Labels are compared as numbers, whatever their type.
    known = sound.select("id", F.xxhash64("label").alias("label"), F.coalesce("is_anchor", F.lit(False)).alias("is_anchor"), summarize(padded).alias("v"))
    folder = run_dir(vectors.sparkSession, "negatives")
    known.select("id", "label", "is_anchor", "v.*").write.parquet(f"{folder}/vectors")
    return vectors.sparkSession.read.parquet(f"{folder}/vectors")


def search(rows: DataFrame, anchors: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> DataFrame:
    """(slot, score, id, rank) of the best ``k`` rows per slot; anchor i has the slots from i times the number of bands."""
    shared = rows.sparkSession.sparkContext.broadcast((anchors, low, high))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, edges = Search(*shared.value, same_label, k), np.cumsum(LEVELS)[:-1]
        for batch in batches:
            for at in range(0, len(batch), STEP):
                part = batch[at : at + STEP]
                stored = list(zip(*(np.split(matrix(part[c]), edges, axis=1) for c in ("means", "rests")), strict=True))
                found.add(part["id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"]), stored)
        yield pa.RecordBatch.from_arrays([pa.array(found.slot), pa.array(found.score), pa.array(found.row_id)], ["slot", "score", "id"])

    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(scan, "slot long, score long, id long").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchor: str, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding", positives: int = POSITIVES, negatives: int = NEGATIVES, band: tuple[int, int] = BAND) -> DataFrame:
    """Per anchor (a row for which the SQL condition ``anchor`` holds) and positive, its hard negatives: anchor_id, positive_id, rank, negative_id, positive_score, negative_score."""
    spark = vectors.sparkSession
    rows = prepared(vectors, id_col, label_col, vector_col, anchor)
    chosen = rows.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("a")).select("id", "a.*")
    blocks = -(-rows.where("is_anchor").count() // BLOCK)
    folder = run_dir(spark, "negatives")
    for block in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow()
        anchors = {"id": part["id"].to_numpy(), "label": part["label"].to_numpy(), "vector": matrix(part["vector"])}
        n = len(part)
        near = search(rows, anchors, np.full((n, 1), -TOP), np.full((n, 1), TOP), True, positives).toArrow()
        slot, score = near["slot"].to_numpy() * positives + near["rank"].to_numpy() - 1, near["score"].to_numpy()
        # Places without a positive keep a band that no score lies in.
        low, high = np.full(n * positives, TOP), np.full(n * positives, -TOP)
        low[slot], high[slot] = -(-band[0] * score // 100), band[1] * score // 100
        pairs = pa.table({"slot": slot, "anchor_id": anchors["id"][slot // positives], "positive_id": near["id"], "positive_score": score})
        found = search(rows, anchors, low.reshape(n, -1), high.reshape(n, -1), False, negatives).join(spark.createDataFrame(pairs), "slot")
        found.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")).write.parquet(f"{folder}/{block}")
    return spark.read.schema(FOUND).parquet(*(f"{folder}/{block}" for block in range(blocks))) if blocks else spark.createDataFrame([], FOUND)
