"""Quality classifier on supervised subword embeddings.

Every word and every run of four bytes is hashed to a learned vector; a word that repeats the one
before has a vector of its own. A document is the average
of its vectors, and a softmax layer turns that into the probability of good quality. The vectors
are trained by stochastic gradient descent in numpy on a bounded sample of labelled documents, each
reduced to a histogram of its features, so training needs the same memory for any corpus.

Scoring is linear in the features once the model is trained: each bucket has one number, and a
document's score comes from their average over its whole text. A null or empty text has no
features and gets the score of the model's bias. Without any labelled document every score is 0.5.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.texts import segments, utf8

BUCKETS = 1 << 14  # for words, and as many for byte runs
SAMPLE = 4000
THRESHOLD = 0.3
BLOCK = 1 << 17
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64."""
    out = np.ones(n, np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


_UP = _powers(0x100000001B3, 1 << 12)


def features(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets and where each word starts; buckets of four-byte runs and where each starts."""
    b = np.frombuffer(data, np.uint8)
    space = (b == 32) | ((b >= 9) & (b <= 13)) | (b == 0)
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]]).view(np.int8)))
    starts, ends = edge[::2], edge[1::2]
    if len(starts):
        inside = np.arange(len(b), dtype=np.int32) - np.repeat(np.concatenate([[0], starts]), np.diff(np.concatenate([[0], starts, [len(b)]]))).astype(np.int32)
        value = np.where(space, np.uint64(0), (b.astype(np.uint64) + np.uint64(1)) * _UP[inside & 4095])
        word = (np.add.reduceat(value, starts) * _ODD >> np.uint64(50)).astype(np.int64)
        word[1:][word[1:] == word[:-1]] = 0  # a word that repeats the one before, whichever it is
    else:
        word = np.zeros(0, np.int64)
    x = b.astype(np.uint32)
    run = x[:-3] | x[1:-2] << np.uint32(8) | x[2:-1] << np.uint32(16) | x[3:] << np.uint32(24)
    at = np.flatnonzero(b[:-3])  # runs that start in a text, not between two
    return word, starts, (run[at] * np.uint32(0x9E3779B1) >> np.uint32(18)).astype(np.int64) + BUCKETS, at


def blocks(texts: list[bytes]):
    """(rows, first byte of each row's part, joined text) in blocks of about BLOCK bytes; NUL bytes separate the parts."""
    rows, parts, held = [], [], 0
    for row, text in enumerate(texts):
        for part in segments(text, BLOCK) if len(text) > BLOCK else [text]:
            rows.append(row)
            parts.append(part)
            held += len(part) + 4
            if held >= BLOCK:
                yield _joined(rows, parts)
                rows, parts, held = [], [], 0
    if rows:
        yield _joined(rows, parts)


def _joined(rows: list[int], parts: list[bytes]):
    starts = np.cumsum([0, *(len(p) + 4 for p in parts)])
    return np.array(rows), starts, b"\0\0\0\0".join(parts) + b"\0\0\0\0"


def _sums(value: np.ndarray, at: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the values between consecutive starts."""
    total = np.concatenate([[0.0], np.cumsum(value, dtype=np.float64)])
    edge = np.searchsorted(at, starts)
    return np.diff(total[edge]), np.diff(edge)


@dataclass
class QualityModel:
    """Per bucket, what a feature adds to the log-odds of good quality; and the bias."""

    weight: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Probability, from 0 to 1, that a text is of good quality."""
        weight, bias = self.weight.astype(np.float32), self.bias

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            total, n = np.zeros(len(texts)), np.zeros(len(texts))
            for rows, starts, data in blocks(utf8(texts)):
                word, word_at, run, run_at = features(data)
                for bucket, at in ((word, word_at), (run, run_at)):
                    s, k = _sums(weight[bucket], at, starts)
                    np.add.at(total, rows, s)
                    np.add.at(n, rows, k)
            return pa.array(1 / (1 + np.exp(-np.clip(bias + total / np.maximum(n, 1), -30, 30))))

        return probability(text)


def histogram(text: Column) -> Column:
    """A text's features as struct (bucket array, count array): at most 2 * BUCKETS entries."""

    @F.arrow_udf("bucket array<int>, n array<int>")
    def count(texts: pa.Array) -> pa.Array:
        buckets, counts = [], []
        for text in utf8(texts):
            n = np.zeros(2 * BUCKETS, np.int64)
            for _, _, data in blocks([text]):
                word, _, run, _ = features(data)
                n += np.bincount(word, minlength=len(n)) + np.bincount(run, minlength=len(n))
            buckets.append(np.flatnonzero(n).astype(np.int32))
            counts.append(n[buckets[-1]].astype(np.int32))
        return pa.StructArray.from_arrays([pa.array(buckets, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int32()))], ["bucket", "n"])

    return count(text)


def train(docs: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, width: int = 16, epochs: int = 10, batch: int = 32, rate: float = 2.0, seed: int = 7) -> QualityModel:
    """Fit vectors and softmax layer on feature histograms by stochastic gradient descent."""
    if not len(docs):
        return QualityModel(np.zeros(2 * BUCKETS), 0.0)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / width, 1 / width, (2 * BUCKETS, width)).astype(np.float32)
    layer, bias = rng.normal(0, 0.1, (width, 2)).astype(np.float32), np.zeros(2, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(len(docs))
        for i in range(0, len(order), batch):
            own = order[i : i + batch]
            share = np.zeros((len(own), 2 * BUCKETS), np.float32)
            for row, k in enumerate(own):
                share[row, docs[k][0]] = docs[k][1] / max(1, docs[k][1].sum())
            mean = share @ vectors
            logit = mean @ layer + bias
            p = np.exp(logit - logit.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            p[np.arange(len(own)), labels[own]] -= 1
            back = p @ layer.T
            layer -= step / len(own) * (mean.T @ p)
            bias -= step / len(own) * p.sum(axis=0)
            vectors -= share.T @ (step * back)
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = SAMPLE) -> QualityModel:
    """Train on at most ``sample`` labelled documents, chosen by a hash of their id.

    Labels are 0 or 1; rows of ``labels`` without an id or label are left out. Contradicting labels of one id are averaged and rounded.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).alias("__id")).agg(F.round(F.avg(label_col)).cast("int").alias("__label"))
    chosen = known.orderBy(F.xxhash64("__id"), "__id").limit(sample)
    rows = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("__id")).select("__id", "__label", histogram(F.col(text_col)).alias("h"))
    found = rows.select("__id", "__label", "h.bucket", "h.n").toArrow().sort_by("__id")
    bucket, n = (_lists(found[c]) for c in ("bucket", "n"))
    return train(list(zip(bucket, n, strict=True)), found["__label"].to_numpy())


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    """The list column's rows as numpy arrays."""
    lengths = pc.list_value_length(column).to_numpy()
    return np.split(pc.list_flatten(column).to_numpy(), np.cumsum(lengths)[:-1]) if len(lengths) else []
