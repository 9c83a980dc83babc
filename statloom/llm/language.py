"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A run of three letters is the product of their
vectors, each shifted by its place; a text is the sum over its runs, and a language the sum over
its texts. A text gets the language whose vector has the largest cosine with its own.

Profiles are learned from a bounded number of documents of each language, however rare it is; every document is
compared as a whole. Equal texts get equal results. Of rows that share an id, all are learned from.
A text that is null or has no letter is ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
WIDTH = 512
#: Documents of each language that are learned from.
SAMPLE = 1000
BLOCK = 1 << 17
LETTERS = 64
_BEYOND = 0x33480  # no letters are defined from here on


@cache
def letter_table() -> np.ndarray:
    """Letter number by code point: 1 to 26 for a to z, 27 to 63 shared by all others, 0 for no letter."""
    table = np.zeros(_BEYOND + 1, np.int64)
    for c in range(_BEYOND):
        if (char := chr(c)).isalpha():
            low = ord(char.lower()[0])
            table[c] = low - 96 if 97 <= low <= 122 else 27 + low % (LETTERS - 27)
    return table


@cache
def letter_vectors() -> list[np.ndarray]:
    """The letters' vectors for each of the three places."""
    vectors = np.random.default_rng(11).choice(np.array([-1, 1], np.int8), (LETTERS, WIDTH))
    return [np.roll(vectors, place, axis=1) for place in range(3)]


def run_vectors(runs: np.ndarray) -> np.ndarray:
    """The bound vectors of runs, numbered by their three letters."""
    first, second, third = letter_vectors()
    return first[runs // LETTERS**2] * second[runs // LETTERS % LETTERS] * third[runs % LETTERS]


def bundle(runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted sum of the runs' vectors, a few thousand at a time."""
    out = np.zeros(WIDTH)
    for i in range(0, len(runs), 4096):
        out += weights[i : i + 4096].astype(np.float32) @ run_vectors(runs[i : i + 4096]).astype(np.float32)
    return out


def runs_in(parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Part and number of every run of three in the parts; a word's edge counts as a letter beside it."""
    points = np.frombuffer("".join(f" {p} " for p in parts).encode("utf-32-le", "surrogatepass"), "<u4")
    letter = letter_table()[np.minimum(points, _BEYOND)]
    part = np.repeat(np.arange(len(parts)), [len(p) + 2 for p in parts])
    runs = (letter[:-2] * LETTERS + letter[1:-1]) * LETTERS + letter[2:]
    inner = letter[1:-1] > 0
    return part[1:-1][inner], runs[inner]


def histograms(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, run, count) arrays that cover all texts with letters, sorted by text; each text is in one of them."""
    rows, held = [], 0
    for row, text in enumerate(texts):
        if len(text) > BLOCK:
            total = np.zeros(LETTERS**3, np.int64)
            for start in range(0, len(text), BLOCK):
                total += np.bincount(runs_in([text[start : start + BLOCK]])[1], minlength=len(total))
            runs = np.flatnonzero(total)
            yield np.full(len(runs), row), runs, total[runs]
        else:
            rows.append(row)
            held += len(text)
        if rows and (held >= BLOCK or row == len(texts) - 1):
            part, runs = runs_in([texts[r] for r in rows])
            both, n = np.unique(part * LETTERS**3 + runs, return_counts=True)
            yield np.array(rows)[both // LETTERS**3], both % LETTERS**3, n
            rows, held = [], 0


@dataclass
class Profiles:
    """Languages, in order, and each one's vector of length 1 as a column."""

    languages: list[str]
    vectors: np.ndarray

    def identify(self, text: Column) -> Column:
        """Struct (lang, score): the closest language and its cosine, from 0 to 1. Of equally close ones the first in order counts."""
        languages, vectors = [*self.languages, UNKNOWN], self.vectors

        @F.arrow_udf("lang string, score double")
        def closest(texts: pa.Array) -> pa.Array:
            best, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
            for row, run, n in histograms([t or "" for t in texts.to_pylist()]) if vectors.size else ():
                edges = [*np.flatnonzero(np.diff(row, prepend=-1)), len(row)]
                for a, b in zip(edges, edges[1:]):
                    own = bundle(run[a:b], n[a:b])
                    cosine = own @ vectors / max(np.linalg.norm(own), 1e-9)
                    best[row[a]], score[row[a]] = languages[cosine.argmax()], np.clip(cosine.max(), 0, 1)
            return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score)], ["lang", "score"])

        return closest(text)


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE) -> Profiles:
    """Profiles from at most ``sample`` documents of each language, chosen by a hash of their id."""
    known = docs.where(F.col(lang_col).isNotNull() & F.col(id_col).isNotNull())
    ids = known.select(F.col(id_col).alias("__id"), F.col(lang_col).alias("__lang")).distinct()
    # Of a frequent language only the ids with small hashes are ranked, some times as many as are wanted.
    size = F.broadcast(known.groupBy(F.col(lang_col).alias("__lang")).count())
    place = F.pmod(F.xxhash64("__id"), F.lit(1 << 40))
    near = ids.join(size, "__lang").where(place * F.col("count") <= F.lit(float(4 * sample << 40)))
    order = Window.partitionBy("__lang").orderBy(place, "__id")
    # At most ``sample`` ids of each language, which fit wherever the languages' profiles do.
    chosen = F.broadcast(near.withColumn("__n", F.row_number().over(order)).where(F.col("__n") <= sample).select("__id", "__lang"))

    @F.arrow_udf("array<struct<run:int,share:double>>")
    def runs(texts: pa.Array) -> pa.Array:
        out = [[] for _ in range(len(texts))]
        for row, run, n in histograms([t or "" for t in texts.to_pylist()]):
            length = np.sqrt(np.bincount(row, n.astype(np.float64) ** 2))
            for r, x, share in zip(row.tolist(), run.tolist(), (n / length[row]).tolist(), strict=True):
                out[r].append({"run": x, "share": share})
        return pa.array(out, pa.list_(pa.struct([("run", pa.int32()), ("share", pa.float64())])))

    texts = known.join(chosen, (F.col(id_col) == F.col("__id")) & (F.col(lang_col) == F.col("__lang"))).select(F.col(lang_col).alias("lang"), F.explode(runs(F.col(text_col))).alias("r"))
    found = texts.groupBy("lang", "r.run").agg(F.sum("r.share").alias("share")).toArrow().sort_by([("lang", "ascending"), ("run", "ascending")])
    languages = sorted(set(found["lang"].to_pylist()))
    vectors = np.zeros((WIDTH, len(languages)))
    for k, language in enumerate(languages):
        own = found.filter(pc.equal(found["lang"], language))
        vector = bundle(own["run"].to_numpy(), own["share"].to_numpy())
        vectors[:, k] = vector / max(np.linalg.norm(vector), 1e-9)
    return Profiles(languages, vectors)
