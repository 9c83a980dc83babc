"""Runs of periodic text: stretches in which the same words come again and again.

A run is a longest stretch of words that repeats with a smallest period q for at least four periods (and
``SHORTEST`` words). Stuck generators, pasted tables and broken pages leave such runs.

Periods are dealt with by octave, from S to 2S - 1 words. In an octave, every 2S-th word is a boundary. A run
is so long that from its first boundary on, the text equals itself one period further for more than a period. A glance at
a few words behind each boundary rules out nearly all texts. The others are exploded into overlapping tiles, as many words
long as the octave needs, and each tile is solved on its own: the Z-function of a boundary, forwards and backwards,
says how far the text around it repeats with each possible period. Tiles see only fragments of a long run. Fragments
meet again by document and period, where those that overlap by a period are one run.

A null or empty text has no runs. Texts of any length work; the longest tiles are a few times as long as the longest period
that seems to occur. Repeated rows are solved each on their own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructType

from statloom.llm.texts import utf8
from statloom.session import run_dir

PERIODS = 4
SHORTEST = 6
#: Boundaries of one tile lie in a stretch of at least so many words.
TILE = 4096
#: Words of several texts that are looked at together.
TOGETHER = 1 << 16
#: Words that are compared at a glance.
GLANCE = 3
RUN = "array<struct<start:long,length:long,period:long>>"


def numbers(words: list[bytes]) -> np.ndarray:
    """Words as numbers, equal for equal words."""
    known: defaultdict[bytes, int] = defaultdict(count().__next__)
    return np.fromiter(map(known.__getitem__, words), np.int32, len(words))


def glances(words: np.ndarray) -> np.ndarray:
    """A number for every ``GLANCE`` neighbouring words."""
    n = max(0, len(words) - GLANCE + 1)
    mixed = np.zeros(n, np.int64)
    for k in range(GLANCE):
        mixed = mixed * 0x9E3779B97F4A7 + words[k : k + n]
    return mixed


def candidates(seen: np.ndarray, octave: int) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries and periods of an octave at which a run may repeat. Boundaries count from the first word."""
    least, step = 1 << octave, 2 << octave
    rows = np.concatenate([seen, np.full(-len(seen) % step, -1)]).reshape(-1, step)
    row, more = np.nonzero(rows[:, least:] == rows[:, :1])
    at, period = row * step, more + least
    # The same words one period further on, at the end of the first period.
    late = at + np.maximum(period - GLANCE + 1, 0)
    inside = late + period < len(seen)
    at, period, late = at[inside], period[inside], late[inside]
    same = seen[late] == seen[late + period]
    return at[same], period[same]


def suspicious(texts: list[bytes]) -> np.ndarray:
    """For each text, whether a run may lie in it. Texts are laid end to end and looked at together, some at a time."""
    out, words, ends, first = np.zeros(len(texts), bool), [], [], 0
    for i, text in enumerate(texts):
        words += text.split()
        words.append(b" %d" % i)  # no word holds a space, so nothing repeats across texts
        ends.append(len(words))
        if len(words) >= TOGETHER or i == len(texts) - 1:
            seen, octave, longest = glances(numbers(words)), 0, max(np.diff(ends, prepend=0))
            while max(PERIODS << octave, SHORTEST) < longest:
                out[first + np.searchsorted(ends, candidates(seen, octave)[0], side="right")] = True
                octave += 1
            words, ends, first = [], [], i + 1
    return out


def tiles(words: np.ndarray) -> Iterator[tuple[int, int, int, np.ndarray]]:
    """(octave, start, lead, words) of all tiles in which a run may lie; ``lead`` words stand before the first boundary."""
    seen, octave = glances(words), 0
    while max(PERIODS << octave, SHORTEST) <= len(words):
        at, _ = candidates(seen, octave)
        step = 2 << octave
        size = max(TILE, 4 * step)
        for first in (np.unique(at // size) * size).tolist():
            lead = min(step, first)
            yield octave, first - lead, lead, words[first - lead : first + size + 3 * step + 1]
        octave += 1


def boundary_z(words: np.ndarray, at: int, period: int) -> tuple[int, int]:
    """How many words from ``at`` on, and how many before it, equal those one period further on."""
    ahead = words[at:-period] != words[at + period :]
    back = words[:at][::-1] != words[period : at + period][::-1]
    return int(ahead.argmax()) if ahead.any() else len(ahead), int(back.argmax()) if back.any() else len(back)


def smallest_period(words: np.ndarray) -> int:
    """The smallest part that ``words`` are whole copies of."""
    period, rest, factor = len(words), len(words), 2
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        while rest % factor == 0:
            rest //= factor
            part = period // factor
            if (words[part:] == words[:-part]).all():
                period = part
        factor += 1
    return period


def fragments(words: np.ndarray, octave: int, lead: int) -> list[tuple[int, int, int]]:
    """(period, start, end) of all stretches of a tile that repeat with a smallest period of the octave."""
    at, period = candidates(glances(words[lead:]), octave)
    at = at + lead
    out = []
    while len(at):
        b, p = int(at[0]), int(period[0])
        ahead, back = boundary_z(words, b, p)
        start, end = b - back, b + p + ahead
        least = p
        if ahead > p:
            least = smallest_period(words[b : b + p])
            if least == p:
                out.append((p, start, end))
        # What lies inside and repeats with a multiple of the smallest period is the same run.
        known = (period % least == 0) & (at >= start) & (at + 2 * period <= end)
        known[0] = True
        at, period = at[~known], period[~known]
    return out


@F.arrow_udf(BooleanType())
def may_repeat(texts: pa.Array) -> pa.Array:
    return pa.array(suspicious(utf8(texts)))


@F.arrow_udf(ArrayType(StructType().add("octave", "integer").add("start", "long").add("lead", "long").add("words", "binary")))
def text_tiles(texts: pa.Array) -> pa.Array:
    out = [[{"octave": o, "start": s, "lead": n, "words": w.tobytes()} for o, s, n, w in tiles(numbers(t.split()))] for t in utf8(texts)]
    return pa.array(out, pa.list_(pa.struct([("octave", pa.int32()), ("start", pa.int64()), ("lead", pa.int64()), ("words", pa.binary())])))


@F.arrow_udf(ArrayType(StructType().add("period", "long").add("start", "long").add("end", "long")))
def tile_fragments(octave: pa.Array, start: pa.Array, lead: pa.Array, words: pa.Array) -> pa.Array:
    rows = zip(octave.to_pylist(), start.to_pylist(), lead.to_pylist(), words.to_pylist(), strict=True)
    out = [[{"period": p, "start": s + a, "end": s + b} for p, a, b in fragments(np.frombuffer(w, np.int32), o, n)] for o, s, n, w in rows]
    return pa.array(out, pa.list_(pa.struct([("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])))


def stitched(found: DataFrame) -> DataFrame:
    """Runs (row, start, length, period) from fragments (row, period, start, end)."""
    along = Window.partitionBy("row", "period").orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True))
    runs = found.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy("row", "period", "run").agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
    return runs.where(F.col("length") >= F.greatest(PERIODS * F.col("period"), F.lit(SHORTEST))).select("row", "start", "length", "period")


def with_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows of ``docs`` with ``runs`` added, an array of (start, length, period) in words, by start, then period. It replaces a column of that name."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "periodic")
    own = [F.col(f"`{c}`") for c in docs.columns if c.lower() != "runs"]
    # Stored with a number for each row, so that fragments find their row again. Few texts get so far.
    suspects = docs.where(may_repeat(text_col)).select(F.struct(*own).alias("doc"), text_tiles(text_col).alias("tiles"))
    suspects.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    suspects = spark.read.parquet(folder)
    # Dealt out, so that the tiles of a very long text are solved by many tasks.
    dealt = suspects.select("row", F.explode("tiles").alias("t")).select("row", "t.*").repartition("row", "octave", "start")
    found = dealt.select("row", F.explode(tile_fragments("octave", "start", "lead", "words")).alias("f")).select("row", "f.*")
    runs = stitched(found).groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))
    none = F.array().cast(RUN)
    by_start = F.array_sort("runs", lambda a, b: F.when(F.struct(a["start"], a["period"]) < F.struct(b["start"], b["period"]), -1).otherwise(1))
    with_some = suspects.drop("tiles").join(runs, "row", "left").select("doc.*", F.coalesce(by_start, none).alias("runs"))
    return docs.where(~may_repeat(text_col)).select(*own, none.alias("runs")).unionByName(with_some)


def collapsed(text: Column, runs: Column) -> Column:
    """The text with one period left of each run, its words joined by single spaces. A null text is empty."""

    @F.arrow_udf("string")
    def collapse(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for t, own in zip(utf8(texts), found.to_pylist(), strict=True):
            words = t.split()
            keep = np.ones(len(words), bool)
            for run in own:
                keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
            out.append(b" ".join(words[i] for i in np.flatnonzero(keep)).decode())
        return pa.array(out, pa.string())

    joined = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return F.when(F.size(runs) == 0, joined).otherwise(collapse(text, runs))
