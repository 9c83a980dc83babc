"""Benchmark decontamination: find test passages in training texts and remove them.

Words are runs of letters and digits without case (A-Z); every other ASCII character separates
them, and characters beyond ASCII are part of a word. A window is ``size`` consecutive words of a
test item; a shorter item is one window. The windows travel to every task as a broadcast hash set.
Larger test suites are worked off in blocks of a bounded number of words, each its own broadcast.

Null and empty texts have no words. Items without words are ignored; items that share an id count once.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.llm.texts import utf8

WINDOW = 10
#: Words of test items in one broadcast, about 200 bytes each.
BLOCK_WORDS = 500_000
SCAN = "n_words long, spans array<struct<first:long,last:long>>, items array<string>"
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_FOLD = bytes(c if 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A or c >= 0x80 else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLD).split()


class Windows:
    """Hash set of the word windows of some test items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], size: int = WINDOW):
        self.ids: dict[bytes, int] = {}
        self.items: dict[int, dict[bytes, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, words in items:
            ids = np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in words], np.int32)
            n = min(size, len(ids))
            for i in range(len(ids) - n + 1 if n else 0):
                self.items[n][ids[i : i + n].tobytes()].add(item)
        self.items = {n: dict(v) for n, v in self.items.items()}

    def find(self, words: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """(first word, word after the last, items) of every window that occurs."""
        get = self.ids.get
        ids = np.array([get(w, 0) for w in words], np.int32)
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        for n, windows in self.items.items():
            if len(ids) >= n:
                for i in np.flatnonzero(known[n:] - known[:-n] == n).tolist():
                    if found := windows.get(ids[i : i + n].tobytes()):
                        yield i, i + n, found


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, list[bytes]]]]:
    block, held = [], 0
    for r in items.where(F.col(text_col).isNotNull()).select(F.col(id_col).cast("string"), F.col(text_col)).toLocalIterator():
        words = words_of(r[1].encode())
        if block and held + len(words) > BLOCK_WORDS:
            yield block
            block, held = [], 0
        block.append((r[0] or "", words))
        held += len(words)
    yield block


def scan(text: Column, items: DataFrame, id_col: str = "item_id", text_col: str = "text", size: int = WINDOW) -> Column:
    """Struct (n_words, spans, items): the text's words, the spans of words hit, and the items found."""
    found = None
    for block in _blocks(items, id_col, text_col):
        windows = items.sparkSession.sparkContext.broadcast(block)
        found = _scan_block(windows, size)(text, found if found is not None else F.lit(None).cast(f"struct<{SCAN}>"))
    return found


def _scan_block(block, size: int):
    held: list[Windows] = []

    @F.arrow_udf(SCAN)
    def find(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        if not held:
            held.append(Windows(block.value, size))
        out = []
        for text, before in zip(utf8(texts), earlier.to_pylist(), strict=True):
            words = words_of(text)
            spans = [(s["first"], s["last"]) for s in before["spans"]] if before else []
            items = set(before["items"]) if before else set()
            for first, last, own in held[0].find(words):
                spans.append((first, last))
                items |= own
            out.append({"n_words": len(words), "spans": [{"first": a, "last": b} for a, b in merged(spans)], "items": sorted(items)})
        span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))]))

    return find


def n_hit(spans: Column) -> Column:
    """Number of words inside the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])


def remove_documents(docs: DataFrame, items: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` in which no window of the test items occurs, with the same columns."""
    return docs.where(F.size(scan(F.col(text_col), items, **options)["spans"]) == 0)


def remove_spans(text: Column, spans: Column) -> Column:
    """The text without the spans of words that :func:`scan` found."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for t, own in zip(utf8(texts), spans.to_pylist(), strict=True):
            if own:
                at = [m.span() for m in WORD.finditer(t.lower())]
                for s in reversed(own):
                    t = t[: at[s["first"]][0]] + t[at[s["last"] - 1][1] :]
            out.append(t)
        return pa.array(out, pa.binary()).cast(pa.string())

    return cut(text, spans)
