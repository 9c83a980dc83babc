"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = b" \t\n\x0b\x0c\r"


def utf8(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes; a null text is empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def segments(data: bytes, size: int) -> Iterator[bytes]:
    """``data`` in pieces of about ``size`` bytes, cut behind white space so that no word is split.

    A single word longer than ``size`` stays whole.
    """
    start = 0
    while len(data) - start > size:
        cut = max(data.rfind(bytes([c]), start, start + size) for c in SPACE) + 1
        if cut <= start:
            cut = min((i for c in SPACE if (i := data.find(bytes([c]), start + size)) >= 0), default=len(data) - 1) + 1
        yield data[start:cut]
        start = cut
    yield data[start:]
