"""Find personal data in texts, disguised or not, and report where it stands in the source.

E-mail addresses, IPv4 addresses, card numbers and phone numbers are found as written. Then small
transducers rewrite disguises (look-alike characters, spelled digits, "at" and "dot") into plain
characters while noting which source characters each one came from; the same detectors read the
rewritten text, and what they find there is mapped back to the source.

A null or empty text has no personal data. Positions count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# Letters of other scripts that look like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕԁһӏАВЕКМНОРСТХІЈЅοναρΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdhlABEKMHOPCTXIJSovapABEZHIKMNOPTYX", strict=True))
# Full-width forms of the printable ASCII characters.
LOOKALIKES |= {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)} | {"﹫": "@", "․": ".", "。": "."}
LOOKALIKE = re.compile(f"[{re.escape(''.join(LOOKALIKES))}]")
SPELLED = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_WORD = "|".join(SPELLED)
_BRACKET = r"\s?[\[({{<]\s?{}\s?[\])}}>]\s?"
#: Spelled and written digits in a row, maybe with "plus" before and "dot" between them; the detectors tell which are numbers.
DIGIT_RUN = re.compile(rf"\b(?:plus[ -]++)?(?:(?:{_WORD})\b|[0-9]++)(?:(?:[ -]+dot[ -]+|{_BRACKET.format('dot')}|[ ().-]++)(?:(?:{_WORD})\b|[0-9]++))+", re.I)
RUN_TOKEN = re.compile(r"[a-z]+|[0-9]+", re.I)
SIGNS = {"plus": "+", "dot": "."}
BRACKETED = re.compile(_BRACKET.format("(at|dot)"), re.I)
_TOP = "com|org|net|edu|gov|info|io|ai|dev|app|eu|uk|de|fr|es|it|nl|ch|at|us|ca"
#: "name at host dot com": plain words count only in this whole form, with a common top-level domain.
PLAIN = re.compile(rf"(?<=[A-Za-z0-9])( at )[A-Za-z0-9-]+((?: dot [A-Za-z0-9-]+)*? dot (?:{_TOP}))\b", re.I)
DOT = re.compile(r" dot ", re.I)
_LABEL = "[A-Za-z0-9-]++"
#: Behind "name@host" a plain "dot" needs no known domain, unless the host is already complete without it.
BEHIND_AT = re.compile(rf"(?<=[A-Za-z0-9._%+-])(?:@|{_BRACKET.format('at')}){_LABEL}((?: dot {_LABEL})+|(?:(?:\.| dot |{_BRACKET.format('dot')}){_LABEL})+ dot (?:{_TOP})\b)", re.I)


def emails(text: str) -> Iterator[Span]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at + 1)):
            yield start, domain.end()
            free = domain.end()
        # An address may follow at once, but one "@" is never part of two.
        at = text.find("@", max(at + 1, free))


def ips(text: str) -> Iterator[Span]:
    for run in DOTTED.finditer(text):
        parts = [m.span() for m in re.finditer(r"[0-9]+", run[0])] if "." in run[0] else []
        for i in range(0, len(parts) - 3, 4):
            if all(b - a < 4300 and int(run[0][a:b]) <= 255 for a, b in parts[i : i + 4]):
                yield run.start() + parts[i][0], run.start() + parts[i + 3][1]


def cards(text: str) -> Iterator[Span]:
    for m in CARD.finditer(text):
        digits = [int(c) for c in m[0] if c not in " -"] if 13 <= m.end() - m.start() <= 37 else []
        if 13 <= len(digits) <= 19 and (sum(digits[-1::-2]) + sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])) % 10 == 0:
            yield m.span()


def phones(text: str) -> Iterator[Span]:
    for m in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield m.span()


def detect(text: str) -> dict[str, list[Span]]:
    """Spans of each kind, leftmost first and without overlap within a kind."""
    digits = DIGIT.search(text) is not None
    return {
        "email": list(emails(text)),
        "ip": list(ips(text)) if digits else [],
        "card": list(cards(text)) if digits else [],
        "phone": list(phones(text)) if digits and "+" in text else [],
    }


def spelled(text: str, run: Span) -> Iterator[tuple[int, int, str]]:
    """Rewrites a run of digits: words become characters, and what stands between them goes."""
    tokens = [(*m.span(), m[0].lower()) for m in RUN_TOKEN.finditer(text, *run)]
    if not any(word in SPELLED or word == "dot" for _, _, word in tokens):
        return
    for (start, end, word), (after, _, following) in zip(tokens, [*tokens[1:], (run[1], 0, "")], strict=True):
        if plain := (SPELLED | SIGNS).get(word):
            yield start, end, plain
        written = word.isdigit() + following.isdigit()
        if following and written < 2 and not text[end:after].strip(" -"):
            # A written number and a spelled one beside it stay two, as "two 10.0.0.1" is not 210.0.0.1.
            yield end, after, " " if written and not {word, following} & SIGNS.keys() else ""


def disguises(text: str) -> list[tuple[int, int, str]]:
    """(start, end, plain character) of each disguised character; an empty character drops the source."""
    found = []
    if not text.isascii():
        found += [(m.start(), m.end(), LOOKALIKES[m[0]]) for m in LOOKALIKE.finditer(text)]
        # One character for one, so the places stay; the words below may be disguised themselves.
        text = LOOKALIKE.sub(lambda m: LOOKALIKES[m[0]], text) if found else text
    folded = text.lower()
    if "dot" in folded or any(w in folded for w in SPELLED):
        for run in DIGIT_RUN.finditer(text):
            found += spelled(text, run.span())
    if "at" in folded or "dot" in folded:
        found += [(*m.span(), "@" if m[1].lower() == "at" else ".") for m in BRACKETED.finditer(text)]
    if " dot " in folded:
        for m in PLAIN.finditer(text):
            found += [(*m.span(1), "@"), *((*d.span(), ".") for d in DOT.finditer(text, *m.span(2)))]
        for m in BEHIND_AT.finditer(text):
            found += [(*d.span(), ".") for d in DOT.finditer(text, *m.span(1))]
    # Of two that start together, the longer holds the other.
    return sorted(found, key=lambda f: (f[0], -f[1]))


def rewrite(text: str) -> tuple[str, list[int], list[Span]] | None:
    """The plain text, where each of its pieces starts and the source span of each piece; None without disguises."""
    out, starts, sources, size, at = [], [], [], 0, 0
    for start, end, plain in disguises(text):
        if start < at:
            continue
        for piece, source in ((text[at:start], (at, start)), (plain, (start, end))):
            if piece:
                out.append(piece)
                starts.append(size)
                sources.append(source)
                size += len(piece)
        at = end
    if not at:
        return None
    return "".join(out) + text[at:], [*starts, size], [*sources, (at, len(text))]


def find(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) by kind as listed, then start."""
    plain = detect(text)
    found = {(k, a, b): False for k in KINDS for a, b in plain[k]}
    if changed := rewrite(text):
        new, starts, sources = changed
        for kind, spans in detect(new).items():
            for a, b in spans:
                first, last = bisect_right(starts, a) - 1, bisect_right(starts, b - 1) - 1
                # A piece is either source text, character by character, or one rewritten character.
                start = sources[first][0] + a - starts[first]
                end = sources[last][0] + b - starts[last]
                if last + 1 < len(starts) and starts[last + 1] - starts[last] == 1:
                    end = sources[last][1]
                found.setdefault((kind, start, end), True)
    return sorted(((k, a, b, d) for (k, a, b), d in found.items()), key=lambda s: (KINDS.index(s[0]), s[1:]))


def personal_data(text: Column) -> Column:
    """Array of (kind, start, end, disguised) in a text."""

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,disguised:boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        found = [[dict(zip(("kind", "start", "end", "disguised"), s, strict=True)) for s in find(t.as_py() or "")] for t in texts]
        return pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])))

    return spans(text)


def redact(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    out, at = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]
