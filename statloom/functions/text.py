"""Tokenizers as Spark column expressions.

Three ways of cutting text, each used by a different family of jobs:

* ``whitespace_tokens``: lower-case, split on runs of white space, keep punctuation
  attached ("fox," stays one word). White space is every character Python's
  ``str.isspace`` accepts.
* ``review_tokens``: lower-case, then left-to-right matches of ``TOKEN``: single
  punctuation marks, or ASCII words with an optional leading ``#``/``@`` and an optional
  short contraction. Non-ASCII letters split words.
* ``letters``: lower-case, then every character of the Unicode letter category.

Lower-casing is Spark's ``lower``, the full Unicode default case mapping (so "İ" becomes
"i" plus a combining dot, and a final capital sigma becomes "ς").
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.isspace() accepts: tab, line feed, vertical tab, form feed,
# carriage return, the information separators U+001C to U+001F, space, next line,
# no-break space, ogham space mark, U+2000 to U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
WHITESPACE = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
)

# Review tokenizer: one of the six punctuation marks . , ! ? ; " or an ASCII word of
# letters, digits, '_' and '-', optionally led by '#' or '@' and followed by an
# apostrophe and one to three letters.
TOKEN = r"""[.,!?;"]|[#@]?[a-z0-9_-]+(?:'[a-z]{1,3})?"""

# One character of the Unicode letter category (Lu, Ll, Lt, Lm, Lo).
LETTER = r"\p{L}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(text: Column | str) -> Column:
    """Lower-cased words split on runs of white space, empty pieces dropped."""
    pieces = F.split(F.lower(_col(text)), WHITESPACE, -1)
    return F.filter(pieces, lambda w: w != F.lit(""))


def review_tokens(text: Column | str) -> Column:
    """Lower-cased review tokens, left to right, non-overlapping."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN), 0)


def letters(text: Column | str) -> Column:
    """Lower-cased letters of the text, one array element per letter."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(LETTER), 0)


def substring_count(text: Column | str, word: Column | str) -> Column:
    """Non-overlapping left-to-right occurrences of ``word`` in ``text`` (like str.count).

    Works on UTF-8 byte lengths, which is exact because removing whole occurrences of a
    string removes whole byte sequences. Empty ``word`` gives NULL.
    """
    t, w = _col(text), _col(word)
    removed = F.octet_length(t) - F.octet_length(F.replace(t, w, F.lit("")))
    return F.when(F.octet_length(w) > 0, (removed / F.octet_length(w)).cast("int"))


def _bind(value: Column, body) -> Column:
    """``body(v)`` with ``v`` evaluated once: a lambda variable, not a copied expression.

    Spark re-evaluates an expression each time a lambda body mentions it, so an array used
    inside ``transform`` or ``filter`` is bound to a variable first.
    """
    return F.get(F.transform(F.array(value), body), 0)


def value_counts(values: Column | str, name: str = "value") -> Column:
    """Each distinct element of an array with its number of occurrences.

    Returns ``array<struct<name, count int>>`` in sorted element order; an empty array gives
    an empty array, NULL gives NULL. The array is sorted once and every run of equal
    elements is measured from its start position to the next one, all inside the row
    (O(n log n) per array), so counting the words of one text needs no shuffle.
    """

    def runs(s: Column) -> Column:
        n = F.size(s)
        positions = F.sequence(F.lit(0), F.greatest(n - F.lit(1), F.lit(0)))
        starts = F.filter(
            positions, lambda p: (p < n) & ((p == F.lit(0)) | (F.get(s, p) != F.get(s, p - F.lit(1))))
        )
        return _bind(
            starts,
            lambda st: F.transform(
                st,
                lambda p, k: F.struct(
                    F.get(s, p).alias(name),
                    (F.coalesce(F.get(st, k + F.lit(1)), n) - p).cast("int").alias("count"),
                ),
            ),
        )

    return F.when(_col(values).isNotNull(), _bind(F.array_sort(_col(values)), runs))
