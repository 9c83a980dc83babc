"""Quality rules: repetition counts, and divergence from what texts of a language look like.

Each language has a reference: the shares of character classes in its texts, and the shares of its
commonest words. A text's own shares are compared with every reference by the Jensen-Shannon
distance (0: alike, 1: nothing in common), the mean of both distances counts, and the closest
reference decides. Texts too short for stable shares are not judged by distance.

All of it is DataFrame functions. References are counted over all documents: a bounded frequency
sketch names the words that may be the commonest, and a second pass counts those exactly, so that
references do not depend on how the rows are split. A null or
empty text has no words and fails the base rule. Documents without a language are judged, but add
nothing to the references.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[ \t\n\x0B\f\r]+"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
#: Shares of fewer words are too unstable to judge a text, or to be a language's reference.
GUARD_WORDS = 50
REFERENCE_WORDS = 10_000
#: More references than this are gone through as data, since a plan with an expression for each would be too large.
UNROLLED = 16
COMMON_WORDS = 20
#: Words that the sketch names per language. Its error is below 0.1 % of the words, so the commonest are among them.
LIKELY_WORDS = 60
MAX_DISTANCE = 0.265

# Character classes besides white space; everything else counts as lower-case letters.
CLASSES = {"upper": r"\p{Lu}+", "symbol": r"[#*$%&|<>]+", "mark": r"[0-9\p{P}&&[^#*$%&|<>]]+"}


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words inside windows that occur at least twice in the text, the first occurrence included.

    Windows are compared by a 64-bit hash.
    """
    last = F.size(words) - window
    hashed = let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(window)))))

    def covered(found: Column) -> Column:
        ranked = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        same = let(ranked, lambda r: F.filter(r, lambda w, k: (F.get(r, k - 1)["h"] == w["h"]) | F.coalesce(F.get(r, k + 1)["h"] == w["h"], F.lit(False))))
        starts = F.array_sort(F.transform(same, lambda w: w["i"]))
        counted = F.aggregate(
            starts,
            F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
            lambda s, i: F.struct((s["n"] + i + window - F.greatest(i, s["end"])).alias("n"), (i + window).alias("end")),
        )
        return counted["n"]

    # Most texts repeat no window, which a hash set tells without sorting.
    return F.when(last < 1, 0).otherwise(let(hashed, lambda found: F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(covered(found))))


def repeated_lines(text: Column) -> Column:
    """Number of lines with a word that equal an earlier line."""
    return let(F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^ \t\n\x0B\f\r]")), lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))


def without(text: Column, pattern: str) -> Column:
    """Length of the text without all matches."""
    return F.char_length(F.regexp_replace(F.coalesce(text, F.lit("")), pattern, ""))


def base_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Rows with their ``words`` array and the base counts of the text added."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = F.char_length(text)
    return docs.withColumns(
        {"words": words_of(text), "word_chars": without(text, SPACES).cast("long"), "n_dup_lines": repeated_lines(text).cast("long")}
        | {f"n_{name}": (size - without(text, pattern)).cast("long") for name, pattern in CLASSES.items()}
    ).withColumns({"n_words": F.size("words").cast("long"), "n_repeat_words": repeated_words(F.col("words")).cast("long")})


@dataclass
class Reference:
    """A language's shares of character classes and of its commonest words."""

    language: str
    classes: dict[str, float]
    words: dict[str, float]


def references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> list[Reference]:
    """References of all languages with at least REFERENCE_WORDS words, however much text the others have."""
    known = docs.where(F.col(lang_col).isNotNull()).select(F.col(lang_col).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = F.char_length("text")
    sums = known.groupBy("lang").agg(F.sum(without(F.col("text"), SPACES)).alias("chars"), *(F.sum(size - without(F.col("text"), p)).alias(c) for c, p in CLASSES.items()))
    tokens = known.select("lang", F.explode(F.split("text", SPACES)).alias("word")).where("word != ''")
    top = tokens.groupBy("lang").agg(F.count("*").alias("n"), F.expr(f"approx_top_k(word, {LIKELY_WORDS}, 10000)").alias("top"))
    rows = sums.join(top.where(F.col("n") >= REFERENCE_WORDS), "lang").orderBy("lang").collect()
    common = commonest(tokens, sorted({t["item"] for r in rows for t in r["top"]}))
    return [Reference(r["lang"], shares({c: r[c] for c in CLASSES}, r["chars"]), shares(common[r["lang"]], r["n"])) for r in rows]


def commonest(tokens: DataFrame, likely: list[str], k: int = COMMON_WORDS) -> dict[str, dict[str, int]]:
    """Per language, the ``k`` commonest of the ``likely`` words with their exact number, ties by word."""
    counted = tokens.where(F.col("word").isin(likely)).groupBy("lang", "word").count()
    out: dict[str, dict[str, int]] = {}
    for r in sorted(counted.collect(), key=lambda r: (-r["count"], r["word"])):
        held = out.setdefault(r["lang"], {})
        if len(held) < k:
            held[r["word"]] = r["count"]
    return out


def shares(counts: dict[str, int], total: int) -> dict[str, float]:
    return {k: v / max(total, 1) for k, v in counts.items()}


def _term(p: Column, q: Column) -> Column:
    """What one outcome with shares p and q adds to the Jensen-Shannon divergence, in bits."""
    mean = (p + q) / 2
    part = lambda x: F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)
    return (part(p) + part(q)) / 2


def _distance(divergence: Column) -> Column:
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def class_distance(reference: Reference) -> Column:
    """Distance of the character classes, from the columns of :func:`base_counts`."""
    total = F.greatest(F.col("word_chars"), F.lit(1))
    own = {c: F.col(f"n_{c}") / total for c in CLASSES}
    rest = _term(F.greatest(1 - sum(own.values()), F.lit(0.0)), F.greatest(1 - sum(F.lit(v) for v in reference.classes.values()), F.lit(0.0)))
    return _distance(sum((_term(own[c], F.lit(reference.classes[c])) for c in CLASSES), rest))


def word_distance(reference: Reference, common: Column, n_words: Column) -> Column:
    """Distance of the common words' shares; ``common`` has the text's common words as (word, n)."""
    return _word_distance(_map(reference.words), F.lit(sum(reference.words.values())), common, n_words)


def _map(values: dict[str, float]) -> Column:
    return F.create_map(*(F.lit(x) for pair in values.items() for x in pair))


def _word_distance(held: Column, total: Column, common: Column, n_words: Column) -> Column:
    start = F.struct(F.lit(0.0).alias("d"), F.lit(0.0).alias("p"), F.lit(0.0).alias("q"))

    def add(state: Column, own: Column) -> Column:
        p, q = own["n"] / n_words, held[own["word"]]
        seen = F.struct((state["d"] + _term(p, q)).alias("d"), (state["p"] + p).alias("p"), (state["q"] + q).alias("q"))
        return F.when(q.isNull(), state).otherwise(seen)

    # A reference word that the text lacks adds half its share; all other words are one outcome.
    return let(F.aggregate(common, start, add), lambda s: _distance(s["d"] + (total - s["q"]) / 2 + _term(F.greatest(1 - s["p"], F.lit(0.0)), F.greatest(1 - total, F.lit(0.0)))))


def closest(references: list[Reference], common: Column, n_words: Column) -> Column:
    """Distance to the closest reference: the mean of both distances."""
    if len(references) <= UNROLLED:
        return F.array_min(F.array(*((class_distance(r) + word_distance(r, common, n_words)) / 2 for r in references)))
    listed = F.array(*(F.struct(_map(r.classes).alias("classes"), _map(r.words).alias("words"), F.lit(sum(r.words.values())).alias("total")) for r in references))

    def distance(r: Column) -> Column:
        return (class_distance(Reference("", {c: r["classes"][c] for c in CLASSES}, {})) + _word_distance(r["words"], r["total"], common, n_words)) / 2

    return F.array_min(F.transform(listed, distance))


def common_words(words: Column, references: list[Reference]) -> Column:
    """The text's words that are common in some language, as array of (word, n)."""
    known = sorted({w for r in references for w in r.words})

    def counts(found: Column) -> Column:
        return let(F.array_distinct(found), lambda d: F.transform(d, lambda w, i: F.struct(w.alias("word"), (F.coalesce(F.array_position(found, F.get(d, i + 1)), F.size(found) + 1) - F.array_position(found, w)).alias("n"))))

    return let(F.array_sort(F.filter(words, lambda w: w.isin(known))), counts)


def judge(docs: DataFrame, references: list[Reference], text_col: str = "text", max_distance: float = MAX_DISTANCE) -> DataFrame:
    """Rows with base counts, ``base_failed``, ``distance`` to the closest reference, and ``kept``.

    The distance is null without references. Columns of these names are replaced.
    """
    counted = base_counts(docs, text_col)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    distance = F.lit(None).cast("double")
    if references:
        counted = counted.withColumn("common", common_words(F.col("words"), references))
        n = F.greatest(F.col("n_words"), F.lit(1))
        distance = closest(references, F.col("common"), n)
    judged = counted.withColumns({"base_failed": failed, "distance": distance})
    near = (F.col("n_words") < GUARD_WORDS) | F.coalesce(F.col("distance") <= max_distance, F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & near).drop("words", "common")
