"""Which common words track a rating: one regression per word, t-tests, multiple-test correction.

For every vocabulary word w and every valid review i (at least one token, an outcome y and a
control z), x_i = (occurrences of w in review i) / (tokens of review i). Zero frequencies
count in every statistic, but they are never materialized: per word the job sums
``x, x^2, x*(y - mean y), x*(z - mean z)`` over the reviews that contain the word, and takes
``N`` and the variances of y and z once from all valid reviews. Pearson correlations follow in
closed form:

  simple      beta = r_xy,                              dof = N - 2
  controlled  beta = (r_xy - r_xz r_zy) / (1 - r_xz^2), dof = N - 3
              R^2  = (r_xy^2 + r_zy^2 - 2 r_xy r_zy r_xz) / (1 - r_xz^2)

With ``variance="ols"`` the standard error is the ordinary least-squares one,
``se = sqrt((1 - R^2) / ((1 - r_xz^2) dof))`` (r_xz = 0 in the simple model). With
``variance="all_pairs"`` it is ``sqrt(N (1 + R^2) / dof)``, a residual sum taken over all N^2
pairs of reviews; it gives the legacy report form's numbers and is not valid for inference.
A constant control falls back to the simple model. Constant x or y, perfect collinearity or
``dof <= 0`` give NULL coefficients.
"""

from __future__ import annotations

from dataclasses import dataclass

import ahocorasick
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statloom.functions.stats import normal_upper_p, student_t_two_sided_p
from statloom.functions.text import TOKEN, review_tokens, value_counts
from statloom.operators.text import top_tokens


def tokenized_reviews(
    df: DataFrame, key: str, text: str, outcome: str, control: str, keep_text: bool = False,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """``id, tokens, y, z`` for every row with non-null text; z is the control as 0/1.

    ``keep_text`` adds ``lower_text``, the lower-cased text (needed for substring counts);
    ``carry`` names further columns of ``df`` to keep (such as a grouping column).
    """
    extra = [F.lower(F.col(text)).alias("lower_text")] if keep_text else []
    return df.where(F.col(text).isNotNull()).select(
        F.col(key).alias("id"),
        review_tokens(text).alias("tokens"),
        *extra,
        F.col(outcome).cast("double").alias("y"),
        F.col(control).cast("int").alias("z"),
        *carry,
    )


def valid_reviews(tokenized: DataFrame) -> DataFrame:
    """Rows usable by the models: a token, an outcome and a control; adds ``n_tokens``."""
    n = F.size("tokens")
    return tokenized.where((n > 0) & F.col("y").isNotNull() & F.col("z").isNotNull()).withColumn(
        "n_tokens", n.cast("int")
    )


def valid_outcomes(df: DataFrame, text: str, outcome: str, control: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """``y, z`` of the rows that ``valid_reviews`` keeps, found without cutting whole texts into tokens."""
    y, z = F.col(outcome).cast("double").alias("y"), F.col(control).cast("int").alias("z")
    return df.where(F.lower(text).rlike(TOKEN)).select(y, z, *carry).where("y IS NOT NULL AND z IS NOT NULL")


def _outcome_moments() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("my"),
        F.avg("z").alias("mz"),
        F.var_pop("y").alias("vy"),
        F.var_pop("z").alias("vz"),
        F.covar_pop("y", "z").alias("cyz"),
    ]


def _counted_tokens(tokenized: DataFrame, carry: tuple[str, ...] = ()) -> tuple[DataFrame, Column]:
    """A row per text and distinct token, and the token's share of the text, NULL unless the text is valid."""
    counted = tokenized.select("y", "z", *carry, F.size("tokens").alias("n_tokens"), F.inline(value_counts("tokens", "token")))
    return counted, F.when(F.col("y").isNotNull() & F.col("z").isNotNull(), F.col("count") / F.col("n_tokens"))


def token_frequencies(
    valid: DataFrame, vocab: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """``id, word, count, n_tokens, x, y, z``: vocabulary words present in each review.

    ``vocab`` holds the top tokens only, a bounded number. Each review's tokens are counted inside its row
    (``value_counts``), so there is no shuffle per review and word; the distinct tokens are
    then joined to the broadcast vocabulary.
    Zero counts are omitted. ``carry`` names per-review columns to keep.
    """
    words = F.broadcast(vocab.select(F.col("token").alias("word")))
    per_review = valid.select("id", "n_tokens", "y", "z", *carry, F.inline(value_counts("tokens", "word")))
    counts = per_review.join(words, "word")
    return counts.withColumn("x", F.col("count") / F.col("n_tokens"))


def substring_frequencies(spark: SparkSession, valid: DataFrame, words: list[str]) -> DataFrame:
    """``id, word, count, n_tokens, x, y, z`` where count is substring occurrences.

    ``count`` is the number of non-overlapping left-to-right occurrences of the word inside
    the lower-cased text (like ``str.count``), so "good" also counts in "goods" and x may
    exceed 1. All words are matched in one pass per text inside an Arrow-batched pandas UDF
    (Aho-Corasick); the text stays in its row and only non-zero counts leave
    it, so there is no shuffle before the per-word sums.
    """
    counter = _substring_counter(words)
    entry = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.IntegerType())])

    @F.pandas_udf(T.ArrayType(entry))
    def counts(texts):
        import pandas as pd

        return pd.Series([counter(t) for t in texts])

    rows = valid.select("id", "n_tokens", "y", "z", F.inline(counts(F.col("lower_text"))))
    return rows.withColumn("x", F.col("count") / F.col("n_tokens"))


def _substring_counter(words: list[str]):
    words = [w for w in words if w]
    overlapping = [w for w in words if _self_overlaps(w)]
    automaton = ahocorasick.Automaton()
    for w in words:
        automaton.add_word(w, w)
    automaton.make_automaton()

    def count(text):
        if text is None or not words:
            return []
        found: dict[str, int] = {}
        for _, w in automaton.iter(text):
            found[w] = found.get(w, 0) + 1
        for w in overlapping:
            if w in found:
                found[w] = text.count(w)
        return [{"word": w, "count": c} for w, c in found.items()]

    return count


def _self_overlaps(word: str) -> bool:
    """True when two occurrences of ``word`` can overlap (a proper prefix is also a suffix)."""
    return any(word[:i] == word[-i:] for i in range(1, len(word)))


@dataclass
class AssociationSums:
    """Per-word sums plus the corpus-wide moments the closed-form fits need."""

    words: DataFrame  # word, rank, sx, sxx, sxy, sxz
    n: int
    var_y: float | None
    var_z: float | None
    cov_yz: float | None


def association_sums(
    spark: SparkSession,
    df: DataFrame,
    key: str = "review_id",
    text: str = "review_text",
    outcome: str = "overall",
    control: str = "verified",
    k: int = 1000,
    match: str = "token",
) -> AssociationSums:
    """Vocabulary, valid reviews and per-word sums for the association models.

    The vocabulary is the ``k`` most frequent tokens over every row with text (before rows
    without an outcome or control are dropped). ``match="token"`` counts a word among the
    review's tokens; ``match="substring"`` counts its substring occurrences in the text.
    """
    if match not in ("token", "substring"):
        raise ValueError("match must be 'token' or 'substring'")
    tokenized = tokenized_reviews(df, key, text, outcome, control, keep_text=match == "substring")
    g = valid_outcomes(df, text, outcome, control).agg(*_outcome_moments()).first()
    y, z = F.col("y") - F.lit(g["my"] or 0.0), F.col("z") - F.lit(g["mz"] or 0.0)
    if match == "token":
        # One scan gives every token its count, over all texts, and its sums, over the valid
        # reviews; the k commonest are picked from the result.
        counted, x = _counted_tokens(tokenized)
        every = counted.groupBy("token").agg(F.sum("count").alias("occurrences"), *_share_sums(x, y, z))
        words = every.orderBy(F.desc("occurrences"), "token").limit(k).withColumnRenamed("token", "word")
        rank = F.row_number().over(Window.orderBy(F.desc("occurrences"), "word")).cast("int")
        words = words.withColumn("rank", rank)
    else:
        counts = tokenized.select(F.explode("tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
        rows = top_tokens(counts, k).collect()
        vocab = spark.createDataFrame([(r["rank"], r["token"]) for r in rows], "rank int, word string")
        freqs = substring_frequencies(spark, valid_reviews(tokenized), [r["token"] for r in rows])
        words = vocab.join(freqs.groupBy("word").agg(*_share_sums(F.col("x"), y, z)), "word", "left")
    zero = [F.coalesce(F.col(c), F.lit(0)).cast(kind).alias(c) for c, kind in SHARE_SUMS.items()]
    return AssociationSums(_materialize(words.select("word", "rank", *zero)), int(g["n"]), g["vy"], g["vz"], g["cyz"])


#: Correlations so close to 1 are 1.
EQUAL = 1e-12
SHARE_SUMS = {"nx": "long", "lo": "double", "hi": "double", "sx": "double", "sxx": "double", "sxy": "double", "sxz": "double"}


def _share_sums(x: Column, y: Column, z: Column) -> list[Column]:
    """Sums over the reviews that hold a word: number, smallest and largest share, and products."""
    sums = (F.count(x), F.min(x), F.max(x), F.sum(x), F.sum(x * x), F.sum(x * y), F.sum(x * z))
    return [c.alias(name) for c, name in zip(sums, SHARE_SUMS, strict=True)]


def _centred_square(n: Column) -> Column:
    """Centred sum of squares of a word's share over ``n`` reviews; exactly 0 where the share is constant.

    It is constant if no review has the word, or all have it with the same share.
    """
    constant = (F.col("nx") == 0) | ((F.col("nx") == n) & (F.col("lo") == F.col("hi")))
    return F.when(constant, 0.0).otherwise(F.col("sxx") - F.col("sx") * F.col("sx") / n.cast("double"))


def grouped_association_sums(
    spark: SparkSession,
    df: DataFrame,
    group: str,
    key: str = "review_id",
    text: str = "review_text",
    outcome: str = "overall",
    control: str = "verified",
    k: int = 1000,
    stage=None,
    every_word: bool = False,
) -> DataFrame:
    """Centred sums for ``fit_table``, per value of ``group`` and vocabulary word.

    The vocabulary is the ``k`` most frequent tokens over every row with text, so every
    group tests the same words. Rows with a NULL group are left out. One row
    ``group, word, rank, Sxx, Sxy, Sxz, n, Syy, Szz, Syz`` per group and vocabulary word
    that occurs in at least one of the group's valid reviews: a word absent from a group
    has a constant share of 0 there and no fit; ``every_word`` gives it a row all the same. Texts are cut
    into tokens once: the sums of every group and token are stored, and the vocabulary is picked from them.
    Per-group counts and outcome moments are a small aggregate joined after the per-word sums, so the
    review rows are never joined.

    ``stage`` stores the result (a written table or a checkpoint; reliable
    ``DataFrame.checkpoint`` by default).
    """
    tokenized = tokenized_reviews(df, key, text, outcome, control, carry=(group,))
    counted, x = _counted_tokens(tokenized, carry=(group,))
    every = counted.groupBy(group, "token").agg(F.sum("count").alias("occurrences"), *_share_sums(x, F.col("y"), F.col("z"))).checkpoint()
    vocab_rows = top_tokens(every.groupBy("token").agg(F.sum("occurrences").alias("n")), k).collect()
    vocab = spark.createDataFrame(
        [(r["rank"], r["token"]) for r in vocab_rows], "rank int, token string"
    )
    moments = valid_outcomes(df, text, outcome, control, carry=(group,)).where(F.col(group).isNotNull()).groupBy(group).agg(*_outcome_moments())
    tested = every.where(F.col(group).isNotNull() & (F.col("nx") > 0))
    sums = tested.withColumnRenamed("token", "word").drop("occurrences")
    ranks = vocab.select(F.col("token").alias("word"), "rank")
    n = F.col("n").cast("double")
    sx = F.col("sx")
    if every_word:
        all_words = F.explode(F.array(*(F.lit(r["token"]) for r in vocab_rows)) if vocab_rows else F.array().cast("array<string>"))
        zero = {c: F.coalesce(F.col(c), F.lit(0)).cast(kind) for c, kind in SHARE_SUMS.items()}
        described = moments.withColumn("word", all_words).join(sums, [group, "word"], "left").withColumns(zero)
    else:
        described = sums.join(moments, group)
    base = described.join(ranks, "word").select(
        group,
        "word",
        "rank",
        _centred_square(F.col("n")).alias("Sxx"),
        (F.col("sxy") - F.col("my") * sx).alias("Sxy"),
        (F.col("sxz") - F.col("mz") * sx).alias("Sxz"),
        F.col("n").cast("bigint").alias("n"),
        (F.col("vy") * n).alias("Syy"),
        (F.col("vz") * n).alias("Szz"),
        (F.col("cyz") * n).alias("Syz"),
    )
    return (stage or (lambda d: d.checkpoint()))(base)


def _materialize(df: DataFrame) -> DataFrame:
    """Compute a small (at most k rows) result once and keep it for the model fits."""
    rows = df.collect()
    return df.sparkSession.createDataFrame(rows, df.schema)


def _lit(v) -> Column:
    return F.lit(None).cast("double") if v is None else F.lit(float(v))


def fit_models(
    sums: AssociationSums,
    models: tuple[str, ...] = ("simple", "controlled"),
    variance: str = "ols",
) -> DataFrame:
    """``model, word, rank, n, beta, t, dof, p`` for each requested model and word."""
    n = sums.n
    w = sums.words
    base = w.select(
        "word",
        "rank",
        _centred_square(F.lit(n)).alias("Sxx"),
        F.col("sxy").alias("Sxy"),
        F.col("sxz").alias("Sxz"),
        F.lit(n).cast("bigint").alias("n"),
        _lit(None if sums.var_y is None else sums.var_y * n).alias("Syy"),
        _lit(None if sums.var_z is None else sums.var_z * n).alias("Szz"),
        _lit(None if sums.cov_yz is None else sums.cov_yz * n).alias("Syz"),
    )
    return fit_table(base, ["word", "rank"], models, variance)


def fit_table(
    base: DataFrame,
    keep: list[str],
    models: tuple[str, ...] = ("simple", "controlled"),
    variance: str = "ols",
) -> DataFrame:
    """``model, *keep, n, beta, t, dof, p`` from centred sums, one fit per row and model.

    ``base`` holds, per row, the centred sums of squares and products ``Sxx, Sxy, Sxz``
    of the word share against outcome and control, the number of reviews ``n`` and the
    outcome and control sums ``Syy, Szz, Syz`` (NULL when undefined).
    """
    n = F.col("n")
    N = n.cast("double")
    syy, szz, syz = F.col("Syy"), F.col("Szz"), F.col("Syz")
    x_ok = F.col("Sxx") > 0
    y_ok = syy > 0
    z_ok = szz > 0
    rxy = F.when(x_ok & y_ok, F.col("Sxy") / F.sqrt(F.col("Sxx") * syy))
    rxz = F.when(x_ok & z_ok, F.col("Sxz") / F.sqrt(F.col("Sxx") * szz))
    rzy = F.when(z_ok & y_ok, syz / F.sqrt(szz * syy))
    base = base.select(*keep, "n", z_ok.alias("z_ok"), rxy.alias("rxy"), rxz.alias("rxz"), rzy.alias("rzy"))
    out = []
    for model in models:
        if model == "controlled":
            controlled = F.col("z_ok")
        elif model == "simple":
            controlled = F.lit(False)
        else:
            raise ValueError("model must be 'simple' or 'controlled'")
        r_xy, r_xz, r_zy = F.col("rxy"), F.col("rxz"), F.col("rzy")
        d = F.lit(1.0) - r_xz * r_xz
        beta = F.when(controlled, F.when(d > EQUAL, (r_xy - r_xz * r_zy) / d)).otherwise(r_xy)
        r2 = F.when(
            controlled, (r_xy * r_xy + r_zy * r_zy - 2 * r_xy * r_zy * r_xz) / d
        ).otherwise(r_xy * r_xy)
        vif = F.when(controlled, F.lit(1.0) / d).otherwise(F.lit(1.0))
        dof = F.when(controlled, n - F.lit(3)).otherwise(n - F.lit(2)).cast("bigint")
        dof_d = dof.cast("double")
        if variance == "ols":
            resid = F.lit(1.0) - r2
            se = F.sqrt(resid * vif / dof_d)
            t = F.when(resid > EQUAL, beta / se).otherwise(
                F.when(beta > 0, F.lit(float("inf"))).when(beta < 0, F.lit(float("-inf"))).otherwise(F.lit(float("nan")))
            )
        elif variance == "all_pairs":
            t = beta / F.sqrt(N * (F.lit(1.0) + r2) / dof_d)
        else:
            raise ValueError("variance must be 'ols' or 'all_pairs'")
        usable = beta.isNotNull() & (dof > 0)
        t = F.when(usable, t)
        fitted = base.select(
            F.lit(model).alias("model"),
            *keep,
            n.cast("bigint").alias("n"),
            F.when(usable, beta).alias("beta"),
            t.alias("t"),
            dof.alias("dof"),
        )
        fitted = fitted.withColumn("p", student_t_two_sided_p(F.col("t"), F.col("dof")))
        out.append(fitted)
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def two_sided_gaps(df: DataFrame, by: str, value: str, side: str) -> DataFrame:
    """Per ``by``, whether the mean of ``value`` differs between rows with ``side`` true and false.

    ``by, n_true, n_false, mean_true, mean_false, gap`` (false minus true) and the test of equal
    means with unequal variances: ``t, dof, p``. Fewer than two rows on a side, or no variance on
    either, gives NULL t, dof and p. Rows without a value or side don't count. One partial
    aggregate, so a group of any size is combined before the shuffle.
    """
    live = df.where(F.col(value).isNotNull() & F.col(side).isNotNull())
    aggregates = []
    for name, own in (("true", F.col(side)), ("false", ~F.col(side))):
        v = F.when(own, F.col(value))
        aggregates += [F.count(v).alias(f"n_{name}"), F.avg(v).alias(f"mean_{name}"), F.var_samp(v).alias(f"var_{name}")]
    n1, n2 = F.col("n_true"), F.col("n_false")
    v1, v2 = F.col("var_true") / n1, F.col("var_false") / n2
    usable = (n1 > 1) & (n2 > 1) & (v1 + v2 > 0)
    tested = live.groupBy(by).agg(*aggregates).withColumn("gap", F.col("mean_false") - F.col("mean_true")).withColumns(
        {
            "t": F.when(usable, F.col("gap") / F.sqrt(v1 + v2)),
            "dof": F.when(usable, (v1 + v2) * (v1 + v2) / (v1 * v1 / (n1 - 1) + v2 * v2 / (n2 - 1))),
        }
    )
    p = student_t_two_sided_p(F.col("t"), F.col("dof"))
    return tested.select(by, "n_true", "n_false", "mean_true", "mean_false", "gap", "t", "dof", p.alias("p"))


def bonferroni(
    df: DataFrame, p: str = "p", by: list[str] | None = None, m: int | None = None, cap: bool = True,
    out: str = "p_bonferroni",
) -> DataFrame:
    """Add ``out`` = p * m, capped at 1 unless ``cap=False``; NULL where p is.

    ``m`` defaults to the number of non-null p per ``by`` group; the count is a window over
    the test table, which holds one row per test (k rows per model here).
    """
    if m is None:
        mm = F.count(F.col(p)).over(Window.partitionBy(*(by or [])))
    else:
        mm = F.lit(int(m))
    scaled = F.col(p) * mm
    # least() skips NULLs, so a row without a test is kept out of it.
    return df.withColumn(out, F.when(scaled.isNotNull(), F.least(scaled, F.lit(1.0))) if cap else scaled)


def word_pairs(tokenized: DataFrame, words: DataFrame) -> DataFrame:
    """``a, b, n``: how often two tokens follow each other, with NULL for any token outside ``words`` (column ``token``).

    There are at most as many rows as pairs of words, whatever the number of different tokens.
    """
    pairs = F.transform(F.sequence(F.lit(0), F.size("tokens") - 2), lambda i: F.struct(F.get("tokens", i).alias("a"), F.get("tokens", i + 1).alias("b")))
    found = tokenized.where(F.size("tokens") > 1).select(F.inline(pairs))
    for side in ("a", "b"):
        known = F.broadcast(words.select(F.col("token").alias(f"_{side}")))
        found = found.join(known, F.col(side) == F.col(f"_{side}"), "left").drop(side).withColumnRenamed(f"_{side}", side)
    return found.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def pair_tests(pairs: DataFrame) -> DataFrame:
    """``a, b, n, expected, g2, p`` for the pairs of words in ``pairs`` (a, b, n; NULL is any other token).

    ``expected`` is the number of such pairs if neighbours were independent, g2 the log-likelihood ratio of the
    four-fold table, and p the chance of a larger excess. Pairs no more frequent than expected have p = 1.
    """
    total = pairs.agg(F.sum("n")).first()[0] or 0
    first = pairs.groupBy("a").agg(F.sum("n").alias("r"))
    second = pairs.groupBy("b").agg(F.sum("n").alias("c"))
    n, r, c, every = F.col("n").cast("double"), F.col("r").cast("double"), F.col("c").cast("double"), F.lit(float(total))
    cells = ((n, r * c), (r - n, r * (every - c)), (c - n, (every - r) * c), (every - r - c + n, (every - r) * (every - c)))
    g2 = 2 * sum((F.when(seen > 0, seen * F.ln(seen * every / product)).otherwise(0.0) for seen, product in cells), F.lit(0.0))
    tested = pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull()).join(first, "a").join(second, "b")
    tested = tested.select("a", "b", "n", (r * c / every).alias("expected"), F.greatest(g2, F.lit(0.0)).alias("g2"))
    return tested.withColumn("p", F.when(F.col("n") > F.col("expected"), normal_upper_p(F.sqrt("g2"))).otherwise(1.0))


def false_discovery(tests: DataFrame, m: int, p: str = "p", out: str = "q", stage=None) -> DataFrame:
    """Add ``out``: the smallest share of false discoveries at which a test is still reported (step-up rule).

    q = least m p' / (tests with p <= p') over all p' >= p, where ``m`` counts all tests; those missing from
    ``tests`` must have p = 1. Equal p share one line. These are sorted into ranges, so that ranks and least
    values are found within each range and then carried over, and no task sees all tests. ``stage(df, name)`` stores a table.
    """
    stage = stage or (lambda df, name: df.checkpoint())
    levels = tests.where(F.col(p).isNotNull()).groupBy(F.col(p).alias("_p")).agg(F.count(F.lit(1)).alias("_n"))
    levels = stage(levels.orderBy("_p").withColumn("_range", F.spark_partition_id()), "levels")

    def carried(df: DataFrame, total: Column, over) -> DataFrame:
        """Per range, ``total`` over all ranges before it (or behind it)."""
        ranges = df.groupBy("_range").agg(total.alias("_t"))
        return ranges.select("_range", over(F.col("_t")).alias("_carried"))

    ahead = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    behind = Window.orderBy(F.desc("_range")).rowsBetween(Window.unboundedPreceding, -1)
    up, down = Window.partitionBy("_range").orderBy("_p"), Window.partitionBy("_range").orderBy(F.desc("_p"))
    before = carried(levels, F.sum("_n"), lambda t: F.coalesce(F.sum(t).over(ahead), F.lit(0)))
    rank = F.sum("_n").over(up) + F.col("_carried")
    ranked = stage(levels.join(before, "_range").select("_p", "_range", (F.lit(float(m)) * F.col("_p") / rank).alias("_q")), "ranked")
    after = carried(ranked, F.min("_q"), lambda t: F.min(t).over(behind))
    least = ranked.join(after, "_range").select("_p", F.least(F.min("_q").over(down), F.col("_carried"), F.lit(1.0)).alias(out))
    return tests.join(stage(least, "q"), F.col(p) == F.col("_p"), "left").drop("_p")


def extreme_effects(fits: DataFrame, k: int = 20) -> DataFrame:
    """``model, side, rank, word, beta, p_bonferroni``: the k largest and k smallest betas.

    Per model, NULL betas are skipped; ties are broken by word. Rank 1 is the most extreme.
    Sign and significance are not checked.
    """
    live = fits.where(F.col("beta").isNotNull())
    top = F.row_number().over(Window.partitionBy("model").orderBy(F.col("beta").desc(), F.col("word")))
    bottom = F.row_number().over(Window.partitionBy("model").orderBy(F.col("beta").asc(), F.col("word")))
    sides = []
    for side, rank in (("top", top), ("bottom", bottom)):
        sides.append(
            live.withColumn("rank", rank.cast("int"))
            .where(F.col("rank") <= k)
            .select("model", F.lit(side).alias("side"), "rank", "word", "beta", "p_bonferroni")
        )
    return sides[0].unionByName(sides[1])
