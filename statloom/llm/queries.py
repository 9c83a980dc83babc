"""Corpus jobs: each takes (spark, tables), reads whole Parquet tables and returns one row per result.

The operators live in the other modules of this package; the jobs fix their parameters and derive
compact digests, so that a result can be compared without carrying texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm import chat, decontamination, language, line_dedup, packing, periodic, personal_data, quality_model, quality_rules, repeats, sharding, simhash

#: One in so many documents is held out from the classifier's training.
QUALITY_FOLDS = 5
#: And so many of the documents are held out from learning languages.
LANGUAGE_FOLDS = 4


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text. A row without an id is in the last fold."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(folds - 1))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    return packing.pack(read(spark, tables, "documents"))


def near_duplicate_components(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    found = simhash.near_duplicates(read(spark, tables, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's quality score, learned from the labels outside the held-out fold."""
    docs = read(spark, tables, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), QUALITY_FOLDS) == 0
    return docs.select("doc_id", held_out.alias("held_out"), quality(spark, docs, tables).score(F.col("text")).alias("score")).withColumn("predicted", (F.col("score") >= quality_model.THRESHOLD).cast("int"))


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> quality_model.QualityModel:
    labels = read(spark, tables, "labels").where(fold(F.col("doc_id"), QUALITY_FOLDS) != 0)
    return quality_model.fit(docs, labels)


def repeated_line_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: its lines, how many of them are repeated boilerplate, and a hash of what stays."""
    docs = line_dedup.dedup_lines(read(spark, tables, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2(F.col("lines.text"), 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many of its words lie in passages of which benchmark items."""
    found = read(spark, tables, "documents").select("doc_id", decontamination.scan(F.col("text"), read(spark, tables, "benchmark")).alias("s"))
    hit = decontamination.n_hit(F.col("s.spans"))
    return found.select("doc_id", "s.n_words", hit.alias("n_hit"), F.size("s.items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "s.items"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: repetition counts and whether the quality rules keep it."""
    docs = read(spark, tables, "documents").select("doc_id", "text", "lang")
    judged = quality_rules.judge(docs, quality_rules.references(docs))
    return judged.select("doc_id", "n_words", "word_chars", F.col("n_symbol").alias("n_symbols"), "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def dialogue_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """Every conversation as a training text from each speaker's point of view."""
    return chat.perspectives(read(spark, tables, "conversations"))


def languages(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's language, learned from the documents that are not held out."""
    docs = read(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), LANGUAGE_FOLDS) == 2
    profiles = language.learn(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), profiles.identify(F.col("text")).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how much personal data stands in it as written, and where any stands, disguised or not."""
    found = read(spark, tables, "documents").select("doc_id", personal_data.personal_data(F.col("text")).alias("s"))
    plain = F.filter("s", lambda s: ~s["disguised"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("s")).alias("spans"))


def repeated_string_removal(spark: SparkSession, tables: str) -> DataFrame:
    """Per document: how many bytes lie in 200-byte strings that occur again, and a hash of the others."""
    found = repeats.remove_repeats(read(spark, tables, "documents").select("doc_id", "text"))
    return found.select("doc_id", "repeats.n_bytes", "repeats.n_removed", "repeats.n_spans", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place in 24 shards of nearly equal size; equal texts share a shard."""
    placed = sharding.place(read(spark, tables, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs, the longest of them, and hashes of all runs and of the text with one period left of each."""
    found = periodic.with_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    out = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("r"), F.sha2(lines, 256).alias("runs_sha256"), F.sha2(periodic.collapsed(F.col("text"), F.col("runs")), 256).alias("collapsed_sha256"))
    length, start, period = (F.col(f"r.{c}") for c in ("length", "col2", "col3"))
    return out.select("doc_id", "n_runs", (-start).alias("start"), length.alias("length"), (-period).alias("period"), F.floor(-1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
