"""Chat formatting from every participant's point of view.

A dialogue of several speakers yields one training text per speaker: that speaker's turns are the
assistant's, all others are named users, and the mask covers what the assistant says and the end
mark behind it. System turns stay system turns for everyone.

Long dialogues come in segments of consecutive turns, so that no dialogue has to fit into one row;
segments of one speaker joined in order are the whole text. A message without a turn number is a
segment of its own at the end. Where turn numbers repeat, as in resent rows or messages without a
conversation, a segment with too many rows is cut into parts, ordered by turn. Messages without a speaker are users without a name; a null text is
empty. A dialogue in which nobody but the system speaks has no rendering.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.session import run_dir

SYSTEM = "system"
SEGMENT_TURNS = 256
GROUP = ["conv_id", "segment", "alone"]


def perspectives(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text", segment_turns: int = SEGMENT_TURNS) -> DataFrame:
    """One row per conversation, speaker and part of a segment: conv_id, assistant, segment, part, n_turns, text, mask.

    ``mask`` lists the (start, end) positions in ``text``, in code points, that are trained on.
    """
    own = messages.select(F.col(conversation).alias("conv_id"), F.col(turn).alias("turn"), F.col(speaker).alias("speaker"), F.coalesce(text, F.lit("")).alias("text"))
    place = F.floor(F.col("turn") / segment_turns).cast("long")
    alone = F.when(F.col("turn").isNull(), F.xxhash64("speaker", "text"))
    own = own.withColumns({"segment": place, "alone": alone})
    folder = run_dir(messages.sparkSession, "chat")
    own.groupBy(GROUP).count().where(F.col("count") > segment_turns).select(GROUP).write.parquet(f"{folder}/crowded")
    crowded = messages.sparkSession.read.parquet(f"{folder}/crowded")
    has_crowded = not crowded.isEmpty()
    usual = own.join(crowded, _same(own, crowded, GROUP), "left_anti") if has_crowded else own
    segments = usual.groupBy(GROUP).agg(F.sort_array(F.collect_list(F.struct("turn", "speaker", "text"))).alias("turns")).withColumn("part", F.lit(0).cast("long"))
    if has_crowded:
        segments = segments.unionByName(_parts(own.join(crowded, _same(own, crowded, GROUP), "left_semi"), folder, segment_turns))
    speakers = own.where(F.col("speaker") != SYSTEM).select(F.col("conv_id").alias("of"), F.col("speaker").alias("assistant")).distinct()
    both = segments.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))
    rendered = both.withColumn("parts", F.transform("turns", lambda m: _render(m, F.col("assistant"))))
    joined = F.aggregate("parts", F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("mask")), _advance)
    whole = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"])), "")
    return rendered.select("conv_id", "assistant", "segment", "part", F.size("turns").alias("n_turns"), whole.alias("text"), joined["mask"].alias("mask"))


def _same(a: DataFrame, b: DataFrame, columns: list[str]) -> Column:
    return reduce(Column.__and__, (a[c].eqNullSafe(b[c]) for c in columns))


def _parts(rows: DataFrame, folder: str, size: int) -> DataFrame:
    """Segments of any number of rows, cut into parts of at most ``size``.

    Equal rows are counted, not carried. The others are numbered within a turn and a bucket of
    hashes, behind all rows of the turns and buckets before, so no task numbers a whole segment.
    """
    bucket = F.shiftrightunsigned(F.xxhash64("speaker", "text"), 54)
    place = [*GROUP, "turn", "bucket"]
    rows.groupBy(*GROUP, "turn", "speaker", "text").agg(F.count("*").alias("n")).withColumn("bucket", bucket).write.parquet(f"{folder}/rows")
    rows = rows.sparkSession.read.parquet(f"{folder}/rows")
    before = lambda n, window: F.coalesce(F.sum(n).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = rows.groupBy(place).agg(F.sum("n").alias("size")).select(*place, before("size", Window.partitionBy(GROUP).orderBy("turn", "bucket")).alias("before"))
    sizes.write.parquet(f"{folder}/sizes")
    sizes = rows.sparkSession.read.parquet(f"{folder}/sizes")
    inside = rows.withColumn("inside", before("n", Window.partitionBy(place).orderBy("speaker", "text")))
    first = F.col("before") + F.col("inside")
    placed = inside.join(sizes, _same(inside, sizes, place)).select(*(inside[c] for c in GROUP), inside["turn"], "speaker", "text", first.alias("first"), (first + F.col("n")).alias("end"))
    cut = placed.withColumn("part", F.explode(F.sequence(F.floor(F.col("first") / size), F.floor((F.col("end") - 1) / size))))
    copies = F.least("end", (F.col("part") + 1) * size) - F.greatest("first", F.col("part") * size)
    turns = F.flatten(F.collect_list(F.array_repeat(F.struct("turn", "speaker", "text"), copies.cast("int"))))
    return cut.groupBy(*GROUP, "part").agg(F.sort_array(turns).alias("turns"))


def _render(message: Column, assistant: Column) -> Column:
    """Head and body of one message; marks inside a message are broken up, so that it cannot open a turn."""
    speaker = F.replace(message["speaker"], F.lit("\n"), F.lit(" "))
    is_own = F.coalesce(message["speaker"] == assistant, F.lit(False))
    role = F.when(is_own, "assistant").when(message["speaker"] == SYSTEM, SYSTEM).when(speaker.isNull(), "user").otherwise(F.concat(F.lit("user name="), speaker))
    safe = F.replace(message["text"], F.lit("<|"), F.lit("< |"))
    return F.struct(F.concat(F.lit("<|im_start|>"), role, F.lit("\n")).alias("head"), F.concat(safe, F.lit("<|im_end|>\n")).alias("body"), is_own.alias("trained"))


def _advance(state: Column, part: Column) -> Column:
    start = state["at"] + F.char_length(part["head"])
    end = start + F.char_length(part["body"])
    # The line feed behind the end mark is not trained on.
    span = F.array(F.struct(start.alias("start"), (end - 1).alias("end")))
    return F.struct(end.alias("at"), F.when(part["trained"], F.concat(state["mask"], span)).otherwise(state["mask"]).alias("mask"))
