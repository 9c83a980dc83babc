"""Shards of nearly equal size that never part equal texts.

Texts are put in the order of a hash, and the smallest units that stay whole are ``UNITS`` hash ranges,
so copies of a text share one. Over the units' sizes the smallest shard capacity is found by binary
search: a capacity is feasible if filling shards one after another, each as far as it goes, needs no
more than the wanted number. The shards are then cut there. The largest is as small as these units allow.

What has to fit in one place is the list of unit sizes, which does not grow with the documents.

A null text counts as an empty one. Rows are numbered in a shard in the order in which they are read; repeated
rows are numbered like any others. An empty table has no cuts and no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.session import run_dir

SHARDS = 24
UNITS = 1 << 16
#: Bytes that a row takes beside its text.
ROW_BYTES = 8


def unit(text: Column) -> Column:
    """The hash range that a text lies in, from 0 to UNITS - 1."""
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(UNITS)).cast("int")


def size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def fill(sizes: Column, capacity: Column) -> Column:
    """Fills shards in turn up to ``capacity``: (n, the number of shards; room taken in the last; cuts, the units that start a new one)."""
    empty = F.struct(F.lit(1).alias("n"), F.lit(0).cast("long").alias("taken"), F.array().cast("array<int>").alias("cuts"))

    def add(state: Column, item: Column) -> Column:
        fits = state["taken"] + item["size"] <= capacity
        return F.struct(
            F.when(fits, state["n"]).otherwise(state["n"] + 1).alias("n"),
            F.when(fits, state["taken"] + item["size"]).otherwise(item["size"]).alias("taken"),
            F.when(fits, state["cuts"]).otherwise(F.concat(state["cuts"], F.array(item["unit"]))).alias("cuts"),
        )

    return F.aggregate(sizes, empty, add)


def shard_cuts(units: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row for a table (unit, size), none if it is empty.

    ``alone``: units too large for an even share of what larger ones leave; each is a shard of its own. ``capacity``:
    the smallest feasible one for the other units and shards. ``cuts``: the units at which new shards of these start.
    """
    by_size = F.sort_array(F.collect_list(F.struct("size", "unit")), asc=False)
    one = units.agg(by_size.alias("by_size"), F.sum("size").alias("total")).where("total is not null")

    def set_apart(state: Column, item: Column) -> Column:
        left = F.lit(shards) - F.size(state["alone"])
        large = (left > 1) & (item["size"] * left > state["rest"])
        return F.when(large, F.struct((state["rest"] - item["size"]).alias("rest"), F.concat(state["alone"], F.array(item["unit"])).alias("alone"))).otherwise(state)

    start = F.struct(F.col("total").alias("rest"), F.array().cast("array<int>").alias("alone"))
    apart = one.withColumn("apart", F.aggregate(F.slice("by_size", 1, shards), start, set_apart)).select("by_size", "apart.*")
    others = F.filter("by_size", lambda item: ~F.array_contains("alone", item["unit"]))
    left = F.lit(shards) - F.size("alone")
    one = apart.select("alone", "rest", left.alias("left"), F.coalesce(F.element_at(F.col("by_size"), F.size("alone") + 1)["size"], F.lit(0)).alias("largest"), F.array_sort(F.transform(others, lambda item: F.struct(item["unit"].alias("unit"), item["size"].alias("size")))).alias("sizes"))

    def halve(state: Column, _: Column) -> Column:
        middle = F.floor((state["low"] + state["high"]) / 2)
        feasible = fill(F.col("sizes"), middle)["n"] <= F.col("left")
        return F.struct(F.when(feasible, state["low"]).otherwise(middle + 1).alias("low"), F.when(feasible, middle).otherwise(state["high"]).alias("high"))

    # An even share and the largest unit are lower bounds; their sum always suffices.
    low = F.greatest(F.ceil(F.col("rest") / F.col("left")), F.col("largest"))
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.col("largest") + 1)).cast("int"))
    searched = one.withColumn("capacity", F.aggregate(steps, F.struct(low.alias("low"), (low + F.col("largest")).alias("high")), halve)["high"])
    return searched.select("alone", "capacity", fill(F.col("sizes"), F.col("capacity"))["cuts"].alias("cuts"))


def shard(docs: DataFrame, text_col: str = "text", shards: int = SHARDS) -> Column:
    """The shard of each row of ``docs``, from 0. The cuts are found first; placing the rows then needs no shuffle."""
    own = unit(F.col(text_col))
    found = shard_cuts(docs.groupBy(own.alias("unit")).agg(F.sum(size(F.col(text_col))).alias("size")), shards).first()
    if found is None:
        return F.lit(0)
    place = sum(((own >= cut).cast("int") for cut in found["cuts"]), F.lit(len(found["alone"])))
    for i, alone in enumerate(found["alone"]):
        place = F.when(own == alone, i).otherwise(place)
    return place


def number(rows: DataFrame, by: str) -> DataFrame:
    """Adds ``slot``: numbers without gaps from 0 for the rows of each value of ``by``.

    ``rows`` must be stored, with ``row`` from ``monotonically_increasing_id``. Rows are ranked within the
    partition that they were written by, so a value with very many rows is spread over many tasks.
    """
    parted = rows.withColumn("part", F.shiftright("row", 33))
    before = Window.partitionBy(by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy("part", by).count().withColumn("start", F.coalesce(F.sum("count").over(before), F.lit(0))).select("part", by, "start")
    rank = F.row_number().over(Window.partitionBy("part", by).orderBy("row")) - 1
    return parted.withColumn("rank", rank).join(starts, ["part", by]).withColumn("slot", F.col("start") + F.col("rank")).drop("part", "rank", "start", "row")


def place(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = SHARDS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot, its number within the shard."""
    text = F.col(text_col)
    placed = docs.select(F.col(id_col).alias("doc_id"), size(text).alias("size"), F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), shard(docs, text_col, shards).alias("shard"))
    folder = run_dir(docs.sparkSession, "shards")
    placed.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    return number(docs.sparkSession.read.parquet(folder), "shard")


def write_shards(docs: DataFrame, folder: str, text_col: str = "text", shards: int = SHARDS) -> None:
    """Writes the rows of ``docs`` as one sub-folder per shard, ``shard=0`` and so on. The column replaces one of that name."""
    docs.withColumn("shard", shard(docs, text_col, shards)).write.partitionBy("shard").parquet(folder)
