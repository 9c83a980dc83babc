import random
import zlib
from collections import Counter, defaultdict

import pytest

from statloom.llm import queries, sharding


def smallest_capacity(sizes, shards):
    """By trying every capacity in turn."""
    for capacity in range(max(sizes), sum(sizes) + 1):
        n, taken = 1, 0
        for s in sizes:
            n, taken = (n, taken + s) if taken + s <= capacity else (n + 1, s)
        if n <= shards:
            return capacity


@pytest.mark.parametrize("seed", range(6))
def test_capacity_is_the_smallest_feasible_one(spark, seed):
    rng = random.Random(seed)
    sizes = [rng.choice([1, 5, rng.randint(1, 60), 300 if seed % 2 else 2]) for _ in range(rng.randint(1, 60))]
    found = sharding.shard_cuts(spark.createDataFrame(list(enumerate(sizes)), "unit int, size long"), 5).first()
    alone, rest = [sizes[i] for i in found["alone"]], [(i, s) for i, s in enumerate(sizes) if i not in found["alone"]]
    for k, s in enumerate(alone):
        assert s * (5 - k) > sum(alone[k:]) + sum(s for _, s in rest)
    if rest:
        assert found["capacity"] == smallest_capacity([s for _, s in rest], 5 - len(alone))
        shards = Counter()
        for i, s in rest:
            shards[sum(i >= cut for cut in found["cuts"])] += s
        assert len(shards) <= 5 - len(alone)
        assert max(shards.values()) == found["capacity"]


def test_every_document_has_its_place(documents, stored, spark):
    rng = random.Random(2)
    texts = [None, "", "é\x00 你好", "y" * 20000] + ["copied " * 50] * 300 + ["x" * rng.randint(0, 900) + str(i) for i in range(1500)]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id"), (7, "id twice")]
    got = queries.shards(spark, stored(documents=documents(rows))).collect()

    sizes = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter(tuple(r)[:3] for r in got) == sizes
    slots, of, total = defaultdict(list), defaultdict(set), Counter()
    for r in got:
        slots[r["shard"]].append(r["slot"])
        of[r["text_crc32"]].add(r["shard"])
        total[r["shard"]] += r["size"]
        assert (r["law"], r["grown_shard"]) == ("bytes", None)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of.values())
    assert set(slots) == set(range(24))
    # The copies fill a shard of their own, and the others share the rest evenly but for the longest text.
    largest, *others = sorted(total.values(), reverse=True)
    assert largest == 300 * 358
    assert others[0] <= sum(others) / 23 + 20008


def test_shards_are_written_whole(documents, tmp_path, spark):
    docs = documents(["a", "b", "b", None, ""])
    sharding.write_shards(docs, f"{tmp_path}/out", shards=3)
    back = spark.read.parquet(f"{tmp_path}/out")
    assert sorted(map(str, back.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    assert back.select("text", "shard").distinct().groupBy("text").count().where("count > 1").isEmpty()


def test_clashing_columns_and_an_empty_table(documents):
    clash = documents(["a", "b"]).withColumnsRenamed({"lang": "size", "source": "shard", "n_chars": "row"})
    assert sharding.place(clash, shards=2).columns == ["shard", "doc_id", "size", "text_crc32", "slot"]
    assert sharding.place(documents([])).collect() == []
