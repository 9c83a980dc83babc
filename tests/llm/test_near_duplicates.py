import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from statloom.llm import queries, simhash


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(rows):
    prints = {i: brute_fingerprint(t) for i, t in rows}
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in prints:
        for j in prints:
            if i < j and (prints[i] ^ prints[j]).bit_count() <= 4:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {(i, f"{prints[i]:016x}", find(i)) for i in prints}


def made_up_texts():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    texts = [None, "", " \t\n", "One", "one two THREE", "É é ß x y z", "Ärger \x00 mit Öl und É"]
    for _ in range(40):
        text = [rng.choice(words) for _ in range(rng.choice([5, 60, 400]))]
        texts.append(" ".join(text))
        for _ in range(rng.randrange(4)):
            text = list(text)
            text[rng.randrange(len(text))] = rng.choice(words)
            texts.append("\n".join(text))
    return list(enumerate(texts)) + [(900, "one two three")]


def test_components_equal_brute_force(documents, stored, spark):
    rows = made_up_texts()
    got = queries.near_duplicate_components(spark, stored(documents=documents(rows)))
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    assert {tuple(r) for r in got.collect()} == brute_components(rows)


@pytest.mark.parametrize("most", range(6))
def test_every_pair_within_so_many_bits_is_found(spark, most):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 1 << 63, 60)
    prints = set(base.tolist())
    for x in base.tolist():
        for bits in range(1, 7):
            y = x
            for b in rng.choice(63, bits, replace=False).tolist():
                y ^= 1 << b
            prints.add(y)
    expected = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= most}
    got = simhash.links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), most)
    assert {tuple(r) for r in got.collect()} == expected


def test_only_one_of_two_fingerprints_visits_the_other(spark):
    rng = np.random.default_rng(6)
    prints = spark.createDataFrame([(p,) for p in rng.integers(-(1 << 63), 1 << 63, 2000).tolist()], "fingerprint long")
    p = F.col("fingerprint")
    got = prints.select(simhash.homes(p).alias("homes"), *(simhash.visits(p, k, 2 - k).alias(f"v{k}") for k in (0, 1))).collect()
    assert all(a < r["homes"][k] for r in got for k in (0, 1) for a in r[f"v{k}"])
    # 105.7 anchors are near enough to a first half and 14.3 to a second one. Half of the others lie below the home.
    assert 50 < sum(len(r["v0"]) + len(r["v1"]) for r in got) / len(got) < 70


def test_long_chains_become_one_component(spark):
    chain = [(i, i + 1) for i in range(200)] + [(500, 400), (500, 450)]
    got = {r["node"]: r["root"] for r in simhash.components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 201)} | {450: 400, 500: 400}


def test_one_document_of_each_group_stays(documents):
    docs = documents([(5, "a b c d e"), (3, "A b c d e"), (None, "a b c d e"), (7, "other words here"), (None, "x y")])
    kept = simhash.keep_first(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or -1, r["text"]) for r in kept.collect()) == [(-1, "a b c d e"), (-1, "x y"), (3, "A b c d e"), (7, "other words here")]


def test_empty_table(documents, spark):
    assert simhash.near_duplicates(documents([])).collect() == []
    assert simhash.keep_first(documents([])).collect() == []
