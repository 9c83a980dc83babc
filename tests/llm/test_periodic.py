import hashlib
import random

import numpy as np
import pytest

from statloom.llm import periodic, queries


def brute(words):
    """All runs, by comparing the words at every distance."""
    n, out = len(words), {}
    for p in range(1, n // 4 + 1):
        start = 0
        for i in range(n - p + 1):
            if i == n - p or words[i] != words[i + p]:
                length = i + p - start
                if length >= max(6, 4 * p):
                    out.setdefault((start, length), p)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in out.items())


def made_up_words(rng):
    """Stretches of few different words, some of them repeated over and over, cut off anywhere."""
    words = []
    for _ in range(rng.randint(1, 6)):
        part = [rng.choice("abcd" if rng.random() < 0.5 else "ab") for _ in range(rng.randint(1, 40))]
        times = rng.choice([1, 2, 4, 5, 9])
        words += (part * times)[: len(part) * times - rng.randint(0, len(part) - 1)]
    return words


def from_tiles(words):
    found = {}
    for octave, start, lead, tile in periodic.tiles(periodic.numbers(words)):
        for p, a, b in periodic.fragments(tile, octave, lead):
            found.setdefault(p, []).append((start + a, start + b))
    runs = []
    for p, spans in found.items():
        joined = []
        for a, b in sorted(spans):
            if joined and a <= joined[-1][1] - p:
                joined[-1][1] = max(b, joined[-1][1])
            else:
                joined.append([a, b])
        runs += [(a, b - a, p) for a, b in joined if b - a >= max(6, 4 * p)]
    return sorted(runs)


@pytest.mark.parametrize("tile", [8, 64, 4096])
def test_tiles_find_every_run(tile, monkeypatch):
    monkeypatch.setattr(periodic, "TILE", tile)
    for seed in range(400):
        words = made_up_words(random.Random(seed))
        assert from_tiles(words) == brute(words), seed


@pytest.mark.parametrize("together", [1, 200, 1 << 16])
def test_no_text_with_a_run_is_passed_over(together, monkeypatch):
    monkeypatch.setattr(periodic, "TOGETHER", together)
    texts = [made_up_words(random.Random(seed)) for seed in range(300)] + [[], ["a"] * 6, ["a"] * 5]
    found = periodic.suspicious([" ".join(t).encode() for t in texts])
    assert all(f or not brute(t) for f, t in zip(found, texts))
    assert not found[300] and found[301]


def test_smallest_period():
    for part, times in ([1], 12), ([1, 2], 9), ([1, 1, 2], 4), ([1, 2, 1], 1), ([1, 2, 1, 2, 1], 6):
        assert periodic.smallest_period(np.array(part * times)) == len(part)


def digest(doc_id, text):
    words = (text or "").encode().split()
    runs = brute(words)
    keep = [True] * len(words)
    for s, n, p in runs:
        keep[s + p : s + n] = [False] * (n - p)
    longest = max(runs, key=lambda r: (r[1], -r[0], -r[2]), default=(None, None, None))
    sha = lambda b: hashlib.sha256(b).hexdigest()
    lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
    return (doc_id, len(runs), *longest, 1000 * longest[1] // longest[2] if runs else None, sha(lines.encode()), sha(b" ".join(w for w, k in zip(words, keep) if k)))


def test_rows_equal_brute_force(documents):
    rng = random.Random(1)
    texts = [None, "", " \n", "a", "É " * 6, "a\x85b " * 7, "x y z\n" * 5, "same text " * 9, "same text " * 9]
    texts += [rng.choice(" \n\t").join(made_up_words(rng)) for _ in range(80)]
    rows = [*enumerate(texts), (None, "b c " * 5), (None, "b c " * 5), (3, "id twice " * 4)]
    docs = documents(rows).withColumnsRenamed({"lang": "runs", "source": "row", "n_chars": "tiles"})
    got = sorted((tuple(r) for r in queries.run_digests(docs).collect()), key=str)
    assert got == sorted((digest(*r) for r in rows), key=str)
    found = periodic.with_runs(docs)
    assert found.columns == ["doc_id", "text", "row", "tiles", "runs"]


def test_a_long_text_is_put_together_from_many_tiles(documents):
    part = [f"w{i}" for i in range(700)]
    text = " ".join(["start"] + part * 30 + ["x"] * 30000 + ["end"])
    (row,) = periodic.with_runs(documents([text])).select("runs").collect()
    assert [tuple(r) for r in row["runs"]] == [(1, 21000, 700), (21001, 30000, 1)]


def test_empty_table(documents):
    assert periodic.with_runs(documents([])).collect() == []
