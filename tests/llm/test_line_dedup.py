import hashlib
import re
from collections import defaultdict

import numpy as np

from statloom.llm import line_dedup, queries

LONG = "A line of enough letters"


def brute(rows):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for i, t in rows:
        for line in (t or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    for i, t in rows:
        lines = (t or "").split("\n")
        left = [x for x in lines if len(holders.get(key(x), ())) < 3 or max(holders[key(x)]) == i]
        yield i, len(lines), len(lines) - len(left), hashlib.sha256("\n".join(left).encode()).hexdigest()


def made_up_rows():
    umlauts = "ü" * 19
    return list(
        enumerate(
            [None, "", f"{LONG}\nx\n{LONG}", f" {LONG.upper()}\t\ny", f"{LONG}\n", umlauts, umlauts, umlauts, umlauts + "ü", umlauts + "ü\r", umlauts + "ü"]
            + [f"only two of these lines\n{i // 2}{'z' * 30}" for i in range(2)]
            + ["Ünequal case beyond ascii", "ünequal case beyond ascii", "ünequal case beyond ascii", " " + LONG, "\n".join([LONG] * 50)]
        )
    )


def test_lines_equal_brute_force(documents, stored, spark):
    rows = made_up_rows()
    got = queries.repeated_line_removal(spark, stored(documents=documents(rows)))
    assert got.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert {tuple(r) for r in got.collect()} == set(brute(rows))


def test_many_groups_of_filters_decide_alike(documents, monkeypatch):
    docs = documents(made_up_rows())
    whole = {tuple(r["lines"]) for r in line_dedup.dedup_lines(docs).collect()}
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 1)
    monkeypatch.setattr(line_dedup, "GROUP", 2)
    assert {tuple(r["lines"]) for r in line_dedup.dedup_lines(docs).collect()} == whole


def test_only_changed_documents_are_written_anew(documents):
    """Documents come and go; updating stored results equals starting again."""
    rows = made_up_rows()
    first, later = [r for r in rows if r[0] % 4], [r for r in rows if r[0] % 4 == 0]
    gone = [r for r in first if r[0] in (3, 5, 17)]
    left = [r for r in first if r not in gone] + later
    dropped = lambda df: {r["doc_id"]: set(r["dropped"]) for r in df.collect()}

    refs = line_dedup.references(documents(first)).checkpoint()
    before = line_dedup.dropped_lines(refs).checkpoint()
    filters = line_dedup.build_filters(line_dedup.frequent_lines(refs), 2)
    new = line_dedup.update_references(refs, line_dedup.references(documents(later)), documents(gone)).checkpoint()
    filters = line_dedup.update_filters(filters, line_dedup.frequent_lines(refs), line_dedup.frequent_lines(new), 2)
    after = line_dedup.dropped_lines(new, filters=filters, shards=2).checkpoint()

    again = line_dedup.dropped_lines(line_dedup.references(documents(left)).checkpoint())
    assert dropped(after) == dropped(again)
    old, now = dropped(before), dropped(after)
    assert {r["doc_id"] for r in line_dedup.changed(before, after).collect()} == {i for i in old.keys() | now.keys() if old.get(i) != now.get(i)}


def test_cuckoo_filter_holds_what_is_inserted_and_not_deleted():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5000, 2)).astype(np.uint64)
    held = line_dedup.CuckooFilter.of(keys[:4000])
    assert held.contains(keys[:4000]).all()
    assert held.contains(keys[4000:]).mean() < 0.01
    held.delete(keys[:2000])
    assert held.contains(keys[2000:4000]).all()
    assert held.contains(keys[:2000]).mean() < 0.01


def test_deleting_a_document_brings_its_lines_back(documents):
    docs = documents([f"{LONG}\n{i}" for i in range(3)] + [f"another line that is long\n{i}" for i in range(4)])
    refs = line_dedup.references(docs)
    before = line_dedup.frequent_lines(refs)
    after = line_dedup.frequent_lines(line_dedup.update_references(refs, refs.where("false"), docs.where("doc_id in (1, 6)")))
    assert sorted((r["n_docs"], r["keeper"]) for r in before.collect()) == [(3, 2), (4, 6)]
    assert [(r["n_docs"], r["keeper"]) for r in after.collect()] == [(3, 5)]
    filters = line_dedup.update_filters(line_dedup.build_filters(before, 2), before, after, 2).collect()
    keys = line_dedup.as_words([line_dedup.line_key(LONG.encode()), line_dedup.line_key(b"another line that is long")])
    hits = np.zeros(2, bool)
    for f in filters:
        own = line_dedup.shard_of(keys, 2) == f["shard"]
        hits[own] = line_dedup.CuckooFilter.from_bytes(f["filter"]).contains(keys[own])
    assert hits.tolist() == [False, True]


def test_rows_without_id_and_empty_table(documents):
    rows = [(None, LONG), (None, LONG), (4, LONG), (4, LONG)]
    assert sorted(r["lines"]["n_dropped"] for r in line_dedup.dedup_lines(documents(rows)).collect()) == [0, 0, 1, 1]
    assert line_dedup.dedup_lines(documents([])).collect() == []
