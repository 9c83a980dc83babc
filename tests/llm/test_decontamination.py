import hashlib
import random
import re

from statloom.llm import decontamination, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items):
    for i, text in docs:
        own, hit, found = words(text), set(), set()
        for item, t in items:
            w = words(t)
            n = min(10, len(w))
            for k in range(len(w) - n + 1 if n else 0):
                for at in range(len(own) - n + 1):
                    if own[at : at + n] == w[k : k + n]:
                        hit |= set(range(at, at + n))
                        found.add(str(item))
        yield i, len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def made_up_rows():
    rng = random.Random(4)
    vocabulary = ["a", "b", "É", "x9", "naïve", "don", "t"]
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(n))) for i, n in enumerate([0, 2, 9, 10, 11, 30, 30, 12, 3])]
    items += [(20, None), (21, "?!"), (22, "B, a b"), (5, "b b b b b b b b b b b")]
    docs = [None, "", "?!", "a"]
    for _ in range(40):
        text = " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(40)))
        docs.append(text + ", " + rng.choice(items[:9])[1].upper().replace(" ", rng.choice([" ", "-", "\n\n"])) + " " + text[:20])
    return list(enumerate(docs)), items


def test_hits_equal_brute_force(documents, stored, spark, monkeypatch):
    docs, items = made_up_rows()
    tables = stored(documents=documents(docs), benchmark=spark.createDataFrame(items, "item_id long, text string"))
    expected = set(brute(docs, items))
    assert {tuple(r) for r in queries.benchmark_leaks(spark, tables).collect()} == expected
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 25)
    assert {tuple(r) for r in queries.benchmark_leaks(spark, tables).collect()} == expected


def test_passages_or_documents_are_removed(documents, spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = documents([f"Before, {passage.upper()}! after", "clean text", None])
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    spans = decontamination.scan(docs["text"], items)["spans"]
    assert [r[0] for r in docs.select(decontamination.remove_spans(docs["text"], spans)).collect()] == ["Before, ! after", "clean text", ""]
    assert [r["doc_id"] for r in decontamination.remove_documents(docs, items).collect()] == [1, 2]


def test_empty_tables(documents, spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.remove_documents(documents(["a b"]), items).count() == 1
    assert decontamination.remove_documents(documents([]), items).count() == 0
