import math
import random
import re
from collections import Counter

from statloom.llm import quality_rules, queries


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 5)}
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def made_up_texts():
    """Plain prose of common and rare made-up words; every fifth text has symbols behind its words."""
    rng = random.Random(9)
    common = [f"{a}{b}" for a in "klmn" for b in "aeiou"]
    prose = lambda n, tail: " ".join((rng.choice(common) if rng.random() < 0.6 else f"w{rng.randrange(9999)}".translate({48 + d: "abcdefghij"[d] for d in range(10)})) + tail for _ in range(n))
    return [prose(rng.choice([300, 600]), rng.choice(["$$$", "%%%"]) if i % 5 == 0 else "") for i in range(200)]


def test_counts_equal_brute_force_and_symbols_are_rejected(documents, stored, spark):
    prose = made_up_texts()
    odd = [None, "", " \n\n", "a b c d e f g h i j", "a b c d e\n" * 4, "x " * 30, "é 🙂 # \x0b \x00  |", "a b c d e a b c d e f g h i j k l m n o p q r s t u v w x y z 1 2 3 4 5 6 7 8 9", "l\nl \nl\n\tl\nl"]
    got = {r["doc_id"]: r for r in queries.rule_verdicts(spark, stored(documents=documents(prose + odd))).collect()}
    for i, text in enumerate(prose + odd):
        assert tuple(got[i])[1:7] == brute(text), text
        assert not (got[i]["base_failed"] and got[i]["kept"])
    assert [got[i]["kept"] for i in range(200)] == [i % 5 > 0 for i in range(200)]


def test_a_rare_language_has_its_own_reference(spark):
    # Made-up texts: one long document among three hundred short ones, and a language with too few words.
    rows = [("one two three four " * 10, "en")] * 300 + [("uno due tre " * 4000, "it"), ("eins zwei " * 50, "de")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = quality_rules.references(docs)
    assert [r.language for r in found] == ["en", "it"]
    many = [quality_rules.Reference(f"l{i}", found[0].classes, {f"w{i}_{k}": 0.02 for k in range(20)}) for i in range(200)]
    judged = quality_rules.judge(docs.where("lang = 'it'"), many + found).first()
    assert judged["distance"] < 0.01


def test_no_references_and_empty_table(documents):
    docs = documents(["one two three four five six seven eight nine ten"])
    assert quality_rules.judge(docs, []).first()["kept"]
    assert quality_rules.references(documents([])) == []


def jensen_shannon(p, q):
    """Distance of two lists of shares, each completed by one outcome for all the rest."""
    p, q = ([*x, max(1 - sum(x), 0.0)] for x in (p, q))
    half = lambda x: sum(a * math.log2(2 * a / (a + b)) for a, b in zip(x, q if x is p else p) if a > 0)
    return math.sqrt(max((half(p) + half(q)) / 2, 0.0))


def test_references_and_distances_equal_brute_force(spark):
    """References are exact however rows are split; a document's distance is the mean of two to the closest one."""
    rng = random.Random(4)
    # Made-up texts of two languages with words of Zipf-like frequency, many of them nearly tied.
    rows = [(" ".join(f"{lang}{int(rng.paretovariate(0.7)) % 5000}{rng.choice(['', '', '!', '$'])}" for _ in range(90)), lang) for lang in ("En", "it") for _ in range(150)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = quality_rules.references(docs.repartition(3))
    assert found == quality_rules.references(docs.repartition(17))
    for r in found:
        words = Counter(w for text, lang in rows if lang == r.language for w in text.split())
        top = sorted(words.items(), key=lambda x: (-x[1], x[0]))[: quality_rules.COMMON_WORDS]
        assert r.words == {w: n / words.total() for w, n in top}
    classes = {"upper": r"[A-Z]", "symbol": r"[#*$%&|<>]", "mark": r"[0-9!]"}
    for r in quality_rules.judge(docs, found).collect():
        words, chars = Counter(r["text"].split()), len("".join(r["text"].split()))
        own = [len(re.findall(p, r["text"])) / chars for p in classes.values()]
        want = min((jensen_shannon(own, [f.classes[c] for c in classes]) + jensen_shannon([words[w] / words.total() for w in f.words], list(f.words.values()))) / 2 for f in found)
        assert abs(r["distance"] - want) < 1e-9
