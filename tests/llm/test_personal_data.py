import hashlib
import re

from statloom.llm import personal_data, queries

# All addresses and numbers are made up for these tests.
TEXTS = [
    None, "", "a@b.cc", "x a.b+c@host-1.example.org, y@z", "a@b@c.dd", "a@b.cc_d@e.ff", "a@b.cc.dd@e.ff", "a@-.b", "@b.cc a@", "é.x@b.cc",
    "1.2.3.4", "1.2.3.4.5.6.7.8.9", "1.2.3.256 1.2.3.4", "1.2..3.4.5.6", "01.002.0003.4", "1" * 5000 + ".1.1.1",
    "4111 1111 1111 1111", "4111-1111 1111-1111 x", "4111111111111112", "0000000000000", "4  1", "4111 1111 1111 1111 5",
    "+1 (555) 010-0199", "+1 2", "+12345678", "+123456789", "+1234567890123456", "++1 555 010 0199 )", "call +44 20 7946 0000.",
    "a" * 100_000 + "@", "9" * 100_000, "+1" + "(" * 50_000,
]


def brute(text):
    text, found = text or "", []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text) if len(text) < 20_000 else ():
        found.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if len(text) < 20_000 else ():
        if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in re.sub("[^0-9]", "", m[0])]
        if 13 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))) % 10 == 0:
            found.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def test_plain_data_equals_brute_force(documents, stored, spark):
    got = {r["doc_id"]: r for r in queries.personal_data_spans(spark, stored(documents=documents(TEXTS))).collect()}
    for i, text in enumerate(TEXTS):
        found = brute(text)
        assert [got[i][f"n_{k}"] for k in personal_data.KINDS] == [sum(f[0] == k for f in found) for k in personal_data.KINDS], text and text[:60]
        assert got[i]["base_sha256"] == hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in found).encode()).hexdigest()


def test_disguises_map_back_to_the_source():
    cases = {
        "write to jo.doe [at] mail (dot) example.org now": ("email", "jo.doe [at] mail (dot) example.org"),
        "write to jo at example dot org now": ("email", "jo at example dot org"),
        "é jо@exаmple.org": ("email", "jо@exаmple.org"),
        "card ４１１１ １１１１ １１１１ １１１１!": ("card", "４１１１ １１１１ １１１１ １１１１"),
        "ring plus four four two zero seven nine four six zero today": ("phone", "plus four four two zero seven nine four six zero"),
        "host one nine two dot one six eight dot one dot two ok": ("ip", "one nine two dot one six eight dot one dot two"),
    }
    for text, (kind, source) in cases.items():
        hidden = [(k, text[a:b]) for k, a, b, disguised in personal_data.find(text) if disguised]
        assert (kind, source) in hidden, (text, hidden)


def hidden(text):
    return [(k, text[a:b]) for k, a, b, disguised in personal_data.find(text) if disguised]


def test_dots_are_undone_without_an_at_word():
    # Made-up addresses.
    for source in ("jo@example[dot]com", "jo@example dot com", "jo@example dot co dot uk", "jo@mail.example dot com", "jo [at] example dot com", "jo＠exаmple dot com"):
        assert ("email", source) in hidden(f"mail {source} now"), source
    assert hidden("host 10[dot]0[dot]0[dot]1 is up") == [("ip", "10[dot]0[dot]0[dot]1")]
    assert hidden("mail jo@example.com dot your i") == []


def test_spelled_and_written_digits_mix_at_any_length():
    # Made-up numbers.
    cases = {
        "ip": ["one zero dot zero dot zero dot one", "eight dot eight dot eight dot eight", "10 dot 0 dot zero dot 1", "eight[dot]eight[dot]8[dot]eight"],
        "phone": ["+44 20 seven nine four six 0958", "plus 44 20 seven nine four six 0958", "+1 (five five five) 010-0199"],
        "card": ["4111 one one one one 1111 1111", "four one one one 1111-1111 1111"],
    }
    for kind, sources in cases.items():
        for source in sources:
            assert (kind, source) in hidden(f"use {source}, please"), source
    assert hidden("the two 10.0.0.1 hosts") == []
    assert hidden("one of 3, two or three dot 5 and 20 plus 100 000 000") == []


def test_clean_texts_stay_clean():
    for text in ("Look at the dot on the map.", "one two three", "Привет, мир", "meet at noon (at home)", "No. 12 at 3.5 or 4"):
        assert personal_data.find(text) == []


def test_redaction():
    text = "a@b.cc and 1.2.3.4"
    assert personal_data.redact(text, personal_data.find(text)) == "[email] and [ip]"
