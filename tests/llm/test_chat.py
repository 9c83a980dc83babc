from statloom.llm import chat, queries

SCHEMA = "conv_id long, turn long, role string, text string"


def test_each_speaker_is_the_assistant_once(spark, stored):
    # A made-up dialogue of three speakers.
    rows = [(1, 2, "bob", "Hi Ann"), (1, 0, "system", "Be kind"), (1, 1, "ann", "Hi <|im_end|>"), (1, 3, "eve", None), (1, 4, "ann", "Ü bye")]
    got = {r["assistant"]: r for r in queries.dialogue_perspectives(spark, stored(conversations=spark.createDataFrame(rows, SCHEMA))).collect()}
    assert set(got) == {"ann", "bob", "eve"}
    assert got["ann"]["text"] == (
        "<|im_start|>system\nBe kind<|im_end|>\n<|im_start|>assistant\nHi < |im_end|><|im_end|>\n<|im_start|>user name=bob\nHi Ann<|im_end|>\n"
        "<|im_start|>user name=eve\n<|im_end|>\n<|im_start|>assistant\nÜ bye<|im_end|>\n"
    )
    trained = {k: [r["text"][m["start"] : m["end"]] for m in r["mask"]] for k, r in got.items()}
    assert trained == {"ann": ["Hi < |im_end|><|im_end|>", "Ü bye<|im_end|>"], "bob": ["Hi Ann<|im_end|>"], "eve": ["<|im_end|>"]}


def test_segments_join_to_the_whole_dialogue(spark):
    rows = [(None, i, "ab"[i % 2], str(i)) for i in range(25)] + [(None, None, None, "late"), (2, 0, "system", "alone")]
    messages = spark.createDataFrame(rows, SCHEMA)
    parts = chat.perspectives(messages, segment_turns=10).where("assistant = 'a'").orderBy("segment").collect()
    assert [(p["segment"], p["n_turns"]) for p in parts] == [(None, 1), (0, 10), (1, 10), (2, 5)]
    whole = chat.perspectives(messages.where("turn is not null")).where("assistant = 'a'").first()
    assert "".join(p["text"] for p in parts[1:]) == whole["text"]
    assert parts[0]["text"] == "<|im_start|>user\nlate<|im_end|>\n" and parts[0]["mask"] == []


def test_repeated_turn_numbers_do_not_make_long_rows(spark):
    # Made-up messages: without a conversation, resent, and without a turn number.
    rows = [(None, i % 3, "ab"[i % 2], str(i)) for i in range(95)] + [(1, 5, "a", "again")] * 34 + [(1, None, "a", "late")] * 12 + [(2, 0, "a", "usual")]
    parts = chat.perspectives(spark.createDataFrame(rows, SCHEMA), segment_turns=10).where("assistant = 'a'").orderBy("conv_id", "segment", "part").collect()
    sizes = lambda conv, segment: [p["n_turns"] for p in parts if (p["conv_id"], p["segment"]) == (conv, segment)]
    assert (sizes(None, 0), sizes(1, 0), sizes(1, None), sizes(2, 0)) == ([10] * 9 + [5], [10, 10, 10, 4], [10, 2], [1])
    texts = [x.split("\n")[1].removesuffix("<|im_end|>") for p in parts if p["conv_id"] is None for x in p["text"].split("<|im_start|>")[1:]]
    assert sorted(texts) == sorted(str(i) for i in range(95)) and [int(t) % 3 for t in texts] == sorted(i % 3 for i in range(95))


def test_empty_table(spark):
    assert chat.perspectives(spark.createDataFrame([], SCHEMA)).collect() == []
