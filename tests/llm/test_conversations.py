from cabflow.llm.conversations import rotate_perspectives


def table(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


def test_every_speaker_is_the_assistant_once(spark):
    # A dialogue made up for the test.
    turns = table(spark, [(1, 1, "ann", "Hi."), (1, 0, "system", "Be kind."), (1, 2, "bob", "Héllo."), (1, 3, "ann", "Bye.")])
    rows = {r.perspective: r for r in rotate_perspectives(turns).collect()}
    assert set(rows) == {"ann", "bob"}
    assert rows["ann"].rendered == ("<|system|>\nBe kind.<|end|>\n<|assistant|>\nHi.<|end|>\n"
                                    "<|user:bob|>\nHéllo.<|end|>\n<|assistant|>\nBye.<|end|>\n")
    learned = {p: [r.rendered[a:b] for a, b in r.trained] for p, r in rows.items()}
    assert learned == {"ann": ["Hi.<|end|>\n", "Bye.<|end|>\n"], "bob": ["Héllo.<|end|>\n"]}


def test_long_conversations_come_in_parts(spark):
    turns = table(spark, [(1, i, "ab"[i % 2], str(i)) for i in range(200)])
    rows = rotate_perspectives(turns).orderBy("perspective", "part").collect()
    assert [(r.perspective, r.part) for r in rows] == [(p, n) for p in "ab" for n in range(4)]
    whole = "".join(r.rendered for r in rows if r.perspective == "a")
    assert whole.count("<|assistant|>") == whole.count("<|user:b|>") == 100
    assert whole.index("\n41<") < whole.index("\n128<")


def test_nulls_repeats_and_empty_table(spark):
    turns = table(spark, [(None, 0, None, "x"), (None, None, "a", None), (2, 0, "system", "alone"), (3, 0, "a", "t"), (3, 0, "a", "t")])
    rows = {(r.conv_id, r.perspective, r.part): r.rendered for r in rotate_perspectives(turns).collect()}
    assert rows == {(None, "unnamed", 0): "<|assistant|>\nx<|end|>\n", (None, "unnamed", -1): "<|user:a|>\n<|end|>\n",
                    (None, "a", 0): "<|user:unnamed|>\nx<|end|>\n", (None, "a", -1): "<|assistant|>\n<|end|>\n",
                    (3, "a", 0): "<|assistant|>\nt<|end|>\n" * 2}
    assert rotate_perspectives(turns.limit(0)).count() == 0
