import re

from cabflow.llm.decontamination import find_contamination
from tests.llm.texts import ODD_TEXTS, documents, random_texts


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items):
    """Compare every window of every item with every place of the text."""
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(10, len(item))
        windows = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(str(item_id))
    return len(own), len(hit), sorted(found)


def check(spark, texts, items, **options):
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = find_contamination(documents(spark, texts, n_hit=["old"]), table, **options).collect()
    assert len(rows) == len(texts)
    hits = 0
    for r in rows:
        assert (r.n_words, r.n_hit, r.item_ids) == expected(texts[r.doc_id], items), texts[r.doc_id]
        assert r.n_hit == sum(s["end"] - s["first"] for s in r.hit_spans)
        assert r.contaminated == (r.n_hit > 0)
        hits += r.contaminated
    return hits


def test_equals_comparison_of_all_windows(spark):
    texts = random_texts(150, ("ab", "Cd", "é,"), 60) + ODD_TEXTS
    items = list(enumerate(random_texts(25, ("ab", "cd", "É", "é"), 30, seed=2) + [None, "", "日本語", "a b"]))
    assert check(spark, texts, items) > 20


def test_blocks_of_items_give_the_same_result(spark):
    texts = random_texts(60, ("ab", "cd"), 40)
    items = list(enumerate(random_texts(20, ("ab", "cd"), 25, seed=3)))
    assert check(spark, texts, items, block_bytes=200) > 5


def test_passage_of_exactly_ten_words_is_found_and_nine_are_not(spark):
    item = " ".join(f"w{i}" for i in range(30))
    texts = ["x " + " ".join(f"w{i}" for i in range(a, a + n)) + " y" for a in (0, 7, 20) for n in (9, 10)]
    assert check(spark, texts, [(1, item)]) == 3


def test_empty_tables(spark):
    assert check(spark, ["a b c"], []) == 0
    assert find_contamination(documents(spark, ["a"]).limit(0),
                              spark.createDataFrame([(1, "a")], "item_id long, text string")).count() == 0
