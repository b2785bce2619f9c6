import random
import re

import numpy as np

import corpus_pipeline
from cabflow.llm import near_duplicates
from cabflow.llm.components import connected_components
from tests.llm.texts import ODD_TEXTS, documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return ({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5
            else {tuple(words)} if words else set())


def components(count, links):
    root = list(range(count))
    for a, b in links:
        a, b = root[a], root[b]
        root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def expected(texts, percent=85):
    """Compare all pairs."""
    sets = [shingles(t) for t in texts]
    return sets, components(len(texts), [
        (i, j) for j, b in enumerate(sets) for i, a in enumerate(sets[:j])
        if a and 100 * len(a & b) >= percent * len(a | b)])


def copies(rng, words, count, most_changes):
    """A text and copies of it with some words replaced."""
    base = [rng.choice(words) for _ in range(rng.randrange(60, 200))]
    for _ in range(count):
        text = base.copy()
        for _ in range(rng.randrange(most_changes + 1)):
            text[rng.randrange(len(text))] = rng.choice(words)
        yield " ".join(text)


def check(spark, texts):
    rows = near_duplicates.find_near_duplicates(documents(spark, texts)).collect()
    sets, root = expected(texts)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root[r.doc_id]), r
        assert r.kept == (r.doc_id == r.component_id)
    return root


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    texts = [t for size in (2, 2, 3, 5, 10, 150) for t in copies(rng, words, size, 4)]
    texts += ODD_TEXTS + ["Two words", "two  WORDS", texts[0].upper()]
    rng.shuffle(texts)
    assert len(set(check(spark, texts))) < len(texts) - 50


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL_SHINGLES", 1000)
    check(spark, list(copies(random.Random(5), [f"w{i}" for i in range(500)], 60, 5)))


def test_bands_suit_the_threshold():
    for percent in (1, 30, 50, 80, 85, 95, 100):
        bands, rows = near_duplicates.banding(percent)
        assert (1 - (percent / 100) ** rows) ** bands <= 1 / 180_000
    assert near_duplicates.banding(80) == (40, 6)
    assert near_duplicates.banding(85) == (32, 7)


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    texts = []
    for k in range(20):
        words = [f"w{k}x{i}" for i in range(100)]
        texts.append(" ".join(words))
        words[30] = words[60] = f"new{k}"
        texts.append(" ".join(words))  # shares 86 of 106 shingles
    left = corpus_pipeline.one_of_each_group(spark, documents(spark, texts), "").collect()
    assert sorted(r.doc_id for r in left) == list(range(0, 40, 2))


def test_repeated_and_missing_ids(spark):
    text = "one text of more than five words"
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, "another text"), (2, None)],
                                 "doc_id long, text string")
    rows = near_duplicates.find_near_duplicates(docs).collect()
    assert sorted(map(str, ((r.doc_id, r.component_id, r.kept) for r in rows))) == [
        "(1, 1, True)", "(1, 1, True)", "(2, 2, True)", "(None, 1, False)", "(None, None, True)"]
    left = near_duplicates.drop_near_duplicates(docs).collect()
    assert sorted(map(str, map(tuple, left))) == [
        "(1, 'one text of more than five words')", "(2, None)", "(None, 'another text')"]
    for find in (near_duplicates.find_near_duplicates, near_duplicates.drop_near_duplicates):
        assert find(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_random_links(spark):
    rng = np.random.default_rng(1)
    links = [(i, i + 1) for i in range(40)] + [(int(a), int(b)) for a, b in rng.integers(50, 250, (120, 2))]
    found = {r.node: r.root for r in connected_components(
        spark.createDataFrame(links + [(None, 3), (7, 7)], "x long, y long")).collect()}
    for node, root in enumerate(components(250, links)):
        assert found.get(node, node) == root
