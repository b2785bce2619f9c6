import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from cabflow.llm.radix import with_places
from cabflow.llm.target_sampling import resample
from tests.llm.texts import ODD_TEXTS, documents, random_texts

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def features(text, longest, buckets):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(WORD, text)
    grams = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(g.encode()) % buckets for g in grams]


def expected(texts, target, longest, buckets, percent, min_words):
    docs = [features(t, longest, buckets) for t in texts]
    source, wanted = Counter(b for _, d in docs for b in d), Counter(b for t in target for b in features(t, longest, buckets)[1])
    s_all, t_all = sum(source.values()), sum(wanted.values())
    rows = []
    for i, (words, found) in enumerate(docs):
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((source[b] + 1) * (t_all + buckets))))
                 for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, words, len(found), weight,
                     weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    for rank, row in enumerate(able[:len(able) * percent // 100], 1):
        row[5] = rank
    return [tuple(r) for r in rows]


@pytest.mark.parametrize("longest, buckets, percent", [(1, 10_000, 10), (2, 50, 60), (3, 7, 100)])
def test_equals_a_plain_reading(spark, longest, buckets, percent):
    texts = ODD_TEXTS + random_texts(200, ("Ab", "cd.", "É", "x" * 200, "gh-1")) + ["ab cd " * 30] * 3
    target = ["ab ab gh", None, "", "É 1 " * 8]
    found = resample(documents(spark, texts), documents(spark, target), percent=percent, longest=longest,
                     buckets=buckets)
    assert found.columns == ["doc_id", "n_words", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect())) == expected(texts, target, longest, buckets, percent, 20)


def test_documents_like_the_target_are_drawn(spark):
    texts = [("red green blue " if i % 10 == 0 else "one two three ") * 20 for i in range(300)]
    ranked = resample(documents(spark, texts), documents(spark, ["green blue red"] * 50)).where("rank is not null").collect()
    assert len(ranked) == 30 and sum(r.doc_id % 10 == 0 for r in ranked) > 25


def test_missing_and_repeated_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, "a b " * 20) for i in (None, 3, 3, None, -4)], "doc_id long, text string")
    rows = resample(docs, docs, percent=100).collect()
    assert sorted(r["rank"] for r in rows) == [1, 2, 3, 4, 5]
    assert resample(docs.limit(0), docs).count() == 0
    assert resample(docs, docs.limit(0)).where("rank is null").count() == 5


def test_places_follow_the_order_of_all_keys(spark, monkeypatch):
    monkeypatch.setattr("cabflow.llm.radix.BLOCK_ROWS", 16)
    monkeypatch.setattr("cabflow.llm.radix.DIGIT_BITS", 5)
    rng = random.Random(3)
    rows = [(rng.choice([None, 5, -7, 2**62, -2**63]), rng.choice([None, rng.randrange(-900, 900)])) for _ in range(300)]
    found = with_places(spark.createDataFrame(rows, "a long, b long").repartition(7), ["a", "b"]).collect()
    assert sorted(r.place for r in found) == list(range(300))
    ordered = [(r.a, r.b) for r in sorted(found, key=lambda r: r.place)]
    assert ordered == sorted(rows, key=lambda r: [(x is None, x or 0) for x in r])
    same = with_places(spark.createDataFrame([(1,)] * 9, "a long").repartition(3), ["a"])
    assert sorted(r.place for r in same.collect()) == list(range(9))
