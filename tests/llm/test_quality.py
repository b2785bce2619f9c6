import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabflow.llm import quality
from tests.llm.texts import ODD_TEXTS, documents, random_texts


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often, repeated = Counter(windows), set()
    for i, window in enumerate(windows):
        if often[window] > 1:
            repeated |= set(range(i, i + 8))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_equal_a_plain_reading(spark):
    texts = ODD_TEXTS + random_texts(100, ("a", "B|", "é#"), 80) + ["a a\n \na a\na a", "x\n\n\nx"]
    docs = documents(spark, texts, n_words=["old"])
    for r in quality.score_quality(docs, quality.fit(docs)).collect():
        found = expected(texts[r.doc_id])
        assert tuple(r[n] for n in quality.COUNTS) == found, repr(texts[r.doc_id])
        assert r.base_failed == (found[0] < 20 or 100 * found[4] > 30 * found[0])
        assert (r.log_perplexity is None) == (len((texts[r.doc_id] or "").encode()) < 4)


def test_probabilities_after_every_context_sum_to_one(spark):
    texts = random_texts(200, ("ab", "abc", "ca", "bd"))
    model = quality.fit(documents(spark, texts))
    every = np.arange(256, dtype=np.uint32)
    for context in (b"ab ", b"abc", b"zzz", b" ca"):
        head = np.uint32(int.from_bytes(context) << 8)
        assert model._chance(head + every, 4).sum() == pytest.approx(1)


def test_model_counts_every_text(spark):
    texts = random_texts(100)
    model = quality.fit(documents(spark, texts))
    grams = {t.encode()[i:i + 4] for t in texts for i in range(len(t.encode()) - 3)}
    assert [int(g).to_bytes(4) for g in model.levels[-1].grams] == sorted(grams)


def test_rare_grams_count_in_a_large_table(spark):
    rng = np.random.default_rng(2)
    # Made-up text: nine million different four-grams, each at least twice.
    parts = [bytes(rng.integers(33, 127, 1_000_000, dtype=np.uint8)).decode() for _ in range(10)]
    docs = documents(spark, parts * 2 + ["seen only once"])
    model = quality.fit(docs)
    assert len(model.levels[-1].grams) > 8_000_000
    found = model.surprise(pa.array([parts[0][:1000], "seen only once", "never seen"]))
    assert np.isfinite(found).all()


def test_noise_and_monotony_fall_outside_the_band(spark):
    rng = np.random.default_rng(1)
    words = [f"{a}{b}" for a in ("th", "er", "an", "in") for b in ("e", "ing", "on", "ly")]
    good = [" ".join(rng.choice(words, 80)) for _ in range(300)]
    noise = ["".join(map(chr, rng.integers(33, 120, 5))) for _ in range(80)]
    docs = documents(spark, [*good, " ".join(noise)], lang=["en"])
    judged = quality.judge_quality(quality.score_quality(docs, quality.fit(docs))).collect()
    assert [r.doc_id for r in judged if not r.kept] == [300]
    assert all(math.isfinite(r.upper) for r in judged)


def test_empty_table_and_missing_language(spark):
    docs = documents(spark, random_texts(20), lang=[None, "en"])
    scored = quality.score_quality(docs, quality.fit(docs))
    assert quality.judge_quality(scored).where(F.col("kept").isNull()).count() == 0
    assert quality.judge_quality(scored).count() == 20
    none = docs.limit(0)
    assert quality.judge_quality(quality.score_quality(none, quality.fit(none))).count() == 0
