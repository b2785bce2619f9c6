import hashlib

import pytest
from pyspark.sql import functions as F

from cabflow.llm.fill_middle import fill_in_middle, restored
from tests.llm.texts import ODD_TEXTS, documents, random_texts


def expected(doc_id, text):
    draw = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(draw[8 * k:8 * k + 8], 16) for k in range(4)]
    text = text or ""
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    if h[3] % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_outputs_equal_a_plain_reading_and_lead_back(spark):
    texts = ODD_TEXTS + random_texts(150, ("ab", "é", "日本", "😀x", "<", "S>")) + ["a<P>b", "<M>", "x" * 9 + "<", "é" * 9000]
    found = fill_in_middle(documents(spark, texts, n=["old"], kept=["a", None]))
    assert found.columns == ["doc_id", "text", "kept", "n", "form", "prefix_chars", "middle_chars", "output"]
    forms = set()
    for r in found.withColumn("back", restored(F.col("output"), F.col("form"))).collect():
        assert tuple(r[3:8]) == expected(r.doc_id, r.text)
        assert r.back == (r.text or "") and r.kept == ("a", None)[r.doc_id % 2]
        forms.add(r.form)
    assert forms == {"plain", "psm", "spm"}


def test_missing_ids_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "abc"), (7, "déf" * 5), (7, "déf" * 5)], "doc_id long, text string")
    rows = fill_in_middle(docs).collect()
    assert [tuple(r[2:]) for r in rows] == [expected(r.doc_id, r.text) for r in rows]
    assert fill_in_middle(docs.limit(0)).count() == 0


def test_own_markers(spark):
    docs = documents(spark, random_texts(30))
    own = ("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    made = fill_in_middle(docs, share=100, markers=own)
    assert made.where(restored(F.col("output"), F.col("form"), own) != F.coalesce("text", F.lit(""))).count() == 0
    assert made.where("form <> 'plain'").count() > 20
    with pytest.raises(ValueError):
        fill_in_middle(docs, markers=("aa", "b", "c"))
