from pyspark.sql import functions as F

from cabflow.llm.language import codewords, identify_language, train
from tests.llm.texts import ODD_TEXTS, documents

# Sentences made up for the test.
ENGLISH = ["the cat sat on the mat and then it went away", "this is what they have said about the weather"]
GERMAN = ["die katze schläft auf dem sofa und träumt", "das wetter ist heute nicht besonders schön"]


def test_codewords_are_distinct_and_far_apart():
    for count in (2, 3, 4, 5, 9, 40):
        code = codewords(count)
        apart = min((a != b).sum() for i, a in enumerate(code) for b in code[:i])
        assert apart >= (1 if count == 2 else 2 if count == 3 else 4)


def test_odd_texts_and_missing_labels(spark):
    known = documents(spark, [*ENGLISH, *GERMAN, None, "no label"], lang=["en", "en", "de", "de", "en", None])
    rows = identify_language(documents(spark, ODD_TEXTS, score=["old"]), train(known)).collect()
    assert len(rows) == len(ODD_TEXTS)
    for r in rows:
        lettered = any(map(str.isalpha, ODD_TEXTS[r.doc_id] or ""))
        assert (r.lang_pred in ("de", "en")) == lettered and (r.lang_pred == "und") != lettered
        assert 0 <= r.score <= 1
    none = identify_language(known, train(known.limit(0)))
    assert {(r.lang_pred, r.score) for r in none.collect()} == {("und", 0.0)}
    one = identify_language(known, train(known.where("lang = 'de'")))
    assert {r.lang_pred for r in one.collect()} == {"de", "und"}
    assert identify_language(known.limit(0), train(known)).count() == 0


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(3)))
    found = identify_language(docs.where("part = 0"), train(docs.where("part > 0")))
    right, count = found.agg(F.avg(F.expr("cast(lang_pred = lang as double)")), F.count("*")).first()
    assert count > 200 and right > 0.97
