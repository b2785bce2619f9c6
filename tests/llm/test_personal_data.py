import random
import re

from pyspark.sql import functions as F

from cabflow.llm import personal_data
from tests.llm.texts import ODD_TEXTS, documents

# All addresses, numbers and codes here are made up for the tests.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    doubled = [sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": lambda: True, "ip": lambda: all(int(p) < 256 for p in value.split(".")),
            "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
            "phone": lambda: 10 <= len(digits) <= 15}[kind]()


def expected(text):
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, pattern) in enumerate(PLAIN.items())
             for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_base_spans_equal_the_plain_patterns(spark):
    rng = random.Random(3)
    parts = ["a.b", "_", "@", "c.d", ".", "e-f", "1", "22", "300", "4111111111111111", "4111 1111-1111 1111", " ", "  ",
             "-", "+", "+1 (555) 010-9999", "10.0.0.1", "256.1.1.1", "0001.2.3.4", "é😀", "\n", "x@y.zz", "%"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(2000)]
    texts += [*ODD_TEXTS, "1" * 30000, "1 " * 30000, "a." * 30000, "a@b" + ".c" * 20000, "+1" + "-" * 30000 + "2", "@" * 20000]
    content = F.coalesce("text", F.lit(""))
    rows = documents(spark, texts).select("doc_id", personal_data.as_text(personal_data.base_spans(content)).alias("s"))
    for r in rows.collect():
        assert r.s == expected(texts[r.doc_id]), repr(texts[r.doc_id][:300])


def sample(rng):
    code = "".join(rng.choice("0123456789abcdef") for _ in range(32))
    return rng.choice([f'they set token = "{code}" and left', "room 1200-1300-1400 of the long-winded-house-2",
                       "write to ab.c@example.com or call +1 (555) 010-9999 today", "section-12-of-the-handbook is long"])


def test_trees_add_credentials_and_agree_with_the_library(spark):
    rng = random.Random(1)
    texts = [sample(rng) for _ in range(600)]
    docs = documents(spark, texts, spans=["old"])
    model = personal_data.train(docs)
    assert "code" in model.thresholds
    for r in personal_data.find_personal_data(docs, model).withColumn(
            "clean", personal_data.redact(F.col("text"), F.col("spans"))).collect():
        text = texts[r.doc_id]
        assert ("code" in {s.kind for s in r.spans}) == ("token" in text)
        assert {tuple(s) for s in r.base_spans} <= {tuple(s) for s in r.spans}
        if "token" in text:
            assert r.clean == 'they set token = "[code]" and left'
        elif "write" in text:
            assert r.clean == "write to [email] or call [phone] today"
        else:
            assert r.clean == text


def test_every_text_is_learned_from(spark):
    """Among very many empty texts, the others teach the same."""
    def rounded(node):
        return tuple(map(rounded, node)) if isinstance(node, tuple) else round(node, 6) if isinstance(node, float) else node

    rng = random.Random(2)
    docs = documents(spark, [sample(rng) for _ in range(400)]).select("doc_id", "text")
    among_many = docs.union(spark.range(1000, 101_000).selectExpr("id", "''"))
    alone, together = personal_data.train(docs), personal_data.train(among_many)
    assert alone.thresholds and alone.thresholds == together.thresholds
    assert rounded(tuple(alone.trees)) == rounded(tuple(together.trees))


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["no data", None, ""])
    found = personal_data.find_personal_data(docs, personal_data.train(docs))
    assert [list(r.spans) for r in found.collect()] == [[], [], []]
    assert personal_data.find_personal_data(docs.limit(0), personal_data.train(docs.limit(0))).count() == 0
