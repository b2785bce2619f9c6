from collections import Counter

from pyspark.sql import functions as F

from cabflow.llm.mixing import mix_sources
from tests.llm.texts import documents


def sources(spark):
    rows = ["big"] * 4000 + ["middle"] * 1000 + ["small"] * 400 + [None] * 400
    return documents(spark, ["some words in a text"] * len(rows), source=rows)


def test_limit_on_repeats_uses_every_row(spark):
    mixed = mix_sources(sources(spark), max_repeats=2).collect()
    per_source = Counter(r.source for r in mixed)
    assert len({r.doc_id for r in mixed}) == 5800
    assert per_source["big"] == 4000
    assert 780 <= per_source["small"] <= 800 and 780 <= per_source[None] <= 800
    assert max(Counter(r.doc_id for r in mixed).values()) == 2
    total = sum(per_source.values())
    for r in mixed:
        assert abs(r.mix_weight - per_source[r.source] / total) < 0.01
    # Any stretch of the order holds the sources by weight.
    early = Counter(r.source for r in mixed if r.mix_position < 0.25)
    assert all(abs(early[s] / sum(early.values()) - n / total) < 0.03 for s, n in per_source.items())


def test_entropy_target_and_budget(spark):
    mixed = mix_sources(sources(spark), max_repeats=100, min_entropy=0.95, budget_tokens=10_000, tokens=F.lit(5))
    weights = dict(mixed.select(F.coalesce("source", F.lit("-")), "mix_weight").distinct().collect())
    entropy = mixed.select("source", "mix_weight").distinct().agg(
        F.sum(-F.col("mix_weight") * F.log("mix_weight")) / F.log(F.lit(4.0))).first()[0]
    assert abs(entropy - 0.95) < 0.001 and abs(sum(weights.values()) - 1) < 1e-9
    assert abs(mixed.count() * 5 - 10_000) < 300


def test_odd_tables(spark):
    docs = documents(spark, [None, "", "a", "a"], source=["x", None], mix_epoch=["old"])
    assert sorted(r.doc_id for r in mix_sources(docs).collect()) == [0, 1, 2, 3]
    assert mix_sources(docs.limit(0)).count() == 0
    assert mix_sources(docs.where("source = 'x'")).count() == 2
