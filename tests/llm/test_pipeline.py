import pytest

import corpus_pipeline
from tests.llm.texts import ODD_TEXTS, documents

# Names that the operators use for columns of their own.
CLASHING = ["score", "lang_pred", "n_words", "contaminated", "mix_weight", "mix_tokens", "size", "shard", "slot", "kept",
            "n_chars", "row", "key", "id"]
ENGLISH = "the river runs past the old town and {} people walk along its banks every {} evening with their children"
GERMAN = "der fluss zieht an der alten stadt vorbei und {} leute gehen jeden {} abend mit ihren kindern spazieren"
ITEM = "which of these seven ancient bridges was built by the second king of the northern islands"
COUNT = 240


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented documents: two languages, copies, a benchmark passage, odd texts, and columns of clashing names."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    texts = [(ENGLISH, GERMAN)[i % 2].format(f"x{i}a", f"y{i}b") + f" {i * 7919} {i * 104729} {i * 31}" for i in range(COUNT)]
    texts += [texts[0], texts[1] + " end", f"{texts[2]} {ITEM}", *ODD_TEXTS]
    docs = documents(spark, texts, lang=["en", "de"], source=["big", "big", "small", None], **{n: ["own", None, "x"] for n in CLASHING})
    docs.union(docs.where("doc_id = 5")).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("i1", ITEM), ("i2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_keep_the_columns_they_get(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = stage(spark, docs, folder)
    assert found.columns[:len(docs.columns)] == docs.columns
    if name != "sharding":
        assert found.columns == docs.columns
    assert found.select(docs.columns).distinct().exceptAll(docs.distinct()).count() == 0
    ids = {r.doc_id for r in found.collect()}
    clean = set(range(COUNT))
    assert clean <= ids
    gone = set(range(COUNT + 3 + len(ODD_TEXTS))) - ids
    copies, passage, no_text = {COUNT, COUNT + 1}, {COUNT + 2}, COUNT + 3
    assert {"language": no_text in gone, "near_duplicates": copies <= gone, "decontamination": gone == passage,
            "mixing": not gone, "sharding": not gone}[name]
    assert stage(spark, docs.limit(0), folder).count() == 0


def test_run_applies_all_stages(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in rows}
    assert set(range(COUNT)) <= ids and not ids & {COUNT, COUNT + 1, COUNT + 2, COUNT + 3}
    assert all(0 <= r.sharded_shard < 24 for r in rows) and {r.shard for r in rows} <= {"own", None, "x"}
    slots = {}
    for r in rows:
        slots.setdefault(r.sharded_shard, []).append(r.sharded_slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
