"""Digest columns of the corpus jobs, against a plain reading of the documents."""

import hashlib
import re
import zlib

import pytest

from cabflow.llm import jobs
from tests.llm.test_personal_data import expected as expected_spans
from tests.llm.texts import ODD_TEXTS, documents, random_texts

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
ITEMS = {"b7": "one two three four five six seven eight nine ten eleven", "b12": "Short item", "b3": "", "b4": None}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(WORD, "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def starts(found, wanted):
    return [i for i in range(len(found) - len(wanted) + 1) if found[i:i + len(wanted)] == wanted]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Invented texts with licence notices, addresses and benchmark passages; the folder and the texts by id."""
    parts = ("Under the MIT license,", "Apache License, Version 2", "CC-BY-NC", "é", "plain", "words", "short ITEM",
             "x zero one two three four five six seven eight nine ten", "eleven", "a.b@example.com", "10.0.0.1")
    texts = ODD_TEXTS + random_texts(150, parts, 12) + ["under the mit licence"]
    folder = str(tmp_path_factory.mktemp("jobs"))
    documents(spark, texts, lang=["en", None], source=["s", None]).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(ITEMS.items()), "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, dict(enumerate(texts))


def test_licenses(spark, corpus):
    folder, texts = corpus
    rows = {r.doc_id: r for r in jobs.document_licenses(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        found = {p: starts(words(text), p.split()) for p in BASE}
        places = [s for p in found.values() for s in p]
        r = rows[i]
        assert (r.n_words, r.n_base) == (len(words(text)), len(places))
        assert (r.first_word, r.last_word) == ((min(places), max(places)) if places else (None, None))
        assert r.base_labels == ",".join(sorted({BASE[p] for p, s in found.items() if s}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
        assert (r.score == 1) == bool(places)
    last = rows[max(texts)]
    assert (last.base_labels, last.labels) == ("", "mit") and 0.9 < last.score < 1


def test_fill_in_middle(spark, corpus):
    folder, texts = corpus
    rows = {r.doc_id: r for r in jobs.fill_in_middle_examples(spark, folder).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        text, r = text or "", rows[i]
        assert r.restored_sha256 == sha(text) and r.n == len(text)
        if r.form == "plain":
            assert r.output_sha256 == sha(text) and r.prefix_chars is r.middle_chars is None
        else:
            a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
            p, m, s = f"<P>{text[:a]}", f"<M>{text[a:b]}", f"<S>{text[b:]}"
            assert r.output_sha256 == sha(p + s + m if r.form == "psm" else s + p + m)


def test_benchmark_like_documents(spark, corpus):
    folder, texts = corpus
    rows = {r.doc_id: r for r in jobs.benchmark_like_documents(spark, folder).collect()}
    assert {i: r.n_features for i, r in rows.items()} == {i: len(words(t)) for i, t in texts.items()}
    able = sorted((r for r in rows.values() if r.n_features >= 20), key=lambda r: (-r.score, r.doc_id))
    drawn = [r.doc_id for r in able[:len(able) // 10]]
    assert drawn and drawn == [r.doc_id for r in sorted((r for r in rows.values() if r["rank"]), key=lambda r: r["rank"])]


def test_benchmark_passages(spark, corpus):
    folder, texts = corpus
    rows = {r.doc_id: r for r in jobs.benchmark_passages(spark, folder).collect()}
    for i, text in texts.items():
        found, hit, items = words(text), set(), set()
        for item, content in ITEMS.items():
            own = words(content)
            for at in range(max(1, len(own) - 9) if own else 0):
                window = own[at:at + 10]
                for s in starts(found, window):
                    hit |= set(range(s, s + len(window)))
                    items.add(item)
        r = rows[i]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(found), len(hit), len(items), bool(hit))
        assert r.items_sha256 == sha(",".join(sorted(items)))


def test_personal_data(spark, corpus):
    folder, texts = corpus
    for r in jobs.personal_data(spark, folder).collect():
        spans = expected_spans(texts[r.doc_id])
        assert r.base_sha256 == sha(spans) and r.n_email == spans.count("email:") and r.n_ip == spans.count("ip:")


def test_shards_and_languages(spark, corpus):
    folder, texts = corpus
    for r in jobs.sharded_documents(spark, folder).collect():
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        assert 0 <= r.shard < 24
    for r in jobs.document_languages(spark, folder).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2)
        assert r.lang_pred == ("en" if any(map(str.isalpha, texts[r.doc_id] or "")) else "und")
