import os

import pytest

from cabflow.llm.token_counts import count_tokens
from tests.llm.texts import ODD_TEXTS, documents, random_texts

FOLDER = os.environ.get("TOKENIZER_DIR")
pytestmark = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


def test_piece_counts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    encoder = SentencePieceProcessor(model_file=path)
    texts = ODD_TEXTS + random_texts(200) + random_texts(100, (" ", "▁", "a", "\n", "</s>"))
    rows = count_tokens(documents(spark, texts), path, limit=50).collect()
    assert len(rows) == len(texts)
    for r in rows:
        expected = len(encoder.encode(texts[r.doc_id] or ""))
        assert (r.n_tokens, r.over_limit) == (expected, expected > 50), repr(texts[r.doc_id])
        assert r.n_bytes == len((texts[r.doc_id] or "").encode())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pretokenized_counts_equal_the_library_also_for_long_texts(spark, name):
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, name)
    encoder = Tokenizer.from_file(path)
    texts = ODD_TEXTS + random_texts(50) + ["Some words, " * 20000 + "and an end"]
    counted = {r.doc_id: r.n_tokens for r in count_tokens(documents(spark, texts), path).collect()}
    for i, text in enumerate(texts):
        assert counted[i] == len(encoder.encode(text or "", add_special_tokens=False)), repr(text)[:50]


def test_empty_table_and_clashing_columns(spark):
    path = os.path.join(FOLDER, "piece_bpe_32k.model")
    docs = documents(spark, ["a b", "a b"], n_tokens=["old"])
    assert [r.n_tokens for r in count_tokens(docs, path).collect()] == [2, 2]
    assert count_tokens(docs.limit(0), path).count() == 0
