import random
import re

import pytest
from pyspark.sql import functions as F

from cabflow.llm.license_notices import NOTICES, find_notices
from tests.llm.texts import ODD_TEXTS, documents, random_texts

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def exact_places(text, phrase):
    words, wanted = re.findall(WORD, lower(text)), phrase.split()
    return [i for i in range(len(words)) if words[i:i + len(wanted)] == wanted]


def test_exact_places_equal_a_plain_reading(spark):
    parts = ("Under the", "MIT", "License", "under the mit license,", "CC-BY", "NC", "cc", "by", "é", "😀",
             "Apache License, Version", "2", "2.0", "mit licensee", "x" * 300)
    texts = ODD_TEXTS + random_texts(400, parts, 30) + list(NOTICES)
    for r in find_notices(documents(spark, texts, notices=["old"])).collect():
        assert r.n_words == len(re.findall(WORD, lower(r.text)))
        for phrase, label in NOTICES.items():
            found = [n for n in r.notices if n.phrase == phrase and n.errors == 0]
            assert [n.word for n in found] == exact_places(r.text, phrase), (r.text, phrase)
            assert all(n.label == label and re.findall(WORD, lower(r.text[n.start:n.end])) == phrase.split()
                       for n in found)


@pytest.mark.parametrize("text, labels", [
    ("é released under the MIT licence", ["mit"]),
    ("Released under\n\nthe M1T License!", []),  # numbers must agree
    ("Apache Licence, Version 2.0", ["apache-2"]),
    ("Apache License, Version 1.1", []),
    ("Permision is hereby granted, fre of charge, to any person obtaining a copy", ["mit"]),
    ("under the MPL license", []),
    ("under the rules the licence of the mitten is void", []),
])
def test_spellings(spark, text, labels):
    row = find_notices(documents(spark, [text])).first()
    assert [n.label for n in row.notices] == labels
    assert all(0 < n.errors <= 4 for n in row.notices)


def test_every_notice_is_found_with_the_errors_it_may_hold(spark):
    rng, texts = random.Random(4), []
    for phrase in NOTICES:
        for _ in range(20):
            text = list(phrase)
            for at in rng.sample(range(1, len(text) - 1), len(phrase) // 16):
                if text[at] not in " 0123456789" and text[at - 1:at + 2] != [" ", "a", " "]:
                    text[at] = rng.choice(["", "x", text[at] + "y"])
            texts.append("before it " + "".join(text) + " and after")
    found = find_notices(documents(spark, texts, phrase=[p for p in NOTICES for _ in range(20)]))
    assert found.where(~F.exists("notices", lambda n: n["phrase"] == F.col("phrase"))).count() == 0


def test_neighbouring_texts_stay_apart_and_empty_table(spark):
    docs = documents(spark, ["under the", "mit license", "under the mit", "license"]).coalesce(1)
    assert find_notices(docs).where("size(notices) > 0").count() == 0
    assert find_notices(docs.limit(0)).count() == 0
