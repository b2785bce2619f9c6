"""Small invented texts for the corpus tests."""

import random

ODD_TEXTS = [None, "", " ", "\n", "a", " a", "a ", "a  b", "  a  b  ", "a\nb", "a \n b", "\ta\t", "é", "日本語 テスト",
             "a▁ b", "a ▁b", "word " * 3000, "x" * 5000, "0", "?!", "\x00\x01 \x1f", "😀 😀", "a b"]


def random_texts(count, words=("ab", "cd", "Ef", "gh", "é", "ij."), longest=40, seed=1):
    """Texts over a few words, so that equal passages are frequent."""
    rng = random.Random(seed)
    return ["".join(rng.choice(words) + rng.choice([" ", " ", " ", "\n", "  "])
                    for _ in range(rng.randrange(longest))) for _ in range(count)]


def documents(spark, texts, **columns):
    """Documents numbered from 0; further columns cycle through the given values."""
    names = list(columns)
    rows = [(i, t, *(columns[n][i % len(columns[n])] for n in names)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ", ".join(["doc_id long, text string", *(f"{n} string" for n in names)]))
