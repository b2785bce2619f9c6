import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabflow.llm import line_duplicates
from cabflow.llm.line_duplicates import (_bands, _hashes, allowed_edits, find_duplicate_lines, within,
                                         without_lines)
from tests.llm.test_near_duplicates import components
from tests.llm.texts import ODD_TEXTS, documents


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, line, edits):
    line = list(line)
    for _ in range(edits):
        at = rng.randrange(len(line) + 1)
        line[at:at + rng.randrange(2)] = rng.choice(["", "x", "é"])
    return "".join(line)


def test_banded_distance_equals_the_full_table():
    rng = random.Random(1)
    for _ in range(3000):
        a = "".join(rng.choice("ab") for _ in range(rng.randrange(12)))
        b = edited(rng, a, rng.randrange(4)) if a and rng.random() < 0.7 else "ba" * rng.randrange(5)
        for edits in range(5):
            assert within(a, b, edits) == (distance(a, b) <= edits), (a, b, edits)


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_equals_comparison_of_all_lines(spark, edits):
    rng = random.Random(edits)
    lines = ["".join(rng.choice("abcdefgh é") for _ in range(rng.randrange(8, 30))) for _ in range(15)]
    lines += ["a" * 15, "ab" * 8]
    texts = ["\n".join(edited(rng, rng.choice(lines), rng.randrange(edits + 2)) for _ in range(rng.randrange(6)))
             for _ in range(40)] + ODD_TEXTS
    rows = find_duplicate_lines(documents(spark, texts), edits=edits, min_length=10).collect()
    every = [(i, n, line) for i, t in enumerate(texts) if t is not None
             for n, line in enumerate(t.split("\n")) if line]
    root = components(len(every), [(i, j) for j, b in enumerate(every) for i, a in enumerate(every[:j])
                                   if a[2] == b[2] or min(len(a[2]), len(b[2])) >= 10
                                   and abs(len(a[2]) - len(b[2])) <= edits and distance(a[2], b[2]) <= edits])
    repeated = {every[i][:2] for i, r in enumerate(root) if r != i}
    assert len(repeated) > 20 and len(rows) == len(texts)
    assert {(r.doc_id, n) for r in rows for n in r.repeated_lines} == repeated
    assert all(r.n_lines == (0 if texts[r.doc_id] is None else texts[r.doc_id].count("\n") + 1) for r in rows)


def test_long_lines_equal_comparison_of_all_lines(spark):
    rng = random.Random(11)
    lines = ["".join(rng.choice("abcdefgh é") for _ in range(rng.choice((20, 39, 60, 99, 101, 144, 200, 330, 400))))
             for _ in range(25)]
    every = []
    for line in lines:
        most = int(allowed_edits(np.array([len(line)]), 1)[0])
        every += [line, *(edited(rng, line, rng.randrange(most + 3)) for _ in range(4))]
    rng.shuffle(every)
    rows = find_duplicate_lines(documents(spark, every)).collect()

    def linked(a, b):
        shorter = min(len(a), len(b))
        return a == b or shorter >= 20 and distance(a, b) <= allowed_edits(np.array([shorter]), 1)[0]

    root = components(len(every), [(i, j) for j, b in enumerate(every) for i, a in enumerate(every[:j])
                                   if abs(len(a) - len(b)) <= 10 and linked(a, b)])
    repeated = {i for i, r in enumerate(root) if r != i}
    assert 60 < len(repeated) < 100 and {r.doc_id for r in rows if r.repeated_lines} == repeated


def test_lines_within_the_allowed_edits_share_a_look_up():
    rng = random.Random(7)
    for _ in range(400):
        a = "".join(rng.choice("abcdefgh é") for _ in range(rng.choice((20, 38, 41, 60, 99, 103, 145, 330, 5000))))
        b = edited(rng, a, int(allowed_edits(np.array([len(a)]), 1)[0]))
        shorter = min(len(a), len(b))
        if shorter < 20 or not within(a, b, int(allowed_edits(np.array([shorter]), 1)[0])):
            continue
        codes = np.array([*map(ord, a + "\n" + b + "\n")], np.uint32)
        line, bands = map(np.concatenate, zip(*_bands(
            _hashes(codes), np.array([0, len(a) + 1]), np.array([len(a), len(b)]), 1, 20)))
        assert set(bands[line == 0]) & set(bands[line == 1]), (a, b)


def test_changed_word_in_a_long_line_and_short_copies(spark):
    line = "the committee will publish its yearly report on the state of all bridges and {} in the northern districts"
    texts = [line.format("roads"), "Share\n\n" + line.format("ports"), "Share\n\nShares",
             line.format("unfinished tunnels")]
    rows = find_duplicate_lines(documents(spark, texts)).collect()
    assert {r.doc_id: r.repeated_lines for r in rows} == {0: [], 1: [2], 2: [0], 3: []}


def test_missing_ids_empty_table_and_removal(spark):
    line = "this line is long enough to count"
    docs = spark.createDataFrame([(None, line), (4, f"x\n{line}\ny"), (2, line + "!"), (None, None)],
                                 "doc_id long, text string")
    found = find_duplicate_lines(docs)
    assert {r.doc_id: r.repeated_lines for r in found.where("n_lines > 0").collect()} == {None: [0], 4: [1], 2: []}
    clean = docs.join(found, "doc_id").select("doc_id", without_lines(F.col("text"), F.col("repeated_lines")))
    assert dict(map(tuple, clean.collect())) == {4: "x\ny", 2: line + "!"}
    assert find_duplicate_lines(docs.limit(0)).count() == 0


def test_few_other_lines_are_shuffled(spark):
    """Look-ups are packed by part, and lines that resemble no other line stay where they are."""
    texts = ["\n".join(f"{mark * 3} entry {n * n} of a long list {n} {mark}" for n in range(300)) for mark in "abc"]
    batch = pa.record_batch({"text": texts})
    packed = [*line_duplicates._look_ups(1, 20, 4)(iter([batch]))]
    assert sum(b.num_rows for b in packed) == 4
    keys = np.concatenate([b["key"].to_numpy() for b in line_duplicates._keys(iter([pa.record_batch(
        {"id": [0, 1, 2], "row": [0, 1, 2], "text": texts})]))])
    marks = line_duplicates._marks(spark.createDataFrame([(int(k),) for k in keys[:5]], "key long"))
    found = pa.Table.from_batches(line_duplicates._contents(SimpleNamespace(value=marks))(iter([batch])))
    contents = dict(zip(found["key"].to_pylist(), found["content"].to_pylist()))
    assert [contents[k] for k in keys[:5].tolist()] == texts[0].split("\n")[:5]
    assert len(contents) < 90
