"""Documents that contain passages of benchmark items, found by winnowing.

The fingerprint of ten neighbouring words is the smallest hash among their
runs of five words.  Two equal passages of ten words have the same
fingerprint, so comparing fingerprints finds every shared passage of at
least that length; hits are then extended to all ten words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.words import ALPHANUMERIC, Words, by_bytes, find_words, runs

WINDOW, GRAM = 10, 5


def fingerprints(grams: np.ndarray) -> np.ndarray:
    """Smallest of each ``WINDOW - GRAM + 1`` neighbouring hashes of word runs."""
    span = WINDOW - GRAM + 1
    count = max(0, len(grams) - span + 1)
    least = grams[:count].copy()
    for k in range(1, span):
        np.minimum(least, grams[k:k + count], out=least)
    return least


def _found(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Place of each value in a sorted table, or -1."""
    if len(table) == 0:
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


@dataclass
class Passages:
    """Windows of a block of items: by length, sorted hashes and the items that hold each."""

    prints: np.ndarray
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    ids: list[str | None]

    @classmethod
    def of(cls, ids: list, texts: pa.Array) -> Passages:
        words = find_words(texts, ALPHANUMERIC)
        prints, held = [], {}
        for item, (lo, hi) in enumerate(zip(words.offsets[:-1], words.offsets[1:])):
            if hi > lo:
                own = words.hashes[lo:hi]
                found = np.unique(runs(own, min(WINDOW, hi - lo)))
                held.setdefault(int(min(WINDOW, hi - lo)), []).append(
                    (found, np.full(len(found), item)))
                if hi - lo >= WINDOW:
                    prints.append(fingerprints(runs(own, GRAM)))
        windows = {}
        for length, parts in held.items():
            hashes, items = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            table, first = np.unique(hashes[order], return_index=True)
            windows[length] = table, np.append(first, len(hashes)), items[order]
        none = np.zeros(0, np.uint64)
        return cls(np.unique(np.concatenate([none, *prints])), windows, ids)

    def search(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which words are hit; the texts and items that share a window."""
        delta = np.zeros(len(words.hashes) + 1, np.int64)
        texts, items = [], []
        text_end = np.repeat(words.offsets[1:], np.diff(words.offsets))
        for length, (table, first, owners) in self.windows.items():
            if length == WINDOW:
                least = fingerprints(runs(words.hashes, GRAM))
                # Neighbouring windows mostly share their fingerprint: look it up once.
                new = np.flatnonzero(np.append(True, least[1:] != least[:-1])[:len(least)])
                hit = _found(least[new], self.prints) >= 0
                start = np.flatnonzero(np.repeat(hit, np.diff(np.append(new, len(least)))))
            else:
                start = np.arange(max(0, len(words.hashes) - length + 1))
            start = start[start + length <= text_end[start]]
            place = _found(runs(words.hashes, length, start), table)
            start, place = start[place >= 0], place[place >= 0]
            np.add.at(delta, start, 1)
            np.add.at(delta, start + length, -1)
            text = np.searchsorted(words.offsets, start, "right") - 1
            pairs = np.unique(np.stack((text, place), 1), axis=0)
            count = first[pairs[:, 1] + 1] - first[pairs[:, 1]]
            texts.append(np.repeat(pairs[:, 0], count))
            items += [owners[first[p]:first[p + 1]] for p in pairs[:, 1]]
        none = np.zeros(0, np.int64)
        return (np.cumsum(delta[:-1]) > 0, np.concatenate([none, *texts]),
                np.concatenate([none, *items]))


_RESULT = "n_words long, spans array<struct<first:long,end:long>>, items array<string>"


def _search(text: Column, passages: Passages) -> Column:
    kind = pa.struct([("n_words", pa.int64()),
                      ("spans", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                      ("items", pa.list_(pa.string()))])

    def spans(hit: np.ndarray) -> list[dict]:
        edges = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
        return [{"first": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()]

    @F.arrow_udf(_RESULT)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for part in by_bytes(batch):
                words = find_words(part, ALPHANUMERIC)
                hit, texts, items = passages.search(words)
                found: dict[int, set] = {}
                for t, i in zip(texts.tolist(), items.tolist()):
                    found.setdefault(t, set()).add(passages.ids[i])
                for t, (lo, hi) in enumerate(zip(words.offsets[:-1].tolist(),
                                                 words.offsets[1:].tolist())):
                    own = hit[lo:hi]
                    rows.append({"n_words": hi - lo, "spans": spans(own) if t in found else [],
                                 "items": sorted(found.get(t, set()) - {None})})
            yield pa.array(rows, kind)

    return search(text)


def find_contamination(docs: DataFrame, items: DataFrame, block_bytes: int = 16 << 20,
                       text: str = "text", item_id: str = "item_id",
                       item_text: str = "text") -> DataFrame:
    """Add the passages that a document shares with benchmark items.

    ``n_words``; ``n_hit``, the words inside a shared passage; ``hit_spans``,
    those passages as word numbers (end exclusive); ``item_ids``, the items
    met, sorted as strings; ``contaminated``, true if any word is hit.  A
    passage is ten neighbouring words of an item, or a whole shorter item.

    Items are compared in blocks of about ``block_bytes``, each sent to the
    tasks by itself, so a benchmark of any size is searched in bounded memory.
    Null texts have no words.  Items without an id hit words but are not
    listed.  Columns of the added names are replaced; all rows stay.
    """
    size = items.agg(F.sum(F.octet_length(item_text))).first()[0] or 0
    blocks = 1 + size // block_bytes
    items = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    found = docs.drop("n_words", "n_hit", "hit_spans", "item_ids", "contaminated")
    parts = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        passages = Passages.of(own["id"].to_pylist(), own["text"].combine_chunks())
        parts.append(f"__hits_{block}")
        found = found.withColumn(parts[-1], _search(F.col(text), passages))
    first = F.col(parts[0])
    spans, ids = first["spans"], first["items"]
    if blocks > 1:
        # Spans of several blocks may overlap: join those that touch.
        every = F.array_sort(F.flatten(F.array(*(F.col(p)["spans"] for p in parts))))
        spans = F.aggregate(every, F.slice(every, 1, 0), lambda done, s: F.when(
            (F.size(done) > 0) & (s["first"] <= F.element_at(done, -1)["end"]),
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
                F.element_at(done, -1)["first"].alias("first"),
                F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end")))))
            .otherwise(F.concat(done, F.array(s))))
        ids = F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(p)["items"] for p in parts)))))
    return (found.withColumns({"n_words": first["n_words"], "hit_spans": spans, "item_ids": ids})
            .withColumn("n_hit", F.aggregate("hit_spans", F.lit(0).cast("long"),
                                             lambda n, s: n + s["end"] - s["first"]))
            .withColumn("contaminated", F.col("n_hit") > 0).drop(*parts))
