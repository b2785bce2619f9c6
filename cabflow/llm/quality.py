"""Quality rules and n-gram perplexity.

Simple counts catch short and repetitive texts.  The others are judged by
their perplexity under a modified Kneser-Ney model of the corpus itself:
byte four-grams counted by Spark, kept as sorted arrays.  Every language has
a band of usual perplexities; texts far above it (noise) or far below it
(endless repetition) are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.buckets import bounded
from cabflow.llm.words import (BLOCK_BYTES, LINES, SPACED, Words, by_bytes, find_words, mix, runs,
                               utf8)

ORDER = 4
REPEAT_WINDOW = 8
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WORD_CHARACTER = SPACED.inside & ((np.arange(256) & 0xC0) != 0x80)


def _grams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of four-grams, with the texts they belong to and where these begin."""
    data, bounds = utf8(texts)
    for lo in range(0, max(0, len(data) - ORDER + 1), BLOCK_BYTES):
        part = data[lo:lo + BLOCK_BYTES + ORDER - 1].astype(np.uint32)
        count = len(part) - ORDER + 1
        gram = part[:count].copy()
        for k in range(1, ORDER):
            gram = (gram << 8) | part[k:k + count]
        first = int(np.searchsorted(bounds, lo, "right")) - 1
        last = int(np.searchsorted(bounds, lo + count, "left"))
        begin = np.maximum(bounds[first:last] - lo, 0)
        size = np.minimum(bounds[first + 1:last + 1] - ORDER + 1 - lo, count) - begin
        text, begin, size = np.arange(first, last)[size > 0], begin[size > 0], size[size > 0]
        if len(text):
            start = np.cumsum(size) - size
            yield gram[np.repeat(begin - start, size) + np.arange(size.sum())], text, start


def _merged(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    found, place = np.unique(np.concatenate(grams), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts)).astype(np.int64)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    grams, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    for batch in batches:
        own = [np.unique(g, return_counts=True) for part in by_bytes(batch.column(0))
               for g, _, _ in _grams(part)]
        grams, counts = _merged([grams, *(g for g, _ in own)], [counts, *(n for _, n in own)])
        if len(grams) > 4_000_000:  # hand over what has gathered; Spark adds it up
            yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(counts)],
                                             ["gram", "n"])
            grams, counts = grams[:0], counts[:0]
    yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(counts)], ["gram", "n"])


@dataclass
class Level:
    """N-grams of one order with their probability, and contexts with their back-off weight."""

    grams: np.ndarray
    chance: np.ndarray
    contexts: np.ndarray
    back_off: np.ndarray


def _place(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


class KneserNey:
    """Interpolated modified Kneser-Ney model of byte n-grams."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        """``grams`` are sorted and distinct."""
        tables = [(grams.astype(np.uint32), counts)]
        for order in range(ORDER - 1, 0, -1):
            # Below the highest order, what counts is how many bytes can stand in front.
            tables.append(np.unique(tables[-1][0] & np.uint32((1 << 8 * order) - 1), return_counts=True))
        self.levels: list[Level] = []
        for grams, counts in reversed(tables):
            of = [max(1, np.count_nonzero(counts == n)) for n in (1, 2, 3, 4)]
            y = of[0] / (of[0] + 2 * of[1])
            cut = np.clip([0, *(n - (n + 1) * y * of[n] / of[n - 1] for n in (1, 2, 3))], 0, [0, 0.9, 1.9, 2.9])
            taken = cut[np.minimum(counts, 3)]
            contexts, place = np.unique(grams >> np.uint32(8), return_inverse=True)
            total = np.bincount(place, counts)
            back_off = np.bincount(place, taken) / total
            lower = self._chance(grams, len(self.levels))
            self.levels.append(Level(grams, (counts - taken) / total[place] + back_off[place] * lower,
                                     contexts, back_off))

    def _chance(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Probability of the last byte of each gram after the ``order - 1`` before it."""
        if order == 0:
            return np.full(len(grams), 1 / 256)
        level = self.levels[order - 1]
        grams = grams & np.uint32((1 << 8 * order) - 1)
        at, seen = _place(grams, level.grams)
        chance = level.chance[at]
        if not seen.all():
            new = grams[~seen]
            at, known = _place(new >> np.uint32(8), level.contexts)
            chance[~seen] = np.where(known, level.back_off[at], 1) * self._chance(new, order - 1)
        return chance

    def surprise(self, texts: pa.Array) -> np.ndarray:
        """Mean negative log probability of a byte; NaN for texts of fewer than four."""
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for gram, text, start in _grams(texts):
            total[text] -= np.add.reduceat(np.log(self._chance(gram, ORDER)), start)
            count[text] += np.diff(np.append(start, len(gram)))
        return np.divide(total, count, out=np.full(len(texts), np.nan), where=count > 0)


def fit(docs: DataFrame, text: str = "text") -> KneserNey | None:
    """Model of all texts; None if no text has four bytes.

    Every four-gram is kept, however rare: discounts and the lower orders need
    the complete counts.
    """
    counted = (docs.where(F.col(text).isNotNull()).select(text)
               .mapInArrow(_count_grams, "gram long, n long")
               .groupBy("gram").agg(F.sum("n").alias("n")).checkpoint())
    kept = counted.toPandas().sort_values("gram")
    return KneserNey(kept["gram"].to_numpy(), kept["n"].to_numpy()) if len(kept) else None


def _per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[bounds])


def _repeated_lines(lines: Words, words: Words, count: int) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    worded = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    text = np.repeat(np.arange(count), np.diff(lines.offsets))[worded]
    line = lines.hashes[worded]
    order = np.lexsort((line, text))
    text, line = text[order], line[order]
    again = (text[1:] == text[:-1]) & (line[1:] == line[:-1])
    return np.bincount(text[1:][again], minlength=count)


def _repeated_words(words: Words, count: int) -> np.ndarray:
    """Words inside a run of eight that occurs twice or more in their text."""
    sizes = np.diff(words.offsets)
    text = np.repeat(np.arange(1, count + 1, dtype=np.uint64), sizes)
    start = np.flatnonzero(np.arange(len(text)) + REPEAT_WINDOW <= np.repeat(words.offsets[1:], sizes))
    keys = runs(words.hashes, REPEAT_WINDOW)[start] + mix(text[start])
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    change = np.zeros(len(text) + 1, np.int64)
    if len(twice):
        start = start[_place(keys, twice)[1]]
        change[start] += 1
        change[start + REPEAT_WINDOW] -= 1
    return _per_text(np.cumsum(change[:-1]) > 0, words.offsets)


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def count_features(texts: pa.Array) -> list[np.ndarray]:
    """The columns named in ``COUNTS``."""
    data, bounds = utf8(texts)
    words = find_words(texts, SPACED)
    return [np.diff(words.offsets), _per_text(_WORD_CHARACTER[data], bounds),
            _per_text(_SYMBOL[data], bounds),
            _repeated_lines(find_words(texts, LINES), words, len(texts)),
            _repeated_words(words, len(texts))]


def score_quality(docs: DataFrame, model: KneserNey | None, text: str = "text") -> DataFrame:
    """Add the ``COUNTS``, ``base_failed`` and ``log_perplexity`` to every row.

    A null text has no words.  ``log_perplexity`` is per byte, and null for
    texts of fewer than four bytes.  ``base_failed`` marks texts of fewer than
    20 words, or with over 30 % of them in repeated runs.  Columns of these
    names are replaced; all rows stay.
    """
    names = [*COUNTS, "log_perplexity"]

    @F.arrow_udf(", ".join([*(f"{n} long" for n in COUNTS), "log_perplexity double"]))
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parts = [(*count_features(part), model.surprise(part) if model else np.full(len(part), np.nan))
                     for part in by_bytes(batch)]
            columns = [np.concatenate(c) for c in zip(*parts)] or [np.zeros(0)] * len(names)
            yield pa.StructArray.from_arrays(
                [*(pa.array(c.astype(np.int64)) for c in columns[:-1]),
                 pa.array(columns[-1], pa.float64(), from_pandas=True)], names)

    scored = docs.drop(*names, "base_failed").withColumn("__score", score(F.col(text)))
    return (scored.withColumns({n: F.col("__score")[n] for n in names}).drop("__score")
            .withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")))


def judge_quality(scored: DataFrame, width: float = 4.0, lang: str = "lang") -> DataFrame:
    """Add ``lower`` and ``upper``, the language's band, and ``kept``.

    The band reaches ``width`` times as far from the median as the outermost
    tenth of the language's texts begins; texts that fail the rules have no
    say in it.  A null language is one of its own.
    """
    key = F.coalesce(F.col(lang).cast("string"), F.lit(""))
    low, middle, high = (F.col("__part")[k] for k in range(3))
    bands = (scored.where("not base_failed").groupBy(key.alias("__lang"))
             .agg(F.percentile_approx("log_perplexity", [0.1, 0.5, 0.9], 10_000).alias("__part"))
             .select("__lang", (middle - width * (middle - low)).alias("lower"),
                     (middle + width * (high - middle)).alias("upper")).checkpoint())
    usual = F.coalesce(F.col("log_perplexity").between(F.col("lower"), F.col("upper")), F.lit(True))
    return (scored.drop("lower", "upper", "kept").withColumn("__lang", key).join(bounded(bands), "__lang", "left")
            .withColumn("kept", ~F.col("base_failed") & usual).drop("__lang"))
