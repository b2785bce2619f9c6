"""Drawing documents that resemble a target corpus.

Words, and runs of them, are hashed to buckets.  A bucket's gain is how much
more frequent it is in the target than in the documents, as a logarithm.  The
mean gain of a document is its weight; with Gumbel noise added, the highest
scores are a sample without replacement in proportion to the weights' powers.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.radix import with_places
from cabflow.llm.words import ALPHANUMERIC, by_bytes, find_words, joined, utf8

_LONG = 128


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(0xEDB88320), table >> 1)
    return table


_CRC = _crc_table()


def crc32(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of many stretches: one byte of all of them at a time, very long ones by themselves."""
    order = np.argsort(-np.minimum(length, _LONG).astype(np.int16), kind="stable")
    start, length = start[order], length[order]
    longer = np.searchsorted(-length, -np.arange(_LONG + 1), "left")  # how many are longer than k
    crc = np.full(len(start), 0xFFFFFFFF, np.uint32)
    for k in range(_LONG):
        count = longer[k]
        if not count:
            break
        head = crc[:count]
        crc[:count] = _CRC[(head ^ data[start[:count] + k]) & 0xFF] ^ (head >> 8)
    crc = ~crc
    for i in range(longer[_LONG]):
        crc[i] = zlib.crc32(data[start[i]:start[i] + length[i]])
    found = np.empty_like(crc)
    found[order] = crc
    return found


def _features(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features of a column, the text each belongs to, and the texts' word counts."""
    words = find_words(texts, ALPHANUMERIC)
    data, begin = joined(utf8(texts)[0], words)
    end = np.append(begin[1:], len(data)) - 1
    count = np.diff(words.offsets)
    text = np.repeat(np.arange(len(texts)), count)
    left = np.repeat(words.offsets[1:], count) - np.arange(len(text))
    found, owners = [], []
    for size in range(1, longest + 1):
        first = np.flatnonzero(left >= size)
        found.append(crc32(data, begin[first], end[first + size - 1] - begin[first]) % np.uint32(buckets))
        owners.append(text[first])
    return np.concatenate(found), np.concatenate(owners), count


def bucket_counts(docs: DataFrame, text: str, longest: int, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in by_bytes(batch.column(0)):
                total += np.bincount(_features(part, longest, buckets)[0], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], ["bucket", "n"])

    counted = np.zeros(buckets)
    # At most one row for each bucket reaches the driver.
    for bucket, n in docs.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counted[bucket] = n
    return counted


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much more frequent each bucket is in the target, rounded down."""
    source_all, target_all = source.sum() + len(source), target.sum() + len(target)
    return np.array([math.floor(1000 * math.log((t + 1) * source_all / ((s + 1) * target_all)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, seed: int = 2024,
          text: str = "text", target_text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """The id, ``n_words``, ``n_features``, ``weight`` and ``score`` of every document.

    Features are the runs of 1 to ``longest`` words.  A text without a word,
    null included, has weight 0.  Seed and id decide the noise.
    """
    gains = bucket_gains(*(bucket_counts(d, t, longest, buckets) for d, t in ((docs, text), (target, target_text))))

    @F.arrow_udf("n_words long, n_features long, weight long")
    def weight(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = [np.zeros((3, 0), np.int64)]
            for part in by_bytes(batch):
                bucket, owner, words = _features(part, longest, buckets)
                count = np.bincount(owner, minlength=len(part))
                # Sums stay far below 2 ** 53, where doubles are exact.
                total = np.bincount(owner, gains[bucket], len(part)).astype(np.int64)
                columns.append(np.stack([words, count, total // np.maximum(count, 1)]))
            yield pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(columns, 1)],
                                             ["n_words", "n_features", "weight"])

    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(row_id).cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(drawn, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return (docs.select(F.col(row_id), weight(F.col(text)).alias("__w"), uniform.alias("__u"))
            .select(row_id, "__w.*", (F.col("__w.weight") + F.floor(-1000 * F.log(-F.log("__u")))).alias("score")))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, row_id: str = "doc_id",
             **options) -> DataFrame:
    """``weigh`` every document and add ``rank``: 1, 2, 3 ... for those drawn, else null.

    ``percent`` % of the documents with at least ``min_words`` words are drawn,
    by highest score and then smallest id (an integer, null last).  Documents
    that repeat an id are drawn each for itself.  Returns one row for each row
    of ``docs``; further ``options`` are those of ``weigh``.
    """
    weighed = weigh(docs, target, row_id=row_id, **options).checkpoint()
    able = weighed.where(F.col("n_words") >= min_words)
    wanted = able.count() * percent // 100
    # Scores are whole numbers between the least and the greatest gain and noise: some ten thousand rows.
    before = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    least = (able.groupBy("score").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
             .where(F.col("before") < wanted).agg(F.min("score")).first()[0])
    # Only what can be drawn is sorted.
    reached = (F.col("n_words") >= min_words) & F.coalesce(F.col("score") >= F.lit(least).cast("long"), F.lit(False))
    ordered = with_places(weighed.where(reached).withColumn("__down", F.bitwise_not("score")), ["__down", row_id])
    rank = F.when(F.col("place") < wanted, F.col("place") + 1)
    return (weighed.where(~reached).withColumn("rank", F.lit(None).cast("long"))
            .unionByName(ordered.withColumn("rank", rank).drop("place", "__down")))
