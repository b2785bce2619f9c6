"""Shards of near-equal bytes by sampled splitters.

Records are ordered by a hash of their text.  Splitters, the quantiles of a
size-weighted sample of these keys, cut the order into many more ranges than
shards.  Ranges that turn out overfull are subdivided, and the pieces are
dealt to the shards by measured size, the largest first.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_KEY, _TIE, _RANGE, _PART = "__shard_key", "__shard_tie", "__shard_range", "__shard_part"
_MIX = 1 << 20


def _splitters(keyed: DataFrame, total: int, ranges: int, per_range: int) -> np.ndarray:
    """Keys that cut the records into about ``ranges`` ranges of equal bytes.

    A record enters the sample with a chance in proportion to its size, so
    the sample holds about ``ranges * per_range`` keys whatever the input.
    """
    step = max(1.0, total / (ranges * per_range))
    chance = F.col("size") * F.lit(_MIX / step)
    draw = F.pmod(F.xxhash64(_KEY, _TIE, F.lit("draw")), F.lit(_MIX))
    sample = keyed.where(draw < chance).select(
        _KEY, F.greatest("size", F.lit(step)).alias("weight")).toPandas().sort_values(_KEY)
    keys = sample[_KEY].to_numpy(np.int64)
    if len(keys) == 0:
        return keys
    at = np.cumsum(sample["weight"].to_numpy(float))
    picked = keys[np.searchsorted(at, np.arange(1, ranges) * at[-1] / ranges)]
    # A key that fills a range by itself gets one to itself: a cut on either side.
    heavy = np.unique(picked[1:][picked[1:] == picked[:-1]])
    return np.unique(np.concatenate((picked, heavy[heavy < np.iinfo(np.int64).max] + 1)))


def _deal(pieces: list[tuple[int, int, int, int]], shards: int, share: float) -> list[tuple]:
    """Shard and first slot of each (range, part, bytes, rows).

    The parts of a range stay together unless they outweigh a whole shard.
    """
    bundles: dict[tuple, list] = {}
    weight: dict[int, int] = {}
    for r, _, size, _ in pieces:
        weight[r] = weight.get(r, 0) + size
    for piece in sorted(pieces):
        bundles.setdefault(piece[:1] if weight[piece[0]] <= share else piece[:2], []).append(piece)
    heap = [(0, shard) for shard in range(shards)]
    rows, placed = [0] * shards, []
    for bundle in sorted(bundles.values(), key=lambda b: (-sum(p[2] for p in b), b[0])):
        filled, shard = heapq.heappop(heap)
        for r, part, size, count in bundle:
            placed.append((r, part, shard, rows[shard]))
            rows[shard] += count
            filled += size
        heapq.heappush(heap, (filled, shard))
    return placed


def shard_by_splitters(docs: DataFrame, shards: int = 24, ranges_per_shard: int = 32,
                       sample_per_range: int = 20, rows_per_range: int = 500_000,
                       text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Add ``size``, ``text_crc32``, ``shard`` (from 0) and ``slot`` to every row.

    ``size`` is the text's UTF-8 bytes plus 8; a null text counts as empty.
    The shards' sums of ``size`` come out near equal.  Slots run from 0
    without gaps in each shard.  Rows with equal texts share a shard, unless
    together they outweigh one.  Columns of these names are replaced, repeated
    rows and null ids are kept, and an empty table stays empty.
    """
    spark = docs.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.withColumns({
        "size": (F.octet_length(content) + 8).cast("long"), "text_crc32": F.crc32(content),
        _KEY: F.xxhash64(content), _TIE: F.xxhash64(F.col(row_id), F.lit("tie"))})
    total, rows = keyed.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    ranges = max(shards * ranges_per_shard, -(-rows // rows_per_range))
    splitters = _splitters(keyed, total, ranges, sample_per_range)

    @F.arrow_udf("int")
    def range_of(keys: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for key in keys:
            yield pa.array(np.searchsorted(splitters, key.to_numpy(), "right"), pa.int32())

    keyed = keyed.withColumn(_RANGE, range_of(_KEY))
    measured = keyed.groupBy(_RANGE).agg(F.sum("size"), F.count("*")).collect()
    even_size, even_rows = total / ranges, rows / ranges
    parts = {r: int(max(size / even_size, count / even_rows)) for r, size, count in measured
             if count > 1 and max(size / even_size, count / even_rows) >= 3}
    pieces = [(r, 0, size, count) for r, size, count in measured if r not in parts]
    part = F.lit(0)
    if parts:
        counts = F.create_map(*(F.lit(x) for pair in parts.items() for x in pair))
        part = F.coalesce(F.pmod(F.col(_TIE), counts[F.col(_RANGE)]).cast("int"), F.lit(0))
        pieces += [tuple(r) for r in keyed.where(F.col(_RANGE).isin(*parts)).groupBy(
            _RANGE, part.alias(_PART)).agg(F.sum("size"), F.count("*")).collect()]
    placed = spark.createDataFrame(_deal(pieces, shards, total / shards),
                                   f"{_RANGE} int, {_PART} int, shard int, slot long")
    order = Window.partitionBy(_RANGE, _PART).orderBy(_KEY, _TIE)
    # One row for each piece: the table is as small as the sample.
    return (keyed.drop("shard", "slot").withColumn(_PART, part)
            .withColumn("__shard_rank", F.row_number().over(order) - 1)
            .join(F.broadcast(placed), [_RANGE, _PART])
            .withColumn("slot", F.col("slot") + F.col("__shard_rank"))
            .drop(_KEY, _TIE, _RANGE, _PART, "__shard_rank"))
