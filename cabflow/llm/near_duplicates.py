"""Near-duplicate documents by MinHash.

Documents are sets of five-word shingles.  Minima under many universal hash
functions are banded: documents that agree on a whole band meet in a bucket.
Pairs in a bucket are compared by their signatures, and those that pass on
their full sets.  Confirmed links are joined to connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.buckets import bounded, cells_of, join_up, link_cells
from cabflow.llm.components import connected_components
from cabflow.llm.words import SPACED_LOWER, by_bytes, find_words, mix, runs

SHINGLE = 5
#: Signatures have at most so many minima, unless bands of one row need more.
MINIMA = 240
#: Chance that two documents at the very threshold never meet.
MISSED = 1 / 180_000
#: Shingles of one comparison task: larger buckets are compared block by block.
CELL_SHINGLES = 2_000_000


def banding(percent: int) -> tuple[int, int]:
    """Number of bands and rows of each: the longest bands that miss few enough links."""
    if not 1 <= percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    for rows in range(MINIMA, 0, -1):
        apart = 1 - (percent / 100) ** rows
        bands = next(b for b in count(1) if apart ** b <= MISSED or rows > 1 and b * rows > MINIMA)
        if rows == 1 or bands * rows <= MINIMA:
            return bands, rows


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text of fewer than five words has its whole sequence as one shingle.
    """
    for part in by_bytes(texts):
        words = find_words(part, SPACED_LOWER)
        grams = runs(words.hashes, SHINGLE)
        for lo, hi in zip(words.offsets[:-1], words.offsets[1:]):
            if hi - lo >= SHINGLE:
                yield np.unique(grams[lo:hi - SHINGLE + 1])
            else:
                yield runs(words.hashes[lo:hi], hi - lo) if hi > lo else grams[:0]


def _key(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    place = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return int(mix(np.array([np.sum(mix(shingles + place)) + np.uint64(len(shingles))]))
               .view(np.int64)[0])


def _minima(sets: list[np.ndarray], width: int) -> np.ndarray:
    """Signature of each set: its minimum under each of ``width`` hash functions."""
    rng = np.random.default_rng(5)
    factor = rng.integers(0, 1 << 32, width, dtype=np.uint32) | np.uint32(1)
    shift = rng.integers(0, 1 << 32, width, dtype=np.uint32)
    short = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    size = np.array([len(s) for s in sets])
    begin, value = np.cumsum(size) - size, np.empty_like(short)
    least = np.empty((width, len(sets)), np.uint32)
    for k in range(width):
        np.multiply(short, factor[k], out=value)
        np.add(value, shift[k], out=value)
        np.minimum.reduceat(value, begin, out=least[k])
    return least.T


def _together(sets: Iterator[np.ndarray], size: int = 1 << 16) -> Iterator[list[np.ndarray]]:
    """Sets in groups small enough for the processor's cache."""
    group, held = [], 0
    for shingles in sets:
        group.append(shingles)
        held += len(shingles)
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def _sketch(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    n_bands, rows = banding(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands, signatures = [], [], [], []
            for group in _together(shingle_sets(batch.column("text"))):
                sizes += map(len, group)
                filled = [s for s in group if len(s)]
                if filled:
                    least = _minima(filled, n_bands * rows)
                    band = runs(mix(least.astype(np.uint64)).ravel(), rows, np.arange(0, least.size, rows))
                    band = mix(band + np.tile(np.arange(n_bands, dtype=np.uint64), len(filled)))
                    found = iter(zip(map(_key, filled), band.view(np.int64).reshape(len(filled), n_bands),
                                     least.astype(np.uint8)))
                for shingles in group:
                    key, band, signature = next(found) if len(shingles) else (None, None, None)
                    keys.append(key)
                    bands.append(band)
                    signatures.append(None if signature is None else signature.tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array(sizes, pa.int64()),
                 pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(signatures, pa.binary())],
                ["id", "row", "n_shingles", "key", "bands", "signature"])

    return run


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = set()
    for batch in batches:
        sets = {key: s.view(np.int64) for s in shingle_sets(batch.column("text"))
                if (key := _key(s)) not in seen}
        seen |= sets.keys()
        yield pa.RecordBatch.from_arrays(
            [pa.array(sets.keys(), pa.int64()), pa.array(sets.values(), pa.list_(pa.int64()))],
            ["key", "shingles"])


def _link(percent: int):
    """Links of a cell: by signature first, then on the full sets."""
    share, width = percent / 100, np.prod(banding(percent))
    enough = width * (share - 6 * np.sqrt(share * (1 - share) / width))

    def link(table: pa.Table) -> list[tuple[int, int]]:
        count, shingles = table.num_rows, table["shingles"].combine_chunks()
        begin = np.asarray(shingles.offsets)
        size = np.diff(begin)
        place = np.unique(shingles.values.to_numpy(), return_inverse=True)[1]
        present = np.zeros(place.max() + 1, bool)
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(count, -1)

        def compare(x: int, others: np.ndarray) -> np.ndarray:
            others = others[(signatures[others] == signatures[x]).sum(1) >= enough]
            own = place[begin[x]:begin[x + 1]]
            present[own] = True
            if len(others) > count // 4:
                both = np.add.reduceat(present[place], begin[:-1], dtype=np.int64)[others]
            else:
                both = np.array([np.count_nonzero(present[place[begin[y]:begin[y + 1]]]) for y in others], int)
            present[own] = False
            return others[100 * both >= percent * (size[x] + size[others] - both)]

        return join_up(count, compare)

    return link


def _groups(docs: DataFrame, percent: int, text: str, row_id: str) -> tuple[DataFrame, DataFrame]:
    """A sketch of every document, and the first document of each set that has others beside it.

    Documents are told apart by a hash of id and text, as ids may be missing.
    """
    docs = docs.select(F.col(row_id).alias("id"), F.xxhash64(row_id, text).alias("row"),
                       F.col(text).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    sketches = docs.mapInArrow(_sketch(percent), f"id {kind}, row long, n_shingles long, key long, "
                               "bands array<long>, signature binary").checkpoint()
    # Documents with equal sets are one from here on.
    sets = (sketches.where("key is not null").groupBy("key").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("first"),
        F.count("*").alias("copies"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"),
        F.first("signature").alias("signature")).checkpoint())
    cells = cells_of(sets, CELL_SHINGLES)
    needed = sets.join(bounded(cells.select("key").distinct().checkpoint()), "key", "left_semi")
    full = (docs.join(bounded(needed.select("first.row").checkpoint()), "row", "left_semi").select("text")
            .mapInArrow(_sets, "key long, shingles array<long>"))
    links = link_cells(cells.join(full, "key").join(needed.select("key", "signature"), "key")
                       .select("cell", "key", "shingles", "signature"), _link(percent))
    joined = connected_components(links)
    joined = joined.union(joined.select("root", "root").distinct())
    tied = (sets.select("key", "first", "copies").join(joined, F.col("key") == F.col("node"), "left")
            .where("copies > 1 or root is not null")
            .select("key", "first", F.coalesce("root", "key").alias("root")))
    first = tied.groupBy("root").agg(F.min("first").alias("first"))
    return sketches, bounded(tied.select("key", "root").join(first, "root").select("key", "first").checkpoint())


def find_near_duplicates(docs: DataFrame, percent: int = 85, text: str = "text",
                         row_id: str = "doc_id") -> DataFrame:
    """``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents whose sets share at least ``percent`` of their union are linked;
    ``component_id`` is the smallest id that links lead to, and ``kept`` marks
    the document that has it.  A link at the very threshold is missed with a
    chance of 1 in 180,000, a closer one far less often.

    Returns the id and these columns, one row for each row of ``docs``.
    Texts that are null or have no word are linked with nothing.  Documents
    without an id take part, but never name a component of others.
    """
    sketches, groups = _groups(docs, percent, text, row_id)
    component = F.coalesce("first.id", "id")
    return (sketches.select("id", "n_shingles", "key").join(groups, "key", "left")
            .select(F.col("id").alias(row_id), "n_shingles", component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))


def drop_near_duplicates(docs: DataFrame, percent: int = 85, text: str = "text",
                         row_id: str = "doc_id") -> DataFrame:
    """The documents without all but the first, by id (null last), of each group.

    Of rows that repeat both id and text one stays, also if they have no word.
    """
    sketches, groups = _groups(docs, percent, text, row_id)
    rows = sketches.select("row", "key").join(groups, "key", "left").groupBy("row").agg(
        F.count("*").alias("copies"), F.first(F.col("first.row")).alias("stays"))
    told = rows.where("copies > 1 or row <> stays").select(
        F.col("row").alias("__row"), F.coalesce(F.col("row") == F.col("stays"), F.lit(True)).alias("__stays")).checkpoint()
    docs = docs.withColumn("__row", F.xxhash64(row_id, text))
    single = docs.join(bounded(told), "__row", "left_anti")
    repeated = told.where("__stays").select("__row").checkpoint()
    if not repeated.isEmpty():
        single = single.union(docs.join(bounded(repeated), "__row", "left_semi").dropDuplicates(["__row"]))
    return single.drop("__row")
