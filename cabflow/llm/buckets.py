"""Comparison of records that share a bucket, in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_BROADCAST_ROWS = 500_000


def bounded(df: DataFrame) -> DataFrame:
    """Mark a checkpointed table for broadcasting if it is small."""
    return F.broadcast(df) if df.count() <= _MAX_BROADCAST_ROWS else df


def cells_of(records: DataFrame, cell_size: int) -> DataFrame:
    """Rows (``key``, ``cell``): which records to compare with each other.

    ``records`` has a ``key``, a size ``n`` and an array of ``bands`` for each
    record; records with a band in common are a bucket.  Buckets of one are
    left out, and of those with the same members one is enough.  A bucket
    larger than ``cell_size`` is split into blocks, with a cell for each pair
    of blocks, so that no task has to hold it whole.
    """
    banded = records.select("key", "n", F.explode(F.array_distinct("bands")).alias("band"))
    buckets = (banded.groupBy("band").agg(
        F.count("*").alias("members"), F.sum("n").alias("size"), F.bit_xor(F.xxhash64("key")).alias("who"))
        .where("members > 1").groupBy("who", "members").agg(
            F.min("band").alias("band"), F.max("size").alias("size"))
        .select("band", F.ceil(F.col("size") / cell_size).cast("int").alias("blocks")).checkpoint())
    own, other = F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"), F.col("other")
    return (banded.join(bounded(buckets), "band")
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("key", F.xxhash64("band", F.least(own, other), F.greatest(own, other)).alias("cell"))
            .checkpoint())


def link_cells(rows: DataFrame, link: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """Links (``a``, ``b``) between the keys of each cell.

    ``link`` gets the rows of one cell and returns pairs of row numbers.
    """
    def links(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        keys, pairs = table["key"].to_numpy(), np.array(link(table), np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(keys[pairs[:, k]]) for k in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, cell = [], None  # rows come sorted; a cell may go on in the next batch
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            cuts = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist(), len(cells)]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                if hi > lo:
                    if held and cells[lo] != cell:
                        yield links(held)
                        held = []
                    cell = cells[lo]
                    held.append(batch.slice(lo, hi - lo))
        if held:
            yield links(held)

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def join_up(count: int, compare: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that give the same components as comparing all pairs.

    One record at a time is compared with those it is not yet joined to, from
    the smallest component up; what remains at the end is joined already.
    ``compare`` returns which of the given records are linked with the first.
    """
    label, waiting, links = np.arange(count), np.ones(count, bool), []
    while True:
        left = np.flatnonzero(waiting)
        members = np.bincount(label[left], minlength=count)
        if np.count_nonzero(members) < 2:
            return links
        x = left[np.argmin(members[label[left]])]
        waiting[x] = False
        for y in compare(x, left[label[left] != label[x]]):
            if label[y] != label[x]:
                links.append((x, y))
                label[label == label[y]] = label[x]
