"""Row identities: dense ids, seeded permutations and positional lookup.

None of these use a window over the whole table (that would run in one
task).  Dense ids come from per-file or per-partition row counts, which are
tiny tables, turned into offsets and joined back by broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one task sorts.
SORTED_ROWS = 1_000_000


def _offsets(counts: DataFrame, key: str, count_col: str) -> DataFrame:
    """Exclusive running total of ``count_col`` in ``key`` order.

    ``counts`` holds one row per input file or per partition, so the
    unpartitioned window runs over a table whose size is bounded by the
    file listing, not by the data.
    """
    w = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(key, F.coalesce(F.sum(count_col).over(w), F.lit(0)).alias("_offset"))


def with_dense_ids(df: DataFrame, id_col: str = "trip_id", files: DataFrame | None = None) -> DataFrame:
    """Number rows by their place in their file.

    ``df`` must carry ``_file_path`` and ``_row_index`` from
    ``read_table(..., with_file_position=True)``.  ``files`` gives the
    ``first_id`` of each ``file``.  Without it, all rows are numbered 0..n-1
    in the order of file paths, and ``df`` must not have been filtered.
    """
    if files is None:
        counts = df.groupBy("_file_path").agg(F.count(F.lit(1)).alias("_n"))
        files = _offsets(counts, "_file_path", "_n").withColumnsRenamed({"_file_path": "file", "_offset": "first_id"})
    # Two numbers for each file, about 16 MB for a million files: always broadcast.
    alone = F.count(F.lit(1)).over(Window.partitionBy("_file")) == 1
    offsets = (files.withColumn("_file", F.xxhash64("file"))
               .select("_file", F.when(alone, F.col("first_id")).otherwise(
                   F.raise_error(F.lit("two input paths have the same hash"))).alias("_offset")))
    return (df.withColumn("_file", F.xxhash64("_file_path")).join(F.broadcast(offsets), "_file")
              .withColumn(id_col, (F.col("_offset") + F.col("_row_index")).cast("long"))
              .drop("_file", "_file_path", "_row_index", "_offset"))


def permutation_key(seed: int, key: str | Column) -> Column:
    """Seeded pseudo-random sort key of a row with unique ``key``."""
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(int(seed)).cast("long"), k)


def with_positions(df: DataFrame, order: list[Column], position_col: str = "position",
                   num_partitions: int | None = None) -> DataFrame:
    """Number rows 0..n-1 in the total order given by ``order``.

    The rows are range-partitioned and sorted inside partitions (one
    shuffle, spread over all tasks), checkpointed so partition contents
    are fixed, then each row gets the count of rows in earlier partitions
    plus its place inside its own partition.  ``order`` must be a total
    order (end it with a unique key) for positions to be reproducible.
    """
    spark = df.sparkSession
    # Without an explicit count AQE sizes the range partitions from the
    # data (coalescing keeps neighbouring ranges together, so order holds).
    ranged = (df.repartitionByRange(num_partitions, *order) if num_partitions
              else df.repartitionByRange(*order))
    sorted_df = (ranged
                   .sortWithinPartitions(*order)
                   .withColumn("_part", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id()))
    from cabflow.session import checkpoint_dir
    checkpoint_dir(spark)
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = F.broadcast(_offsets(counts, "_part", "_n"))  # one row per partition
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (sorted_df.join(offsets, "_part")
                     .withColumn(position_col, (F.col("_offset") + local).cast("long"))
                     .drop("_part", "_mid", "_offset"))


def seeded_permutation(df: DataFrame, key: str, seed: int,
                       position_col: str = "position") -> DataFrame:
    """Seeded random permutation: ``position`` is a permutation of 0..n-1.

    The order depends only on the seed and the unique ``key`` values, never
    on how the input is partitioned.  Large tables get more partitions than the
    session's shuffles, so that what a task sorts does not grow with the table.
    """
    h = permutation_key(seed, key)
    wanted = math.ceil(df.count() / SORTED_ROWS)
    more = wanted > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_positions(df.withColumn("_perm", h), [F.col("_perm"), F.col(key)],
                          position_col, wanted if more else None).drop("_perm")


def nth_smallest(df: DataFrame, column: str, n: int) -> int:
    """The n-th smallest value (from 1) of a column of longs.

    Each pass counts the values by 16 more of their bits and goes on with
    those that hold the answer, so at most 65,536 counts reach the driver.
    """
    found, rest = None, df.select(F.col(column).alias("value"))
    for shift in (48, 32, 16, 0):
        if found is not None:
            rest = rest.where(F.shiftright("value", shift + 16) == found)
        counts = rest.groupBy(F.shiftright("value", shift).alias("start")).agg(F.count(F.lit(1)).alias("n"))
        for start, count in sorted(counts.collect()):
            found = start
            if n <= count:
                break
            n -= count
    return found
