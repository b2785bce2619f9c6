"""Ranks of rows by a distributed radix sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of neighbouring places that are counted together.
BLOCK_ROWS = 1 << 20
DIGIT_BITS = 16
_SIGN = 1 << 63


def _digits(rows: DataFrame, key: str) -> list[Column]:
    """Digits of an integer column from the lowest up, without those that all rows share."""
    low, high, missing = rows.agg(F.min(key), F.max(key), F.count_if(F.col(key).isNull())).first()
    digits = []
    if low is not None:
        # With the sign bit turned over, negative numbers come first.
        bits = ((low + _SIGN) ^ (high + _SIGN)).bit_length()
        width = -(-bits // max(1, -(-bits // DIGIT_BITS)))
        value = F.coalesce(F.col(key).cast("long").bitwiseXOR(F.lit(-_SIGN)), F.lit(0))
        digits = [F.shiftrightunsigned(value, at).bitwiseAND(F.lit((1 << width) - 1)).cast("int")
                  for at in range(0, bits, width or 1)]
    return digits + [F.col(key).isNull().cast("int")] * bool(missing)


def _counting_pass(rows: DataFrame, digit: Column, block: Column) -> DataFrame:
    """Move every row behind those of a smaller digit, and of the same digit at an earlier place."""
    rows = rows.withColumns({"__digit": digit, "__block": block})
    counts = rows.groupBy("__digit", "__block").agg(F.count("*").alias("n"))
    # One row a digit: at most 2 ** DIGIT_BITS.
    smaller = Window.orderBy("__digit").rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.groupBy("__digit").agg(F.sum("n").alias("n")).select(
        "__digit", F.coalesce(F.sum("n").over(smaller), F.lit(0)).alias("start"))
    earlier = Window.partitionBy("__digit").orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.join(F.broadcast(totals), "__digit").select(
        "__digit", "__block", (F.col("start") + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("offset"))
    here = F.row_number().over(Window.partitionBy("__digit", "__block").orderBy("place")) - 1
    return (rows.join(offsets, ["__digit", "__block"]).withColumn("place", F.col("offset") + here)
            .drop("__digit", "__block", "offset").checkpoint())


def with_places(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``place``: 0 to n - 1 in ascending order of integer columns, nulls last.

    The least significant digit is sorted first, and each pass keeps the order
    of the one before.  A pass counts the digits of every block of rows; the
    sums of these counts say where each row goes, so no task sees more than a
    block.  Rows equal in all keys get neighbouring places in any order.
    """
    rows = rows.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    block = F.shiftright("place", 33)  # at first, the rows of an input partition
    digits = [digit for key in reversed(keys) for digit in _digits(rows, key)]
    for digit in digits or [F.lit(0)]:
        rows = _counting_pass(rows, digit, block)
        block = F.floor(F.col("place") / BLOCK_ROWS)
    return rows
