"""Profiling aggregates: shape, missing values, predicate counts, value
frequencies, route counts and top-k.

Ungrouped metrics are computed in one ``agg`` (one scan, partial
aggregation in every task) and turned into rows with ``stack``.  Grouped
counts use hash aggregation with map-side combine, so a hot key (one
airport zone holds a tenth of all pickups) is pre-aggregated in every task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.session import broadcast_checked


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating-point columns."""
    c = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def _stack(pairs: list[tuple[str, Column]], key_name: str, value_name: str) -> Column:
    """``stack`` expression turning (label, aggregate column name) pairs into rows."""
    args = ", ".join(f"'{label}', `{col}`" for label, col in pairs)
    return F.expr(f"stack({len(pairs)}, {args}) as ({key_name}, {value_name})")


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: position (1-based), name, Spark type name, and the
    table's row count."""
    n = df.count()
    return df.sparkSession.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString(), n) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string, row_count bigint")


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Missing values per column, in one scan."""
    names = columns or df.columns
    aggs = [F.count_if(is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(names)]
    wide = df.agg(*aggs)
    return wide.select(_stack([(c, f"_n{i}") for i, c in enumerate(names)],
                              "column_name", "null_count"))


def predicate_counts(df: DataFrame, predicates: dict[str, Column]) -> DataFrame:
    """True and false counts per named predicate; a NULL result counts as false."""
    aggs = [F.count_if(F.coalesce(p, F.lit(False))).alias(f"_t{i}")
            for i, p in enumerate(predicates.values())]
    wide = df.agg(F.count(F.lit(1)).alias("_total"), *aggs)
    rows = wide.select("_total", _stack([(name, f"_t{i}") for i, name in enumerate(predicates)],
                                        "predicate", "true_count"))
    return rows.select("predicate", "true_count",
                       (F.col("_total") - F.col("true_count")).alias("false_count"))


def value_counts(df: DataFrame, col: str, count_col: str = "count",
                 position_col: str | None = "position") -> DataFrame:
    """Frequency of each non-missing value, largest first, ties by value.

    -0.0 and 0.0 are one value; NaN counts as missing.  ``position`` ranks
    the distinct values; the window runs over the aggregated table, whose
    size is the number of distinct values, not the number of rows.
    """
    c = F.col(col)
    dtype = df.schema[col].dataType
    values = df.filter(~is_missing(df, col))
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        values = values.withColumn(col, F.when(c == 0, F.lit(0.0)).otherwise(c))
    counts = values.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    if position_col is None:
        return counts
    from cabflow.operators.ids import with_positions
    ranked = with_positions(counts, [F.col(count_col).desc(), F.col(col).asc()], "_pos")
    return ranked.withColumn(position_col, (F.col("_pos") + 1).cast("int")).drop("_pos")


def pair_counts(df: DataFrame, a: str, b: str, count_col: str = "trip_count",
                drop_nulls: bool = True) -> DataFrame:
    """Rows per (a, b) pair; with ``drop_nulls`` pairs with a NULL are skipped."""
    src = df.filter(F.col(a).isNotNull() & F.col(b).isNotNull()) if drop_nulls else df
    return src.groupBy(a, b).agg(F.count(F.lit(1)).alias(count_col))


def top_k(df: DataFrame, k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as TakeOrderedAndProject: every task keeps
    its own k best rows, so only k rows per task move.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def duplicate_groups(df: DataFrame, keep: list[str], count_col: str = "copies",
                     max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Groups of rows identical in every column (NULLs equal) occurring twice
    or more, with ``keep`` columns and the number of occurrences.

    Hashes of rows are counted first; whole rows are compared only where a
    hash repeats.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    hashed = df.withColumn("_hash", F.xxhash64(*cols))
    repeated = (hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                .select("_hash").checkpoint())
    groups = (hashed.join(broadcast_checked(repeated, max_broadcast_rows), "_hash", "left_semi")
              .groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col)))
    return groups.filter(F.col(count_col) >= 2).select(*keep, count_col)
