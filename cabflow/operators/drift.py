"""How far new rows have moved from those a model learned from, feature by feature."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.session import checkpoint_dir


def _value_counts(rows: DataFrame, codes: list[str], numbers: list[str], side: str) -> DataFrame:
    """How often each feature has each value; a missing value has neither text nor number."""
    types = dict(rows.dtypes)

    def value(name: str) -> Column:
        text = F.col(name) if types[name] == "string" else F.lit(None).cast("string")
        number = F.lit(None).cast("double") if types[name] == "string" else F.nanvl(
            F.col(name).cast("double"), F.lit(None).cast("double"))
        return F.struct(F.lit(name).alias("feature"), F.lit(name in codes).alias("code"),
                        text.alias("text"), number.alias("number"))

    every = rows.select(F.inline(F.array(*map(value, codes + numbers))))
    return every.groupBy("feature", "code", "text", "number").agg(F.count("*").alias(side))


def _shares_up_to(values: DataFrame) -> DataFrame:
    """Add ``old_upto`` and ``new_upto``: rows of the feature with this number or a smaller one.

    Numbers are split into ranges first, so no task orders all values of a
    feature; only the ranges' totals are added up in one place.
    """
    checkpoint_dir(values.sparkSession)
    placed = (values.repartitionByRange("feature", "number")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    inside = Window.partitionBy("feature", "part").orderBy("number")
    earlier = Window.partitionBy("feature").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sides = ("old", "new")
    before = placed.groupBy("feature", "part").agg(*(F.sum(s).alias(s) for s in sides)).select(
        "feature", "part", *(F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"{s}_before") for s in sides))
    return placed.join(before, ["feature", "part"]).withColumns(
        {f"{s}_upto": F.col(f"{s}_before") + F.sum(s).over(inside) for s in sides})


def feature_drift(old: DataFrame, new: DataFrame, codes: list[str], numbers: list[str]) -> DataFrame:
    """One row for each feature: ``missing_share``, ``unseen_share`` and ``shift``.

    ``missing_share`` is the share of new rows where the feature is null or
    NaN; the other two leave these rows out and are null if none remains.
    ``unseen_share`` is the share of new rows with a code that no old row has,
    or a number outside the old range.  ``shift`` goes from 0 (alike) to 1
    (nothing in common): half the summed differences between the codes' shares,
    or the largest distance between the two distributions of a number.
    Repeated rows count each time.  Without old rows, ``shift`` is null; two
    empty tables give no row.
    """
    keys = ["feature", "code", "text", "number"]
    counts = (_value_counts(old, codes, numbers, "old").withColumn("new", F.lit(0).cast("long"))
              .unionByName(_value_counts(new, codes, numbers, "new").withColumn("old", F.lit(0).cast("long")))
              .groupBy(*keys).agg(F.sum("old").alias("old"), F.sum("new").alias("new")))
    checkpoint_dir(counts.sparkSession)
    counts = counts.withColumn("known", F.col("text").isNotNull() | F.col("number").isNotNull()).checkpoint()
    seen = F.when(F.col("old") > 0, F.col("number"))
    totals = counts.groupBy("feature").agg(
        F.sum("new").alias("rows"), *(F.sum(F.when(F.col("known"), F.col(s)).otherwise(0)).alias(f"all_{s}")
                                      for s in ("old", "new")),
        F.min(F.when(F.col("known"), seen)).alias("least"), F.max(F.when(F.col("known"), seen)).alias("most"))
    known = counts.where("known").join(F.broadcast(totals), "feature")  # a row for each feature

    def apart(old_rows: str, new_rows: str) -> Column:
        return F.abs(F.try_divide(F.col(old_rows), F.col("all_old")) - F.try_divide(F.col(new_rows), F.col("all_new")))

    def result(values: DataFrame, unseen: Column, shift: Column) -> DataFrame:
        return values.groupBy("feature").agg(
            F.try_divide(F.sum(F.when(unseen, F.col("new")).otherwise(0)), F.first("all_new")).alias("unseen_share"),
            shift.alias("shift"))

    inside = F.coalesce(F.col("number").between(F.col("least"), F.col("most")), F.lit(False))
    found = result(known.where("code"), F.col("old") == 0, F.sum(apart("old", "new")) / 2).unionByName(
        result(_shares_up_to(known.where("not code")), ~inside, F.max(apart("old_upto", "new_upto"))))
    missing = F.try_divide(F.col("rows") - F.col("all_new"), F.col("rows"))
    return totals.select("feature", missing.alias("missing_share")).join(found, "feature", "left")
