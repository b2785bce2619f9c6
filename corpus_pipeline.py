"""From raw documents to sharded training data.

Each stage takes the session, the documents that its predecessor left and the
folder of the input tables.  All but the last return documents with the same
columns; the last adds each one's shard and place in it.  Input columns keep
their values in every stage, whatever their names.  An empty table stays empty.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import decontamination, language, mixing, near_duplicates, sharding
from cabflow.llm.session import prepare
from cabflow.session import warehouse_dir


#: Columns that the operators read; all others only travel with the rows.
READ = {"doc_id", "text", "lang", "source"}
PACKED = "__other_columns"


def _beside(docs: DataFrame, operator: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, list[Column]]:
    """An operator's result, and the columns of ``docs`` in it as they were.

    Operators replace columns of the names that they add, so those that they
    don't read are packed into one until they are done.
    """
    others = [F.col(name) for name in docs.columns if name not in READ]
    packed = docs.select(*(c for c in docs.columns if c in READ), *([F.struct(*others).alias(PACKED)] if others else []))
    return operator(packed), [F.col(c) if c in READ else F.col(PACKED)[c].alias(c) for c in docs.columns]


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter, null included, and those whose language stays in doubt.

    Equal texts share their fate; repeated rows stay.
    """
    prepare(spark)
    found, columns = _beside(docs, lambda rows: language.identify_language(rows, language.train(rows)))
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & ~F.col("lang_ambiguous")).select(columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its word shingles.

    The smallest id stays, null last, and one of the rows that repeat it with
    the same text.  Null texts and those without a word are in no group.
    """
    prepare(spark)
    found, columns = _beside(docs, lambda rows: near_duplicates.drop_near_duplicates(rows, percent=80))
    return found.select(columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; null texts hold none."""
    prepare(spark)
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found, columns = _beside(docs, lambda rows: decontamination.find_contamination(rows, items))
    return found.where(~F.col("contaminated")).select(columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give small sources more weight: each document is used once or twice.

    A null source is a source of its own, and a null text counts as one word.
    """
    prepare(spark)
    found, columns = _beside(docs, lambda rows: mixing.mix_sources(rows, min_entropy=0.95))
    return found.select(columns)


def in_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deal the documents to 24 shards of near-equal bytes.

    Adds ``size``, ``text_crc32``, ``shard`` and ``slot``; where the documents
    have such a column, the new one is called ``sharded_size`` and so on.
    """
    prepare(spark)
    found, columns = _beside(docs, sharding.shard_by_splitters)
    added = [F.col(n).alias(f"sharded_{n}" if n in docs.columns else n) for n in ("size", "text_crc32", "shard", "slot")]
    return found.select(*columns, *added)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("mixing", mixed_sources),
    ("sharding", in_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result stays as a Parquet table of this run."""
    prepare(spark)
    folder = f"{warehouse_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
