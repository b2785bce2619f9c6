"""Corpus jobs: each takes a session and the folder of the input tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import (conversations, decontamination, fill_middle, language, license_notices, line_duplicates,
                         mixing, near_duplicates, quality, sharding, target_sampling, token_counts)
from cabflow.llm import personal_data as data
from cabflow.llm.session import prepare


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training order of the documents: small sources are repeated, up to twice,
    until the shares reach 95 % of the entropy of equal ones."""
    mixed = mixing.mix_sources(_table(spark, data_dir, "documents"), min_entropy=0.95)
    return mixed.select("doc_id", "source", "mix_tokens", "mix_weight", "mix_epoch", "mix_position")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document, 24 shards of near-equal bytes."""
    sharded = sharding.shard_by_splitters(_table(spark, data_dir, "documents"))
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                          "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie in a passage of a benchmark item."""
    found = decontamination.find_contamination(_table(spark, data_dir, "documents"),
                                               _table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        "contaminated", "hit_spans", "item_ids")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the 32k-piece vocabulary in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = token_counts.count_tokens(_table(spark, data_dir, "documents"), model)
    return counted.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", F.crc32(
        F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2)
    model = language.train(docs.where(~F.col("held_out")))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_ambiguous")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of every document among those that share 85 % of their word shingles."""
    return near_duplicates.find_near_duplicates(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts, perplexity and verdict for every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    # The columns are narrow without the text; written once, as two passes read them.
    scored = quality.score_quality(docs, quality.fit(docs)).drop("text").checkpoint()
    return quality.judge_quality(scored).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept", "log_perplexity", "lower", "upper")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of personal data in every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = data.find_personal_data(docs, data.train(docs))
    return found.select("doc_id", *(data.count_kind(F.col("base_spans"), kind).alias(f"n_{kind}")
                                    for kind in data.PATTERNS),
                        F.sha2(data.as_text(F.col("base_spans")), 256).alias("base_sha256"),
                        data.as_text(F.col("spans")).alias("spans"))


def speaker_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation, written once for each of its speakers."""
    return conversations.rotate_perspectives(_table(spark, data_dir, "conversations"))


def duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document that repeat an earlier one, up to a few edits in long ones."""
    return line_duplicates.find_duplicate_lines(_table(spark, data_dir, "documents"))


#: Notices whose exact places are counted by themselves.
COUNTED_NOTICES = ["under the mit license", "apache license version 2", "cc by nc"]


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document; exact places of the most common ones are counted."""
    found = license_notices.find_notices(_table(spark, data_dir, "documents").select("doc_id", "text"))
    exact = F.filter("notices", lambda n: (n["errors"] == 0) & n["phrase"].isin(COUNTED_NOTICES))
    closeness = F.transform("notices", lambda n: 1 - n["errors"] / F.length(n["phrase"]))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")

    return found.withColumn("exact", exact).select(
        "doc_id", "n_words", F.size("exact").cast("long").alias("n_base"), F.array_min("exact.word").alias("first_word"),
        F.array_max("exact.word").alias("last_word"), labels(F.col("exact")).alias("base_labels"),
        labels(F.col("notices")).alias("labels"), F.coalesce(F.array_max(closeness), F.lit(0.0)).alias("score"), "notices")


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of a fill-in-the-middle example for every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    text = fill_middle.restored(F.col("output"), F.col("form"))
    return fill_middle.fill_in_middle(docs).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(text, 256).alias("restored_sha256"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight, score and rank of every document when a tenth is drawn by likeness to the benchmark."""
    drawn = target_sampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
