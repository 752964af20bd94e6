"""Prepare ``documents`` for training: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the documents that the one before it kept. All stages but the
last return the columns of ``documents``. Rows are judged one by one, also those
that repeat a key with another text; of rows that repeat key and text one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from triage.llm.decontaminate import find_benchmark_text
from triage.llm.jobs import MOST_DIFFERING_BITS, SHARDS, SHINGLE_WORDS
from triage.llm.mixing import copies_to_keep, mix_sources, words_taken
from triage.llm.quality import with_quality
from triage.llm.shards import shard_of, shard_tree
from triage.llm.simhash import near_duplicates
from triage.session import scratch_path
from triage.sources.tables import read_table, table_path


def _written(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table to the shared folder and read it back, so that its true size is known to joins."""
    path = scratch_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _row_id() -> Column:
    """Tells rows apart by key and text."""
    return F.xxhash64("doc_id", "text")


def _without(docs: DataFrame, rejected: DataFrame, purpose: str) -> DataFrame:
    """The documents whose ``_row_id`` is not in ``rejected``, a single column. Texts stay in place if those are few."""
    ids = _written(rejected.toDF("__rejected").distinct(), purpose)
    return docs.join(ids, _row_id() == F.col("__rejected"), "left_anti")


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return with_quality(docs, out="__quality").where("__quality.kept").drop("__quality")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest key of each near-duplicate group, once."""
    rows = docs.withColumn("__row", F.struct("doc_id", _row_id().alias("id")))
    groups = near_duplicates(rows, SHINGLE_WORDS, MOST_DIFFERING_BITS, key="__row")
    judged = _written(groups.select("__row.id", F.col("__row").eqNullSafe(F.col("component_id")).alias("first")),
                      "near-duplicate-groups")
    kept = _without(docs, judged.where(~F.col("first")).select("id"), "near-duplicates")
    repeated = _written(judged.where("first").groupBy("id").count().where("count > 1").select("id"), "repeated-rows")
    one_each = (kept.withColumn("__row", _row_id()).join(repeated, F.col("__row") == F.col("id"), "left_semi")
                .dropDuplicates(["__row"]).drop("__row"))
    return kept.join(repeated, _row_id() == F.col("id"), "left_anti").unionByName(one_each)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark question."""
    rows = docs.select(_row_id().alias("__row"), "text")
    leaks = find_benchmark_text(rows, read_table(spark, sf_dir, "benchmark"), key="__row")
    return _without(docs, leaks.select("__row"), "benchmark-leaks")


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out whole documents as often as the mix reads their words."""
    copies = copies_to_keep(words_taken(*mix_sources(docs))).where("copies > 0")
    copies = copies.select(F.col("doc_id").alias("__of"), F.sequence(F.lit(1), "copies").alias("__copies"))
    return (docs.join(copies.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("__of")))
            .withColumn("__copy", F.explode("__copies")).drop("__of", "__copies", "__copy"))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``shard``."""
    return docs.withColumn("shard", shard_of(F.col("doc_id"), shard_tree(SHARDS)))


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_target_weights),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each stage's result to the shared folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = _written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
