"""The corpus pipeline on the smallest tables."""

from pyspark.sql import functions as F

import corpus_pipeline
from triage.sources.tables import read_table


def test_stages_keep_columns_and_leave_clean_text(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").withColumn("copies", F.col("lang"))
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        before = docs.count()
        docs = stage(spark, docs, small_dir)
        assert docs.columns == columns + ["shard"] * (name == "shards")
        assert docs.count() > 0.7 * before
    assert docs.where("shard not between 0 and 15").count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, read_table(spark, small_dir, "documents").limit(0), small_dir).count() == 0


def test_rows_that_repeat_a_key_are_judged_one_by_one(spark, small_dir):
    first, second = "the cat ran to a barn in the rain " * 3, "we count all red boats that pass under this bridge " * 3
    rows = [(1, first), (2, first), (2, second), (3, second), (4, "x y z"), (4, "x y z"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, small_dir).collect()
    assert sorted(map(tuple, kept)) == [(1, first), (2, second), (4, "x y z"), (5, None)]
