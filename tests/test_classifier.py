import os

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from triage.operators import classifier as clf
from triage.operators import evaluation as ev
from triage.plans import evaluation, models
from triage.schemas import PRIORITIES


def test_label_order_by_frequency_then_name(spark):
    df = spark.createDataFrame([(i, "x", lab) for i, lab in enumerate("m m m l l h h c".split())],
                               "message_id long, message_text string, label string")
    from pyspark.ml.feature import StringIndexer
    fitted = StringIndexer(inputCol="label", outputCol="i", handleInvalid="keep").fit(df)
    assert list(fitted.labels) == ["m", "h", "l", "c"]
    unseen = spark.createDataFrame([("z",), (None,)], "label string")
    assert [r["i"] for r in fitted.transform(unseen).collect()] == [4.0, 4.0]


def test_cleaning_and_split(spark, small_dir):
    raw = models.labelled_table(spark, small_dir)
    cleaned = clf.clean_labelled(raw)
    ids = [r["message_id"] for r in cleaned.select("message_id").collect()]
    assert len(ids) == len(set(ids))
    assert cleaned.where(F.col("message_text").isNull() | ~F.col("label").isin(*PRIORITIES)).count() == 0
    train, test = clf.train_test_split(cleaned)
    tr = {r[0] for r in train.select("message_id").collect()}
    te = {r[0] for r in test.select("message_id").collect()}
    assert not (tr & te) and tr | te == set(ids)
    again, _ = clf.train_test_split(cleaned.repartition(7))
    assert {r[0] for r in again.select("message_id").collect()} == tr


def test_accuracy_summary_without_rows(spark):
    empty = spark.createDataFrame([], "label string, predicted_priority string")
    row = ev.accuracy_summary(empty).first()
    assert row["rows"] == 0 and row["accuracy"] is None and row["accuracy_text"] is None


def test_filter_on_predictions_scores_each_row_once(spark, small_dir):
    alerts = evaluation.batch_critical_alerts(spark, small_dir)
    plan = alerts._jdf.queryExecution().optimizedPlan().toString()
    # The model's innermost step reads the text; it stands once if the chain does.
    assert plan.count("UDF(coalesce(message_text") == 1, plan[:2000]


def test_class_weights_and_row_bound(spark):
    rows = spark.range(4000).select(F.col("id").alias("message_id"),
                                    F.when(F.col("id") < 400, "CRITICAL").otherwise("LOW").alias("label"))
    sums = clf.with_class_weights(rows).groupBy("label").agg(F.sum("_weight").alias("w")).collect()
    assert [r["w"] for r in sums] == [pytest.approx(2000.0)] * 2
    drawn = clf.bounded_sample(rows, 4000, 1000)
    assert 850 < drawn.count() < 1150
    assert drawn.exceptAll(clf.bounded_sample(rows.repartition(7), 4000, 1000)).count() == 0
    assert clf.bounded_sample(rows, 4000, 4000) is rows


def test_partitions_of_a_fit_stop_growing_with_the_rows():
    # Every partition shuffles the statistics of all trees.
    assert [clf.training_partitions(rows, 4096) for rows in (100, 40_000, 500_000, 2_000_000)] == [8, 20, 64, 64]
    widest = clf.training_partitions(500_000, 65_536)
    assert 500_000 * 65_536 * 4 / widest <= clf.MOST_BINNED_BYTES_PER_PARTITION


def test_a_fit_uses_all_rows_of_a_large_table(spark):
    rows = spark.range(2_000_500).select(F.col("id").alias("message_id"), F.lit("fire at the bridge").alias("message_text"),
                                         F.when(F.col("id") % 2 == 0, "HIGH").otherwise("LOW").alias("label"))
    model = clf.fit_classifier(rows, clf.ForestSettings(num_features=16, num_trees=1, max_depth=1))
    assert [stage.numDocs for stage in model.stages if hasattr(stage, "numDocs")] == [2_000_500]


def test_a_fit_reads_each_text_once_and_gives_the_plain_pipeline_s_model(spark, monkeypatch):
    # Made-up messages.
    rows = spark.createDataFrame([(i, f"{('fire at', 'stores in', 'all quiet at')[i % 3]} sector {i % 7}", PRIORITIES[i % 3]) for i in range(300)],
                                 "message_id long, message_text string, label string")
    settings = clf.ForestSettings(num_features=64, num_trees=3, max_depth=3)
    plain = Pipeline(stages=clf.text_stages(settings) + clf.learning_stages(settings)).fit(
        rows.repartition(8, "message_id").sortWithinPartitions("message_id"))
    read = []

    class Watched(Pipeline):
        def fit(self, dataset):
            read.append((dataset.columns, dataset.storageLevel.useMemory))
            return super().fit(dataset)

    monkeypatch.setattr(clf, "Pipeline", Watched)
    model = clf.fit_classifier(rows, settings)
    assert read == [(["label", clf.COUNTS], True)]
    forests = [[stage.toDebugString.split("\n", 1)[1] for stage in m.stages if hasattr(stage, "trees")] for m in (model, plain)]
    assert forests[0] == forests[1]


def test_partitions_of_a_very_large_fit_hold_many_rows():
    # 1 GB of binned rows is 65,536 rows of 4,096 features.
    assert clf.training_partitions(65_536 * 400, 4096) == 400
