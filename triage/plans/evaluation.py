"""Scoring and evaluation jobs over the saved priority model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from triage.functions.text import canonical_label, has_second_language, is_known_label
from triage.operators import classifier as clf
from triage.operators import evaluation as ev
from triage.operators.deliveries import first_delivery
from triage.operators.drift import priority_drift
from triage.operators.roster import normalize_sender
from triage.plans import models
from triage.session import use_utc
from triage.sources.tables import read_table


def holdout_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out messages predicted correctly, also as text like '84.44%'."""
    return ev.accuracy_summary(models.scored_held_out(spark, data_dir))


def evaluate_saved_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Load the saved model (failing if it is missing) and report accuracy per true priority and overall."""
    model = models.load_saved_model(spark, data_dir, model_dir)
    return ev.accuracy_by_label(models.scored_held_out(spark, data_dir, model))


def predict_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted class index and decoded priority for every held-out message."""
    return models.scored_held_out(spark, data_dir).select("message_id", "prediction", "predicted_priority")


def decode_priority_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class indices of landed messages decoded with the fitted label order."""
    use_utc(spark)
    model = models.priority_model(spark, data_dir)
    landed = read_table(spark, data_dir, "stream_messages").where(F.col("message_text").isNotNull())
    return clf.score(model, landed.select("message_id", "message_text")).select(
        "message_id", "prediction", "predicted_priority")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out messages per (true priority, predicted priority)."""
    return ev.confusion_counts(models.scored_held_out(spark, data_dir))


def misclassified_holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out messages whose predicted priority differs from their label."""
    scored = models.scored_held_out(spark, data_dir)
    return (scored.where(F.col("predicted_priority") != F.col("label"))
                  .select("message_id", "message_text", "label", "predicted_priority"))


def per_class_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per priority on held-out messages."""
    return ev.precision_recall(models.scored_held_out(spark, data_dir))


def recall_with_equal_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per priority of the production model and of one that weighs classes equally.

    Critical messages are rare, and the production model misses many of them.
    The second one shows what equal weights gain and cost in false alarms.
    """
    reports = []
    for name, settings in (("production", clf.DEFAULT_SETTINGS), ("equal_classes", clf.EQUAL_CLASS_SETTINGS)):
        model = models.priority_model(spark, data_dir, settings=settings)
        report = ev.precision_recall(models.scored_held_out(spark, data_dir, model))
        reports.append(report.select(F.lit(name).alias("model"), "*"))
    return reports[0].unionByName(reports[1])


def critical_recall_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and critical recall for English and second-language held-out messages."""
    scored = models.scored_held_out(spark, data_dir).withColumn(
        "language", F.when(has_second_language("message_text"), F.lit("ar")).otherwise(F.lit("en")))
    is_critical = F.col("label") == F.lit("CRITICAL")
    found = is_critical & (F.col("predicted_priority") == F.lit("CRITICAL"))
    agg = scored.groupBy("language").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("label") == F.col("predicted_priority")).cast("double")).alias("accuracy"),
        F.sum(is_critical.cast("long")).alias("critical_rows"),
        F.sum(found.cast("long")).alias("_found"))
    return agg.select("language", "rows", "accuracy", "critical_rows",
                      F.try_divide(F.col("_found").cast("double"), F.col("critical_rows").cast("double"))
                      .alias("critical_recall"))


def priority_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's probability of each priority for every landed message with text."""
    use_utc(spark)
    model = models.priority_model(spark, data_dir)
    landed = read_table(spark, data_dir, "stream_messages").where(F.col("message_text").isNotNull())
    scored = clf.score_with_probabilities(model, landed.select("message_id", "message_text"))
    return scored.select("message_id", "p_critical", "p_high", "p_medium", "p_low")


def critical_threshold_curve(spark: SparkSession, data_dir: str,
                             thresholds: tuple[int, ...] = tuple(range(5, 100, 5))) -> DataFrame:
    """Critical messages found and false alerts at each probability threshold, on held-out messages."""
    model = models.priority_model(spark, data_dir)
    scored = clf.score_with_probabilities(model, models.held_out_rows(spark, data_dir))
    if "p_critical" not in scored.columns:  # no critical message to learn from
        scored = scored.withColumn("p_critical", F.lit(0.0))
    return ev.threshold_curve(scored, "p_critical", thresholds)


def score_message_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch scoring of every landed row; rows without text get a null prediction."""
    use_utc(spark)
    model = models.priority_model(spark, data_dir)
    landed = read_table(spark, data_dir, "stream_messages").select(
        "message_id", "file_name", "timestamp", "unit_id", "message_text")
    return clf.score(model, landed).select(
        "message_id", "file_name", "timestamp", "unit_id", "message_text", "predicted_priority")


def carried_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """``message_id, message_text, priority`` of landed messages that carry a known priority.

    One row per message, its earliest delivery; messages without text are left out.
    """
    landed = read_table(spark, data_dir, "stream_messages").select(
        "message_id", "arrival_ts", "file_name", "message_text", "priority")
    votes = first_delivery(landed).withColumn("priority", canonical_label("priority"))
    return (votes.where(F.col("message_text").isNotNull() & is_known_label("priority"))
            .select("message_id", "message_text", "priority"))


def stream_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agreement of predictions with the priority carried in landed files, per priority."""
    use_utc(spark)
    model = models.priority_model(spark, data_dir)
    scored = clf.score(model, carried_labels(spark, data_dir))
    agg = scored.groupBy("priority").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum((F.col("predicted_priority") == F.col("priority")).cast("long")).alias("agreed"))
    return agg.select("priority", "rows", "agreed",
                      F.try_divide(F.col("agreed").cast("double"), F.col("rows").cast("double")).alias("agreement"))


def batch_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The alert job's result computed in batch: landed rows predicted CRITICAL, as alerts."""
    scored = score_message_table(spark, data_dir)
    return (scored.where(F.col("predicted_priority") == F.lit("CRITICAL"))
                  .select("message_id", "timestamp", "unit_id", "predicted_priority", "message_text"))


def sender_priority_drift(spark: SparkSession, data_dir: str, level: str = "CRITICAL") -> DataFrame:
    """Per roster-normalised sender and UTC arrival day, the share of landed
    messages predicted ``level`` against the sender's share over its earlier days.

    One vote per message (its earliest delivery), so a repeated delivery does
    not count twice; messages without text get no prediction and are left out.
    """
    use_utc(spark)
    model = models.priority_model(spark, data_dir)
    landed = read_table(spark, data_dir, "stream_messages").select(
        "message_id", "arrival_ts", "file_name", "unit_id", "message_text")
    votes = first_delivery(landed).where(F.col("message_text").isNotNull())
    named = normalize_sender(votes, read_table(spark, data_dir, "units"))
    return priority_drift(clf.score(model, named), level)
