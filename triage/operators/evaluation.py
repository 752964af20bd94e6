"""Classifier quality over scored rows carrying ``label`` and ``predicted_priority``.

Every metric here is one aggregation pass over the scored rows; per-class
figures come from conditional sums in that pass rather than from one job per
class or a join of several aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from triage.schemas import PRIORITIES

PREDICTED = "predicted_priority"


def _hit() -> Column:
    return (F.col("label") == F.col(PREDICTED)).cast("long")


def accuracy_summary(scored: DataFrame) -> DataFrame:
    """rows, correct, accuracy (null without rows) and accuracy_text such as '84.44%'."""
    agg = scored.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(_hit()), F.lit(0)).alias("correct"))
    acc = F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double"))
    return agg.select(
        "rows", "correct", acc.alias("accuracy"),
        F.when(acc.isNotNull(), F.format_string("%.2f%%", F.round(acc * 100, 2))).alias("accuracy_text"))


def accuracy_by_label(scored: DataFrame, labels: Sequence[str] = PRIORITIES,
                      total_label: str = "ALL") -> DataFrame:
    """rows, correct and accuracy per true label, plus a total row, in one pass."""
    sums = []
    for lab in labels:
        is_lab = F.col("label") == F.lit(lab)
        sums += [F.sum(is_lab.cast("long")).alias(f"r_{lab}"), F.sum((is_lab & (F.col(PREDICTED) == F.lit(lab))).cast("long")).alias(f"c_{lab}")]
    sums += [F.count(F.lit(1)).alias(f"r_{total_label}"), F.coalesce(F.sum(_hit()), F.lit(0)).alias(f"c_{total_label}")]
    wide = scored.agg(*sums)
    entries = [F.struct(F.lit(lab).alias("label"),
                        F.coalesce(F.col(f"r_{lab}"), F.lit(0)).alias("rows"),
                        F.coalesce(F.col(f"c_{lab}"), F.lit(0)).alias("correct"))
               for lab in list(labels) + [total_label]]
    long = wide.select(F.inline(F.array(*entries)))
    return long.select("label", "rows", "correct",
                       F.try_divide(F.col("correct").cast("double"), F.col("rows").cast("double")).alias("accuracy"))


def class_found(scored: DataFrame, label: str) -> DataFrame:
    """One row: test_rows and accuracy, and rows, recall and precision of one label, named after it."""
    name = label.lower()
    is_label, predicted = F.col("label") == F.lit(label), F.col(PREDICTED) == F.lit(label)
    sums = scored.agg(F.count("*").alias("test_rows"), F.sum(_hit()).alias("_correct"), F.count_if(is_label).alias(f"{name}_rows"),
                      F.count_if(predicted).alias("_predicted"), F.count_if(is_label & predicted).alias("_found"))
    return sums.select("test_rows", F.try_divide("_correct", "test_rows").alias("accuracy"), f"{name}_rows",
                       F.try_divide("_found", f"{name}_rows").alias(f"{name}_recall"),
                       F.try_divide("_found", "_predicted").alias(f"{name}_precision"))


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Held-out rows per (label, predicted_priority) pair that occurs."""
    return scored.groupBy("label", PREDICTED).agg(F.count(F.lit(1)).alias("rows"))


def precision_recall(scored: DataFrame, labels: Sequence[str] = PRIORITIES) -> DataFrame:
    """support, predicted, precision, recall and F1 per label, in one pass."""
    sums = []
    for lab in labels:
        is_lab = F.col("label") == F.lit(lab)
        is_pred = F.col(PREDICTED) == F.lit(lab)
        sums += [F.sum(is_lab.cast("long")).alias(f"s_{lab}"),
                 F.sum(is_pred.cast("long")).alias(f"p_{lab}"),
                 F.sum((is_lab & is_pred).cast("long")).alias(f"c_{lab}")]
    wide = scored.agg(*sums)
    entries = [F.struct(F.lit(lab).alias("label"),
                        F.coalesce(F.col(f"s_{lab}"), F.lit(0)).alias("support"),
                        F.coalesce(F.col(f"p_{lab}"), F.lit(0)).alias("predicted"),
                        F.coalesce(F.col(f"c_{lab}"), F.lit(0)).alias("_correct"))
               for lab in labels]
    long = wide.select(F.inline(F.array(*entries)))
    c = F.col("_correct").cast("double")
    precision = F.try_divide(c, F.col("predicted").cast("double"))
    recall = F.try_divide(c, F.col("support").cast("double"))
    f1 = F.try_divide(2 * precision * recall, precision + recall)
    return long.select("label", "support", "predicted", precision.alias("precision"),
                       recall.alias("recall"), f1.alias("f1"))


def threshold_curve(scored: DataFrame, probability: str, thresholds: Sequence[int], level: str = "CRITICAL") -> DataFrame:
    """What alerting at each probability of ``thresholds`` (ascending percentages) would find and get wrong.

    One row per threshold: ``alerts``, those of them labelled ``level``, precision
    and recall; a ratio over nothing is null. Rows are counted once by the
    highest threshold they reach, and these few counts are added up from the top.
    """
    reached = sum((F.coalesce(F.col(probability) >= F.lit(pct / 100), F.lit(False)).cast("int") for pct in thresholds), F.lit(0))
    counts = scored.groupBy(reached.alias("_reached")).agg(
        F.count("*").alias("_rows"), F.count_if(F.col("label") == F.lit(level)).alias("_true"))
    # From here on there is a handful of rows. Every row reaches place 0, which gives the total.
    summed = counts.select("_rows", "_true", F.explode(F.sequence(F.lit(0), "_reached")).alias("_place")).groupBy("_place").agg(
        F.sum("_rows").alias("alerts"), F.sum("_true").alias("true_critical"))
    places = scored.sparkSession.createDataFrame(list(enumerate([0, *thresholds])), "_place int, threshold_pct int")
    curve = places.join(summed, "_place", "left").select(
        "_place", "threshold_pct", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("alerts", "true_critical")])
    total = F.max("true_critical").over(Window.partitionBy())
    return (curve.withColumn("precision", F.try_divide(F.col("true_critical").cast("double"), F.col("alerts").cast("double")))
            .withColumn("recall", F.try_divide(F.col("true_critical").cast("double"), total.cast("double")))
            .where("_place > 0").drop("_place"))
