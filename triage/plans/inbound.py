"""Jobs over raw intake lines: tolerant parsing, reject monitoring and batch alerting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from triage.operators import intake
from triage.plans import models
from triage.session import use_utc
from triage.sources.json_lines import IS_OBJECT, parse_json_lines, reject_reason
from triage.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "inbound_json")


def parse_json_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-empty intake line parsed under the message schema, malformed ones flagged."""
    present = _lines(spark, data_dir).where(F.col("line") != F.lit(""))
    return parse_json_lines(present).drop(IS_OBJECT)


def rejects_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake lines the tolerant parser rejects, per reason, with the files they came from."""
    present = _lines(spark, data_dir).where(F.col("line") != F.lit(""))
    reasons = parse_json_lines(present).select("file_name", reject_reason().alias("reason"))
    return (reasons.where(F.col("reason").isNotNull())
                   .groupBy("reason")
                   .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files")))


def score_inbound_json(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse intake lines tolerantly, score them, write alerts and rejects, return the alerts.

    Both outputs come from one pass over the lines: the routed rows are
    written once, partitioned by outcome (alert or reject), replacing earlier
    output. Lines scored below the alert level are not kept.
    """
    model = models.priority_model(spark, data_dir)
    target = output_dir or models.output_location(spark, data_dir, "inbound-routed")
    routed = intake.routed_lines(model, _lines(spark, data_dir))
    kept = routed.where(F.col("outcome") != F.lit(intake.OUTCOME_SCORED))
    kept.write.mode("overwrite").partitionBy("outcome").parquet(target)
    # An intake without alerts and rejects writes no file to read a schema from.
    written = spark.read.schema(kept.schema).parquet(target)
    return intake.alerts_of(written)
