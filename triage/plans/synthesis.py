"""Synthesis jobs: validate the class mix, generate and export labelled tables, check them.

The number of rows ``n`` is a parameter: generation is one projection over
``spark.range(n)``, so it scales with the cluster.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from triage.operators import synthesis as syn
from triage.operators.ordering import earliest
from triage.operators.summary import drop_helper_columns, flag_share
from triage.plans.models import output_location
from triage.session import use_utc
from triage.sources.files import write_csv, write_ndjson
from triage.sources.tables import read_table

SAMPLE_ROWS = 1000
WEIGHT_TOLERANCE = 1e-9


def load_spec(spark: SparkSession, data_dir: str) -> syn.SynthesisSpec:
    return syn.load_spec(read_table(spark, data_dir, "units"), read_table(spark, data_dir, "class_mix"),
                         read_table(spark, data_dir, "templates"))


def validate_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the class mix before synthesis: one weight per priority, weights summing to one.

    One row per priority (its weight when all its rows agree, the sum of its
    type weights, its row count, ok) and a last row 'ALL' over the table.
    """
    mix = read_table(spark, data_dir, "class_mix")
    per = mix.groupBy("priority").agg(
        F.min("priority_weight").alias("_lo"), F.max("priority_weight").alias("_hi"),
        F.sum("type_weight").alias("type_weight_sum"),
        F.count(F.lit(1)).alias("types"),
        F.bool_and(_in_unit_interval("priority_weight") & _in_unit_interval("type_weight")).alias("_in_range"))
    per = per.select(
        "priority",
        F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("priority_weight"),
        "type_weight_sum", "types",
        (F.col("_lo") == F.col("_hi")) & F.col("_in_range")
        & (F.abs(F.col("type_weight_sum") - 1) <= WEIGHT_TOLERANCE))
    per = per.withColumnRenamed(per.columns[-1], "ok").withColumn("ok", F.coalesce(F.col("ok"), F.lit(False)))
    total = per.agg(
        F.lit("ALL").alias("priority"),
        F.sum("priority_weight").alias("priority_weight"),
        F.lit(None).cast("double").alias("type_weight_sum"),
        F.sum("types").alias("types"),
        ((F.abs(F.sum("priority_weight") - 1) <= WEIGHT_TOLERANCE) & F.bool_and("ok")).alias("ok"))
    return per.unionByName(total)


def _in_unit_interval(c: str) -> F.Column:
    return (F.col(c) >= 0) & (F.col(c) <= 1)


def synthesized_table(spark: SparkSession, data_dir: str, n: int, seed: int = 42) -> DataFrame:
    """``n`` synthetic labelled messages with their helper columns."""
    use_utc(spark)
    return syn.synthesize_messages(spark, n, load_spec(spark, data_dir), seed)


def synthesize_training_messages(spark: SparkSession, data_dir: str, n: int,
                                 out_dir: str | None = None) -> DataFrame:
    """Generate ``n`` labelled messages and export them for training and streaming.

    Writes the table as headed CSV and as NDJSON, both sorted by send time
    then message id, the earliest 1,000 rows as a sample CSV and the share of
    second-language rows as a one-row CSV, all under ``out_dir`` (replacing
    earlier output). Returns the generated table.
    """
    target = out_dir or output_location(spark, data_dir, f"synthetic-{n}")
    table = (synthesized_table(spark, data_dir, n).drop("template_id")
             .withColumnRenamed("is_second_language", "_is_second_language"))
    # Generated and sorted once for all outputs.
    ordered = table.orderBy("timestamp", "message_id").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        export = drop_helper_columns(ordered)
        write_csv(export, f"{target}/training_csv")
        write_ndjson(export, f"{target}/stream_ndjson")
        write_csv(earliest(export, ["timestamp", "message_id"], SAMPLE_ROWS).drop("position").coalesce(1),
                  f"{target}/sample_csv")
        write_csv(flag_share(ordered, "_is_second_language"), f"{target}/second_language_share_csv")
    finally:
        ordered.unpersist()
    return drop_helper_columns(table)


def draw_sender_and_priority(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    """Sender and priority of synthetic message ids 0..n-1."""
    return synthesized_table(spark, data_dir, n).select("message_id", "unit_id", "priority")


def draw_message_type(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    """Priority and message type of synthetic message ids 0..n-1."""
    return synthesized_table(spark, data_dir, n).select("message_id", "priority", "message_type")


def render_templates(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    """First-language template and filled-in text of synthetic message ids 0..n-1."""
    use_utc(spark)
    spec = load_spec(spark, data_dir)
    df = syn.message_ids(spark, n)
    df = syn.draw_message_type(syn.draw_sender_and_priority(df, spec), spec)
    return syn.render_templates(df, spec).select("message_id", "template_id", "message_text")


def mix_second_language(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    """Language switch, template and text of synthetic message ids 0..n-1."""
    return synthesized_table(spark, data_dir, n).select("message_id", "is_second_language", "template_id",
                                                        "message_text")


def synthesized_mix_check(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    """Observed against expected shares of each (priority, type) pair in a synthetic table."""
    table = synthesized_table(spark, data_dir, n)
    counts = table.groupBy("priority", "message_type").agg(F.count(F.lit(1)).alias("rows"))
    mix = read_table(spark, data_dir, "class_mix").select(
        "priority", "message_type", (F.col("priority_weight") * F.col("type_weight")).alias("expected"))
    # Both sides hold one row per (priority, type) pair. The mix side is the
    # preserved side of the outer join, so only the counts can be the build
    # side; adaptive execution broadcasts them once their size is known.
    joined = counts.join(mix, ["priority", "message_type"], "right")
    return joined.select("priority", "message_type", "expected",
                         F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
                         (F.coalesce(F.col("rows"), F.lit(0)) / F.lit(float(n))).alias("observed"))


def template_fallback_share(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    """Per priority, synthetic rows that needed the wording fallback and their share."""
    table = synthesized_table(spark, data_dir, n)
    fell_back = F.col("_uses_fallback") & ~F.col("is_second_language")
    agg = table.groupBy("priority").agg(F.count(F.lit(1)).alias("rows"), F.count_if(fell_back).alias("fallback_rows"))
    return agg.select("priority", "rows", "fallback_rows",
                      F.try_divide(F.col("fallback_rows").cast("double"), F.col("rows").cast("double")).alias("share"))


VALIDATE_CLASS_MIX_SQL = """
WITH per AS (
  SELECT priority,
         CASE WHEN min(priority_weight) = max(priority_weight) THEN min(priority_weight) END AS priority_weight,
         sum(type_weight) AS type_weight_sum, count(*) AS types,
         min(priority_weight) = max(priority_weight)
           AND bool_and(priority_weight BETWEEN 0 AND 1 AND type_weight BETWEEN 0 AND 1)
           AND abs(sum(type_weight) - 1) <= 1e-9 AS ok
  FROM class_mix GROUP BY priority)
SELECT priority, priority_weight, type_weight_sum, types, ok FROM per
UNION ALL
SELECT 'ALL', sum(priority_weight), NULL, sum(types), abs(sum(priority_weight) - 1) <= 1e-9 AND bool_and(ok) FROM per
"""
