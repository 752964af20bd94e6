"""Routing of raw intake lines: alerts for critical messages, rejects for the rest.

One pass over the lines parses, scores and routes each one. Readable lines
(one JSON object whose text is a string) are scored; a readable line with
another bad field is still scored with that field null. Unreadable or
textless lines go to the rejects output with their file, raw line and reason.
Empty lines carry nothing and yield nothing.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from triage.operators import classifier as clf
from triage.schemas import WIRE_MESSAGE
from triage.sources.json_lines import IS_OBJECT, parse_json_lines, reject_reason
from triage.sources.json_recovery import recovered_members

ALERT_FIELDS = ("message_id", "timestamp", "unit_id", "predicted_priority", "message_text")
REJECT_FIELDS = ("file_name", "line", "reason")

OUTCOME_ALERT = "alert"
OUTCOME_REJECT = "reject"
OUTCOME_SCORED = "scored"


def routed_lines(model: PipelineModel, lines: DataFrame, level: str = "CRITICAL",
                 keep: tuple[str, ...] = ("file_name", "arrival_ts")) -> DataFrame:
    """Every non-empty line with its ``outcome``: alert, reject or scored (not alerted).

    Columns: the ``keep`` columns, ``line``, ``outcome``, ``reason`` and the
    alert fields (null for rejects).
    """
    present = lines.where(F.col("line") != F.lit(""))
    parsed = parse_json_lines(present, keep=tuple(keep) + ("line",))
    parsed = parsed.withColumn("reason", reject_reason())
    scored = clf.score(model, parsed)
    outcome = (F.when(F.col("reason").isNotNull(), F.lit(OUTCOME_REJECT))
               .when(F.col("predicted_priority") == F.lit(level), F.lit(OUTCOME_ALERT))
               .otherwise(F.lit(OUTCOME_SCORED)))
    return scored.select(*[F.col(c) for c in keep], "line", outcome.alias("outcome"), "reason",
                         *[F.col(c) for c in ALERT_FIELDS])


def routed_with_recovery(model: PipelineModel, lines: DataFrame, level: str = "CRITICAL",
                         keep: tuple[str, ...] = ("file_name", "arrival_ts")) -> DataFrame:
    """As ``routed_lines``, and cut-off lines are scored by the text that arrived whole.

    Such a line stays a reject, with its text and prediction where it has one.
    If that is ``level`` the line gives an alert row as well, with those other
    fields that arrived whole.
    """
    parsed = parse_json_lines(lines.where(F.col("line") != F.lit("")), keep=tuple(keep) + ("line",))
    arrived = [f for f in WIRE_MESSAGE.fields if f.name in ALERT_FIELDS]
    cut = recovered_members(F.when(~F.col(IS_OBJECT), F.col("line")), T.StructType(arrived))
    read = parsed.withColumn("reason", reject_reason()).withColumn("_cut", cut)
    for field in arrived:
        read = read.withColumn(field.name, F.coalesce(field.name, F.col("_cut")[field.name]))
    scored = clf.score(model, read.drop("_cut"))
    judged = F.when(F.col("predicted_priority") == F.lit(level), F.lit(OUTCOME_ALERT))
    outcomes = (F.when(F.col("reason").isNotNull(), F.array_compact(F.array(F.lit(OUTCOME_REJECT), judged)))
                .otherwise(F.array(F.coalesce(judged, F.lit(OUTCOME_SCORED)))))
    return scored.select(*[F.col(c) for c in keep], "line", F.explode(outcomes).alias("outcome"), "reason",
                         *[F.col(c) for c in ALERT_FIELDS])


def alerts_of(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("outcome") == F.lit(OUTCOME_ALERT)).select(*ALERT_FIELDS)


def rejects_of(routed: DataFrame) -> DataFrame:
    return routed.where(F.col("outcome") == F.lit(OUTCOME_REJECT)).select(*REJECT_FIELDS)
