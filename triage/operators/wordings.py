"""Messages of one wording, and labels that disagree with most of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from triage.functions.text import canonical_label, is_known_label


def wording(text: Column | str = "message_text") -> Column:
    """A text without the differences of case, of numbers and of the width of gaps."""
    lower = F.lower(F.col(text) if isinstance(text, str) else text)
    return F.trim(F.regexp_replace(F.regexp_replace(lower, "[0-9]+", "0"), "[ \\t\\n\\r]+", " "))


def disagreeing_labels(rows: DataFrame) -> DataFrame:
    """Messages whose label is missing or differs from the usual one of their wording.

    ``rows`` has one row per message: ``message_id, message_text, priority``.
    The usual label is carried by more than half of a wording's labelled
    messages; a wording without one is left out, as are messages without
    words. Labels are counted before wordings meet, so a wording that most
    messages share costs no more than another, and only wordings with a label to
    mend are looked up again.
    """
    label = canonical_label("priority")
    worded = (rows.select("message_id", "message_text", F.when(is_known_label(label), label).alias("label"),
                          wording().alias("_wording"))
              .where(F.col("_wording") != ""))
    counts = worded.groupBy("_wording", "label").agg(F.count("*").alias("_rows"))
    known = F.when(F.col("label").isNotNull(), F.col("_rows"))
    usual = (counts.groupBy("_wording")
             .agg(F.max_by("label", known).alias("usual_label"), F.sum(known).alias("labelled"),
                  F.max(known).alias("agreeing"), F.sum("_rows").alias("_all"))
             .where((2 * F.col("agreeing") > F.col("labelled")) & (F.col("_all") > F.col("agreeing"))))
    return (worded.join(usual, "_wording").where(~F.col("label").eqNullSafe(F.col("usual_label")))
            .select("message_id", "message_text", "label", "usual_label", "labelled", "agreeing"))
