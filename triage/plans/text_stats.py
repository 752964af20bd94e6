"""Jobs that expose the classifier's text features and size its feature space.

Every job featurises with the classifier's own stages (see
``triage.operators.features``), so the tokens, buckets and weights shown are
the ones the model sees.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from triage.operators import classifier as clf
from triage.operators import features as ft
from triage.plans import models
from triage.session import use_utc

TOP_K = 10
LONG_MESSAGE_TOKENS = 100


def _messages_with_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per message id with text (copies are identical rows)."""
    use_utc(spark)
    rows = models.labelled_table(spark, data_dir).where(F.col("message_text").isNotNull())
    return rows.select("message_id", "message_text").dropDuplicates(["message_id"])


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return clf.clean_labelled(models.labelled_table(spark, data_dir))


def tokenize_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased whitespace tokens of every message with text."""
    return ft.tokenize(_messages_with_text(spark, data_dir)).select("message_id", "tokens")


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every message with text, minus the English stop words."""
    return ft.remove_stop_words(ft.tokenize(_messages_with_text(spark, data_dir))).select("message_id", "filtered")


def _filtered(df: DataFrame) -> DataFrame:
    return ft.remove_stop_words(ft.tokenize(df))


def hashed_term_counts(spark: SparkSession, data_dir: str,
                       num_features: int = ft.DEFAULT_NUM_FEATURES) -> DataFrame:
    """Per message and hash bucket, the count of filtered terms falling in it."""
    hashed = ft.hashed_term_counts(_filtered(_messages_with_text(spark, data_dir)), num_features=num_features)
    entries = ft.sparse_entries(hashed, "raw_features", "bucket", "value", keep=("message_id",))
    return entries.select("message_id", "bucket", F.col("value").cast("long").alias("count"))


def tfidf_features(spark: SparkSession, data_dir: str,
                   num_features: int = ft.DEFAULT_NUM_FEATURES) -> DataFrame:
    """TF-IDF weight per cleaned message and bucket, IDF fitted on the training side.

    Weights are count * ln((N + 1) / (df + 1)) without normalisation; zero
    weights are kept as entries.
    """
    cleaned = clf.with_split_side(_cleaned(spark, data_dir))
    hashed = ft.hashed_term_counts(_filtered(cleaned), num_features=num_features)
    fitted = IDF(inputCol="raw_features", outputCol="features").fit(hashed.where(F.col("side") == "train"))
    weighted = fitted.transform(hashed)
    entries = ft.sparse_entries(weighted, "features", "bucket", "weight", keep=("message_id",))
    return entries.select("message_id", "bucket", "weight")


def document_frequency_by_bucket(spark: SparkSession, data_dir: str,
                                 num_features: int = ft.DEFAULT_NUM_FEATURES) -> DataFrame:
    """Training messages using each bucket, and the bucket's inverse document frequency."""
    train, _ = clf.train_test_split(_cleaned(spark, data_dir))
    hashed = ft.hashed_term_counts(_filtered(train), num_features=num_features)
    entries = ft.sparse_entries(hashed, "raw_features", "bucket", "value", keep=("message_id",))
    n = train.count()
    per_bucket = entries.where(F.col("value") > 0).groupBy("bucket").agg(F.count(F.lit(1)).alias("df"))
    return per_bucket.select("bucket", "df",
                             F.log(F.lit(float(n + 1)) / (F.col("df") + F.lit(1)).cast("double")).alias("idf"))


def _labelled_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """(message_id, label, term) for each non-empty filtered token of cleaned messages."""
    filtered = _filtered(_cleaned(spark, data_dir))
    return filtered.select("message_id", "label", F.explode("filtered").alias("term")).where(F.col("term") != "")


def top_terms_per_priority(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """Per priority, the ``k`` terms found in the most messages (ties by term).

    The ranking window is limited to ``k`` rows per priority, which Spark
    applies inside each task before the shuffle.
    """
    filtered = _filtered(_cleaned(spark, data_dir))
    per_message = filtered.select("label", F.explode(F.array_distinct("filtered")).alias("term"))
    counts = (per_message.where(F.col("term") != "")
              .groupBy("label", "term").agg(F.count(F.lit(1)).alias("messages")))
    rank = F.row_number().over(Window.partitionBy("label").orderBy(F.col("messages").desc(), F.col("term")))
    return (counts.withColumn("rank", rank).where(F.col("rank") <= k)
                  .select("label", F.col("rank").cast("int"), "term", "messages"))


def distinct_term_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct terms, non-empty tokens and messages per priority and overall ('ALL')."""
    filtered = _filtered(_cleaned(spark, data_dir))
    sized = filtered.select("label", "filtered",
                            F.size(F.filter("filtered", lambda t: t != F.lit(""))).alias("n_tokens"))
    volume = sized.rollup("label").agg(F.sum("n_tokens").cast("long").alias("tokens"),
                                       F.count(F.lit(1)).alias("messages"))
    pairs = (sized.select("label", F.explode("filtered").alias("term"))
             .where(F.col("term") != "").distinct())
    per_label = pairs.groupBy("label").agg(F.count(F.lit(1)).alias("terms"))
    overall = pairs.select("term").distinct().agg(F.count(F.lit(1)).alias("terms"))
    terms = per_label.unionByName(overall.select(F.lit(None).cast("string").alias("label"), "terms"))
    joined = volume.join(terms, volume["label"].eqNullSafe(terms["label"]), "left")
    return joined.select(F.coalesce(volume["label"], F.lit("ALL")).alias("label"),
                         F.coalesce(F.col("terms"), F.lit(0)).alias("terms"), "tokens", "messages")


def approx_distinct_terms(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct terms per priority and overall ('ALL').

    With a relative standard deviation of 1% the estimate stays well inside
    5% of the exact count; sketches merge, so the result does not depend on
    row order or partitioning.
    """
    terms = _labelled_terms(spark, data_dir)
    agg = terms.rollup("label").agg(F.approx_count_distinct("term", rsd).alias("approx_terms"))
    return agg.select(F.coalesce(F.col("label"), F.lit("ALL")).alias("label"), "approx_terms")


def bucket_collisions(spark: SparkSession, data_dir: str,
                      num_features: int = ft.DEFAULT_NUM_FEATURES) -> DataFrame:
    """Hash buckets holding two or more distinct terms (the empty term included)."""
    use_utc(spark)
    rows = models.labelled_table(spark, data_dir).where(F.col("message_text").isNotNull()).select("message_text")
    terms = _filtered(rows).select(F.explode("filtered").alias("term")).distinct()
    bucketed = ft.with_term_bucket(terms, "term", "bucket", num_features)
    agg = bucketed.groupBy("bucket").agg(F.count(F.lit(1)).alias("terms"),
                                         F.min("term").alias("first_term"), F.max("term").alias("last_term"))
    return agg.where(F.col("terms") >= 2)


def token_count_by_priority(spark: SparkSession, data_dir: str,
                            long_tokens: int = LONG_MESSAGE_TOKENS) -> DataFrame:
    """Message length in tokens per priority: mean, maximum and count of long messages."""
    tokens = ft.tokenize(_cleaned(spark, data_dir)).select("label", F.size("tokens").alias("n"))
    return tokens.groupBy("label").agg(
        F.count(F.lit(1)).alias("messages"),
        F.avg("n").alias("mean_tokens"),
        F.max("n").cast("long").alias("max_tokens"),
        F.count_if(F.col("n") > long_tokens).alias("long_messages"))


_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
_KNOWN = "('CRITICAL', 'HIGH', 'MEDIUM', 'LOW')"

# Tokens as the tokenizer makes them: lower-case, drop trailing whitespace,
# split at each whitespace character; all-blank text gives no tokens.
_TOKENS_SQL = f"""
CASE WHEN message_text <> '' AND rtrim(lower(message_text), {_WS}) = '' THEN []::VARCHAR[]
     ELSE regexp_split_to_array(rtrim(lower(message_text), {_WS}), '[ \\t\\n\\r\\f\\x0B]') END"""

TOKENIZE_MESSAGES_SQL = f"""
SELECT message_id, {_TOKENS_SQL} AS tokens
FROM (SELECT DISTINCT message_id, message_text FROM training_messages WHERE message_text IS NOT NULL)
"""

TOKEN_COUNT_BY_PRIORITY_SQL = f"""
WITH cleaned AS (
  SELECT DISTINCT message_id, message_text, upper(trim(priority)) AS label FROM training_messages
  WHERE message_text IS NOT NULL AND upper(trim(priority)) IN {_KNOWN}),
sized AS (SELECT label, len({_TOKENS_SQL}) AS n FROM cleaned)
SELECT label, count(*) AS messages, avg(n) AS mean_tokens, max(n) AS max_tokens,
       count(*) FILTER (WHERE n > 100) AS long_messages
FROM sized GROUP BY label
"""
