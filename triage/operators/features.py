"""Text features: tokens, stop-word removal, hashed term counts and TF-IDF.

The classifier's own Spark ML stages do the work, so a table featurised here
gets exactly the vectors the model sees: lower-cased tokens split at each
whitespace character, the default English stop list compared without case,
MurmurHash3 (x86, 32-bit, seed 42) buckets and IDF ``ln((N + 1) / (df + 1))``.
Sparse vectors are flattened to (bucket, value) rows on the executors.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, IDF, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, functions as F

DEFAULT_NUM_FEATURES = 4096


def default_stop_words() -> list[str]:
    """The default English stop list of the stop-word stage."""
    return StopWordsRemover.loadDefaultStopWords("english")


def tokenizer(text_col: str = "message_text", out: str = "tokens") -> Tokenizer:
    return Tokenizer(inputCol=text_col, outputCol=out)


def stop_words_remover(tokens_col: str = "tokens", out: str = "filtered",
                       stop_words: list[str] | None = None) -> StopWordsRemover:
    remover = StopWordsRemover(inputCol=tokens_col, outputCol=out, caseSensitive=False)
    if stop_words is not None:
        remover.setStopWords(stop_words)
    return remover


def hashing_tf(terms_col: str = "filtered", out: str = "raw_features",
               num_features: int = DEFAULT_NUM_FEATURES) -> HashingTF:
    return HashingTF(inputCol=terms_col, outputCol=out, numFeatures=num_features)


def idf(raw_col: str = "raw_features", out: str = "features") -> IDF:
    return IDF(inputCol=raw_col, outputCol=out)


def tokenize(df: DataFrame, text_col: str = "message_text", out: str = "tokens") -> DataFrame:
    """Add lower-cased tokens split at every whitespace character.

    Trailing whitespace is dropped; leading or repeated whitespace gives empty
    tokens; punctuation stays attached. Null text fails the stage, so callers
    filter or replace it first.
    """
    return tokenizer(text_col, out).transform(df)


def remove_stop_words(df: DataFrame, tokens_col: str = "tokens", out: str = "filtered",
                      stop_words: list[str] | None = None) -> DataFrame:
    """Drop stop words ignoring case, keeping order, repeats and empty tokens."""
    return stop_words_remover(tokens_col, out, stop_words).transform(df)


def hashed_term_counts(df: DataFrame, terms_col: str = "filtered", out: str = "raw_features",
                       num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Add a sparse vector of term counts per hash bucket; colliding terms add up."""
    return hashing_tf(terms_col, out, num_features).transform(df)


def with_term_bucket(df: DataFrame, term_col: str = "term", out: str = "bucket",
                     num_features: int = DEFAULT_NUM_FEATURES) -> DataFrame:
    """Add the hash bucket of each term, computed by the hashing stage itself."""
    staged = df.withColumn("_one_term", F.array(F.col(term_col)))
    hashed = hashing_tf("_one_term", "_one_vec", num_features).transform(staged)
    return (hashed.withColumn(out, F.unwrap_udt(F.col("_one_vec")).getField("indices").getItem(0))
            .drop("_one_term", "_one_vec"))


def sparse_entries(df: DataFrame, vector_col: str, index_name: str = "bucket",
                   value_name: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per stored entry of a sparse vector: ``keep`` columns, index, value."""
    parts = F.unwrap_udt(F.col(vector_col))
    zipped = F.arrays_zip(parts.getField("indices").alias(index_name),
                          parts.getField("values").alias(value_name))
    return df.select(*[F.col(c) for c in keep], F.inline(zipped))
