"""Corpus jobs over the tables of a data folder, each with its production settings."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from triage.llm.decontaminate import find_benchmark_text
from triage.llm.licences import find_licences, known_licences
from triage.llm.main_text import extract_main_text, learn_weights
from triage.llm.mixing import mix_sources, words_taken
from triage.llm.quality import with_quality
from triage.llm.repeated_passages import without_repeats
from triage.llm.secret_scan import find_secrets
from triage.llm.shards import shard_listing
from triage.llm.simhash import near_duplicates
from triage.llm.tables import written
from triage.llm.token_counts import count_tokens
from triage.llm.url_filter import ALLOW, BLOCK, SiteRule, judge_urls, mine_block_rules, path_of
from triage.llm.vector_codes import compress_vectors
from triage.plans.models import output_location
from triage.sources.tables import read_table

SHARDS = 16
TOKEN_LIMIT = 2048
SHINGLE_WORDS = 4
MOST_DIFFERING_BITS = 4
REPEATED_WORDS = 35
CODE_PARTS, CODE_ENTRIES, CODE_ROUNDS, CODE_SCALE = 16, 64, 2, 256
SITE_RULES = (
    SiteRule("org", "/", ALLOW),
    SiteRule("example.org", "/es/", BLOCK),
    SiteRule("example.org", "/en/1", BLOCK),
    SiteRule("com", "/fr/", ALLOW),
    SiteRule("com", "/de/", BLOCK),
)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document's text and judge it by the quality rules."""
    return with_quality(read_table(spark, data_dir, "documents")).select("doc_id", "quality.*")


def labelled_urls(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``url, bad`` for pages that show a labelled document, whose number ends their path.

    A document is bad if it is toxic or of low quality.
    """
    shown = pages.select("url", F.regexp_extract(path_of(F.col("url")), r"/(\d{1,18})(?:\.\w+)?/?$", 1)
                         .try_cast("long").alias("doc_id"))
    return shown.join(labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad")), "doc_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by site rules, then by token rules mined from labelled URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    mined = mine_block_rules(labelled_urls(pages, read_table(spark, data_dir, "labels")),
                             min_support=0.001, min_confidence=0.6)
    return judge_urls(pages, SITE_RULES, mined)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document into one of 16 shards."""
    return shard_listing(read_table(spark, data_dir, "documents"), SHARDS)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, data_dir, "pages")
    return (extract_main_text(pages, learn_weights(pages))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens and mark those over the context length."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                        output_location(spark, data_dir, "token-counts"), TOKEN_LIMIT)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources to their target weights and report the words taken from each document."""
    return (words_taken(*mix_sources(read_table(spark, data_dir, "documents")))
            .select("doc_id", "size", "source_size", "target", "taken"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the documents that hold a benchmark question, re-parameterised ones included."""
    return find_benchmark_text(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents into near-duplicate components by fingerprint."""
    return near_duplicates(read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MOST_DIFFERING_BITS)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find credentials in every document."""
    return find_secrets(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licence texts and notices that documents hold."""
    return find_licences(read_table(spark, data_dir, "documents"), known_licences(spark))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress all vectors to 16 bytes and report the error, also by label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(read_table(spark, data_dir, "embeddings"),
                                        CODE_PARTS, CODE_ENTRIES, CODE_ROUNDS, CODE_SCALE)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = written(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return (codes.join(by_label, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that occur elsewhere and report a digest of what is kept."""
    return (without_repeats(read_table(spark, data_dir, "documents"), REPEATED_WORDS)
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
