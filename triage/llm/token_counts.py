"""Token counts kept in a digest cache, so that only new texts are encoded."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from triage.llm.columns import WHITE_SPACE, text_or_empty
from triage.session import shared_dir

CACHE_SCHEMA = "digest binary, n_tokens bigint"
# Words whose token counts a Python worker remembers; it starts afresh beyond that.
REMEMBERED_WORDS = 500_000
WORDS_AT_ONCE = 1000


def content_digest(text: Column) -> Column:
    """Digest of a text trimmed and with only spaces for white space, which no count depends on."""
    for character in WHITE_SPACE[1:]:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.unhex(F.sha2(F.btrim(text), 256))


class WordCounter:
    """Counts tokens by adding up those of the words between ASCII white space.

    That equals encoding the whole text for tokenizers that ignore case, drop
    white space, never join what it parts and split marks from letters. Words
    recur, so their counts are remembered.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[bytes, int] = {}

    def word_counts(self, words: list[bytes]) -> list[int]:
        """Tokens in each word. Encoding them as one text is several times faster than one by one."""
        texts = [word.decode("utf-8", "replace") for word in words]
        starts = np.cumsum([0] + [len(text) + 1 for text in texts])
        encoded = self.tokenizer.encode(" ".join(texts), add_special_tokens=False)
        tokens = np.array([start for start, _ in encoded.offsets], dtype=np.int64)
        return np.bincount(np.searchsorted(starts, tokens, side="right") - 1, minlength=len(words)).tolist()

    def learn(self, words: set[bytes]) -> None:
        """Remember the counts of new words. A full stop or comma after a letter is a token of its own."""
        marked = {word: word[:-1] for word in words if word[-1:] in (b".", b",") and word[-2:-1].isalpha()}
        new = list({stem for stem in map(marked.get, words, words) if stem not in self.known})
        for start in range(0, len(new), WORDS_AT_ONCE):
            part = new[start:start + WORDS_AT_ONCE]
            self.known.update(zip(part, self.word_counts(part)))
        self.known.update({word: self.known[stem] + 1 for word, stem in marked.items()})

    def counts(self, texts: list[bytes]) -> list[int]:
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        totals = []
        for text in texts:
            # Special tokens are matched before letters are lower-cased, so their case matters.
            words = (text if b"<|" in text else text.lower()).split()
            self.learn(set(words).difference(self.known))
            totals.append(sum(map(self.known.__getitem__, words)))
        return totals


_COUNTERS: dict[str, WordCounter] = {}


def _encoder(vocabulary, version: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if version not in _COUNTERS:
            _COUNTERS[version] = WordCounter(vocabulary.value)
        for batch in batches:
            yield pd.DataFrame({"digest": batch["digest"], "n_tokens": _COUNTERS[version].counts(list(batch["content"]))})
    return encode


def read_cache(spark: SparkSession, path: str) -> DataFrame:
    """The stored counts, one row per digest; an empty table before the first run."""
    try:
        stored = spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)
    return stored.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, vocabulary_file: str, cache_dir: str, limit: int,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``n_bytes, n_tokens, over_limit``.

    ``vocabulary_file`` is a Hugging Face tokenizer as ``WordCounter`` needs it; the
    driver reads it and sends it to the workers. Counts are cached under
    ``cache_dir`` by tokenizer version and content digest. Of texts that are not
    there yet each distinct one is encoded once and its count appended. Null
    texts count as empty ones. Two runs that append at once store equal
    counts, which reading merges.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    vocabulary = Path(vocabulary_file).read_text(encoding="utf-8")
    version = hashlib.sha256(vocabulary.encode()).hexdigest()
    path = f"{cache_dir.rstrip('/')}/{version}"
    content = text_or_empty(text)
    keyed = docs.select(F.col(key), F.octet_length(content).cast("long").alias("n_bytes"),
                        content_digest(content).alias("digest")).checkpoint()
    # One document stands for all with its text. Only the keys are shuffled to find it.
    misses = (keyed.groupBy("digest").agg(F.min(key).alias("__key"))
              .join(read_cache(spark, path), "digest", "left_anti"))
    texts = docs.select(F.col(key).alias("__of"), content_digest(content).alias("__digest"),
                        content.cast("binary").alias("content"))
    new = (texts.join(misses.hint("shuffle_hash"), (F.col("__digest") == F.col("digest"))
                      & F.col("__of").eqNullSafe(F.col("__key")))
           .select("digest", "content"))
    shared = spark.sparkContext.broadcast(vocabulary)
    new.mapInPandas(_encoder(shared, version), CACHE_SCHEMA).write.mode("append").parquet(path)
    return (keyed.join(read_cache(spark, path), "digest")
            .select(key, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
