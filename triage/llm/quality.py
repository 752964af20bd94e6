"""Quality rules: a threshold table evaluated as one projection over each text."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from triage.llm.columns import WHITE_SPACE, text_or_empty, words_of

SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "have", "in", "is", "it", "not", "of",
    "on", "or", "that", "the", "this", "to", "was", "with",
    "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "im", "ist", "mit", "nicht",
    "sich", "und", "von", "zu",
    "au", "avec", "dans", "du", "elle", "est", "et", "la", "le", "les", "par", "pas", "pour", "que",
    "qui", "sur", "un", "une",
    "al", "como", "con", "de", "del", "el", "en", "las", "los", "no", "por", "se", "su",
)


@dataclass(frozen=True)
class Threshold:
    """Bounds, both included, on a measure; a text outside them breaks the rule."""

    rule: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None

    def broken(self) -> Column:
        measure = F.col(self.measure)
        below = measure < self.at_least if self.at_least is not None else F.lit(False)
        above = measure > self.at_most if self.at_most is not None else F.lit(False)
        return below | above


DEFAULT_RULES = (
    Threshold("word_length", "mean_word_length", at_least=2.0, at_most=15.0),
    Threshold("symbols", "symbol_ratio", at_most=0.3),
    Threshold("stop_words", "stop_word_ratio", at_least=0.02),
    Threshold("duplicate_lines", "duplicate_line_ratio", at_most=0.5),
    Threshold("trailing_dots", "ellipsis_line_ratio", at_most=0.3),
)


def with_quality(docs: DataFrame, text: str = "text", rules: tuple[Threshold, ...] = DEFAULT_RULES,
                 out: str = "quality") -> DataFrame:
    """Add a struct ``out`` with each text's measures and verdict; keep all rows and columns.

    Counts: ``n_words``; ``word_chars``, the code points in them; ``n_symbols``;
    ``n_dup_lines``, the lines equal to an earlier one, blank lines aside;
    ``n_repeat_words``, the words inside a three-word window that the text
    holds more than once. ``base_failed`` marks texts of under 50 words or
    with over half their words repeated; ``broken_rules`` names the rules of
    the threshold table that the text breaks, and ``kept`` is true when it
    passes all of this. A null text counts as an empty one and is rejected.

    Windows are compared by 64-bit hash less the bits that number them, which
    leaves 54 bits for a text of 600 words.
    """
    steps = [
        {"__words": words_of(F.col("__text")),
         "__lines": F.filter(F.split("__text", "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""),
         "n_symbols": F.regexp_count("__text", F.lit(SYMBOLS)).cast("long")},
        {"n_words": F.size("__words").cast("long"), "__bits": F.length(F.bin(F.size("__words")))},
        {"__windows": _numbered_window_hashes()},
        {"__repeats": _repeated_window_positions()},
        {"word_chars": F.length(F.array_join("__words", "")).cast("long"),
         "n_repeat_words": _covered_words(),
         "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
         "mean_word_length": F.try_divide(F.length(F.array_join("__words", "")), "n_words"),
         "symbol_ratio": F.try_divide("n_symbols", "n_words"),
         "stop_word_ratio": F.try_divide(
             F.size(F.filter("__words", lambda word: F.lower(word).isin(*STOP_WORDS))), F.col("n_words")),
         "ellipsis_line_ratio": F.try_divide(
             F.size(F.filter("__lines", lambda line: line.rlike(r"(\.\.\.|…)\s*$"))), F.size("__lines"))},
        {"duplicate_line_ratio": F.try_divide("n_dup_lines", F.size("__lines"))},
    ]
    measured = docs.select(F.struct("*").alias("__row"), text_or_empty(text).alias("__text"))
    for step in steps:
        measured = measured.withColumns(step)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    broken = F.array_compact(F.array(*[F.when(rule.broken(), F.lit(rule.rule)) for rule in rules]))
    verdict = F.struct("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       *[rule.measure for rule in rules], failed.alias("base_failed"), broken.alias("broken_rules"),
                       (~failed & (F.size(broken) == 0)).alias("kept"))
    # Generated, not projected: a later filter on the verdict would otherwise be
    # pushed below the projection and measure every text again.
    return measured.select("__row", F.explode(F.array(verdict)).alias(out)).select("__row.*", out)


def _numbered_window_hashes() -> Column:
    """Every three-word window's hash with its position in the low bits, sorted."""
    windows = F.transform(
        F.sequence(F.lit(0), F.col("n_words").cast("int") - 3),
        lambda i: F.call_function("shiftleft", F.xxhash64(*[F.get("__words", i + k) for k in range(3)]), F.col("__bits"))
        .bitwiseOR(i.cast("long")))
    return F.sort_array(F.when(F.col("n_words") >= 3, windows).otherwise(F.array().cast("array<bigint>")))


def _repeated_window_positions() -> Column:
    """Positions of the windows whose hash also belongs to another one, ascending.

    Equal hashes stand side by side in the sorted array.
    """
    def same(x: Column, k: Column) -> Column:
        return F.coalesce(F.call_function("shiftright", x, F.col("__bits"))
                          == F.call_function("shiftright", F.get("__windows", k), F.col("__bits")), F.lit(False))

    repeated = F.filter("__windows", lambda x, k: same(x, k - 1) | same(x, k + 1))
    low = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("__bits")) - 1
    return F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(low)))


def _covered_words() -> Column:
    """Words under at least one of the repeated windows."""
    own = F.transform("__repeats", lambda p, k: F.least(F.lit(3).cast("long"), F.coalesce(
        F.get("__repeats", k + 1) - p, F.lit(3).cast("long"))))
    return F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)
