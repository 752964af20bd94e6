"""Finding known licence texts by the digest of their canonical form."""

from __future__ import annotations

from pathlib import Path

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from triage.llm.columns import text_or_empty
from triage.llm.tables import written

KNOWN_TEXTS = Path(__file__).with_name("licence_texts")

# Spellings that licence matching treats as equal, as words of the canonical form.
EQUIVALENT = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "non commercial": "noncommercial",
    "organisation": "organization",
    "favour": "favor",
    "merchantibility": "merchantability",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "distributed under": "licensed under",
    "released under": "licensed under",
    "available under": "licensed under",
    "this work is": "",
    "this software is": "",
    "this project is": "",
    "v": "version",
    "all rights reserved": "",
}

# A copyright statement: a mark with a year anywhere, or a mark that begins a line and is no prose.
MARK = r"(?:copyright|\(c\)|©)"
DATED = MARK + r"(?:\s|\(c\)|©)*+[<\[{(]?(?:\d{4}|\d\dyy\b|year\b|yyyy\b)"
PROSE = (r"(?:notices?|holders?|owners?|licen[sc]es?|laws?|on|in|and|or|is|to|also|line|lines|permission|statements?"
         r"|interest|disclaimers?|the software|the library)\b")
UNDATED = (rf"^[^\w\n]*+(?:copyright(?!s|ed|\W+{PROSE})|©|\(c\)(?!\W+(?:you must|under patent|the licen|representations)))")
# Where the terms begin that may follow a statement on its line.
TERMS = (r"\b(?:permission (?:is|to)\b|redistribution and use|everyone is permitted|(?:licen[sc]ed|released|distributed"
         r"|available|published) under|th(?:is|e) (?:program|library|software|work|project|file|package|code) is"
         r"|(?:this )?\w+ comes with\b)")
ADDRESS_LINE = r"(?:\n(?:[^\n]*\b[A-Z]{2}\s+\d{5}\b|\W*https?:)[^\n]*)?"
STATEMENT = rf"(?im)(?:{DATED}|{UNDATED})(?:[^\n]*?(?={TERMS})|[^\n]*{ADDRESS_LINE})"


def canonical_text(text: Column) -> Column:
    """A text reduced to what tells licences apart.

    Copyright statements go, as they name the holder and the year; terms that
    follow on the same line stay. Letters are lower-cased, everything but letters and digits becomes
    one space, and equivalent spellings become one.
    """
    words = F.regexp_replace(text, STATEMENT, " ")
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(words), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, plain in EQUIVALENT.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {plain} " if plain else " "))
    return F.btrim(words)


def text_digest(text: Column) -> Column:
    return F.sha2(canonical_text(text), 256)


def _forms(text: str) -> set[str]:
    """A licence text with and without its title and what follows its terms, as both are often left out."""
    terms = text.partition("END OF TERMS AND CONDITIONS")
    forms = {text, terms[0], terms[0] + terms[1]}
    return forms | {form.strip().partition("\n\n")[2] for form in forms}


def known_licences(spark: SparkSession, folder: Path = KNOWN_TEXTS) -> DataFrame:
    """``license_id, text``: the texts in ``folder``, one per file, in all forms, and the notices in ``notices.tsv``.

    Every licence is also known by its identifier, as source files name it.
    """
    rows = [(path.stem, form) for path in sorted(folder.glob("*.txt"))
            for form in sorted(_forms(path.read_text(encoding="utf-8")))]
    notices = (folder / "notices.tsv").read_text(encoding="utf-8").splitlines()
    rows += [tuple(line.split("\t", 1)) for line in notices]
    for name in sorted({name for name, _ in rows}):
        rows += [(name, f"SPDX-License-Identifier: {name}{ending}")
                 for ending in (("", "-only", "-or-later") if "GPL-" in name or "GFDL-" in name else ("",))]
    return spark.createDataFrame(rows, "license_id string, text string")


def telling_words(forms: DataFrame) -> str:
    """A pattern that every lower-cased text with one of the canonical ``forms`` matches, and most others do not.

    It lists one word of each form, preferably one that many forms share. Stop words
    are left out, and so are words that an equivalent spelling may stand for. The forms are a
    reference table, of which the driver gets only these words.
    """
    replaced = {word for plain in EQUIVALENT.values() for word in plain.split()}
    common = F.array(*map(F.lit, sorted(replaced | set(StopWordsRemover.loadDefaultStopWords("english")))))
    words = F.filter(F.array_except(F.split("__form", " "), common), lambda word: word.rlike("^[a-z0-9]*[a-z][a-z0-9]+$"))
    listed = forms.select("__form", F.explode_outer(words).alias("word"))
    shared = listed.groupBy("word").agg(F.count("*").alias("forms"))
    chosen = (listed.join(shared, "word", "left").groupBy("__form")
              .agg(F.max_by("word", F.struct("forms", "word")).alias("word")).select(F.coalesce("word", F.lit("")).alias("word")))
    found = sorted(row["word"] for row in chosen.distinct().collect())
    if "" in found:  # a form of numbers and common words alone
        return ""
    # A copyright statement may follow a word directly and is taken out.
    return rf"(?<!\p{{L}})(?:{'|'.join(found)})(?!(?!copyright)\p{{L}})" if found else "(?!)"


def find_licences(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per licence text found: ``license_id``, where it stands, and its digest.

    Compared are each whole document (``scope`` text), each whole line of
    documents with several lines (``scope`` line), and each whole paragraph of several lines
    (``scope`` paragraph), such as a notice in a source file's comments. Lines without
    letters or digits part paragraphs. ``line`` counts lines from zero and is null for the other scopes. Partial matches do not count. Null, empty and punctuation-only
    texts match nothing. A licence that ``known`` lists under two names is
    reported once per name.
    """
    forms = written(known.select("license_id", canonical_text(text_or_empty("text")).alias("__form"))
                    .where(F.col("__form") != "").distinct(), "licence-forms")
    digests = forms.select("license_id", F.sha2("__form", 256).alias("digest"))
    telling = telling_words(forms.select("__form").distinct())

    def units(scope: str, parts: Column) -> Column:
        return F.transform(parts, lambda part, at: F.struct(
            F.lit(scope).alias("scope"), F.when(F.lit(scope == "line"), at).alias("line"), part.alias("unit")))

    content = F.col("__content")
    lines = F.split(content, "\n")
    paragraphs = F.split(F.regexp_replace(content, r"(?m)^[^\p{L}\p{N}\n]++$", ""), "\n{2,}")
    several = F.filter(paragraphs, lambda part: F.btrim(part, F.lit("\n")).contains("\n") & (F.size(paragraphs) > 1))
    none = F.array().cast("array<string>")
    found = F.concat(units("text", F.array(content)), units("line", F.when(F.size(lines) > 1, lines).otherwise(none)),
                     units("paragraph", several))
    return (docs.select(F.col(key), text_or_empty(text).alias("__content")).where(F.lower(content).rlike(telling))
            .select(key, F.explode(found).alias("__at")).where(F.lower("__at.unit").rlike(telling))
            .select(key, "__at.scope", "__at.line", text_digest(F.col("__at.unit")).alias("digest"))
            .join(digests, "digest").select(key, "license_id", "scope", "line", "digest"))
