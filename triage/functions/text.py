"""Column expressions over message text, labels and send times."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from triage.schemas import PRIORITIES

# The Unicode Arabic block, U+0600 to U+06FF: a message containing any of
# these characters is written in the second language.
ARABIC_BLOCK = "[؀-ۿ]"

# Canonical send time on the wire, and the space-separated variant some
# senders use.
CANONICAL_SEND_TIME = "yyyy-MM-dd'T'HH:mm:ss'Z'"
SPACE_SEND_TIME = "yyyy-MM-dd HH:mm:ss"
_CANONICAL_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"
_SPACE_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_second_language(text: Column | str = "message_text") -> Column:
    """True when the text holds a character of the Arabic block; null text is false."""
    return F.coalesce(_col(text).rlike(ARABIC_BLOCK), F.lit(False))


def canonical_label(label: Column | str = "priority") -> Column:
    """Priority with surrounding blanks removed, upper-cased; null stays null."""
    return F.upper(F.trim(_col(label)))


def is_known_label(label: Column | str) -> Column:
    """True when an already canonical label is one of the four priorities."""
    return F.coalesce(_col(label).isin(*PRIORITIES), F.lit(False))


def _strict_time(value: Column, shape: str, pattern: str) -> Column:
    return F.when(value.rlike(shape), F.try_to_timestamp(value, F.lit(pattern)))


def parse_send_time(value: Column | str = "timestamp") -> Column:
    """Send time as a UTC timestamp from either accepted form; anything else is null.

    Values are not trimmed: surrounding blanks make a value unparseable.
    Expects a UTC session.
    """
    v = _col(value)
    return F.coalesce(_strict_time(v, _CANONICAL_SHAPE, CANONICAL_SEND_TIME),
                      _strict_time(v, _SPACE_SHAPE, SPACE_SEND_TIME))


def send_time_form(value: Column | str = "timestamp") -> Column:
    """'canonical', 'space_form', 'missing' or 'unparseable' for a send-time text."""
    v = _col(value)
    return (F.when(v.isNull(), F.lit("missing"))
            .when(_strict_time(v, _CANONICAL_SHAPE, CANONICAL_SEND_TIME).isNotNull(), F.lit("canonical"))
            .when(_strict_time(v, _SPACE_SHAPE, SPACE_SEND_TIME).isNotNull(), F.lit("space_form"))
            .otherwise(F.lit("unparseable")))


def opening_words(text: Column | str = "message_text", words: int = 3) -> Column:
    """The first words of a text in lower case, joined by a blank; a word is a run of letters.

    Texts with the same opening differ in case, numbers, marks and spacing, or only later on.
    """
    found = F.regexp_extract_all(_col(text), F.lit(r"\p{L}+"), F.lit(0))
    return F.lower(F.array_join(F.slice(found, 1, words), " "))
