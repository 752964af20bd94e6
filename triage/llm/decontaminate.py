"""Finding benchmark questions in documents, also with other numbers, names or units."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from triage.llm.columns import text_or_empty

WINDOW = 8
# Tokens in a row that make a match: six windows of eight that follow each other.
MATCHED_TOKENS = 13
FILTER_BITS = 24
BYTES_AT_ONCE = 1 << 20

NUMBER_WORDS = frozenset((
    "one", "two", "three", "four", "five", "six", "seven", "eight", "nine", "ten", "eleven", "twelve"))
UNITS = frozenset((
    "mm", "cm", "m", "km", "inch", "inches", "foot", "feet", "yard", "yards", "mile", "miles", "meter", "meters",
    "mg", "g", "kg", "gram", "grams", "ton", "tons", "ounce", "ounces", "pound", "pounds", "ml", "l", "liter", "liters",
    "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days", "week", "weeks", "month", "months",
    "year", "years", "dollar", "dollars", "cent", "cents", "euro", "euros", "percent", "degrees", "mph"))
WINDOW_SCHEMA = "id bigint, position bigint, window bigint, words array<string>, slots array<int>"

# What a byte is: white space, a mark, a digit, or a letter, to which all bytes beyond ASCII count.
SPACE, MARK, DIGIT, LETTER, CAPITAL = range(5)
KIND = np.full(256, MARK, dtype=np.uint8)
KIND[list(b" \t\n\x0b\x0c\r\x00")] = SPACE
KIND[list(b"0123456789")] = DIGIT
KIND[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = LETTER
KIND[ord("A"):ord("Z") + 1] = CAPITAL
SENTENCE_END = np.isin(np.arange(256), list(b".!?:\x00"))
_random = np.random.default_rng(11)
BYTE_VALUE = _random.integers(1, 1 << 63, size=256, dtype=np.uint64)
BYTE_VALUE[ord("A"):ord("Z") + 1] = BYTE_VALUE[ord("a"):ord("z") + 1]
# What a word can be replaced as, and the placeholders of these.
PLAIN, NUMBER, UNIT, NAME, OPENING = range(5)
PLACEHOLDERS = np.append(np.uint64(0), _random.integers(1, 1 << 63, size=3, dtype=np.uint64))[[PLAIN, NUMBER, UNIT, NAME, NAME]]
STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(content: np.ndarray, letters: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each word's letters and digits, ignoring the case of A-Z and of accented Latin-1 letters.

    ``letters`` are their positions in ``content``; a word's begin at ``starts`` in it.
    """
    lengths = np.diff(starts, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max(initial=0)) + 1, STEP, dtype=np.uint64), dtype=np.uint64)
    accented = np.flatnonzero(content[:-1] == 0xC3) + 1
    accented = accented[(content[accented] >= 0x80) & (content[accented] <= 0x9E) & (content[accented] != 0x97)]
    folded = content.copy()
    folded[accented] += 0x20
    return np.add.reduceat(BYTE_VALUE[folded[letters]] * powers[place], starts)


def text_tokens(content: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A text's words as hashes, where each begins and ends, and whether it is a name.

    ``NAME`` marks capitalised words inside a sentence, and ``OPENING`` those that
    open one, which may be names or not. Marks in and around words are
    dropped, and so are words of marks alone.
    """
    kind = KIND[content]
    letters = np.flatnonzero(kind >= DIGIT)
    if not len(letters):
        nothing = np.empty(0, dtype=np.int64)
        return nothing.astype(np.uint64), nothing, nothing, nothing
    word = np.cumsum(kind == SPACE)[letters]
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    first = letters[starts]
    last = letters[np.append(starts[1:], len(letters)) - 1]
    kind = kind[letters]
    ends = np.cumsum(SENTENCE_END[content])
    opens = np.append(True, ends[first[1:]] > ends[last[:-1]])
    capitalised = ((kind[starts] == CAPITAL) & (np.diff(starts, append=len(letters)) > 1)
                   & (np.add.reduceat(kind != LETTER, starts, dtype=np.int64) == 1))
    return word_hashes(content, letters, starts), first, last + 1, np.where(capitalised, np.where(opens, OPENING, NAME), PLAIN)


def _hashes_of(words: frozenset[str]) -> np.ndarray:
    return np.unique(text_tokens(np.frombuffer(" ".join(sorted(words)).encode(), dtype=np.uint8))[0])


NUMBER_HASHES, UNIT_HASHES = _hashes_of(NUMBER_WORDS), _hashes_of(UNITS)


def slot_kinds(content: np.ndarray, tokens: np.ndarray, starts: np.ndarray, ends: np.ndarray,
               name: np.ndarray) -> np.ndarray:
    """Whether each word is a number, a unit after a number, a name, the opening of a sentence, or plain."""
    digits, others = (np.append(0, np.cumsum(found)) for found in (KIND[content] == DIGIT, KIND[content] > DIGIT))
    number = (((digits[ends] > digits[starts]) & (others[ends] == others[starts])) | np.isin(tokens, NUMBER_HASHES))
    unit = np.append(False, number[:-1])[:len(tokens)]
    unit[unit] = np.isin(tokens[unit], UNIT_HASHES)
    return np.select([number, unit], [NUMBER, UNIT], name)


def spellings(tokens: np.ndarray, slots: np.ndarray) -> list[np.ndarray]:
    """The words with placeholders for ever fewer of those that can be replaced, and at last for none.

    First go the openings of sentences, as a name may stand there or an ordinary word.
    Then go the names, which are known by their capital: a copy in lower or upper case has none,
    and is found by the names themselves.
    """
    replaced = PLACEHOLDERS[slots]
    return [np.where(np.isin(slots, kept), tokens, replaced)
            for kept in ([PLAIN], [PLAIN, OPENING], [PLAIN, OPENING, NAME])] + [tokens]


def window_hashes(tokens: np.ndarray) -> np.ndarray:
    """One 64-bit hash for every ``WINDOW`` tokens in a row."""
    n = max(0, len(tokens) - WINDOW + 1)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(WINDOW):
        total = (total ^ tokens[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    return total


def _grouped(contents: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """Texts in groups of about ``BYTES_AT_ONCE``, each with the number of texts before it."""
    start = size = 0
    for i, content in enumerate(contents):
        size += len(content)
        if size >= BYTES_AT_ONCE or i == len(contents) - 1:
            yield start, contents[start:i + 1]
            start, size = i + 1, 0


def template_windows(texts: DataFrame, key: str, text: str, wanted=None) -> DataFrame:
    """``id, position, window, words, slots`` for the windows of each text in each of its ``spellings``.

    ``words`` are those of the window in lower case, and ``slots`` what each can
    be replaced as. A window that two spellings share is listed once. ``wanted``, a broadcast array of bits, leaves out windows whose leading
    hash bits no benchmark window has.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, ids = [], batch["id"].tolist()
            for before, texts in _grouped(batch["content"].tolist()):
                joined = b"\0".join(texts)
                content = np.frombuffer(joined, dtype=np.uint8)
                tokens, starts, ends, name = text_tokens(content)
                slots = slot_kinds(content, tokens, starts, ends, name)
                bounds = np.cumsum([0] + [len(text) + 1 for text in texts])
                owner = np.searchsorted(bounds, starts, side="right") - 1
                listed = []
                for windows in map(window_hashes, spellings(tokens, slots)):
                    wanted_here = owner[:len(windows)] == owner[WINDOW - 1:]
                    for earlier in listed:
                        wanted_here &= windows != earlier
                    listed.append(windows)
                    if wanted is not None:
                        lead = (windows >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                        wanted_here &= (wanted.value[lead >> 3] >> (lead & 7).astype(np.uint8) & 1).astype(bool)
                    for at in np.flatnonzero(wanted_here).tolist():
                        words = [joined[starts[k]:ends[k]].decode("utf-8", "replace").lower()
                                 for k in range(at, at + WINDOW)]
                        rows.append((ids[before + owner[at]], at, windows[at].astype(np.int64), words,
                                     slots[at:at + WINDOW].tolist()))
            yield pd.DataFrame(rows, columns=["id", "position", "window", "words", "slots"]).astype({"id": "Int64"})

    return (texts.select(F.col(key).cast("long").alias("id"), text_or_empty(text).cast("binary").alias("content"))
            .mapInPandas(cut, WINDOW_SCHEMA))


def _leading_bits(windows: DataFrame) -> np.ndarray:
    """A fixed-size bit array with the leading hash bits of all windows set."""
    lead = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    page = 8 * 4096
    pages = (windows.groupBy((lead / page).cast("int").alias("page"))
             .agg(F.bitmap_construct_agg(lead % page).alias("bits")).collect())
    bits = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    for row in pages:
        bits[row["page"] * 4096:(row["page"] + 1) * 4096] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def longest_match(windows: list[tuple[int, list[tuple[int, str, str]]]]) -> tuple[int, bool]:
    """The most windows that follow each other and replace words consistently, and whether they replace any.

    Each window has its position and, for what can be replaced in it, the kind,
    the item's word and the text's. A name or unit must be replaced by the same
    word throughout. Numbers may not: equal ones can mean different things.
    """
    windows = sorted(windows)
    places = {at: n for n, at in enumerate(sorted({at for at, _ in windows}))}
    seen: dict[str, dict[str, int]] = {}  # the last window in which a word stood for another
    start, best = 0, (0, False)
    changed_last = -1
    for i, (at, replaced) in enumerate(windows):
        for kind, old, new in replaced:
            if old != new:
                changed_last = i
            if kind != NUMBER:
                others = seen.setdefault(old, {})
                others[new] = i
                start = max([start, *(last + 1 for other, last in others.items() if other != new)])
        if start <= i:
            length = places[at] - places[windows[start][0]] + 1
            if length > best[0]:
                best = (length, changed_last >= start)
    return best


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                        item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it.

    Texts are compared by windows of eight tokens, regardless of case, and as
    templates in which numbers, units and names are placeholders. An item is
    found where 13 tokens in a row match, or all of a shorter item but its first
    token, if names and units in them were replaced consistently: each by the
    same one throughout. What stands around those tokens does not matter.
    ``matched_tokens`` is the longest match and ``reworded`` tells whether every
    match has other values than the item.

    Items under eight tokens are too short to tell from chance and are never found. Null
    texts hold nothing. Rows that repeat a key count as one document.
    """
    known = template_windows(benchmark, item, item_text).select(
        F.col("id").alias("item"), F.col("position").alias("item_position"), "window",
        F.col("words").alias("item_words"), F.col("slots").alias("item_slots"))
    wanted = docs.sparkSession.sparkContext.broadcast(_leading_bits(known))
    lengths = known.groupBy("item").agg(F.countDistinct("item_position").alias("windows"))
    found = template_windows(docs, key, text, wanted).drop("slots").join(known.hint("merge"), "window")
    replaced = F.filter(F.arrays_zip("item_slots", "item_words", "words"), lambda w: w["item_slots"] != PLAIN)
    # Windows of one occurrence keep their distance, so these groups are no longer than an item.
    runs = (found.groupBy("id", "item", (F.col("position") - F.col("item_position")).alias("shift"))
            .agg(F.collect_set(F.struct("position", replaced.alias("replaced"))).alias("found")))
    needed = F.least(F.lit(MATCHED_TOKENS - WINDOW + 1), F.greatest(F.col("windows") - 1, F.lit(1)))
    longest = F.udf(lambda windows: longest_match(windows), "matched int, reworded boolean")
    return (runs.join(lengths, "item").where(F.size("found") >= needed)
            .select("id", "item", needed.alias("needed"), longest("found").alias("match"))
            .where(F.col("match.matched") >= F.col("needed"))
            .groupBy(F.col("id").alias(key), F.col("item").alias(item))
            .agg((F.max("match.matched") + WINDOW - 1).cast("long").alias("matched_tokens"),
                 F.min("match.reworded").alias("reworded")))
