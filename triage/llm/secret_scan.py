"""Finding credentials in texts, by their form and by how badly they compress into tokens."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from triage.llm.columns import text_or_empty

KINDS = ("assign", "access", "hex", "random")
ASSIGNMENT = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
ASSIGNMENT_WORDS = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
# Unbroken runs long enough to be a key, judged by the tokens they take.
SHORTEST_KEY = 20
CANDIDATE = re.compile(rf"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=.-]{{{SHORTEST_KEY},}}+")
UUID = re.compile(r"[0-9a-f]{8}-([0-9a-f]{4}-){3}[0-9a-f]{12}", re.IGNORECASE)
DIGEST_SIZES = (32, 40, 56, 64, 96, 128)
# A digest with the name of its hash function, as in integrity attributes and lock files.
NAMED_DIGEST = re.compile(r"sha(1|256|384|512)[-=]([A-Za-z0-9+/]+)={0,2}")
DIGEST_LETTERS = {"1": 27, "256": 43, "384": 64, "512": 86}
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPAN_SCHEMA = "n_assign bigint, n_access bigint, n_hex bigint, n_random bigint, base_sha256 string, spans string"


def is_digest(run: str) -> bool:
    """True for a run as long as those of common hash functions: hexadecimal, or in base 64 after the function's name."""
    named = NAMED_DIGEST.fullmatch(run)
    if named:
        return len(named[2]) == DIGEST_LETTERS[named[1]]
    return len(run) in DIGEST_SIZES and re.fullmatch(r"[0-9a-fA-F]+", run) is not None


class SecretFinder:
    """Spans of secrets in one text, as ``(start, kind number, end)`` in code points."""

    def __init__(self, ranks: bytes, max_chars_per_token: float, known_digests: frozenset[str]):
        import tiktoken

        table = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.pieces = table.keys()
        self.max_chars_per_token = max_chars_per_token
        self.known_digests = known_digests

    def compresses_badly(self, run: str) -> bool:
        return len(run) <= self.max_chars_per_token * len(self.encoding.encode_ordinary(run))

    def is_word(self, part: str) -> bool:
        """True for letters that are one token or compress as words do."""
        return part.isalpha() and (part.encode() in self.pieces or not self.compresses_badly(part))

    def is_ordinary(self, part: str) -> bool:
        """True for a word, a number, or up to three of them in a row, as in ``x86`` and ``i18n``."""
        pieces = re.findall(r"[0-9]+|[A-Za-z]+", part)
        return len(pieces) <= 3 and all(piece.isdigit() or self.is_word(piece) for piece in pieces)

    def is_identifier(self, run: str) -> bool:
        """True for a UUID, or a run that is half or more ordinary parts between marks, as in paths and dotted names."""
        if UUID.fullmatch(run):
            return True
        odd = sum(len(part) for part in re.split(r"[+/_=.-]", run) if not self.is_ordinary(part))
        return 2 * odd <= len(run)

    def looks_random(self, run: str) -> bool:
        if is_digest(run) or run in self.known_digests:
            return False
        if not self.is_identifier(run) and self.compresses_badly(run):
            return True
        # A key may stand within a path.
        steps = run.split("/")
        return len(steps) > 1 and any(len(step) >= SHORTEST_KEY and self.looks_random(step) for step in steps)

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        found = []
        lowered = text.lower()
        if any(word in lowered for word in ASSIGNMENT_WORDS):
            found += [(m.start(), 0, m.end()) for m in ASSIGNMENT.finditer(text) if len(m[1]) >= 8]
        found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text)]
        found += [(m.start(), 2, m.end()) for m in HEX_RUN.finditer(text)]
        formed, following, reached = sorted(found), 0, 0
        for m in CANDIDATE.finditer(text):
            while following < len(formed) and formed[following][0] < m.end():
                reached = max(reached, formed[following][2])
                following += 1
            if reached <= m.start() and self.looks_random(m[0]):
                found.append((m.start(), 3, m.end()))
        return sorted(found)


def _listing(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


_FINDERS: dict[tuple, SecretFinder] = {}


def find_secrets(docs: DataFrame, ranks_file: str, max_chars_per_token: float = 2.2,
                 known_digests: frozenset[str] = frozenset(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its secrets: counts, digest of the base spans, and all spans.

    Three kinds are found by form: ``assign``, a value of eight characters or
    more given to a name such as password or token; ``access``, access key ids;
    ``hex``, hexadecimal runs of 32 or more. The fourth, ``random``, are runs of
    20 or more characters that a vocabulary made from ordinary text
    (``ranks_file``, in tiktoken form) splits into tokens of
    ``max_chars_per_token`` characters or fewer. UUIDs, numbers, paths and names made
    mostly of words that pass the same test, digests of common sizes, ``known_digests`` and runs that touch a span found by form are not
    judged that way. A path with a key among its steps is reported whole.

    ``spans`` lists ``kind:start:end`` by start, end exclusive, in code points;
    ``base_sha256`` is the digest of that listing without ``random``. Null texts
    count as empty ones.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(Path(ranks_file).read_bytes())
    settings = (hashlib.sha256(ranks.value).hexdigest(), max_chars_per_token, known_digests)

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if settings not in _FINDERS:
            _FINDERS[settings] = SecretFinder(ranks.value, max_chars_per_token, known_digests)
        for texts in batches:
            rows = []
            for spans in map(_FINDERS[settings].spans, texts):
                kinds = [kind for _, kind, _ in spans]
                base = _listing([s for s in spans if s[1] < 3])
                rows.append((*map(kinds.count, range(4)), hashlib.sha256(base.encode()).hexdigest(), _listing(spans)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "n_random", "base_sha256", "spans"])

    found = F.pandas_udf(scan, SPAN_SCHEMA)(text_or_empty(text))
    return docs.select(F.col(key), found.alias("__found")).select(key, "__found.*")
