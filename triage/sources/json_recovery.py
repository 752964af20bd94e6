"""What can still be read of JSON objects that were cut off on the way.

A line is cut off when more text could complete it to one JSON object. Its
members up to the cut are read; a number at the very end may have lost
digits and does not count as read. Only lines that no JSON parser accepts need
this, so it runs in Python on those few.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql import types as T

BLANKS = re.compile(r"[ \t\n\r]*+")
ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
STRING = re.compile(rf'"[^"\\\x00-\x1f]*+(?:{ESCAPE}[^"\\\x00-\x1f]*+)*+"')
CUT_STRING = re.compile(rf'"[^"\\\x00-\x1f]*+(?:{ESCAPE}[^"\\\x00-\x1f]*+)*+(?:\\(?:u[0-9a-fA-F]{{0,3}})?)?\Z')
NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?")
CUT_NUMBER = re.compile(r"-?(?:(?:0|[1-9][0-9]*+)(?:\.[0-9]*+|(?:\.[0-9]++)?[eE][+-]?[0-9]*+)?)?\Z")
WORDS = {"true": True, "false": False, "null": None}

# What may come next: a value, a value or the end of an empty array, a key, a
# key or the end of an empty object, the colon after a key, or a comma or closing bracket.
VALUE, FIRST_VALUE, KEY, FIRST_KEY, COLON, MORE = range(6)


class _NotJson(Exception):
    """No text after the line could make it one JSON object."""


def _scalar(line: str, at: int) -> tuple[object, int]:
    """The string, number or word at ``at`` and where it ends; None as the end when it is cut off."""
    if line[at] == '"':
        if whole := STRING.match(line, at):
            return json.loads(whole[0]), whole.end()
        if CUT_STRING.match(line, at):
            return None, None
    elif line[at] in "-0123456789":
        if CUT_NUMBER.match(line, at):
            return None, None
        if whole := NUMBER.match(line, at):
            return json.loads(whole[0]), whole.end()
    for word, value in WORDS.items():
        if line.startswith(word, at):
            return value, at + len(word)
        if word.startswith(line[at:]):
            return None, None
    raise _NotJson


def _members(line: str) -> Iterator[tuple[str, object]]:
    """The members of a cut-off line's object as they end, nested values as None."""
    at = BLANKS.match(line).end()
    if at < len(line) and line[at] != "{":
        raise _NotJson
    closers, state, name = [], VALUE, None
    while (at := BLANKS.match(line, at).end()) < len(line):
        character = line[at]
        if state == MORE and character == "," or state == COLON and character == ":":
            state = VALUE if state == COLON or closers[-1] == "]" else KEY
            at += 1
        elif state in (MORE, FIRST_VALUE, FIRST_KEY) and character == closers[-1]:
            closers.pop()
            at += 1
            if not closers:
                # A complete object, or one with something behind it.
                raise _NotJson
            if len(closers) == 1:
                yield name, None
            state = MORE
        elif state in (VALUE, FIRST_VALUE) and character in "{[":
            closers.append("}" if character == "{" else "]")
            state = FIRST_KEY if character == "{" else FIRST_VALUE
            at += 1
        elif state in (MORE, COLON) or state in (KEY, FIRST_KEY) and character != '"':
            raise _NotJson
        else:
            value, end = _scalar(line, at)
            if end is None:
                return
            if state in (KEY, FIRST_KEY):
                name, state = value if len(closers) == 1 else name, COLON
            else:
                if len(closers) == 1:
                    yield name, value
                state = MORE
            at = end


def whole_members(line: str) -> dict[str, object]:
    """The top-level members of a cut-off line that arrived whole, nested values as None.

    Of a repeated key the last whole value counts. Complete objects and lines that are no JSON give an empty result.
    """
    try:
        return dict(_members(line))
    except _NotJson:
        return {}


def _typed(value: object, kind: T.DataType) -> object:
    if isinstance(kind, T.StringType) and isinstance(value, str):
        # Half of a surrogate pair can't be stored.
        return value.encode("utf-8", "replace").decode()
    if isinstance(kind, T.LongType) and type(value) is int and -1 << 63 <= value < 1 << 63:
        return value
    return None


def recovered_members(line: Column, schema: T.StructType) -> Column:
    """Those text and whole-number members of ``schema`` that a cut-off line still holds, as a struct.

    Members that are missing, cut off or of another type are null, and so are all for other lines and null ones.
    """
    def recover(lines: pd.Series) -> pd.DataFrame:
        found = [whole_members(text) if text else {} for text in lines]
        return pd.DataFrame({f.name: pd.Series([_typed(members.get(f.name), f.dataType) for members in found], dtype=object)
                             for f in schema.fields})

    return F.pandas_udf(recover, schema)(line)
