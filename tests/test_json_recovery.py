"""Reading complete and cut-off JSON lines, against Python's own parser."""

import json
import os

import pytest
from hypothesis import given, settings, strategies as st
from triage.sources.json_lines import IS_OBJECT, parse_json_lines
from triage.sources.json_recovery import whole_members

values = st.recursive(st.none() | st.booleans() | st.integers() | st.floats(allow_nan=False, allow_infinity=False) | st.text(),
                      lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=3), inner, max_size=3),
                      max_leaves=8)


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.text(max_size=4), values, max_size=4), st.booleans(), st.sampled_from([None, 1]))
def test_members_of_every_cut(members, ascii_only, indent):
    """However an object is cut, its members up to the cut are read and nothing else."""
    line = json.dumps(members, ensure_ascii=ascii_only, indent=indent)
    scalars = {k: None if isinstance(v, (list, dict)) else v for k, v in members.items()}
    assert whole_members(line) == {} and whole_members(line + " x") == {}
    ends, so_far = [], {}
    for name in members:
        so_far[name] = members[name]
        # Without its closing bracket, an object ends with its last member.
        ends.append(len(json.dumps(so_far, ensure_ascii=ascii_only, indent=indent).rstrip("}").rstrip("\n"))
                    if not isinstance(members[name], dict) else None)
    for cut in range(len(line)):
        found = whole_members(line[:cut])
        assert list(found.items()) == list(scalars.items())[:len(found)]
        for count, (end, value) in enumerate(zip(ends, members.values()), 1):
            if end is not None:
                number = isinstance(value, (int, float)) and not isinstance(value, bool)
                assert (len(found) >= count) == (cut > end if number else cut >= end)


@pytest.mark.parametrize("line", ["<html>", "[1", '{"a" 1', '{"a":1,}', '{"a":01', '{"a":tru3', '{"a":"\\x', '{"a":"x"}}', "{'a':1",
                                  '{"message_text":"x"} {"b":1', '{"a":1]', '{"a":"\t', '"a', '{a:1', '{"a":"x",,', '{"a":"x":'])
def test_lines_that_no_text_completes(line):
    assert whole_members(line) == {}


def test_text_inside_other_values_is_no_key():
    text = '{"note":"\\"message_text\\":\\"no\\"","extra":{"message_text":"no","k":["message_text"]},"message_text":"y\\u00e9s\\n","x":[{'
    assert whole_members(text) == {"note": '"message_text":"no"', "extra": None, "message_text": "yés\n"}
    assert whole_members('{"a":' + "[" * 100_000) == {}


def test_repeated_keys_and_trailing_text(spark):
    lines = ['{"message_text":"x","extra":{"k":1,"k":2}}', '{"message_text":"x"}]', '{"message_text":"x"}], [{}', '{"message_text":"x"} y']
    rows = parse_json_lines(spark.createDataFrame([("f", line) for line in lines], "file_name string, line string")).collect()
    assert [(r[IS_OBJECT], r["message_text"]) for r in rows] == [(True, "x"), (False, None), (False, None), (False, None)]
