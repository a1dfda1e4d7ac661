"""Linking of tool calls on a few calls made up for the test."""

from __future__ import annotations

import json

from voltstar.llm.tool_calls import link_tool_calls

TOOLS = [("add", "a", "number", True), ("add", "b", "integer", True), ("add", "note", "string", False), ("list", "of", "array", True)]
CALLS = [
    (1, "x", "add", '{"b": 2, "a": 1.5}', None, "ok"), (1, "y", "add", ' {"a":1,"b":2,"note":"é\\n\\"q\\""} ', ["x"], "ok"),
    (1, "z", "list", '{"of":[{"d":1,"c":null}]}', ["y", "x", "gone"], "unanswered"), (2, "x", "add", '{"a":"1","c":0}', [], "invalid"),
    (2, "y", "add", "[1]", [], "invalid"), (2, "z", "drop", "{}", [], "invalid"), (2, "w", "add", None, [], "invalid"),
    (3, "p", "list", '{"of":[]}', ["q"], "circular"), (3, "q", "list", '{"of":[]}', ["p"], "circular"),
    (3, "r", "list", '{"of":[]}', ["q"], "circular"), (None, "x", "add", "{}", [], None), (4, None, "add", "{}", [], None),
]


def test_order_status_and_canonical_text(spark):
    calls = spark.createDataFrame([(*c[:5], "s") for c in CALLS] * 2, "conv_id int, call_id string, tool string, arguments string, needs array<string>, step string")
    results = spark.createDataFrame([(1, "x", "3.5"), (1, "y", None), (9, "lost", "a\"b"), (3, "p", ""), (3, "q", ""), (3, "r", "")],
                                    "conv_id int, call_id string, content string")
    tools = spark.createDataFrame(TOOLS, "tool string, parameter string, type string, required boolean")
    got = {(r.conv_id, r.call_id): r for r in link_tool_calls(calls, results, tools).collect()}
    assert {k: r.status for k, r in got.items()} == {**{c[:2]: c[5] for c in CALLS if c[5]}, (9, "lost"): "uncalled"}
    assert [got[1, i].step for i in "xyz"] == [0, 1, 2]
    assert got[1, "x"].message == '{"arguments":{"a":1.5,"b":2},"id":"x","result":"3.5","tool":"add"}'
    assert json.loads(got[1, "y"].message) == {"arguments": {"a": 1, "b": 2, "note": 'é\n"q"'}, "id": "y", "result": None, "tool": "add"}
    assert '{"of":[{"c":null,"d":1}]}' in got[1, "z"].message
    assert got[2, "x"].errors == ["missing:b", "type:a", "undeclared:c"]
    assert got[2, "y"].errors == got[2, "w"].errors == ["not_an_object"] and got[2, "z"].errors == ["unknown_tool"]
    assert all(json.loads(r.message) for r in got.values())
    assert link_tool_calls(calls.where("false"), results.where("false"), tools).collect() == []
