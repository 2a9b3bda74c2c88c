"""Calls meet their results, follow the calls they need and are checked against schemas."""

from __future__ import annotations

import json
import random

from citygauge.llm.tool_calls import formatted_turns, link_tool_calls

CALLS = "conv_id long, turn int, call_id string, needs string, tool string, arguments string, content int"
RESULTS = "conv_id long, call_id string, content string"
SCHEMAS = "tool string, parameter string, type string, required boolean"


def test_links_order_and_checks(spark):
    # Made-up tool calls.
    calls = [(1, n, f"c{n}", f"c{n - 1}" if n else None, "add", f'{{"b": {n}, "a": "x\\"y"}}', 1) for n in range(20)]
    calls += [(2, 1, "p", "q", "add", '{"a": "1", "b": "no"}', 1), (2, 2, "q", "p", "add", '{"b": 1}', 1), (2, 3, "r", "gone", None, "not json", 1)]
    calls += [calls[0], (None, 1, "c0", None, "add", "{}", 1), (3, 1, None, None, "add", "{}", 1)]
    results = [(1, "c0", "done"), (1, "c0", "done"), (2, "r", None), (None, "c0", "lost")]
    schemas = [("add", "a", "string", True), ("add", "b", "integer", False)]
    found = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), spark.createDataFrame(schemas, SCHEMAS)).collect()
    rows = {(r.conv_id, r.call_id): r for r in found}
    assert len(found) == len(rows) == 23
    assert all(rows[1, f"c{n}"].depth == n and rows[1, f"c{n}"].valid for n in range(20))
    assert rows[1, "c0"].record == '{"arguments":{"a":"x\\"y","b":0},"id":"c0","result":"done","tool":"add"}'
    assert rows[2, "p"].depth is None and rows[2, "q"].depth is None and rows[2, "r"].depth == 0
    assert not any(rows[2, c].valid for c in "pqr")
    assert all(json.loads(r.record)["id"] == r.call_id for r in found)


def test_calls_follow_all_they_need(spark):
    # Made-up tool calls, each using the results of up to three others.
    chance = random.Random(3)
    needs = {(conv, n): sorted({chance.randrange(n) for _ in range(chance.randint(0, 3))} if n else []) for conv in range(12) for n in range(25)}
    needs |= {(99, 0): [1, 2], (99, 1): [0], (99, 2): [], (99, 3): [2, 1], (99, 4): [2, 77]}
    calls = [(conv, n, f"c{n}", [f"c{m}" for m in before] or None, "add", "{}", 1) for (conv, n), before in needs.items()]
    calls = spark.createDataFrame(calls, CALLS.replace("needs string", "needs array<string>"))
    found = link_tool_calls(calls, spark.createDataFrame([], RESULTS), spark.createDataFrame([], SCHEMAS)).collect()
    depth = {}
    for (conv, n), before in needs.items():
        if conv != 99:
            depth[conv, n] = max((depth[conv, m] + 1 for m in before), default=0)
    depth |= {(99, 0): None, (99, 1): None, (99, 2): 0, (99, 3): None, (99, 4): 1}
    assert {(r.conv_id, r.turn): r.depth for r in found} == depth


def test_arguments_keep_their_types(spark):
    # Made-up tool calls.
    given = ['{"o": {"z": [1, {"b": null, "a": "5"}], "c": 1.5}, "ids": [1, 2]}', '{"limit": "5"}', '{"limit": 5}', '{"ids": "[1,2]"}']
    calls = [(1, n, f"c{n}", None, "find", arguments, 1) for n, arguments in enumerate(given)]
    schemas = [("find", "ids", "array", False), ("find", "o", "object", False), ("find", "limit", "integer", False)]
    found = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([], RESULTS), spark.createDataFrame(schemas, SCHEMAS)).collect()
    rows = {r.turn: r for r in found}
    assert [rows[n].valid for n in range(4)] == [True, False, True, False]
    assert all(json.loads(rows[n].record)["arguments"] == json.loads(arguments) for n, arguments in enumerate(given))
    assert '{"ids":[1,2],"o":{"c":1.5,"z":[1,{"a":"5","b":null}]}}' in rows[0].record


def test_every_turn_stays_in_order(spark):
    # A made-up conversation.
    turns = [(1, n, role, f"text {n}") for n, role in enumerate(["system", "user", "assistant", "user"])]
    calls = [(1, 2, "b", "a", "find", "{}", 1), (1, 2, "a", None, "find", "{}", 1)]
    linked = link_tool_calls(spark.createDataFrame(calls, CALLS), spark.createDataFrame([(1, "a", "done")], RESULTS), spark.createDataFrame([], SCHEMAS))
    rows = formatted_turns(spark.createDataFrame(turns[::-1], "conv_id long, turn int, role string, text string"), linked).collect()
    assert [(r.conv_id, r.turn, r.role, r.text) for r in rows] == turns
    assert [[c.call_id for c in r.calls] for r in rows] == [[], [], ["a", "b"], []]


def test_empty_tables(spark):
    assert link_tool_calls(*[spark.createDataFrame([], s) for s in (CALLS, RESULTS, SCHEMAS)]).collect() == []
