"""Tests for tool call linking. All conversations and their errors are synthetic."""

import json
import random
from graphlib import CycleError, TopologicalSorter

import pytest
from pyspark.sql import functions as F

from rowsmith.llm.chat import link_tool_calls, build_transcripts
from rowsmith.llm.json_values import violations
from rowsmith.llm.tool_calls import sort_topologically, parse_calls
from tests.llm.texts import with_clashing_columns
from tests.support import rows

PLAIN_MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"
MESSAGE_SCHEMA = f"{PLAIN_MESSAGE_SCHEMA}, tool_calls string, tool_call_id string"
TOOLS = {
    "any": {},
    "add": {
        "type": "object",
        "properties": {"a": {"type": "integer"}},
        "required": ["a"],
    },
}
SPECIAL_CHARS_TEXT = 'say "hi"\\\n\té🚀'
LONG_TEXT = "very long " * 200_000


def _tool_call(call_id, name="any", **arguments):
    return {"name": name, "id": call_id, "arguments": arguments}


def _tool_call_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, json.dumps(calls, indent=1), None


def _tool_result_message(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def _text_message(conv_id, turn, role, text):
    return conv_id, turn, role, text, None, None


def _to_canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


NESTED_ARGUMENTS = {
    "z": [1.5, {"b": None, "a": SPECIAL_CHARS_TEXT}],
    "a": {"$ref": 'fir"st'},
}
WRAPPED_TOOL_CALL = {
    "id": 'fir"st',
    "function": {"name": "add", "arguments": '{ "a": 2.0 }'},
}
CHAT_LOG = [
    _text_message(1, 0, " User", SPECIAL_CHARS_TEXT),
    _text_message(1, 0, " User", SPECIAL_CHARS_TEXT),
    _tool_call_message(
        1, 1, _tool_call("second", "add", **NESTED_ARGUMENTS), WRAPPED_TOOL_CALL
    ),
    _tool_result_message(1, 2, "second", "5"),
    _text_message(1, 3, "assistant", "It is 5."),
    _tool_result_message(1, 4, 'fir"st', "2"),
    _tool_result_message(2, 0, "early"),
    _tool_call_message(
        2,
        1,
        _tool_call("early"),
        _tool_call("lost", x={"$ref": "late"}, y={"$ref": "none"}),
        _tool_call(None),
    ),
    _tool_call_message(
        2, 2, _tool_call("late", "add", a="one"), _tool_call("early", "nothing")
    ),
    _tool_result_message(2, 3, "late"),
    _tool_result_message(2, 4, "late"),
    _tool_result_message(2, 5, "second"),
    _tool_result_message(2, 6, None),
    (2, 7, "assistant", "", "[{", None),
    (2, 8, "user", "", json.dumps([_tool_call("self", x={"$ref": "self"})]), None),
    _text_message(3, None, None, None),
    _text_message(3, 5, "user", LONG_TEXT),
    _text_message(3, 5, "user", "a tie"),
    _text_message(None, 0, "user", "nobody's"),
    *(_text_message(4, turn, "user", str(turn)) for turn in range(250)),
]


@pytest.fixture(scope="module")
def linked(table):
    messages_df = with_clashing_columns(table(MESSAGE_SCHEMA, CHAT_LOG)).withColumn(
        "position", F.lit(9)
    )
    return link_tool_calls(messages_df, TOOLS)


@pytest.fixture(scope="module")
def written(linked):
    return {
        (row.conv_id, row.part): row for row in build_transcripts(linked, 100).collect()
    }


def test_calls_and_results_serialize_to_canonical_json_in_dependency_order(written):
    calls = [
        _tool_call('fir"st', "add", a=2),
        _tool_call("second", "add", **NESTED_ARGUMENTS),
    ]
    messages = [
        {"role": "user", "content": SPECIAL_CHARS_TEXT},
        {"role": "assistant", "content": "", "tool_calls": calls},
        {"role": "tool", "content": "2", "tool_call_id": 'fir"st', "name": "add"},
        {"role": "tool", "content": "5", "tool_call_id": "second", "name": "add"},
        {"role": "assistant", "content": "It is 5."},
    ]
    assert written[1, 0][2:] == (5, 2, [], _to_canonical_json({"messages": messages}))


def test_reports_all_validation_errors_per_message(linked):
    actual = rows(linked.where("conv_id = 2"), "position", "turn", "problems")
    lost_call_errors = [
        "lost:forward_reference",
        "lost:missing_result",
        "lost:unknown_reference",
    ]
    assert [row[1:] for row in actual] == [
        (1, [*lost_call_errors, "missing_id"]),
        (0, ["result_before_call"]),
        (2, ["early:duplicate_id", "early:unknown_tool", "late:type:$.a"]),
        (3, []),
        (4, ["duplicate_result"]),
        (5, ["orphan_result"]),
        (6, ["orphan_result"]),
        (7, ["unreadable_calls"]),
        (
            8,
            ["calls_outside_assistant", "self:cyclic_reference", "self:missing_result"],
        ),
    ]


def test_preserves_tied_turns_and_sorts_null_turn_last(written):
    *tied, last = json.loads(written[3, 0].json)["messages"]
    assert {message["content"] for message in tied} == {LONG_TEXT, "a tie"}
    assert (last, written[3, 0].problems) == ({"content": ""}, ["unknown_role"])


def test_splits_long_conversation_into_parts(written):
    assert sorted(written) == [(1, 0), (2, 0), (3, 0), (4, 0), (4, 1), (4, 2)]
    parts = (json.loads(written[4, part].json)["messages"] for part in range(3))
    contents = [message["content"] for messages in parts for message in messages]
    assert contents == [str(turn) for turn in range(250)]


def test_handles_empty_log_without_tool_columns_or_tools(table):
    empty_df = table(PLAIN_MESSAGE_SCHEMA, [])
    assert rows(build_transcripts(link_tool_calls(empty_df, {}))) == []


def test_topological_sort_orders_random_call_graphs_or_detects_cycles(table):
    rng = random.Random(4)
    graphs = [
        {name: rng.sample("abcdefgh", rng.choice([0, 0, 1, 2])) for name in "abcdef"}
        for _ in range(80)
    ]
    serialized_calls = (
        json.dumps(
            [
                _tool_call(n, x=[{"$ref": dep} for dep in deps])
                for n, deps in graph.items()
            ]
        )
        for graph in graphs
    )
    sort_expr = sort_topologically(parse_calls(F.col("calls"), TOOLS))
    sorted_df = table("calls string", zip(serialized_calls)).select(sort_expr)
    for graph, (calls,) in zip(graphs, sorted_df.collect(), strict=True):
        order = [call.call_id for call in calls]
        assert sorted(order) == list(graph)
        for index, call in enumerate(calls):
            assert call.problems or not set(graph[call.call_id]) & set(order[index:])
        if any(call.problems for call in calls):
            with pytest.raises(CycleError):
                TopologicalSorter(graph).prepare()


def test_validates_each_json_schema_keyword(table):
    schema = {
        "type": "object",
        "required": ["n"],
        "additionalProperties": False,
        "properties": {
            "n": {"type": ["integer", "null"], "minimum": 1, "maximum": 9},
            "s": {"type": "string", "minLength": 2, "maxLength": 3, "pattern": "^a"},
            "e": {"enum": ["x", 1, {"b": 1, "a": 2}]},
            "l": {
                "type": "array",
                "minItems": 1,
                "maxItems": 2,
                "items": {"type": "boolean"},
            },
            "m": {"additionalProperties": {"type": "number"}},
        },
    }
    cases = {
        '{"n": 9.0, "s": "aé", "e": {"a": 2, "b": 1}, "l": [true], "m": {"k": -1e3}}': [],
        '{"n": null, "l": [{"$ref": "c1"}], "s": {"$ref": "c2"}}': [],
        "[]": ["type:$"],
        '{"o": 1}': ["additionalProperties:$.o", "required:$.n"],
        '{"n": 0.5, "s": "b"}': [
            "minLength:$.s",
            "minimum:$.n",
            "pattern:$.s",
            "type:$.n",
        ],
        '{"n": 10, "s": "aaaa", "e": "1"}': [
            "enum:$.e",
            "maxLength:$.s",
            "maximum:$.n",
        ],
        '{"n": "3", "l": [], "m": {"k": "v"}}': [
            "minItems:$.l",
            "type:$.m.*",
            "type:$.n",
        ],
        '{"n": 1, "l": [null, 1, true], "s": null}': [
            "maxItems:$.l",
            "type:$.l[]",
            "type:$.s",
        ],
    }
    errors = F.sort_array(violations(F.parse_json("json"), schema))
    assert (
        dict(table("json string", zip(cases)).select("json", errors).collect()) == cases
    )
    with pytest.raises(ValueError, match="oneOf"):
        violations(F.col("json"), {"items": {"oneOf": []}})
