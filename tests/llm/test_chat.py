"""Tests for chat formatting. All conversations are synthetic."""

import json
import random

import pytest

from platelake.llm.chat import format_chats
from platelake.llm.tool_calls import parse_turn, iter_schema_violations
from tests.inspection import settings
from tests.llm.texts import EDGE_CASE_TEXTS, table, with_clashing_columns

TOOLS = {
    "add": {
        "type": "object",
        "required": ["to"],
        "properties": {"to": {"type": "integer"}},
    }
}


def call(call_id, name="add", **arguments):
    body = json.dumps({"id": call_id, "name": name, "arguments": arguments})
    return f"<tool_call>{body}</tool_call>"


def result(call_id, content="done"):
    return json.dumps({"tool_call_id": call_id, "content": content})


def use(call_id):
    return {"$result": call_id}


def make_turns(spark, rows):
    return table(spark, "conv_id bigint, turn bigint, role string, text string", rows)


def formatted(spark, *turns):
    rows = [(1, index, *turn) for index, turn in enumerate(turns)]
    return format_chats(make_turns(spark, rows), TOOLS).orderBy("position").collect()


def test_orders_results_after_calls_and_calls_after_dependencies(spark):
    messages = formatted(
        spark,
        ("user", f"Add, but not {call('x')}"),
        ("assistant", f"Wait. {call('b', to=use('a'))} {call('a', to=1.0, é='ü')}"),
        ("tool", result("b")),
        ("tool", result("a", {"z": 1, "y": None})),
        ("assistant", call("c", to=use("b"))),
        ("tool", result("c")),
    )
    assert [(row.kind, row.call_id) for row in messages] == [("text", None)] * 2 + [
        (kind, call_id) for call_id in "abc" for kind in ("call", "result")
    ]
    assert [row.position for row in messages] == list(range(8))
    assert not any(row.problems for row in messages)
    assert [row.message for row in messages[1:4]] == [
        '{"content":"Wait.","role":"assistant"}',
        '{"role":"assistant","tool_call":{"arguments":{"to":1,"é":"ü"},"id":"a","name":"add"}}',
        '{"content":{"y":null,"z":1},"role":"tool","tool_call_id":"a"}',
    ]
    assert messages[3].tool == "add"


def test_reports_all_problems_without_dropping_messages(spark):
    answered = [
        call("type", to="1"),
        call("tool", "sub"),
        call("early", to=use("late")),
    ]
    answered += [
        call("late", to=1),
        call("loop", to=use("loop")),
        call("twice", to=1) * 2,
    ]
    messages = formatted(
        spark,
        *[
            ("assistant", text)
            for text in [*answered, call("open", to=1), "<tool_call>{"]
        ],
        *[
            ("tool", result(call_id))
            for call_id in "type tool early late late loop twice stray".split()
        ],
        ("tool", "plain text"),
    )
    assert len(messages) == 18
    assert [(row.call_id, *row.problems) for row in messages if row.problems] == [
        ("type", "invalid_argument:$.to:type"),
        ("tool", "unknown_tool"),
        ("early", "unmet_dependency"),
        *[("late", "repeated_id")] * 2,
        ("loop", "cyclic_dependency", "unmet_dependency"),
        *[("twice", "repeated_id")] * 2,
        ("open", "unanswered"),
        (None, "malformed"),
        ("stray", "orphan"),
        (None, "malformed"),
    ]


def test_orders_large_conversation_across_partitions(spark):
    rng = random.Random(0)
    dependencies = {
        n: rng.sample(range(n), min(n, 2)) + [n - 1] * (n % 3 > 0) for n in range(900)
    }
    turns = []
    for start in range(0, 900, 6):
        batch = rng.sample(range(start, start + 6), 6)
        turns.append(
            (
                "assistant",
                "".join(call(n, to=1, of=[*map(use, dependencies[n])]) for n in batch),
            )
        )
    turns += [("tool", result(n)) for n in rng.sample(range(900), 900)]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        messages = formatted(spark, *turns)
    positions = {
        (row.kind, int(row.call_id)): row.position
        for row in messages
        if not row.problems
    }
    assert sorted(positions.values()) == list(range(1_800))
    for n, dep_ids in dependencies.items():
        assert positions["result", n] == positions["call", n] + 1
        assert all(
            positions["result", dep_id] < positions["call", n] for dep_id in dep_ids
        )


def test_handles_edge_case_rows(spark):
    rows = [(None, None, "tool", result("a")), (None, 5, "assistant", call("a", to=1))]
    rows += [
        (2, 0, "tool", result("a")),
        (3, None, None, None),
        (3, 0, "user", "long " * 10**6),
    ]
    rows += [
        (4, 0, role, text)
        for role in ("assistant", "tool")
        for text in EDGE_CASE_TEXTS * 2
    ]
    turns_df = with_clashing_columns(make_turns(spark, rows), "position message place")
    messages = format_chats(turns_df, TOOLS).orderBy("conv_id", "position").collect()
    assert [(row.conv_id, row.kind, row.problems) for row in messages[:3]] == [
        (None, "call", []),
        (None, "result", []),
        (2, "result", ["orphan"]),
    ]
    assert json.loads(messages[3].message)["content"] == "long " * 10**6
    assert messages[4].message == '{"content":"","role":null}'
    assert [row.position for row in messages[5:]] == list(
        range(4 * len(EDGE_CASE_TEXTS))
    )
    rerun_df = format_chats(make_turns(spark, reversed(rows)), TOOLS)
    assert rerun_df.orderBy("conv_id", "position").collect() == messages
    assert format_chats(make_turns(spark, []), TOOLS).isEmpty()


@pytest.mark.parametrize(
    "content", ["NaN", "1e999", json.dumps(chr(0xD800)), "[" * 100_000], ids=len
)
def test_json_without_canonical_form_is_malformed(content):
    (message,) = parse_turn(
        "tool", f'{{"tool_call_id": "a", "content": {content}}}', TOOLS
    )
    assert message.problems == ["malformed"]


@pytest.mark.parametrize(
    "value, schema, expected",
    [
        (True, {"type": "integer", "enum": [1]}, ["$:type", "$:enum"]),
        (None, {"type": ["string", "null"], "minLength": 1}, []),
        (3, {"type": "number", "minimum": 4, "maximum": 2}, ["$:minimum", "$:maximum"]),
        (
            ["a", "B"],
            {"items": {"pattern": "^[a-z]$"}, "maxItems": 1},
            ["$:maxItems", "$[1]:pattern"],
        ),
        (
            {"b": 1},
            {"required": ["a"], "additionalProperties": False},
            ["$:required", "$.b:unexpected"],
        ),
    ],
)
def test_schema_violations(value, schema, expected):
    assert list(iter_schema_violations(value, schema)) == expected


def test_rejects_unsupported_schema(spark):
    with pytest.raises(ValueError, match="oneOf"):
        format_chats(
            make_turns(spark, []), {"add": {"properties": {"to": {"oneOf": []}}}}
        )
