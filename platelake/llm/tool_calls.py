"""Parse the tool calls and results in a chat turn, and serialize messages as canonical JSON.

An assistant calls a tool with `<tool_call>{"id": .., "name": .., "arguments": {..}}</tool_call>`.
An argument `{"$result": id}` references the result of another call. A turn with the `tool` role
has the form `{"tool_call_id": .., "content": ..}`.
"""

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

TEXT, CALL, RESULT = "text", "call", "result"

_OPEN, _CLOSE = "<tool_call>", "</tool_call>"
_REFERENCE_KEY = "$result"
_JSON_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# JSON Schema keywords that constrain a single value, mapped to (applicable type, predicate).
_CONSTRAINT_CHECKS = {
    "minimum": ("number", lambda value, limit: value >= limit),
    "maximum": ("number", lambda value, limit: value <= limit),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
    "required": ("object", lambda value, names: value.keys() >= set(names)),
}
_SUPPORTED_KEYWORDS = {
    *_CONSTRAINT_CHECKS,
    "type",
    "enum",
    "items",
    "properties",
    "additionalProperties",
}
_ANNOTATIONS = {"title", "description", "default", "examples", "format", "$schema"}


@dataclass
class Message:
    """A text message, tool call or tool result. `needs` lists the call ids it depends on."""

    kind: str
    message: str
    call_id: str | None = None
    tool: str | None = None
    needs: list[str] = field(default_factory=list)
    problems: list[str] = field(default_factory=list)


def canonical_json(value: object) -> str:
    """Serialize a value as JSON with sorted keys, no whitespace and minimal escaping."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def parse_turn(
    role: str | None, text: str, tool_schemas: Mapping[str, Mapping]
) -> list[Message]:
    """Parse a turn into messages: its text, if any, then its tool calls in dependency order."""
    if role == "tool":
        return [_parse_result(text)]
    content, bodies = _split_calls(text) if role == "assistant" else (text, [])
    calls = _topological_sort([_parse_call(body, tool_schemas) for body in bodies])
    if calls and not content:
        return calls
    return [Message(TEXT, canonical_json({"role": role, "content": content})), *calls]


def check_schema(schema: Mapping | bool) -> None:
    """Reject a JSON Schema with keywords that `iter_schema_violations` would silently ignore."""
    if isinstance(schema, bool):
        return
    if unsupported := schema.keys() - _SUPPORTED_KEYWORDS - _ANNOTATIONS:
        raise ValueError(f"unsupported schema keywords: {sorted(unsupported)}")
    subschemas = [schema.get("items", True), schema.get("additionalProperties", True)]
    for subschema in [*subschemas, *schema.get("properties", {}).values()]:
        check_schema(subschema)


def iter_schema_violations(
    value: object, schema: Mapping | bool, path: str = "$"
) -> Iterator[str]:
    """Yield 'path:keyword' for each schema violation. A result reference matches any type."""
    if schema is False:
        yield f"{path}:unexpected"
    if isinstance(schema, bool) or _is_reference(value):
        return
    allowed_types = schema.get("type", list(_JSON_TYPES))
    type_names = [allowed_types] if isinstance(allowed_types, str) else allowed_types
    if not any(type(value) in _JSON_TYPES[type_name] for type_name in type_names):
        yield f"{path}:type"
    if "enum" in schema and not any(
        _are_equal(value, option) for option in schema["enum"]
    ):
        yield f"{path}:enum"
    for keyword, (type_name, predicate) in _CONSTRAINT_CHECKS.items():
        if (
            keyword in schema
            and type(value) in _JSON_TYPES[type_name]
            and not predicate(value, schema[keyword])
        ):
            yield f"{path}:{keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_schema_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        additional_schema = schema.get("additionalProperties", True)
        for key in sorted(value):
            yield from iter_schema_violations(
                value[key], properties.get(key, additional_schema), f"{path}.{key}"
            )


def _are_equal(left: object, right: object) -> bool:
    return left == right and isinstance(left, bool) == isinstance(right, bool)


def _split_calls(text: str) -> tuple[str, list[str]]:
    """Return the text outside the tool calls, and the body of each call.

    An unclosed body extends to the next opening tag or the end of the text.
    """
    prefix, *segments = text.split(_OPEN)
    parts = [segment.partition(_CLOSE) for segment in segments]
    content = "".join([prefix, *[suffix for _, _, suffix in parts]])
    return content.strip() if parts else content, [body for body, _, _ in parts]


def _parse_json_object(text: str) -> dict | None:
    """Parse a JSON object, normalizing 1.0 to 1. Return None if invalid or not serializable."""

    def parse_number(literal: str) -> int | float:
        value = float(literal)
        return int(value) if value.is_integer() and abs(value) < 2**53 else value

    try:
        value = json.loads(text, parse_float=parse_number)
        canonical_json(value).encode()
    except (ValueError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def _normalize_id(value: object) -> str | None:
    return str(value) if type(value) in (str, int) else None


def _parse_call(body: str, tool_schemas: Mapping[str, Mapping]) -> Message:
    call = _parse_json_object(body) or {}
    call_id = _normalize_id(call.get("id"))
    name = call.get("name")
    arguments = call.get("arguments", {})
    if isinstance(arguments, str):
        arguments = _parse_json_object(arguments)
    if call_id is None or not isinstance(name, str) or not isinstance(arguments, dict):
        raw_message = canonical_json({"role": "assistant", "content": body})
        return Message(CALL, raw_message, call_id, problems=["malformed"])

    if name in tool_schemas:
        problems = [
            f"invalid_argument:{violation}"
            for violation in iter_schema_violations(arguments, tool_schemas[name])
        ]
    else:
        problems = ["unknown_tool"]
    tool_call = {"id": call_id, "name": name, "arguments": arguments}
    message = canonical_json({"role": "assistant", "tool_call": tool_call})
    return Message(CALL, message, call_id, name, _find_references(arguments), problems)


def _parse_result(text: str) -> Message:
    result = _parse_json_object(text) or {}
    call_id = _normalize_id(result.get("tool_call_id"))
    if call_id is None:
        raw_message = canonical_json({"role": "tool", "content": text})
        return Message(RESULT, raw_message, problems=["malformed"])
    message = {
        "role": "tool",
        "tool_call_id": call_id,
        "content": result.get("content"),
    }
    return Message(RESULT, canonical_json(message), call_id)


def _is_reference(value: object) -> bool:
    has_only_reference_key = isinstance(value, dict) and value.keys() == {
        _REFERENCE_KEY
    }
    return has_only_reference_key and _normalize_id(value[_REFERENCE_KEY]) is not None


def _find_references(arguments: dict) -> list[str]:
    call_ids, stack = set(), [arguments]
    while stack:
        value = stack.pop()
        if _is_reference(value):
            call_ids.add(_normalize_id(value[_REFERENCE_KEY]))
        elif isinstance(value, (dict, list)):
            stack.extend(value.values() if isinstance(value, dict) else value)
    return sorted(call_ids)


def _topological_sort(calls: list[Message]) -> list[Message]:
    """Sort calls with Kahn's algorithm, breaking ties by input order.

    Calls blocked by a dependency cycle are flagged and placed last.
    """
    index_by_id = {
        call.call_id: index for index, call in reversed(list(enumerate(calls)))
    }
    pending_deps = [
        {index_by_id[dep_id] for dep_id in call.needs if dep_id in index_by_id}
        for call in calls
    ]
    dependents = defaultdict(list)
    for index, deps in enumerate(pending_deps):
        for dep_index in deps:
            dependents[dep_index].append(index)

    ready = [index for index, deps in enumerate(pending_deps) if not deps]
    ordered = []
    while ready:
        index = heapq.heappop(ready)
        ordered.append(calls[index])
        for dependent in dependents[index]:
            pending_deps[dependent].remove(index)
            if not pending_deps[dependent]:
                heapq.heappush(ready, dependent)
    blocked = [call for call, deps in zip(calls, pending_deps) if deps]
    for call in blocked:
        call.problems.append("cyclic_dependency")
    return ordered + blocked
