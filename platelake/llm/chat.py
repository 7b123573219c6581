"""Format chats with tool calls as ordered canonical JSON messages.

Turns are parsed independently, calls are matched to results with a hash join, and messages are
numbered by a distributed sort. No step holds a whole conversation in memory, so conversations can
be of any length.

Messages are ordered topologically: turns keep their order, calls within a turn are sorted by their
dependencies, and each result is placed directly after its call. A call therefore follows all the
results it depends on.
"""

from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count_if,
    isnull,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from platelake.llm.columns import text_or_empty
from platelake.llm.tool_calls import CALL, RESULT, check_schema, parse_turn
from platelake.operators.joins import join_null_safe
from platelake.operators.ranking import with_row_number
from platelake.runtime import materialized

_CALL_JOIN_KEYS = ["conv_id", "call_id"]
_MESSAGE_SCHEMA = pa.schema(
    {
        "step": pa.int32(),
        "kind": pa.string(),
        "message": pa.string(),
        "call_id": pa.string(),
        "tool": pa.string(),
        "needs": pa.list_(pa.string()),
        "problems": pa.list_(pa.string()),
    }
)
_MESSAGE_COLUMNS = ["turn", "role", "kind", "call_id", "tool", "message", "problems"]


def format_chats(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Parse `turns` (`conv_id`, `turn`, `role`, `text`) into one row per message.

    `tools` maps each tool name to the JSON Schema of its arguments. Each output row has `conv_id`,
    a zero-based `position` in the conversation, the source `turn` and `role`, `kind` ('text',
    'call' or 'result'), `call_id`, `tool`, canonical JSON in `message`, and a list of `problems`:

    - 'malformed': a call or result that cannot be parsed. It is kept verbatim.
    - 'unknown_tool', 'invalid_argument:<path>:<keyword>': a call that `tools` does not allow.
    - 'cyclic_dependency', 'unmet_dependency': a call that cannot follow all of its dependencies.
    - 'unanswered', 'orphan': a call without a result, and vice versa. Orphans are not reordered.
    - 'repeated_id': multiple calls, or multiple results, share an ID. Results follow the first call.

    No rows are dropped: duplicate rows produce duplicate messages, and null text is treated as
    empty. Rows with a null `conv_id` form one conversation, null roles stay null, null turns sort
    last, and ties on turn number are broken by a content hash. Other input columns are dropped.
    """
    for schema in tools.values():
        check_schema(schema)
    sort_key = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        xxhash64("role", "text").alias("content"),
    )
    keyed_turns = turns.select(
        "conv_id",
        "turn",
        "role",
        sort_key.alias("place"),
        text_or_empty("text").alias("text"),
    )
    parsed_schema = StructType(
        [*keyed_turns.drop("text").schema, *from_arrow_schema(_MESSAGE_SCHEMA)]
    )
    parsed_df = keyed_turns.mapInArrow(
        partial(_parse_turns, dict(tools)), parsed_schema
    )
    keyed_messages = parsed_df.withColumn(
        "place", col("place").withField("step", col("step"))
    )
    with materialized(keyed_messages) as messages, materialized(
        _aggregate_calls(messages)
    ) as calls:
        order_by = ["anchor", col("kind") == RESULT, "place"]
        numbered_df = with_row_number(
            _join_messages_to_calls(messages, calls), ["conv_id"], order_by
        )
    return numbered_df.select("conv_id", "position", *_MESSAGE_COLUMNS)


def _parse_turns(
    tools: Mapping[str, Mapping], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_indices, messages = [], []
        for row_index, turn in enumerate(
            zip(batch["role"].to_pylist(), batch["text"].to_pylist())
        ):
            for step, message in enumerate(parse_turn(*turn, tools)):
                row_indices.append(row_index)
                messages.append({"step": step, **vars(message)})
        source_rows = batch.drop_columns("text").take(pa.array(row_indices, pa.int64()))
        parsed = pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)
        yield pa.record_batch(
            source_rows.columns + parsed.columns,
            source_rows.schema.names + _MESSAGE_SCHEMA.names,
        )


def _aggregate_calls(messages: DataFrame) -> DataFrame:
    """Compute `first_call`, `n_calls` and `n_results` per conversation and call ID.

    The `needs_too_much` column flags calls with an unmet dependency.
    """
    is_call = col("kind") == CALL
    tool_messages = messages.where("call_id IS NOT NULL")
    calls = tool_messages.groupBy(*_CALL_JOIN_KEYS).agg(
        F.min(when(is_call, struct("place", "tool"))).alias("first_call"),
        count_if(is_call).alias("n_calls"),
        count_if(~is_call).alias("n_results"),
    )
    dependencies = tool_messages.selectExpr(
        "conv_id", "call_id AS caller", "place", "explode(needs) AS call_id"
    )
    unmet_dependencies = (
        join_null_safe(
            dependencies, calls.hint("shuffle_hash"), _CALL_JOIN_KEYS, "left"
        )
        .where("first_call IS NULL OR first_call.place >= place")
        .selectExpr("conv_id", "caller AS call_id", "true AS needs_too_much")
        .distinct()
    )
    return join_null_safe(calls, unmet_dependencies, _CALL_JOIN_KEYS, "left")


def _join_messages_to_calls(messages: DataFrame, calls: DataFrame) -> DataFrame:
    """Add call-level problems and the `anchor` sort key to each message."""
    is_call = col("kind") == CALL
    checks = {
        "unmet_dependency": is_call & col("needs_too_much"),
        "unanswered": col("n_results") == 0,
        "orphan": col("n_calls") == 0,
        "repeated_id": when(is_call, col("n_calls")).otherwise(col("n_results")) > 1,
    }
    problems = array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )
    matching_call = when(~is_call, col("first_call"))
    tool_messages = messages.where("call_id IS NOT NULL")
    joined_df = join_null_safe(
        tool_messages, calls.hint("shuffle_hash"), _CALL_JOIN_KEYS
    ).withColumns(
        {
            "anchor": coalesce(matching_call["place"], "place"),
            "tool": coalesce(matching_call["tool"], "tool"),
            "problems": concat("problems", problems),
        }
    )
    other_messages = messages.where("call_id IS NULL").withColumn(
        "anchor", col("place")
    )
    columns = ["conv_id", "anchor", "place", *_MESSAGE_COLUMNS]
    return joined_df.select(*columns).unionByName(other_messages.select(*columns))
