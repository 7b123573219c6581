"""Replace or remove spans of text."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, coalesce, col, size, transform, when

from platelake.llm.columns import text_or_empty


def replaced(text: str, spans: Iterable[tuple[int, int]], replacement: str) -> str:
    """Replace each span with `replacement`, merging overlapping spans.

    Spans are (start, exclusive end) offsets in code points and must be sorted by start.
    """
    segments, cursor = [], 0
    for start, end in spans:
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return replacement.join([*segments, text[cursor:]])


def remove_spans(text_col: str, spans: Column) -> Column:
    """Remove an array of spans, each with a `start` and an `end`, from a text column.

    Texts without spans, including nulls, are unchanged and are not sent to Python. The rest go
    through a UDF because the built-in substring would rescan the text for each span.
    """

    @arrow_udf("string")
    def remove_spans_udf(texts: pa.Array, offsets: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), offsets.to_pylist())
        return pa.array(
            [text and replaced(text, row_spans, "") for text, row_spans in rows],
            pa.string(),
        )

    affected_text = when(size(spans) > 0, text_or_empty(text_col))
    offsets = transform(spans, lambda span: array(span["start"], span["end"]))
    return coalesce(remove_spans_udf(affected_text, offsets), col(text_col))
