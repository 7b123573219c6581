"""Process Arrow batches of text in size-limited chunks within Spark tasks."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from platelake.llm.columns import text_or_empty
from platelake.runtime import session_setting

Batch = TypeVar("Batch")

CHUNK_BYTES = 2**20

_BATCH_BYTES = 4 * CHUNK_BYTES
_SPACE = ord(" ")


def make_text_udf(
    process_chunk: Callable[[pa.Array], Mapping[str, object]],
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that maps a text column to a struct defined by `schema_ddl`.

    `process_chunk` receives texts with nulls replaced by empty strings, and returns values by field.
    """
    result_type = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(result_type))

    @arrow_udf(result_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_and_release_memory(batches):
            for texts in chunks(batch, chunk_bytes):
                values = process_chunk(texts)
                arrays = [
                    pa.array(values[field.name], field.type) for field in arrow_fields
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return lambda text: process_batches(text_or_empty(text))


def iter_and_release_memory(batches: Iterator[Batch]) -> Iterator[Batch]:
    """Yield all batches, then release unused Arrow memory to the operating system.

    Python workers outlive their tasks and would otherwise hold that memory during executor shuffles.
    """
    yield from batches
    pa.default_memory_pool().release_unused()


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily cap the size of Arrow batches sent to Python to limit off-heap memory usage."""
    return session_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BATCH_BYTES)
    )


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `max_bytes`. An oversized text is yielded alone, unsplit."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts.slice(start, stop - start)
        start = stop


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of `values`, and their offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts, encoded as `ids` into a `vocabulary` of UTF-8 bytes.

    The words of text i are `ids[offsets[i]:offsets[i + 1]]`. `starts` and `ends` are each word's
    byte offsets in the buffer returned by `get_bytes_and_offsets`.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> TokenizedTexts:
    """Lowercase ASCII letters and split on `separators`, which must be ASCII and include a space."""
    data, text_offsets = get_bytes_and_offsets(texts)
    translation_table = bytes(
        _SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )
    normalized = data.tobytes().translate(translation_table)

    in_word = np.frombuffer(normalized, np.uint8) != _SPACE
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    words = to_binary_array(
        normalized.translate(None, b" "), lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        words.indices.to_numpy(), words.dictionary, offsets, starts, ends
    )
