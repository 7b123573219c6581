"""Detect and remove benchmark contamination in training documents.

Each task splits its documents into shards of a few megabytes, builds a word-level FM-index of each
shard and runs a backward search for every benchmark window. Documents are never shuffled. The
benchmark is broadcast in blocks of bounded size, with one pass over the documents per block.

A word is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A
window is an n-gram of `window` consecutive words from an item, or the whole item if it is shorter.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array_compact,
    array_union,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from platelake.functions.evaluation import with_pushdown_barrier, let
from platelake.llm.batches import (
    TokenizedTexts,
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
    split_words,
    make_text_udf,
)
from platelake.llm.columns import text_or_empty, flatten_struct, unique_column_name
from platelake.llm.fm_index import ABSENT, PADDING, FmIndex
from platelake.llm.spans import remove_spans
from platelake.runtime import materialize

WINDOW_SIZE = 10
SHARD_BYTES = 4 * 2**20
BLOCK_BYTES = 4 * 2**20

_SEPARATORS = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_END_OF_TEXT, _FIRST_WORD = 1, 2
_RESULT_SCHEMA = """
    n_words bigint,
    spans array<struct<start: bigint, end: bigint, start_word: bigint, end_word: bigint>>,
    item_ids array<string>
"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window: int = WINDOW_SIZE,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing each full document's overlap with `benchmark` (`item_id`, `text`).

    - `n_words`: the document's word count.
    - `spans`: the ranges covered by matching windows, merged when overlapping or adjacent, in code
      points (`start`, `end`) and in words (`start_word`, `end_word`). End offsets are exclusive.
    - `item_ids`: the distinct IDs of the matching benchmark items, as sorted strings.

    Existing columns with these names are replaced. Null or empty text on either side has no words
    and matches nothing, and an empty benchmark produces no matches. A null `item_id` is reported as
    an empty string. Duplicate rows produce duplicate results.
    """
    return flatten_struct(
        *_with_contamination_matches(docs, benchmark, text_col, window, block_bytes)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Drop rows where `find_contamination` finds a match, leaving the rest unchanged."""
    matches_df, matches_col = _with_contamination_matches(
        docs, benchmark, text_col, window, BLOCK_BYTES
    )
    return matches_df.filter(size(col(matches_col)["spans"]) == 0).drop(matches_col)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    window: int = WINDOW_SIZE,
) -> DataFrame:
    """Remove the spans found by `find_contamination`, keeping all rows. Null text stays null."""
    matches_df, matches_col = _with_contamination_matches(
        docs, benchmark, text_col, window, BLOCK_BYTES
    )
    return matches_df.withColumn(
        text_col, remove_spans(text_col, col(matches_col)["spans"])
    ).drop(matches_col)


def _with_contamination_matches(
    docs: DataFrame, benchmark: DataFrame, text_col: str, window: int, block_bytes: int
) -> tuple[DataFrame, str]:
    """Return `docs` with a struct column of match results, along with that column's name."""
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    matches_col = unique_column_name(docs, "found")
    block_col = unique_column_name(docs, "latest")
    for block_index, items in enumerate(_split_benchmark(benchmark, block_bytes)):
        windows = docs.sparkSession.sparkContext.broadcast(
            _build_windows(items, window)
        )
        matches = with_pushdown_barrier(
            make_text_udf(partial(_search_shard, windows), _RESULT_SCHEMA, SHARD_BYTES)(
                text_col
            )
        )
        if block_index == 0:
            docs = docs.withColumn(matches_col, matches)
        else:
            # Materialize earlier passes so an executor does not hold all blocks at once.
            docs = materialize(docs).withColumn(block_col, matches)
            docs = docs.withColumn(
                matches_col, _merge_block_results(col(matches_col), col(block_col))
            ).drop(block_col)
    return docs, matches_col


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Yield one or more blocks of items. Only a single-item block can exceed `block_bytes`."""
    items = benchmark.select(
        text_or_empty("item_id").alias("item_id"), text_or_empty("text").alias("text")
    )
    block, block_size = [], 0
    for item in items.filter("text != ''").toLocalIterator():
        item_size = len(item.item_id) + len(item.text.encode())
        if block and block_size + item_size > block_bytes:
            yield block
            block, block_size = [], 0
        block.append(item)
        block_size += item_size
    yield block


def _build_windows(items: list[Row], window: int) -> dict[str, object]:
    """Encode a block's distinct windows as left-padded `phrases` of `vocabulary` indices.

    `sources[source_ids[i]]` holds the IDs of the items that phrase i comes from.
    """
    words = split_words(
        pa.array([item.text for item in items], pa.string()), _SEPARATORS
    )
    word_counts = np.diff(words.offsets)
    window_counts = np.maximum(word_counts - window + 1, np.minimum(word_counts, 1))
    item_indices = np.repeat(np.arange(len(items)), window_counts)
    positions = concat_ranges(words.offsets[1:] - window_counts, window_counts)[
        :, None
    ] + np.arange(1 - window, 1)
    in_bounds = positions >= words.offsets[item_indices, None]
    all_phrases = np.where(in_bounds, words.ids[np.maximum(positions, 0)], PADDING)
    phrases, phrase_ids = np.unique(all_phrases, axis=0, return_inverse=True)

    item_ids = [[] for _ in phrases]
    for phrase_id, item_index in zip(phrase_ids.tolist(), item_indices.tolist()):
        item_ids[phrase_id].append(items[item_index].item_id)
    sources: dict[frozenset[str], int] = {}
    source_ids = [sources.setdefault(frozenset(ids), len(sources)) for ids in item_ids]
    return {
        "vocabulary": words.vocabulary,
        "phrases": phrases,
        "source_ids": np.array(source_ids, np.int64),
        "sources": list(sources),
    }


def _search_shard(windows: Broadcast, texts: pa.Array) -> dict[str, object]:
    """Index one shard and find all occurrences of a block's windows in it."""
    block = windows.value
    words = split_words(texts, _SEPARATORS)
    fm_index = FmIndex(
        np.insert(words.ids + _FIRST_WORD, words.offsets[1:], _END_OF_TEXT)
    )
    shard_word_ids = pc.index_in(block["vocabulary"], words.vocabulary)
    symbols = (
        pc.add(shard_word_ids, _FIRST_WORD)
        .fill_null(ABSENT)
        .to_numpy()
        .astype(np.int32)
    )
    is_word = block["phrases"] != PADDING
    first_rows, match_counts = fm_index.search(
        np.where(is_word, symbols[block["phrases"]], PADDING)
    )

    positions = fm_index.locate(concat_ranges(first_rows, match_counts))
    doc_indices = np.searchsorted(words.offsets[1:] + np.arange(len(texts)), positions)
    starts = positions - doc_indices
    ends = starts + np.repeat(is_word.sum(axis=1), match_counts)

    item_ids = [set() for _ in range(len(texts))]
    for doc_index, source_id in set(
        zip(doc_indices.tolist(), np.repeat(block["source_ids"], match_counts).tolist())
    ):
        item_ids[doc_index] |= block["sources"][source_id]
    return {
        "n_words": np.diff(words.offsets),
        "spans": _merge_spans(texts, words, np.sort(starts), np.sort(ends)),
        "item_ids": [sorted(ids) for ids in item_ids],
    }


def _merge_spans(
    texts: pa.Array, words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge matches into per-document spans, given independently sorted `starts` and `ends`."""
    doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (doc_indices[1:] != doc_indices[:-1])
    doc_indices = doc_indices[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]

    utf8_bytes, text_offsets = get_bytes_and_offsets(texts)
    continuation_bytes = np.flatnonzero(utf8_bytes & 0xC0 == 0x80)
    byte_offsets = np.stack(
        [text_offsets[doc_indices], words.starts[starts], words.ends[ends - 1]]
    )
    doc_start, span_start, span_end = byte_offsets - np.searchsorted(
        continuation_bytes, byte_offsets
    )
    first_word = words.offsets[doc_indices]
    spans = pa.StructArray.from_arrays(
        [
            span_start - doc_start,
            span_end - doc_start,
            starts - first_word,
            ends - first_word,
        ],
        ["start", "end", "start_word", "end_word"],
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(doc_indices, minlength=len(texts))), spans
    )


def _merge_block_results(left: Column, right: Column) -> Column:
    """Merge the match results from two benchmark blocks."""
    spans = concat(left["spans"], right["spans"])
    field_names = ["start", "end", "start_word", "end_word"]

    def merge_intervals(intervals: Column) -> Column:
        """Merge overlapping or adjacent intervals, given independently sorted starts and ends."""

        def run_end_index(interval: Column, index: Column) -> Column:
            merges_with_next = (
                get(intervals, index + 1)["start_word"] <= interval["end_word"]
            )
            return when(~merges_with_next.eqNullSafe(True), index)

        def build_span(first: Column, last: Column) -> Column:
            field_sources = zip(field_names, [first, last, first, last])
            return struct(
                *[intervals[index][name].alias(name) for name, index in field_sources]
            )

        return let(
            array_compact(transform(intervals, run_end_index)),
            lambda run_ends: transform(
                run_ends,
                lambda last, i: build_span(
                    coalesce(get(run_ends, i - 1) + 1, lit(0)), last
                ),
            ),
        )

    intervals = arrays_zip(
        *[sort_array(spans[name]).alias(name) for name in field_names]
    )
    return struct(
        left["n_words"].alias("n_words"),
        let(intervals, merge_intervals).alias("spans"),
        sort_array(array_union(left["item_ids"], right["item_ids"])).alias("item_ids"),
    )
