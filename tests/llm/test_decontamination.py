import itertools
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platelake.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from platelake.llm.fm_index import ABSENT, PADDING, FmIndex, suffix_array
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    prose,
    table,
    with_clashing_columns,
)

SYMBOLS = st.integers(1, 5)


def benchmark(spark, items):
    return table(spark, "item_id bigint, text string", items)


def reference_words(text):
    matches = list(re.finditer(r"[A-Za-z0-9\x80-\U0010ffff]+", text or ""))
    return [match[0].encode().lower() for match in matches], [
        match.span() for match in matches
    ]


def reference_findings(text, items, window):
    doc_words, offsets = reference_words(text)
    hit_mask = [False] * len(doc_words)
    item_ids = set()
    for item_id, item_text in items:
        item_words = reference_words(item_text)[0]
        size = min(window, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        }
        for i in range(len(doc_words) - size + 1 if size else 0):
            if tuple(doc_words[i : i + size]) in ngrams:
                hit_mask[i : i + size] = [True] * size
                item_ids.add("" if item_id is None else str(item_id))
    runs = [
        list(run)
        for is_hit, run in itertools.groupby(
            range(len(doc_words)), hit_mask.__getitem__
        )
        if is_hit
    ]
    spans = [
        (offsets[run[0]][0], offsets[run[-1]][1], run[0], run[-1] + 1) for run in runs
    ]
    return len(doc_words), spans, sorted(item_ids)


def assert_matches_reference(result_df, items, window=10):
    for row in collect_sorted(result_df):
        spans = [tuple(span.values()) for span in row["spans"]]
        assert (row["n_words"], spans, row["item_ids"]) == reference_findings(
            row["text"], items, window
        )


@settings(deadline=None, database=None)
@given(st.lists(SYMBOLS, max_size=200), st.lists(SYMBOLS, min_size=1, max_size=3))
def test_fm_index_locates_all_occurrences(symbols, phrase):
    text = [*symbols, 0]
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )
    index = FmIndex(np.array(symbols, np.int32))
    query = [symbol if symbol in symbols else ABSENT for symbol in phrase]
    (start,), (count,) = index.search(np.array([[PADDING, *query]]))
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(phrase)] == phrase
    ]
    assert sorted(index.locate(np.arange(start, start + count))) == expected


@pytest.mark.parametrize("block_bytes", [10**6, 150])
def test_matches_brute_force_search_for_any_block_size(spark, block_bytes):
    rng = random.Random(0)

    def make_text(size):
        pieces = zip(
            rng.choices("a A b é É 7 😀".split(), k=size), rng.choices(" ,\n_", k=size)
        )
        return "".join(itertools.chain(*pieces))[: -rng.randint(1, 2)]

    items = [(item_id, make_text(rng.randint(3, 9))) for item_id in range(25)]
    items += [
        items[0],
        (None, "7 7"),
        (30, None),
        (31, ""),
        (32, "?!"),
        (33, "x"),
        (34, "absent"),
    ]
    docs = documents(
        spark, [make_text(rng.randint(0, 60)) for _ in range(150)] + EDGE_CASE_TEXTS * 2
    )
    docs = with_clashing_columns(docs, "spans _found _latest")
    result_df = find_contamination(
        docs, benchmark(spark, items), window=4, block_bytes=block_bytes
    )
    assert_matches_reference(result_df, items, window=4)
    assert (
        result_df.filter("_found = 'mine' AND _latest = 'mine'").count() == docs.count()
    )


def test_finds_contamination_at_end_of_long_document(spark):
    items = [(1, prose(1, 30, "east")), (2, "la " * 10)]
    docs = documents(
        spark, [f"{prose(2, 1_000) * 700} {items[0][1]}", "la " * 50_000, "la la"]
    )
    assert_matches_reference(find_contamination(docs, benchmark(spark, items)), items)


def test_window_does_not_cross_document_boundaries(spark):
    docs = documents(spark, ["one two", "three four"]).coalesce(1)
    assert drop_contaminated(docs, benchmark(spark, [(1, "two three")])).count() == 2


def test_removes_contaminated_spans_or_drops_documents(spark):
    docs = documents(spark, ["Né: Two, three! End two three", "clean", None])
    items = benchmark(spark, [(1, "two three")])
    assert [
        row["text"] for row in collect_sorted(remove_contaminated_spans(docs, items))
    ] == [
        "Né: ! End ",
        "clean",
        None,
    ]
    assert collect_sorted(drop_contaminated(docs, items)) == collect_sorted(docs)[1:]


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark), benchmark(spark, [(1, "words")])
    ).isEmpty()
    assert_matches_reference(
        find_contamination(documents(spark, EDGE_CASE_TEXTS), benchmark(spark, [])), []
    )
