import hashlib
import itertools
import random
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import create_map

from platelake.llm import jaccard, parity
from platelake.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    similar_pairs,
)
from platelake.llm.parity import SimilarityConfig
from tests.comparison import assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    table,
    with_clashing_columns,
    words,
)


def shingles(text, size=5):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size, 0) + 1)
    } - {()}


def reference_pairs(texts):
    shingle_sets = {texts.index(text): shingles(text) for text in texts}
    for (left_id, a), (right_id, b) in itertools.combinations(shingle_sets.items(), 2):
        if (overlap := len(a & b)) and 100 * overlap >= 80 * len(a | b):
            yield left_id, right_id, overlap / len(a | b)


def reference_classes(texts, similarity=SimilarityConfig()):
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    labels = list(range(len(shingle_sets)))
    for (left_id, a), (right_id, b) in itertools.combinations(
        enumerate(shingle_sets), 2
    ):
        overlap = len(a & b)
        if overlap and 100 * overlap >= similarity.percent * (
            len(a) + len(b) - overlap
        ):
            low, high = sorted([labels[left_id], labels[right_id]])
            labels = (
                [low if label == high else label for label in labels]
                if low < high
                else labels
            )
    return [(i, len(shingle_sets[i]), labels[i]) for i in range(len(shingle_sets))]


def generate_variants(seed, size, count, max_edits):
    """Yield variants of one base text with random word substitutions, insertions and deletions."""
    rng = random.Random(seed)
    for _ in range(count):
        tokens = words(seed, size)
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randrange(len(tokens) + 1)
            tokens[pos : pos + rng.randrange(3)] = words(
                rng.getrandbits(30), rng.randrange(3)
            )
        yield " ".join(tokens)


def make_hash_array(values):
    return np.array(sorted(values), np.uint64)


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SimilarityConfig(words=2, percent=45)]
)
def test_clusters_match_brute_force_reference(spark, similarity):
    sizes = [3, 6, 9, 12, 20, 36, 68, 70, 130, 133, 260, 600]
    texts = [
        text
        for size in sizes
        for text in generate_variants(size, size, 25, 1 + size // 20)
    ]
    texts += [
        f"{prose(1, 80)} {prose(seed, seed % 60)}" for seed in range(1_000, 1_120)
    ]
    texts += [
        prose(seed, seed % 300) for seed in range(2_000, 2_060)
    ] + EDGE_CASE_TEXTS * 2
    random.Random(0).shuffle(texts)
    assert_rows(
        cluster_near_duplicates(documents(spark, texts), similarity),
        reference_classes(texts, similarity),
    )


def test_tiling_large_buckets_preserves_cross_tile_edges(spark):
    texts = [
        *generate_variants(1, 100, 120, 5),
        *[f"{prose(2, 90)} {prose(n, n % 25)}" for n in range(100)],
    ]
    texts += [f"{prose(3, 100)} {prose(n // 2, 14, 'east')} {n}" for n in range(40)]
    with mock.patch.object(jaccard, "TILE_TEXTS", 6):
        assert_rows(
            cluster_near_duplicates(documents(spark, texts)), reference_classes(texts)
        )


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    tokens = [f"w{i}" for i in range(400)]
    texts = [" ".join(tokens[start : start + 94]) for start in (0, 10, 20, 30, 41)]
    texts += [" ".join(tokens[200 : 204 + size]) for size in (60, 75, 94)]
    actual = (
        cluster_near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    )
    assert [row.component_id for row in actual] == [0, 0, 0, 0, 4, 5, 5, 7]


def test_long_texts_are_compared_without_truncation(spark):
    prefix = prose(1, 150_000)
    texts = [
        f"{prefix} {prose(seed, size)}"
        for seed, size in [(2, 100), (3, 5_000), (4, 80_000)]
    ]
    assert_rows(
        cluster_near_duplicates(documents(spark, texts)), reference_classes(texts)
    )


def test_handles_null_and_duplicate_keys(spark):
    text_a, text_b, text_c, text_d = (prose(seed, 50) for seed in range(4))
    rows = [
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (7, text_b),
        (7, text_c),
        (6, text_c.upper().lower()),
    ]
    rows += [(None, text_d), (None, text_d), (8, None), (8, None), (9, "alone")]
    docs = with_clashing_columns(
        table(spark, "doc_id bigint, text string", rows), "id digest node"
    )
    components = [5, 5, 5, 7, 6, 6, None, None, 8, 8, 9]
    assert_rows(
        cluster_near_duplicates(docs).select("doc_id", "component_id"),
        [(key, component) for (key, _), component in zip(rows, components)],
    )
    deduplicated_df = drop_near_duplicates(
        docs.withColumn("tags", create_map("id", "node"))
    )
    assert deduplicated_df.columns == [*docs.columns, "tags"]
    assert_rows(
        deduplicated_df.select("doc_id", "text", "id"),
        [(*rows[i], "mine") for i in (0, 3, 5, 6, 8, 9, 10)],
    )


def test_finds_all_similar_pairs_of_distinct_texts_in_small_and_large_buckets(spark):
    texts = [
        *generate_variants(1, 100, 200, 3),
        *generate_variants(2, 130, 8, 3),
        *generate_variants(3, 64, 8, 2),
    ]
    texts += [
        *texts[:5],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        *[prose(seed, 70) for seed in range(10, 30)],
    ]
    with mock.patch.object(jaccard, "TILE_TEXTS", 12):
        pairs = similar_pairs(documents(spark, texts)).pairs
    expected = list(reference_pairs(texts))
    assert len(expected) > 500
    assert_rows(pairs.select("doc_id", "partner_id", "similarity"), expected)


def test_digests_map_pairs_to_rows_with_null_or_duplicate_keys(spark):
    original = prose(1, 99)
    near_duplicate = prose(1, 100)
    unrelated = prose(2, 50)
    rows = [
        (None, original),
        (7, near_duplicate),
        (7, near_duplicate),
        (9, near_duplicate),
        (7, unrelated),
        (8, None),
        (8, " "),
    ]
    docs = with_clashing_columns(
        table(spark, "doc_id bigint, text string", rows), "id digest side"
    )
    digests = {
        text: hashlib.sha256(text.encode()).digest()
        for text in (original, near_duplicate, unrelated)
    }
    pairs, members = similar_pairs(docs)
    assert_rows(pairs, [(7, digests[near_duplicate], None, digests[original], 95 / 96)])
    assert_rows(members, [(key, digests.get(text)) for key, text in rows])


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(documents(spark)).isEmpty()
    assert all(df.isEmpty() for df in similar_pairs(documents(spark)))


@settings(deadline=None, database=None)
@given(st.sets(st.integers(1, 2**20), min_size=1, max_size=200), st.data())
def test_sketches_have_no_false_negatives(values, data):
    # Multiples of a large step collide in a few blocks, which real hashes almost never do.
    step = data.draw(st.sampled_from([1, 64, 64 * 81, 2**40 + 1]))
    dropped = data.draw(
        st.sets(st.sampled_from(sorted(values)), max_size=len(values) // 5)
    )
    pair = [
        make_hash_array(value * step for value in subset)
        for subset in (values, values - dropped)
    ]
    left_sketch, right_sketch = parity.bit_sketches(pair)
    assert np.bitwise_count(left_sketch ^ right_sketch).sum() <= len(dropped)
    assert np.intersect1d(
        *[parity.block_keys(hashes, 80, 1.25) for hashes in pair]
    ).size
    assert parity.find_spanning_edges(pair, np.arange(2), 80) == [(0, 1)]


def test_tile_of_near_duplicates_yields_only_spanning_tree_edges():
    hash_arrays = [make_hash_array([*range(1, 100), 1_000 + i]) for i in range(200)]
    assert len(parity.find_spanning_edges(hash_arrays, np.arange(200), 80)) == 199
