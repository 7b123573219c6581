import itertools
import math
import random
from collections import defaultdict
from unittest import mock

import pytest
from pyspark.sql import functions as F

from platelake.operators import joins
from platelake.functions.text import within_one_edit
from platelake.operators.components import connected_components
from platelake.operators.dedup import dedup_by_key
from platelake.operators.joins import join_null_safe, orphan_rows
from platelake.operators.ranking import (
    top_n_per_group,
    with_row_number,
    quantile,
    running_totals,
    value_ranks,
)
from platelake.operators.sequences import (
    consecutive_pairs,
    event_spans,
    group_by_session,
)
from platelake.operators.spelling import (
    with_edit_patterns,
    with_blocking_keys,
    with_affix_hashes,
)
from tests.builders import at, table
from tests.comparison import assert_rows, rows
from tests.inspection import get_physical_plan, settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


@pytest.mark.parametrize("partitions", [1, 5])
def test_dedup_is_deterministic_across_partition_counts(spark, partitions):
    data = [
        ("a", None, "x"),
        ("a", 2, "z"),
        ("a", 2, "y"),
        (None, 3, "p"),
        (None, 1, "q"),
    ]
    df = table(spark, "key string, rank int, value string", data).repartition(
        partitions
    )
    deduped_df = dedup_by_key(df, ["key"], ["rank"], count_as="merged")
    assert_rows(deduped_df, [("a", 2, "y", 3), (None, 1, "q", 2)])
    assert_rows(dedup_by_key(deduped_df, ["key"], ["rank"]), rows(deduped_df))


def test_orphan_rows_with_and_without_null_safe_join(spark):
    child_df = table(spark, "label string", [("a",), ("b",), ("b",), (None,)])
    parent_df = table(spark, "name string", [("a",), ("a",), (None,)])
    keys = {"label": "name"}
    assert_rows(
        orphan_rows(child_df, parent_df, keys),
        [("b", False), ("b", False), (None, True)],
    )
    assert_rows(
        orphan_rows(child_df, parent_df, keys, null_safe=True), [("b",), ("b",)]
    )


def test_join_with_own_aggregate_splits_skewed_partition(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with settings(spark, skew_join_conf):
        df = spark.range(0, 100_000, 1, 8).selectExpr(
            "id", "if(id % 2 = 0, NULL, id % 999) key"
        )
        joined_df = join_null_safe(df, df.groupBy("key").count(), ["key"], "left")
        summary_df = joined_df.agg(F.max("id"), F.max("count"))
        assert tuple(summary_df.collect()[0]) == (99_999, 50_000)
        assert "skew=true" in get_physical_plan(summary_df)


def test_broadcast_if_small_respects_size_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    for size, strategy in ((5, "BroadcastHashJoin"), (50, "SortMergeJoin")):
        right_df = joins.broadcast_if_small(spark.range(size))
        assert strategy in get_physical_plan(spark.range(10).join(right_df, "id"))


def test_running_totals_accumulate_across_buckets(spark):
    data = [
        (key, value, value // 10, value % 7)
        for key in ("a", None)
        for value in range(-25, 25)
    ]
    df = table(spark, "key string, value int, bucket int, weight long", data)
    expected = [
        (
            key,
            value,
            sum(v % 7 for v in range(-25, value + 1)),
            sum(v % 7 for v in range(-25, 25)),
        )
        for key, value, _, _ in data
    ]
    totals_df = running_totals(df, ["key"], ["value"], ["weight"])
    assert_rows(
        totals_df.select("key", "value", "weight_so_far", "weight_total"), expected
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(1)
    data = [(rng.choice("aaab"), rng.randint(-30, 30) * 9_999) for _ in range(500)] + [
        ("c", 4)
    ]
    ranks_df = value_ranks(
        table(spark, "key string, value long", data), ["key"], "value"
    )
    expected = [
        (
            key,
            *[
                values[math.ceil(len(values) * percent / 100) - 1]
                for percent in (1, 50, 95)
            ],
        )
        for key, values in group_by_key(data).items()
    ]
    assert_rows(
        ranks_df.groupBy("key").agg(*[quantile("value", p) for p in (1, 50, 95)]),
        expected,
    )


@pytest.mark.parametrize("count", [0, 3, 1_200])
def test_top_n_per_group_with_small_and_large_limits(spark, count):
    data = [("hot", i // 2) for i in range(3_000)] + [("cold", 5), ("cold", 4)]
    df = table(spark, "key string, value long", data).repartition(4)
    expected = [
        (key, value, position)
        for key, values in group_by_key(data).items()
        for position, value in enumerate(values[:count], start=1)
    ]
    with settings(spark, NO_COALESCE_CONF):
        assert_rows(top_n_per_group(df, ["key"], ["value"], count), expected)


def test_row_numbers_are_contiguous_across_partitions(spark):
    data = [("hot", i // 900) for i in range(3_000)] + [(None, 5), (None, 4)]
    df = table(spark, "key string, value long", data).repartition(4)
    expected = [
        (key, value, position)
        for key, values in group_by_key(data).items()
        for position, value in enumerate(values)
    ]
    with settings(spark, NO_COALESCE_CONF):
        assert_rows(with_row_number(df, ["key"], ["value"]), expected)


def test_top_n_per_group_applies_small_limit_before_shuffle(spark):
    df = spark.range(100).selectExpr("id % 3 AS key", "id")
    assert ", 5, Partial" in get_physical_plan(top_n_per_group(df, ["key"], ["id"], 5))


def test_consecutive_pairs_within_and_across_time_buckets(spark):
    rng = random.Random(2)
    data = {
        (rng.choice("ab"), (at(rng.randint(0, 400)), rng.choice("xy")))
        for _ in range(150)
    }
    events_df = table(
        spark, "key string, t timestamp, tie string", [(k, *e) for k, e in data]
    )
    pairs_df = consecutive_pairs(events_df, ["key"], ["t", "tie"], slot_seconds=10)
    expected = [
        (key, *earlier, *later)
        for key, values in group_by_key(data).items()
        for earlier, later in itertools.pairwise(values)
    ]
    assert_rows(pairs_df.select("key", "earlier.*", "later.*"), expected)


def test_session_gap_threshold_is_inclusive(spark):
    seconds = [0, 0, 4, 14, 24.000001, 25, 90]
    events_df = table(
        spark, "key int, event_time timestamp", [(1, at(s)) for s in seconds]
    )
    spans_df = event_spans(events_df, ["key"], 10, F.count("*").alias("events"))
    sessions_df = group_by_session(spans_df, ["key"], 10).agg(
        F.min("start"), F.max("end"), F.sum("events")
    )
    assert_rows(
        sessions_df.drop("key", "session"),
        [(at(0), at(14), 4), (at(24.000001), at(25), 2), (at(90), at(90), 1)],
    )


def one_edit_apart(left, right):
    return any(
        left[:i] == right[:i]
        and {left[i:], left[i + 1 :]} & {right[i:], right[i + 1 :]}
        for i in range(len(left) + 1)
    )


def test_edit_patterns_and_affix_hashes_against_brute_force(spark):
    words = [
        "".join(w)
        for size in range(1, 8)
        for w in itertools.product("a😀", repeat=size)
    ]
    words_df = table(spark, "text string", [(word,) for word in words])
    expected = {
        pair for pair in itertools.product(words, words) if one_edit_apart(*pair)
    }

    def get_candidate_pairs(df, key):
        groups = group_by_key(rows(df, key, "text")).values()
        return {pair for group in groups for pair in itertools.product(group, group)}

    assert (
        get_candidate_pairs(with_edit_patterns(words_df, "text"), "pattern") == expected
    )
    assert (
        get_candidate_pairs(with_affix_hashes(words_df, "text"), "text_end") >= expected
    )

    with mock.patch("platelake.operators.spelling._LONG_TEXT", 4):
        assert (
            get_candidate_pairs(with_blocking_keys(words_df, "text"), "pattern")
            >= expected
        )
    pairs_df = table(spark, "one string, other string", itertools.product(words, words))
    assert set(rows(pairs_df.filter(within_one_edit("one", "other")))) == expected


@pytest.mark.parametrize("node_type, name", [("long", int), ("string", str)])
def test_connected_components_of_long_chain_star_and_small_subgraphs(
    spark, node_type, name
):
    chain = random.Random(3).sample(range(3_000), 3_000)
    edges = [
        *itertools.pairwise(chain),
        *[(5_000, leaf) for leaf in range(5_001, 5_500)],
    ]
    edges += [(7_000, 7_001), (7_001, 7_000), (7_000, 7_001), (8_000, 8_000)]
    expected = [range(3_000), range(5_000, 5_500), [7_000, 7_001], [8_000]]
    schema = f"node {node_type}, neighbour {node_type}"
    with settings(spark, NO_COALESCE_CONF):
        labels_df = connected_components(
            table(spark, schema, [tuple(map(name, e)) for e in edges])
        )
        actual = group_by_key(rows(labels_df, "component", "node"))
    assert sorted(actual.values()) == sorted(
        sorted(map(name, nodes)) for nodes in expected
    )
    assert all(component in nodes for component, nodes in actual.items())
