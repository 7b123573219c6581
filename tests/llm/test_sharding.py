import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from platelake.llm.sharding import (
    assign_shards,
    jump_hash,
    find_rows_to_reshard,
    shard_for_key,
)
from tests.inspection import settings
from tests.llm.texts import collect_sorted, documents, table, with_clashing_columns


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 8, 1000, 2**31 - 1])
def test_jump_hash_matches_published_algorithm(spark, shards):
    rng = random.Random(shards)
    seeds = [
        0,
        1,
        -1,
        2**63 - 1,
        -(2**63),
        *[rng.randrange(-(2**63), 2**63) for _ in range(300)],
    ]
    result_df = table(spark, "seed bigint", zip(seeds)).select(
        "seed", jump_hash(col("seed"), shards)
    )
    assert dict(result_df.collect()) == {
        seed: reference_jump_hash(seed, shards) for seed in seeds
    }


def test_adding_shard_moves_proportional_share_of_rows(spark):
    moved_rows = find_rows_to_reshard(spark.range(18_000), 8, 9, key="id").collect()
    assert {row.new_shard for row in moved_rows} == {8}
    assert len(moved_rows) == pytest.approx(2_000, rel=0.1)
    assert {row.shard for row in moved_rows} == set(range(8))


def test_widening_key_type_preserves_shard_assignment(spark):
    keys_df = spark.range(100).withColumn("narrow", col("id").cast("int"))
    assert keys_df.filter(
        shard_for_key("id", 8) != shard_for_key("narrow", 8)
    ).isEmpty()


def test_slots_are_contiguous_with_skewed_and_null_keys(spark):
    rows = (
        [(key, "text") for key in range(600)]
        + [(7, "again")] * 400
        + [(None, None)] * 5
    )
    docs = table(
        spark, "doc_id bigint, text string", [*rows, (-1, ""), (-2, "long " * 10**6)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = collect_sorted(
            assign_shards(with_clashing_columns(docs, "shard hash position _range"), 4)
        )
    assert len(actual) == len(rows) + 2
    for shard, size in Counter(row["shard"] for row in actual).items():
        assert sorted(row["slot"] for row in actual if row["shard"] == shard) == list(
            range(size)
        )
    assert len({(row["doc_id"], row["shard"]) for row in actual}) == 603
    assert {(row["hash"], row["position"], row["row"]) for row in actual} == {
        ("mine",) * 3
    }


def test_slots_do_not_depend_on_partitioning(spark):
    docs = documents(spark, ["text"] * 200)
    assert collect_sorted(assign_shards(docs, 3)) == collect_sorted(
        assign_shards(docs.repartition(7), 3)
    )


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark), 8).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(documents(spark), 0)
