"""Stable shards by jump consistent hashing, in built-in functions only.

A key's shard depends on nothing but the key and the number of shards, so there is no ring table to
keep. Appending a shard moves keys only into the new one, and only its fair share of them (Lamping
and Veach, "A fast, minimal memory, consistent hash algorithm", 2014).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    floor,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from platelake.llm.columns import pack_into_struct, restored
from platelake.operators.ranking import with_row_number

# The multiplier of the paper's random number generator.
_LCG_MULTIPLIER = 2862933555777941757
_HALF_BITS = 32
_HALF_MASK = 2**_HALF_BITS - 1
# A key jumps about ln(shards) times. Even of 2**31 shards, this many has a chance below 1e-50.
_MAX_JUMPS = 128


def jump_hash(seed: Column, shards: int) -> Column:
    """The shard, from 0 to `shards` - 1, that the published algorithm gives a 64-bit `seed`."""
    if not 0 < shards < 2**31:
        raise ValueError(f"there must be from 1 to 2**31 - 1 shards, not {shards}")

    def jump(state: Column, _: Column) -> Column:
        draw = shiftright(state["high"], 1) + 1
        target = floor((state["shard"] + 1) * (float(2**31) / draw))
        landed = _next_lcg_state(state["high"], state["low"], target)
        return when(target < shards, landed).otherwise(state)

    high = shiftrightunsigned(seed, _HALF_BITS)
    low = seed.bitwiseAND(_HALF_MASK)
    jumps = array_repeat(lit(0), min(shards - 1, _MAX_JUMPS))
    start = _next_lcg_state(high, low, lit(0).cast("bigint"))
    return aggregate(jumps, start, jump)["shard"].cast("int")


def _next_lcg_state(high: Column, low: Column, shard: Column) -> Column:
    """The generator's next state, computed in halves so that no step overflows in ANSI mode."""
    factor_high = (_LCG_MULTIPLIER >> _HALF_BITS) + 1
    factor_low = (_LCG_MULTIPLIER & _HALF_MASK) - 2**_HALF_BITS
    product = low * factor_low + 1
    crossed = (high * factor_low).bitwiseAND(_HALF_MASK) + low * factor_high
    carried = shiftright(product, _HALF_BITS) + crossed
    halves = struct(
        carried.bitwiseAND(_HALF_MASK), product.bitwiseAND(_HALF_MASK), shard
    )
    return halves.cast("struct<high: bigint, low: bigint, shard: bigint>")


def key_hash(key: str) -> Column:
    """A hash of the key's text, so that widening its type moves no row. Null is a key too."""
    return xxhash64(col(key).cast("string"))


def shard_for_key(key: str, shards: int) -> Column:
    """The shard of the key in a column. It needs no shuffle and no knowledge of other rows."""
    return jump_hash(key_hash(key), shards)


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's `shard` and its `slot` there, replacing any columns of those names.

    Slots count from 0 without gaps, in the order of the keys' hashes, which is a repeatable
    shuffle. Rows with the same key, null included, share a shard and get neighbouring slots in any
    order. No other column is looked at, and an empty table stays empty.
    """
    placed = pack_into_struct(
        rows, hash=key_hash(key), shard=shard_for_key(key, shards)
    )
    numbered = with_row_number(placed, ["shard"], ["hash"]).withColumnRenamed(
        "position", "slot"
    )
    return restored(numbered, ["shard", "slot"])


def find_rows_to_reshard(
    rows: DataFrame, shards: int, new_shards: int, key: str = "doc_id"
) -> DataFrame:
    """The rows that must move when the number of shards changes, with `shard` and `new_shard`."""
    placed = pack_into_struct(
        rows, shard=shard_for_key(key, shards), new_shard=shard_for_key(key, new_shards)
    )
    return restored(placed.filter("shard != new_shard"), ["shard", "new_shard"])
