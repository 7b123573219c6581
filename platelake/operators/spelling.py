"""Blocking keys for matching strings within edit distance 1 using an equi-join, not a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, length

_AFFIX_LENGTH = 3
# Minimum length at which half of a string is selective enough to be a blocking key.
_LONG_TEXT = 32


def with_edit_patterns(df: DataFrame, text_col: str) -> DataFrame:
    """Explode to one row per split of `text_col` into prefix, at most one character, and suffix.

    `pattern` is the hash of the prefix and suffix. Two strings share a pattern if and only if
    they are at most one insertion, deletion or substitution apart.
    """
    pattern = f"xxhash64(left({text_col}, _step >> 1), substr({text_col}, ((_step + 1) >> 1) + 1))"
    exploded = df.withColumn(
        "_step", expr(f"explode(sequence(0, 2 * length({text_col})))")
    )
    return exploded.withColumn("pattern", expr(pattern)).drop("_step")


def with_blocking_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Explode to one row per blocking key, stored in `pattern`.

    Strings within edit distance 1 always share a key; others rarely do. The cost depends only on
    string length. Short strings use their edit patterns. Long strings use their two halves, since
    a single edit leaves one half intact. Halves are computed for the string's own length and for
    one character less, so that insertions and deletions also match.
    """
    short_df = with_edit_patterns(df.filter(length(text_col) <= _LONG_TEXT), text_col)
    half_hashes = [
        f"xxhash64('{side}', {length_expr}, {side}({text_col}, int(({length_expr}) DIV 2)))"
        for length_expr in (f"length({text_col})", f"length({text_col}) - 1")
        for side in ("left", "right")
    ]
    long_df = df.filter(length(text_col) >= _LONG_TEXT)
    return short_df.unionByName(
        long_df.withColumn("pattern", explode(array(*map(expr, half_hashes))))
    )


def with_affix_hashes(df: DataFrame, text_col: str) -> DataFrame:
    """Explode to one row each for the prefix and suffix hash of `text_col`, stored in `text_end`.

    A single edit leaves one affix intact, unless both strings are so short that prefix and suffix
    overlap. Such strings get a third row with a constant key. Use this as a cheap prefilter before
    `with_edit_patterns`.
    """
    affixes = f"xxhash64(1, left({text_col}, {_AFFIX_LENGTH})), xxhash64(2, right({text_col}, {_AFFIX_LENGTH}))"
    hashes = f"if(length({text_col}) < {2 * _AFFIX_LENGTH}, array({affixes}, 0), array({affixes}))"
    return df.withColumn("text_end", explode(expr(hashes)))
