"""String functions for plate text and file names."""

import fnmatch

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    length,
    levenshtein,
    lit,
    nullif,
    sequence,
    substr,
    substring_index,
    translate,
    upper,
    when,
)

from platelake.functions.evaluation import let


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def normalize_plate(text: Column | str) -> Column:
    """Uppercase plate text and remove spaces and hyphens. Return null if the result is empty."""
    return null_if_empty(translate(upper(text), " -", ""))


def within_edit_distance(
    left: Column | str, right: Column | str, max_distance: int = 1
) -> Column:
    """Check whether the Levenshtein distance, in code points, is at most `max_distance`."""
    return levenshtein(left, right, max_distance) >= 0


def within_one_edit(left: str, right: str) -> Column:
    """Check for an edit distance of at most 1, skipping the common prefix by binary search.

    Like `within_edit_distance`, but suitable for strings of any length.
    """

    def extend_prefix(prefix_len: Column, bit: Column) -> Column:
        new_len = prefix_len + F.pow(2, bit).cast("int")
        is_match = (new_len <= length(left)) & (
            F.left(left, new_len) == F.left(right, new_len)
        )
        return when(is_match, new_len).otherwise(prefix_len)

    def suffixes_match(prefix_len: Column) -> Column:
        def suffix(text: str, offset: int) -> Column:
            return substr(text, prefix_len + offset + 1)

        return suffix(left, 1).isin(suffix(right, 0), suffix(right, 1)) | (
            suffix(left, 0) == suffix(right, 1)
        )

    bit_positions = sequence(length(F.bin(length(left))) - 1, lit(0))
    return let(aggregate(bit_positions, lit(0), extend_prefix), suffixes_match)


def file_name(path: Column | str) -> Column:
    """Return the part of a path after the last '/'."""
    return substring_index(path, "/", -1)


def name_matches(path: Column | str, pattern: str) -> Column:
    """Check whether a path's file name matches a case-sensitive glob pattern such as '*.json'."""
    return file_name(path).rlike(rf"\A{fnmatch.translate(pattern)}\z")
