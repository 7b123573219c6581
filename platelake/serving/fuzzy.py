"""Fuzzy matching of requested plates against stored plates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from platelake.dictionary import EVENT_TIME
from platelake.functions.text import normalize_plate, within_one_edit
from platelake.operators.spelling import with_blocking_keys
from platelake.runtime import materialize
from platelake.serving.requests import requested_plates


def fuzzy_plate_lookup(requests: DataFrame, plates: DataFrame) -> DataFrame:
    """Match each requested `term` to every stored `plate_text` within edit distance 1.

    Case, spaces and hyphens are ignored. Both sides are deduplicated and then joined on blocking
    keys, which yields very few false candidate pairs. Strings are compared in full, at a cost
    roughly linear in their length.
    """
    plate_stats = plates.groupBy(col("plateText").alias("plate_text")).agg(
        count("*").alias("stored_rows"), F.max(EVENT_TIME).alias("last_seen")
    )
    stored_plates = _normalize_texts(plate_stats, "plate_text")
    terms = _normalize_texts(
        requested_plates(requests).selectExpr("plate_text AS term"), "term"
    )
    # Spark's size estimate misses the pattern fan-out and could trigger an oversized broadcast.
    term_keys = _blocking_keys(terms, "term").hint("merge")
    distance = expr("if(normal_term = normal_plate_text, 0, 1) AS distance")
    return (
        term_keys.join(_blocking_keys(stored_plates, "plate_text"), "pattern")
        .drop("pattern")
        .distinct()
        .join(terms, "term_hash")
        .join(stored_plates, "plate_text_hash")
        .filter(within_one_edit("normal_term", "normal_plate_text"))
        .select("term", "plate_text", distance, "stored_rows", "last_seen")
    )


def _normalize_texts(df: DataFrame, column: str) -> DataFrame:
    normalized = normalize_plate(column)
    derived_columns = {
        f"normal_{column}": normalized,
        f"{column}_hash": xxhash64(normalized),
    }
    return materialize(df.withColumns(derived_columns))


def _blocking_keys(normalized: DataFrame, column: str) -> DataFrame:
    return with_blocking_keys(normalized, f"normal_{column}").select(
        "pattern", f"{column}_hash"
    )
