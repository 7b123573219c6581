"""Plate recognition accuracy, measured against manually reviewed detections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    size,
    transform,
    when,
)

from platelake.functions.detection import attribute
from platelake.functions.evaluation import let
from platelake.operators.detections import detections
from platelake.runtime import union_all

HIGH_CONFIDENCE_THRESHOLD = 75


def recognition_accuracy(
    frames: DataFrame,
    reviews: DataFrame,
    confidence_threshold: float = HIGH_CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Return detection, review and error counts and the estimated `accuracy` per camera.

    Low-confidence reads are reviewed more often, so the estimate is stratified by high and low
    confidence, with each stratum weighted by its detection count. Accuracy is null if either
    stratum has detections but no reviews.
    """

    def is_high_confidence(confidence: Column) -> Column:
        return coalesce(confidence >= confidence_threshold, lit(False)).alias("sure")

    detected = detections(frames, "plate_confidence").select(
        "source", is_high_confidence(col("plate_confidence"))
    )
    reviewed = reviews.filter("true_text IS NOT NULL").select(
        "source",
        is_high_confidence(attribute("plate_confidence")),
        expr("plate.text <=> true_text AS is_correct"),
        expr("levenshtein(coalesce(plate.text, ''), true_text) AS edits"),
    )
    strata = (
        union_all([detected, reviewed])
        .groupBy("source", "sure")
        .agg(
            expr("count_if(is_correct IS NULL) AS detections"),
            expr("count(is_correct) AS reviews"),
            expr("count_if(is_correct) AS correct"),
            expr("coalesce(sum(edits), 0) AS character_errors"),
        )
    )
    weighted_accuracy = expr(
        "try_divide(sum(detections * try_divide(correct, reviews)), sum(detections))"
    )
    return strata.groupBy("source").agg(
        *[F.sum(name).alias(name) for name in strata.drop("source", "sure").columns],
        when(expr("bool_and(detections = 0 OR reviews > 0)"), weighted_accuracy).alias(
            "accuracy"
        ),
    )


def character_confusions(reviews: DataFrame) -> DataFrame:
    """Count the recognizer's character substitutions, deletions and insertions.

    A read of the wrong length is aligned with the ground truth using the single gap that minimizes
    mismatches. An empty string marks the missing side of a deletion or insertion, and a null read
    counts as all deletions. `rate` is relative to the occurrences of the true character.
    """

    def split_characters(column: str) -> Column:
        return regexp_extract_all(coalesce(column, lit("")), lit("(?s)."), 0)

    char_arrays = reviews.filter("true_text IS NOT NULL").select(
        split_characters("true_text").alias("truth"),
        split_characters("plate.text").alias("read"),
    )
    pair_counts = (
        char_arrays.select(inline(_align_characters(col("truth"), col("read"))))
        .groupBy("true_character", "read_character")
        .agg(count("*").alias("confusions"))
    )
    # Window partition size is bounded by the alphabet size.
    occurrences = F.sum("confusions").over(Window.partitionBy("true_character"))
    return (
        pair_counts.withColumn("occurrences", occurrences)
        .withColumn("rate", expr("confusions / occurrences"))
        .filter("true_character != read_character")
    )


def _align_characters(true_chars: Column, read_chars: Column) -> Column:
    """Zip two character arrays, padding the shorter at the first position with fewest mismatches."""
    min_len, max_len = (
        func(size(true_chars), size(read_chars)) for func in (least, greatest)
    )

    def align_with_gap(gap_pos: Column) -> Column:
        def pad(chars: Column) -> Column:
            gap = array_repeat(lit(""), max_len - size(chars))
            return concat(
                F.slice(chars, 1, gap_pos), gap, F.slice(chars, gap_pos + 1, max_len)
            )

        padded = pad(true_chars).alias("true_character"), pad(read_chars).alias(
            "read_character"
        )
        return arrays_zip(*padded)

    def score_alignment(gap_pos: Column) -> Column:
        mismatches = F.filter(
            align_with_gap(gap_pos),
            lambda pair: pair.true_character != pair.read_character,
        )
        return array(size(mismatches), gap_pos)

    gap_positions = sequence(lit(0), when(min_len < max_len, min_len).otherwise(0))
    return let(array_min(transform(gap_positions, score_alignment))[1], align_with_gap)
