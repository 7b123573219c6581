"""Vehicle appearance profiles, determined by majority vote."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from platelake.operators.detections import sightings

APPEARANCE_COLUMNS = ("color", "body_style", "make")


def _aggregate_for_attribute(attribute: str, aggregate_sql: str) -> Column:
    return expr(f"{aggregate_sql} FILTER (WHERE attribute = '{attribute}')")


def vehicle_profiles(frames: DataFrame) -> DataFrame:
    """Return each plate's most frequent color, body style and make, with the vote share of each.

    Each sighting contributes one vote per non-null label, and ties go to the label that sorts
    first. The camera is unpivoted as an extra attribute so that all metrics take a single pass.
    """
    votes = (
        sightings(frames, *APPEARANCE_COLUMNS)
        .unpivot("plate_text", ["source", *APPEARANCE_COLUMNS], "attribute", "label")
        .filter("label IS NOT NULL")
        .groupBy("plate_text", "attribute", "label")
        .agg(count("*").alias("votes"))
    )
    return votes.groupBy("plate_text").agg(
        _aggregate_for_attribute("source", "sum(votes)").alias("sightings"),
        _aggregate_for_attribute("source", "count(*)").alias("sources"),
        *[
            _aggregate_for_attribute(name, "min(struct(-votes, label))")["label"].alias(
                name
            )
            for name in APPEARANCE_COLUMNS
        ],
        *[
            (
                _aggregate_for_attribute(name, "max(votes)")
                / _aggregate_for_attribute(name, "sum(votes)")
            ).alias(f"{name}_agreement")
            for name in APPEARANCE_COLUMNS
        ],
    )
