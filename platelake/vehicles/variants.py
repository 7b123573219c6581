"""Cluster misread variants of the same plate text."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lag

from platelake.functions.text import within_edit_distance
from platelake.functions.times import MICROS_PER_SECOND, MINUTE
from platelake.operators.components import connected_components
from platelake.operators.detections import sightings
from platelake.operators.joins import join_null_safe
from platelake.operators.sequences import event_spans
from platelake.operators.spelling import with_edit_patterns, with_affix_hashes
from platelake.runtime import materialize

_SLOT_MICROS = MINUTE * MICROS_PER_SECOND


def plate_variant_clusters(frames: DataFrame, max_seconds: int = 2) -> DataFrame:
    """Return each plate text with the `canonical_text` and `cluster_size` of its cluster.

    Two texts are linked if they are one edit apart and one camera saw both within `max_seconds`.
    A cluster is a connected component of these links, and its most sighted text is canonical.
    """
    sightings_df = sightings(frames)
    count = F.count("*").alias("sightings")
    spans = materialize(
        event_spans(sightings_df, ["source", "plate_text"], max_seconds, count)
    )
    components = connected_components(
        _find_variant_links(spans, max_seconds * MICROS_PER_SECOND)
    )
    texts = (
        spans.groupBy("plate_text")
        .agg(F.sum("sightings").alias("sightings"))
        .join(components.withColumnRenamed("node", "plate_text"), "plate_text", "left")
        .withColumn("component", coalesce("component", "plate_text"))
    )
    clusters = texts.groupBy("component").agg(
        expr("min(struct(-sightings, plate_text)).plate_text AS canonical_text"),
        F.count("*").alias("cluster_size"),
    )
    return join_null_safe(texts, clusters, ["component"]).drop("component")


def _find_variant_links(spans: DataFrame, max_micros: int) -> DataFrame:
    """Return a subset of the links that has the same connected components as the full set.

    Texts that share an edit pattern are one edit apart, so it is enough to order each pattern's
    sightings by time and link each to its predecessor. This avoids enumerating all pairs.
    """
    window = Window.partitionBy("pattern", "source", "slot").orderBy("micros")
    return (
        with_edit_patterns(_find_candidate_endpoints(spans, max_micros), "plate_text")
        .select(
            col("plate_text").alias("node"),
            lag("plate_text").over(window).alias("neighbour"),
            (col("micros") - lag("micros").over(window)).alias("apart"),
        )
        .filter(f"apart <= {max_micros} AND node != neighbour")
        .filter(within_edit_distance("node", "neighbour"))
        .drop("apart")
    )


def _find_candidate_endpoints(spans: DataFrame, max_micros: int) -> DataFrame:
    """Return span endpoints whose text shares an affix with another in the same camera and `slot`.

    Anything close to a sighting inside a span is also close to one of its endpoints. Endpoints near
    the end of a time slot are replicated to the next, so no link is lost at a slot boundary.
    """
    slots = f"sequence(micros DIV {_SLOT_MICROS}, (micros + {max_micros}) DIV {_SLOT_MICROS})"
    endpoints = spans.selectExpr(
        "source",
        "plate_text",
        "explode(array_distinct(array(unix_micros(start), unix_micros(end)))) AS micros",
    ).withColumn("slot", explode(expr(slots)))
    affix_window = Window.partitionBy("text_end", "source", "slot")
    shares_affix = F.min("plate_text").over(affix_window) != F.max("plate_text").over(
        affix_window
    )
    flagged = with_affix_hashes(endpoints, "plate_text").withColumn(
        "has_lookalike", shares_affix
    )
    return flagged.filter("has_lookalike").select(*endpoints.columns)
