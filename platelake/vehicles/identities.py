"""Entity resolution: assign every detection to a physical vehicle.

Plate text is the primary identifier. Three steps handle missing, misread and cloned plates:

1. Within a track of overlapping boxes, missing and near-matching reads get the top-voted plate.
2. A rare plate is merged into a much more frequent one that is one edit away, if their appearances
   are compatible.
3. A plate with clearly different appearances is split by appearance, at a lower threshold if it
   also makes impossible moves. A plate with repeated impossible moves is flagged as cloned even if
   its vehicles look alike.

Every step is an aggregation or an equi-join, avoiding all-pairs comparison of detections or plates.
"""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    lower,
    mode,
    struct,
    trim,
    when,
    xxhash64,
)

from platelake.functions.text import normalize_plate, within_edit_distance
from platelake.functions.times import MINUTE, time_bucket
from platelake.operators.detections import DETECTION_KEY, detections
from platelake.operators.joins import join_null_safe
from platelake.operators.spelling import with_blocking_keys
from platelake.runtime import materialize, materialize_result
from platelake.vehicles.movement import find_impossible_moves
from platelake.vehicles.profiles import APPEARANCE_COLUMNS
from platelake.vehicles.tracks import (
    CAR_BOX_COLUMNS,
    CELL_KEY,
    assign_cell_tracks,
    with_cell,
)

# Reads in the same track within this edit distance are treated as the same plate.
_MAX_TRACK_EDIT_DISTANCE = 2
# A plate's detections at one camera within a time bucket of this length form a single passage.
_PASSAGE_SECONDS = 10 * MINUTE
# A plate can only be corrected to one with at least this many times as many passages.
_MIN_PASSAGE_RATIO = 3
# A plate is considered low-confidence if none of its reads reach this threshold.
_HIGH_CONFIDENCE_THRESHOLD = 85
# An additional appearance counts as a separate vehicle if it has this many passages (one fewer if
# the plate makes impossible moves) and a large enough share of the plate's passages to rule out
# recognition errors.
_MIN_CLONE_PASSAGES = 3
_MIN_CLONE_SHARE = 0.1
# A single misread or clock error causes two impossible moves. Flagging a clone on moves alone
# requires at least this many, and at least `_MIN_CLONE_SHARE` of the plate's passage count.
_MIN_CLONE_MOVES = 5

_PASSAGE_KEY = ["plate", "source", "slot"]
_VALUE_COLUMNS = [
    "plate_text",
    "plate_confidence",
    *APPEARANCE_COLUMNS,
    *CAR_BOX_COLUMNS,
]


def resolve_vehicle_identities(frames: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return one row per detection, with its `vehicle_id` and that vehicle's `resolved_plate`.

    `evidence` records how the plate was resolved: 'own_text', 'track', 'similar_plate', or 'none'
    if it was never read. `copied_plate` flags cloned plates, which several vehicles share. IDs are
    deterministic for a given input.
    """
    reads = materialize_result(lambda: _resolve_plates_within_tracks(frames))
    passages = materialize_result(
        lambda: _correct_misread_plates(materialize(_aggregate_passages(reads)))
    )
    identified = _identify_by_plate(reads, _split_cloned_plates(passages, cameras))
    return identified.unionByName(_identify_by_track(reads))


def _identify_by_plate(reads: DataFrame, overrides: DataFrame) -> DataFrame:
    """Assign vehicle IDs to reads that have a plate, applying any per-passage `overrides`."""
    resolved_plate = col("resolved_plate")
    evidence = (
        when(resolved_plate == normalize_plate("plate_text"), "own_text")
        .when(resolved_plate == col("plate"), "track")
        .otherwise("similar_plate")
    )
    joined = join_null_safe(
        reads.filter("plate IS NOT NULL"), overrides, _PASSAGE_KEY, "left"
    )
    return joined.withColumn(
        "resolved_plate", coalesce(resolved_plate, "plate")
    ).select(
        *DETECTION_KEY,
        "event_time",
        "plate_text",
        expr("md5(to_json(struct(resolved_plate, copy))) AS vehicle_id"),
        "resolved_plate",
        evidence.alias("evidence"),
        expr("coalesce(copied_plate, false) AS copied_plate"),
    )


def _identify_by_track(reads: DataFrame) -> DataFrame:
    """Assign vehicle IDs to reads without a plate by hashing their track's minimum read key."""
    tracks = reads.filter("track IS NOT NULL").groupBy("track")
    track_starts = tracks.agg(F.min("read").alias("track_start"))
    return join_null_safe(
        reads.filter("plate IS NULL"), track_starts, ["track"]
    ).selectExpr(
        *DETECTION_KEY,
        "event_time",
        "plate_text",
        "md5(track_start) AS vehicle_id",
        "string(NULL) AS resolved_plate",
        "'none' AS evidence",
        "false AS copied_plate",
    )


def _resolve_plates_within_tracks(frames: DataFrame) -> DataFrame:
    """Return detections with a `plate` resolved by voting within each track.

    A missing plate is filled only if the track's top plate has at least half of the votes.

    Only tracks with unresolved plates need an ID, so `track` and the `read` key used to derive it
    are set only for their detections. A detection without a box or timestamp forms its own track.
    """
    detections_with_cell = with_cell(detections(frames, *_VALUE_COLUMNS))
    reads = detections_with_cell.select(
        *dict.fromkeys([*DETECTION_KEY, *CELL_KEY]),
        "event_time",
        "plate_text",
        "plate_confidence",
        *[lower(trim(name)).alias(name) for name in APPEARANCE_COLUMNS],
        xxhash64(*_VALUE_COLUMNS).alias("digest"),
    )
    normalized_plate = normalize_plate("plate_text")
    use_track_plate = coalesce(
        within_edit_distance(normalized_plate, "leader", _MAX_TRACK_EDIT_DISTANCE),
        "is_clear",
    )
    read_key = concat_ws("/", *DETECTION_KEY, "digest")
    return (
        join_null_safe(reads, _find_ambiguous_cells(frames), CELL_KEY, "left")
        .withColumn(
            "plate", when(use_track_plate, col("leader")).otherwise(normalized_plate)
        )
        .withColumn(
            "read", when(expr("coalesce(leaves_unread, plate IS NULL)"), read_key)
        )
        .withColumn("track", expr("if(leaves_unread, string(track), read)"))
        .withColumn("slot", time_bucket("event_time", _PASSAGE_SECONDS))
        .drop("cell", "second", "digest", "leader", "is_clear", "leaves_unread")
    )


def _find_ambiguous_cells(frames: DataFrame) -> DataFrame:
    """Return the cells and vote result of each `track` with missing or conflicting plates."""
    boxes = with_cell(detections(frames, *CAR_BOX_COLUMNS))
    tracks = materialize_result(
        lambda: assign_cell_tracks(boxes).select(*CELL_KEY, "track")
    )
    reads = with_cell(
        detections(frames, "plate_text", "plate_confidence", *CAR_BOX_COLUMNS)
    )
    plate_votes = reads.filter("cell IS NOT NULL").select(
        *CELL_KEY, normalize_plate("plate_text").alias("own_plate"), "plate_confidence"
    )
    vote_results = (
        join_null_safe(plate_votes, tracks, CELL_KEY)
        .groupBy("track", "own_plate")
        .agg(
            count("own_plate").alias("votes"),
            F.max("plate_confidence").alias("confidence"),
        )
        .groupBy("track")
        .agg(
            expr("max(struct(votes, confidence, own_plate)).own_plate AS leader"),
            expr("max(votes) * 2 >= sum(votes) AS is_clear"),
            expr("max(votes) < sum(votes) AS is_disputed"),
            expr("min(votes) = 0 AS has_unread"),
        )
    )
    has_unresolved_sql = (
        "has_unread AND (leader IS NULL OR NOT is_clear) AS leaves_unread"
    )
    ambiguous_tracks = vote_results.filter("is_disputed OR has_unread")
    return join_null_safe(tracks, ambiguous_tracks, ["track"]).selectExpr(
        *CELL_KEY, "track", "leader", "is_clear", has_unresolved_sql
    )


def _aggregate_passages(reads: DataFrame) -> DataFrame:
    """Return one row per passage, with its earliest event time and modal appearance (`look`)."""
    appearance = struct(
        *[mode(name, deterministic=True).alias(name) for name in APPEARANCE_COLUMNS]
    )
    return (
        reads.filter("plate IS NOT NULL")
        .groupBy(*_PASSAGE_KEY)
        .agg(
            F.min("event_time").alias("event_time"),
            F.max("plate_confidence").alias("confidence"),
            appearance.alias("look"),
        )
    )


def _correct_misread_plates(passages: DataFrame) -> DataFrame:
    """Add `resolved_plate`: a much more frequent plate one edit away, or else the plate itself.

    A correction requires at least two matching appearance attributes. For a low-confidence plate,
    having at most one mismatch is enough.
    """
    plate_stats = materialize(
        passages.groupBy("plate", "look")
        .agg(count("*").alias("passages"), F.max("confidence").alias("confidence"))
        .groupBy("plate")
        .agg(
            F.sum("passages").alias("passages"),
            expr("max(struct(passages, look)).look AS look"),
            expr(
                f"coalesce(max(confidence) < {_HIGH_CONFIDENCE_THRESHOLD}, true) AS in_doubt"
            ),
        )
    )
    top_candidates = (
        with_blocking_keys(
            plate_stats.filter(f"passages >= {_MIN_PASSAGE_RATIO}"), "plate"
        )
        # Alphabet size bounds the plates per pattern, so the aggregation and join can share a shuffle.
        .repartition("pattern")
        .groupBy("pattern", "look")
        .agg(expr("max(struct(passages, plate, look)) AS known"))
        .drop("look")
    )
    match_count_sql, mismatch_count_sql = (
        " + ".join(
            f"if(look.{name} {comparison} known.look.{name}, 1, 0)"
            for name in APPEARANCE_COLUMNS
        )
        for comparison in ("=", "!=")
    )
    corrections = (
        with_blocking_keys(plate_stats, "plate")
        .join(top_candidates.hint("merge"), "pattern")
        .filter(f"known.passages >= {_MIN_PASSAGE_RATIO} * passages")
        .filter(f"{match_count_sql} >= 2 OR (in_doubt AND {mismatch_count_sql} < 2)")
        .filter(within_edit_distance("plate", "known.plate"))
        .groupBy("plate")
        .agg(
            expr(
                f"max(struct({match_count_sql} >= 2, known)).known.plate AS resolved_plate"
            )
        )
    )
    corrected = join_null_safe(
        passages, _resolve_correction_chains(corrections), ["plate"], "left"
    )
    return corrected.withColumn("resolved_plate", coalesce("resolved_plate", "plate"))


def _resolve_correction_chains(corrections: DataFrame) -> DataFrame:
    """Resolve each correction to its final plate by pointer jumping, halving the chains each pass.

    Each hop leads to a plate with several times as many passages, so chains are short and acyclic.
    """
    while True:
        corrections = materialize(corrections)
        next_hops = corrections.selectExpr(
            "plate AS resolved_plate", "resolved_plate AS further"
        )
        chained = corrections.join(next_hops, "resolved_plate", "left")
        if chained.filter("further IS NOT NULL").isEmpty():
            return corrections
        corrections = chained.selectExpr(
            "plate", "nvl(further, resolved_plate) AS resolved_plate"
        )


def _split_cloned_plates(passages: DataFrame, cameras: DataFrame) -> DataFrame:
    """Return the passages whose plate was corrected or flagged as cloned (`copied_plate`).

    `copy` holds the appearance of a clone vehicle and is null for the plate's primary vehicle.
    """
    plate_sightings = passages.selectExpr(
        "resolved_plate AS plate_text", "source", "event_time"
    ).dropna()
    moves_by_plate = find_impossible_moves(plate_sightings, cameras).groupBy(
        col("plate_text").alias("resolved_plate")
    )
    impossible_move_counts = materialize(
        moves_by_plate.agg(count("*").alias("moves"), lit(1).alias("allowance"))
    )
    appearances = materialize(_assign_dominant_appearances(passages))
    clones = materialize(_find_clone_vehicles(appearances, impossible_move_counts))
    flagged_by_moves = impossible_move_counts.join(
        passages.groupBy("resolved_plate").count(), "resolved_plate"
    ).filter(f"moves >= greatest({_MIN_CLONE_MOVES}, {_MIN_CLONE_SHARE} * count)")
    flagged_plates = clones.select("resolved_plate").union(
        flagged_by_moves.select("resolved_plate")
    )
    cloned_plates = flagged_plates.distinct().withColumn("copied_plate", lit(True))
    passages_with_flag = join_null_safe(
        passages, cloned_plates, ["resolved_plate"], "left"
    )
    overrides = passages_with_flag.filter("copied_plate OR resolved_plate != plate")
    return join_null_safe(overrides, clones, ["resolved_plate", "look"], "left").select(
        *_PASSAGE_KEY, "resolved_plate", "copy", "copied_plate"
    )


def _assign_dominant_appearances(passages: DataFrame) -> DataFrame:
    """Return each plate's appearances with their passage `count` and dominant appearance (`copy`).

    The dominant appearance is the plate's most frequent one that shares at least two attributes.
    """
    attribute_pair_keys = [
        expr(f"'{first}/{second}/' || look.{first} || '/' || look.{second}")
        for first, second in combinations(APPEARANCE_COLUMNS, 2)
    ]
    appearance_counts = passages.groupBy("resolved_plate", "look").count()
    # The recognizer's label set bounds the appearances per plate, so one task can compare them.
    by_plate = appearance_counts.repartition("resolved_plate")
    keyed = by_plate.withColumn(
        "parts", explode(array_compact(array(*attribute_pair_keys)))
    )
    pair_window = Window.partitionBy("resolved_plate", "parts")
    return (
        keyed.withColumn("leader", F.max(struct("count", "look")).over(pair_window))
        .groupBy(*appearance_counts.columns)
        .agg(expr("max(leader).look AS copy"))
    )


def _find_clone_vehicles(
    appearances: DataFrame, impossible_move_counts: DataFrame
) -> DataFrame:
    """Return the `appearances` whose `copy` qualifies as a vehicle other than the plate's primary."""
    vehicle_key = ["resolved_plate", "copy"]
    candidates = appearances.groupBy(*vehicle_key).agg(
        F.sum("count").alias("passages"),
        expr("bool_or(look <=> copy) AS follows_itself"),
    )
    plate_stats = candidates.groupBy("resolved_plate").agg(
        F.sum("passages").alias("all_passages"),
        expr("max(struct(passages, copy)).copy AS main"),
    )
    stats_with_moves = plate_stats.join(
        impossible_move_counts, "resolved_plate", "left"
    )
    candidate_stats = join_null_safe(candidates, stats_with_moves, ["resolved_plate"])
    mismatch_count_sql = " + ".join(
        f"if(copy.{name} != main.{name}, 1, 0)" for name in APPEARANCE_COLUMNS
    )
    clones = (
        candidate_stats.filter(f"follows_itself AND {mismatch_count_sql} >= 2")
        .filter(f"passages + coalesce(allowance, 0) >= {_MIN_CLONE_PASSAGES}")
        .filter(f"passages >= {_MIN_CLONE_SHARE} * all_passages")
    )
    return join_null_safe(
        appearances, clones.select(*vehicle_key), vehicle_key, "left_semi"
    ).drop("count")
