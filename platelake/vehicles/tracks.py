"""Track vehicles across successive frames by bounding-box overlap.

Two observations from one camera are linked if they are at most a second apart and their boxes have
an intersection over union (IoU) of at least 0.5. A track is a connected component of these links.

A parked vehicle or a crowded frame would produce too many pairs per camera and second to compare.
Observations are therefore bucketed by time and box edges into cells small enough that all members
of a cell are linked. Geometry bounds the number of neighbours per cell, and one link is enough to
connect two cells. Members are compared only when the cell summaries are inconclusive, and dense
cells are bisected until their parts are resolved or small enough to compare pairwise.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    log2,
    monotonically_increasing_id,
    sequence,
    struct,
    unix_seconds,
    when,
)

from platelake.functions.evaluation import with_pushdown_barrier
from platelake.functions.geometry import Box
from platelake.functions.times import MICROS_PER_SECOND
from platelake.operators.components import connected_components
from platelake.operators.detections import detections
from platelake.operators.joins import broadcast_if_small, join_null_safe
from platelake.runtime import materialize, union_all

CAR_BOX_COLUMNS = tuple(f"car_{edge}" for edge in Box._fields)
CELL_KEY = ("cell", "source", "second")
_PERIOD_KEY = ["t", "source"]
_TILE_KEY = [*_PERIOD_KEY, "grid", "x", "y"]
_COORDINATE_COLUMNS = ["micros", *Box._fields]
_EDGE_COLUMNS = ["node", "neighbour"]

# Edges within an eighth of the box's size guarantee an IoU of at least (7/9)**2.
_STEPS_PER_SIZE = 8
# Length in seconds of the periods used to bucket the neighbour search.
_TILE_SECONDS = 4
# Periods with more cells than this for one camera are split by image tile to limit skew.
_CROWDED_CELLS = 500
_CROWDED_TILE_SIZES = 0.5
# Two cells are compared member by member only if that takes at most this many comparisons.
_MAX_COMPARISONS = 1_024
# Keeps floating-point error from excluding a pair that lies exactly on a bound.
_TOLERANCE_FACTOR = 1.001


def track_vehicles(frames: DataFrame) -> DataFrame:
    """Return one row per track: camera, first observation, end time and observation count."""
    tracks = (
        assign_cell_tracks(with_cell(detections(frames, *CAR_BOX_COLUMNS)))
        .groupBy("track", "source")
        .agg(
            F.min("first").alias("first"),
            F.max("last.micros").alias("last_micros"),
            F.sum("observations").alias("observations"),
        )
    )
    return tracks.selectExpr(
        "source",
        "timestamp_micros(first.micros) AS start_time",
        *[f"first.`{edge}` AS start_{edge}" for edge in Box._fields],
        "timestamp_micros(last_micros) AS end_time",
        "observations",
    )


def _floor_power_of_two(size: Column) -> Column:
    """Round `size` down to a power of two."""
    return F.pow(2, floor(log2(size)))


def with_cell(found: DataFrame) -> DataFrame:
    """Add the `CELL_KEY` columns to detections that have `CAR_BOX_COLUMNS`.

    `cell` is null if the timestamp or the box is missing.
    """
    box = Box.named("car_")
    scaled = found.withColumns(
        {
            "second": unix_seconds("event_time"),
            "x_scale": _floor_power_of_two(box.width),
            "y_scale": _floor_power_of_two(box.height),
        }
    )
    edge_buckets = [
        f"floor({edge} / {scale} * {_STEPS_PER_SIZE})"
        for edge, scale in zip(CAR_BOX_COLUMNS, ["x_scale", "y_scale"] * 2)
    ]
    cell = expr(
        f"xxhash64(source, second, x_scale, y_scale, {', '.join(edge_buckets)})"
    )
    is_observation = expr(
        "second IS NOT NULL AND x_scale IS NOT NULL AND y_scale IS NOT NULL"
    )
    bucketed = scaled.withColumn(
        "cell", with_pushdown_barrier(when(is_observation, cell))
    )
    return bucketed.drop("x_scale", "y_scale")


def assign_cell_tracks(bucketed: DataFrame) -> DataFrame:
    """Return each cell's `track`, `observations`, `first` and `last` from `with_cell` output."""
    edge_exprs = [f"car_{edge} AS `{edge}`" for edge in Box._fields]
    projected = bucketed.selectExpr(
        *CELL_KEY, "unix_micros(event_time) AS micros", *edge_exprs
    )
    observations = materialize(projected.filter("cell IS NOT NULL").distinct())
    cells = _summarize_cells(observations)
    components = connected_components(_find_cell_links(cells, observations))
    return cells.join(components, "node", "left").selectExpr(
        *CELL_KEY, "coalesce(component, node) AS track", "observations", "first", "last"
    )


def _summarize_cells(observations: DataFrame) -> DataFrame:
    cells = observations.groupBy(*CELL_KEY).agg(*_bounds_aggregates())
    return materialize(cells.withColumn("node", monotonically_increasing_id()))


def _bounds_aggregates() -> list[Column]:
    """Return aggregates for the temporal and spatial bounds of a group of observations."""
    box = Box.named("")
    observation = struct(*_COORDINATE_COLUMNS)
    hull = Box(F.min(box.left), F.min(box.top), F.max(box.right), F.max(box.bottom))
    return [
        count("*").alias("observations"),
        F.min(observation).alias("first"),
        F.max(observation).alias("last"),
        hull.as_struct().alias("hull"),
        F.min(box.area).alias("least_area"),
    ]


def _may_be_linked() -> Column:
    """Check whether the summaries `one` and `other` allow a link between their members."""
    gap = "greatest(other.first.micros - one.last.micros, one.first.micros - other.last.micros)"
    max_overlap = Box.named("one.hull.").shared_area(Box.named("other.hull."))
    may_overlap = max_overlap * (3 * _TOLERANCE_FACTOR) >= expr(
        "one.least_area + other.least_area"
    )
    return expr(f"{gap} <= {MICROS_PER_SECOND}") & may_overlap


def _are_linked(left_col: str, right_col: str) -> Column:
    """Check whether the observations in two struct columns are linked."""
    left_box = Box.named(f"{left_col}.")
    right_box = Box.named(f"{right_col}.")
    intersection = left_box.shared_area(right_box)
    within_second = expr(
        f"abs({left_col}.micros - {right_col}.micros) <= {MICROS_PER_SECOND}"
    )
    return within_second & (
        intersection * 2 >= left_box.area + right_box.area - intersection
    )


def _tried(pairs: DataFrame) -> DataFrame:
    """Replace the summaries `one` and `other` with a `linked` flag for one likely member pair.

    Compares the last member of the earlier group with the first of the later one, which resolves
    nearly all pairs. `comparisons` is the number of comparisons an exhaustive check would need.
    """
    in_order = "one.first.micros <= other.first.micros"
    endpoints = pairs.selectExpr(
        "* EXCEPT (one, other)",
        "one.observations * other.observations AS comparisons",
        f"if({in_order}, one.last, other.last) AS earlier",
        f"if({in_order}, other.first, one.first) AS later",
    )
    checked = endpoints.withColumn("linked", _are_linked("earlier", "later"))
    return materialize(checked.drop("earlier", "later"))


def _find_cell_links(cells: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the pairs of cells that have linked members."""
    candidates = _find_candidate_pairs(cells)
    pairs = _tried(
        candidates.selectExpr("one.node", "other.node AS neighbour", "one", "other")
    )
    unresolved = pairs.filter("comparisons > 1 AND NOT linked")
    nodes = unresolved.selectExpr("explode(array(node, neighbour)) AS node")
    cell_keys = materialize(
        cells.join(nodes, "node", "left_semi").select(*CELL_KEY, "node")
    )
    members = observations.join(cell_keys, list(CELL_KEY)).withColumn(
        "part", expr("string(node)")
    )
    part_pairs = unresolved.selectExpr(
        "*", "string(node) AS one_part", "string(neighbour) AS other_part"
    )
    resolved_links = _resolve_candidate_pairs(
        part_pairs, members.select("part", *_COORDINATE_COLUMNS)
    )
    return union_all([pairs.filter("linked").select(*_EDGE_COLUMNS), *resolved_links])


def _resolve_candidate_pairs(
    pairs: DataFrame, members: DataFrame
) -> Iterator[DataFrame]:
    """Yield the cell links found among unresolved pairs of cell parts."""
    while True:
        is_small = col("comparisons") <= _MAX_COMPARISONS
        sides = members.select("part", struct(*_COORDINATE_COLUMNS).alias("side"))
        member_pairs = _join_pair_sides(pairs.filter(is_small), sides)
        yield member_pairs.filter(_are_linked("one", "other")).select(*_EDGE_COLUMNS)
        if (dense_pairs := pairs.filter(~is_small)).isEmpty():
            return

        parts = dense_pairs.selectExpr(
            "explode(array(one_part, other_part)) AS part"
        ).distinct()
        members = materialize(_bisect_members(members.join(parts, "part", "left_semi")))
        summaries = members.groupBy("part", "half").agg(
            struct("half", *_bounds_aggregates()).alias("side")
        )
        refined = _join_pair_sides(
            dense_pairs, materialize(summaries.drop("half"))
        ).filter(_may_be_linked())
        part_exprs = ["one.half AS one_part", "other.half AS other_part"]
        checked = _tried(
            refined.selectExpr(*_EDGE_COLUMNS, *part_exprs, "one", "other")
        )
        yield (links := checked.filter("linked").select(*_EDGE_COLUMNS).distinct())
        pairs = checked.filter("comparisons > 1").join(
            links, _EDGE_COLUMNS, "left_anti"
        )
        members = members.select(col("half").alias("part"), *_COORDINATE_COLUMNS)


def _join_pair_sides(pairs: DataFrame, sides: DataFrame) -> DataFrame:
    """Join `sides` to both parts of each pair, adding its `side` column as `one` and `other`."""
    for name in ("one", "other"):
        renamed = sides.selectExpr(f"part AS {name}_part", f"side AS {name}")
        pairs = join_null_safe(pairs, renamed, [f"{name}_part"])
    return pairs


def _bisect_members(members: DataFrame) -> DataFrame:
    """Add a `half` key: the member's part plus its side of the midpoint in each coordinate."""
    ranges = members.groupBy("part").agg(
        *[
            array(F.min(name), F.max(name)).alias(f"{name}_range")
            for name in _COORDINATE_COLUMNS
        ]
    )
    side_bits = [
        f"int(`{c}` - {c}_range[0] > {c}_range[1] - `{c}`)" for c in _COORDINATE_COLUMNS
    ]
    half = expr(f"concat(part, '/', {', '.join(side_bits)}) AS half")
    return join_null_safe(members, ranges, ["part"]).select(*members.columns, half)


def _find_candidate_pairs(cells: DataFrame) -> DataFrame:
    """Return each pair of cells, `one` and `other`, whose summaries do not rule out a link.

    Two cells are joined in the period of the later one, so cells in a period's last second are
    replicated to the next. Sparse periods are self-joined in full; both sides reuse one shuffle.

    Crowded periods are split further by tile. Linked boxes differ at most twofold in size, and each
    contains the other's centre. A cell is indexed by the tile of its centre, in a grid for its
    size, and probes the tiles it covers in that grid and the next coarser one.
    """
    first_box = Box.named("first.")
    summary = struct(
        "scale", "node", "observations", "first", "last", "hull", "least_area"
    )
    period_cells = (
        cells.withColumn(
            "scale", _floor_power_of_two(greatest(first_box.width, first_box.height))
        )
        .withColumn("t", explode(sequence(_time_tile(), _time_tile(1))))
        .withColumns({"summary": summary, "at_home": col("t") == _time_tile()})
    )
    skewed_keys = (
        period_cells.groupBy(*_PERIOD_KEY).count().filter(col("count") > _CROWDED_CELLS)
    )
    skewed_keys = broadcast_if_small(materialize(skewed_keys.select(*_PERIOD_KEY)))
    sparse = join_null_safe(period_cells, skewed_keys, _PERIOD_KEY, "left_anti")
    crowded = join_null_safe(period_cells, skewed_keys, _PERIOD_KEY, "left_semi")
    return _join_cells_on_tile(sparse, sparse, _PERIOD_KEY).unionByName(
        _join_cells_on_tile(
            _explode_search_tiles(crowded), _index_cells_by_tile(crowded), _TILE_KEY
        )
    )


def _join_cells_on_tile(
    probes: DataFrame, indexed: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Join cells on `join_keys` and keep pairs that may be linked, with the smaller as `one`."""
    left, right = (
        side.selectExpr(*join_keys, f"summary AS {name}", f"at_home AS {name}_at_home")
        for side, name in ((probes, "one"), (indexed, "other"))
    )
    bounds = _search_bounds(Box.named("one.hull."), col("other.scale"))
    is_candidate = (
        expr("one.node != other.node AND (one_at_home OR other_at_home)")
        & bounds.contains(*Box.named("other.first.").centre)
        & expr("(one.scale, one.node) < (other.scale, other.node)")
        & _may_be_linked()
    )
    # Force a sort-merge join: Spark's size estimate ignores the exploded keys per cell, so it
    # could broadcast far too much data.
    pairs = left.join(right.hint("merge"), join_keys)
    # Without coalesce, each side would get different null checks pushed down, preventing shuffle reuse.
    return pairs.filter(coalesce(is_candidate, lit(False))).select("one", "other")


def _time_tile(offset_seconds: int = 0) -> Column:
    return floor((col("second") + offset_seconds) / _TILE_SECONDS)


def _image_tile(position: Column) -> Column:
    return floor(position / (col("grid") * _CROWDED_TILE_SIZES))


def _search_bounds(hull: Box, scale: Column) -> Box:
    """Return bounds on the first member's centre for any cell of this `scale` linked to `hull`."""
    # An indexed cell represents members whose centres are up to one step from its first member's.
    step = scale * (_TOLERANCE_FACTOR / _STEPS_PER_SIZE)
    return Box(hull.left - step, hull.top - step, hull.right + step, hull.bottom + step)


def _index_cells_by_tile(cells: DataFrame) -> DataFrame:
    """Key each cell by the tile that contains its first member's centre."""
    centre = zip("xy", Box.named("first.").centre)
    gridded = cells.withColumn("grid", col("scale"))
    return gridded.withColumns(
        {axis: _image_tile(position) for axis, position in centre}
    )


def _explode_search_tiles(cells: DataFrame) -> DataFrame:
    """Explode each cell into one row per tile within its search bounds."""
    hull, grid = Box.named("hull."), col("grid")
    bounds = _search_bounds(hull, grid)
    return (
        cells.withColumn("grid", expr("explode(array(scale, scale * 2, scale * 4))"))
        .filter(grid <= greatest(hull.width, hull.height) * (2 * _TOLERANCE_FACTOR))
        .withColumn(
            "x", explode(sequence(_image_tile(bounds.left), _image_tile(bounds.right)))
        )
        .withColumn(
            "y", explode(sequence(_image_tile(bounds.top), _image_tile(bounds.bottom)))
        )
    )
