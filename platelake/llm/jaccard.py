"""Exact Jaccard self-join and near-duplicate clustering using parity sketches of word shingles.

Two similar sets differ in at most d shingles, so their sketches differ in at most d blocks. By the
pigeonhole principle, they share at least one of any d + 1 blocks. Steps 1 and 2 rely on this:

1. Prefilter singletons. A text with more than d unique blocks cannot have a match. One aggregation
   finds these texts, which make up most of a corpus.
2. Generate candidates by prefix filtering. Each remaining distinct text is joined on its d + 1
   rarest blocks, so boilerplate rarely produces candidates. Blocks with the same pivot (minimum
   node ID) form a neighbourhood, and every similar pair falls in at least one neighbourhood.
3. Verify neighbourhoods in tiles of bounded size. A tile emits only edges that merge components,
   so the number of comparisons is roughly linear in the size of a near-duplicate cluster.
4. If a neighbourhood spans several tiles, compare the nodes outside its largest component with all
   other members, so that no connection is missed.

`similar_pairs` returns the individual pairs from the same neighbourhoods. All results are exact
unless two 64-bit shingle hashes collide.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from platelake.llm import parity
from platelake.llm.batches import (
    lengths_to_offsets,
    limit_arrow_batch_size,
    make_text_udf,
)
from platelake.llm.columns import pack_into_struct, text_or_empty, with_fields
from platelake.llm.parity import BAND_MASK, SimilarityConfig
from platelake.operators.components import connected_components
from platelake.operators.joins import broadcast_if_small, join_null_safe
from platelake.runtime import materialize, materialize_result, materialized

TILE_TEXTS = 256
TILE_BYTES = 4 * 2**20

# Ratio of total blocks to blocks that may differ. Higher values give fewer candidates but more rows.
_PREFILTER_BLOCK_FACTOR = 1.25
_JOIN_BLOCK_FACTOR = 2.0


class SimilarPairs(NamedTuple):
    """Similar pairs of distinct texts, and the mapping from input rows to texts.

    A text is identified by its `digest`, the SHA-256 of its UTF-8 bytes, and represented by its
    minimum key. `pairs` has one row per pair, lower key first: `doc_id`, `digest`, `partner_id`,
    `partner_digest` and `similarity`. `members` has the `doc_id` and `digest` of every input row.
    """

    pairs: DataFrame
    members: DataFrame


class _ClusteringResult(NamedTuple):
    """Input rows split into singletons, blank rows and candidates, plus the candidates' clusters.

    `loners` has the `id` and `n_shingles` of rows proven to have no match. `wordless` holds the
    blank rows and `suspects` the candidates. `classes` has each candidate text's `digest`,
    `n_shingles` and `leader`: the `id` and `digest` of the first row in its component.
    """

    loners: DataFrame
    wordless: DataFrame
    suspects: DataFrame
    classes: DataFrame


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` for each row of `docs`.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than the
    shingle width forms one shingle. `component_id` is the minimum key in the row's connected
    component. Null and blank texts have no shingles and match nothing. Rows with duplicate or null
    keys are matched by text as usual; `component_id` is null only if every key in the component is
    null. Other columns are not read, and empty input returns no rows.
    """
    rows = docs.select(col(key).alias("id"), text_or_empty(text).alias("text"))
    with limit_arrow_batch_size(docs.sparkSession):
        clustering = _cluster_rows(rows, col("text"), similarity)
    singletons = clustering.loners.unionByName(
        clustering.wordless.selectExpr("id", "0L AS n_shingles")
    )
    clustered = clustering.suspects.join(clustering.classes, "digest")
    return singletons.selectExpr(
        "id AS doc_id", "n_shingles", "id AS component_id"
    ).unionByName(
        clustered.selectExpr("id AS doc_id", "n_shingles", "leader.id AS component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the row with the minimum key, unchanged, from each `cluster_near_duplicates` cluster.

    Null keys sort last, and ties on both key and text are broken arbitrarily. All rows with null or
    blank text are kept.
    """
    rows = pack_into_struct(docs, id=col(key))
    with limit_arrow_batch_size(docs.sparkSession):
        clustering = _cluster_rows(rows, text_or_empty(col("row")[text]), similarity)
    leaders = clustering.classes.filter("digest = leader.digest").select(
        "digest", "leader.id"
    )
    leader_rows = join_null_safe(
        clustering.suspects, leaders, ["digest", "id"], "left_semi"
    )
    deduplicated = (
        rows.join(_select_ids(clustering.loners), "id", "left_semi")
        .select("row")
        .unionByName(clustering.wordless.select("row"))
        .unionByName(leader_rows.dropDuplicates(["digest"]).select("row"))
    )
    return deduplicated.select("row.*")


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> SimilarPairs:
    """Return every similar pair underlying `cluster_near_duplicates`, with its Jaccard similarity.

    Exact duplicates share a digest and are not paired with each other. Null and blank texts have a
    null digest and no pairs. Null keys sort last, duplicate rows are preserved in `members`, other
    columns are not read, and empty input returns no rows. Cost grows with the number of pairs, so
    prefer `cluster_near_duplicates` when cluster membership is enough.
    """
    rows = docs.select(col(key).alias("id"), text_or_empty(text).alias("text"))
    hashed = rows.withColumn("digest", _text_digest(col("text")))
    with limit_arrow_batch_size(docs.sparkSession), materialized(
        _find_singletons(rows, similarity)
    ) as singletons:
        candidates = hashed.join(_select_ids(singletons), "id", "left_anti").filter(
            "digest IS NOT NULL"
        )
        with materialized(
            _deduplicate_texts(candidates, col("text"), similarity)
        ) as texts:
            pairs = materialize_result(lambda: _score_pairs(texts, similarity))
    return SimilarPairs(pairs, hashed.selectExpr("id AS doc_id", "digest"))


def _cluster_rows(
    rows: DataFrame, text: Column, similarity: SimilarityConfig
) -> _ClusteringResult:
    singletons = materialize(
        _find_singletons(rows.select("id", text.alias("text")), similarity)
    )
    remaining = rows.join(_select_ids(singletons), "id", "left_anti")
    hashed = materialize(remaining.withColumn("digest", _text_digest(text)))
    candidates = hashed.filter("digest IS NOT NULL")

    with materialized(_deduplicate_texts(candidates, text, similarity)) as texts:
        nodes = texts.select("node", "id", "digest", "n_shingles")
        labelled = _with_component(nodes, _find_components(texts, similarity))
        first_row = F.min(struct(isnull("id"), "id", "digest"))
        leaders = labelled.groupBy("component").agg(first_row.alias("leader"))
        with_leaders = join_null_safe(labelled, leaders, ["component"])
        clusters = materialize(with_leaders.select("digest", "n_shingles", "leader"))
    return _ClusteringResult(
        singletons, hashed.filter("digest IS NULL"), candidates, clusters
    )


def _text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the text, or null if it is blank."""
    return when(text.rlike(r"[^\x20\x09-\x0D]"), unhex(sha2(text, 256)))


def _deduplicate_texts(
    rows: DataFrame, text: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Return one row per `digest`, with its minimum `id`, block keys and a `node` ID.

    Node IDs are nondeterministic, so callers must materialize the result.
    """
    distinct_texts = rows.groupBy("digest").agg(
        F.min("id").alias("id"), first(text).alias("text")
    )
    sketched = _with_block_keys(distinct_texts, similarity, _JOIN_BLOCK_FACTOR)
    return sketched.withColumn("node", monotonically_increasing_id())


def _select_ids(rows: DataFrame) -> DataFrame:
    """Select IDs for a semi or anti join, broadcasting them if small to avoid shuffling texts."""
    return broadcast_if_small(rows.select("id"))


def _with_block_keys(
    texts: DataFrame, similarity: SimilarityConfig, surplus: float
) -> DataFrame:
    schema = "n_shingles bigint, keys array<bigint>"
    return with_fields(
        texts,
        make_text_udf(partial(_sketch_texts, similarity, surplus), schema)("text"),
    )


def _sketch_texts(
    similarity: SimilarityConfig, surplus: float, texts: pa.Array
) -> dict[str, object]:
    sets = parity.shingle_sets(texts, similarity.words)
    keys = [
        parity.block_keys(shingles, similarity.percent, surplus) for shingles in sets
    ]
    return {
        "n_shingles": list(map(len, sets)),
        "keys": pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, keys))), np.concatenate(keys)
        ),
    }


def _max_difference(percent: int) -> Column:
    """Return the maximum symmetric difference between a shingle set and a match in its `band`."""
    return expr(
        f"least(n_shingles, shiftleft(1L, band)) * {100 - percent:d} DIV {percent:d}"
    )


def _band() -> Column:
    return col("key").bitwiseAND(BAND_MASK).cast("int").alias("band")


def _find_singletons(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `id` and `n_shingles` of texts with too many unique blocks to match in any band."""
    blocks = _with_block_keys(texts, similarity, _PREFILTER_BLOCK_FACTOR).select(
        "id", "n_shingles", explode("keys").alias("key")
    )
    block_counts = blocks.groupBy("key").agg(
        count("*").alias("holders"),
        F.min("id").alias("id"),
        F.min("n_shingles").alias("n_shingles"),
    )
    unique_counts = (
        block_counts.filter("holders = 1").groupBy("id", "n_shingles", _band()).count()
    )
    pruned_bands = unique_counts.filter(
        col("count") > _max_difference(similarity.percent)
    )
    min_match_size = f"(n_shingles * {similarity.percent:d} + 99) DIV 100"
    n_bands = f"length(bin(n_shingles)) - length(bin({min_match_size})) + 1"
    singletons = (
        pruned_bands.groupBy("id", "n_shingles").count().filter(f"count = {n_bands}")
    )
    # Blocks are counted per ID, so the check is not valid for rows with duplicate IDs.
    unique_ids = texts.groupBy("id").count().filter("count = 1")
    return singletons.join(unique_ids, "id", "left_semi").select("id", "n_shingles")


def _build_neighbourhoods(texts: DataFrame, percent: int) -> DataFrame:
    """Map each `node` to the `pivot` (minimum node ID) of each shared block in its prefix.

    A prefix is a text's rarest blocks. All texts rank blocks in the same order, and only differing
    blocks can precede the first block two similar texts share, so that block is in both prefixes.
    """
    blocks = texts.select("node", "n_shingles", explode("keys").alias("key"))
    block_counts = blocks.groupBy("key").agg(
        count("*").alias("holders"), F.min("node").alias("pivot")
    )
    with materialized(block_counts.filter("holders > 1")) as shared_blocks:
        with_counts = blocks.join(shared_blocks, "key", "left").withColumn(
            "band", _band()
        )
        rarest_first = Window.partitionBy("node", "band").orderBy("holders", "key")
        ranked = with_counts.withColumn("rank", row_number().over(rarest_first))
        prefix_blocks = ranked.filter(col("rank") <= _max_difference(percent) + 1)
        return materialize(prefix_blocks.select("pivot", "node").dropna().distinct())


def _neighbourhood_members(texts: DataFrame, percent: int) -> DataFrame:
    """Return members of neighbourhoods of two or more texts, with the bucket count in `parts`."""
    lengths = texts.select("node", octet_length("text").alias("bytes"))
    members = materialize(_build_neighbourhoods(texts, percent).join(lengths, "node"))
    sizes = members.groupBy("pivot").agg(
        count("*").alias("size"), _num_parts(_tile_load()).alias("parts")
    )
    return materialize(join_null_safe(members, sizes.filter("size > 1"), ["pivot"]))


def _find_components(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `node` and `component` for every text with at least one match."""
    members = _neighbourhood_members(texts, similarity.percent)
    edges = materialize(
        _verify_candidates(_assign_overlapping_tiles(members), texts, similarity)
    )
    components = materialize(connected_components(edges))
    multi_tile_members = materialize(
        _with_component(members.filter("parts > 1"), components)
    )
    if multi_tile_members.isEmpty():
        return components
    extra_edges = materialize(
        _verify_candidates(
            _assign_remaining_tiles(multi_tile_members), texts, similarity
        )
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(edges.unionByName(extra_edges))
    )


def _tile_load() -> Column:
    """Return an aggregate expression for the fractional number of tiles a group needs."""
    return F.sum(greatest(col("bytes") / TILE_BYTES, lit(1 / TILE_TEXTS)))


def _num_parts(load: Column) -> Column:
    return greatest(ceil(load), lit(1))


def _assign_overlapping_tiles(members: DataFrame) -> DataFrame:
    """Assign one tile per small neighbourhood; hash-partition large ones twice so tiles overlap."""
    replicated = members.withColumn(
        "deal", explode(expr("sequence(1, least(parts, 2))"))
    )
    bucket = pmod(xxhash64("node", "pivot", "deal"), col("parts"))
    tile = array("pivot", "deal", bucket)
    return replicated.select("node", col("node").alias("component"), tile.alias("tile"))


def _assign_remaining_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles covering all pairs in a neighbourhood, except within its largest component."""
    loads = members.groupBy("pivot", "component").agg(_tile_load().alias("load"))
    layouts = loads.groupBy("pivot").agg(
        count("*").alias("components"),
        max_by("component", "load").alias("core"),
        _num_parts(F.max("load")).alias("core_parts"),
        _num_parts(F.sum("load") - F.max("load")).alias("outer_parts"),
    )
    in_core = col("component") == col("core")
    n_outer = col("outer_parts")
    n_core = col("core_parts")
    node_hash = xxhash64("node")
    bucket = when(in_core, n_outer + pmod(node_hash, n_core)).otherwise(
        pmod(node_hash, n_outer)
    )
    other_buckets = sequence(
        lit(0), when(in_core, n_outer).otherwise(n_outer + n_core) - 1
    )
    tiles = transform(
        other_buckets,
        lambda other: array("pivot", least(bucket, other), greatest(bucket, other)),
    )
    unresolved = members.join(materialize(layouts.filter("components > 1")), "pivot")
    return unresolved.select("node", "component", explode(tiles).alias("tile"))


def _assign_all_pairs_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles so each pair in a neighbourhood appears exactly once with different `side`s."""
    bucket = pmod(xxhash64("node"), col("parts"))
    other_bucket = col("other")
    replicated = members.withColumn("other", explode(expr("sequence(0L, parts - 1)")))
    side = when(bucket == other_bucket, col("node")).otherwise(bucket)
    tile = array("pivot", least(bucket, other_bucket), greatest(bucket, other_bucket))
    return replicated.select("node", side.alias("side"), tile.alias("tile"))


def _score_pairs(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def score_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("id", "ascending"), ("digest", "ascending")])
        sets = parity.shingle_sets(tile["text"].combine_chunks(), similarity.words)
        edges = parity.find_scored_edges(
            sets, tile["side"].to_numpy(), similarity.percent
        )
        left, right = (
            tile.select(["id", "digest"]).take(edges[endpoint])
            for endpoint in ("one", "other")
        )
        return pa.table(
            [*left.columns, *right.columns, edges["similarity"]], schema.names
        )

    key_type = texts.schema["id"].dataType.simpleString()
    schema = StructType.fromDDL(
        f"doc_id {key_type}, digest binary, partner_id {key_type}, partner_digest binary,"
        " similarity double"
    )
    tiles = broadcast_if_small(
        _assign_all_pairs_tiles(_neighbourhood_members(texts, similarity.percent))
    )
    tiled_texts = tiles.join(texts.select("node", "id", "digest", "text"), "node")
    # Deduplicate, since a pair can appear in several neighbourhoods.
    return tiled_texts.groupBy("tile").applyInArrow(score_tile, schema).distinct()


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (`node`, `neighbour`) between components with a verified match in a tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        sets = parity.shingle_sets(tile["text"].combine_chunks(), similarity.words)
        edges = parity.find_spanning_edges(
            sets, tile["component"].to_numpy(), similarity.percent
        )
        nodes, neighbours = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table({"node": nodes, "neighbour": neighbours})

    tiled_texts = broadcast_if_small(tiles).join(texts.select("node", "text"), "node")
    return tiled_texts.groupBy("tile").applyInArrow(
        verify_tile, "node bigint, neighbour bigint"
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    labelled = nodes.join(components, "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))
