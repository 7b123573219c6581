"""Fingerprints for computing paragraph-level diffs between document versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of paragraph digests (Eppstein, Goodrich,
Uyeda and Varghese, "What's the difference?", 2011). Each digest is added to one cell in each of
three subtables. Subtracting two tables cancels their shared paragraphs, however many there are.
Decoding ("peeling") recovers a digest from a pure cell, which holds exactly one, then removes it
from the table, which can make further cells pure.

Only non-empty cells are stored, so the cost depends on the number of paragraphs, not the table
width. All operations are built-in expressions on a single row, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_repeat,
    btrim,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    lit,
    pmod,
    raise_error,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from platelake.functions.evaluation import let
from platelake.llm.columns import text_or_empty, with_fields

# Cells per subtable. A table can be decoded if up to about twice this many paragraphs differ.
DEFAULT_WIDTH = 16

_NUM_HASHES = 3
_WIDTH_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 16
_MAX_PEELING_PASSES = 24
_CELL_SCHEMA = "struct<slot: bigint, count: int, digest: bigint, checksum: bigint>"
_PEELING_STATE_SCHEMA = f"""struct<
    cells: array<{_CELL_SCHEMA}>, removed: array<bigint>, added: array<bigint>, progressed: boolean
>"""
_DIFFERENCE_SCHEMA = """struct<
    removed: array<bigint>, added: array<bigint>, likeness: double, width: bigint, complete: boolean
>"""


def paragraphs(text: Column | str) -> Column:
    """Split text into trimmed, non-blank lines. Null text produces an empty array."""
    lines = transform(
        split(text_or_empty(text), "\n"), lambda line: btrim(line, lit(" \t\r"))
    )
    return array_remove(lines, "")


def paragraph_digests(text: Column | str) -> Column:
    """Return the distinct `xxhash64` digests of the text's paragraphs."""
    return array_distinct(
        transform(paragraphs(text), lambda paragraph: xxhash64(paragraph))
    )


def fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Build a struct of `width`, the count of distinct `paragraphs` and up to 3 * `width` `cells`.

    Paragraph order and duplicates do not affect the result. Null text is treated as empty.
    """
    return let(
        paragraph_digests(text),
        lambda digests: _table(digests, _candidate_widths(width)[0]),
    )


def serialize_fingerprint(table: Column) -> Column:
    """Serialize a fingerprint's width, paragraph count and cells as hex for comparison or storage."""

    def serialize_cell(cell: Column) -> Column:
        return concat_ws(
            ".",
            *[F.hex(cell[name]) for name in ("slot", "count", "digest", "checksum")],
        )

    return let(
        table,
        lambda iblt: concat_ws(
            ":",
            F.hex(iblt["width"]),
            F.hex(iblt["paragraphs"]),
            transform(iblt["cells"], serialize_cell),
        ),
    )


def fingerprint_difference(old: Column, new: Column) -> Column:
    """Diff two stored fingerprints of the same width without needing the original text.

    Returns a struct with the sorted digests of the `removed` and `added` paragraphs, `likeness`
    (Jaccard similarity of the paragraph sets, or 1 if both are empty), `width` and `complete`. If
    the diff is too large to decode at this width, `complete` is false, the lists are partial and
    `likeness` is null. Raises an error if the widths differ.
    """
    width = when(
        old["width"] != new["width"], raise_error("the widths differ")
    ).otherwise(old["width"])
    negated_cells = transform(
        new["cells"], lambda cell: cell.withField("count", -cell["count"])
    )

    def build_diff(peeled: Column) -> Column:
        is_complete = size(peeled["cells"]) == 0
        shared_count = old["paragraphs"] - size(peeled["removed"])
        jaccard = try_divide(shared_count, old["paragraphs"] + size(peeled["added"]))
        similarity = when(is_complete, coalesce(jaccard, lit(1.0)))
        changes = sort_array(peeled["removed"]), sort_array(peeled["added"])
        return struct(*changes, similarity, width, is_complete).cast(_DIFFERENCE_SCHEMA)

    return let(
        _peel(_merge_cells(concat(old["cells"], negated_cells)), width), build_diff
    )


def version_difference(
    old: Column | str, new: Column | str, width: int = DEFAULT_WIDTH
) -> Column:
    """Compute `fingerprint_difference` for two texts, retrying with wider tables until complete."""

    def diff_at_width(versions: Column, table_width: Column) -> Column:
        tables = transform(versions, lambda digests: _table(digests, table_width))
        return let(tables, lambda pair: fingerprint_difference(pair[0], pair[1]))

    return let(
        array(paragraph_digests(old), paragraph_digests(new)),
        lambda versions: aggregate(
            _candidate_widths(width),
            lit(None).cast(_DIFFERENCE_SCHEMA),
            lambda diff, table_width: when(diff["complete"], diff).otherwise(
                diff_at_width(versions, table_width)
            ),
        ),
    )


def compare_versions(
    df: DataFrame, old_col: str, new_col: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Diff two text columns and add the `version_difference` fields to each row.

    Existing columns with the same names are replaced. Rows are processed independently, so
    duplicate rows produce duplicate results and empty input produces empty output. Null text is
    treated as empty, and text can be of any length.
    """
    return with_fields(df, version_difference(old_col, new_col, width))


def _candidate_widths(initial_width: int) -> Column:
    if not 0 < initial_width < 2**31:
        raise ValueError(f"the width must be from 1 to 2**31 - 1, not {initial_width}")
    return lit(
        [
            initial_width * _WIDTH_GROWTH_FACTOR**attempt
            for attempt in range(_MAX_ATTEMPTS)
        ]
    ).cast("array<bigint>")


def _table(digests: Column, width: Column) -> Column:
    cells = _merge_cells(_digests_to_cells(digests, 1, width))
    return struct(
        width.alias("width"), size(digests).alias("paragraphs"), cells.alias("cells")
    )


def _make_cell(slot: Column, count: Column, digest: Column, checksum: Column) -> Column:
    return struct(
        slot.alias("slot"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("checksum"),
    )


def _digests_to_cells(digests: Column, count: int, width: Column) -> Column:
    """Expand each digest into one cell per subtable."""

    def hash_to_cells(digest: Column) -> Column:
        buckets = [
            pmod(xxhash64(digest, lit(subtable)), width)
            for subtable in range(_NUM_HASHES)
        ]
        slots = [width * subtable + bucket for subtable, bucket in enumerate(buckets)]
        return array(
            *[_make_cell(slot, lit(count), digest, xxhash64(digest)) for slot in slots]
        )

    return flatten(transform(digests, hash_to_cells))


def _merge_cells(cells: Column) -> Column:
    """Sort and merge cells by slot: sum counts, XOR digests and checksums, and drop empty cells."""

    def add_cell(acc: Column, cell: Column) -> Column:
        return _make_cell(
            cell["slot"],
            acc["count"] + cell["count"],
            acc["digest"].bitwiseXOR(cell["digest"]),
            acc["checksum"].bitwiseXOR(cell["checksum"]),
        )

    def sum_runs(sorted_cells: Column) -> Column:
        def run_end_index(cell: Column, index: Column) -> Column:
            return when(
                ~cell["slot"].eqNullSafe(get(sorted_cells, index + 1)["slot"]),
                index + 1,
            )

        def sum_run(start: Column, end: Column) -> Column:
            empty_cell = struct(*[lit(0)] * 4).cast(_CELL_SCHEMA)
            return aggregate(
                F.slice(sorted_cells, start + 1, end - start), empty_cell, add_cell
            )

        return let(
            array_compact(transform(sorted_cells, run_end_index)),
            lambda run_ends: transform(
                run_ends,
                lambda end, i: sum_run(coalesce(get(run_ends, i - 1), lit(0)), end),
            ),
        )

    return F.filter(
        let(sort_array(cells), sum_runs),
        lambda cell: (cell["count"] != 0)
        | (cell["digest"] != 0)
        | (cell["checksum"] != 0),
    )


def _peel(cells: Column, width: Column) -> Column:
    """Decode the table by peeling pure cells until none remain or the pass limit is reached."""

    def find_pure_digests(state: Column, count: int) -> Column:
        pure_cells = F.filter(
            state["cells"],
            lambda cell: (cell["count"] == count)
            & (cell["checksum"] == xxhash64(cell["digest"])),
        )
        return array_distinct(pure_cells["digest"])

    def peel_digests(state: Column, removed: Column, added: Column) -> Column:
        found_any = size(removed) + size(added) > 0
        unmerged_cells = concat(
            state["cells"],
            _digests_to_cells(removed, -1, width),
            _digests_to_cells(added, 1, width),
        )
        return struct(
            when(found_any, _merge_cells(unmerged_cells))
            .otherwise(state["cells"])
            .alias("cells"),
            concat(state["removed"], removed).alias("removed"),
            concat(state["added"], added).alias("added"),
            found_any.alias("progressed"),
        )

    def peel_once(state: Column, _: Column) -> Column:
        pure_digests = array(find_pure_digests(state, 1), find_pure_digests(state, -1))
        next_state = let(
            pure_digests, lambda pair: peel_digests(state, pair[0], pair[1])
        )
        return when(state["progressed"], next_state).otherwise(state)

    initial_state = struct(cells, array(), array(), lit(True)).cast(
        _PEELING_STATE_SCHEMA
    )
    return aggregate(
        array_repeat(lit(0), _MAX_PEELING_PASSES), initial_state, peel_once
    )
