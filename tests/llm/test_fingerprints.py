import random

import pytest
import xxhash

from platelake.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_versions,
    fingerprint,
    fingerprint_difference,
    serialize_fingerprint,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    table,
    with_clashing_columns,
)


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def versions(spark, pairs):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    return table(spark, "doc_id bigint, old string, new string", rows)


def hash_paragraphs(text):
    paragraphs = {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(p.encode(), 42), signed=True)
        for p in paragraphs
    }


def assert_exact(row):
    old = hash_paragraphs(row["old"])
    new = hash_paragraphs(row["new"])
    assert row["complete"]
    assert (row["removed"], row["added"]) == (sorted(old - new), sorted(new - old))
    assert row["likeness"] == pytest.approx(
        len(old & new) / len(old | new) if old | new else 1
    )


def test_decodes_exact_paragraph_diff(spark):
    rng = random.Random(0)
    pairs = [
        [
            make_paragraphs(rng.choices(range(size), k=rng.randint(0, 2 * size)))
            for _ in range(2)
        ]
        for size in range(1, 150)
    ]
    diffs = collect_sorted(compare_versions(versions(spark, pairs), "old", "new"))
    for row in diffs:
        assert_exact(row)
    assert {DEFAULT_WIDTH, 4 * DEFAULT_WIDTH} <= {row["width"] for row in diffs}


def test_default_width_suffices_for_long_texts_with_small_diff(spark):
    pairs = [
        (make_paragraphs(range(20_000)), make_paragraphs(range(shift, 20_000 + shift)))
        for shift in (2, 5_000)
    ]
    small_diff, large_diff = collect_sorted(
        compare_versions(versions(spark, pairs), "old", "new")
    )
    assert_exact(small_diff)
    assert_exact(large_diff)
    assert small_diff["width"] == DEFAULT_WIDTH < large_diff["width"]


def test_diffs_stored_fingerprints_without_source_text(spark, folder):
    pairs = [
        (make_paragraphs(range(500)), make_paragraphs(range(1, 500))),
        (make_paragraphs(range(500)), make_paragraphs(range(400, 900))),
    ]
    fingerprint_cols = [fingerprint(name).alias(name) for name in ("old", "new")]
    versions(spark, pairs).select("doc_id", *fingerprint_cols).write.parquet(
        f"{folder}/prints"
    )
    stored_df = spark.read.parquet(f"{folder}/prints")
    small_diff, large_diff = collect_sorted(
        stored_df.withColumn(
            "change", fingerprint_difference(stored_df.old, stored_df.new)
        )
    )
    assert len(small_diff["old"]["cells"]) <= 3 * DEFAULT_WIDTH
    assert set(small_diff["change"]["removed"]) == hash_paragraphs(make_paragraphs([0]))
    assert (large_diff["change"]["complete"], large_diff["change"]["likeness"]) == (
        False,
        None,
    )


def test_rejects_mismatched_fingerprint_widths(spark):
    diff = fingerprint_difference(fingerprint("text", 4), fingerprint("text", 8))
    with pytest.raises(Exception, match="widths differ"):
        documents(spark, ["text"]).select(diff).collect()


def test_equal_paragraph_sets_have_equal_fingerprints(spark):
    docs = documents(spark, ["a\nb", "b\r\n\n a\nb", "a\nc", None, ""])
    result_df = docs.withColumn("print", serialize_fingerprint(fingerprint("text")))
    fingerprints = [row["print"] for row in collect_sorted(result_df)]
    assert (
        fingerprints[0]
        == fingerprints[1]
        != fingerprints[2]
        != fingerprints[3]
        == fingerprints[4]
    )


def test_handles_edge_case_rows(spark):
    pairs = versions(
        spark, [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS] * 2
    )
    for row in collect_sorted(
        compare_versions(with_clashing_columns(pairs, "likeness cells"), "old", "new")
    ):
        assert_exact(row)
        assert row["cells"] == row["_result"] == "mine"
    assert compare_versions(versions(spark, []), "old", "new").isEmpty()
