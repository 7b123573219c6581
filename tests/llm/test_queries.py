"""Tests for the report queries, run against the sample corpus."""

import re
import zlib
from importlib.resources import files
from pathlib import Path

import pytest

from platelake.llm import queries
from platelake.llm.corpus import load_documents
from platelake.llm.fingerprints import compare_versions
from platelake.llm.statements import get_query_sql
from tests.comparison import assert_rows, connect
from tests.inspection import get_physical_plan, get_scanned_columns
from tests.llm.test_secret_scan import reference_spans
from tests.llm.texts import collect_sorted, read_parquet_rows

QUERIES_WITH_SQL = sorted(
    Path(path.name).stem for path in files("platelake.llm").joinpath("sql").iterdir()
)


@pytest.fixture(scope="module")
def docs(data_dir):
    return sorted(
        read_parquet_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"]
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    expected = connect(data_dir).sql(get_query_sql(name))
    result_df = getattr(queries, name)(spark, data_dir)
    assert_rows(result_df.select(*expected.columns), expected.fetchall())


def test_identifies_language_of_held_out_documents(spark, data_dir, docs):
    row_doc_pairs = zip(
        collect_sorted(queries.document_languages(spark, data_dir)), docs, strict=True
    )
    held_out = [(row, doc) for row, doc in row_doc_pairs if row["held_out"]]
    assert all(zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1 for _, doc in held_out)
    assert (
        sum(row["lang_pred"] == doc["lang"] for row, doc in held_out)
        >= 0.97 * len(held_out)
        > 0
    )
    assert sum(row["rejected"] for row, _ in held_out) <= 0.02 * len(held_out)


def test_shard_manifest_covers_every_document(spark, data_dir, docs):
    for row, doc in zip(
        collect_sorted(queries.document_shards(spark, data_dir)), docs, strict=True
    ):
        text_bytes = doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        assert row["shard"] in range(8) and row["grown_shard"] in (row["shard"], 8)


def test_all_sequences_except_last_are_full(spark, data_dir, docs):
    pieces = queries.packed_pieces(spark, data_dir)
    sequence_lengths = (
        pieces.groupBy("sequence_id").sum("length").orderBy("sequence_id").collect()
    )
    assert {n_tokens for _, n_tokens in sequence_lengths[:-1]} == {4096}
    assert pieces.where("start = 0").count() == len(docs)


def test_secret_spans_and_counts_match_reference(spark, data_dir, docs):
    for row, doc in zip(
        collect_sorted(queries.document_secrets(spark, data_dir)), docs, strict=True
    ):
        expected = reference_spans(doc["text"])
        assert row["spans"] == ",".join(":".join(map(str, span)) for span in expected)
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(expected)


def test_license_scans_and_fingerprints_avoid_python_udfs_and_shuffles(spark, data_dir):
    comparison_df = compare_versions(load_documents(spark, data_dir), "text", "text")
    for df in queries.document_licenses(spark, data_dir), comparison_df.select(
        "doc_id", "likeness"
    ):
        assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(df))
        assert get_scanned_columns(df) == {"doc_id", "text"}
