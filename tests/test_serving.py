import json

import pytest

from platelake.operators import joins
from platelake.operators.filters import json_records, limit_rows
from platelake.serving import answers
from platelake.serving.export import write_json_lines
from platelake.serving.fuzzy import fuzzy_plate_lookup
from platelake.serving.lookup import lookup
from platelake.serving.requests import lookup_usage
from platelake.sources.lake import read_lake, write_lake
from platelake.streaming.watchlist import build_watchlist
from tests.builders import at, lake, requests, table
from tests.comparison import rows
from tests.inspection import get_physical_plan

# The SQL injection strings are synthetic test inputs that verify injection has no effect.
SQL_INJECTION = "x' OR '1'='1"
COLOR_ROWS = [
    (3, 7, "blue", 100.0, at(0)),
    (1, 7, "blue", -0.0, at(0.5)),
    (1, 7, "blue", -0.0, at(0.5)),
    (2, 2**53 + 1, "Blue", None, None),
    (4, None, SQL_INJECTION, 1.5, at(86_400)),
]
ACCEPTED_CASES = [
    ({}, 100, [1, 1, 2, 3, 4]),
    ({}, 5_000, [1, 1, 2, 3, 4]),
    ({}, 10**40, [1, 1, 2, 3, 4]),
    ({}, 0, []),
    ({"NAME": "blue"}, 1, [1]),
    ({"Name": "blue", "frame_id": 7.0}, 100, [1, 1, 3]),
    ({"Name": "blue", "name": "Blue"}, 100, []),
    ({"Name": SQL_INJECTION}, 100, [4]),
    ({"Name": "%"}, 100, []),
    ({"frame_id": 7.5}, 100, []),
    ({"frame_id": 2**53}, 100, []),
    ({"frame_id": 2**53 + 1}, 100, [2]),
    ({"frame_id": 2**70}, 100, []),
    ({"Confidence": 100}, 100, [3]),
    ({"Confidence": 0}, 100, [1, 1]),
    ({"createDateTime": "2024-12-02T10:00:00.5+02:00"}, 100, [1, 1]),
]
REJECTED_CASES = [
    ("car", {}, 100, "table"),
    ("Color", {}, 100, "table"),
    (None, {}, 100, "table"),
    ("color", {"1=1 OR frame_id": 0}, 100, "unknown column"),
    ("color", ["frame_id"], 100, "filters"),
    *[
        ("color", {"frame_id": value}, 100, "fit")
        for value in ("7", True, None, [7], {"a": 7})
    ],
    ("color", {"Name": 7}, 100, "fit"),
    ("color", {"createDateTime": 7}, 100, "fit"),
    *[
        ("color", {}, limit, "limit")
        for limit in (-1, 2.0, True, None, "5; DROP TABLE color")
    ],
]


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("served"))
    write_lake(spark, lake(spark, color=COLOR_ROWS), root)
    return read_lake(spark, root)


def body(table_name, filters, limit):
    return {"table_name": table_name, "filters": filters, "limit": limit}


@pytest.mark.parametrize("filters, limit, ids", ACCEPTED_CASES)
def test_lookup_returns_matching_rows(stored, filters, limit, ids):
    assert rows(lookup(stored, "color", filters, limit), "color_id") == [
        (n,) for n in ids
    ]


@pytest.mark.parametrize("table_name, filters, limit, reason", REJECTED_CASES)
def test_lookup_rejects_invalid_requests(stored, table_name, filters, limit, reason):
    with pytest.raises(ValueError, match=reason):
        lookup(stored, table_name, filters, limit)


def test_lookup_accepts_custom_allowlist(stored):
    assert "event_date" not in lookup(stored, "car", allowed=["car"]).columns


def test_lookup_pushes_down_filters_and_prunes_partitions(stored):
    plan = get_physical_plan(
        lookup(stored, "color", {"name": "blue", "createDateTime": str(at(0))})
    )
    assert "EqualTo(Name,blue)" in plan
    assert "= 2024-12-02)" in plan.partition("PartitionFilters")[2].splitlines()[0]


@pytest.mark.parametrize("limit", [0, 2, 1_000, 1_001, 600_000, 10**30])
def test_limit_rows_returns_lowest_ids_in_order_without_materializing(spark, limit):
    row_id_expr = (
        "if(id < 3, NULL, xxhash64(id DIV 3 % 999) DIV 2 + id DIV 3) AS row_id"
    )
    ids_df = spark.range(700_000).selectExpr(row_id_expr)
    expected = (
        ids_df.toArrow()
        .sort_by("row_id", null_placement="at_start")["row_id"]
        .to_pylist()
    )
    result_df = limit_rows(ids_df, "row_id", limit)
    assert result_df.toArrow()["row_id"].to_pylist() == expected[:limit]
    assert result_df.inputFiles() == []


@pytest.mark.parametrize("limit", [2, 3, 4, 5, 9, 11, 14, 15, 16])
def test_limit_rows_handles_nulls_duplicates_and_boundary_ids(
    spark, monkeypatch, limit
):
    monkeypatch.setattr("platelake.operators.filters._HEAP_ROWS", 2)
    ids = [*[None] * 4, -(2**63), -1, *[7] * 5, 8, 9, 2**40, 2**63 - 1]
    result_df = limit_rows(
        table(spark, "row_id long", [(n,) for n in ids[::-1]]), "row_id", limit
    )
    assert result_df.toArrow()["row_id"].to_pylist() == ids[:limit]


def test_small_limit_lookup_scans_once_without_shuffle(stored):
    plan = get_physical_plan(lookup(stored, "color", {"name": "blue"}, 2))
    assert plan.count("ReadSchema") == 1
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize("broadcast_bytes", [0, joins.MAX_BROADCAST_BYTES])
def test_batch_lookup_results_match_individual_lookups(
    spark, folder, stored, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    accepted = [body("color", filters, limit) for filters, limit, _ in ACCEPTED_CASES]
    requests_df = requests(
        spark, *accepted, *[body(*case[:3]) for case in REJECTED_CASES], '{"table_na'
    )

    summary = rows(answers.serve_lookups(requests_df, stored, folder))

    records = rows(answers.read_answers(spark, folder))
    for index, (filters, limit, ids) in enumerate(ACCEPTED_CASES):
        lookup_records = rows(json_records(lookup(stored, "color", filters, limit)))
        assert [
            (record,) for req_id, _, record in records if req_id == index
        ] == lookup_records
        min_max = min(ids, default=None), max(ids, default=None)
        assert summary[index] == (index, 200, len(ids), *min_max)

    reasons = rows(spark.read.parquet(f"{folder}/responses"), "request_id", "reason")
    expected = [case[3] for case in REJECTED_CASES] + ["not a JSON object"]
    for (index, reason), substring in zip(
        reasons[len(ACCEPTED_CASES) :], expected, strict=True
    ):
        assert substring in reason
        assert summary[index] == (index, 400, None, None, None)


def test_serve_lookups_uses_last_duplicate_filter_and_rejects_decimal_limit(
    spark, folder, stored
):
    duplicate = '{"table_name": "color", "filters": {"Name": "blue", "Name": "Blue"}}'
    decimal_limit = '{"table_name": "color", "limit": 10000000000000000000.0}'
    summary_df = answers.serve_lookups(
        requests(spark, duplicate, decimal_limit), stored, folder
    )
    assert rows(summary_df, "status", "first_id") == [(200, 2), (400, None)]


def test_request_log_consumers_use_last_duplicate_filter(spark):
    payload = (
        '{"table_name": "plate", "filters": {"plateText": "AB1", "plateText": "XY987"}}'
    )
    requests_df = requests(spark, payload)
    plates_df = lake(spark, plate=[{"plate_id": 1, "plateText": "XY98"}])["plate"]
    assert rows(lookup_usage(requests_df), "filter_columns", "requests") == [
        ("platetext", 1)
    ]
    assert rows(fuzzy_plate_lookup(requests_df, plates_df), "term", "distance") == [
        ("XY987", 1)
    ]
    assert rows(build_watchlist(requests_df), "plate_text") == [("XY987",)]


@pytest.mark.parametrize("length", [32, 33, 6_000, 100_000])
def test_fuzzy_lookup_matches_long_strings_without_truncation(spark, length):
    term = ("AB12" * length)[:length]
    texts = [term.lower(), term[:-1], term[:-2]]
    tables = lake(
        spark, plate=[{"plate_id": n, "plateText": t} for n, t in enumerate(texts)]
    )
    requests_df = requests(spark, body("plate", {"plateText": term}, 1))
    matches_df = fuzzy_plate_lookup(requests_df, tables["plate"])
    assert rows(matches_df, "distance", "plate_text") == [(0, texts[0]), (1, texts[1])]


def test_json_export_writes_one_record_per_line(spark, folder):
    write_json_lines(
        lake(spark, color=[(1, None, "a\nb", 97.0, at(0))])["color"], folder
    )
    [(line,)] = rows(spark.read.text(folder))
    assert json.loads(line) == {
        "color_id": "1",
        "frame_id": None,
        "Name": "a\nb",
        "Confidence": "97.0",
        "createDateTime": "2024-12-02 08:00:00",
    }
