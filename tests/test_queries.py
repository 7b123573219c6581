"""Compare each query with its SQL equivalent, if it has one, on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files
from pathlib import Path

import pytest

from platelake.registry import dataset_queries
from platelake.statements import load_statement
from tests.comparison import assert_rows, connect

QUERIES = dataset_queries()
PACKAGES = {name: query.__module__.split(".")[1] for name, query in QUERIES.items()}
QUERIES_WITH_SQL = [
    name
    for name, package in PACKAGES.items()
    if files("platelake").joinpath(package, "sql", f"{name}.sql").is_file()
]
# These queries have a separate code path for empty input.
EMPTY_INPUT_QUERIES = [
    "raw_to_lake",
    "register_lake",
    "serve_lookups",
    "integrity_check",
    "stream_quality_alerts",
]
CASES = [
    (name, dataset) for name in QUERIES_WITH_SQL for dataset in ("data_dir", "odd_dir")
]
CASES += [(name, "empty_dir") for name in EMPTY_INPUT_QUERIES]


def assert_matches_sql(spark, name, location):
    expected = connect(location).sql(load_statement(PACKAGES[name], name))
    assert_rows(
        QUERIES[name](spark, location).select(*expected.columns), expected.fetchall()
    )


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield a future per selected case, run concurrently since a small job underuses the cores."""
    module_items = [item for item in request.session.items if item.path == request.path]
    items = [item for item in module_items if "comparisons" in item.fixturenames]
    selected = [
        (item.callspec.params["name"], item.callspec.params["dataset"])
        for item in items
    ]
    locations = {dataset: request.getfixturevalue(dataset) for _, dataset in selected}
    pool = ThreadPoolExecutor(5)
    yield {
        (name, dataset): pool.submit(
            assert_matches_sql, spark, name, locations[dataset]
        )
        for name, dataset in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name, dataset", CASES)
def test_query_matches_reference_sql(comparisons, name, dataset):
    comparisons[name, dataset].result()


def test_query_docs_are_up_to_date():
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    for name, query in QUERIES.items():
        assert f"| `{name}` | {query.__doc__} |" in docs
