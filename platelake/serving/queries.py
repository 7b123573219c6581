"""Lookup queries over a dataset directory. Outputs are written to the shared work directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from platelake.operators import filters
from platelake.runtime import work_dir
from platelake.serving import answers, export, fuzzy, requests
from platelake.serving.lookup import SERVED_TABLES, open_for_lookup
from platelake.serving.lookup import lookup as look_up
from platelake.sources.datasets import load_requests
from platelake.sources.lake import id_column, read_lake, read_table, without_event_date

PLATE_FILTERS = {"plateText": "QX417QA", "countryname": "Valdrenia"}


def lookup(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "plate",
    equal_to: Mapping[str, object] = PLATE_FILTERS,
    limit: int = 20,
) -> DataFrame:
    """Run a single lookup against the stored lake."""
    return look_up(
        open_for_lookup(spark, data_dir, table_name), table_name, equal_to, limit
    )


def equality_filter(
    spark: SparkSession, data_dir: str, color: str = "white"
) -> DataFrame:
    """Return all rows of the color table that match `color`."""
    return filters.equality_filter(
        read_table(spark, data_dir, "color"), {"name": color}
    )


def limit_rows(
    spark: SparkSession, data_dir: str, table_name: str = "makeModelYear"
) -> DataFrame:
    """Return a deterministic preview of a stored table: the 100 rows with the lowest ids."""
    table = read_table(spark, data_dir, table_name)
    return filters.limit_rows(table, id_column(table))


def json_records(
    spark: SparkSession, data_dir: str, table_name: str = "country"
) -> DataFrame:
    """Export a stored table as JSON Lines and return each row's id and record."""
    table = without_event_date(read_table(spark, data_dir, table_name))
    export.write_json_lines(table, work_dir(spark, "records"))
    return filters.json_records(table, id_column(table))


def serve_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve or reject every logged request and store the answers."""
    request_log = load_requests(spark, data_dir)
    lake = read_lake(spark, data_dir, SERVED_TABLES)
    return answers.serve_lookups(request_log, lake, work_dir(spark, "lookups"))


def fuzzy_plate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stored plates within edit distance 1 of each requested plate."""
    request_log = load_requests(spark, data_dir)
    return fuzzy.fuzzy_plate_lookup(request_log, read_table(spark, data_dir, "plate"))


def lookup_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly requests by table and filter columns."""
    return requests.lookup_usage(load_requests(spark, data_dir))
