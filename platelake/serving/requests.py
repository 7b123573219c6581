"""Parse and summarize the lookup request log, whose bodies are caller-supplied JSON."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    lower,
    map_keys,
    parse_json,
    regexp_replace,
    transform,
)

from platelake.functions.documents import ANY_JSON, json_value, parse_document
from platelake.functions.evaluation import with_pushdown_barrier
from platelake.functions.times import utc_week
from platelake.runtime import materialize, session_setting
from platelake.schemas import record

_REQUEST_BODY = record(table_name=ANY_JSON, filters=ANY_JSON, limit=ANY_JSON)
# A variant holds integers of up to 38 digits. Truncating a longer limit does not change the result.
_OVERSIZED_LIMIT_PATTERN = r'("limit"\s*+:\s*+-?\d{38})\d++(?![.eE])'


def allow_duplicate_json_keys(spark: SparkSession) -> AbstractContextManager:
    """Keep the last value of a duplicate JSON key. Outside this context the body fails to parse."""
    return session_setting(spark, "spark.sql.variant.allowDuplicateKeys", "true")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate redelivered requests and parse their JSON bodies into columns.

    `readable` is true if the body is a JSON object. `table_name` is null unless it is a string.
    `filters` maps names to variants; it is empty if absent and null if not an object. `limit` is a
    variant, null if absent. Evaluate the result inside `allow_duplicate_json_keys`.
    """
    body = with_pushdown_barrier(
        parse_document(
            regexp_replace("body", _OVERSIZED_LIMIT_PATTERN, "$1"), _REQUEST_BODY
        )
    )
    parsed = requests.distinct().select("request_id", "received_at", body.alias("body"))
    filters = coalesce("body.filters", parse_json(lit("{}")))
    return parsed.select(
        "request_id",
        "received_at",
        isnotnull("body").alias("readable"),
        json_value("body.table_name", "string", "string").alias("table_name"),
        json_value(filters, "object", "map<string,variant>").alias("filters"),
        "body.limit",
    )


def requested_plates(requests: DataFrame) -> DataFrame:
    """Return each `plate_text` requested from the plate table, with its earliest request time."""
    plate_text = json_value(col("filters")["plateText"], "string", "string")
    plate_requests = (
        parse_requests(requests)
        .filter("table_name = 'plate'")
        .withColumn("plate_text", plate_text)
    )
    return _materialize_summary(
        plate_requests.filter("plate_text IS NOT NULL")
        .groupBy("plate_text")
        .agg(F.min("received_at").alias("first_asked"))
    )


def lookup_usage(requests: DataFrame) -> DataFrame:
    """Count requests by week, table and filter columns, whether or not they would be served."""
    filter_columns = array_sort(array_distinct(transform(map_keys("filters"), lower)))
    return _materialize_summary(
        parse_requests(requests)
        .filter("table_name IS NOT NULL AND filters IS NOT NULL")
        .groupBy(
            utc_week("received_at").alias("week_start"),
            "table_name",
            array_join(filter_columns, ",").alias("filter_columns"),
        )
        .agg(count("*").alias("requests"), count("limit").alias("with_limit"))
    )


def _materialize_summary(summary: DataFrame) -> DataFrame:
    """Eagerly materialize a summary of parsed requests while duplicate JSON keys are allowed."""
    with allow_duplicate_json_keys(summary.sparkSession):
        return materialize(summary)
