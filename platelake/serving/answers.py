"""Serve a log of lookup requests in batch by joining it to the lake tables."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, lit

from platelake.functions.documents import json_record
from platelake.operators.joins import broadcast_if_small, join_null_safe
from platelake.operators.ranking import bucket_offsets, running_totals, value_bucket
from platelake.runtime import literal_table, materialize, releasing_tables, union_all
from platelake.schemas import LONG, TEXT, record
from platelake.serving.lookup import SERVED_TABLES
from platelake.serving.questions import SERVED, validate_requests, row_ids_with_terms
from platelake.serving.requests import allow_duplicate_json_keys
from platelake.sources.lake import Lake, id_column, union_tables, without_event_date
from platelake.sources.partitioned import save

ANSWER_ROW = record(answer_id=TEXT, position=LONG, row_id=LONG, record=TEXT)

_ROW_KEY = ["table_name", "row_id"]


def serve_lookups(
    requests: DataFrame,
    lake: Lake,
    destination: str,
    allowed: Collection[str] = SERVED_TABLES,
) -> DataFrame:
    """Serve or reject each request; return its `status`, `row_count`, `first_id` and `last_id`.

    `<destination>/responses` stores each request's status and either a rejection `reason` or an
    `answer_id`. `<destination>/answers` stores each answer's JSON records, ranked by ascending id.
    Equivalent requests share one stored answer; `read_answers` joins it back to each of them.
    """
    tables = {name: without_event_date(lake[name]) for name in allowed}
    with allow_duplicate_json_keys(requests.sparkSession):
        responses = save(
            validate_requests(requests, tables), f"{destination}/responses"
        )
    served = responses.filter(col("status") == SERVED)
    lookups = served.select(
        "table_name", "terms", "question_id", "limit", "answer_id"
    ).distinct()
    with releasing_tables():
        answers = save(
            _build_answer_rows(materialize(lookups), tables), f"{destination}/answers"
        )

    answer_stats = answers.groupBy("answer_id").agg(
        count("*").alias("row_count"),
        F.min("row_id").alias("first_id"),
        F.max("row_id").alias("last_id"),
    )
    return join_null_safe(responses, answer_stats, ["answer_id"], "left").selectExpr(
        "request_id",
        "status",
        f"if(status = {SERVED}, coalesce(row_count, 0), NULL) AS row_count",
        "first_id",
        "last_id",
    )


def read_answers(spark: SparkSession, destination: str) -> DataFrame:
    """Read the records that `serve_lookups` stored for each request, with their `position`."""
    responses = spark.read.parquet(f"{destination}/responses")
    answers = spark.read.parquet(f"{destination}/answers")
    return responses.join(answers, "answer_id").select(
        "request_id", "position", "record"
    )


def _build_answer_rows(lookups: DataFrame, tables: Lake) -> DataFrame:
    """Rank the matching row ids per question, then fetch only the records within the limit."""
    # Validation only accepts subsets of each table's columns, so the schemas bound this collect.
    columns = expr(
        "array_distinct(transform(terms, term -> substring_index(term, '=', 1)))"
    )
    column_sets = (
        lookups.select("table_name", columns.alias("columns")).distinct().collect()
    )
    if not column_sets:
        return literal_table(lookups.sparkSession, ANSWER_ROW)

    top_ids = materialize(
        _rank_ids_within_limit(_matching_ids(lookups, tables, column_sets))
    )
    queried_tables = {row.table_name: tables[row.table_name] for row in column_sets}
    records = join_null_safe(
        top_ids,
        _fetch_json_records(top_ids.select(*_ROW_KEY).distinct(), queried_tables),
        _ROW_KEY,
    )
    limits = lookups.select("question_id", "answer_id", "limit")
    return (
        records.join(limits, "question_id").filter("position <= `limit`").to(ANSWER_ROW)
    )


def _matching_ids(
    lookups: DataFrame, tables: Lake, column_sets: Sequence[Row]
) -> DataFrame:
    """Return every matching row id per question, with the highest requested limit as `longest`."""
    join_keys = ["table_name", "terms"]
    questions = lookups.groupBy(*join_keys, "question_id").agg(
        F.max("limit").alias("longest")
    )

    def find_matches(
        selected_sets: Sequence[Row], questions_df: DataFrame
    ) -> DataFrame:
        row_terms = union_all(
            row_ids_with_terms(
                name,
                tables[name],
                [row.columns for row in selected_sets if row.table_name == name],
            )
            for name in sorted({row.table_name for row in selected_sets})
        )
        return join_null_safe(row_terms, questions_df, join_keys).drop("terms")

    match_dfs = []
    if filtered := [row for row in column_sets if row.columns]:
        match_dfs.append(find_matches(filtered, broadcast_if_small(questions)))
    if unfiltered := [row for row in column_sets if not row.columns]:
        # Broadcast to avoid skew: a table's rows all share one join key, with at most one question.
        match_dfs.append(
            find_matches(unfiltered, broadcast(questions.filter("size(terms) = 0")))
        )
    return union_all(match_dfs)


def _rank_ids_within_limit(matches: DataFrame) -> DataFrame:
    """Rank each question's row ids up to its highest requested limit (`longest`).

    Row counts per id bucket identify the buckets within the limit, so the remaining matches are
    never sorted and one caller's high limit adds no cost to other questions.
    """
    group_keys = ["question_id", "longest"]
    bucketed = matches.withColumns({"bucket": value_bucket("row_id"), "row": lit(1)})
    pruned_offsets = bucket_offsets(
        bucketed, group_keys, ["row"], keep=expr("row_before < longest")
    )
    offsets = broadcast_if_small(materialize(pruned_offsets))
    return (
        running_totals(bucketed, group_keys, ["row_id"], ["row"], offsets)
        .filter("row_so_far <= longest")
        .selectExpr("question_id", *_ROW_KEY, "row_so_far AS position")
    )


def _fetch_json_records(ids: DataFrame, tables: Lake) -> DataFrame:
    """Fetch one JSON `record` per table and row id. Rows that share an id are duplicates."""
    requested_ids = broadcast_if_small(ids)

    def fetch_records(name: str, table: DataFrame) -> DataFrame:
        table_row_ids = requested_ids.filter(col("table_name") == name)
        rows = table.withColumn("row_id", col(id_column(table))).join(
            table_row_ids, "row_id", "left_semi"
        )
        return rows.select("row_id", json_record(table.schema).alias("record"))

    return union_tables(
        {name: fetch_records(name, tables[name]) for name in tables}
    ).dropDuplicates(_ROW_KEY)
