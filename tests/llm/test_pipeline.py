import numpy as np

import corpus_pipeline
from platelake.llm.corpus import load_documents
from platelake.runtime import materialize
from tests.llm.texts import collect_sorted, prose, table, with_clashing_columns

BENCHMARK_TEXT = prose(500, 12)
# Fake credential, for testing only.
CREDENTIAL = "3f9a0c1e5b7d2486ace013579bdf2468"
CLEAN_ROWS = [
    (seed, prose(seed, 150, lang), lang)
    for seed, lang in enumerate(["north", "south"] * 60)
]
DIRTY_ROWS = [
    (200, None, "north"),
    (201, "12 34", None),
    (
        202,
        "completely different words that belong to neither of the known tongues",
        None,
    ),
    (203, CLEAN_ROWS[0][1], "north"),
    (204, f"{CLEAN_ROWS[1][1]} lami", "south"),
    (205, f"{prose(205, 80)} {BENCHMARK_TEXT} {prose(305, 80)}", "north"),
    (206, f"{prose(206, 600)} token = {CREDENTIAL}", "north"),
    (207, prose(207, 30_000, "south"), None),
    (None, prose(208, 100), "north"),
    CLEAN_ROWS[2],
]


def write_corpus(spark, folder, rows):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    docs = table(spark, schema, [(*row, None, row[1] and len(row[1])) for row in rows])
    docs = with_clashing_columns(docs, "language rejected spans digest")
    docs.write.parquet(f"{folder}/documents.parquet")
    table(spark, "item_id bigint, text string", [(1, BENCHMARK_TEXT)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )


def test_each_stage_affects_only_expected_rows(spark, folder):
    write_corpus(spark, folder, CLEAN_ROWS + DIRTY_ROWS)
    docs, dropped_ids_by_stage = load_documents(spark, folder), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        dropped_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids_by_stage.append(
            [row["doc_id"] for row in collect_sorted(dropped_df)]
        )
        docs = output_df
    assert dropped_ids_by_stage == [[200, 201, 202], [2, 203, 204], [205], []]

    rows_by_id = {row["doc_id"]: row for row in collect_sorted(docs)}
    assert [
        (key, rows_by_id[key]["text"], rows_by_id[key]["lang"])
        for key, _, _ in CLEAN_ROWS
    ] == CLEAN_ROWS
    assert (
        rows_by_id[206]["text"].endswith("token = [SECRET]")
        and rows_by_id[207]["lang"] == "south"
    )
    assert all(row["n_chars"] == len(row["text"]) for row in rows_by_id.values())
    assert {
        (row["language"], row["spans"], row["digest"]) for row in rows_by_id.values()
    } == {("mine",) * 3}

    last_pieces = corpus_pipeline.run(spark, folder).filter(
        "start + length = doc_tokens"
    )
    last_token_ids = [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4")[-1])
        for row in collect_sorted(last_pieces)
    ]
    assert last_token_ids == [(key, 2) for key in rows_by_id]


def test_empty_corpus_produces_no_sequences(spark, folder):
    write_corpus(spark, folder, [])
    assert corpus_pipeline.run(spark, folder).isEmpty()
