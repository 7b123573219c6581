import json
from pathlib import Path

import pytest

from platelake import cli
from platelake.llm.commands import COMMANDS
from tests.llm.texts import prose, table

OPTIONS = {
    "identify-language": "--documents {rows} --labelled {rows}",
    "shard": "--documents {rows} --shards 3",
    "compare-versions": "--old {rows} --new {rows}",
    "decontaminate": "--documents {rows} --benchmark {rows}",
    "judge-urls": "--pages {rows} --labelled {rows}",
    "pack": "--documents {rows} --length 60",
    "deduplicate": "--documents {rows}",
    "redact-secrets": "--documents {rows}",
    "format-chats": "--conversations {rows} --tools {tools}",
    "scan-licenses": "--documents {rows}",
}


@pytest.mark.parametrize("command", OPTIONS)
def test_command_writes_all_result_rows(spark, folder, command):
    docs = table(
        spark,
        "doc_id bigint, text string",
        [(seed, prose(seed, 12)) for seed in (1, 2)],
    )
    id_exprs = [f"doc_id AS {name}" for name in ("item_id", "conv_id", "turn")]
    extra_exprs = [
        "'north' AS lang",
        "'user' AS role",
        "text AS url",
        "'allow' AS verdict",
    ]
    docs.selectExpr("*", *id_exprs, *extra_exprs).write.parquet(f"{folder}/rows")
    Path(folder, "tools.json").write_text(json.dumps({"search": {"type": "object"}}))

    options = (
        OPTIONS[command]
        .format(rows=f"{folder}/rows", tools=f"{folder}/tools.json")
        .split()
    )
    argv = [command, *options, "--report", f"{folder}/result"]
    assert cli.run(spark, cli.build_parser(COMMANDS).parse_args(argv)) == 0
    assert spark.read.parquet(f"{folder}/result").count() == 2


def test_writes_pairs_and_members_separately(spark, folder):
    rows = [(1, "a b c d"), (2, "a b c d"), (3, "a b c d e"), (4, "x y")]
    table(spark, "doc_id bigint, text string", rows).write.parquet(f"{folder}/rows")
    options = (
        f"--documents {folder}/rows --members {folder}/members --report {folder}/pairs"
    )
    argv = ["similar-pairs", "--words", "1", *options.split()]
    assert cli.run(spark, cli.build_parser(COMMANDS).parse_args(argv)) == 0
    pairs = spark.read.parquet(f"{folder}/pairs").select(
        "doc_id", "partner_id", "similarity"
    )
    assert pairs.collect() == [(1, 3, 0.8)]
    assert spark.read.parquet(f"{folder}/members").count() == 4
