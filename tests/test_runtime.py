from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from platelake.runtime import (
    run_in_parallel,
    materialize,
    materialize_result,
    materialized,
    releasing_tables,
    session_setting,
    work_dir,
)
from platelake.sources.loads import LoadLog
from platelake.storage import Location, TemporaryFolder
from tests.comparison import rows
from tests.inspection import interrupted


def test_work_dir_is_unique_and_under_checkpoint_dir(spark):
    first = work_dir(spark, "job")
    second = work_dir(spark, "job")
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_work_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_dir(SimpleNamespace(conf={}, sparkContext=context), "job")


def test_materialized_table_is_deleted_on_context_exit(spark):
    with materialized(spark.range(3)) as df:
        location = Path(urlparse(df.inputFiles()[0]).path).parent
        assert df.count() == 3
    assert not location.exists()


def test_materialize_result_deletes_intermediate_tables(spark):
    files = []

    def run_job():
        dfs = run_in_parallel(spark, materialize, [spark.range(2), spark.range(3)])
        files.extend(Path(urlparse(df.inputFiles()[0]).path) for df in dfs)
        return dfs[0].union(dfs[1])

    with releasing_tables():
        result_df = materialize_result(run_job)
        assert result_df.count() == 5 and not any(file.exists() for file in files)
        result_file = Path(urlparse(result_df.inputFiles()[0]).path)
    assert not result_file.exists()


def test_temporary_folder_rejects_existing_directory(spark, folder):
    with pytest.raises(FileExistsError):
        TemporaryFolder(spark, folder)


def test_session_setting_is_restored_after_overlapping_contexts(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    first = session_setting(spark, key, "7")
    second = session_setting(spark, key, "7")
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key) == "7"
    assert spark.conf.get(key, None) is None


def test_run_in_parallel_preserves_order_and_propagates_exceptions(spark):
    assert run_in_parallel(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(spark, lambda x: 1 / x, [1, 0])


def test_interrupted_load_is_applied_exactly_once(spark, folder):
    log, attempts = LoadLog(spark, folder), []

    def prepare(incoming_dir):
        attempts.append(len(attempts) + 1)
        spark.range(1).selectExpr(f"{attempts[-1]} AS attempt").write.mode(
            "overwrite"
        ).parquet(f"{incoming_dir}/table")
        return {"attempt": attempts[-1]}

    log.apply(1, prepare)
    with interrupted(Location, "publish_text"):
        log.apply(2, prepare)
    log.apply(1, prepare)
    assert rows(spark.read.parquet(f"{folder}/table")) == [(1,)]

    with interrupted(
        Location, "rename", lambda source, target: "/table/" in target.path
    ):
        log.apply(2, prepare)
    log.apply(3, prepare)
    assert rows(spark.read.parquet(f"{folder}/table")) == [(1,), (3,), (4,)]
    assert (log.last_applied(), log.notes(2)) == (3, {"attempt": 3})
    with pytest.raises(ValueError, match="next load is 4"):
        log.apply(5, prepare)
