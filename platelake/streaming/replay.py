"""Replay historical data through a streaming job for backfills or testing."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, percentile_approx, unix_micros
from pyspark.sql.streaming import StreamingQuery

from platelake.runtime import work_dir
from platelake.sources.partitioned import SMALL_ROW_GROUPS, small_scan_tasks
from platelake.storage import TemporaryFolder
from platelake.streaming.base import await_all, read_parquet_stream


def replay(
    history: DataFrame,
    arrival_column: str,
    job: Callable[[DataFrame], Iterable[StreamingQuery]],
    num_batches: int = 3,
) -> None:
    """Stream `history` through `job` in arrival order, in `num_batches` batches of similar size.

    The job is restarted for each batch and resumes from its checkpoint.
    """
    spark = history.sparkSession
    arrival_micros = unix_micros(arrival_column)
    percentiles = [batch_no / num_batches for batch_no in range(1, num_batches + 1)]
    upper_bounds = (
        history.agg(percentile_approx(arrival_micros, percentiles, 100)).first()[0]
        or []
    )
    batch_index = sum(
        ((arrival_micros > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )

    temp_dir = TemporaryFolder(spark, work_dir(spark, "replay"))
    try:
        pending_dir = temp_dir.location / "waiting"
        input_dir = temp_dir.location / "inbox"
        writer = history.withColumn("delivery", batch_index).write.partitionBy(
            "delivery"
        )
        with small_scan_tasks(spark):
            writer.options(**SMALL_ROW_GROUPS).parquet(pending_dir.path)
        if not upper_bounds:
            # Replay one batch even for empty input, so that the job creates its outputs.
            history.write.parquet((pending_dir / "delivery=0").path)
        input_dir.make_folder()
        for batch_no in range(num_batches):
            batch_dir = pending_dir / f"delivery={batch_no}"
            if batch_dir.exists():
                batch_dir.rename(input_dir / batch_no)
                await_all(
                    job(read_parquet_stream(spark, input_dir.path, history.schema))
                )
    finally:
        temp_dir.remove()
