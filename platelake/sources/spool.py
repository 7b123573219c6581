"""The spool: log files as the recognizers leave them, in one folder per camera.

Spark's file sources silently pass over empty files and names that start with `_` or `.`. Tasks
therefore list and read the spool themselves, through Arrow's file systems, and every file that was
listed gets a row.
"""

import sys
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    regexp_extract,
    substr,
    timestamp_micros,
)

from platelake.functions.evaluation import with_pushdown_barrier
from platelake.runtime import literal_table, materialize, union_all
from platelake.schemas import LOG_FILE, TEXT, record
from platelake.sources.raw import LOG_PATTERN, matching_files
from platelake.storage import Location

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTED_FILE = LOG_FILE[:-1]

_READ_BATCH_SIZE = 256
_READER_THREADS = 8
_LISTING_SCHEMA = pa.schema(
    {"path": pa.string(), "is_folder": pa.bool_(), "micros": pa.int64()}
)


def read_files(
    spark: SparkSession, spool: str, pattern: str = LOG_PATTERN
) -> DataFrame:
    """Read the files under `spool` whose names match `pattern` as `LOG_FILE` rows."""
    return with_content(list_files(spark, spool, pattern))


def list_files(
    spark: SparkSession, spool: str, pattern: str = LOG_PATTERN
) -> DataFrame:
    """List the files under `spool` whose names match `pattern`, without reading their content.

    A file's `source` is its top-level directory under `spool`. Directories at the same depth are
    listed in parallel.
    """
    root = Location(spark, spool)
    if not root.exists():
        raise ValueError(f"there is no spool at {spool}")
    uri = root.uri.rstrip("/")
    folders = literal_table(spark, record(path=TEXT), [(uri,)])
    levels = []
    while not folders.isEmpty():
        listing = _repartition_paths(folders).mapInArrow(
            _list_folders, "path string, is_folder boolean, micros bigint"
        )
        levels.append(materialize(listing))
        folders = levels[-1].filter("is_folder").select("path")
    return matching_files(union_all(levels).filter("NOT is_folder"), pattern).select(
        "path",
        regexp_extract(substr("path", lit(len(uri) + 2)), "^([^/]*)/", 1).alias(
            "source"
        ),
        timestamp_micros("micros").alias("modified_at"),
    )


def with_content(listing: DataFrame) -> DataFrame:
    """Add `content` to a batch or streaming listing. It is null for unreadable or missing files."""
    files = _repartition_paths(listing).withColumn(
        "content", arrow_udf(_read_file_batches, "binary")("path")
    )
    return files.withColumn(
        "content", with_pushdown_barrier(col("content").cast("string"))
    )


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system for a Hadoop URI, and the URI prefix that Arrow paths omit."""
    scheme, authority, *_ = urlsplit(uri)
    arrow_scheme = "s3" if scheme in ("s3a", "s3n") else scheme
    fs, root = FileSystem.from_uri(f"{arrow_scheme}://{authority}/")
    # Object store paths start with the bucket name; all other paths start with a slash.
    if root.strip("/"):
        return fs, f"{scheme}://"
    return fs, f"{scheme}://{authority}" if authority else f"{scheme}:"


def _repartition_paths(paths: DataFrame) -> DataFrame:
    """Repartition by path into a fixed number of partitions.

    Paths are small but expensive to process, so Spark must not size these tasks by bytes.
    """
    num_partitions = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return paths.repartition(num_partitions, "path")


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs = None
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        if fs is None:
            fs, prefix = resolve_file_system(folder)
        entries = fs.get_file_info(
            FileSelector(folder.removeprefix(prefix), allow_not_found=True)
        )
        yield pa.record_batch(
            [
                [prefix + entry.path for entry in entries],
                [entry.type == FileType.Directory for entry in entries],
                [(entry.mtime_ns or 0) // 1_000 for entry in entries],
            ],
            _LISTING_SCHEMA,
        )


def _read_file_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    read_file = None
    with ThreadPoolExecutor(_READER_THREADS) as pool:
        for batch in batches:
            for offset in range(0, len(batch), _READ_BATCH_SIZE):
                paths = batch.slice(offset, _READ_BATCH_SIZE).to_pylist()
                read_file = read_file or partial(
                    _read_file_bytes, *resolve_file_system(paths[0])
                )
                yield pa.array(pool.map(read_file, paths), pa.binary())


def _read_file_bytes(system: FileSystem, start: str, path: str) -> bytes | None:
    try:
        with system.open_input_stream(
            path.removeprefix(start), compression=None
        ) as file:
            return file.read()
    except OSError:
        return None
