"""Loaders for the tables in a corpus directory, each stored as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from platelake.sources.datasets import table_path


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load documents: `doc_id`, `text`, `lang` (if known), `source` and `n_chars`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load benchmark items that must be excluded from training: `item_id` and `text`."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load crawled web pages: `page_id`, `url` and `html`."""
    return spark.read.parquet(table_path(data_dir, "pages"))


def load_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load chat turns: `conv_id`, `turn`, `role` and `text`."""
    return spark.read.parquet(table_path(data_dir, "conversations"))
