"""Synthetic documents, edge-case texts and DataFrame helpers for the tests."""

import random
from collections.abc import Iterable

import pyarrow.dataset
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from platelake.runtime import literal_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "1234 !?",
    "\x00",
    "É é İ \N{KELVIN SIGN} 𝒳 😀 中文",
    "a\n\n\nb\r\n",
]
SYLLABLES = {
    "north": "sk ja fjo rd en ett hv kj ø å lig".split(),
    "south": "la mi no ra zi one tto gli cia à ve".split(),
    "east": "szcz prz ow ny ki wa ść dz ł ą cz".split(),
}


def words(seed: int, count: int, language: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(seed: int, count: int, language: str = "north") -> str:
    return " ".join(words(seed, count, language))


def table(spark: SparkSession, schema: str, rows: Iterable[tuple] = ()) -> DataFrame:
    return literal_table(spark, StructType.fromDDL(schema), list(rows))


def documents(spark: SparkSession, texts: Iterable[str | None] = ()) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return table(spark, "doc_id bigint, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns with the sentinel value 'mine' to test for column name collisions.

    Uses the space-separated `names` plus generic names that any operator might use.
    """
    extra_columns = [*names.split(), "row", "_result", "count", "with.dot"]
    return df.select("*", *[lit("mine").alias(name) for name in extra_columns])


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    """Collect the rows as dictionaries, sorted by `key` with nulls first."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is not None, row[key])
    )


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pyarrow.dataset.dataset(f"{data_dir}/{name}.parquet").to_table().to_pylist()
