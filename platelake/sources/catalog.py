"""Register the lake's directories as external tables in the Spark catalog."""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from platelake.dictionary import TABLES
from platelake.runtime import run_in_parallel
from platelake.sources.lake import read_table
from platelake.storage import Location

_FOLDER_PROPERTY = "platelake.folder"


def quote_identifier(*parts: str) -> str:
    """Build a backtick-quoted SQL identifier, such as a database-qualified table name."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def register_lake(
    spark: SparkSession,
    root: str,
    database: str,
    database_dir: str | None = None,
    schemas: Mapping[str, StructType] | None = None,
) -> None:
    """Register the six lake tables in `database`, creating it if it does not exist.

    The tables are external: no data is copied, and dropping a table keeps its files. Registering
    again only picks up new partitions. A name conflict with an unrelated table raises an error.

    `database_dir` overrides the catalog's default location for a new database. `schemas` provides
    explicit table schemas, including partition columns, instead of inferring them from the files.
    """
    create_sql = f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}"
    if database_dir is None:
        spark.sql(create_sql)
    else:
        spark.sql(f"{create_sql} LOCATION :folder", args={"folder": database_dir})

    def register_table(name: str) -> None:
        table = quote_identifier(database, name)
        location = Location(spark, f"{root}/{name}").uri
        if not spark.catalog.tableExists(table):
            schema = schemas[name] if schemas else read_table(spark, root, name).schema
            _create_external_table(spark, table, location, schema)
        elif _registered_folder(spark, table) != location:
            raise ValueError(
                f"{database}.{name} exists and does not stand for {location}"
            )

    run_in_parallel(spark, register_table, TABLES)
    recover_partitions(spark, database)


def _create_external_table(
    spark: SparkSession, table: str, location: str, schema: StructType
) -> None:
    if "event_date" not in schema.names:
        raise ValueError(f"{location} is not partitioned by event day")
    spark.sql(
        f"CREATE TABLE {table} ({schema.toDDL()}) USING parquet PARTITIONED BY (event_date) "
        f"LOCATION :folder TBLPROPERTIES ('{_FOLDER_PROPERTY}' = :folder)",
        args={"folder": location},
    )


def _registered_folder(spark: SparkSession, table: str) -> str:
    return spark.sql(f"SHOW TBLPROPERTIES {table} ('{_FOLDER_PROPERTY}')").first()[
        "value"
    ]


def recover_partitions(spark: SparkSession, database: str) -> None:
    """Update the catalog with the date partitions added since registration."""
    tables = [quote_identifier(database, name) for name in TABLES]
    run_in_parallel(spark, spark.catalog.recoverPartitions, tables)
