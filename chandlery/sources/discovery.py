"""Discover tables by name pattern in the file system or the session catalog.

Patterns follow SQL ``ILIKE`` syntax: ``%`` matches any string, ``_`` matches a single character,
and matching is case-insensitive. To match a prefix, append ``%`` to it.
"""

import re
from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, posexplode

from chandlery.operators.columns import column_values
from chandlery.operators.sets import union_tables
from chandlery.storage.files import Location
from chandlery.storage.table import TABLE_SUFFIX, table_path


class TableName(NamedTuple):
    """The schema-qualified name of a discovered table."""

    table_schema: str
    table_name: str


def find_tables(
    spark: SparkSession,
    root: str,
    schema_pattern: str,
    table_pattern: str,
    exclude: str = "",
) -> dict[TableName, DataFrame]:
    """Return the matching tables stored at ``<root>/<schema>/<name>.parquet``."""
    tables = {}
    for schema in Location(spark, root).names():
        if not _matches(schema, schema_pattern):
            continue
        for entry in Location(spark, f"{root}/{schema}").names():
            name = entry.removesuffix(TABLE_SUFFIX)
            if (
                name != entry
                and _matches(name, table_pattern)
                and not _matches(name, exclude)
            ):
                path = table_path(f"{root}/{schema}", name)
                tables[TableName(schema, name)] = spark.read.parquet(path)
    return tables


def find_catalog_tables(
    spark: SparkSession, schema_pattern: str, table_pattern: str, exclude: str = ""
) -> dict[TableName, DataFrame]:
    """Return the matching tables and permanent views in the session's current catalog."""
    schemas = [database.name for database in spark.catalog.listDatabases()]
    return {
        TableName(schema, table.name): spark.table(f"`{schema}`.`{table.name}`")
        for schema in schemas
        if _matches(schema, schema_pattern)
        for table in spark.catalog.listTables(schema)
        if not table.isTemporary
        if _matches(table.name, table_pattern) and not _matches(table.name, exclude)
    }


def union_discovered_tables(tables: Mapping[TableName, DataFrame]) -> DataFrame:
    """Union the tables, tagging each row with its source ``table_schema`` and ``table_name``."""
    tagged_tables = {
        ".".join(name): table.withColumns(
            {column: lit(part.lower()) for column, part in name._asdict().items()}
        )
        for name, table in tables.items()
    }
    return union_tables(tagged_tables, source_column=None)


def summarize_shards(shards: Mapping[TableName, DataFrame]) -> DataFrame:
    """Return the row count and latest load time for each raw table shard and symbol."""
    grouped = union_discovered_tables(shards).groupBy(
        *TableName._fields, col("_venue_symbol").alias("venue_symbol")
    )
    return grouped.agg(
        count("*").alias("row_count"), F.max("_loaded_at").alias("last_loaded_at")
    )


def read_column_values(
    spark: SparkSession,
    path: str,
    column: str,
    *,
    default: Sequence[Any] | None = None,
    **options: Any,
) -> DataFrame:
    """Return ``column_values`` for a table that may not exist yet.

    If the table is missing, return the ``default`` values with a row count of 0, or raise
    ``FileNotFoundError`` if no default is given.
    """
    if Location(spark, path).exists():
        return column_values(spark.read.parquet(path), column, **options)
    if default is None:
        raise FileNotFoundError(
            f"there is no table at {path}, and no default was given"
        )
    default_values = spark.range(1).select(
        posexplode(lit(list(default))).alias("index", "value")
    )
    return default_values.select(
        "value",
        lit(0).cast("long").alias("row_count"),
        (col("index") + 1).alias("position"),
    )


def _matches(name: str, pattern: str) -> bool:
    regex = re.escape(pattern).replace("%", ".*").replace("_", ".")
    return re.fullmatch(regex, name, re.IGNORECASE) is not None
