"""Register Parquet directories as external tables in the session catalog."""

from collections import defaultdict
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

from chandlery.functions.columns import sql_text
from chandlery.storage.files import Location

_names_by_path: WeakKeyDictionary[SparkSession, dict[str, set[str]]] = (
    WeakKeyDictionary()
)


def register_table(spark: SparkSession, name: str, path: str, schema_ddl: str) -> None:
    """Create or replace the external table ``name`` over all files under ``path``.

    Raises if a managed table has that name, since dropping it would delete its data.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise FileExistsError(f"{name} is not an external table; it is left alone")
        spark.sql(f"DROP TABLE {name}")
    location = Location(spark, path).qualified()
    spark.sql(
        f"CREATE TABLE {name} ({schema_ddl}) USING parquet "
        f"OPTIONS (recursiveFileLookup true) LOCATION {sql_text(location)}"
    )
    _names_by_path.setdefault(spark, defaultdict(set))[location].add(name)


def notice_change(spark: SparkSession, path: str) -> None:
    """Refresh the cached file listings of the session's tables registered at ``path``."""
    if registered_tables := _names_by_path.get(spark):
        table_names = registered_tables[Location(spark, path).qualified()]
        for name in filter(spark.catalog.tableExists, table_names):
            spark.catalog.refreshTable(name)
