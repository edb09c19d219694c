"""Register a built warehouse's layers as schemas in the session catalog, for SQL and discovery.

Tables are external, so dropping one does not delete its data. The staging and intermediate
relations are persistent views. They read the raw folders by path, and Spark lists the files again
for each query, so new loads are visible immediately.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from chandlery.functions.columns import sql_name, sql_text
from chandlery.operators.sets import union_by_name
from chandlery.operators.staging import build_staging_sql
from chandlery.plans.warehouse import Warehouse
from chandlery.schema import PAYLOAD_SCHEMA, SYMBOL_KEY, UNIFIED_COLUMNS
from chandlery.sources.feeds import PROVENANCE_FIELDS, Feed
from chandlery.sources.inputs import Inputs
from chandlery.sources.loader import load_payloads
from chandlery.storage.catalog import register_table
from chandlery.storage.files import Location
from chandlery.storage.table import create_small_df, table_path

LAYERS = ("raw", "seeds", "staging", "intermediate", "marts", "snapshots")


def publish_layers(warehouse: Warehouse, prefix: str = "") -> None:
    """Register every relation as ``<prefix><layer>.<name>``, replacing any existing entry."""
    if prefix and not prefix.isidentifier():
        raise ValueError(f"{prefix!r} cannot begin the name of a schema")
    spark = warehouse.spark
    for layer in LAYERS:
        # Dropping a schema deletes its location, so keep that separate from the layer's table data.
        schema_location = Location(
            spark, f"{warehouse.root}/_schemas/{prefix}{layer}"
        ).qualified()
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {prefix}{layer} LOCATION {sql_text(schema_location)}"
        )
    for layer, table in warehouse.stored_tables():
        register_table(
            spark, f"{prefix}{layer}.{table.name}", table.path, table.schema.toDDL()
        )

    views = {feed: f"{prefix}staging.stage_{feed.venue}" for feed in warehouse.feeds}
    for feed, view in views.items():
        if not Inputs(spark, warehouse.raw_folder).has(feed.table):
            empty_df = create_small_df(spark, [], PAYLOAD_SCHEMA)
            load_payloads(empty_df, warehouse.raw_folder, feeds=[feed])
        raw_path = table_path(warehouse.raw_folder, feed.table)
        register_table(spark, f"{prefix}raw.{feed.table}", raw_path, feed.raw_schema)
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {build_staging_sql(feed, _build_raw_query(warehouse, feed))}"
        )
    staging_union_sql = " UNION ALL ".join(f"TABLE {view}" for view in views.values())
    spark.sql(
        f"CREATE OR REPLACE VIEW {prefix}intermediate.unify_venue_candles AS "
        f"SELECT {', '.join(UNIFIED_COLUMNS)} FROM ({staging_union_sql}) "
        f"JOIN {prefix}seeds.pair_map USING ({', '.join(SYMBOL_KEY)})"
    )


def describe_layers(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return the kind, row count and latest load time of each warehouse relation in the catalog."""
    summary_dfs = []
    for schema in (f"{prefix}{layer}".lower() for layer in LAYERS):
        for table in spark.catalog.listTables(schema):
            if not table.isTemporary:
                df = spark.table(f"{schema}.{sql_name(table.name)}")
                loaded_at_col = (
                    col("_loaded_at") if "_loaded_at" in df.columns else lit(None)
                )
                summary_df = df.agg(
                    lit(schema).alias("table_schema"),
                    lit(table.name.lower()).alias("table_name"),
                    lit("view" if table.tableType == "VIEW" else "table").alias("kind"),
                    count("*").alias("row_count"),
                    F.max(loaded_at_col.cast("timestamp_ntz")).alias("last_loaded_at"),
                )
                summary_dfs.append(summary_df)
    return union_by_name(summary_dfs)


def _build_raw_query(warehouse: Warehouse, feed: Feed) -> str:
    """Build a SQL query that unions a venue's rows across all raw folders."""
    columns = ", ".join(
        sql_name(name) for name, *_ in (*feed.fields, *PROVENANCE_FIELDS)
    )
    table_paths = (
        table_path(inputs.folder, feed.table) for inputs in warehouse.raw_folders(feed)
    )
    qualified_paths = (
        Location(warehouse.spark, path).qualified() for path in table_paths
    )
    return " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.{sql_name(path)} WITH (recursiveFileLookup = true)"
        for path in qualified_paths
    )
