"""Load the manually maintained symbol mapping from CSV."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from chandlery.functions.columns import all_not_null
from chandlery.operators.columns import empty_to_null
from chandlery.operators.joins import join_lookup
from chandlery.quality.checks import unique_combination
from chandlery.schema import (
    PAIR_MAP_COLUMNS,
    PAIR_MAP_REQUIRED,
    PAIR_MAP_SCHEMA,
    SYMBOL_KEY,
)
from chandlery.storage.table import StoredTable

# RFC 4180 CSV: a header, doubled quotes, quoted line breaks and no trimming.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_seed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV with a header. Empty cells become null; a wrong header or malformed row fails."""
    reader = spark.read.options(**CSV_DIALECT, enforceSchema=False, mode="FAILFAST")
    return empty_to_null(reader.schema(schema).csv(path))


def load_pair_map(path: str, table: StoredTable) -> DataFrame:
    """Overwrite the stored pair map with the CSV at ``path`` and return it with ``is_valid``.

    If the file cannot be read, the stored table is left unchanged.
    """
    table.replace(read_seed(table.spark, path, PAIR_MAP_SCHEMA))
    return validate_pair_map(table.read())


def validate_pair_map(pair_map: DataFrame) -> DataFrame:
    """Add ``is_valid``, true when required columns are non-null and the symbol key is unique."""
    duplicates_df = unique_combination(pair_map, SYMBOL_KEY)
    is_valid = (all_not_null(PAIR_MAP_REQUIRED) & isnull("row_count")).alias("is_valid")
    return join_lookup(pair_map, duplicates_df, SYMBOL_KEY, "left").select(
        *PAIR_MAP_COLUMNS, is_valid
    )
