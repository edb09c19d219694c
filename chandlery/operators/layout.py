"""Partitioning helpers that let an aggregation and a write share a single shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, octet_length, xxhash64, zeroifnull

from chandlery.functions.columns import quoted

# A key is considered hot at about 10,000 rows. Any key outside the top _MAX_HOT_KEYS accounts for
# less than 0.1% of the table.
_SAMPLE_FRACTION = 0.001
_HOT_KEY_SAMPLE_THRESHOLD = 10
_MAX_HOT_KEYS = 1000
_ROW_OVERHEAD_BYTES = 32


def aggregate_by_key_range(
    df: DataFrame, key: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return ``aggregate(df)``, range-partitioned by key.

    ``aggregate`` must group by at least the key and accept its own output as input. Hot keys are
    pre-aggregated to avoid skewed partitions. The sample that detects them affects only how the
    work is distributed, never the result.
    """
    key_hash = xxhash64(*key)
    sampled = df.select(key_hash.alias("digest")).sample(_SAMPLE_FRACTION, seed=0)
    hot_keys = (
        sampled.groupBy("digest")
        .count()
        .filter(col("count") >= _HOT_KEY_SAMPLE_THRESHOLD)
    )
    if hot_hashes := [
        row.digest for row in hot_keys.orderBy(desc("count")).take(_MAX_HOT_KEYS)
    ]:
        is_hot_key = key_hash.isin(hot_hashes)
        df = df.filter(~is_hot_key).unionByName(aggregate(df.filter(is_hot_key)))
    return aggregate(df.repartitionByRange(*key))


def estimate_memory_bytes(df: DataFrame) -> int:
    """Estimate the memory needed to sort or broadcast a flat DataFrame. Triggers one scan."""

    def estimate_column_bytes(name: str, dtype: str) -> Column | int:
        if dtype in ("string", "binary"):
            return zeroifnull(octet_length(quoted(name))) + 12
        return 24 if dtype.startswith("decimal") else 8

    row_bytes = sum(
        (estimate_column_bytes(*column) for column in df.dtypes),
        lit(_ROW_OVERHEAD_BYTES).cast("long"),
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0
