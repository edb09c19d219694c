"""SCD Type 2 history for a source table that has no change timestamps.

Changes are detected by comparing tracked columns across full snapshots of the table.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from chandlery.functions.columns import all_not_null
from chandlery.operators.joins import join_lookup
from chandlery.storage.scratch import materialize

_VERSIONS_PER_BUCKET = 64


def validate_snapshots(
    snapshots: DataFrame, key: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Return one row per ``saved_at`` and key, with its values and a ``fault`` if it is invalid.

    Exact duplicates count as one row. The fault is either 'null_key' or 'conflicting_rows'.
    """
    values = struct(*tracked_columns)
    has_conflict = F.min(values) != F.max(values)
    fault = when(~all_not_null(key), "null_key").when(has_conflict, "conflicting_rows")
    return (
        snapshots.groupBy("saved_at", *key)
        .agg(F.min(values).alias("_values"), fault.alias("fault"))
        .select("saved_at", *key, "_values.*", "fault")
    )


def get_rejected_snapshot_rows(
    snapshots: DataFrame, key: Sequence[str], tracked_columns: Sequence[str]
) -> DataFrame:
    """Return the distinct rows ``merge_snapshots`` rejects, with ``row_count`` and ``fault``."""
    join_key = struct("saved_at", *key).alias("_identity")
    invalid_keys = validate_snapshots(snapshots, key, tracked_columns).filter(
        isnotnull("fault")
    )
    row_counts = snapshots.groupBy("saved_at", *key, *tracked_columns).agg(
        count("*").alias("row_count")
    )
    return join_lookup(
        row_counts.select("*", join_key),
        invalid_keys.select(join_key, "fault"),
        ["_identity"],
    ).drop("_identity")


def merge_snapshots(
    history: DataFrame,
    snapshots: DataFrame,
    key: Sequence[str],
    tracked_columns: Sequence[str],
) -> DataFrame:
    """Merge any number of snapshots into the history, as if they were applied oldest first.

    A version is valid over ``[valid_from, valid_to)``; ``valid_to`` is null for the current version.
    A new key opens a version; a change in a tracked column closes one and opens the next.
    Missing or invalid keys leave the history unchanged. So does a snapshot that is no newer than
    a key's current version, which makes the merge idempotent.
    """
    closed_versions = history.filter(isnotnull("valid_to")).select(
        *key, *tracked_columns, "valid_from", "valid_to"
    )
    current_versions = history.filter(isnull("valid_to")).select(
        *key, *tracked_columns, "valid_from", col("valid_from").alias("_opened")
    )
    incoming_versions = (
        validate_snapshots(snapshots, key, tracked_columns)
        .filter(isnull("fault"))
        .select(*key, *tracked_columns, col("saved_at").alias("valid_from"))
    )
    # Each key has at most one row per snapshot here, even if the snapshots contain duplicates.
    key_window = Window.partitionBy(*key)
    version_window = key_window.orderBy("valid_from")
    values = struct(*tracked_columns)
    is_newer = coalesce(
        col("valid_from") > F.max("_opened").over(key_window), lit(True)
    )
    return (
        current_versions.unionByName(incoming_versions, allowMissingColumns=True)
        .withColumn("_counts", isnotnull("_opened") | is_newer)
        .filter("_counts")
        .withColumn("_changed", ~values.eqNullSafe(lag(values).over(version_window)))
        .filter("_changed")
        .select(
            *key,
            *tracked_columns,
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
        )
        .unionByName(closed_versions)
    )


def join_as_of(
    df: DataFrame, history: DataFrame, key: Sequence[str], time_column: str
) -> DataFrame:
    """Left-join each row to the version of its key that was valid at ``time_column``.

    Each input row appears once and is compared with a bounded number of versions. If any key has a
    long history, versions are grouped into buckets and each row first finds its bucket recursively.
    """
    bucket_column = f"_era_{uuid.uuid4().hex}"
    version_index = (
        row_number().over(Window.partitionBy(*key).orderBy("valid_from")) - 1
    )
    versions = materialize(
        history.withColumn(bucket_column, floor(version_index / _VERSIONS_PER_BUCKET)),
        "versions",
    )
    if not versions.filter(col(bucket_column) > 0).isEmpty():
        buckets = versions.groupBy(*key, bucket_column).agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "valid_from").alias("valid_to"),
        )
        df = join_as_of(df, buckets, key, time_column).drop("valid_from", "valid_to")
        key = [*key, bucket_column]
    as_of = col(time_column)
    is_valid = (col("valid_from") <= as_of) & (
        isnull("valid_to") | (as_of < col("valid_to"))
    )
    return join_lookup(df, versions, key, "left", is_valid).drop(bucket_column)
