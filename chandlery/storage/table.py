"""A Parquet table with crash recovery for full and partition-level overwrites.

The data is standard partitioned Parquet that any tool can read. Each change is written once using
Spark's dynamic partition overwrite: new partitions are staged while the old ones stay readable,
and are committed only when all are complete. If a job is killed mid-commit, the next writer
completes the commit. Concurrent writers are not supported.
"""

import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from contextlib import nullcontext
from datetime import datetime

import pyarrow as pa
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    format_string,
    hour,
    lit,
    lpad,
    raise_error,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chandlery.functions.columns import ColumnOrName, quoted, sql_text
from chandlery.functions.time import utc_date
from chandlery.operators.joins import join_lookup, split_by_bloom_filter
from chandlery.session import small_splits
from chandlery.storage.catalog import notice_change
from chandlery.storage.files import HIGH_COMPRESSION_CODEC, Location
from chandlery.storage.scratch import cached

TABLE_SUFFIX = ".parquet"
PARTITION_COLUMN = "partition_name"

_SINGLE_PARTITION = "all"
_UNDATED_PARTITION = "undated"
_STAGING_PREFIX = ".spark-staging-"
_UNEXPECTED_PARTITION_MESSAGE = "are not among the partitions to replace"
_MAX_EXTRA_FILES = 8
_SMALL_FILE_BYTES = 2**23


class UnfinishedWriteError(RuntimeError):
    """Raised when the table's last write was interrupted while committing partitions."""


def table_path(folder: str, name: str) -> str:
    """Return the path of the table ``name`` under ``folder``."""
    return f"{folder}/{name}{TABLE_SUFFIX}"


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small or empty DataFrame whose size is known to the optimizer."""
    schema = _to_struct_type(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def partition_by_hour(moment: ColumnOrName) -> Column:
    """Build an hourly partition expression from a UTC timestamp. Values sort chronologically."""
    return concat(utc_date(moment), lit("_"), lpad(hour(moment), 2, "0"))


def hour_name(moment: datetime) -> str:
    """Return the partition name that ``partition_by_hour`` produces for this timestamp."""
    return f"{moment.date()}_{moment.hour:02}"


class StoredTable:
    """A Parquet table stored at ``<folder>/<name>.parquet``.

    ``partition_expr`` computes each row's date or hour, and a change rewrites only the affected
    partitions. If omitted, the table has a single partition. Wherever a method accepts or returns
    partitions, ``None`` means the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        schema: str | StructType,
        partition_expr: Column | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.path = table_path(folder, name)
        self.schema = _to_struct_type(schema).toNullable()
        self._is_whole = partition_expr is None
        partition_expr = (
            lit(_SINGLE_PARTITION) if self._is_whole else partition_expr.cast("string")
        )
        self._partition = coalesce(partition_expr, lit(_UNDATED_PARTITION))
        self._journal = Location(spark, f"{folder}/_{name}.journal")

    def exists(self) -> bool:
        """Return whether the table exists and its initial write has completed."""
        return Location(self.spark, self.path).exists() and not self._notes().get(
            "first"
        )

    def version(self) -> str | None:
        """Return a version token that changes on every write."""
        return self._notes().get("version")

    def partitions(self) -> list[str]:
        """List the stored partitions in ascending order, using only directory names."""
        return self._partitions_in(self.path)

    def partitions_of(self, rows: DataFrame) -> set[str] | None:
        """Collect the distinct partitions of ``rows``. The count is bounded by the time range."""
        if self._is_whole:
            return None
        return {name for (name,) in rows.select(self._partition).distinct().collect()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table, listing and scanning files only in the given partitions."""
        if self._half_switched():
            raise UnfinishedWriteError(
                f"{self.path} is incomplete: run the job that writes it"
            )
        if partitions is None:
            return self._scan([self.path])
        selected_partitions = [name for name in self.partitions() if name in partitions]
        return self._scan(
            [_partition_path(self.path, name) for name in selected_partitions]
        )

    def read_or_empty(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Recover any interrupted commit, then read. For writers; a new table reads as empty."""
        self.recover()
        return self.read(partitions) if self.exists() else self._scan([])

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        clustered: bool = False,
    ) -> None:
        """Overwrite the given partitions with ``rows``, which may be derived from them.

        Set ``clustered`` to skip the shuffle when each partition already spans only a few tasks.
        """
        if partitions is not None and not partitions and self.exists():
            return
        rows = self._laid_out(rows, partitions, clustered)
        self._begin()
        target_partitions = [
            name
            for name in self.partitions()
            if partitions is None or name in partitions
        ]
        old_files = {name: self._a_file_in(name) for name in target_partitions}
        try:
            # Use small splits: without a shuffle, each write task sorts everything it scans.
            with small_splits(self.spark) if clustered else nullcontext():
                self._write(rows, "overwrite")
        except SparkRuntimeException as exc:
            if _UNEXPECTED_PARTITION_MESSAGE in str(exc):
                raise ValueError(exc.getMessageParameters()["errorMessage"]) from None
            raise
        # Dynamic overwrite skips partitions with no new rows, so truncate those explicitly.
        stale_partitions = [
            name for name, file in old_files.items() if file and file.exists()
        ]
        for name in (
            stale_partitions
            if self.partitions()
            else [_SINGLE_PARTITION if self._is_whole else _UNDATED_PARTITION]
        ):
            self._scan([]).write.parquet(_partition_path(self.path, name), "overwrite")
        self._finish()

    def append(self, rows: DataFrame) -> None:
        """Append rows without rewriting existing data. A killed job may leave a partial append."""
        if not self.exists():
            self.replace(rows)
            return
        self._begin()
        self._write(self._laid_out(rows, None), "append")
        self._finish()

    def upsert(self, batch_df: DataFrame, key_cols: Sequence[str]) -> None:
        """Delete the stored rows whose key occurs in the batch, then insert the whole batch.

        Rows are not deduplicated, and keys containing a null never match. The key must
        determine the partition.
        """
        with cached(self._conformed(batch_df)) as batch_df:
            affected_partitions = self.partitions_of(batch_df)
            keys_df = batch_df.select(*key_cols).distinct()
            unmatched_df = join_lookup(
                self.read_or_empty(affected_partitions), keys_df, key_cols, "anti"
            )
            self.replace(unmatched_df.unionByName(batch_df), affected_partitions)

    def amend(
        self,
        keys_df: DataFrame,
        inserts_df: DataFrame,
        partitions: Collection[str] | None,
    ) -> None:
        """In the given partitions, delete rows matching ``keys_df`` and insert ``inserts_df``.

        Suited to sparse changes across many partitions: unchanged rows are rewritten without a
        shuffle, unless their partition needs small-file compaction. ``inserts_df`` is not
        repartitioned, so its rows for each partition should span only a few tasks.
        """
        existing_df = self.read_or_empty(partitions)
        candidates_df, unchanged_df = split_by_bloom_filter(existing_df, keys_df)
        if fragmented_partitions := self._scattered(existing_df):
            needs_compaction = self._partition.isin(fragmented_partitions)
            candidates_df = candidates_df.unionByName(
                unchanged_df.where(needs_compaction)
            )
            unchanged_df = unchanged_df.where(~needs_compaction)
        unmatched_df = self._laid_out(
            join_lookup(candidates_df, keys_df, keys_df.columns, "anti"), None
        )
        merged_df = unchanged_df.unionByName(
            unmatched_df.drop(PARTITION_COLUMN)
        ).unionByName(self._conformed(inserts_df))
        self.replace(merged_df, partitions, clustered=True)

    def recover(self) -> None:
        """Complete any interrupted commit. This operation is idempotent."""
        if staging_dirs := self._half_switched():
            for staging_dir in staging_dirs:
                partition_dirs = [
                    _partition_path(staging_dir, name)
                    for name in self._partitions_in(staging_dir)
                ]
                self._write(
                    self._laid_out(self._scan(partition_dirs), None), "overwrite"
                )
            self._finish()

    def _begin(self) -> None:
        if not self._journal.exists() and Location(self.spark, self.path).exists():
            raise FileExistsError(
                f"{self.path} was not written by this library; it is left alone"
            )
        self.recover()
        journal_entry = {
            "version": uuid.uuid4().hex,
            "first": not self.exists(),
            "stale": self._stagings(),
        }
        self._journal.write_json(journal_entry)

    def _finish(self) -> None:
        self._journal.write_json({"version": self.version()})
        notice_change(self.spark, self.path)

    def _notes(self) -> dict:
        return self._journal.read_json()

    def _stagings(self) -> list[str]:
        return Location(self.spark, self.path).names(f"{_STAGING_PREFIX}*")

    def _half_switched(self) -> list[str]:
        """Return the interrupted write's staging directories that have a ``_SUCCESS`` marker."""
        if (stale_names := self._notes().get("stale")) is None:
            return []
        staging_dirs = [
            f"{self.path}/{name}"
            for name in self._stagings()
            if name not in stale_names
        ]
        return [
            path
            for path in staging_dirs
            if Location(self.spark, f"{path}/_SUCCESS").exists()
        ]

    def _partitions_in(self, path: str) -> list[str]:
        names = Location(self.spark, path).names(f"{PARTITION_COLUMN}=*")
        return [name.removeprefix(f"{PARTITION_COLUMN}=") for name in names]

    def _scattered(self, existing_df: DataFrame) -> list[str]:
        """Return the scanned partitions that need compaction: too many files for their size."""
        file_counts = Counter(
            file.split("/")[-2].partition("=")[2] for file in existing_df.inputFiles()
        )

        def get_target_file_count(name: str) -> int:
            return (
                Location(self.spark, _partition_path(self.path, name)).size()
                // _SMALL_FILE_BYTES
            )

        candidates = [
            name for name in self.partitions() if file_counts[name] > _MAX_EXTRA_FILES
        ]
        return [
            name
            for name in candidates
            if file_counts[name] > _MAX_EXTRA_FILES + get_target_file_count(name)
        ]

    def _a_file_in(self, partition: str) -> Location | None:
        partition_dir = _partition_path(self.path, partition)
        names = Location(self.spark, partition_dir).names("part-*")
        return Location(self.spark, f"{partition_dir}/{names[0]}") if names else None

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _conformed(self, rows: DataFrame) -> DataFrame:
        return rows.select(*map(quoted, self.schema.names)).to(self.schema)

    def _laid_out(
        self,
        rows: DataFrame,
        allowed_partitions: Collection[str] | None,
        clustered: bool = False,
    ) -> DataFrame:
        """Prepare rows for writing. Rebalancing merges small partitions and splits large ones."""
        rows = self._conformed(rows).withColumn(PARTITION_COLUMN, self._partition)
        if allowed_partitions:
            is_allowed = expr(
                f"{PARTITION_COLUMN} IN ({', '.join(map(sql_text, allowed_partitions))})"
            )
            error_expr = raise_error(
                format_string(
                    f"rows of %s {_UNEXPECTED_PARTITION_MESSAGE}", PARTITION_COLUMN
                )
            )
            validated_partition = when(is_allowed, col(PARTITION_COLUMN)).otherwise(
                error_expr
            )
            rows = rows.withColumn(PARTITION_COLUMN, validated_partition)
        return (
            rows
            if self._is_whole or clustered
            else rows.hint("rebalance", PARTITION_COLUMN)
        )

    def _write(self, rows: DataFrame, mode: str) -> None:
        writer = rows.write.option("partitionOverwriteMode", "dynamic")
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.parquet(
            self.path,
            mode,
            partitionBy=PARTITION_COLUMN,
            compression=HIGH_COMPRESSION_CODEC,
        )


def _partition_path(table_dir: str, partition: str) -> str:
    return f"{table_dir}/{PARTITION_COLUMN}={partition}"


def _to_struct_type(schema: str | StructType) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
