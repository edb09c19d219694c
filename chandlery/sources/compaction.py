"""Compact the many small loads of a raw table into fewer files sorted by candle time.

Each day partition is compacted independently, so a run only processes days with new loads. The new
files are staged outside the table and verified. Two renames then swap the folders; if a job stops
between them, the next job to open the table completes the swap. The old folder is moved to
``_retired``, to be deleted once no reader needs it. Do not run loads during compaction.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from chandlery.operators.layout import estimate_memory_bytes
from chandlery.session import side_by_side
from chandlery.sources.feeds import FEEDS, Feed, select_feeds
from chandlery.sources.loader import DAY_FOLDER, LOAD_FOLDER, is_load_incomplete
from chandlery.storage.catalog import notice_change
from chandlery.storage.exchange import swap_folder, recover_pending_swaps
from chandlery.storage.files import Location, ManagedFolder
from chandlery.storage.table import table_path

TARGET_FILE_BYTES = 2**28
SORT_BYTES = 2**28


def compact_raw(
    spark: SparkSession,
    target: str,
    *,
    venues: Sequence[str] | None = None,
    feeds: Sequence[Feed] = FEEDS,
    file_bytes: int = TARGET_FILE_BYTES,
    sort_bytes: int = SORT_BYTES,
) -> int:
    """Compact the raw tables under ``target`` and return the number of day partitions rewritten.

    All rows are preserved, including duplicates and malformed rows. Partitions with an incomplete
    load are skipped until a later run.

    ``file_bytes`` is the approximate maximum file size. Each file is sorted by a single task, and
    rows take several times their on-disk size in memory, so each file's in-memory size is also
    limited to about ``sort_bytes``.
    """
    pending_partitions = []
    for feed in select_feeds(feeds, venues):
        table = table_path(target, feed.table)
        recover_pending_swaps(spark, table)
        for day in Location(spark, table).names(f"{DAY_FOLDER}*"):
            load_folders = Location(spark, f"{table}/{day}").names(f"{LOAD_FOLDER}*")
            loads = [name.removeprefix(LOAD_FOLDER) for name in load_folders]
            if loads and not any(
                is_load_incomplete(spark, target, load) for load in loads
            ):
                pending_partitions.append((feed, day))
    limits = file_bytes, sort_bytes
    side_by_side(
        spark,
        lambda part: _compact_day(spark, target, *part, *limits),
        pending_partitions,
    )
    return len(pending_partitions)


def _compact_day(
    spark: SparkSession,
    target: str,
    feed: Feed,
    day: str,
    file_bytes: int,
    sort_bytes: int,
) -> None:
    def read_raw(path: str) -> DataFrame:
        return spark.read.schema(feed.raw_schema).parquet(
            path, recursiveFileLookup=True
        )

    table = table_path(target, feed.table)
    source = Location(spark, f"{table}/{day}")
    staging = ManagedFolder(spark, f"{target}/_compacting", day)
    try:
        initial_loads = source.names()
        source_df = read_raw(source.path)
        # The hash is only a salt: it spreads rows with a skewed timestamp across several files.
        range_keys = feed.epoch_field, xxhash64(
            "_metadata.file_path", "_metadata.row_index"
        )
        num_files = (
            max(
                source.size() // file_bytes,
                estimate_memory_bytes(source_df) // sort_bytes,
            )
            + 1
        )
        partitioned_df = source_df.repartitionByRange(num_files, *range_keys)
        partitioned_df.sortWithinPartitions(feed.epoch_field).write.parquet(
            f"{staging.path}/load=compacted"
        )
        if (
            _checksum(read_raw(staging.path)) != _checksum(source_df)
            or source.names() != initial_loads
        ):
            raise RuntimeError(
                f"{source.path} and its compacted copy differ; it is left as it was"
            )
        swap_folder(table, day, staging)
        notice_change(spark, table)
    finally:
        staging.remove()


def _checksum(rows: DataFrame) -> Row:
    """Return the row count and the sum of row hashes, to detect missing or duplicated rows."""
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    return rows.agg(count("*"), F.sum(row_hash.cast("decimal(28,0)"))).first()
