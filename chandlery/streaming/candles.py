"""Streaming jobs that update the fact, dislocation and latest-close tables from raw rows.

Spark's built-in streaming deduplication keeps a candle's first version, which would drop updates
while the candle is still open. These jobs use the stored table as state instead: incoming versions
are ranked against stored ones, so the latest load wins despite out-of-order or duplicate delivery.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from chandlery.functions.time import utc_literal
from chandlery.operators.candles import (
    candle_fact,
    get_latest_closes,
    get_latest_candles,
    get_latest_candle_keys,
    filter_settled,
)
from chandlery.operators.dislocation import dislocation
from chandlery.operators.joins import join_lookup
from chandlery.operators.staging import (
    latest_copies,
    normalize_valid_rows,
    get_rejected_rows,
)
from chandlery.plans.fact import LOOKBACK_HOURS, get_fact_table, window_start
from chandlery.plans.rejects import RejectReport
from chandlery.schema import (
    AMOUNT_TYPE,
    CANDLE_KEY,
    CANDLE_KEY_SCHEMA,
    DISLOCATION_SCHEMA,
    SERIES_KEY,
    SERIES_SCHEMA,
)
from chandlery.sources.feeds import RawTables
from chandlery.sources.inputs import Inputs, InputStreams
from chandlery.storage.scratch import cached
from chandlery.storage.table import StoredTable, partition_by_hour
from chandlery.streaming.batches import start_foreach_batch

_LATEST_CLOSE_SCHEMA = (
    f"{SERIES_SCHEMA}, asset_pair string, candle_start timestamp_ntz, close {AMOUNT_TYPE}, "
    "_loaded_at timestamp_ntz"
)


def upsert_candles(fact: StoredTable, updates_df: DataFrame) -> Collection[str]:
    """Upsert fact rows, keeping each candle's latest load. Return the affected hour partitions."""
    with cached(updates_df):
        partitions = fact.partitions_of(updates_df)
        existing_df = fact.read_or_empty(partitions)
        keys_df = updates_df.select(*CANDLE_KEY).distinct()
        matched_df, unmatched_df = (
            join_lookup(existing_df, keys_df, CANDLE_KEY, how)
            for how in ("semi", "anti")
        )
        fact.replace(
            unmatched_df.unionByName(latest_copies(matched_df.unionByName(updates_df))),
            partitions,
        )
    return partitions


def start_restatement(
    source: Inputs,
    pair_map: DataFrame,
    fact: StoredTable,
    checkpoint: str,
    *,
    lookback_hours: int = LOOKBACK_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the fact table as raw files arrive in the source directory.

    Like a batch run, each micro-batch uses one high-water mark and drops rows before its lookback
    window. The streams are opened here with no batch size limit: if new files were split across
    batches, the first would advance the high-water mark past the candles in the rest.
    """
    raw_streams = InputStreams(
        source.spark, source.folder, source.feeds, None
    ).raw_tables()

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        cutoff = utc_literal(window_start(fact, lookback_hours))
        upsert_candles(
            fact, candle_fact(batch_df.filter(col("candle_start") >= cutoff), pair_map)
        )

    return start_foreach_batch(
        normalize_valid_rows(raw_streams), upsert_batch, checkpoint, every
    )


def start_reject_reports(
    raw: RawTables, folder: str, checkpoint: str, *, every: str | None = None
) -> StreamingQuery:
    """Add rows that this module's other streams cannot parse to the reports in ``folder``."""

    def write_rejects(rejects_df: DataFrame, _batch_id: int) -> None:
        with cached(rejects_df):
            for feed in raw:
                feed_rejects_df = rejects_df.filter(col("venue") == feed.venue)
                RejectReport(rejects_df.sparkSession, folder, feed).add(feed_rejects_df)

    return start_foreach_batch(get_rejected_rows(raw), write_rejects, checkpoint, every)


class StreamingDislocation:
    """Maintains a dislocation table from raw streams without dropping late data.

    ``folder`` also stores the source candles and the key of each series' open candle. Each
    micro-batch recomputes only the hour partitions with incoming or newly settled candles.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = StoredTable(
            spark,
            folder,
            "venue_dislocation",
            DISLOCATION_SCHEMA,
            partition_by_hour("candle_start"),
        )
        self.candles = get_fact_table(spark, folder, "dislocation_candles")
        self.forming = StoredTable(
            spark, folder, "dislocation_forming", CANDLE_KEY_SCHEMA
        )

    def start(
        self,
        raw: RawTables,
        pair_map: DataFrame,
        checkpoint: str,
        *,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start the streaming query that updates the dislocation table."""

        def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
            self.update(candle_fact(batch_df, pair_map))

        return start_foreach_batch(
            normalize_valid_rows(raw), process_batch, checkpoint, every
        )

    def update(self, updates_df: DataFrame) -> None:
        """Apply a batch of fact rows, which may contain multiple versions of a candle."""
        with cached(updates_df):
            partitions = set(upsert_candles(self.candles, updates_df))
            previous_open_df = self.forming.read_or_empty()
            with cached(
                get_latest_candle_keys(
                    previous_open_df.union(updates_df.select(*CANDLE_KEY))
                )
            ) as open_df:
                partitions |= self.candles.partitions_of(
                    filter_settled(previous_open_df, open_df)
                )
                self.table.replace(
                    dislocation(filter_settled(self.candles.read(partitions), open_df)),
                    partitions,
                )
                # Write this last so a batch replayed after a crash recomputes the same partitions.
                self.forming.replace(open_df)


def get_latest_close_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table maintained by ``start_close_board``."""
    return StoredTable(spark, folder, "latest_close", _LATEST_CLOSE_SCHEMA)


def start_close_board(
    raw: RawTables,
    pair_map: DataFrame,
    board: StoredTable,
    checkpoint: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each series' latest close into ``board``. Streaming state is one row per series."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            # count() forces the full read that commits state; a join may skip one of its inputs.
            if batch_df.count():
                board.upsert(get_latest_closes(batch_df, pair_map), SERIES_KEY)

    return start_foreach_batch(
        get_latest_candles(normalize_valid_rows(raw)), upsert_batch, checkpoint, every
    )
