"""Warehouse storage layout and methods for publishing each relation.

Tables are stored at ``<root>/<layer>/<name>.parquet``. Every published table or view is also
available as the temp view ``<layer>__<name>``; the ``layers`` module registers them in the catalog.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from hashlib import blake2b
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from chandlery.operators.candles import (
    attach_pairs,
    filter_settled_from_storage,
    with_fact_key,
)
from chandlery.operators.dislocation import dislocation
from chandlery.operators.sets import union_by_name
from chandlery.operators.staging import get_rejected_rows, stage_candles
from chandlery.plans.fact import (
    LOOKBACK_HOURS,
    backfill_fact,
    get_fact_table,
    refresh_fact,
)
from chandlery.plans.pair_history import snapshot_pair_map
from chandlery.plans.per_series import refresh_per_series
from chandlery.plans.rejects import RejectReport
from chandlery.quality.suite import Outcome, build_check_report
from chandlery.schema import DISLOCATION_SCHEMA, PAIR_HISTORY_SCHEMA, PAIR_MAP_SCHEMA
from chandlery.session import side_by_side
from chandlery.sources.feeds import FEEDS, Feed, RawTables
from chandlery.sources.inputs import Inputs
from chandlery.storage.files import Location
from chandlery.storage.scratch import scratch_path
from chandlery.storage.table import StoredTable, create_small_df, table_path

log = logging.getLogger(__name__)


class Warehouse:
    """A warehouse stored under the ``root`` folder.

    The loader writes new rows to its ``raw`` layer. ``sources`` are additional folders of raw
    tables, which are read in place and never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sources: Sequence[str] = (),
        feeds: Sequence[Feed] = FEEDS,
    ):
        self.spark = spark
        self.root = root
        self.sources = tuple(sources)
        self.feeds = tuple(feeds)
        self.raw_folder = f"{root}/raw"
        self.reports_folder = f"{root}/reports"
        self.failures_folder = f"{root}/failures"
        self.live_folder = f"{root}/live"
        self.pair_map = StoredTable(spark, f"{root}/seeds", "pair_map", PAIR_MAP_SCHEMA)
        self.fact = get_fact_table(spark, f"{root}/marts")
        self.dislocation = StoredTable(
            spark, f"{root}/marts", "venue_dislocation", DISLOCATION_SCHEMA
        )
        self.snapshot = StoredTable(
            spark, f"{root}/snapshots", "pair_map_snapshot", PAIR_HISTORY_SCHEMA
        )

    @classmethod
    def in_scratch(cls, spark: SparkSession, *sources: str) -> "Warehouse":
        """Create an empty warehouse in shared scratch storage that lasts until the process exits."""
        return cls(spark, scratch_path(spark, "warehouse"), sources)

    def raw_folders(self, feed: Feed) -> list[Inputs]:
        """Return the input folders that contain a raw table for the venue."""
        folders = [
            Inputs(self.spark, folder) for folder in (*self.sources, self.raw_folder)
        ]
        return [folder for folder in folders if folder.has(feed.table)]

    def raw_table(self, feed: Feed) -> DataFrame:
        """Return all raw rows for a venue, or an empty DataFrame if none have been loaded."""
        raw_dfs = [folder.raw(feed) for folder in self.raw_folders(feed)]
        return (
            union_by_name(raw_dfs)
            if raw_dfs
            else create_small_df(self.spark, [], feed.raw_schema)
        )

    def raw_tables(self) -> RawTables:
        """Return all raw rows, keyed by feed."""
        # Fail on a mistyped folder: treating it as empty would let a rebuild wipe the marts.
        for folder in self.sources or [self.raw_folder]:
            if not any(
                Inputs(self.spark, folder).has(feed.table) for feed in self.feeds
            ):
                raise FileNotFoundError(f"there are no raw tables in {folder}")
        return {feed: self.raw_table(feed) for feed in self.feeds}

    @contextmanager
    def arrivals(self, consumer: str) -> Iterator[RawTables]:
        """Yield raw rows from files ``consumer`` has not processed, and checkpoint on success.

        Raw files are immutable, so tracking paths is enough and processed files are never reread.
        """
        checkpoint = Location(self.spark, f"{self.root}/_arrivals/{consumer}.json")
        processed_digests = set(checkpoint.read_json().get("files", ()))
        current_digests = []
        new_raw = {}
        for feed, df in self.raw_tables().items():
            files_by_digest = {
                blake2b(f.encode(), digest_size=12).hexdigest(): f
                for f in df.inputFiles()
            }
            new_files = [
                unquote(file)
                for digest, file in files_by_digest.items()
                if digest not in processed_digests
            ]
            reader = self.spark.read.schema(feed.raw_schema)
            new_raw[feed] = (
                reader.parquet(*new_files)
                if new_files
                else create_small_df(self.spark, [], df.schema)
            )
            current_digests += files_by_digest
        yield new_raw
        checkpoint.write_json({"files": current_digests})

    def stored_tables(self) -> list[tuple[str, StoredTable]]:
        """Return ``(layer, table)`` for each pair map, mart and snapshot table that exists."""
        tables = self.pair_map, self.fact, self.dislocation, self.snapshot
        return [
            (table.folder.rpartition("/")[2], table)
            for table in tables
            if table.exists()
        ]

    def relations(self, pair_map: DataFrame | None = None) -> dict[str, DataFrame]:
        """Return the raw tables, views and built tables by name, without writing anything.

        Each is also registered as a temp view, which lets a new session access the views.
        """
        pair_map = self.pair_map.read() if pair_map is None else pair_map
        raw = self.raw_tables()
        relation_dfs = {
            (layer, table.name): table.read() for layer, table in self.stored_tables()
        }
        relation_dfs["seeds", self.pair_map.name] = pair_map
        for feed, df in raw.items():
            relation_dfs["raw", feed.table] = df
            relation_dfs["staging", f"stage_{feed.venue}"] = stage_candles({feed: df})
        relation_dfs["intermediate", "unify_venue_candles"] = attach_pairs(
            stage_candles(raw), pair_map
        )
        return {
            name: self._register(layer, name, df)
            for (layer, name), df in relation_dfs.items()
        }

    def publish_pair_map(self, pair_map: DataFrame) -> DataFrame:
        """Overwrite the stored pair map."""
        self.pair_map.replace(pair_map)
        return self._register("seeds", self.pair_map.name, self.pair_map.read())

    def publish_staging(
        self, feed: Feed, rejected_df: DataFrame | None = None
    ) -> DataFrame:
        """Publish a venue's staging view and report its rejected rows (computed if not provided)."""
        raw = {feed: self.raw_table(feed)}
        self.rejects(feed).replace(
            get_rejected_rows(raw) if rejected_df is None else rejected_df
        )
        return self._register("staging", f"stage_{feed.venue}", stage_candles(raw))

    def publish_unified(self, staged_df: DataFrame, pair_map: DataFrame) -> DataFrame:
        """Publish the view of all venues' staged candles joined to their asset pairs."""
        return self._register(
            "intermediate", "unify_venue_candles", attach_pairs(staged_df, pair_map)
        )

    def publish_fact(
        self,
        pair_map: DataFrame,
        *,
        full_refresh: bool = False,
        lookback_hours: int = LOOKBACK_HOURS,
        per_series: bool = False,
    ) -> DataFrame:
        """Refresh the fact table and report newly rejected raw rows.

        See ``refresh_fact``, or ``refresh_per_series`` for ``per_series`` watermarks.
        """
        options = {"pair_map": pair_map, "lookback_hours": lookback_hours}

        def refresh() -> None:
            if per_series and not full_refresh:
                with self.arrivals("series") as new_raw:
                    refresh_per_series(
                        self.fact, self.raw_tables(), arrived=new_raw, **options
                    )
            else:
                refresh_fact(
                    self.fact, self.raw_tables(), full_refresh=full_refresh, **options
                )

        side_by_side(self.spark, lambda job: job(), [refresh, self.report_new_rejects])
        return self._register("marts", self.fact.name, self.fact.read())

    def backfill(self, pair_map: DataFrame, start: datetime, end: datetime) -> None:
        """Backfill a time range of the fact table and report newly rejected raw rows."""
        backfill_fact(self.fact, self.raw_tables(), pair_map, start, end)
        self.report_new_rejects()

    def rejects(self, feed: Feed) -> RejectReport:
        """Return the report of a venue's raw rows rejected during staging."""
        return RejectReport(self.spark, self.reports_folder, feed)

    def report_new_rejects(self) -> None:
        """Append rejected rows from files loaded since the last call to each venue's report."""
        with self.arrivals("rejects") as new_raw:

            def append_rejects(feed: Feed) -> None:
                self.rejects(feed).add(get_rejected_rows({feed: new_raw[feed]}))

            side_by_side(self.spark, append_rejects, new_raw)

    def rebuild_fact(
        self, unified_df: DataFrame, *, clustered: bool = False
    ) -> DataFrame:
        """Overwrite the fact table with the unified rows, which may be ``clustered`` by time."""
        self.fact.replace(with_fact_key(unified_df), clustered=clustered)
        return self._register("marts", self.fact.name, self.fact.read())

    def publish_dislocation(self, settled_df: DataFrame | None = None) -> DataFrame:
        """Rebuild the dislocation table from settled candles, read from the fact table by default."""
        if settled_df is None:
            settled_df = filter_settled_from_storage(self.fact.read())
        self.dislocation.replace(dislocation(settled_df))
        return self._register("marts", self.dislocation.name, self.dislocation.read())

    def publish_snapshot(self, snapshots_df: DataFrame) -> DataFrame:
        """Merge pair map snapshots into the history table and report the rejected rows."""
        self.report_rows(
            "pair_map_set_aside", snapshot_pair_map(self.snapshot, snapshots_df)
        )
        return self._register("snapshots", self.snapshot.name, self.snapshot.read())

    def store_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table in the ``reports`` layer."""
        table = StoredTable(self.spark, self.reports_folder, name, df.schema)
        table.replace(df)
        return self._register("reports", name, table.read())

    def report_checks(self, name: str, check_results: Sequence[Outcome]) -> DataFrame:
        """Write a suite's check results to a report table."""
        return self.store_report(name, build_check_report(self.spark, check_results))

    def report_rows(self, name: str, rejected_df: DataFrame) -> None:
        """Write a job's rejected rows to a report table and log a warning if there are any."""
        if count := self.store_report(name, rejected_df).count():
            path = table_path(self.reports_folder, name)
            log.warning("%d rows could not be used; they are listed in %s", count, path)

    def _register(self, layer: str, name: str, df: DataFrame) -> DataFrame:
        df.createOrReplaceTempView(f"{layer}__{name}")
        return self.spark.table(f"{layer}__{name}")
