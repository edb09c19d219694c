"""Batch and streaming readers for a directory of input tables with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chandlery.schema import (
    PAIR_MAP_SNAPSHOT_SCHEMA,
    PAIR_MAP_SCHEMA,
    PAYLOAD_SCHEMA,
    ROUTE_SCHEMA,
)
from chandlery.sources.feeds import FEEDS, Feed, RawTables
from chandlery.storage.exchange import recover_pending_swaps
from chandlery.storage.files import Location
from chandlery.storage.table import table_path


@dataclass(frozen=True)
class Inputs:
    """Batch reader for tables at ``<folder>/<name>.parquet``, each a single file or a directory."""

    spark: SparkSession
    folder: str
    feeds: tuple[Feed, ...] = FEEDS

    def has(self, name: str) -> bool:
        """Return whether the table exists in the input directory."""
        return Location(self.spark, table_path(self.folder, name)).exists()

    def table(self, name: str, schema: str) -> DataFrame:
        """Read the named table with the given schema."""
        reader = self.spark.read.schema(schema)
        return reader.parquet(table_path(self.folder, name), recursiveFileLookup=True)

    def raw(self, feed: Feed) -> DataFrame:
        """Read a venue's raw candles in their source schema and units."""
        recover_pending_swaps(self.spark, table_path(self.folder, feed.table))
        return self.table(feed.table, feed.raw_schema)

    def raw_tables(self) -> RawTables:
        """Read the raw candle table for every venue."""
        return {feed: self.raw(feed) for feed in self.feeds}

    def payloads(self) -> DataFrame:
        """Read the unprocessed venue responses."""
        return self.table("payloads", PAYLOAD_SCHEMA)

    def pair_map(self) -> DataFrame:
        """Read the current mapping from venue symbols to asset pairs."""
        return self.table("pair_map", PAIR_MAP_SCHEMA)

    def pair_map_editions(self) -> DataFrame:
        """Read the full, timestamped snapshots of the manually maintained pair map."""
        return self.table("pair_map_editions", PAIR_MAP_SNAPSHOT_SCHEMA)

    def feed_routes(self) -> DataFrame:
        """Read the network routes from collectors to venue gateways."""
        return self.table("feed_routes", ROUTE_SCHEMA)


@dataclass(frozen=True)
class InputStreams(Inputs):
    """Streaming reader that processes each input file once, in size-limited micro-batches."""

    max_bytes_per_batch: int | None = 64 * 2**30

    def table(self, name: str, schema: str) -> DataFrame:
        """Read the named table as a stream with the given schema."""
        reader = self.spark.readStream.schema(schema)
        if self.max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.max_bytes_per_batch)
        # Use a glob so the path can match a single file, or nothing before the first load.
        return reader.parquet(
            table_path(self.folder, "{" + name + "}"), recursiveFileLookup=True
        )
