"""Per-venue report tables of raw rows rejected during staging."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from chandlery.functions.time import utc_literal
from chandlery.schema import REJECT_SCHEMA
from chandlery.sources.feeds import Feed
from chandlery.storage.scratch import materialize, release_materialized
from chandlery.storage.table import StoredTable

log = logging.getLogger(__name__)


class RejectReport:
    """Manages the ``<venue>_rejects`` table in a reports folder."""

    def __init__(self, spark: SparkSession, folder: str, feed: Feed):
        self.table = StoredTable(spark, folder, f"{feed.venue}_rejects", REJECT_SCHEMA)

    def replace(self, rejected_df: DataFrame) -> None:
        """Overwrite the report with the rejected rows from the venue's entire raw table."""
        self.table.replace(rejected_df)
        self._warn(self.table.read().count())

    def add(self, rejected_df: DataFrame) -> None:
        """Append newly rejected rows, skipping any already recorded by another run or job."""
        if not self.table.exists():
            self.replace(rejected_df)
            return
        rejected_df = materialize(rejected_df, "rejects")
        count, min_loaded_at = rejected_df.agg(
            F.count("*"), F.min("_loaded_at")
        ).first()
        if count:
            load_time_filter = (
                col("_loaded_at") >= utc_literal(min_loaded_at)
                if min_loaded_at
                else lit(False)
            )
            stored_df = self.table.read_or_empty().filter(
                load_time_filter | isnull("_loaded_at")
            )
            self.table.append(rejected_df.exceptAll(stored_df))
            self._warn(count)
        release_materialized(rejected_df)

    def _warn(self, count: int) -> None:
        if count:
            log.warning(
                "%d rows could not be read; they are listed in %s",
                count,
                self.table.path,
            )
