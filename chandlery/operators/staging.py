"""Normalize each venue's raw rows to a common candle schema with UTC start times and exact amounts."""

import operator
from datetime import datetime
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from chandlery.functions.amounts import amount_sql, is_amount, to_amount
from chandlery.functions.columns import ColumnOrName, sql_name
from chandlery.functions.time import is_within, utc_literal
from chandlery.operators.dedupe import deduplicate
from chandlery.operators.layout import aggregate_by_key_range
from chandlery.operators.sets import union_by_name
from chandlery.schema import (
    AMOUNT_COLUMNS,
    CANDLE_KEY,
    CANDLE_SORT_KEY,
    CANDLE_TIME_KEY,
    DEDUP_ORDER,
    LOAD_COLUMNS,
    SERIES_KEY,
)
from chandlery.sources.feeds import Feed, RawTables
from chandlery.storage.files import HIGH_COMPRESSION_CODEC
from chandlery.storage.scratch import materialize

_STAGED_COLUMNS = (*CANDLE_KEY, *AMOUNT_COLUMNS, *LOAD_COLUMNS)


def stage_candles(raw_tables: RawTables) -> DataFrame:
    """Return the latest valid record for each candle. See ``get_rejected_rows`` for invalid rows."""
    return latest_copies(normalize_valid_rows(raw_tables))


def stage_with_rejects(raw_tables: RawTables) -> tuple[DataFrame, DataFrame]:
    """Compute ``stage_candles`` and ``get_rejected_rows`` in one pass.

    Both are materialized in scratch space for reuse. Each candle file covers one time range. The
    rejects are also stored separately, so that reading them does not scan the candles.
    """

    def tag_rejects(feed: Feed, df: DataFrame) -> DataFrame:
        is_valid, columns = _build_staging_expressions(feed)
        return df.select(
            *columns, when(~is_valid, struct(*_reject_columns(feed))).alias("_reject")
        )

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*CANDLE_SORT_KEY, "_reject").agg(
            F.max("_copy").alias("_copy"), F.sum("_copies").alias("_copies")
        )

    tagged = union_by_name(
        tag_rejects(feed, df) for feed, df in raw_tables.items()
    ).select(
        *CANDLE_KEY,
        "_reject",
        struct(*DEDUP_ORDER).alias("_copy"),
        lit(1).alias("_copies"),
    )
    deduplicated = aggregate_by_key_range(
        tagged, (*CANDLE_TIME_KEY, "_reject"), aggregate_duplicates
    )
    deduplicated = deduplicated.select(*CANDLE_KEY, "_copy.*", "_reject", "_copies")
    materialized = materialize(deduplicated, "staged", HIGH_COMPRESSION_CODEC)
    duplicate_index = explode(sequence(lit(1), col("_copies")))
    rejects = materialized.filter(isnotnull("_reject")).select(
        *SERIES_KEY, "_reject", "_copies"
    )
    rejects = materialize(rejects, "rejects", HIGH_COMPRESSION_CODEC).withColumn(
        "_copies", duplicate_index
    )
    staged = materialized.filter(isnull("_reject")).select(*_STAGED_COLUMNS)
    return staged, rejects.select(*SERIES_KEY, "_reject.*")


def build_staging_sql(feed: Feed, raw_query: str) -> str:
    """Build the SQL equivalent of ``stage_candles`` for one venue, as catalog views require SQL text.

    The load time, which comes first in the deduplication order, is aggregated separately. Queries
    that select only keys and load times then avoid shuffling the amounts.
    """
    epoch = sql_name(feed.epoch_field)
    amounts = {
        name: amount_sql(name) if feed.is_text(name) else name
        for name in AMOUNT_COLUMNS
    }
    conditions = [
        f"({name} IS NULL OR {value} IS NOT NULL)" for name, value in amounts.items()
    ]
    columns = [
        f"latest.{name}" if name in DEDUP_ORDER[1:] else name
        for name in _STAGED_COLUMNS
    ]
    return f"""
        SELECT {", ".join(columns)} FROM (
            SELECT {", ".join(CANDLE_KEY)}, max(_loaded_at) AS _loaded_at,
                max(struct({", ".join(DEDUP_ORDER)})) AS latest
            FROM (
                SELECT '{feed.venue}' AS venue, _venue_symbol AS venue_symbol,
                    _granularity AS granularity, {", ".join(LOAD_COLUMNS)},
                    timestampadd(
                        {feed.epoch_unit.period}, greatest(least({epoch}, {feed.last_epoch}), 0),
                        TIMESTAMP_NTZ '1970-01-01'
                    ) AS candle_start,
                    {", ".join(f"{value} AS {name}" for name, value in amounts.items())}
                FROM ({raw_query})
                WHERE {epoch} BETWEEN 0 AND {feed.last_epoch} AND {" AND ".join(conditions)}
                    AND _venue_symbol IS NOT NULL AND _granularity IS NOT NULL
            )
            GROUP BY {", ".join(CANDLE_SORT_KEY)}
        )
    """


def normalize_valid_rows(raw_tables: RawTables) -> DataFrame:
    """Convert valid raw rows to the common schema, keeping duplicates. Also supports streaming."""
    return union_by_name(_normalize_feed(feed, df) for feed, df in raw_tables.items())


def latest_copies(copies: DataFrame) -> DataFrame:
    """Deduplicate candles, keeping the most recently loaded record of each."""
    # In a struct, the decimals pass through the sorts as bytes instead of being decoded in each.
    packed = copies.withColumn("_copy", struct(*DEDUP_ORDER)).drop(*DEDUP_ORDER)
    latest = deduplicate(packed, CANDLE_SORT_KEY, [desc("_copy")])
    return latest.select("*", "_copy.*").select(*copies.columns)


def deduplicate_by_time_range(copies: DataFrame) -> DataFrame:
    """Apply ``latest_copies``, range-partitioning by time to prepare for writing hourly partitions."""
    return aggregate_by_key_range(copies, CANDLE_TIME_KEY, latest_copies)


def get_rejected_rows(raw_tables: RawTables) -> DataFrame:
    """Return the raw rows that fail staging validation, each with its first invalid field."""
    return union_by_name(_rejects(feed, df) for feed, df in raw_tables.items())


def landings(raw_tables: RawTables) -> DataFrame:
    """Return the series key, unconverted epoch and load metadata of every raw row, valid or not."""
    return union_by_name(
        df.select(*_series(feed), col(feed.epoch_field).alias("epoch"), *LOAD_COLUMNS)
        for feed, df in raw_tables.items()
    )


def filter_loaded_before(raw_tables: RawTables, cutoff: datetime) -> RawTables:
    """Filter the raw tables to rows loaded before ``cutoff``."""
    before_cutoff = col("_loaded_at") < utc_literal(cutoff)
    return {feed: df.filter(before_cutoff) for feed, df in raw_tables.items()}


def filter_loaded_between(
    raw_tables: RawTables, start: datetime, end: datetime
) -> RawTables:
    """Filter the raw tables to rows loaded in ``[start, end)``."""
    return {
        feed: df.filter(is_within("_loaded_at", start, end))
        for feed, df in raw_tables.items()
    }


def filter_starting_between(
    raw_tables: RawTables, start: datetime, end: datetime = datetime.max
) -> RawTables:
    """Filter the raw tables to candles that start in ``[start, end)``.

    The bounds use each venue's own epoch unit, so that predicate pushdown can skip Parquet files.
    """
    return {
        feed: df.filter(
            (col(feed.epoch_field) >= feed.first_epoch_from(start))
            & (col(feed.epoch_field) < feed.first_epoch_from(end))
        )
        for feed, df in raw_tables.items()
    }


def _field_validity_conditions(feed: Feed) -> dict[str, Column]:
    """Map each validated field to its validity condition. The conditions never evaluate to null."""
    text_columns = [name for name in AMOUNT_COLUMNS if feed.is_text(name)]
    return {
        "series": isnotnull("_venue_symbol") & isnotnull("_granularity"),
        "epoch": feed.has_start(),
        **{name: isnull(name) | is_amount(name) for name in text_columns},
    }


def _series(feed: Feed) -> list[Column]:
    return [
        lit(feed.venue).alias("venue"),
        col("_venue_symbol").alias("venue_symbol"),
        col("_granularity").alias("granularity"),
    ]


@cache
def _build_staging_expressions(feed: Feed) -> tuple[Column, list[ColumnOrName]]:
    """Build a feed's row validity condition and staged columns. Nearly every plan uses these."""
    amounts = [
        to_amount(name).alias(name) if feed.is_text(name) else name
        for name in AMOUNT_COLUMNS
    ]
    columns = [
        *_series(feed),
        feed.start().alias("candle_start"),
        *amounts,
        *LOAD_COLUMNS,
    ]
    return reduce(operator.and_, _field_validity_conditions(feed).values()), columns


def _normalize_feed(feed: Feed, df: DataFrame) -> DataFrame:
    is_valid, columns = _build_staging_expressions(feed)
    return df.filter(is_valid).select(columns)


@cache
def _reject_columns(feed: Feed) -> list[ColumnOrName]:
    """Build the columns describing a rejected row: epoch, first invalid field and load metadata."""
    conditions = _field_validity_conditions(feed)
    bad_field = coalesce(
        *[when(~is_valid, name) for name, is_valid in conditions.items()]
    )
    bad_text = when(~conditions["series"] | ~conditions["epoch"], None)
    for name in filter(feed.is_text, AMOUNT_COLUMNS):
        bad_text = bad_text.when(~conditions[name], col(name))
    return [
        col(feed.epoch_field).alias("epoch"),
        bad_field.alias("bad_field"),
        bad_text.cast("string").alias("bad_text"),
        *LOAD_COLUMNS,
    ]


def _rejects(feed: Feed, df: DataFrame) -> DataFrame:
    is_valid, _ = _build_staging_expressions(feed)
    return df.filter(~is_valid).select(*_series(feed), *_reject_columns(feed))
