"""Test data builders. All symbols, prices and payloads are synthetic."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql.types import StructType

from chandlery.functions.time import EPOCH
from chandlery.schema import (
    AMOUNT_TYPE,
    AMOUNT_COLUMNS,
    FACT_SCHEMA,
    PAIR_MAP_SCHEMA,
    PAYLOAD_SCHEMA,
)
from chandlery.sources.feeds import FEEDS, VENUES
from chandlery.storage.table import create_small_df, table_path

# Daylight saving time starts in New York on this date: 02:00 jumps to 03:00.
MIDNIGHT = datetime(2026, 3, 8)


def hour(number):
    return MIDNIGHT + timedelta(hours=number)


def to_decimal(value):
    return None if value is None else Decimal(str(value))


def table(spark, schema, rows):
    """Build a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    column_names = StructType.fromDDL(schema).names
    rows = [
        tuple(map(row.get, column_names)) if isinstance(row, dict) else row
        for row in rows
    ]
    return create_small_df(spark, rows, schema)


def evaluate(spark, schema, rows, column):
    """Evaluate ``column`` for each row, in input order, using codegen as a real job would."""
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    result_df = (
        table(spark, f"number int, {schema}", indexed_rows)
        .repartition(1)
        .select("number", column)
    )
    return [value for _, value in sorted(result_df.collect())]


def copy(venue, start, close, loaded=None, symbol="AB", granularity="1h", **other):
    """Build a raw candle. Times are hours after midnight; ``loaded`` defaults to ``start + 1``."""
    return {
        "venue": venue,
        "start": hour(start),
        **dict.fromkeys(AMOUNT_COLUMNS, close),
        "volume": 1,
        "_venue_symbol": symbol,
        "_granularity": granularity,
        "_loaded_at": hour(start + 1 if loaded is None else loaded),
        "_batch_id": "batch",
        **other,
    }


def raw_tables(spark, records):
    """Build a raw DataFrame per feed, using each venue's columns, types and units."""

    def to_raw_row(feed, row):
        row = {feed.epoch_field: (row["start"] - EPOCH) // feed.epoch_unit.length} | row
        for name, data_type in feed.fields:
            if name in AMOUNT_COLUMNS and row[name] is not None:
                row[name] = (
                    to_decimal(row[name])
                    if data_type == AMOUNT_TYPE
                    else str(row[name])
                )
        return row

    def get_raw_rows(feed):
        return [to_raw_row(feed, row) for row in records if row["venue"] == feed.venue]

    return {feed: table(spark, feed.raw_schema, get_raw_rows(feed)) for feed in FEEDS}


def append_raw_rows(spark, target_dir, records):
    """Append candle records to the raw tables in ``target_dir``."""
    for feed, raw_df in raw_tables(spark, records).items():
        if any(row["venue"] == feed.venue for row in records):
            raw_df.coalesce(1).write.parquet(
                table_path(target_dir, feed.table), "append"
            )


def pair_map(spark, symbols=("AB",)):
    """Build a pair map that maps each symbol to ``<symbol>-USD`` on every venue."""
    rows = [
        (venue, symbol, f"{symbol}-USD", symbol, "USD")
        for venue in VENUES
        for symbol in symbols
    ]
    return table(spark, PAIR_MAP_SCHEMA, rows)


def candle(venue, start, close, pair="AB-USD", **other):
    """Build a fact table row."""
    base, quote = pair.split("-")
    return {
        "venue": venue,
        "venue_symbol": pair,
        "asset_pair": pair,
        "base_asset": base,
        "quote_asset": quote,
        "granularity": "1h",
        "candle_start": hour(start),
        "close": to_decimal(close),
        **other,
    }


def fact(spark, candles):
    return table(spark, FACT_SCHEMA, candles)


def payloads(spark, responses, first_id=0):
    """Build a payload DataFrame from dicts with at least a venue and a body."""
    defaults = {
        "batch_id": "batch",
        "venue_symbol": "AB",
        "granularity": "1h",
        "fetched_at": hour(2.5),
        "http_status": 200,
    }
    rows = [
        defaults | {"payload_id": n} | response
        for n, response in enumerate(responses, first_id)
    ]
    return table(spark, PAYLOAD_SCHEMA, rows)


def get_file_mtimes(path):
    """Map each data file under ``path`` to its modification time."""
    return {file: file.stat().st_mtime_ns for file in Path(path).rglob("part-*")}


def executed_plan(df):
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
