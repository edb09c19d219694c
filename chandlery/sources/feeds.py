"""Per-venue feed definitions. Supporting a new venue requires only a ``Feed``, not a new model."""

import tomllib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    get,
    greatest,
    least,
    lit,
    map_entries,
    when,
)

from chandlery.functions.columns import evaluate_once
from chandlery.functions.json_text import (
    may_contain_quoted_json,
    blank_string_values,
    parse_json_strict,
)
from chandlery.functions.time import (
    EPOCH,
    as_utc,
    from_epoch_millis,
    from_epoch_seconds,
)
from chandlery.schema import AMOUNT_TYPE, AMOUNT_COLUMNS

CANDLE_ARRAYS_TYPE = "array<array<string>>"

# Metadata columns appended to every raw table, as (name, type, source column in the payload).
PROVENANCE_FIELDS = (
    ("_venue_symbol", "string", "venue_symbol"),
    ("_granularity", "string", "granularity"),
    ("_loaded_at", "timestamp_ntz", "fetched_at"),
    ("_batch_id", "string", "batch_id"),
)


@dataclass(frozen=True)
class EpochUnit:
    """The unit of a venue's Unix timestamps."""

    period: str
    length: timedelta
    to_utc: Callable[[Column], Column]


SECONDS = EpochUnit("second", timedelta(seconds=1), from_epoch_seconds)
MILLISECONDS = EpochUnit("millisecond", timedelta(milliseconds=1), from_epoch_millis)


def bare_candles(body: Column) -> Column:
    """Parse a body that is a top-level JSON array of candles."""
    return parse_json_strict(body, CANDLE_ARRAYS_TYPE)


def enveloped_candles(body: Column) -> Column:
    """Parse candles from the first ``result`` member other than the pagination cursor ``last``."""
    is_string = when(
        may_contain_quoted_json(body),
        _extract_first_member(blank_string_values(body)) == "",
    )
    return when(is_string, None).otherwise(
        evaluate_once(_extract_first_member(body), bare_candles)
    )


def _extract_first_member(body: Column) -> Column:
    """Return the first non-cursor ``result`` member as text, without decoding later members."""
    result = parse_json_strict(body, "struct<result:map<string,string>>")["result"]
    members = F.filter(map_entries(result), lambda member: member["key"] != "last")
    return get(array_append(members["value"], "[]"), 0)


@dataclass(frozen=True)
class Feed:
    """A venue's candle schema and request settings.

    ``fields`` lists each candle field's name and type in order, and must include ``epoch_field``
    and the five OHLCV columns. ``extract`` parses a JSON body into candles as string arrays, and
    returns null if the body has an unexpected structure. ``url`` is the request URL template. It
    supports ``{symbol}``, ``{granularity}`` and the candle duration as ``{seconds}`` or
    ``{minutes}``. ``page_limit`` is the maximum number of candles per request.
    """

    venue: str
    fields: tuple[tuple[str, str], ...]
    epoch_field: str
    epoch_unit: EpochUnit
    extract: Callable[[Column], Column] = bare_candles
    url: str | None = None
    page_limit: int = 500

    def __post_init__(self) -> None:
        if not self.venue.isidentifier():
            raise ValueError(
                f"the venue {self.venue!r} cannot be part of a table's name"
            )
        dtypes = dict(self.fields)
        if dtypes.get(self.epoch_field) != "bigint":
            raise ValueError(
                f"{self.venue} needs its epoch {self.epoch_field} as a bigint field"
            )
        if invalid_fields := [
            name
            for name in AMOUNT_COLUMNS
            if dtypes.get(name) not in ("string", AMOUNT_TYPE)
        ]:
            raise ValueError(
                f"{self.venue} needs {', '.join(invalid_fields)} as string or {AMOUNT_TYPE}"
            )

    @property
    def table(self) -> str:
        """The name of the venue's raw table."""
        return f"{self.venue}_ohlc"

    @property
    def raw_schema(self) -> str:
        """The raw table's DDL schema: the venue's fields followed by the provenance columns."""
        return ", ".join(
            f"`{name}` {dtype}"
            for name, dtype, *_ in (*self.fields, *PROVENANCE_FIELDS)
        )

    @property
    def last_epoch(self) -> int:
        """The maximum supported epoch value, at the end of the year 9999."""
        return (datetime.max - EPOCH) // self.epoch_unit.length

    def is_text(self, field: str) -> bool:
        """Return whether the field is stored as a string in the raw table."""
        return dict(self.fields)[field] == "string"

    def has_start(self) -> Column:
        """Return whether a raw row's epoch falls within the years 1970 to 9999."""
        epoch = col(self.epoch_field)
        return epoch.isNotNull() & epoch.between(0, self.last_epoch)

    def start(self) -> Column:
        """Return the UTC start timestamp of a raw row that passes ``has_start``.

        Clamping the epoch prevents overflow on invalid rows, even if Spark reorders the expression.
        It also makes the result non-nullable, so joins infer no extra null filters and all
        branches of a query plan can reuse one scan.
        """
        clamped = greatest(least(self.epoch_field, lit(self.last_epoch)), lit(0))
        return self.epoch_unit.to_utc(clamped)

    def first_epoch_from(self, timestamp: datetime) -> int:
        """Return the smallest epoch value at or after ``timestamp``."""
        return -((EPOCH - as_utc(timestamp)) // self.epoch_unit.length)


RawTables = dict[Feed, DataFrame]

# Each venue's candle fields are listed in the order they appear in its responses.
BRAMBLE = Feed(
    venue="bramble",
    fields=(
        ("open_time", "bigint"),
        ("open", "string"),
        ("high", "string"),
        ("low", "string"),
        ("close", "string"),
        ("volume", "string"),
        ("close_time", "bigint"),
        ("quote_asset_volume", "string"),
        ("number_of_trades", "bigint"),
        ("taker_buy_base_asset_volume", "string"),
        ("taker_buy_quote_asset_volume", "string"),
        ("ignore", "string"),
    ),
    epoch_field="open_time",
    epoch_unit=MILLISECONDS,
    url="https://feed.bramble.example/rest/bars?symbol={symbol}&width={granularity}&limit=500",
)
CINDER = Feed(
    venue="cinder",
    fields=(
        ("time", "bigint"),
        ("low", AMOUNT_TYPE),
        ("high", AMOUNT_TYPE),
        ("open", AMOUNT_TYPE),
        ("close", AMOUNT_TYPE),
        ("volume", AMOUNT_TYPE),
    ),
    epoch_field="time",
    epoch_unit=SECONDS,
    url="https://feed.cinder.example/markets/{symbol}/history?width={granularity}",
    page_limit=300,
)
KESTREL = Feed(
    venue="kestrel",
    fields=(
        ("time", "bigint"),
        ("open", "string"),
        ("high", "string"),
        ("low", "string"),
        ("close", "string"),
        ("vwap", "string"),
        ("volume", "string"),
        ("count", "bigint"),
    ),
    epoch_field="time",
    epoch_unit=SECONDS,
    extract=enveloped_candles,
    url="https://feed.kestrel.example/open/2/Bars?width={granularity}&symbol={symbol}",
    page_limit=720,
)
FEEDS = (BRAMBLE, CINDER, KESTREL)
VENUES = tuple(feed.venue for feed in FEEDS)


def select_feeds(feeds: Sequence[Feed], venues: Sequence[str] | None) -> list[Feed]:
    """Return the feeds for ``venues`` (all if ``None``). Unknown venues raise ``ValueError``."""
    if unknown_venues := set(venues or ()) - {feed.venue for feed in feeds}:
        raise ValueError(f"no feed is defined for {', '.join(sorted(unknown_venues))}")
    return [feed for feed in feeds if venues is None or feed.venue in venues]


def parse_feeds(toml_text: str) -> tuple[Feed, ...]:
    """Parse feed definitions from the ``[[feed]]`` tables of a TOML document.

    Each entry inherits from the built-in venue named by ``like`` and may override ``Feed`` fields.
    ``fields`` maps names to types, and ``epoch_unit`` is 'second' or 'millisecond'.
    """
    builtin_feeds = dict(zip(VENUES, FEEDS))
    units = {unit.period: unit for unit in (SECONDS, MILLISECONDS)}
    feeds = []
    for entry in tomllib.loads(toml_text)["feed"]:
        base_feed = builtin_feeds.get(entry.pop("like", None))
        if base_feed is None:
            raise ValueError(f"each feed must be like one of {', '.join(VENUES)}")
        entry["fields"] = tuple(dict(entry.get("fields", base_feed.fields)).items())
        entry["epoch_unit"] = units[
            entry.get("epoch_unit", base_feed.epoch_unit.period)
        ]
        feeds.append(replace(base_feed, **entry))
    return tuple(feeds)
