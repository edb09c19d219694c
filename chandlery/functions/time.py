"""UTC ``timestamp_ntz`` functions whose results are independent of the session time zone.

``timestamp_millis``, ``date_trunc``, ``timestamp_diff`` and ``datetime`` literals all apply a time
zone conversion, giving incorrect results outside UTC or in a DST gap. These functions avoid them.
"""

from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    floor,
    lit,
    month,
    pmod,
    timestamp_add,
    unix_date,
    year,
)

from chandlery.functions.columns import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)

_MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}
_MICROS_PER_PERIOD = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
}
PERIODS = (*_MICROS_PER_PERIOD, "day", "week", *_MONTHS_PER_PERIOD)


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return as_utc(datetime.now(UTC))


def as_utc(moment: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def utc_literal(moment: date | datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal. A date is interpreted as midnight."""
    if isinstance(moment, datetime):
        moment = as_utc(moment)
    return lit(moment.isoformat()).cast("timestamp_ntz")


def from_epoch_millis(millis: ColumnOrName) -> Column:
    """Convert Unix epoch milliseconds to a UTC timestamp."""
    return add_periods(
        "millisecond", as_column(millis).cast("long"), utc_literal(EPOCH)
    )


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert Unix epoch seconds to a UTC timestamp."""
    return add_periods("second", as_column(seconds).cast("long"), utc_literal(EPOCH))


def utc_date(moment: ColumnOrName) -> Column:
    """Return the calendar date of a UTC timestamp."""
    return as_column(moment).cast("date")


def is_within(moment: ColumnOrName, start: datetime, end: datetime) -> Column:
    """Return whether the timestamp is in ``[start, end)``."""
    moment = as_column(moment)
    return (moment >= utc_literal(start)) & (moment < utc_literal(end))


def add_periods(period: str, count: Column | int, moment: ColumnOrName) -> Column:
    """Add ``count`` periods to a date or timestamp."""
    return timestamp_add(
        _known(period), lit(count), as_column(moment).cast("timestamp_ntz")
    )


def period_number(period: str, moment: ColumnOrName) -> Column:
    """Return the timestamp's period index, where period 0 contains 1970-01-01 00:00.

    Weeks begin on Monday.
    """
    period = _known(period)
    moment = as_column(moment).cast("timestamp_ntz")
    day = utc_date(moment)
    if period in _MONTHS_PER_PERIOD:
        return floor(
            ((year(day) - EPOCH.year) * 12 + month(day) - 1)
            / _MONTHS_PER_PERIOD[period]
        )
    if period == "week":
        return floor((unix_date(day) + EPOCH.weekday()) / 7)
    if period == "day":
        return unix_date(day).cast("long")
    seconds = (moment - utc_literal(EPOCH)).cast("decimal(18,6)")
    micros = (seconds * _MICROS_PER_PERIOD["second"]).cast("long")
    period_micros = lit(_MICROS_PER_PERIOD[period])
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def periods_between(period: str, start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the period boundaries between two timestamps, e.g. 23:59 to 00:00 is one day."""
    return period_number(period, end) - period_number(period, start)


def floor_time(moment: ColumnOrName, seconds: int) -> Column:
    """Round the timestamp down to the start of its epoch-aligned window of length ``seconds``."""
    epoch_seconds = period_number("second", moment)
    return from_epoch_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def _known(period: str) -> str:
    if period.lower() not in PERIODS:
        raise ValueError(f"period must be one of {', '.join(PERIODS)}, not {period!r}")
    return period.lower()
