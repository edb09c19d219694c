"""Plan the minimum number of requests needed to backfill missing candles in each series."""

import sys
from collections.abc import Iterator, Mapping
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    col,
    collect_list,
    explode,
    expr,
    floor,
    sort_array,
    struct,
)

from chandlery.functions.columns import case_when
from chandlery.functions.time import from_epoch_seconds, is_within, period_number
from chandlery.schema import GRANULARITY_SECONDS, SERIES_KEY
from chandlery.sources.feeds import FEEDS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_LIMITS = {feed.venue: feed.page_limit for feed in FEEDS}

_WORD_BITS = 64


def plan_catch_up(
    candles: DataFrame,
    start: datetime,
    end: datetime,
    page_limits: Mapping[str, int] = PAGE_LIMITS,
) -> DataFrame:
    """Return one row per backfill request, with ``first_start``, ``last_start`` and slot counts.

    A series has a slot at every multiple of its granularity in ``[start, end)``. A slot is missing
    if it is empty and lies between two populated slots. To minimize the request count, each request
    starts at the earliest uncovered missing slot and ends at the last one within the venue's page
    limit. Venues without a page limit and granularities of unknown duration are skipped.

    Each request depends on the previous one, so a series must be planned in a single task. It is
    first aggregated into a bitmap with one bit per slot, which avoids shuffling the candle rows.
    """
    if min(page_limits.values()) < 1:
        raise ValueError("a page holds at least one candle")
    step = case_when("granularity", GRANULARITY_SECONDS)
    slot = floor(period_number("second", "candle_start") / step)
    is_aligned = col("candle_start") == from_epoch_seconds(slot * step)
    aligned_candles = candles.filter(is_within("candle_start", start, end) & is_aligned)
    bitmap_words = (
        aligned_candles.filter(col("venue").isin(*page_limits))
        .withColumn("slot", slot)
        .groupBy(*SERIES_KEY, floor(col("slot") / _WORD_BITS).alias("word"))
        .agg(
            bit_or(expr(f"shiftleft(1L, int(pmod(slot, {_WORD_BITS})))")).alias("bits")
        )
    )
    bitmap = sort_array(collect_list(struct("word", "bits")))
    plan_udf = arrow_udf(_plan_series, "array<array<long>>")
    series_bitmaps = bitmap_words.groupBy(*SERIES_KEY).agg(bitmap.alias("bitmap"))
    requests = plan_udf("bitmap", case_when("venue", page_limits))
    first_slot, last_slot, missing_count = (col("request")[index] for index in range(3))
    return series_bitmaps.withColumn("request", explode(requests)).select(
        *SERIES_KEY,
        from_epoch_seconds(first_slot * step).alias("first_start"),
        from_epoch_seconds(last_slot * step).alias("last_start"),
        (last_slot - first_slot + 1).alias("slot_count"),
        missing_count.alias("missing_count"),
    )


def _plan_series(bitmaps: pa.Array, limits: pa.Array) -> pa.Array:
    plans = [
        list(
            _group_slots_into_requests(
                _find_missing_slots(*bitmap.values.flatten()), limit
            )
        )
        for bitmap, limit in zip(bitmaps, limits.to_pylist())
    ]
    return pa.array(plans, pa.list_(pa.list_(pa.int64())))


def _find_missing_slots(word_indices: pa.Array, bits: pa.Array) -> np.ndarray:
    word_indices = word_indices.to_numpy()
    dense_bitmap = np.zeros(word_indices[-1] - word_indices[0] + 1, "<i8")
    dense_bitmap[word_indices - word_indices[0]] = bits
    is_populated = np.unpackbits(dense_bitmap.view(np.uint8), bitorder="little")
    first_populated_slot = word_indices[0] * _WORD_BITS + is_populated.argmax()
    return first_populated_slot + np.flatnonzero(np.trim_zeros(is_populated) == 0)


def _group_slots_into_requests(
    missing_slots: np.ndarray, page_limit: int
) -> Iterator[list[int]]:
    """Yield the first slot, last slot and missing slot count for each request."""
    start = 0
    while start < len(missing_slots):
        stop = np.searchsorted(missing_slots, missing_slots[start] + page_limit)
        yield [missing_slots[start], missing_slots[stop - 1], stop - start]
        start = stop
