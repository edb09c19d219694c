"""Suggest an asset pair for each unmapped symbol by matching its prices.

A candle matches, and votes for, a pair if another venue's close for that pair and hour is within
0.5% of its own. Closes are joined only within narrow price bands of the same hour. A dense band,
such as the one holding all USD stablecoins, would still degenerate into a cross join. To limit
this, symbols with identical closes are deduplicated, the neighbouring pair that sorts first by name
is checked before any search, and candles in dense bands are searched only while they can change the
winner. The result is exact.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    concat_ws,
    conv,
    count,
    count_distinct,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    log2,
    pmod,
    sha2,
    struct,
    substring,
    try_multiply,
    when,
    zeroifnull,
)

from chandlery.functions.amounts import to_unscaled
from chandlery.operators.candles import filter_hourly
from chandlery.operators.dedupe import deduplicate
from chandlery.operators.joins import join_lookup
from chandlery.operators.sets import union_by_name
from chandlery.schema import SYMBOL_KEY
from chandlery.storage.scratch import materialize

# Closes match when they differ by at most the mapped close divided by this value.
_INVERSE_TOLERANCE = 200
_BAND_WIDTH = -math.log(1 - 1.001 / _INVERSE_TOLERANCE)
_BAND_JOIN_KEY = ("candle_start", "band")

# Number of candles per symbol searched for an initial leader, regardless of band density. The same
# number is searched beyond a candidate's allowed misses, to filter out coincidental matches.
_PROBE_COUNT = 4
_TIERS_PER_SIZE = 1_024


def suggest_pairs(
    staged: DataFrame, pair_map: DataFrame, *, crowded: int = 1_000
) -> DataFrame:
    """Return the pair matching the most hourly candles of each unmapped symbol, with that count.

    Ties are broken by ascending pair name. ``crowded`` is the number of neighbouring mapped closes
    above which a candle's band is treated as dense; it affects performance, never the result.
    """
    closes = materialize(
        join_lookup(
            filter_hourly(staged).filter(col("close") > 0), pair_map, SYMBOL_KEY, "left"
        )
        .withColumn("price", col("close").cast("double"))
        .withColumn("band", floor(log("price") / _BAND_WIDTH))
        .select(*SYMBOL_KEY, "asset_pair", *_BAND_JOIN_KEY, "close", "price"),
        "closes",
    )
    mapped = closes.filter(isnotnull("asset_pair")).select(
        "asset_pair", *_BAND_JOIN_KEY, struct("venue", "close", "price").alias("mapped")
    )
    unmapped = closes.filter(isnull("asset_pair")).drop("asset_pair")
    symbols = materialize(_with_canonical_symbol(unmapped), "symbols")
    canonical_symbols = symbols.filter("venue_symbol = twin").select(
        *SYMBOL_KEY, "candle_count"
    )
    unmapped = join_lookup(unmapped, canonical_symbols, SYMBOL_KEY)
    resolved = materialize(_find_guaranteed_winners(unmapped, mapped), "obvious")
    unresolved = join_lookup(unmapped, resolved.select(*SYMBOL_KEY), SYMBOL_KEY, "anti")
    candles = materialize(_rank_by_neighbour_count(unresolved, mapped), "unmapped")

    in_first_pass = (col("crowd") <= crowded) | (col("rank") <= _PROBE_COUNT)
    votes = _count_all_votes(candles.filter(in_first_pass), mapped)
    if not candles.filter(~in_first_pass).isEmpty():
        votes = _complete_vote_counts(
            materialize(votes, "votes"), candles.filter(~in_first_pass), mapped
        )

    winners = (
        _select_top_pairs(votes)
        .unionByName(resolved)
        .withColumnRenamed("venue_symbol", "twin")
    )
    return join_lookup(symbols, winners, ["venue", "twin"], "left").select(
        *SYMBOL_KEY,
        "candle_count",
        col("asset_pair").alias("suggested_pair"),
        zeroifnull("votes").alias("agreeing_count"),
    )


def _with_canonical_symbol(candles: DataFrame) -> DataFrame:
    """Return each symbol's ``candle_count`` and canonical symbol (``twin``).

    The canonical symbol is the first by name on the same venue with identical closes.
    """
    digest = sha2(concat_ws(" ", "candle_start", "close"), 256)
    chunks = [
        conv(substring(digest, pos, 15), 16, 10).cast("long") for pos in (1, 16, 31)
    ]
    symbols = candles.groupBy(*SYMBOL_KEY).agg(
        count("*").alias("candle_count"), array(*map(bit_xor, chunks)).alias("closes")
    )
    canonical_symbols = symbols.groupBy("venue", "closes").agg(
        F.min("venue_symbol").alias("twin")
    )
    return join_lookup(symbols, canonical_symbols, ["venue", "closes"]).drop("closes")


def _find_guaranteed_winners(candles: DataFrame, mapped: DataFrame) -> DataFrame:
    """Return the winning pairs that can be determined without a full search, with their votes.

    A pair that neighbours all of a symbol's candles cannot sort before any candle's minimum
    neighbouring pair name. If the maximum of those names matches every candle that has a neighbour,
    no other pair can have more votes or win the tie-break.
    """
    min_names = mapped.groupBy(*_BAND_JOIN_KEY, col("mapped.venue").alias("elsewhere"))
    min_names = min_names.agg(F.min("asset_pair").alias("name"))
    neighbours = join_lookup(
        _with_adjacent_bands(candles), min_names, _BAND_JOIN_KEY
    ).filter("venue != elsewhere")
    per_candle = neighbours.groupBy(*SYMBOL_KEY, "candle_start").agg(
        F.min("name").alias("name")
    )
    candidates = per_candle.groupBy(*SYMBOL_KEY).agg(F.max("name"), count("*"))
    candidates = materialize(
        candidates.toDF(*SYMBOL_KEY, "asset_pair", "votes"), "guesses"
    )
    return _count_candidate_votes(candidates, candles, mapped).intersect(candidates)


def _rank_by_neighbour_count(unmapped: DataFrame, mapped: DataFrame) -> DataFrame:
    """Add each candle's count of neighbouring mapped closes (``crowd``) and its ``rank`` by count.

    To avoid sorting a long series, a symbol's candles are bucketed into a bounded number of tiers
    whose members share a rank. At least n candles have a rank of n or less.
    """
    neighbour_counts = _with_adjacent_bands(mapped.groupBy(*_BAND_JOIN_KEY).count())
    neighbour_counts = neighbour_counts.groupBy(*_BAND_JOIN_KEY).agg(
        F.sum("count").alias("crowd")
    )
    size_class = floor(log2(col("crowd") + 1))
    tier = size_class * _TIERS_PER_SIZE + pmod(
        F.hash("candle_start"), lit(_TIERS_PER_SIZE)
    )
    candles = join_lookup(unmapped, neighbour_counts, _BAND_JOIN_KEY, "left").fillna(
        0, ["crowd"]
    )
    candles = candles.withColumn("tier", tier)

    running_count = F.sum("count").over(Window.partitionBy(*SYMBOL_KEY).orderBy("tier"))
    rank = (running_count - col("count") + 1).alias("rank")
    tiers = (
        candles.groupBy(*SYMBOL_KEY, "tier").count().select(*SYMBOL_KEY, "tier", rank)
    )
    return join_lookup(candles, tiers, [*SYMBOL_KEY, "tier"])


def _complete_vote_counts(
    votes: DataFrame, remaining: DataFrame, mapped: DataFrame
) -> DataFrame:
    """Return total votes, including the ``remaining`` candles, for every pair that can still win."""
    leaders = _select_top_pairs(votes)
    leader_votes = _sum_votes(
        leaders, _count_candidate_votes(leaders, remaining, mapped)
    ).toDF(*SYMBOL_KEY, "leader", "bar")
    leader_votes = materialize(leader_votes, "bar")

    # A pair that misses more candles than the leader cannot win, so the search can skip it.
    allowed_misses = col("candle_count") - zeroifnull("bar")
    must_search = col("rank") <= allowed_misses + _PROBE_COUNT
    remaining = join_lookup(remaining, leader_votes, SYMBOL_KEY, "left")
    votes = _sum_votes(votes, _count_all_votes(remaining.filter(must_search), mapped))
    unsearched = remaining.filter(~must_search)

    bounds = leader_votes.join(
        unsearched.groupBy(*SYMBOL_KEY).count(), list(SYMBOL_KEY), "left"
    )
    max_possible_votes = col("votes") + zeroifnull("count")
    wins_tie = (max_possible_votes == col("bar")) & (col("asset_pair") <= col("leader"))
    candidates = join_lookup(votes, bounds, SYMBOL_KEY, "left").filter(
        (max_possible_votes > zeroifnull("bar")) | wins_tie
    )
    candidates = materialize(candidates.select(*votes.columns), "rivals")
    return _sum_votes(
        candidates, _count_candidate_votes(candidates, unsearched, mapped)
    )


def _count_all_votes(candles: DataFrame, mapped: DataFrame) -> DataFrame:
    """Count the candles' votes for every matching pair."""
    return _count_votes(
        join_lookup(_with_adjacent_bands(candles), mapped, _BAND_JOIN_KEY)
    )


def _count_candidate_votes(
    candidates: DataFrame, candles: DataFrame, mapped: DataFrame
) -> DataFrame:
    """Count the candles' votes for their symbol's candidate pairs only."""
    candidate_candles = join_lookup(
        candles.drop("band"), candidates.select(*SYMBOL_KEY, "asset_pair"), SYMBOL_KEY
    )
    return _count_votes(
        join_lookup(candidate_candles, mapped, ["asset_pair", "candle_start"])
    )


def _count_votes(meetings: DataFrame) -> DataFrame:
    matches = meetings.filter(
        (col("venue") != col("mapped.venue")) & _is_within_tolerance()
    )
    votes = count_distinct("candle_start").alias("votes")
    return matches.groupBy(*SYMBOL_KEY, "asset_pair").agg(votes)


def _is_within_tolerance() -> Column:
    """Compare closes as doubles, using exact arithmetic where rounding could change the result."""
    tolerance_ratio = F.abs(col("price") / col("mapped.price") - 1) * _INVERSE_TOLERANCE
    close = to_unscaled("close")
    mapped_close = to_unscaled("mapped.close")
    exact_check = (
        try_multiply(
            greatest(close - mapped_close, mapped_close - close),
            lit(_INVERSE_TOLERANCE),
        )
        <= mapped_close
    )
    return when(F.abs(tolerance_ratio - 1) > 1e-9, tolerance_ratio < 1).otherwise(
        exact_check
    )


def _with_adjacent_bands(rows: DataFrame) -> DataFrame:
    band = col("band")
    return rows.withColumn("band", explode(array(band - 1, band, band + 1)))


def _sum_votes(*votes: DataFrame) -> DataFrame:
    return (
        union_by_name(votes)
        .groupBy(*SYMBOL_KEY, "asset_pair")
        .agg(F.sum("votes").alias("votes"))
    )


def _select_top_pairs(votes: DataFrame) -> DataFrame:
    return deduplicate(votes, SYMBOL_KEY, [desc("votes"), "asset_pair"])
