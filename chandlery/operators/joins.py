"""Join helpers that tolerate skewed keys."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    first,
    lit,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from chandlery.functions.columns import quoted

_FILTER_WORDS = 2**20


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup with one or a few rows per key. Key types must match.

    There is no broadcast hint, because lookups grow with the number of symbols. Spark broadcasts
    the lookup if its measured size is small. Otherwise it shuffles both sides, and adaptive query
    execution (AQE) splits a skewed partition across many tasks.

    AQE does not split a join that shares its partitioning with the preceding or following operator.
    Adding a hash of the key to the join condition gives the join its own partitioning.
    """
    key_aliases = {name: f"_lookup_{name}" for name in key}
    join_conditions = [xxhash64(*key_aliases) == xxhash64(*key_aliases.values())]
    join_conditions += [col(name) == col(alias) for name, alias in key_aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return df.join(lookup.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches for ``keys`` and definite non-matches.

    The keys are broadcast as a Bloom filter of bounded size, so a subsequent join only needs to
    shuffle the possible matches. The key columns must have the same names and types as in ``df``.
    """
    key_hash = xxhash64(*map(quoted, keys.columns))
    one = lit(1).cast("long")
    bit_positions = (
        shiftrightunsigned(key_hash, shift).cast("int") % 64 for shift in (52, 58)
    )
    first_bit, second_bit = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    mask = first_bit.bitwiseOR(second_bit)
    bloom_filter = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_contain, "semi"), df.join(
        bloom_filter, might_contain, "anti"
    )


def scalar_subquery(query: DataFrame, default: Any = None) -> Column:
    """Return the first column of a query's first row as a scalar subquery. The query runs once.

    ``default`` is used when the query returns no rows, but not when that value is null.
    """
    first_value = first(quoted(query.columns[0]))
    return (
        query.limit(1)
        .agg(when(count("*") > 0, first_value).otherwise(default))
        .scalar()
    )


def filter_to_max(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows where ``column`` equals its maximum, such as the latest snapshot of a file."""
    return df.filter(col(column) == df.agg(F.max(column)).scalar())
