"""Deterministic hash-based surrogate keys."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, lit, md5

from chandlery.functions.columns import ColumnOrName, as_column

# Field separator and null placeholder used in the hash input.
# Changing either value breaks compatibility with keys already stored in warehouses.
FIELD_SEPARATOR = "-"
NULL_MARKER = "_dbt_utils_surrogate_key_null_"


def surrogate_key(
    fields: Sequence[ColumnOrName], *, null_as_empty: bool = False
) -> Column:
    """Return the MD5 hex digest of the fields, cast to strings and concatenated.

    The separator is not escaped, so ``('a-b', 'c')`` and ``('a', 'b-c')`` collide.
    ``null_as_empty`` enables the legacy behavior, which hashes null as an empty string.
    """
    null_marker = lit("" if null_as_empty else NULL_MARKER)
    string_cols = [
        coalesce(as_column(field).try_cast("string"), null_marker) for field in fields
    ]
    return md5(concat_ws(FIELD_SEPARATOR, *string_cols))
