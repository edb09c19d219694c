"""Validate venue responses and parse the valid ones into raw table rows.

All transformations are row-level, require no shuffle, and also support streaming DataFrames.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from chandlery.functions.amounts import is_amount, to_amount
from chandlery.functions.columns import ColumnOrName, case_when, evaluate_once
from chandlery.functions.json_text import blank_string_values, quote_numbers
from chandlery.schema import AMOUNT_TYPE
from chandlery.sources.feeds import FEEDS, PROVENANCE_FIELDS, Feed

OK = "ok"
HTTP_ERROR = "http_error"
BAD_BODY = "bad_body"
BAD_WIDTH = "bad_width"
BAD_VALUE = "bad_value"


def http_succeeded() -> Column:
    """Return whether a response has a 2xx status."""
    return isnotnull("http_status") & col("http_status").between(200, 299)


def extract_candles(
    feeds: Sequence[Feed] = FEEDS, body: ColumnOrName = "body"
) -> Column:
    """Extract the candles from ``body`` as string arrays, preserving values verbatim.

    Returns null if the ``venue`` is unknown or the body does not match its response format.
    """

    def extract(text: Column) -> Column:
        return case_when("venue", {feed.venue: feed.extract(text) for feed in feeds})

    candles = evaluate_once(quote_numbers(body), extract)
    return evaluate_once(candles, lambda parsed: when(~exists(parsed, isnull), parsed))


def validate_payloads(payloads: DataFrame, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Validate each ``body``, replacing it with ``candles`` and the validation results.

    Results include ``status``, ``reason`` and ``rows_landed``. One invalid candle fails the entire
    response. The status is the first that applies of 'http_error', 'bad_body', 'bad_width' and
    'bad_value', otherwise 'ok'. ``row_index`` and ``found_width`` describe the first candle whose
    field count differs from ``expected_width``.
    """
    parsed, checks, result = _build_validation_expressions(tuple(feeds))
    return (
        payloads.select("*", parsed)
        .drop("body")
        .withColumns(checks)
        .withColumn("found_width", array_size(get("candles", "row_index")))
        .withColumn("_verdict", result)
        .select("*", "_verdict.*")
        .drop("_verdict", "_bad_field", "_nested")
    )


def raw_rows(validated: DataFrame, feed: Feed) -> DataFrame:
    """Explode a venue's valid responses into one row per candle, using its raw table schema."""
    fields, provenance = _raw_columns(feed)
    valid_candles = when(col("status") == OK, col("candles"))
    return (
        validated.filter(col("venue") == feed.venue)
        .withColumn("candle", explode(valid_candles))
        .select(*fields, *provenance)
    )


def get_width_errors(validated: DataFrame) -> DataFrame:
    """Return responses whose candles have an unexpected field count, indicating schema drift."""
    mismatched_candles = F.filter(
        "candles", lambda candle: size(candle) != col("expected_width")
    )
    return validated.filter(isnotnull("row_index")).select(
        "payload_id",
        "venue",
        "row_index",
        "found_width",
        "expected_width",
        size(mismatched_candles).cast("long").alias("bad_rows"),
    )


def _cast_field(text: Column, dtype: str) -> Column:
    """Cast a field to ``dtype``, or return null. Integers may be written as 5.0 or 5e0."""
    if dtype == AMOUNT_TYPE:
        return when(is_amount(text), to_amount(text))
    if dtype == "bigint":
        integral_value = evaluate_once(
            _cast_field(text, AMOUNT_TYPE), lambda value: when(value % 1 == 0, value)
        )
        return coalesce(text.try_cast(dtype), integral_value.try_cast(dtype))
    return text.try_cast(dtype)


def _first_bad_field(feed: Feed) -> Column:
    def find_invalid_field(candle: Column) -> Column:
        invalid_fields = []
        for index, (name, dtype) in enumerate(feed.fields):
            text = get(candle, index)
            if dtype == AMOUNT_TYPE:
                invalid_fields.append(when(~is_amount(text), name))
            elif dtype != "string":
                invalid_fields.append(
                    when(text.isNotNull() & _cast_field(text, dtype).isNull(), name)
                )
        return coalesce(*invalid_fields)

    return get(array_compact(transform("candles", find_invalid_field)), 0)


def _has_nested_value(candles: Column) -> Column:
    """Return whether any field starts with a JSON array or object delimiter."""
    return exists(
        flatten(candles), lambda text: text.startswith("[") | text.startswith("{")
    )


@cache
def _build_validation_expressions(
    feeds: tuple[Feed, ...],
) -> tuple[Column, dict[str, Column], Column]:
    """Build the expressions that parse the body, run the checks and derive the result."""

    def add_nested_flag(candles: Column) -> Column:
        # Reparse the body only if a field looks nested, to distinguish nested JSON from a string.
        is_nested = when(
            _has_nested_value(candles),
            _has_nested_value(extract_candles(feeds, blank_string_values("body"))),
        )
        return struct(candles.alias("candles"), is_nested.alias("_nested"))

    # A generator blocks predicate pushdown, so downstream steps cannot repeat the parse.
    candles = array(when(http_succeeded(), extract_candles(feeds)))
    parsed = inline(transform(candles, add_nested_flag))

    width = case_when("venue", {feed.venue: len(feed.fields) for feed in feeds})
    mismatch_indices = transform(
        "candles", lambda candle, index: when(size(candle) != width, index)
    )
    checks = {
        "expected_width": width,
        "row_index": array_min(mismatch_indices),
        "_bad_field": case_when(
            "venue", {feed.venue: _first_bad_field(feed) for feed in feeds}
        ),
    }

    def build_result(
        status: str, reason: Column | str | None, row_count: Column | int = 0
    ) -> Column:
        return struct(
            lit(status).alias("status"),
            lit(reason).cast("string").alias("reason"),
            lit(row_count).cast("long").alias("rows_landed"),
        )

    http_reason = coalesce(
        concat(lit("HTTP status "), "http_status"), lit("no response")
    )
    width_reason = format_string(
        "candle %d has %d fields instead of %d",
        "row_index",
        "found_width",
        "expected_width",
    )
    type_reason = format_string(
        "a value of %s does not have that column's type", "_bad_field"
    )
    result = (
        when(~http_succeeded(), build_result(HTTP_ERROR, http_reason))
        .when(isnull("expected_width"), build_result(BAD_BODY, "unknown venue"))
        .when(
            isnull("candles"), build_result(BAD_BODY, "not JSON in the venue's shape")
        )
        .when(isnotnull("row_index"), build_result(BAD_WIDTH, width_reason))
        .when(isnotnull("_bad_field"), build_result(BAD_VALUE, type_reason))
        .when(
            col("_nested"),
            build_result(BAD_VALUE, "a field holds an array or an object"),
        )
        .otherwise(build_result(OK, None, size("candles")))
    )
    return parsed, checks, result


@cache
def _raw_columns(feed: Feed) -> tuple[list[Column], list[Column]]:
    fields = [
        _cast_field(col("candle")[index], dtype).alias(name)
        for index, (name, dtype) in enumerate(feed.fields)
    ]
    return fields, [col(source).alias(name) for name, _, source in PROVENANCE_FIELDS]
