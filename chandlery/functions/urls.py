"""Parsers for logged URLs. Unlike ``parse_url``, these accept malformed and scheme-less URLs.

Matching is case-sensitive and values are not URL-decoded.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_extract,
    replace,
    split_part,
    substring_index,
    when,
)

from chandlery.functions.columns import ColumnOrName, as_column

# Schemes to strip before splitting a URL.
_APP_SCHEME = "android-app://"
_WEB_SCHEMES = ("http://", "https://")


def url_host(url: ColumnOrName) -> Column:
    """Extract the host and any port: the text between the scheme and the first ``/`` or ``?``."""
    return regexp_extract(
        _strip_schemes(url, _APP_SCHEME, *_WEB_SCHEMES), r"\A[^/?]*", 0
    )


def url_path(url: ColumnOrName) -> Column:
    """Extract the path: the text between the first ``/`` after the scheme and the query string.

    Without a ``/``, returns '' if there is a query string, otherwise everything after the scheme.
    """
    stripped_url = _strip_schemes(url, *_WEB_SCHEMES)
    return when(
        stripped_url.rlike("[/?]"), regexp_extract(stripped_url, "/([^?]*)", 1)
    ).otherwise(stripped_url)


def url_parameter(url: ColumnOrName, name: str, *, strict: bool = False) -> Column:
    """Extract the first value of a query parameter, or null if it is missing or empty.

    By default ``limit`` also matches ``rate_limit=``, and a ``#fragment`` is part of the value.
    ``strict`` matches exact names only and ignores the fragment.
    """
    if strict:
        pattern = f"[?&]{re.escape(name)}=([^&]*)"
        value = regexp_extract(substring_index(url, "#", 1), pattern, 1)
    else:
        value = substring_index(split_part(url, lit(f"{name}="), lit(2)), "&", 1)
    return nullif(value, lit(""))


def _strip_schemes(url: ColumnOrName, *schemes: str) -> Column:
    stripped_url = as_column(url)
    for scheme in schemes:
        stripped_url = replace(stripped_url, lit(scheme))
    return stripped_url
