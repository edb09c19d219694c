"""Convert free text to safe identifiers."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_replace

from chandlery.functions.columns import ColumnOrName

# (pattern, replacement) pairs, applied in order to lowercased text.
_SLUG_RULES = (
    ("[ -]+", "_"),
    ("[^a-z0-9_]+", ""),
    ("^(?=[0-9])", "_"),
)


def slugify(text: ColumnOrName) -> Column:
    """Normalize text to ``a-z``, ``0-9`` and ``_``, with no leading digit. Null becomes ''."""
    slug = lower(coalesce(text, lit("")))
    for pattern, replacement in _SLUG_RULES:
        slug = regexp_replace(slug, pattern, replacement)
    return slug


def slugify_name(name: str) -> str:
    """Apply the ``slugify`` rules to a Python string, such as a generated column name."""
    slug = name.lower()
    for pattern, replacement in _SLUG_RULES:
        slug = re.sub(pattern, replacement, slug)
    return slug
