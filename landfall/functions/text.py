"""Text normalization functions that treat only U+0020 as a space."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, replace, translate, trim


def remove_spaces(text: Column) -> Column:
    """Remove all U+0020 spaces. Tabs, line breaks and non-breaking spaces are preserved."""
    return replace(text, lit(" "), lit(""))


def normalize_code(text: Column) -> Column:
    """Normalize a business code for comparison by removing spaces. Return null if the result is empty."""
    return nullif(remove_spaces(text), lit(""))


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces. Return null for null input."""
    return trim(text) == ""


def ascii_upper(text: Column) -> Column:
    """Uppercase only a to z, so that non-ASCII characters are never mapped to ASCII letters."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)
