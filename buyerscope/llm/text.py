"""Column expressions for ASCII text normalization, independent of script and locale."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_strip(text: Column) -> Column:
    """Trim leading and trailing ASCII whitespace, including vertical tabs and form feeds."""
    return F.btrim(text, F.lit(string.whitespace))
