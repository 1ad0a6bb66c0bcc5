"""CSV line splitting and strict parsing of typed fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from buyerscope.sources.schemas import MONEY, TIME

# Matches a field and its trailing comma. Possessive quantifiers prevent backtracking on long lines.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?!")[^,]*+),'

# The only accepted format for each type.
_TYPE_PATTERNS = {
    "smallint": r"[0-9]+",
    MONEY: r"-?[0-9]{1,16}(\.[0-9]{1,2})?",
    TIME: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}

MISSING_VALUES = ("", "NaN")


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into untrimmed fields, returning null if a quoted field is malformed."""
    terminated_line = F.concat(line, F.lit(","))
    unquoted_fields = F.transform(
        F.regexp_extract_all(terminated_line, F.lit(_FIELD_PATTERN)), _unquote
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated_line.rlike(rf"\A(?:{_FIELD_PATTERN})++\z"), unquoted_fields
    )


def parse_field(text: Column, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning null for missing, malformed or invalid values."""
    if data_type == "string":
        return F.when(~text.isin(*MISSING_VALUES), text)
    return F.when(
        text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z"), text.try_cast(data_type)
    )
