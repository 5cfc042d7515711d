"""Strict casting of raw strings to column types.

Spark's casts trim whitespace and accept many formats ("1e3", "2019-3-1", "+7"). Here a raw value must fully match
its type's pattern before it is cast, and invalid or out-of-range values become null instead of raising an error.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that represent a missing value.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")

INTEGER_PATTERN = "-?[0-9]+"
DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"

_PATTERNS_BY_TYPE = {
    "int": INTEGER_PATTERN,
    "decimal": f"{INTEGER_PATTERN}([.][0-9]+)?",
    "timestamp_ntz": f"{DATE_PATTERN}( {TIME_PATTERN})?",
}


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    """Cast `text` to `data_type`; null if it does not fully match `pattern` or the cast fails."""
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_as(text: Column, data_type: str) -> Column:
    """Parse `text` as a string, integer, decimal or timestamp; null if invalid.

    Source integers must fit in 32 bits, even for bigint columns. Decimals are rounded half away from zero.
    """
    if data_type == "string":
        return text
    if data_type == "bigint":
        return parse_as(text, "int").cast(data_type)
    return cast_if_matches(
        text, _PATTERNS_BY_TYPE[data_type.partition("(")[0]], data_type
    )
