"""Strict CSV record parsing. Detects malformed quoting, which `from_csv` silently repairs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketyard.functions.values import null_if_missing

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^",]*+)'


def split_record(text: Column, num_fields: int) -> Column:
    """Split a record into `num_fields` unquoted fields, with missing values as null. Return null if malformed."""
    is_well_formed = text.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z"
    )
    fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(
        is_well_formed,
        F.transform(fields, lambda field: null_if_missing(_unquote(field))),
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
