"""Strict JSON parsing using Spark's variant type."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from marketyard.functions.times import format_timestamp
from marketyard.functions.values import TIME_PATTERN, DATE_PATTERN, cast_if_matches

Scalar = str | int | float | bool | None

_JSON_KIND_SQL = r"""
    CASE left(ltrim(' \t\r\n', {column}), 1)
        WHEN '{{' THEN 'object' WHEN '[' THEN 'array' WHEN '"' THEN 'string'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' WHEN 'n' THEN 'null' ELSE 'number'
    END"""

# Input up to this size cannot exceed Spark's parser limits: 1,000 digits, 1,000 nesting levels, 50,000-character keys.
_SAFE_PARSE_BYTES = 1000
_TOKEN_PATTERN = (
    r'[ \t\r\n]*+("(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"|[\[\]{},:]|true|false|null'
    r"|-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)[ \t\r\n]*+|(?s).+"
)
# Pushdown automaton for the JSON grammar: maps the top of the stack and the next token to the symbols that replace
# the top. Token " is a string and 0 is any other scalar. V expects a value, A the first array element, B the next
# element, O the first object key, K a subsequent key, C a colon and M the next object member.
_GRAMMAR = {
    "V": {'"': "", "0": "", "[": "A", "{": "O"},
    "A": {'"': "B", "0": "B", "[": "AB", "{": "OB", "]": ""},
    "B": {",": "VB", "]": ""},
    "O": {'"': "C", "}": ""},
    "K": {'"': "C"},
    "C": {":": "VM"},
    "M": {",": "K", "}": ""},
}


def parse_json(spark: SparkSession, column: str) -> Column:
    """Parse a string column as a variant; null unless it is exactly one valid JSON value within the parser limits.

    For duplicate keys, the last value is kept. Spark only supports this through a session config, so this function
    enables it on `spark`, which must be the session of the DataFrame that uses the returned column.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Spark's parsers ignore trailing content after the first value. Wrapping the text in an array detects it: trailing
    # content makes the array invalid, adds an element, or closes the array before the appended sentinel element.
    is_single_value = f"json_array_length('[' || {column} || ']') = 1 AND json_array_length('[' || {column} || ',0]') = 2"
    return F.when(F.expr(is_single_value), F.try_parse_json(column))


def json_kind(spark: SparkSession, column: str) -> Column:
    """Return the JSON type: 'object', 'array', 'string', 'number', 'boolean', 'null' or 'invalid'; null for null."""
    json_type = F.expr(_JSON_KIND_SQL.format(column=column))
    is_json = parse_json(spark, column).isNotNull() | _is_long_json(column)
    return F.when(is_json, json_type).when(F.isnotnull(column), "invalid")


def exceeds_parser_limits(parsed: Column, column: str) -> Column:
    """Check whether `column` is valid JSON that Spark cannot parse, given its `parse_json` result in `parsed`."""
    return parsed.isNull() & _is_long_json(column)


def _is_long_json(column: str) -> Column:
    transitions = ", ".join(
        f"'{top}{token}', '{push}'"
        for top, rules in _GRAMMAR.items()
        for token, push in rules.items()
    )
    step = f"map({transitions})[left(stack, 1) || regexp_replace(left(token, 1), '[-1-9tfn]', '0')] || substr(stack, 2)"
    final_stack = f"aggregate(regexp_extract_all({column}, r'{_TOKEN_PATTERN}', 1), 'V', (stack, token) -> {step})"
    return F.expr(
        f"octet_length({column}) > {_SAFE_PARSE_BYTES} AND {final_stack} <=> ''"
    )


def get_path(value: Column, path: str) -> Column:
    """Extract the variant at a dotted path: SQL null if the path is missing, variant null for a JSON null."""
    return F.try_variant_get(value, f"$.{path}", "variant")


def as_map(value: Column) -> Column:
    """Convert a variant object to a map; null for any other type."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def as_object_array(value: Column) -> Column:
    """Return the top-level objects of a variant array, or a single object, as an array of maps. Never null."""
    elements = F.try_variant_get(value, "$", "array<map<string,variant>>")
    return F.array_compact(F.coalesce(elements, F.array(as_map(value))))


def as_string(value: Column) -> Column:
    """Extract a variant string. Unlike a plain cast, this returns null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def equals_scalar(value: Column, expected: Scalar) -> Column:
    """Check whether a variant matches `expected` in both type and value; null for a missing value."""
    if expected is None:
        return F.is_variant_null(value)
    if isinstance(expected, str):
        return as_string(value) == expected
    if isinstance(expected, bool):
        return F.to_json(value) == str(expected).lower()
    return F.to_json(value).try_cast("double") == expected


def parse_json_date(value: Column, fraction: bool = False) -> Column:
    """Parse {"$date": "yyyy-MM-ddTHH:mm:ssZ"} as timestamp_ntz, else null. `fraction` allows fractional seconds."""
    pattern = f"{DATE_PATTERN}T{TIME_PATTERN}{'([.][0-9]+)?' * fraction}Z"
    return cast_if_matches(
        F.try_variant_get(value, "$.$date", "string"), pattern, "timestamp_ntz"
    )


def to_json_date(timestamp: Column, fraction: bool = False) -> Column:
    """Build a struct that `to_json` serializes as {"$date": ...}. `fraction` keeps fractional seconds."""
    text = F.concat(
        F.translate(
            timestamp.cast("string") if fraction else format_timestamp(timestamp),
            " ",
            "T",
        ),
        F.lit("Z"),
    )
    return F.when(timestamp.isNotNull(), F.struct(text.alias("$date")))
