"""Queries on free-form JSON and array columns. Malformed JSON never matches and never raises."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.functions.json_text import (
    Scalar,
    equals_scalar,
    as_map,
    as_object_array,
    parse_json,
)
from marketyard.operators.rows import all_of, with_computed_column


def with_json_map(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add a map of a JSON column's top-level fields, or null if the value is not a valid JSON object."""
    return with_computed_column(
        df, output_column, as_map(parse_json(df.sparkSession, column))
    )


def with_json_events(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add an array of maps parsed from a JSON column that holds an array of objects or a single object."""
    parsed_df = with_computed_column(df, "_parsed", parse_json(df.sparkSession, column))
    return with_computed_column(
        parsed_df, output_column, as_object_array(F.col("_parsed"))
    ).drop("_parsed")


def filter_by_json_fields(
    df: DataFrame, column: str, pairs: Mapping[str, Scalar], keys: Collection[str] = ()
) -> DataFrame:
    """Return rows whose JSON object contains all key-value `pairs`, and all `keys` with any value."""
    parsed_df = with_json_map(
        df.filter(_build_json_prefilter(column, pairs, keys)), column, "_members"
    )
    return parsed_df.filter(_contains_entries(F.col("_members"), pairs, keys)).drop(
        "_members"
    )


def filter_by_events(
    df: DataFrame, column: str, pairs: Mapping[str, Scalar], keys: Collection[str] = ()
) -> DataFrame:
    """Return rows with an event containing all `pairs` and `keys`, adding `matching_events` and `total_events`."""
    parsed_df = with_json_events(
        df.filter(_build_json_prefilter(column, pairs, keys)), column, "_events"
    )
    matching_events = F.filter(
        "_events", lambda event: _contains_entries(event, pairs, keys)
    )
    counted_df = parsed_df.withColumns(
        {"matching_events": F.size(matching_events), "total_events": F.size("_events")}
    )
    return counted_df.filter("matching_events > 0").drop("_events")


def filter_by_array_elements(
    df: DataFrame, column: str, values: Sequence[str], require_all: bool = False
) -> DataFrame:
    """Return rows whose array contains any (or all) of `values`, adding a `matched` count and a `has_all` flag."""
    distinct_values = sorted(set(values))
    match_count = F.size(F.array_intersect(column, F.lit(distinct_values)))
    counted_df = df.withColumns(
        {"matched": match_count, "has_all": match_count == len(distinct_values)}
    )
    return counted_df.filter("has_all" if require_all else "matched > 0")


def count_json_key_usage(df: DataFrame, column: str, group_column: str) -> DataFrame:
    """Count the rows (`row_count`) and distinct groups (`group_count`) that use each top-level JSON `key`."""
    keys_df = with_json_map(df, column, "_members").select(
        group_column, F.explode("_members")
    )
    return keys_df.groupBy("key").agg(
        F.count("*").alias("row_count"),
        F.count_distinct(group_column).alias("group_count"),
    )


def _contains_entries(
    json_map: Column, pairs: Mapping[str, Scalar], keys: Collection[str]
) -> Column:
    pair_conditions = [
        equals_scalar(json_map[key], value) for key, value in pairs.items()
    ]
    return all_of(
        [*pair_conditions, *(F.map_contains_key(json_map, key) for key in keys)]
    )


def _build_json_prefilter(
    column: str, pairs: Mapping[str, Scalar], keys: Collection[str]
) -> Column:
    """Build a substring filter that avoids parsing most rows. JSON without escapes contains its strings verbatim."""
    raw_json = F.col(column)
    search_terms = [
        *pairs,
        *keys,
        *(value for value in pairs.values() if isinstance(value, str)),
    ]
    return all_of(
        raw_json.contains(f'"{term}"') for term in search_terms
    ) | raw_json.contains("\\")
