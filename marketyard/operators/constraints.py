"""Checks for rows that violate a table's declared constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.errors import ConstraintError
from marketyard.functions.json_text import json_kind
from marketyard.model.tables import STATE_CODE_LENGTH, Relation, Table
from marketyard.operators.joins import apply_bloom_filter, skew_join
from marketyard.operators.rows import (
    Tables,
    any_of,
    deduplicate_with_counts,
    union_all,
    with_computed_column,
)
from marketyard.scratch import materialize

Rules = Mapping[str, Column]


def build_not_null_rules(table: Table) -> Rules:
    """Map each required column to a predicate that is true when its value is null."""
    return {name: F.isnull(name) for name in table.required}


def build_range_rules(table: Table) -> Rules:
    """Map each bounded column to a predicate that is true when its value is out of range."""
    return {
        name: F.expr(bounds.excludes(name)) for name, bounds in table.ranges.items()
    }


def build_state_length_rules(table: Table) -> Rules:
    """Map each state column to a predicate that is true when its value is longer than a state code."""
    return {name: F.length(name) > STATE_CODE_LENGTH for name in table.states}


def violates_value_rule(table: Table) -> Column:
    """Return a predicate that is true when a row violates a range or state length rule."""
    return any_of(
        [*build_range_rules(table).values(), *build_state_length_rules(table).values()]
    )


def row_key(table: Table) -> Column:
    """Concatenate a row's key values with '|' to identify it in reports."""
    return F.concat_ws("|", *(table.key or [table.id_column])).alias("row_key")


def find_rule_violations(
    df: DataFrame, table: Table, rules: Rules, value_type: str = "string"
) -> DataFrame:
    """Return one row per input row and violated rule: `table_name`, `row_key`, `column_name`, `bad_value`."""
    rule_results = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"CAST({name} AS {value_type}) AS bad_value"),
            is_violated.alias("broken"),
        )
        for name, is_violated in rules.items()
    ]
    # This filter is pushed down to the Parquet scan, which uses statistics to skip data without violations.
    invalid_df = df.filter(any_of(rules.values()))
    results_df = invalid_df.select(
        _table_name_column(table), row_key(table), F.inline(F.array(*rule_results))
    )
    return results_df.filter("broken").drop("broken")


def find_json_violations(df: DataFrame, table: Table) -> DataFrame:
    """Return rows whose JSON is malformed or of a disallowed type: `table_name`, `row_key`, `found_kind`."""
    return union_all(
        with_computed_column(df, "found_kind", json_kind(df.sparkSession, column))
        .filter(~F.col("found_kind").isin(*allowed_kinds))
        .select(_table_name_column(table), row_key(table), "found_kind")
        for column, allowed_kinds in table.json_kinds.items()
    )


def split_by_uniqueness(
    df: DataFrame, key_columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows whose key is unique or contains a null, and the rest, deduplicated with a `copies` count.

    Only key hashes are shuffled for the full table. Keys are compared for repeated hashes, and rows for repeated keys.
    """
    hashed_df = df.select(*key_columns, F.xxhash64(*key_columns).alias("_hash"))
    candidates_df = apply_bloom_filter(
        hashed_df, hashed_df.groupBy("_hash").count().filter("count > 1"), "_hash"
    )
    duplicate_keys_df = materialize(
        candidates_df.groupBy(*key_columns).count().filter("count > 1").drop("count")
    )
    unique_df, duplicates_df = (
        skew_join(df, duplicate_keys_df, key_columns, how)
        for how in ("left_anti", "left_semi")
    )
    return unique_df, deduplicate_with_counts(duplicates_df)


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their `row_count` and `distinct_rows`, ignoring keys that contain a null."""
    _, duplicates_df = split_by_uniqueness(df, key_columns)
    return duplicates_df.groupBy(*key_columns).agg(
        F.sum("copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )


def require_unique_key(
    df: DataFrame, key_columns: Sequence[str], table_name: str
) -> None:
    """Raise `ConstraintError` if `df` contains a duplicate key."""
    duplicate = df.groupBy(*key_columns).count().filter("count > 1").first()
    if duplicate:
        raise ConstraintError(
            f"{table_name} holds a key more than once: {duplicate.asDict()}"
        )


def find_orphans(tables: Tables, relation: Relation) -> DataFrame:
    """Return child rows that reference a missing parent: `table_name`, `column_name`, `row_key`, `missing_value`."""
    foreign_key = relation.column
    child_df = tables[relation.child.name].filter(F.isnotnull(foreign_key))
    orphans_df = skew_join(
        child_df,
        tables[relation.parent.name].select(foreign_key),
        foreign_key,
        "left_anti",
    )
    return orphans_df.select(
        _table_name_column(relation.child),
        F.lit(foreign_key).alias("column_name"),
        row_key(relation.child),
        F.col(foreign_key).alias("missing_value"),
    )


def _table_name_column(table: Table) -> Column:
    return F.lit(table.name).alias("table_name")
