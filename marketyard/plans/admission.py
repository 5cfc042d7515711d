"""Validate extracted rows before they are loaded into the core tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.functions.json_text import json_kind
from marketyard.model.tables import Table, get_parent_relations
from marketyard.operators.constraints import (
    violates_value_rule,
    build_not_null_rules,
    split_by_uniqueness,
)
from marketyard.operators.joins import flag_existing_keys
from marketyard.operators.keys import resolve_foreign_keys
from marketyard.operators.rows import (
    Tables,
    any_of,
    deduplicate_with_counts,
    with_labels,
    union_all,
)

LOADED = "loaded"

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Count each distinct row once under its own outcome, and its exact duplicates under 'copy'.
_OUTCOME_COUNTS_SQL = """inline(array(
    struct(outcome, 1L AS row_count), struct('copy' AS outcome, copies - 1 AS row_count)
))"""


def validate_rows(df: DataFrame, table: Table, parents: Tables) -> DataFrame:
    """Deduplicate and validate rows, adding a `copies` count, resolved foreign keys and an `outcome`.

    The first matching outcome applies: 'missing' (null required value), 'invalid' (violates a range, state or JSON
    rule), 'conflict' (a different row has the same key), 'orphan' (foreign key not found in `parents`) or 'loaded'.
    """
    json_violations = [
        ~json_kind(df.sparkSession, name).isin(*kinds)
        for name, kinds in table.json_kinds.items()
    ]
    is_orphan = any_of(
        F.isnotnull(relation.column) & F.isnull(relation.parent.surrogate)
        for relation in get_parent_relations(table)
        if relation.needs_parent
    )
    rejection_reason = (
        F.when(any_of(build_not_null_rules(table).values()), "missing")
        .when(any_of([violates_value_rule(table), *json_violations]), "invalid")
        .when(F.col("contested"), "conflict")
    )
    deduplicated = _deduplicate_and_flag_conflicts(df.selectExpr(*table.columns), table)
    resolved = resolve_foreign_keys(
        deduplicated.withColumn("outcome", rejection_reason).drop("contested"),
        table,
        parents,
    )
    return resolved.withColumn(
        "outcome", F.coalesce("outcome", F.when(is_orphan, "orphan").otherwise(LOADED))
    )


def get_accepted_rows(validated: DataFrame) -> DataFrame:
    """Return the deduplicated rows that passed validation."""
    return validated.filter(F.col("outcome") == LOADED).drop("copies", "outcome")


def get_rejected_rows(validated: DataFrame, table: Table) -> DataFrame:
    """Return each rejected row as JSON, with its `outcome` and the `row_count` of input rows it represents."""
    rejected = validated.filter((F.col("outcome") != LOADED) | (F.col("copies") > 1))
    row_json = F.to_json(F.struct(*table.columns), _JSON_OPTIONS).alias("row_json")
    rejected_counts = rejected.select(F.expr(_OUTCOME_COUNTS_SQL), row_json).filter(
        F.col("outcome") != LOADED
    )
    return with_labels(rejected_counts, table_name=table.name)


def count_outcomes(validated: DataFrame, table: Table) -> DataFrame:
    """Return the `row_count` of each observed outcome, counting exact duplicates as 'copy'."""
    counts = (
        validated.selectExpr(_OUTCOME_COUNTS_SQL)
        .groupBy("outcome")
        .agg(F.sum("row_count").alias("row_count"))
    )
    return with_labels(counts.filter("row_count > 0"), table_name=table.name)


def _deduplicate_and_flag_conflicts(df: DataFrame, table: Table) -> DataFrame:
    """Return distinct rows with a `copies` count, setting `contested` where a different row has the same key."""
    if not table.key:
        return with_labels(deduplicate_with_counts(df), contested=False)
    unique, versions = split_by_uniqueness(df, table.key)
    conflicting_keys = versions.groupBy(*table.key).count().filter("count > 1")
    return union_all(
        [
            with_labels(unique, copies=1),
            flag_existing_keys(versions, conflicting_keys, table.key, "contested"),
        ]
    )
