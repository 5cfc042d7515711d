"""Validate column-level updates from a change log against a table's constraints and apply them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.functions.measures import coalesce_zero
from marketyard.functions.values import parse_as
from marketyard.model.feeds import CHANGE_ORDER_COLUMNS
from marketyard.model.tables import Table
from marketyard.operators.constraints import violates_value_rule
from marketyard.operators.joins import flag_existing_keys
from marketyard.operators.ranking import get_latest_per_key
from marketyard.operators.rows import all_of, with_labels, union_all
from marketyard.scratch import materialize

CELL_KEY = ["row_key", "column_name"]


def filter_changes(changes_df: DataFrame, table: Table, operation: str) -> DataFrame:
    """Return the changes for the given table and operation."""
    return changes_df.filter(
        (F.col("table_name") == table.name) & (F.col("operation") == operation)
    )


def validate_updates(
    changes_df: DataFrame,
    target_df: DataFrame,
    table: Table,
    updatable_columns: Sequence[str],
) -> DataFrame:
    """Return the deduplicated updates for `table`, with the typed value in its target column and a `reason` if rejected.

    Checks run in order: 'unknown_row', 'column' (not in `updatable_columns`), 'missing' (null for a required
    column), 'type' (failed cast) and 'invalid' (range or state rule violation).
    """
    updates_df = filter_changes(changes_df, table, "update").distinct()
    updates_df = flag_existing_keys(
        updates_df,
        target_df.select(F.col(table.id_column).alias("row_key")),
        "row_key",
        "_known",
    )
    target_column = F.col("column_name")
    raw_value = F.col("new_value")
    typed_values = {
        name: F.when(target_column == name, parse_as(raw_value, table.columns[name]))
        for name in updatable_columns
    }
    rejection_reason = (
        F.when(~F.col("_known"), "unknown_row")
        .when(
            target_column.isNull() | ~target_column.isin(*updatable_columns), "column"
        )
        .when(raw_value.isNull() & target_column.isin(*table.required), "missing")
        .when(
            raw_value.isNotNull()
            & all_of(F.isnull(name) for name in updatable_columns),
            "type",
        )
        .when(violates_value_rule(table), "invalid")
    )
    return (
        updates_df.withColumns(typed_values)
        .withColumn("reason", rejection_reason)
        .drop("_known")
    )


def get_latest_updates(
    accepted_df: DataFrame, previous_df: DataFrame | None
) -> DataFrame:
    """Return the latest update per row and column from both inputs. `is_new` marks those from `accepted_df`."""
    update_dfs = [
        with_labels(accepted_df, is_new=True),
        *([] if previous_df is None else [with_labels(previous_df, is_new=False)]),
    ]
    return get_latest_per_key(
        union_all(update_dfs), CELL_KEY, [*CHANGE_ORDER_COLUMNS, ~F.col("is_new")]
    )


def apply_updates(
    target_df: DataFrame,
    latest_updates_df: DataFrame,
    table: Table,
    updatable_columns: Sequence[str],
    stamp: Column,
) -> DataFrame:
    """Apply the updates flagged `is_new` to `target_df`, including those that set a value to null.

    Updated rows get `stamp` as their `updated_at`, even if no value changed. The `stamp` expression may reference
    `last_change`, the timestamp of the row's latest update.
    """
    pivot_exprs = [
        F.expr(
            f"max(IF(is_new AND column_name = '{name}', struct({name}), NULL)) AS _{name}"
        )
        for name in updatable_columns
    ]
    grouped_by_id = latest_updates_df.groupBy(F.col("row_key").alias(table.id_column))
    row_updates_df = grouped_by_id.agg(
        F.max("changed_at").alias("last_change"),
        F.bool_or("is_new").alias("_updated"),
        *pivot_exprs,
    )
    assignments = {
        name: F.expr(f"IF(_{name} IS NULL, {name}, _{name}.{name})")
        for name in updatable_columns
    }
    assignments["updated_at"] = F.when(F.col("_updated"), stamp).otherwise(
        F.col("updated_at")
    )
    joined_df = target_df.join(
        materialize(row_updates_df.filter("_updated")), table.id_column, "left"
    )
    return joined_df.withColumns(assignments).select(target_df.columns)


def with_update_counts(
    df: DataFrame, accepted_df: DataFrame, table: Table
) -> DataFrame:
    """Add `changes_accepted`, the number of accepted updates for each row."""
    counts_df = accepted_df.groupBy(F.col("row_key").alias(table.id_column)).count()
    joined_df = df.join(counts_df, table.id_column, "left")
    return joined_df.withColumn("changes_accepted", coalesce_zero("count")).drop(
        "count"
    )
