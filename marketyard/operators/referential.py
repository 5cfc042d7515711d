"""Deletes and key updates that preserve referential integrity.

Functions that apply changes take the current tables and return the new contents of the affected ones.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.functions.measures import coalesce_zero
from marketyard.functions.times import timestamp_lit
from marketyard.model.feeds import CHANGE_ORDER_COLUMNS
from marketyard.model.tables import Table, get_child_relations
from marketyard.operators.joins import (
    flag_existing_keys,
    semi_join,
    apply_bloom_filter,
    skew_join,
    anti_join,
)
from marketyard.operators.keys import get_identifier_columns
from marketyard.operators.ranking import get_latest_per_key
from marketyard.operators.rows import Tables, union_all
from marketyard.scratch import materialize


def delete_rows(
    tables: Tables, table: Table, ids_df: DataFrame, run_time: datetime
) -> dict[str, DataFrame]:
    """Delete the rows identified by `ids_df.row_key` and apply each relation's ON DELETE action to child rows.

    Unknown IDs are ignored, so existing orphans are kept. SET NULL clears the child's reference to the parent's
    surrogate key and refreshes `updated_at`. The caller must check RESTRICT relations with `validate_deletes`.
    """
    id_column = table.id_column
    parent_df = tables[table.name]
    requested_ids_df = ids_df.select(F.col("row_key").alias(id_column))
    deleted_keys_df = materialize(
        semi_join(
            parent_df.select(get_identifier_columns(parent_df, table)),
            requested_ids_df,
            id_column,
        )
    )
    updated_tables = {table.name: anti_join(parent_df, deleted_keys_df, id_column)}
    for relation in get_child_relations(table):
        child_name = relation.child.name
        if relation.on_delete == "cascade":
            updated_tables[child_name] = anti_join(
                tables[child_name], deleted_keys_df, id_column
            )
        elif relation.on_delete == "set_null":
            surrogate_key = table.surrogate
            is_parent_deleted = F.col("_unlinked")
            assignments = {
                "updated_at": _refresh_updated_at(is_parent_deleted, run_time)
            }
            if surrogate_key in tables[child_name].columns:
                assignments[surrogate_key] = F.when(
                    ~is_parent_deleted, F.col(surrogate_key)
                )
            updated_tables[child_name] = (
                flag_existing_keys(
                    tables[child_name], deleted_keys_df, id_column, "_unlinked"
                )
                .withColumns(assignments)
                .drop("_unlinked")
            )
    return updated_tables


def validate_deletes(tables: Tables, table: Table, requests_df: DataFrame) -> DataFrame:
    """Check each (`statement_id`, `row_key`) for existence (`known`) and RESTRICT references (`blocking_rows`)."""
    references_df = union_all(
        tables[relation.child.name].select(F.col(relation.column).alias("row_key"))
        for relation in get_child_relations(table)
        if relation.on_delete == "restrict"
    )
    existing_ids_df = tables[table.name].select(F.col(table.id_column).alias("row_key"))
    reference_counts_df = (
        semi_join(
            apply_bloom_filter(references_df, requests_df, "row_key"),
            requests_df,
            "row_key",
        )
        .groupBy("row_key")
        .count()
    )
    matched_ids_df = semi_join(existing_ids_df, requests_df, "row_key").join(
        reference_counts_df, "row_key", "left"
    )
    validated_df = skew_join(
        requests_df.select("statement_id", "row_key").distinct(),
        matched_ids_df.select("row_key", coalesce_zero("count").alias("blocking_rows")),
        "row_key",
    )
    result_columns = {
        "known": F.isnotnull("blocking_rows"),
        "blocking_rows": coalesce_zero("blocking_rows"),
    }
    return validated_df.withColumns(result_columns)


def judge_rekeys(df: DataFrame, table: Table, requests_df: DataFrame) -> DataFrame:
    """Return the latest key update for each existing row, with a `reason` if it is rejected.

    The new ID can be 'missing' (null), 'taken' (already in use) or 'contested' (also requested for another row).
    """
    existing_ids_df = df.select(table.id_column)
    latest_df = get_latest_per_key(requests_df, ["row_key"], CHANGE_ORDER_COLUMNS)
    latest_df = latest_df.join(existing_ids_df.toDF("row_key"), "row_key", "left_semi")
    conflicting_ids_df = latest_df.groupBy("new_value").count().filter("count > 1")
    flagged_df = flag_existing_keys(
        latest_df, existing_ids_df.toDF("new_value"), "new_value", "_taken"
    )
    flagged_df = flag_existing_keys(
        flagged_df, conflicting_ids_df, "new_value", "_contested"
    )
    rejection_reason = (
        F.when(F.isnull("new_value"), "missing")
        .when(F.col("_taken"), "taken")
        .when(F.col("_contested"), "contested")
    )
    return flagged_df.withColumn("reason", rejection_reason).drop(
        "_taken", "_contested"
    )


def rekey_rows(
    tables: Tables,
    table: Table,
    key_updates_df: DataFrame,
    run_time: datetime,
    column: str | None = None,
) -> dict[str, DataFrame]:
    """Update keys from `row_key` to `new_value` as given in `key_updates_df`, cascading to all child tables.

    `column` is the source ID (the default) or the surrogate key. Updated rows get a new `updated_at` and keep
    the old key in `previous_<column>`.
    """
    column = column or table.id_column
    previous_column = f"previous_{column}"
    key_mapping_df = key_updates_df.select(
        F.col("row_key").alias(column), F.col("new_value").alias("_new")
    )
    is_rekeyed = F.isnotnull("_new")

    def apply_key_mapping(df: DataFrame) -> DataFrame:
        previous_key = F.col(previous_column) if previous_column in df.columns else None
        assignments = {
            column: F.coalesce("_new", column),
            previous_column: F.when(is_rekeyed, F.col(column)).otherwise(previous_key),
            "updated_at": _refresh_updated_at(is_rekeyed, run_time),
        }
        return (
            skew_join(df, key_mapping_df, column).withColumns(assignments).drop("_new")
        )

    table_names = [
        table.name,
        *(relation.child.name for relation in get_child_relations(table)),
    ]
    return {name: apply_key_mapping(tables[name]) for name in table_names}


def _refresh_updated_at(is_changed: Column, run_time: datetime) -> Column:
    return F.when(is_changed, timestamp_lit(run_time)).otherwise(F.col("updated_at"))
