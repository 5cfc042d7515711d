"""Jobs that apply updates, deletes and key changes from the row change log.

Each job reads the tables stored in `output_dir`, falling back to the extract for tables not stored yet, and
publishes all of its changes in a single release, so the jobs can be chained on the same warehouse.
"""

from collections import ChainMap
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketyard.functions.times import timestamp_lit
from marketyard.jobs.defaults import EXTRACT_TIME, RUN_TIME
from marketyard.model.feeds import CHANGE_ORDER_COLUMNS
from marketyard.model.tables import (
    CATEGORIES,
    CUSTOMERS,
    ORDER_TIMESTAMP_COLUMNS,
    ORDERS,
    PRODUCTS,
    SELLERS,
    TABLES,
    Table,
)
from marketyard.operators.joins import skew_join
from marketyard.operators.keys import assign_surrogate_keys, resolve_foreign_keys
from marketyard.operators.referential import (
    delete_rows,
    validate_deletes,
    judge_rekeys,
    rekey_rows,
)
from marketyard.operators.rows import Tables, with_labels, union_all
from marketyard.operators.updates import (
    CELL_KEY,
    apply_updates,
    validate_updates,
    filter_changes,
    get_latest_updates,
    with_update_counts,
)
from marketyard.parallel import run_in_parallel
from marketyard.scratch import materialize
from marketyard.sources.extract import get_current_tables, read_table
from marketyard.sources.months import replace_tables
from marketyard.sources.warehouse import Release, Snapshot, Warehouse

SEEN_REKEYS_TABLE = "seen_rekeys"
# Columns that the change log may update, and tables whose rows cannot be deleted while referenced (ON DELETE RESTRICT).
UPDATABLE_COLUMNS = {
    CATEGORIES.name: ["product_category_name_english"],
    CUSTOMERS.name: ["customer_zip_code_prefix", "customer_city", "customer_state"],
    SELLERS.name: ["seller_zip_code_prefix", "seller_city", "seller_state"],
    PRODUCTS.name: PRODUCTS.flat_columns[1:],
    ORDERS.name: ["order_status", *ORDER_TIMESTAMP_COLUMNS],
}
DELETE_RESTRICTED_TABLES = (CUSTOMERS.name, PRODUCTS.name, SELLERS.name)

_ORDER_COUNT_COLUMNS = {
    "order_headers": "header_rows",
    "order_items": "item_rows",
    "order_payments": "payment_rows",
    "order_reviews": "review_rows",
}


def apply_order_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extracted_at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Apply updates to order statuses and timestamps, quarantining invalid updates."""
    return update_table(Warehouse(spark, output_dir), data_dir, ORDERS, extracted_at)


def apply_product_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extracted_at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Apply updates to product categories and measurements, quarantining invalid updates."""
    return update_table(Warehouse(spark, output_dir), data_dir, PRODUCTS, extracted_at)


def apply_customer_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extracted_at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Apply updates to customer addresses, quarantining invalid updates."""
    return update_table(Warehouse(spark, output_dir), data_dir, CUSTOMERS, extracted_at)


class StagedUpdates(NamedTuple):
    """A table's updated `rows`, all updates with their validation results (`judged`), and the newly `applied` ones."""

    rows: DataFrame
    judged: DataFrame
    applied: DataFrame


def update_table(
    warehouse: Warehouse, data_dir: str, table: Table, extracted_at: datetime
) -> DataFrame:
    """Apply the change log's updates to a table, and return the updatable columns of every row.

    `updated_at` is set to the time of the row's latest update, unless another job wrote the row more recently.
    """
    columns = UPDATABLE_COLUMNS[table.name]
    changes = read_table(warehouse.spark, data_dir, "row_changes")
    updated_at = F.greatest(
        "last_change", F.nullif(F.col("updated_at"), timestamp_lit(extracted_at))
    )
    with warehouse.release() as release:
        staged = stage_updates(
            release,
            get_current_tables(warehouse, data_dir, extracted_at),
            changes,
            table.name,
            updated_at,
        )
        rejected_df = staged.judged.filter("reason IS NOT NULL").drop(*columns)
        replace_tables(
            release,
            {table.name: staged.rows, f"{table.name}_rejected_updates": rejected_df},
        )
    result_df = with_update_counts(
        warehouse.read(table.name), staged.judged.filter("reason IS NULL"), table
    )
    return result_df.select(table.id_column, *columns, "changes_accepted", "updated_at")


def stage_updates(
    release: Release, tables: Tables, changes: DataFrame, name: str, stamp: Column
) -> StagedUpdates:
    """Validate and stage a table's updates for the caller to write in the same release.

    The latest update for each cell is tracked in a state table, so late-arriving updates are ordered correctly and
    no update is reapplied over a later write from another job.
    """
    table = TABLES[name]
    columns = UPDATABLE_COLUMNS[name]
    state_table = f"{name}_applied_updates"
    validated_df = materialize(validate_updates(changes, tables[name], table, columns))
    latest_df = get_latest_updates(
        validated_df.filter("reason IS NULL"),
        release.read(state_table) if state_table in release else None,
    )
    updated_df = apply_updates(tables[name], latest_df, table, columns, stamp)
    if table is PRODUCTS and CATEGORIES.surrogate in updated_df.columns:
        updated_df = resolve_foreign_keys(updated_df, table, tables)
    release.replace(state_table, latest_df.select(*CELL_KEY, *CHANGE_ORDER_COLUMNS))
    return StagedUpdates(
        updated_df,
        validated_df,
        latest_df.filter("is_new").select("row_key", "change_id"),
    )


def filter_unseen_changes(
    changes: DataFrame, snapshot: Snapshot, seen_table: str
) -> DataFrame:
    """Return the changes whose `change_id` is not in `seen_table`."""
    return (
        skew_join(changes, snapshot.read(seen_table), "change_id", "left_anti")
        if seen_table in snapshot
        else changes
    )


def delete_orders_cascade(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    extracted_at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Delete the requested orders, cascading to their child rows, and return the remaining row counts per order."""
    warehouse = Warehouse(spark, output_dir)
    initial_tables = get_current_tables(warehouse, data_dir, extracted_at)
    requests_df = filter_changes(
        read_table(spark, data_dir, "row_changes"), ORDERS, "delete"
    )
    order_id_dfs = [
        initial_tables[name].selectExpr("order_id", f"'{name}' AS had")
        for name in _ORDER_COUNT_COLUMNS
    ]
    with warehouse.release() as release:
        replace_tables(
            release, delete_rows(initial_tables, ORDERS, requests_df, run_time)
        )

    order_id_dfs += [
        warehouse.read(name).selectExpr("order_id", f"'{name}' AS has")
        for name in _ORDER_COUNT_COLUMNS
    ]
    grouped_by_order = union_all(order_id_dfs).groupBy("order_id")
    return grouped_by_order.agg(
        F.expr(
            "count_if(had = 'order_headers') > count_if(has = 'order_headers') AS deleted"
        ),
        *(
            F.expr(f"count_if(has = '{name}') AS {count_column}")
            for name, count_column in _ORDER_COUNT_COLUMNS.items()
        ),
        F.expr("count(had) - count(has) AS rows_removed"),
    )


def delete_parents_restrict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    extracted_at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Delete customers, products and sellers, rejecting an entire statement if any of its rows is still referenced."""
    warehouse = Warehouse(spark, output_dir)
    tables = get_current_tables(warehouse, data_dir, extracted_at)
    changes = read_table(spark, data_dir, "row_changes")
    is_blocked = F.col("blocking_rows") > 0

    def delete_from_table(name: str) -> DataFrame:
        table = TABLES[name]
        requests_df = materialize(
            filter_changes(changes, table, "delete").select("statement_id", "row_key")
        )
        keys_df = materialize(validate_deletes(tables, table, requests_df))
        blocked_statements_df = (
            keys_df.filter(is_blocked).select("statement_id").distinct()
        )
        release.replace_all(
            delete_rows(
                tables,
                table,
                skew_join(keys_df, blocked_statements_df, "statement_id", "left_anti"),
                run_time,
            )
        )
        return with_labels(keys_df, table_name=name)

    with warehouse.release() as release:
        validated_df = union_all(
            run_in_parallel(spark, DELETE_RESTRICTED_TABLES, delete_from_table).values()
        )
        release.replace(
            "blocked_deletes", validated_df.filter(is_blocked).drop("known")
        )
    return validated_df.groupBy("statement_id", "table_name").agg(
        F.count("*").alias("requested_keys"),
        F.count_if("known").alias("known_keys"),
        F.count_if(is_blocked).alias("blocked_keys"),
        F.sum("blocking_rows").alias("blocking_rows"),
        F.bool_or(is_blocked).alias("refused"),
    )


def delete_categories_set_null(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    extracted_at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Delete the requested categories and set their products' foreign key to null, keeping the category name."""
    warehouse = Warehouse(spark, output_dir)
    tables = ChainMap({}, get_current_tables(warehouse, data_dir, extracted_at))
    category_key = CATEGORIES.surrogate
    if category_key not in tables[PRODUCTS.name].columns:
        tables[CATEGORIES.name] = assign_surrogate_keys(
            tables[CATEGORIES.name], CATEGORIES.key, category_key
        )
        tables[PRODUCTS.name] = resolve_foreign_keys(
            tables[PRODUCTS.name], PRODUCTS, tables
        )
    previous_keys_df = tables[PRODUCTS.name].selectExpr(
        "product_id", f"{category_key} AS old_link"
    )
    requests_df = filter_changes(
        read_table(spark, data_dir, "row_changes"), CATEGORIES, "delete"
    )
    with warehouse.release() as release:
        replace_tables(release, delete_rows(tables, CATEGORIES, requests_df, run_time))

    category_names_df = warehouse.read(CATEGORIES.name).selectExpr(
        category_key, "product_category_name_english AS linked_category"
    )
    products_df = skew_join(
        warehouse.read(PRODUCTS.name), category_names_df, category_key
    ).join(previous_keys_df, "product_id")
    unlinked_expr = f"old_link IS NOT NULL AND {category_key} IS NULL AS unlinked"
    return products_df.selectExpr(
        "product_id",
        "product_category_name",
        "linked_category",
        unlinked_expr,
        "updated_at",
    )


def rekey_products_cascade(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    extracted_at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Apply the requested product ID changes, cascade them to order items, and return the resulting items.

    A key change alters which IDs are in use, so replaying it could give a different result. Each is processed once.
    """
    warehouse = Warehouse(spark, output_dir)
    tables = get_current_tables(warehouse, data_dir, extracted_at)
    requests_df = filter_unseen_changes(
        filter_changes(read_table(spark, data_dir, "row_changes"), PRODUCTS, "rekey"),
        warehouse,
        SEEN_REKEYS_TABLE,
    )
    validated_df = materialize(
        judge_rekeys(tables[PRODUCTS.name], PRODUCTS, requests_df)
    )
    log_tables = {
        "refused_rekeys": validated_df.filter("reason IS NOT NULL"),
        SEEN_REKEYS_TABLE: requests_df.select("change_id").distinct(),
    }
    with warehouse.release() as release:
        replace_tables(
            release,
            rekey_rows(
                tables, PRODUCTS, validated_df.filter("reason IS NULL"), run_time
            ),
        )
        release.append_all(log_tables)
    items_df = warehouse.read("order_items")
    return items_df.select(
        "order_id", "order_item_id", "product_id", "previous_product_id", "updated_at"
    )
