"""Build the denormalized order view and normalize it back into entity tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.model.tables import (
    CATEGORIES,
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    Table,
)
from marketyard.operators.joins import flag_existing_keys, semi_join, skew_join
from marketyard.operators.keys import get_identifier_columns
from marketyard.operators.rows import Tables, with_labels, union_all
from marketyard.plans.activity import with_customer_columns
from marketyard.scratch import materialize

ENTITY_TABLES = (
    ORDERS,
    CUSTOMERS,
    ITEMS,
    PRODUCTS,
    SELLERS,
    PAYMENTS,
    REVIEWS,
    CATEGORIES,
)
WIDE_COLUMNS = list(
    dict.fromkeys(name for entity in ENTITY_TABLES for name in entity.flat_columns)
)
DETAIL_COLUMNS = (
    "order_status",
    "order_purchase_timestamp",
    "customer_id",
    "customer_state",
    "order_item_id",
    "product_id",
    "seller_id",
    "price",
    "freight_value",
    "payment_type",
    "payment_value",
)


def select_flat_columns(tables: Tables, table: Table) -> DataFrame:
    """Select the columns of `table` that appear in the wide view."""
    return tables[table.name].selectExpr(*table.flat_columns)


def join_parent_tables(df: DataFrame, tables: Tables, *parents: Table) -> DataFrame:
    """Left-join each parent table in order. Parent columns are null where the foreign key has no match."""
    for parent in parents:
        df = skew_join(df, select_flat_columns(tables, parent), parent.id_column)
    return df


def build_wide_orders(tables: Tables, large_order: int = 100_000) -> DataFrame:
    """Build one row per order and combination of its items, payments and reviews, with all parent columns.

    Regular orders are joined with a single shuffle of each table. Orders that would produce more than
    `large_order` rows are handled separately, with skew joins that distribute each one across many tasks.
    """
    orders = join_parent_tables(select_flat_columns(tables, ORDERS), tables, CUSTOMERS)
    items = join_parent_tables(
        select_flat_columns(tables, ITEMS), tables, SELLERS, PRODUCTS, CATEGORIES
    )
    join_inputs = [
        orders,
        select_flat_columns(tables, PAYMENTS),
        select_flat_columns(tables, REVIEWS),
        items,
    ]
    large_order_ids = materialize(
        _count_child_combinations(tables)
        .filter(F.col("combinations") > large_order)
        .select("order_id")
    )

    wide_df, *child_dfs = (
        skew_join(df, large_order_ids, "order_id", "left_anti") for df in join_inputs
    )
    for child_df in child_dfs:
        wide_df = wide_df.join(child_df, "order_id", "left")
    if not large_order_ids.isEmpty():
        headers, *child_dfs = (
            semi_join(df, large_order_ids, "order_id") for df in join_inputs
        )
        wide_df = wide_df.unionByName(
            _join_child_tables(headers, large_order_ids, child_dfs)
        )
    return wide_df.selectExpr(*WIDE_COLUMNS)


def get_order_detail(tables: Tables, order_id: str | None) -> DataFrame:
    """Return one row per item and payment combination of an order. Unmatched product and seller IDs become null."""
    order, items, payments = (
        tables[table.name].filter(F.col("order_id") == order_id)
        for table in (ORDERS, ITEMS, PAYMENTS)
    )
    # The order ID is unique, so this broadcasts a single row.
    header = F.broadcast(order).join(
        tables[CUSTOMERS.name].select("customer_id", "customer_state"), "customer_id"
    )
    items = original_items = materialize(items.selectExpr(*ITEMS.flat_columns))
    for parent in (PRODUCTS, SELLERS):
        join_key = parent.id_column
        flagged_df = flag_existing_keys(
            items,
            semi_join(tables[parent.name], original_items, join_key),
            join_key,
            "known",
        )
        items = flagged_df.withColumn(
            join_key, F.when(F.col("known"), F.col(join_key))
        ).drop("known")
    detail_df = _join_child_tables(
        header, order, [items, payments.selectExpr(*PAYMENTS.flat_columns)]
    )
    return detail_df.select(*get_identifier_columns(order, ORDERS), *DETAIL_COLUMNS)


def find_largest_order_id(tables: Tables) -> str | None:
    """Return the ID of the order with the most item rows, breaking ties by smallest ID.

    Orders with no matching customer are excluded.
    """
    orders = with_customer_columns(tables["order_headers"], tables, how="left_semi")
    item_counts = orders.join(
        tables["order_items"].groupBy("order_id").count(), "order_id", "left"
    )
    largest_order = (
        item_counts.orderBy(F.desc_nulls_last("count"), "order_id")
        .select("order_id")
        .first()
    )
    return largest_order.order_id if largest_order else None


def split_entities(wide_df: DataFrame) -> dict[str, DataFrame]:
    """Split a wide extract into deduplicated entity tables, dropping rows with a null in any key column."""
    return {
        entity.name: wide_df.selectExpr(*entity.flat_columns)
        .dropna(subset=list(entity.key))
        .distinct()
        for entity in ENTITY_TABLES
    }


def _count_child_combinations(tables: Tables) -> DataFrame:
    """Count the item, payment and review `combinations` of each order."""
    child_names = [ITEMS.name, PAYMENTS.name, REVIEWS.name]
    children_df = union_all(
        with_labels(tables[name].select("order_id"), child=name) for name in child_names
    )
    combinations_expr = " * ".join(
        f"greatest(count_if(child = '{name}'), 1D)" for name in child_names
    )
    return children_df.groupBy("order_id").agg(
        F.expr(combinations_expr).alias("combinations")
    )


def _join_child_tables(
    df: DataFrame, orders: DataFrame, child_dfs: Sequence[DataFrame]
) -> DataFrame:
    """Left-join each child table to `df`, whose order IDs must all be in `orders`.

    Spark cannot split a skewed key on the right side of a left join. Each child table is therefore padded with
    a null row for every order it lacks and then inner-joined, which allows skew handling on both sides.
    """
    for child_df in child_dfs:
        unmatched_orders = orders.select("order_id").join(
            child_df.select("order_id").distinct(), "order_id", "left_anti"
        )
        df = skew_join(df, union_all([child_df, unmatched_orders]), "order_id", "inner")
    return df
