"""Functional dependency checks that justify normalizing the wide order view into entity tables.

A dependency involves only the distinct values of a few columns, so each is checked on the projection of the
view that contains them. This avoids building the Cartesian product of items, payments and reviews.
"""

from collections import defaultdict
from itertools import pairwise

from pyspark.sql import DataFrame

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
from marketyard.operators.dependencies import (
    check_functional_dependencies,
    count_distinct_per_key,
)
from marketyard.operators.joins import skew_join
from marketyard.operators.rows import Tables, with_labels, union_all
from marketyard.plans.wide import select_flat_columns, join_parent_tables

# Each entry is (source table, subset of the view's key, columns that should depend only on that subset).
PARTIAL_DEPENDENCIES = (
    (ORDERS, ["order_id"], ["order_status", "order_purchase_timestamp"]),
    (CUSTOMERS, ["customer_id"], CUSTOMERS.flat_columns[1:]),
    (PRODUCTS, ["product_id"], PRODUCTS.flat_columns[1:]),
    (SELLERS, ["seller_id"], SELLERS.flat_columns[1:]),
    (PAYMENTS, ["order_id", "payment_sequential"], PAYMENTS.flat_columns[2:]),
    (REVIEWS, ["review_id"], REVIEWS.flat_columns[2:]),
)

# Chains of three attributes, each of which should functionally determine the next.
TRANSITIVE_CHAINS = (
    ("product", "category", "english name"),
    ("customer", "customer zip", "customer place"),
    ("seller", "seller zip", "seller place"),
    ("order", "customer", "customer place"),
    ("item", "product", "category"),
    ("item", "seller", "seller place"),
)

# Maps each attribute to (source table containing its dependents, the attribute's own columns).
_ATTRIBUTE_SOURCES = {
    "order": (ORDERS, ["order_id"]),
    "item": (ITEMS, ["order_id", "order_item_id"]),
    "product": (PRODUCTS, ["product_id"]),
    "category": (PRODUCTS, ["product_category_name"]),
    "english name": (PRODUCTS, ["product_category_name_english"]),
    "customer": (CUSTOMERS, ["customer_id"]),
    "customer zip": (CUSTOMERS, ["customer_zip_code_prefix"]),
    "customer place": (CUSTOMERS, ["customer_city", "customer_state"]),
    "seller": (SELLERS, ["seller_id"]),
    "seller zip": (SELLERS, ["seller_zip_code_prefix"]),
    "seller place": (SELLERS, ["seller_city", "seller_state"]),
}

_ADDRESS_COUNT_COLUMNS = {
    "zip_count": "zip_code_prefix",
    "city_count": "city",
    "state_count": "state",
}


def get_rows_linked_to_orders(tables: Tables, table: Table) -> DataFrame:
    """Return the rows of `table` linked to at least one order. Products include their English category name.

    A customer, product or seller that is referenced but missing from its table has null attributes.
    """
    if table is ORDERS:
        return select_flat_columns(tables, ORDERS)
    if table in (ITEMS, PAYMENTS, REVIEWS):
        return skew_join(
            select_flat_columns(tables, table),
            tables[ORDERS.name].select("order_id"),
            "order_id",
            "left_semi",
        )
    referenced_ids = (
        get_rows_linked_to_orders(tables, ORDERS if table is CUSTOMERS else ITEMS)
        .select(table.id_column)
        .dropna()
        .distinct()
    )
    linked_df = referenced_ids.join(
        select_flat_columns(tables, table), table.id_column, "left"
    )
    return (
        join_parent_tables(linked_df, tables, CATEGORIES)
        if table is PRODUCTS
        else linked_df
    )


def partial_dependencies(tables: Tables) -> DataFrame:
    """Check partial dependencies (2NF), reporting violating keys per `determinant` and `dependent_column`."""
    results = []
    for table, determinant, columns in PARTIAL_DEPENDENCIES:
        dependents = {(name,): [name] for name in columns}
        result_df = check_functional_dependencies(
            get_rows_linked_to_orders(tables, table),
            determinant,
            dependents,
            ["dependent_column"],
        )
        results.append(with_labels(result_df, determinant="+".join(determinant)))
    return union_all(results)


def transitive_dependencies(tables: Tables) -> DataFrame:
    """Check transitive dependencies (3NF), reporting violating keys per `chain_no` and `link_no`."""
    links_by_determinant = defaultdict(dict)
    for chain_no, chain in enumerate(TRANSITIVE_CHAINS, start=1):
        for link_no, (determinant, dependent) in enumerate(pairwise(chain), start=1):
            _, dependent_columns = _ATTRIBUTE_SOURCES[dependent]
            links_by_determinant[determinant][chain_no, link_no] = dependent_columns
    return union_all(
        check_functional_dependencies(
            get_rows_linked_to_orders(tables, table),
            columns,
            links_by_determinant[attribute],
            ["chain_no", "link_no"],
        )
        for attribute, (table, columns) in _ATTRIBUTE_SOURCES.items()
        if attribute in links_by_determinant
    )


def count_distinct_locations(tables: Tables) -> DataFrame:
    """Count the distinct zip prefixes, cities and states of each customer, person and seller with orders."""
    entity_dfs = {
        "customer": get_rows_linked_to_orders(tables, CUSTOMERS),
        "seller": get_rows_linked_to_orders(tables, SELLERS),
    }
    # Each customer or seller has one row, so only a person (customer_unique_id) can have multiple addresses.
    counts_by_key = {
        f"{entity}_id": df.selectExpr(
            f"{entity}_id",
            *(
                f"bigint({entity}_{suffix} IS NOT NULL)"
                for suffix in _ADDRESS_COUNT_COLUMNS.values()
            ),
        )
        for entity, df in entity_dfs.items()
    }
    address_columns = [
        f"customer_{suffix}" for suffix in _ADDRESS_COUNT_COLUMNS.values()
    ]
    counts_by_key["customer_unique_id"] = count_distinct_per_key(
        entity_dfs["customer"], ["customer_unique_id"], address_columns
    )
    return union_all(
        with_labels(df.toDF("key_value", *_ADDRESS_COUNT_COLUMNS), key_column=key)
        for key, df in counts_by_key.items()
    )
