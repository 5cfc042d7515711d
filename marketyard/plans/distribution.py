"""Data skew reports on products, sales and sellers, used to choose shard keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.operators.concentration import (
    compute_concentration,
    count_rows_by_key,
    get_largest_groups,
)
from marketyard.operators.rows import Tables, with_labels, union_all
from marketyard.plans.categories import get_catalog_products


def top_value_shares(tables: Tables, top_n: int) -> DataFrame:
    """Return the largest groups of products by category, sold items by category and sellers by state."""
    distributions = {
        "products_by_category": count_rows_by_key(
            tables["products"], ["product_category_name"]
        ),
        "items_by_category": _count_items_per_category(tables),
        "sellers_by_state": count_rows_by_key(tables["sellers"], ["seller_state"]),
    }
    group_counts = union_all(
        with_labels(counts.toDF("group_value", "row_count"), distribution=name)
        for name, counts in distributions.items()
    )
    return get_largest_groups(group_counts, "distribution", "group_value", top_n)


def compute_shard_key_concentration(tables: Tables) -> DataFrame:
    """Compute the cardinality and concentration of each `candidate` shard key for products, items and sellers."""
    products = get_catalog_products(tables)
    candidates = {
        "product_category": count_rows_by_key(
            tables["products"], ["product_category_name"]
        ),
        "product_translated": count_rows_by_key(products, ["translated_name"]),
        "product_id": count_rows_by_key(tables["products"], ["product_id"]),
        "product_translated_and_id": count_rows_by_key(
            products, ["translated_name", "product_id"]
        ),
        "item_category": _count_items_per_category(tables),
        "item_seller": count_rows_by_key(tables["order_items"], ["seller_id"]),
        "seller_state": count_rows_by_key(tables["sellers"], ["seller_state"]),
        "seller_state_and_id": count_rows_by_key(
            tables["sellers"], ["seller_state", "seller_id"]
        ),
    }
    return union_all(
        with_labels(compute_concentration(counts), candidate=name)
        for name, counts in candidates.items()
    )


def _count_items_per_category(tables: Tables) -> DataFrame:
    item_counts = count_rows_by_key(tables["order_items"], ["product_id"]).join(
        tables["products"], "product_id", "left"
    )
    return item_counts.groupBy("product_category_name").agg(
        F.sum("row_count").alias("row_count")
    )
