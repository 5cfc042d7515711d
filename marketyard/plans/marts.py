"""The four reporting marts and their dashboards. Orders are included regardless of status."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.functions.measures import sum_money, coalesce_zero
from marketyard.functions.times import purchase_month
from marketyard.model.tables import CUSTOMERS, SELLERS
from marketyard.operators.ids import (
    pack_ids,
    packed_tables,
    get_packed_sort_keys,
    unpack_ids,
)
from marketyard.operators.keys import get_identifier_columns
from marketyard.operators.ranking import add_row_numbers
from marketyard.operators.rows import Tables, union_all
from marketyard.plans import activity
from marketyard.plans.sales import aggregate_sales


def sales_by_category_monthly(tables: Tables) -> DataFrame:
    """Aggregate orders, items, revenue and freight by purchase month and English category name."""
    tables = packed_tables(
        tables, "category_translation", "products", "order_headers", "order_items"
    )
    return aggregate_sales(tables, ["month", "category"])


def customer_segments(
    tables: Tables,
    fan_out: bool = True,
    high_value: float = activity.HIGH_VALUE_THRESHOLD,
    repeat_orders: int = activity.REPEAT_ORDER_THRESHOLD,
) -> DataFrame:
    """Compute the order count, spend, average review score and segment of each customer account.

    With `fan_out` (the mart's established definition), each payment is counted once per review of its order
    and each review score once per payment. Otherwise, each is counted once.
    """
    tables = packed_tables(
        tables, "customers", "order_headers", "order_payments", "order_reviews"
    )
    customers = unpack_ids(
        activity.aggregate_customer_activity(tables, tables["order_reviews"])
    )
    spend_column = "paired_payment_value" if fan_out else "total_payment_value"
    return customers.select(
        *get_identifier_columns(customers, CUSTOMERS),
        "customer_unique_id",
        "customer_state",
        "orders_count",
        F.col(spend_column).alias("total_payment_value"),
        "first_order_at",
        "last_order_at",
        (F.col("paired_score") if fan_out else activity.mean_review_score()).alias(
            "avg_review_score"
        ),
        activity.segment(spend_column, high_value, repeat_orders).alias(
            "customer_segment"
        ),
    )


def seller_performance_monthly(tables: Tables, fan_out: bool = True) -> DataFrame:
    """Aggregate orders, items, revenue and review score by seller and purchase month, excluding unmatched sellers.

    With `fan_out` (the mart's established definition), each item is counted once per review of its order
    and each review score once per item. Otherwise, each is counted once per seller.
    """
    tables = packed_tables(
        tables, "sellers", "order_headers", "order_items", "order_reviews"
    )
    monthly_df = activity.aggregate_seller_activity(
        tables, tables["order_reviews"], ["sales_month", "seller_id"]
    )
    return unpack_ids(monthly_df.join(tables["sellers"], "seller_id")).select(
        "sales_month",
        *get_identifier_columns(tables["sellers"], SELLERS),
        "seller_state",
        "orders_count",
        F.col("paired_items" if fan_out else "items_count").alias("items_count"),
        F.col("paired_sales" if fan_out else "gross_sales").alias("gross_sales"),
        (F.col("paired_score") if fan_out else activity.mean_review_score()).alias(
            "avg_review_score"
        ),
    )


def geo_sales_summary(tables: Tables) -> DataFrame:
    """Aggregate orders and payments by customer state, city and purchase month.

    Orders with no matching customer are excluded. State and city names are not normalized.
    """
    tables = packed_tables(tables, "customers", "order_headers", "order_payments")
    orders = tables["order_headers"].join(
        activity.aggregate_order_payments(tables["order_payments"]), "order_id", "left"
    )
    enriched_df = activity.with_customer_columns(
        orders, tables, "customer_state", "customer_city", how="inner"
    )
    return enriched_df.groupBy(
        "customer_state", "customer_city", purchase_month().alias("sales_month")
    ).agg(
        F.count("*").alias("orders_count"),
        coalesce_zero(sum_money("total_payment_value")).alias("total_payment_value"),
    )


@dataclass(frozen=True)
class Mart:
    """A mart's build function, key columns, and the amount column used for control totals on refresh."""

    build: Callable[[Tables], DataFrame]
    key: tuple[str, ...]
    amount: str


MARTS = {
    mart.build.__name__: mart
    for mart in (
        Mart(
            sales_by_category_monthly, ("sales_month", "category_name"), "gross_sales"
        ),
        Mart(customer_segments, ("customer_id",), "total_payment_value"),
        Mart(seller_performance_monthly, ("sales_month", "seller_id"), "gross_sales"),
        Mart(
            geo_sales_summary,
            ("customer_state", "customer_city", "sales_month"),
            "total_payment_value",
        ),
    )
}


def compute_control_totals(marts: Tables) -> DataFrame:
    """Compute the row count, total order count and total amount of each mart."""
    return union_all(
        df.agg(
            F.lit(name).alias("mart_name"),
            F.count("*").alias("row_count"),
            coalesce_zero(F.sum("orders_count")).alias("orders_total"),
            coalesce_zero(sum_money(MARTS[name].amount)).alias("amount_total"),
        )
        for name, df in marts.items()
    )


def sales_dashboard(sales_mart: DataFrame) -> DataFrame:
    """Add a `position` row number to the sales mart, ordered by month and then revenue, both descending."""
    sort_keys = [
        F.desc_nulls_first("sales_month"),
        F.desc_nulls_first("gross_sales"),
        "category_name",
    ]
    return add_row_numbers(sales_mart, sort_keys, "position")


def segments_dashboard(customer_mart: DataFrame) -> DataFrame:
    """Add a `position` row number to the customer mart, ordered by total payment value descending."""
    packed_df = pack_ids(customer_mart)
    sort_keys = [
        F.desc("total_payment_value"),
        *get_packed_sort_keys(packed_df, ["customer_id"]),
    ]
    return unpack_ids(add_row_numbers(packed_df, sort_keys, "position"))


def find_double_counting(tables: Tables) -> DataFrame:
    """Return the customers and sellers whose mart amount differs from the true amount due to join fan-out."""
    reviews = tables["order_reviews"]
    customers = activity.aggregate_customer_activity(tables, reviews).select(
        F.lit("customer").alias("subject"),
        F.col("customer_id").alias("subject_id"),
        F.col("paired_payment_value").alias("mart_amount"),
        F.col("total_payment_value").alias("true_amount"),
        activity.segment("paired_payment_value").alias("mart_segment"),
        activity.segment("total_payment_value").alias("true_segment"),
    )
    seller_activity = activity.aggregate_seller_activity(tables, reviews, ["seller_id"])
    sellers = seller_activity.join(tables["sellers"], "seller_id", "left_semi").select(
        F.lit("seller").alias("subject"),
        F.col("seller_id").alias("subject_id"),
        F.col("paired_sales").alias("mart_amount"),
        F.col("gross_sales").alias("true_amount"),
    )
    return union_all([customers, sellers]).filter("mart_amount != true_amount")
