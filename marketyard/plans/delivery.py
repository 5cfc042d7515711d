"""Logistics reports. An order counts as delivered if it has a delivery timestamp, regardless of its status.

Each report groups `by` any of `sales_month`, `customer_state` and `seller_id`. When grouping by seller, an order
counts once for each distinct seller of its items.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.functions.measures import safe_divide
from marketyard.functions.times import SECONDS_PER_DAY, purchase_month, seconds_between
from marketyard.operators.joins import skew_join
from marketyard.operators.quantiles import compute_exact_quantiles
from marketyard.operators.rows import Tables
from marketyard.plans.activity import with_customer_columns
from marketyard.scratch import checkpoint


def days_late() -> Column:
    """Return the calendar days from estimated to actual delivery, or null if either date is null."""
    return F.datediff("order_delivered_customer_date", "order_estimated_delivery_date")


def summarize_delivery_status(tables: Tables, by: Sequence[str]) -> DataFrame:
    """Count delivered and undelivered orders, and mismatches between status and delivery timestamp."""
    is_delivered = F.isnotnull("order_delivered_customer_date")
    has_delivered_status = F.col("order_status").eqNullSafe("delivered")
    orders = _with_group_columns(tables["order_headers"], tables, by)
    return orders.groupBy(*by).agg(
        F.count("*").alias("orders_count"),
        F.count_if(is_delivered).alias("delivered_count"),
        F.count_if(~is_delivered).alias("undelivered_count"),
        safe_divide(F.count_if(is_delivered), F.count("*")).alias("delivered_share"),
        F.count_if(is_delivered != has_delivered_status).alias("status_mismatches"),
    )


def compute_lead_time(tables: Tables, by: Sequence[str]) -> DataFrame:
    """Compute the mean, exact median and maximum days from purchase to delivery, including negative durations."""
    seconds = seconds_between(
        "order_purchase_timestamp", "order_delivered_customer_date"
    )
    lead_times = tables["order_headers"].withColumn(
        "days", seconds.cast("double") / SECONDS_PER_DAY
    )
    orders = checkpoint(
        _with_group_columns(lead_times.filter("days IS NOT NULL"), tables, by).select(
            *by, "days"
        )
    )
    totals = orders.groupBy(*by).agg(
        F.count("*").alias("orders_count"),
        F.count_if(F.col("days") < 0).alias("negative_count"),
        F.avg("days").alias("mean_days"),
        F.max("days").alias("max_days"),
    )
    medians = compute_exact_quantiles(orders, by, "days", {"median_days": 0.5})
    joined = skew_join(totals, medians, by, nulls_match=True)
    return joined.select(
        *by, "orders_count", "negative_count", "mean_days", "median_days", "max_days"
    )


def compute_on_time_delivery(tables: Tables, by: Sequence[str]) -> DataFrame:
    """Compute the share of orders delivered by the estimated date and the mean delay of late orders."""
    delivered = (
        tables["order_headers"]
        .withColumn("days_late", days_late())
        .filter("days_late IS NOT NULL")
    )
    is_on_time = F.col("days_late") <= 0
    orders = _with_group_columns(delivered, tables, by)
    return orders.groupBy(*by).agg(
        F.count("*").alias("delivered_orders"),
        F.count_if(is_on_time).alias("on_time_orders"),
        safe_divide(F.count_if(is_on_time), F.count("*")).alias("on_time_share"),
        F.avg(F.when(~is_on_time, F.col("days_late"))).alias("avg_days_late"),
    )


def _with_group_columns(
    orders: DataFrame, tables: Tables, by: Sequence[str]
) -> DataFrame:
    orders = orders.withColumn("sales_month", purchase_month())
    if "customer_state" in by:
        orders = with_customer_columns(orders, tables, "customer_state")
    if "seller_id" in by:
        sellers = (
            tables["order_items"].select("order_id", "seller_id").dropna().distinct()
        )
        orders = skew_join(sellers, orders, "order_id", "inner")
    return orders
