"""Order, customer and seller aggregates used by the marts, documents and reports.

Each child table is pre-aggregated to one row per order before joining, which avoids fan-out between items,
payments and reviews. The marts, however, are defined over the rows a direct join would produce. Their `paired_`
measures reproduce that fan-out by weighting: a payment or item counts once per review of its order, and a score
once per payment or item.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.functions.measures import sum_money, coalesce_zero, safe_divide
from marketyard.functions.times import purchase_month
from marketyard.model.tables import SCORE_RANGE
from marketyard.operators.joins import skew_join
from marketyard.operators.rows import Tables

HIGH_VALUE_THRESHOLD = 1000
REPEAT_ORDER_THRESHOLD = 3


def filter_valid_scores(reviews: DataFrame) -> DataFrame:
    """Return the reviews whose score is within `SCORE_RANGE`."""
    return reviews.filter(
        F.col("review_score").between(SCORE_RANGE.low, SCORE_RANGE.high)
    )


def aggregate_order_items(items: DataFrame, *by: str) -> DataFrame:
    """Compute `items_count`, `gross_sales` and `freight_total`, grouped by order and any `by` columns."""
    return items.groupBy("order_id", *by).agg(
        F.count("*").alias("items_count"),
        sum_money("price").alias("gross_sales"),
        sum_money("freight_value").alias("freight_total"),
    )


def aggregate_order_payments(payments: DataFrame) -> DataFrame:
    """Per order: `payments_count` and `total_payment_value`."""
    return payments.groupBy("order_id").agg(
        F.count("*").alias("payments_count"),
        sum_money("payment_value").alias("total_payment_value"),
    )


def aggregate_order_reviews(reviews: DataFrame) -> DataFrame:
    """Compute `review_rows` per order, plus `review_count` and `score_sum` over its non-null scores."""
    return reviews.groupBy("order_id").agg(
        F.count("*").alias("review_rows"),
        F.count("review_score").alias("review_count"),
        F.sum("review_score").cast("double").alias("score_sum"),
    )


def with_customer_columns(
    orders: DataFrame, tables: Tables, *columns: str, how: str = "left"
) -> DataFrame:
    """Join the given customer columns onto each order."""
    return skew_join(
        orders, tables["customers"].select("customer_id", *columns), "customer_id", how
    )


def aggregate_customer_activity(
    tables: Tables, reviews: DataFrame | None = None
) -> DataFrame:
    """Return every customer with order and payment totals, plus review totals if `reviews` is given.

    Counts and amounts default to 0 for customers with no activity.
    """
    orders = tables["order_headers"].join(
        aggregate_order_payments(tables["order_payments"]), "order_id", "left"
    )
    zero_filled_aggs = {
        "orders_count": F.count("*"),
        "payments_count": F.sum("payments_count"),
        "total_payment_value": sum_money("total_payment_value"),
    }
    nullable_aggs = {
        "first_order_at": F.min("order_purchase_timestamp"),
        "last_order_at": F.max("order_purchase_timestamp"),
    }
    if reviews is not None:
        orders = orders.join(aggregate_order_reviews(reviews), "order_id", "left")
        zero_filled_aggs["review_count"] = F.sum("review_count")
        zero_filled_aggs["paired_payment_value"] = _sum_amount_with_fanout(
            "total_payment_value"
        )
        nullable_aggs["score_sum"] = F.sum("score_sum")
        nullable_aggs["paired_score"] = _mean_score_with_fanout("payments_count")
    measures = [
        value.alias(name) for name, value in (zero_filled_aggs | nullable_aggs).items()
    ]
    activity = tables["customers"].join(
        orders.groupBy("customer_id").agg(*measures), "customer_id", "left"
    )
    return activity.withColumns(
        {name: coalesce_zero(name) for name in zero_filled_aggs}
    )


def aggregate_seller_activity(
    tables: Tables, reviews: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Aggregate items that have a matching order, grouping `by` `seller_id` and optionally `sales_month`."""
    orders = tables["order_headers"].select(
        "order_id", purchase_month().alias("sales_month")
    )
    orders = orders.join(aggregate_order_reviews(reviews), "order_id", "left")
    seller_orders = skew_join(
        aggregate_order_items(tables["order_items"], "seller_id"),
        orders,
        "order_id",
        "inner",
    )
    return seller_orders.groupBy(*by).agg(
        F.count("*").alias("orders_count"),
        F.sum("items_count").alias("items_count"),
        sum_money("gross_sales").alias("gross_sales"),
        F.sum("review_count").alias("review_count"),
        F.sum("score_sum").alias("score_sum"),
        F.expr("sum(items_count * coalesce(review_rows, 1)) AS paired_items"),
        _sum_amount_with_fanout("gross_sales").alias("paired_sales"),
        _mean_score_with_fanout("items_count").alias("paired_score"),
    )


def mean_review_score() -> Column:
    """Return the unweighted mean review score, or null if there are no scored reviews."""
    return safe_divide("score_sum", "review_count")


def segment(
    total_col: str,
    high_value_threshold: float = HIGH_VALUE_THRESHOLD,
    repeat_order_threshold: int = REPEAT_ORDER_THRESHOLD,
) -> Column:
    """Classify a customer by total paid (`total_col`) and `orders_count`."""
    return (
        F.when(F.col(total_col) >= high_value_threshold, "high_value")
        .when(F.col("orders_count") >= repeat_order_threshold, "repeat_customer")
        .otherwise("standard")
    )


def _sum_amount_with_fanout(amount_col: str) -> Column:
    return sum_money(F.expr(f"{amount_col} * coalesce(review_rows, 1)"))


def _mean_score_with_fanout(weight_col: str) -> Column:
    weight = f"double(coalesce({weight_col}, 1))"
    return F.expr(
        f"try_divide(sum(score_sum * {weight}), sum(review_count * {weight}))"
    )
