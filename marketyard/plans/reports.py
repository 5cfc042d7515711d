"""Business reports on order volume, customers and payments."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketyard.functions.measures import (
    MONEY_TYPE,
    sum_money,
    coalesce_zero,
    safe_divide,
)
from marketyard.functions.times import format_month, purchase_month
from marketyard.operators.joins import skew_join
from marketyard.operators.rows import Tables, with_labels, union_all
from marketyard.plans import activity

# Month label for orders with a null purchase timestamp. It sorts after every yyyy-MM value.
NULL_MONTH_LABEL = "NaT"


def orders_by_month(orders: DataFrame) -> DataFrame:
    """Count orders per purchase month, numbered chronologically. Months without orders are omitted."""
    month_label = F.coalesce(format_month(F.col("month")), F.lit(NULL_MONTH_LABEL))
    # The unpartitioned window is safe because its input has only one row per month.
    return (
        orders.groupBy(purchase_month().alias("month"))
        .count()
        .select(
            F.row_number()
            .over(Window.orderBy(month_label))
            .cast("long")
            .alias("position"),
            month_label.alias("purchase_month"),
            F.col("count").alias("total_orders"),
        )
    )


def compute_payment_mix(tables: Tables) -> DataFrame:
    """Aggregate payments by purchase month and raw payment type, with each type's share of the monthly value.

    Payments with no matching order are excluded.
    """
    orders = tables["order_headers"].select(
        "order_id", purchase_month().alias("sales_month")
    )
    grouped_payments = skew_join(
        tables["order_payments"], orders, "order_id", "inner"
    ).groupBy("sales_month", "payment_type")
    totals = grouped_payments.agg(
        F.count("*").alias("payments_count"),
        F.count_distinct("order_id").alias("orders_count"),
        coalesce_zero(sum_money("payment_value")).alias("total_payment_value"),
        F.avg("payment_installments").alias("avg_installments"),
    )
    # Each window partition has only one row per payment type.
    share = safe_divide(
        "total_payment_value",
        F.sum("total_payment_value").over(Window.partitionBy("sales_month")),
    )
    return totals.select(
        *totals.columns[:-1], share.alias("value_share"), "avg_installments"
    )


def counts_by_state(tables: Tables) -> DataFrame:
    """Count customers, sellers and orders per raw state value, and rank the states within each `subject`."""
    customer_order_counts = (
        tables["order_headers"]
        .groupBy("customer_id")
        .count()
        .join(tables["customers"], "customer_id")
    )
    subject_dfs = {
        "customers": tables["customers"].selectExpr(
            "customer_state AS state", "1L AS count"
        ),
        "sellers": tables["sellers"].selectExpr("seller_state AS state", "1L AS count"),
        "orders": customer_order_counts.selectExpr("customer_state AS state", "count"),
    }
    combined_df = union_all(
        with_labels(df, subject=name) for name, df in subject_dfs.items()
    ).dropna()
    totals = combined_df.groupBy("subject", "state").agg(F.sum("count").alias("total"))
    rank_window = Window.partitionBy("subject").orderBy(F.desc("total"), "state")
    return totals.withColumn("position", F.row_number().over(rank_window).cast("long"))


def compute_monthly_growth(tables: Tables) -> DataFrame:
    """Count the order and item rows added per calendar month, with month-over-month growth and running totals."""
    items = activity.aggregate_order_items(tables["order_items"])
    dated_orders = (
        tables["order_headers"]
        .filter("order_purchase_timestamp IS NOT NULL")
        .join(items, "order_id", "left")
    )
    monthly_df = dated_orders.groupBy(purchase_month().alias("month")).agg(
        F.count("*").alias("order_headers"),
        coalesce_zero(F.sum("items_count")).alias("order_items"),
    )
    counts = monthly_df.unpivot(
        "month", ["order_headers", "order_items"], "table_name", "added"
    )

    # Fill gaps in the series by expanding each month with orders to cover the empty months before the next one.
    next_month = F.lead("month").over(Window.partitionBy("table_name").orderBy("month"))
    calendar_df = counts.withColumn(
        "last", F.coalesce(F.add_months(next_month, -1), "month")
    ).selectExpr("*", "explode(sequence(month, last, INTERVAL 1 MONTH)) AS sales_month")
    filled_df = calendar_df.selectExpr(
        "table_name", "sales_month", "IF(sales_month = month, added, 0) AS row_count"
    )

    month_window = Window.partitionBy("table_name").orderBy("sales_month")
    previous_count = F.lag("row_count").over(month_window)
    row_change = F.col("row_count") - previous_count
    return filled_df.withColumns(
        {
            "row_change": row_change,
            "growth_rate": safe_divide(row_change, previous_count),
            "running_total": F.sum("row_count").over(month_window),
        }
    )


def summarize_person_behaviour(
    tables: Tables, as_of: date, reviews: DataFrame | None = None
) -> DataFrame:
    """Compute recency, frequency and spend per person across accounts, plus review metrics if `reviews` is given."""
    measures = [
        F.count("*").alias("accounts_count"),
        F.sum("orders_count").alias("orders_count"),
        sum_money("total_payment_value").alias("total_spend"),
        F.max("last_order_at").alias("last_order_at"),
        F.datediff(F.lit(as_of), F.max("last_order_at")).alias("recency_days"),
    ]
    if reviews is not None:
        measures.append(F.sum("review_count").alias("review_count"))
        measures.append(
            safe_divide(F.sum("score_sum"), F.sum("review_count")).alias(
                "avg_review_score"
            )
        )
    return (
        activity.aggregate_customer_activity(tables, reviews)
        .groupBy("customer_unique_id")
        .agg(*measures)
    )


def reconcile_payments(tables: Tables) -> DataFrame:
    """Compare each order's amount due (items plus freight) with the amount paid, and classify the `outcome`."""
    orders = (
        tables["order_headers"]
        .join(activity.aggregate_order_items(tables["order_items"]), "order_id", "left")
        .join(
            activity.aggregate_order_payments(tables["order_payments"]),
            "order_id",
            "left",
        )
    )
    amount_due = (coalesce_zero("gross_sales") + coalesce_zero("freight_total")).cast(
        MONEY_TYPE
    )
    amount_paid = coalesce_zero("total_payment_value")
    outcome = (
        F.when(F.isnull("items_count"), "no_items")
        .when(F.isnull("payments_count"), "no_payments")
        .when(amount_paid == amount_due, "balanced")
        .when(amount_paid > amount_due, "overpaid")
        .otherwise("underpaid")
    )
    return orders.select(
        "order_id",
        amount_due.alias("amount_due"),
        amount_paid.alias("amount_paid"),
        (amount_paid - amount_due).cast(MONEY_TYPE).alias("difference"),
        outcome.alias("outcome"),
    )
