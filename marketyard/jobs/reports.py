"""Reports on sales, customers, growth, payments and delivery."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketyard.jobs.defaults import EXTRACT_TIME
from marketyard.plans import delivery, reports, sales
from marketyard.plans.activity import filter_valid_scores
from marketyard.sources.extract import open_tables


def sales_by_dimension(
    spark: SparkSession,
    data_dir: str,
    dimensions: tuple[str, ...] = tuple(sales.DIMENSION_COLUMNS),
) -> DataFrame:
    """Aggregate sales by category, month, state, seller and product, or by a combination such as 'state+month'."""
    return sales.compute_sales_breakdowns(open_tables(spark, data_dir), dimensions)


def customer_behaviour(
    spark: SparkSession, data_dir: str, as_of: date = EXTRACT_TIME.date()
) -> DataFrame:
    """Summarize each person's order frequency, spend, recency and review scores across all their accounts."""
    tables = open_tables(spark, data_dir)
    return reports.summarize_person_behaviour(
        tables, as_of, filter_valid_scores(tables["order_reviews"])
    )


def payments_by_type_monthly(
    spark: SparkSession,
    data_dir: str,
    first_month: date | None = None,
    last_month: date | None = None,
) -> DataFrame:
    """Report payment count, value, share and installments by payment type and month."""
    return reports.compute_payment_mix(
        open_tables(spark, data_dir, first_month, last_month)
    )


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month growth in orders and items, for sizing partitions and storage."""
    return reports.compute_monthly_growth(open_tables(spark, data_dir))


def orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by month."""
    return reports.orders_by_month(open_tables(spark, data_dir)["order_headers"])


def counts_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers, sellers and orders by state."""
    return reports.counts_by_state(open_tables(spark, data_dir))


def reconcile_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each order's payments exactly match its item and freight total."""
    return reports.reconcile_payments(open_tables(spark, data_dir))


def delivery_status_by_month(
    spark: SparkSession, data_dir: str, by: tuple[str, ...] = ("sales_month",)
) -> DataFrame:
    """Report how many of each month's orders have been delivered."""
    return delivery.summarize_delivery_status(open_tables(spark, data_dir), by)


def delivery_lead_time_by_state(
    spark: SparkSession, data_dir: str, by: tuple[str, ...] = ("customer_state",)
) -> DataFrame:
    """Compute delivery lead time by customer state."""
    return delivery.compute_lead_time(open_tables(spark, data_dir), by)


def seller_on_time_delivery(
    spark: SparkSession,
    data_dir: str,
    by: tuple[str, ...] = ("seller_id", "sales_month"),
) -> DataFrame:
    """Compute the on-time delivery rate by seller and month."""
    return delivery.compute_on_time_delivery(open_tables(spark, data_dir), by)


def state_on_time_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the on-time delivery rate by customer state."""
    return delivery.compute_on_time_delivery(
        open_tables(spark, data_dir), ["customer_state"]
    )
