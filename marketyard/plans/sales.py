"""Order item sales aggregated by any combination of dimensions."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.functions.measures import sum_money
from marketyard.functions.times import format_month, purchase_month
from marketyard.operators.joins import skew_join
from marketyard.operators.rows import Tables
from marketyard.plans.activity import with_customer_columns
from marketyard.plans.categories import UNKNOWN, with_english_category

# Maps each dimension to its column name.
DIMENSION_COLUMNS = {
    "category": "category_name",
    "month": "sales_month",
    "state": "customer_state",
    "seller": "seller_id",
    "product": "product_id",
}


def sales_lines(
    items: DataFrame, tables: Tables, dimensions: Collection[str]
) -> DataFrame:
    """Inner-join items to their orders and add the dimension columns, reading only the required tables."""
    orders = tables["order_headers"].select(
        "order_id", "customer_id", purchase_month().alias("sales_month")
    )
    if "state" in dimensions:
        orders = with_customer_columns(orders, tables, "customer_state")
    lines = skew_join(items, orders, "order_id", "inner")
    if "category" not in dimensions:
        return lines
    lines = skew_join(
        lines,
        tables["products"].select("product_id", "product_category_name"),
        "product_id",
    )
    category = F.coalesce("product_category_name_english", F.lit(UNKNOWN))
    return with_english_category(lines, tables).withColumn("category_name", category)


def aggregate_sales(tables: Tables, dimensions: Sequence[str]) -> DataFrame:
    """Aggregate distinct orders, items, revenue, freight and total value by the given dimensions."""
    lines = sales_lines(tables["order_items"], tables, dimensions)
    return lines.groupBy(*(DIMENSION_COLUMNS[name] for name in dimensions)).agg(
        *_build_sales_aggregates()
    )


def compute_sales_breakdowns(tables: Tables, breakdowns: Sequence[str]) -> DataFrame:
    """Compute multiple breakdowns in a single pass over the items, keyed by `dimension` and `dimension_value`.

    A breakdown is one dimension, or several separated by '+'. In the latter case, the values are concatenated
    with '|' and nulls are shown as '?'.
    """
    dimensions_by_breakdown = {
        breakdown: breakdown.split("+") for breakdown in breakdowns
    }
    lines = sales_lines(
        tables["order_items"],
        tables,
        {name for names in dimensions_by_breakdown.values() for name in names},
    )
    grouping_keys = [
        F.struct(
            F.lit(breakdown).alias("dimension"),
            _build_dimension_label(names).alias("dimension_value"),
        )
        for breakdown, names in dimensions_by_breakdown.items()
    ]
    exploded_df = lines.select(
        "order_id", "price", "freight_value", F.inline(F.array(*grouping_keys))
    )
    return exploded_df.groupBy("dimension", "dimension_value").agg(
        *_build_sales_aggregates()
    )


def _build_dimension_label(dimensions: Sequence[str]) -> Column:
    columns = [F.col(DIMENSION_COLUMNS[name]) for name in dimensions]
    labels = [
        format_month(column) if name == "month" else column
        for name, column in zip(dimensions, columns)
    ]
    return labels[0] if len(labels) == 1 else F.array_join(F.array(*labels), "|", "?")


def _build_sales_aggregates() -> list[Column]:
    return [
        F.count_distinct("order_id").alias("orders_count"),
        F.count("*").alias("items_count"),
        sum_money("price").alias("gross_sales"),
        sum_money("freight_value").alias("freight_total"),
        sum_money(F.expr("price + freight_value")).alias("total_value"),
    ]
