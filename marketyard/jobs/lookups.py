"""Jobs that look up orders and products and audit the catalog's semi-structured fields."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketyard.functions.json_text import Scalar
from marketyard.operators import attributes
from marketyard.plans import categories, wide
from marketyard.sources.extract import open_tables

# Keys allowed in a product's specifications.
ALLOWED_SPECIFICATIONS = (
    "brand",
    "model",
    "warranty",
    "color",
    "memory",
    "compatibility",
    "condition",
    "material",
)

DEFAULT_SPECIFICATION_FILTER = {"color": "black"}
FAILED_DELIVERY_FILTER = {"event": "delivery_attempt", "result": "failed"}
STOCK_PHOTO_URLS = (
    "https://img.shop.example/stock/box.jpg",
    "https://img.shop.example/stock/size-chart.jpg",
)


def order_detail(
    spark: SparkSession, data_dir: str, order_id: str | None = None
) -> DataFrame:
    """Return the full details of an order for customer support. Defaults to the order with the most items."""
    tables = open_tables(spark, data_dir)
    return wide.get_order_detail(
        tables, wide.find_largest_order_id(tables) if order_id is None else order_id
    )


def filter_products_by_specification(
    spark: SparkSession,
    data_dir: str,
    pairs: Mapping[str, Scalar] = DEFAULT_SPECIFICATION_FILTER,
    keys: tuple[str, ...] = ("warranty",),
) -> DataFrame:
    """Return products whose specifications match the given key-value pairs and contain the given keys."""
    matches = attributes.filter_by_json_fields(
        open_tables(spark, data_dir)["products"], "specifications", pairs, keys
    )
    return matches.select("product_id", "product_category_name", "specifications")


def filter_orders_by_lifecycle(
    spark: SparkSession,
    data_dir: str,
    pairs: Mapping[str, Scalar] = FAILED_DELIVERY_FILTER,
) -> DataFrame:
    """Return orders with a lifecycle event matching the given key-value pairs."""
    matches = attributes.filter_by_events(
        open_tables(spark, data_dir)["order_headers"], "lifecycle", pairs
    )
    return matches.select("order_id", "order_status", "matching_events", "total_events")


def filter_products_by_photo(
    spark: SparkSession,
    data_dir: str,
    urls: tuple[str, ...] = STOCK_PHOTO_URLS,
    require_all: bool = False,
) -> DataFrame:
    """Return products that have any of the given photo URLs, or all of them if `require_all` is set."""
    products = open_tables(spark, data_dir)["products"]
    return attributes.filter_by_array_elements(
        products, "photo_urls", urls, require_all
    ).selectExpr(
        "product_id",
        "matched AS matched_urls",
        "has_all",
        "size(array_compact(photo_urls)) AS photo_count",
    )


def audit_specification_keys(
    spark: SparkSession,
    data_dir: str,
    allowed: tuple[str, ...] = ALLOWED_SPECIFICATIONS,
) -> DataFrame:
    """Count the products and categories that use each specification key, and flag whether the key is allowed."""
    products = open_tables(spark, data_dir)["products"]
    usage = attributes.count_json_key_usage(
        products, "specifications", "product_category_name"
    )
    key_counts = usage.toDF("specification_key", "products_count", "categories_count")
    return key_counts.withColumn("allowed", F.col("specification_key").isin(*allowed))


def uncategorized_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of uncategorized products, broken down by reason."""
    return categories.compute_uncategorized_share(open_tables(spark, data_dir))
