"""Common queries on the document collections. Each breaks ties by key to keep pagination stable."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.model.documents import DIMENSION_FIELDS
from marketyard.operators.find import find
from marketyard.operators.ranking import get_top_rows

# Default query parameters.
PAGE_SIZE = 20
DEFAULT_CATEGORY = "computers_accessories"
DEFAULT_STATE = "SP"
LOW_SCORE_THRESHOLD = 2


def integer_dimensions() -> Column:
    """Cast a catalog document's dimensions to integer grams and centimetres, as shown in listings."""
    int_fields = [
        F.col(f"dimensions.{name}").try_cast("int").alias(name)
        for name in DIMENSION_FIELDS
    ]
    return F.struct(*int_fields).alias("dimensions")


def catalog_by_category(
    catalog: DataFrame, category: str = DEFAULT_CATEGORY, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the first `limit` products in an English category, with their sales and review metrics."""
    fields = [
        "product_id",
        "category",
        integer_dimensions(),
        "review_summary",
        "sales_metrics",
    ]
    return find(
        catalog,
        F.col("category.translated_name") == category,
        fields,
        ["product_id"],
        limit,
    )


def top_customers(profiles: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Return the top customer profiles by total payment value, with their rank as `position`."""
    customers = find(
        profiles, fields=["customer_id", "segment", "order_metrics", "payment_summary"]
    )
    return get_top_rows(
        customers, [F.desc("payment_summary.total_payment_value"), "customer_id"], limit
    )


def sellers_in_state(
    sellers: DataFrame, state: str = DEFAULT_STATE, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the first `limit` sellers in a state, with their monthly metrics."""
    fields = ["seller_id", "location", "monthly_metrics", "review_summary"]
    return find(sellers, F.col("location.state") == state, fields, ["seller_id"], limit)


def top_places_in_state(
    places: DataFrame, state: str = DEFAULT_STATE, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the top places in a state by total payment value, with their rank as `position`."""
    state_places = find(
        places, F.col("state") == state, ["geo_key", "state", "city", "sales_metrics"]
    )
    return get_top_rows(
        state_places,
        [F.desc("sales_metrics.total_payment_value"), F.asc_nulls_last("city")],
        limit,
    )


def low_score_reviews(
    reviews: DataFrame, max_score: int = LOW_SCORE_THRESHOLD, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the first `limit` reviews scoring at most `max_score`, with their comment and products."""
    fields = ["review_id", "order_id", "review_score", "comment", "product_context"]
    return find(
        reviews,
        F.col("review_score") <= max_score,
        fields,
        ["review_id", "order_id"],
        limit,
    )


# Smoke-test query for each collection, run after a sync to verify that it can be served.
CONTROL_QUERIES = {
    "product_catalog": catalog_by_category,
    "customer_profiles": top_customers,
    "seller_performance": sellers_in_state,
    "geo_analytics": top_places_in_state,
    "review_documents": low_score_reviews,
}
