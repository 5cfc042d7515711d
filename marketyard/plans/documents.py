"""Build nested, denormalized documents from the relational tables.

Totals are free of join fan-out between items, payments and reviews, and only in-range scores are counted.
With no activity, counts and sums are 0, means are null and arrays are empty. Structs are never null.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.functions.json_text import json_kind, as_string
from marketyard.functions.measures import sum_money, coalesce_zero
from marketyard.functions.times import timestamp_lit
from marketyard.functions.values import TIME_PATTERN, DATE_PATTERN, cast_if_matches
from marketyard.model.documents import DIMENSION_FIELDS
from marketyard.model.tables import ORDER_TIMESTAMP_COLUMNS, REVIEWS, TIMESTAMP_TYPE
from marketyard.operators.attributes import with_json_events
from marketyard.operators.ids import (
    pack_ids,
    packed_tables,
    get_source_id_columns,
    unpack_id_sql,
    unpack_ids,
)
from marketyard.operators.joins import skew_join
from marketyard.operators.ranking import get_latest_per_key
from marketyard.operators.rows import Tables, union_all
from marketyard.plans import activity, geography
from marketyard.plans.categories import get_catalog_products

GEO_LEVELS = {
    "city": geography.PLACE_COLUMNS,
    "state": ["state"],
    "zip": [geography.ZIP_COLUMN],
}

# Maps timeline events to order timestamp columns. The estimated delivery date is excluded as it is not an event.
MILESTONES = dict(
    zip(("purchased", "approved", "shipped", "delivered"), ORDER_TIMESTAMP_COLUMNS)
)

# When deduplicating reviews by review and order ID, keep the row that sorts highest on these columns.
_REVIEW_DEDUP_ORDER = (
    "review_answer_timestamp",
    "review_creation_date",
    "review_score",
    "review_comment_title",
    "review_comment_message",
)


def product_descriptions(tables: Tables, run_time: datetime) -> DataFrame:
    """Build one document per product with its category, dimensions, specifications and photos."""
    products = get_catalog_products(tables)
    is_object = json_kind(products.sparkSession, "specifications") == "object"
    return products.select(
        "product_id",
        *get_source_id_columns(products, "product_id"),
        F.expr("struct(product_category_name AS name, translated_name) AS category"),
        F.struct(
            *(F.col(f"product_{name}").alias(name) for name in DIMENSION_FIELDS)
        ).alias("dimensions"),
        F.when(is_object, F.col("specifications"))
        .otherwise("{}")
        .alias("specifications"),
        _or_empty_array(F.array_compact("photo_urls")).alias("photos"),
        _updated_at_column(run_time),
    )


def product_catalog(tables: Tables, run_time: datetime) -> DataFrame:
    """Enrich product descriptions with sales and review metrics. A review counts once per product in its order."""
    order_sales = activity.aggregate_order_items(
        pack_ids(tables["order_items"]), "product_id"
    )
    reviews = activity.aggregate_order_reviews(
        activity.filter_valid_scores(pack_ids(tables["order_reviews"]))
    )
    sales_with_reviews = skew_join(order_sales, reviews, "order_id")
    totals = sales_with_reviews.groupBy("product_id").agg(
        F.count("*").alias("total_orders"),
        sum_money("gross_sales").alias("total_revenue"),
        *_build_review_sums(),
    )
    descriptions = pack_ids(product_descriptions(tables, run_time).drop("updated_at"))
    catalog = descriptions.join(totals, "product_id", "left").select(
        *descriptions.columns,
        _build_totals("total_orders", "total_revenue").alias("sales_metrics"),
        _build_review_summary(),
        _updated_at_column(run_time),
    )
    return unpack_ids(catalog)


def customer_profiles(tables: Tables, run_time: datetime) -> DataFrame:
    """Build one document per customer account with its location, orders, payments, reviews and segment."""
    tables = packed_tables(
        tables, "customers", "order_headers", "order_payments", "order_reviews"
    )
    return unpack_ids(
        activity.aggregate_customer_activity(
            tables, activity.filter_valid_scores(tables["order_reviews"])
        )
    ).select(
        "customer_id",
        "customer_unique_id",
        _build_location("customer"),
        F.struct("orders_count", "first_order_at", "last_order_at").alias(
            "order_metrics"
        ),
        F.struct("total_payment_value", "payments_count").alias("payment_summary"),
        _build_review_summary(),
        activity.segment("total_payment_value").alias("segment"),
        _updated_at_column(run_time),
    )


def seller_performance(tables: Tables, run_time: datetime) -> DataFrame:
    """Build one document per seller with its location, chronological monthly metrics and review summary."""
    tables = packed_tables(
        tables, "sellers", "order_headers", "order_items", "order_reviews"
    )
    reviews = activity.filter_valid_scores(tables["order_reviews"])
    monthly_activity = activity.aggregate_seller_activity(
        tables, reviews, ["seller_id", "sales_month"]
    )
    metrics = F.struct(
        "sales_month",
        "orders_count",
        "items_count",
        coalesce_zero("gross_sales").alias("gross_sales"),
        activity.mean_review_score().alias("avg_review_score"),
    )
    # The collected list is bounded at one element per month, regardless of sales volume.
    series = F.sort_array(
        F.collect_list(F.struct(F.isnull("sales_month"), metrics.alias("metrics")))
    )
    totals = monthly_activity.groupBy("seller_id").agg(
        series["metrics"].alias("series"), *_build_review_sums()
    )
    sellers = unpack_ids(tables["sellers"].join(totals, "seller_id", "left"))
    return sellers.select(
        "seller_id",
        _build_location("seller"),
        _or_empty_array("series").alias("monthly_metrics"),
        _build_review_summary(),
        _updated_at_column(run_time),
    )


def geo_analytics(tables: Tables, run_time: datetime, level: str = "city") -> DataFrame:
    """Build one document per 'city', 'state' or 'zip' that has a customer or seller, with its sales and centroid."""
    place_cols = GEO_LEVELS[level]
    customers = activity.aggregate_customer_activity(
        packed_tables(tables, "customers", "order_headers", "order_payments")
    ).select(
        *geography.address("customer"),
        "customer_id",
        "orders_count",
        "total_payment_value",
    )
    sellers = tables["sellers"].select(*geography.address("seller"), "seller_id")
    # Union and aggregate the three sources, because a join would not match null keys.
    sources = union_all(
        [
            customers,
            sellers,
            geography.compute_centroids(tables["geolocation"], place_cols),
        ]
    )
    places = sources.groupBy(*place_cols).agg(
        sum_money("total_payment_value").alias("total_payment_value"),
        F.sum("orders_count").alias("orders_count"),
        F.count("customer_id").alias("customers_count"),
        F.count("seller_id").alias("sellers_count"),
        F.struct(F.max("lat").alias("lat"), F.max("lng").alias("lng")).alias(
            "centroid"
        ),
    )
    return places.filter("customers_count + sellers_count > 0").select(
        geography.geo_key(place_cols).alias("geo_key"),
        *place_cols,
        _build_totals("total_payment_value", "orders_count").alias("sales_metrics"),
        F.struct("customers_count").alias("customer_metrics"),
        F.struct("sellers_count").alias("seller_metrics"),
        "centroid",
        _updated_at_column(run_time),
    )


def review_documents(tables: Tables, run_time: datetime) -> DataFrame:
    """Build one document per review with a valid score and a matching order, including its products and customer."""
    tables = packed_tables(
        tables, "customers", "products", "order_headers", "order_items", "order_reviews"
    )
    reviews = get_latest_per_key(
        activity.filter_valid_scores(tables["order_reviews"]),
        REVIEWS.key,
        _REVIEW_DEDUP_ORDER,
    )
    order_products = tables["order_items"].select("order_id", "product_id").dropna()
    product_id_cols = [
        "product_id",
        *get_source_id_columns(tables["products"], "product_id"),
    ]
    categories = tables["products"].selectExpr(
        *product_id_cols, "product_category_name AS category"
    )
    baskets = (
        skew_join(order_products, categories, "product_id")
        .groupBy("order_id")
        .agg(
            F.collect_set(
                F.struct(F.col(product_id_cols[-1]).alias("product_id"), "category")
            ).alias("products")
        )
    )
    orders = tables["order_headers"].select("order_id", "customer_id")
    customer_cols = [
        "customer_state",
        "customer_city",
        *get_source_id_columns(tables["customers"], "customer_id"),
    ]
    orders = activity.with_customer_columns(orders, tables, *customer_cols)
    product_sql = f"struct({unpack_id_sql('product.product_id')} AS product_id, product.category AS category)"
    return unpack_ids(
        skew_join(
            reviews, orders.join(baskets, "order_id", "left"), "order_id", "inner"
        )
    ).select(
        *REVIEWS.key,
        "review_score",
        _or_empty_array(
            F.sort_array(F.expr(f"transform(products, product -> {product_sql})"))
        ).alias("product_context"),
        F.expr(
            "struct(customer_id, customer_state AS state, customer_city AS city) AS customer_context"
        ),
        F.expr(
            "struct(review_comment_title AS title, review_comment_message AS message) AS comment"
        ),
        F.expr(
            "struct(review_creation_date AS created_at, review_answer_timestamp AS answered_at) AS dates"
        ),
        _updated_at_column(run_time),
    )


def order_summaries(tables: Tables, run_time: datetime) -> DataFrame:
    """Build one summary per order with its totals and a timeline of its milestones and lifecycle events."""
    orders = (
        activity.with_customer_columns(
            tables["order_headers"], tables, "customer_state"
        )
        .join(activity.aggregate_order_items(tables["order_items"]), "order_id", "left")
        .join(
            activity.aggregate_order_payments(tables["order_payments"]),
            "order_id",
            "left",
        )
    )
    total_cols = (
        "items_count",
        "gross_sales",
        "freight_total",
        "payments_count",
        "total_payment_value",
    )
    return with_json_events(orders, "lifecycle", "events").select(
        "order_id",
        "customer_id",
        "order_status",
        "customer_state",
        *(coalesce_zero(name).alias(name) for name in total_cols),
        _build_timeline("events").alias("timeline"),
        _updated_at_column(run_time),
    )


BUILDERS = {
    builder.__name__: builder
    for builder in (
        product_catalog,
        customer_profiles,
        seller_performance,
        geo_analytics,
        review_documents,
    )
}


def _build_timeline(events_col: str) -> Column:
    def parse_event(event: Column) -> Column:
        timestamp = cast_if_matches(
            as_string(event["at"]), f"{DATE_PATTERN} {TIME_PATTERN}", TIMESTAMP_TYPE
        )
        return F.struct(timestamp.alias("at"), as_string(event["event"]).alias("event"))

    milestones = [
        F.expr(f"struct({timestamp_col} AS at, '{event}' AS event)")
        for event, timestamp_col in MILESTONES.items()
    ]
    entries = F.concat(F.array(*milestones), F.transform(events_col, parse_event))
    valid_entries = F.filter(
        entries, lambda entry: entry["at"].isNotNull() & entry["event"].isNotNull()
    )
    return F.transform(
        F.sort_array(valid_entries), lambda entry: F.struct(entry["event"], entry["at"])
    )


def _build_location(prefix: str) -> Column:
    fields = ("state", "city", "zip_code_prefix")
    return F.struct(
        *(F.col(f"{prefix}_{field}").alias(field) for field in fields)
    ).alias("location")


def _build_review_sums() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("score_sum", "review_count")]


def _build_review_summary() -> Column:
    summary = F.struct(
        activity.mean_review_score().alias("avg_score"),
        coalesce_zero("review_count").alias("review_count"),
    )
    return summary.alias("review_summary")


def _build_totals(*names: str) -> Column:
    return F.struct(*(coalesce_zero(name).alias(name) for name in names))


def _or_empty_array(array: Column | str) -> Column:
    return F.coalesce(array, F.array())


def _updated_at_column(run_time: datetime) -> Column:
    return timestamp_lit(run_time).alias("updated_at")
