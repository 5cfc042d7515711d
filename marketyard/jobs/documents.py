"""Jobs that build, export and query the nested document collections."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketyard.functions.json_text import get_path, as_map
from marketyard.jobs.defaults import RUN_TIME
from marketyard.model.documents import COLLECTIONS, DIMENSION_FIELDS, PRODUCT_CATALOG
from marketyard.operators.find import find
from marketyard.operators.rows import with_labels, union_all
from marketyard.parallel import run_in_parallel
from marketyard.plans import document_queries, documents
from marketyard.plans.document_queries import PAGE_SIZE, integer_dimensions
from marketyard.sources.document_store import to_collection_schema, read_collection
from marketyard.sources.extract import open_tables, get_table_versions
from marketyard.sources.json_files import export_documents
from marketyard.sources.warehouse import Warehouse

CATALOG_EXPORT_TABLE = "catalog_export"


def build_product_catalog(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build one document per product with all the data shown on its product page."""
    return documents.product_catalog(open_tables(spark, data_dir), run_time)


def build_customer_profiles(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build one profile document per customer account."""
    return documents.customer_profiles(open_tables(spark, data_dir), run_time)


def build_seller_documents(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build one document per seller with its performance over time."""
    return documents.seller_performance(open_tables(spark, data_dir), run_time)


def build_geo_analytics(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    level: str = "city",
) -> DataFrame:
    """Build one analytics document per 'city', 'state' or 'zip' for map visualizations."""
    return documents.geo_analytics(open_tables(spark, data_dir), run_time, level)


def build_review_documents(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build one self-contained, denormalized document per review."""
    return documents.review_documents(open_tables(spark, data_dir), run_time)


def build_order_summaries(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build one document per order with its totals and history."""
    return documents.order_summaries(open_tables(spark, data_dir), run_time)


def export_catalog_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Export product descriptions as JSON load files and return the data read back from them.

    The export replaces the previous one only if every line reads back as a valid catalog document.
    """
    descriptions = documents.product_descriptions(
        open_tables(spark, data_dir), run_time
    )
    with Warehouse(spark, output_dir).release() as release:
        return export_documents(
            release,
            CATALOG_EXPORT_TABLE,
            descriptions,
            PRODUCT_CATALOG,
            _catalog_export_columns(),
        )


def export_document_collections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all five collections as JSON load files (`<collection>_export`) and count the documents read back."""
    warehouse = Warehouse(spark, output_dir)

    def export_collection(name: str) -> DataFrame:
        collection_df = _load_or_build_collection(warehouse, data_dir, name)
        exported = export_documents(
            release, f"{name}_export", collection_df, COLLECTIONS[name], ["updated_at"]
        )
        return with_labels(
            exported.agg(
                F.count("*").alias("document_count"),
                F.max("updated_at").alias("last_updated_at"),
            ),
            collection_name=name,
        )

    with warehouse.release() as release:
        return union_all(
            run_in_parallel(spark, COLLECTIONS, export_collection).values()
        )


def catalog_by_category(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    category: str = document_queries.DEFAULT_CATEGORY,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return the first page of catalog products for an English category name."""
    catalog = _load_or_build_collection(
        Warehouse(spark, output_dir), data_dir, "product_catalog"
    )
    return document_queries.catalog_by_category(catalog, category, limit)


def top_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return the top customers by total payment value."""
    profiles = _load_or_build_collection(
        Warehouse(spark, output_dir), data_dir, "customer_profiles"
    )
    return document_queries.top_customers(profiles, limit)


def sellers_in_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = document_queries.DEFAULT_STATE,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return the first page of sellers in a state."""
    sellers = _load_or_build_collection(
        Warehouse(spark, output_dir), data_dir, "seller_performance"
    )
    return document_queries.sellers_in_state(sellers, state, limit)


def top_places_in_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = document_queries.DEFAULT_STATE,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return the top cities in a state by total customer payments."""
    places = _load_or_build_collection(
        Warehouse(spark, output_dir), data_dir, "geo_analytics"
    )
    return document_queries.top_places_in_state(places, state, limit)


def low_score_reviews(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_score: int = document_queries.LOW_SCORE_THRESHOLD,
    limit: int = PAGE_SIZE,
) -> DataFrame:
    """Return the first page of low-scoring reviews."""
    reviews = _load_or_build_collection(
        Warehouse(spark, output_dir), data_dir, "review_documents"
    )
    return document_queries.low_score_reviews(reviews, max_score, limit)


def find_customer_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    where: str = "segment = 'high_value' AND location.state = 'SP'",
) -> DataFrame:
    """Return a flattened campaign list of customers matching `where` (default: high-value customers in SP)."""
    fields = (
        "customer_id",
        "location.city",
        "order_metrics.orders_count",
        "payment_summary.total_payment_value",
    )
    return find_documents(
        spark, data_dir, output_dir, "customer_profiles", where, fields
    )


def find_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    collection: str = "product_catalog",
    where: str | None = None,
    fields: tuple[str, ...] = ("*",),
    order_by: tuple[str, ...] = (),
    limit: int | None = None,
) -> DataFrame:
    """Query a collection with a SQL predicate on dotted field paths. Use 'a.b:desc' to sort descending."""
    sort_columns = [
        F.desc(path.removesuffix(":desc")) if path.endswith(":desc") else F.asc(path)
        for path in order_by
    ]
    collection_df = _load_or_build_collection(
        Warehouse(spark, output_dir), data_dir, collection
    )
    return find(collection_df, where, fields, sort_columns, limit)


def _catalog_export_columns() -> list[Column | str]:
    document = F.col("document")
    nullable_paths = [
        "category.name",
        *(f"dimensions.{name}" for name in DIMENSION_FIELDS),
    ]
    return [
        "product_id",
        F.col("category.name").alias("category_name"),
        "category.translated_name",
        integer_dimensions()["weight_g"].alias("weight_g"),
        "photos",
        F.size(as_map(get_path(document, "specifications"))).alias(
            "specification_keys"
        ),
        sum(
            F.is_variant_null(get_path(document, path)).cast("int")
            for path in nullable_paths
        ).alias("null_fields"),
    ]


def _load_or_build_collection(
    warehouse: Warehouse, data_dir: str, name: str
) -> DataFrame:
    """Read a synced collection from the output warehouse, falling back to the input directory.

    If it has never been synced, use a persisted snapshot built from the input and rebuilt when the input changes.
    """
    collection = COLLECTIONS[name]
    source = Warehouse(warehouse.spark, data_dir)
    for store in (warehouse, source):
        if name in store:
            return read_collection(store, collection)
    snapshot_table = f"{name}_snapshot"
    source_versions = get_table_versions(source)
    if snapshot_table not in warehouse or (
        source_versions and source_versions != warehouse.marks.get(snapshot_table)
    ):
        snapshot_df = to_collection_schema(
            documents.BUILDERS[name](open_tables(warehouse.spark, data_dir), RUN_TIME),
            collection,
        )
        with warehouse.release() as release:
            release.replace(
                snapshot_table, snapshot_df.sortWithinPartitions(*collection.layout)
            )
            release.marks[snapshot_table] = source_versions
    return warehouse.read(snapshot_table)
