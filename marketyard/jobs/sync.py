"""Jobs that sync the document collections with the tables and the feed, and report on sync health."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketyard.jobs.defaults import EXTRACT_TIME, RUN_TIME
from marketyard.model.documents import COLLECTIONS, GEO_ANALYTICS, PRODUCT_CATALOG
from marketyard.operators.ranking import get_latest_per_key
from marketyard.operators.rows import Tables, with_labels, union_all
from marketyard.operators.validation import validate_feed
from marketyard.parallel import run_in_parallel
from marketyard.plans import sync_health
from marketyard.plans.documents import BUILDERS
from marketyard.sources.document_store import (
    upsert_built_documents,
    read_collection,
    upsert_feed,
)
from marketyard.sources.extract import get_current_tables, read_table
from marketyard.sources.warehouse import Release, Warehouse

SYNC_REPORT_TABLE = "sync_report"
# Whether the warehouse has checksums of the source rows used in the last collection build.
SOURCES_CURRENT_MARK = "document_sources_current"


def validate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed document against its collection's schema and return one row per violation."""
    validated_feed = validate_feed(read_table(spark, data_dir, "document_feed"))
    violations = validated_feed.select(
        "feed_id", "collection_name", F.inline("violations")
    )
    return violations.select("feed_id", "field_path", "collection_name", "problem")


def upsert_catalog_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's catalog documents, one batch per release. Completed batches are reprocessed only if changed."""
    warehouse = Warehouse(spark, output_dir)
    mark_prefix = "catalog_batches"
    feed = read_table(spark, data_dir, "document_feed").filter(
        F.col("collection_name") == PRODUCT_CATALOG.name
    )
    for batch_no, fingerprint in _find_pending_batches(
        feed, warehouse, mark_prefix
    ).items():
        with warehouse.release() as release:
            upsert_feed(
                release, feed.filter(F.col("batch_no") == batch_no), [PRODUCT_CATALOG]
            )
            release.marks[f"{mark_prefix}:{batch_no}"] = fingerprint
    if PRODUCT_CATALOG.name not in warehouse:
        with warehouse.release() as release:
            upsert_feed(release, feed, [PRODUCT_CATALOG])
    catalog = read_collection(warehouse, PRODUCT_CATALOG)
    return catalog.select("product_id", "feed_id", "batch_no", "updated_at", "body")


def sync_document_collections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Ingest new and changed feed batches, then rebuild all five collections from the tables and upsert the results."""
    warehouse = Warehouse(spark, output_dir)
    mark_prefix = "feed_batches"
    feed = read_table(spark, data_dir, "document_feed")
    pending_batches = _find_pending_batches(feed, warehouse, mark_prefix)
    with warehouse.release() as release:
        if pending_batches:
            upsert_feed(
                release,
                feed.filter(F.col("batch_no").isin(*pending_batches)),
                list(COLLECTIONS.values()),
            )
            release.marks.update(
                {
                    f"{mark_prefix}:{batch_no}": fingerprint
                    for batch_no, fingerprint in pending_batches.items()
                }
            )
        build_collections(
            release, get_current_tables(warehouse, data_dir, EXTRACT_TIME), run_time
        )
    return warehouse.read(SYNC_REPORT_TABLE).drop("failed")


def cluster_document_collections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build and store all five collections sorted by their lookup fields, and count the documents per lookup value."""
    warehouse = Warehouse(spark, output_dir)
    with warehouse.release() as release:
        build_collections(
            release, get_current_tables(warehouse, data_dir, EXTRACT_TIME), run_time
        )
    lookup_values = union_all(
        with_labels(
            read_collection(warehouse, collection).select(
                F.col(field).cast("string").alias("lookup_value")
            ),
            collection_name=name,
            lookup_field=field,
        )
        for name, collection in COLLECTIONS.items()
        for field in collection.lookups
    )
    return lookup_values.groupBy(*lookup_values.columns).agg(
        F.count("*").alias("documents_count")
    )


def build_collections(release: Release, tables: Tables, run_time: datetime) -> None:
    """Build and store all five collections in parallel, then write the sync report."""
    reports = run_in_parallel(
        release.spark,
        COLLECTIONS,
        lambda name: build_collection(release, tables, name, run_time),
    )
    release.replace(SYNC_REPORT_TABLE, union_all(reports.values()))


def build_collection(
    release: Release, tables: Tables, name: str, run_time: datetime
) -> DataFrame:
    """Build one collection's documents, upsert the valid ones, and return a single-row report."""
    release.marks[SOURCES_CURRENT_MARK] = False
    return upsert_built_documents(
        release, COLLECTIONS[name], build_documents(tables, name, run_time)
    )


def build_documents(tables: Tables, name: str, run_time: datetime) -> DataFrame:
    """Build a collection's documents, one per key."""
    documents = BUILDERS[name](tables, run_time)
    # Deduplicate because a state or city name containing '?' or ':' can collide with another location's key.
    return (
        get_latest_per_key(documents, GEO_ANALYTICS.key, ["state", "city"])
        if name == GEO_ANALYTICS.name
        else documents
    )


def sync_batch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the document outcomes of each sync batch."""
    return sync_health.build_batch_report(read_table(spark, data_dir, "document_feed"))


def catalog_freshness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extracted_at: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Compare each product's last change with its latest catalog document, and store the result and a summary."""
    warehouse = Warehouse(spark, output_dir)
    products = get_current_tables(warehouse, data_dir, extracted_at)["products"]
    product_update_times = sync_health.get_product_update_times(
        products, read_table(spark, data_dir, "row_changes")
    )
    catalog_update_times = sync_health.get_catalog_update_times(
        read_table(spark, data_dir, "document_feed")
    )
    with warehouse.release() as release:
        release.replace(
            "catalog_freshness",
            sync_health.freshness(
                product_update_times, catalog_update_times, "product_id"
            ),
        )
        freshness_df = release.read("catalog_freshness")
        release.replace(
            "catalog_freshness_summary", sync_health.summarize_freshness(freshness_df)
        )
    return freshness_df


def _find_pending_batches(
    feed: DataFrame, warehouse: Warehouse, mark_prefix: str
) -> dict[int, list[int]]:
    """Map each new or changed batch to its fingerprint (row count and checksum), in ascending batch order."""
    fingerprint_expr = F.array(F.count("*"), F.bit_xor(F.xxhash64("feed_id")))
    # Safe to collect: there is only one row per sync run.
    batches = sorted(feed.groupBy("batch_no").agg(fingerprint_expr).collect())
    return {
        batch_no: fingerprint
        for batch_no, fingerprint in batches
        if fingerprint != warehouse.marks.get(f"{mark_prefix}:{batch_no}")
    }
