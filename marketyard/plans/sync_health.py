"""Sync and freshness metrics for the document collections relative to their sources."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketyard.functions.times import seconds_between
from marketyard.model.documents import COLLECTIONS, PRODUCT_CATALOG
from marketyard.model.tables import PRODUCTS
from marketyard.operators import validation
from marketyard.operators.updates import filter_changes


def build_batch_report(feed: DataFrame) -> DataFrame:
    """Count document outcomes per collection and sync batch, as if replaying the batches in order on an empty store."""
    document_key = validation.dispatch_by_collection(
        COLLECTIONS.values(),
        lambda collection: F.array(
            *(
                F.try_variant_get("document", f"$.{name}", "string")
                for name in collection.key
            )
        ),
    )
    versions = (
        validation.validate_feed(feed)
        .groupBy(
            "collection_name",
            F.when(validation.is_valid(), document_key).alias("key"),
            "batch_no",
        )
        .agg(F.count("*").alias("sent"), F.max("updated_at").alias("newest"))
    )
    # Each window partition has only one row per batch, regardless of how often the key was sent.
    batch_window = Window.partitionBy("collection_name", "key").orderBy("batch_no")
    stored_updated_at = F.max("newest").over(
        batch_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    comparison_df = versions.withColumn("stored", stored_updated_at)
    return comparison_df.groupBy("collection_name", "batch_no").agg(
        F.expr("sum(sent) AS processed"),
        F.expr("sum(IF(key IS NULL, sent, 0)) AS rejected"),
        F.expr("sum(IF(key IS NULL, 0, sent - 1)) AS duplicated"),
        F.expr("count_if(key IS NOT NULL AND stored IS NULL) AS inserted"),
        F.expr("count_if(key IS NOT NULL AND newest >= stored) AS updated"),
        F.expr("count_if(key IS NOT NULL AND newest < stored) AS stale"),
    )


def get_product_update_times(products: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each product's latest update time from the change log, falling back to its existing `updated_at`."""
    latest_updates = (
        filter_changes(changes, PRODUCTS, "update")
        .groupBy("row_key")
        .agg(F.max("changed_at"))
    )
    joined_df = products.join(
        latest_updates.toDF("product_id", "changed_at"), "product_id", "left"
    )
    return joined_df.select(
        "product_id", F.coalesce("changed_at", "updated_at").alias("updated_at")
    )


def get_catalog_update_times(feed: DataFrame) -> DataFrame:
    """Return the latest `updated_at` among each product's valid catalog documents."""
    valid_df = validation.validate_feed(feed, [PRODUCT_CATALOG]).filter(
        validation.is_valid()
    )
    documents = valid_df.select(*validation.extract_typed_fields(PRODUCT_CATALOG))
    return documents.groupBy("product_id").agg(F.max("updated_at").alias("updated_at"))


def freshness(sources: DataFrame, documents: DataFrame, key: str) -> DataFrame:
    """Classify each key's document as 'missing', 'orphan', 'stale' or 'fresh', and compute its lag in seconds."""
    source_column = "source_updated_at"
    document_column = "document_updated_at"
    joined_df = sources.selectExpr(key, f"updated_at AS {source_column}").join(
        documents.selectExpr(key, f"updated_at AS {document_column}"), key, "full"
    )
    lag = seconds_between(document_column, source_column)
    status = (
        F.when(F.isnull(document_column), "missing")
        .when(F.isnull(source_column), "orphan")
        .when(lag > 0, "stale")
        .otherwise("fresh")
    )
    lag_seconds = F.when(lag > 0, F.floor(lag)).when(lag <= 0, 0).cast("long")
    return joined_df.withColumns({"freshness": status, "lag_seconds": lag_seconds})


def summarize_freshness(freshness_df: DataFrame) -> DataFrame:
    """Return the key count and maximum lag for each `freshness` status."""
    return freshness_df.groupBy("freshness").agg(
        F.count("*").alias("key_count"), F.max("lag_seconds").alias("max_lag_seconds")
    )
