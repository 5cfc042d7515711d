"""Streaming validation and upsert of incoming documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketyard.model.documents import COLLECTIONS
from marketyard.operators.rows import union_all
from marketyard.sources.document_store import read_collection, upsert_feed
from marketyard.sources.warehouse import Release, Snapshot, Warehouse
from marketyard.streaming.runner import publish_batches


def sync_documents(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of documents into the five collections and quarantine the invalid ones."""

    def process_batch(release: Release, batch: DataFrame) -> None:
        upsert_feed(release, batch, list(COLLECTIONS.values()))

    return publish_batches(feed, warehouse, "document_sync", process_batch, every)


def read_document_versions(snapshot: Snapshot) -> DataFrame:
    """Return the source feed ID and update time of each stored document."""
    return union_all(
        read_collection(snapshot, collection).select(
            "feed_id",
            F.lit(name).alias("collection_name"),
            F.concat_ws("|", *collection.key).alias("document_key"),
            "updated_at",
        )
        for name, collection in COLLECTIONS.items()
    )
