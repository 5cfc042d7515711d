"""Hourly ingestion lag metrics for the change stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketyard.functions.measures import safe_divide
from marketyard.functions.times import seconds_between
from marketyard.sources.upserts import UpsertTable
from marketyard.sources.warehouse import Warehouse
from marketyard.streaming.runner import publish_batches

LATE_AFTER_SECONDS = 3600

# A window's change count only increases, so it serves as the version column.
HOURLY_LAG_TABLE = UpsertTable(
    "change_lag", key=("table_name", "window_start"), version=("changes_count",)
)


def track_change_lag(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain lag metrics per table and hourly event-time window, deduplicating redelivered changes.

    No watermark is set, because it would drop the very late changes that this monitor is meant to detect.
    """
    lag_seconds = seconds_between("changed_at", "received_at")
    hourly_metrics = (
        changes.dropDuplicates(["change_id"])
        .groupBy(
            "table_name",
            F.window("changed_at", "1 hour")["start"].alias("window_start"),
        )
        .agg(
            F.count("*").alias("changes_count"),
            F.count_if(lag_seconds > LATE_AFTER_SECONDS).alias("late_count"),
            safe_divide(F.sum(lag_seconds), F.count("*")).alias("avg_lag_seconds"),
            F.max(lag_seconds).cast("double").alias("max_lag_seconds"),
        )
    )
    return publish_batches(
        hourly_metrics,
        warehouse,
        HOURLY_LAG_TABLE.name,
        HOURLY_LAG_TABLE.upsert,
        every,
        "update",
    )
