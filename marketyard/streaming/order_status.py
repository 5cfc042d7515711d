"""The current status of every order, kept up to date from the change stream."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marketyard.model.feeds import CHANGE_ORDER_COLUMNS, ROW_CHANGES
from marketyard.model.tables import ORDERS
from marketyard.operators.joins import skew_join
from marketyard.operators.rows import with_labels, union_all
from marketyard.operators.updates import filter_changes
from marketyard.sources.upserts import UpsertTable
from marketyard.sources.warehouse import Release, Snapshot, Warehouse
from marketyard.streaming.runner import publish_batches

# Deletes are stored as tombstones that take precedence over all updates, so a late update cannot restore an order.
ORDER_STATUS_TABLE = UpsertTable(
    "order_status", key=("order_id",), version=("deleted", *CHANGE_ORDER_COLUMNS)
)


def track_order_status(
    changes: DataFrame,
    orders: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Initialize the status table from `orders`, then apply status updates and deletes from the change stream."""
    if ORDER_STATUS_TABLE.name not in warehouse:
        null_change_columns = [
            f"CAST(NULL AS {ROW_CHANGES.columns[name]}) AS {name}"
            for name in CHANGE_ORDER_COLUMNS
        ]
        initial_status = orders.selectExpr(
            "order_id", "order_status", "false AS deleted", *null_change_columns
        )
        warehouse.publish(ORDER_STATUS_TABLE.name, initial_status)

    def process_batch(release: Release, batch: DataFrame) -> None:
        updates = filter_changes(batch, ORDERS, "update").filter(
            "column_name = 'order_status'"
        )
        updates = with_labels(updates.filter("new_value IS NOT NULL"), deleted=False)
        versions = union_all(
            [
                updates,
                with_labels(filter_changes(batch, ORDERS, "delete"), deleted=True),
            ]
        )
        versions = versions.selectExpr(
            "row_key AS order_id",
            "new_value AS order_status",
            *ORDER_STATUS_TABLE.version,
        )
        ORDER_STATUS_TABLE.upsert(
            release, skew_join(versions, orders.select("order_id"), "order_id", "inner")
        )

    return publish_batches(
        changes, warehouse, ORDER_STATUS_TABLE.name, process_batch, every
    )


def read_current_status(snapshot: Snapshot) -> DataFrame:
    """Return each non-deleted order with its status and the change that set it, if any."""
    active_orders = ORDER_STATUS_TABLE.read(snapshot).filter("NOT deleted")
    return active_orders.selectExpr(
        "order_id",
        "order_status",
        "change_id AS last_change_id",
        "changed_at AS last_changed_at",
    )
