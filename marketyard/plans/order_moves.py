"""Find the sales mart months affected by order deletions and purchase timestamp corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketyard.functions.times import purchase_month
from marketyard.functions.values import parse_as
from marketyard.model.feeds import CHANGE_ORDER_COLUMNS
from marketyard.model.tables import ORDERS, TIMESTAMP_TYPE
from marketyard.operators.rows import union_all
from marketyard.operators.updates import filter_changes


def get_order_months(orders: DataFrame) -> DataFrame:
    """Return each order's ID and purchase month (`old_month`), the only order columns `find_order_moves` needs."""
    return orders.select("order_id", purchase_month().alias("old_month"))


def find_order_moves(order_months: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the orders that the change log deletes (`deleted`) or moves from `old_month` to `new_month`.

    A delete takes precedence over any update. Otherwise, the latest correction with a valid timestamp applies.
    """
    deletes = filter_changes(changes, ORDERS, "delete").selectExpr(
        "row_key", "true AS deleted"
    )
    corrections = (
        filter_changes(changes, ORDERS, "update")
        .filter("column_name = 'order_purchase_timestamp'")
        .withColumn(
            "new_month", F.trunc(parse_as(F.col("new_value"), TIMESTAMP_TYPE), "month")
        )
        .filter("new_month IS NOT NULL")
        .selectExpr("row_key", "false AS deleted", *CHANGE_ORDER_COLUMNS, "new_month")
    )
    changes_by_order = union_all([deletes, corrections]).groupBy(
        F.col("row_key").alias("order_id")
    )
    effective_changes = changes_by_order.agg(
        F.max(F.struct("deleted", *CHANGE_ORDER_COLUMNS, "new_month")).alias("fate")
    )
    moves = order_months.join(effective_changes, "order_id").select(
        "order_id", "old_month", "fate.deleted", "fate.new_month"
    )
    return moves.filter("deleted OR NOT (old_month <=> new_month)")


def find_affected_months(moves: DataFrame, applied_moves: DataFrame) -> DataFrame:
    """Return each `sales_month` affected by a move that is in `moves` or `applied_moves` but not both."""
    diff_df = (
        union_all([moves, applied_moves])
        .groupBy(*moves.columns)
        .count()
        .filter("count = 1")
    )
    months_expr = "explode(IF(deleted, array(old_month), array(old_month, new_month))) AS sales_month"
    return diff_df.selectExpr(months_expr).distinct()


def apply_order_moves(orders: DataFrame, moves: DataFrame) -> DataFrame:
    """Drop deleted orders and set the purchase timestamp of each moved order to the start of its new month."""
    remaining_df = orders.join(moves, "order_id", "left").filter("deleted IS NOT TRUE")
    purchase_timestamp = F.coalesce(
        F.col("new_month").cast(TIMESTAMP_TYPE), "order_purchase_timestamp"
    )
    return remaining_df.withColumn(
        "order_purchase_timestamp", purchase_timestamp
    ).select(orders.columns)
