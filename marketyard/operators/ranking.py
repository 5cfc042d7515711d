"""Ranking and row numbering without moving a whole table, or all rows of a key, into a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketyard.scratch import checkpoint

SortOrder = Sequence[Column | str]


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the last row per key by `order_by`, with nulls first. Partially aggregates before the shuffle."""
    value_columns = [name for name in df.columns if name not in key_columns]
    latest_df = df.groupBy(*key_columns).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    )
    return latest_df.selectExpr(
        *(name if name in key_columns else f"_latest.{name}" for name in df.columns)
    )


def get_top_rows(df: DataFrame, order_by: SortOrder, limit: int) -> DataFrame:
    """Return the first `limit` rows by `order_by`, with their `position`. Each task emits at most `limit` rows."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).select(position.alias("position"), "*")


def add_row_numbers(
    df: DataFrame,
    order_by: SortOrder,
    output_column: str,
    store: Callable[[DataFrame], DataFrame] = checkpoint,
) -> DataFrame:
    """Sort all rows and prepend a column of consecutive row numbers starting at 1.

    Each range partition is numbered locally, then offset by the row count of the preceding partitions. The
    sorted rows are first persisted with `store`, so executor loss cannot change the numbering. A checkpoint
    preserves row order; a Parquet table instead allows column pruning and predicate pushdown on later reads.
    """
    partition_local_ids = {
        "_range": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    sorted_df = store(df.orderBy(*order_by).withColumns(partition_local_ids))
    # Collects only one row per partition, regardless of data size.
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_row"), F.count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_row_number = 1
    for partition_id, min_row_id, row_count in partition_stats:
        offsets[partition_id] = next_row_number - min_row_id
        next_row_number += row_count
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    return sorted_df.selectExpr(f"_row + {offset_sql} AS {output_column}", *df.columns)
