"""Key distribution and skew metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketyard.functions.measures import coalesce_zero, safe_divide
from marketyard.operators.rows import any_of


def count_rows_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the `row_count` for each key value, including null."""
    return df.groupBy(*key_columns).agg(F.count("*").alias("row_count"))


def compute_concentration(counts_df: DataFrame) -> DataFrame:
    """Summarize per-key row counts in one row: row count, group count, null share, largest share and `hhi`.

    The Herfindahl-Hirschman index is the sum of the squared shares: 1/groups if uniform, 1 for a single group.
    """
    group_size = F.col("row_count")
    total_rows = F.sum("row_count")
    has_null_key = any_of(
        F.isnull(name) for name in counts_df.columns if name != "row_count"
    )
    return counts_df.agg(
        coalesce_zero(total_rows).alias("row_count"),
        F.count("*").alias("group_count"),
        safe_divide(
            F.sum(F.when(has_null_key, group_size).otherwise(0)), total_rows
        ).alias("null_share"),
        safe_divide(F.max(group_size), total_rows).alias("largest_share"),
        safe_divide(F.sum(F.pow(group_size, 2)), F.pow(total_rows, 2)).alias("hhi"),
    )


def get_largest_groups(
    counts_df: DataFrame, partition_column: str, value_column: str, top_n: int
) -> DataFrame:
    """Return the `top_n` largest groups per partition, with their `position` and `share` of the partition's rows."""
    # Spark applies the rank filter in every task before the shuffle, so the window processes few rows.
    window = Window.partitionBy(partition_column).orderBy(
        F.desc("row_count"), F.asc_nulls_last(value_column)
    )
    top_df = counts_df.withColumn("position", F.row_number().over(window)).filter(
        F.col("position") <= top_n
    )
    totals_df = counts_df.groupBy(partition_column).agg(
        F.sum("row_count").alias("total")
    )
    share = safe_divide("row_count", "total").alias("share")
    return top_df.join(totals_df, partition_column).select(
        partition_column, "position", value_column, "row_count", share
    )
