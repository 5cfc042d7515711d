"""Exact quantiles for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task. Instead, a first pass builds a histogram
of narrow, ordered buckets to locate each target rank. A second pass sorts only the buckets containing those ranks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketyard.operators.joins import skew_join
from marketyard.scratch import materialize

# Log-scale buckets span 1/4096 of their values' magnitude, so all 64-bit numbers fit in under 360,000 buckets.
_BUCKET_SQL = "floor(signum(value) * log1p(abs(value)) * 4096)"
MOMENT_COLUMNS = ["value_count", "mean_value", "std_value"]


def compute_exact_quantiles(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    moments: bool = False,
) -> DataFrame:
    """Return one row per group with a column for each named quantile of `value_column`, linearly interpolated.

    Null values are ignored, and groups with no values are omitted. Null grouping keys form their own groups. With
    `moments`, the first pass also computes `value_count`, `mean_value` and sample standard deviation `std_value`.
    """
    values_df = df.selectExpr(
        *group_columns, f"double({value_column}) AS value"
    ).filter("value IS NOT NULL")
    values_df = values_df.withColumn("block", F.expr(_BUCKET_SQL))
    rank_exprs = {
        name: f"(total - 1) * double({probability})"
        for name, probability in quantiles.items()
    }

    window_counts = {
        "reached": _running_count(group_columns, "block"),
        "total": F.sum("count").over(Window.partitionBy(*group_columns)),
    }
    bucket_aggs = [
        F.count("*").alias("count"),
        F.avg("value").alias("mean"),
        F.var_pop("value").alias("variance"),
    ]
    buckets_df = (
        values_df.groupBy(*group_columns, "block")
        .agg(*bucket_aggs)
        .withColumns(window_counts)
    )
    buckets_df, moment_columns = (
        (_with_moments(buckets_df, group_columns), MOMENT_COLUMNS)
        if moments
        else (buckets_df, [])
    )
    contains_rank_sql = " OR ".join(
        _contains_index_sql(f"{round_fn}({rank_sql})")
        for rank_sql in rank_exprs.values()
        for round_fn in ("floor", "ceil")
    )
    target_buckets_df = materialize(
        buckets_df.filter(contains_rank_sql).selectExpr(
            *group_columns,
            "block",
            "reached - count AS skipped",
            "total",
            *moment_columns,
        )
    )

    ranked_df = (
        skew_join(
            values_df,
            target_buckets_df,
            [*group_columns, "block"],
            "inner",
            nulls_match=True,
        )
        .groupBy(*target_buckets_df.columns, "value")
        .count()
        .withColumn(
            "reached",
            F.col("skipped") + _running_count([*group_columns, "block"], "value"),
        )
    )
    return ranked_df.groupBy(*group_columns, *moment_columns).agg(
        *(_interpolate(rank_sql).alias(name) for name, rank_sql in rank_exprs.items())
    )


def _with_moments(buckets_df: DataFrame, group_columns: Sequence[str]) -> DataFrame:
    """Combine per-bucket statistics into each group's count, mean and sample standard deviation."""
    group_window = Window.partitionBy(*group_columns)
    with_mean_df = buckets_df.withColumn(
        "mean_value", F.sum(F.expr("count / total * mean")).over(group_window)
    )
    sum_of_squares = F.sum(
        F.expr("count * (variance + pow(mean - mean_value, 2))")
    ).over(group_window)
    stddev = F.sqrt(F.try_divide(sum_of_squares, F.col("total") - 1))
    return with_mean_df.withColumns(
        {"value_count": F.col("total"), "std_value": stddev}
    )


def _running_count(partition_columns: Sequence[str], order_column: str) -> Column:
    cumulative_window = (
        Window.partitionBy(*partition_columns)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum("count").over(cumulative_window)


def _contains_index_sql(index_sql: str) -> str:
    """Return a SQL predicate for whether a zero-based sorted index is in the row's range [reached - count, reached)."""
    return f"{index_sql} BETWEEN reached - count AND reached - 1"


def _interpolate(rank_sql: str) -> Column:
    lower, upper = (
        F.expr(
            f"max(IF({_contains_index_sql(f'{round_fn}({rank_sql})')}, value, NULL))"
        )
        for round_fn in ("floor", "ceil")
    )
    return lower + (upper - lower) * F.expr(f"max({rank_sql} % 1)")
