"""Geometric medians of 2D points, for groups of any size."""

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.operators import ellipsoid
from marketyard.operators.joins import skew_join
from marketyard.operators.rows import union_all
from marketyard.scratch import materialize

# Serialize the solver module with each task so that executors only need NumPy and pandas installed.
cloudpickle.register_pickle_by_value(ellipsoid)


def compute_geometric_medians(
    points_df: DataFrame, key: str, tolerance: float = 0.001, shard_size: int = 100_000
) -> DataFrame:
    """Return the geometric median (`x`, `y`) per `key`, with `points_count` and its `mean_distance` to the points.

    The mean distance is guaranteed to be within a relative `tolerance` of the optimum. Groups of up to `shard_size`
    points are solved in a single task. Larger groups are hashed into shards of about that size, and the mean of
    the shard medians initializes a solver that runs one distributed aggregation over all points per iteration.
    Raises an error if the solver cannot converge to the requested tolerance.
    """
    points_df = materialize(points_df.select(key, "x", "y"))
    shard_medians_df = materialize(_solve_shards(points_df, key, shard_size, tolerance))
    small_groups_df = shard_medians_df.where("shard IS NULL").drop("shard")
    initial_centres_df = (
        shard_medians_df.where("shard IS NOT NULL")
        .groupBy(key)
        .agg(F.avg("x").alias("x"), F.avg("y").alias("y"))
    )
    return union_all(
        [
            small_groups_df,
            *_solve_large_groups(points_df, key, initial_centres_df, tolerance),
        ]
    )


def _solve_shards(
    points_df: DataFrame, key: str, shard_size: int, tolerance: float
) -> DataFrame:
    @F.pandas_udf("x double, y double, mean_distance double")
    def solve(xs: pd.Series, ys: pd.Series) -> pd.DataFrame:
        return ellipsoid.solve_batch(xs, ys, tolerance)

    large_groups_df = materialize(
        points_df.groupBy(key).count().where(F.col("count") > shard_size)
    )
    shard_id = F.pmod(F.xxhash64("x", "y"), F.ceil(F.col("count") / shard_size))
    grouped_by_shard = skew_join(points_df, large_groups_df, key).groupBy(
        key, shard_id.alias("shard")
    )
    point_lists_df = grouped_by_shard.agg(
        F.collect_list(F.struct("x", "y")).alias("points")
    )
    medians_df = point_lists_df.withColumn("median", solve("points.x", "points.y"))
    return medians_df.selectExpr(
        key, "shard", "bigint(size(points)) AS points_count", "median.*"
    )


def _solve_large_groups(
    points_df: DataFrame, key: str, pending_df: DataFrame, tolerance: float
) -> list[DataFrame]:
    def if_else(condition: Column, a: Column, b: Column) -> Column:
        return F.when(condition, a).otherwise(b)

    converged_dfs = []
    while not pending_df.isEmpty():
        if len(converged_dfs) == ellipsoid.MAX_STEPS:
            raise ArithmeticError(ellipsoid.CONVERGENCE_ERROR_MESSAGE)
        evaluated_df = pending_df.join(
            _compute_distance_and_gradient(points_df, key, pending_df), key
        )
        distance, gradient = evaluated_df["distance"], (
            evaluated_df["slope_x"],
            evaluated_df["slope_y"],
        )
        state = (
            evaluated_df
            if converged_dfs
            else ellipsoid.start(evaluated_df["x"], evaluated_df["y"], distance)
        )
        state_columns = [
            value.alias(name)
            for name, value in ellipsoid.step(
                state, distance, *gradient, if_else
            ).items()
        ]
        next_state_df = materialize(
            evaluated_df.select(key, "points_count", *state_columns)
        )
        converged = F.col("best") <= F.col("floor") * (1 + tolerance)
        output_exprs = [
            key,
            "points_count",
            "best_x AS x",
            "best_y AS y",
            "best AS mean_distance",
        ]
        converged_dfs.append(next_state_df.where(converged).selectExpr(*output_exprs))
        pending_df = next_state_df.where(~converged).drop("points_count")
    return converged_dfs


def _compute_distance_and_gradient(
    points_df: DataFrame, key: str, centres_df: DataFrame
) -> DataFrame:
    """Compute the mean distance from each centre to its points, and the gradient of that mean at the centre."""
    joined_df = skew_join(
        points_df.toDF(key, "point_x", "point_y"),
        centres_df.select(key, "x", "y"),
        key,
        "inner",
    )
    dx = F.expr("x - point_x")
    dy = F.expr("y - point_y")
    distance = F.sqrt(dx * dx + dy * dy)
    return joined_df.groupBy(key).agg(
        F.count("*").alias("points_count"),
        F.avg(distance).alias("distance"),
        F.avg(dx / (distance + ellipsoid.EPSILON)).alias("slope_x"),
        F.avg(dy / (distance + ellipsoid.EPSILON)).alias("slope_y"),
    )
