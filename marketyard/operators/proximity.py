"""Exact counts of the sites within a radius of each origin, without a cross join.

Points are indexed in an Earth-centred 3D grid, which has no discontinuity at the poles or the antimeridian.
Each origin is joined only to the cells that overlap its search radius. Dense cells are subdivided, and a cell
entirely inside or outside the radius is counted or pruned without computing per-site distances.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketyard.functions.places import EARTH_RADIUS_KM, haversine_km
from marketyard.operators.joins import skew_join
from marketyard.operators.rows import union_all
from marketyard.scratch import checkpoint

_AXES = ("x", "y", "z")
_SUBDIVISIONS = 4
_MAX_DEPTH = 8
# Rounding could misclassify a cell within 1 mm of the boundary, so its sites are checked individually.
_MARGIN_KM = 1e-6


def sum_weights_within_radius(
    origins_df: DataFrame, sites_df: DataFrame, radius_km: float, crowded: int = 256
) -> DataFrame:
    """Return the total `weight` of sites within the radius, and `nearest_km`, for each origin (`lat`, `lng`).

    Cells are subdivided until none contains more than `crowded` distinct site locations. Origins with no site
    within the radius are omitted.
    """
    chord_km = (
        2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    )
    search_radius_km = chord_km + _MARGIN_KM
    site_weights_df = (
        sites_df.groupBy("lat", "lng")
        .agg(F.sum("weight"))
        .toDF("site_lat", "site_lng", "weight")
    )
    sites_df = checkpoint(_with_cartesian_coordinates(site_weights_df, "site_"))
    cell_sizes = _choose_cell_sizes(sites_df, 2 * search_radius_km, crowded)

    candidate_cells_df = _explode_overlapping_cells(
        _with_cartesian_coordinates(origins_df.select("lat", "lng").distinct(), ""),
        search_radius_km,
        cell_sizes[0],
    )
    cell_weight_dfs = []
    for cell_size, subcell_size in zip(cell_sizes, cell_sizes[1:]):
        subcells_df = skew_join(
            candidate_cells_df,
            _summarize_cells(sites_df, cell_size, subcell_size),
            "cube",
            "inner",
        )
        subcells_df = checkpoint(
            _with_distance_bounds(subcells_df).filter(
                F.col("least") <= search_radius_km
            )
        )
        is_contained = F.col("most") <= chord_km - _MARGIN_KM
        cell_weight_dfs.append(
            subcells_df.filter(is_contained & ~F.col("counted")).select(
                "lat", "lng", "weight"
            )
        )
        # A cell that has already been counted remains a candidate only if it may contain the nearest site.
        nearest_upper_bound = (
            F.min("most").over(Window.partitionBy("lat", "lng")) + _MARGIN_KM
        )
        candidate_cells_df = (
            subcells_df.withColumns(
                {"counted": is_contained, "near": F.col("least") <= nearest_upper_bound}
            )
            .filter("near OR NOT counted")
            .selectExpr("lat", "lng", *_AXES, "counted", "part AS cube")
        )

    pairs_df = skew_join(
        candidate_cells_df,
        sites_df.withColumn("cube", _get_site_cell_id(cell_sizes[-1])),
        "cube",
        "inner",
    )
    distances_df = pairs_df.withColumn(
        "km", haversine_km("lat", "lng", "site_lat", "site_lng")
    )
    within_radius_df = distances_df.filter(F.col("km") <= radius_km).selectExpr(
        "lat", "lng", "IF(counted, 0, weight) AS weight", "km"
    )
    grouped_by_origin = union_all([within_radius_df, *cell_weight_dfs]).groupBy(
        "lat", "lng"
    )
    return grouped_by_origin.agg(
        F.sum("weight").alias("weight"), F.min("km").alias("nearest_km")
    )


def _with_cartesian_coordinates(df: DataFrame, prefix: str) -> DataFrame:
    lat = F.radians(f"{prefix}lat")
    lng = F.radians(f"{prefix}lng")
    unit_vector = (F.cos(lat) * F.cos(lng), F.cos(lat) * F.sin(lng), F.sin(lat))
    return df.withColumns(
        {
            prefix + axis: component * EARTH_RADIUS_KM
            for axis, component in zip(_AXES, unit_vector)
        }
    )


def _get_site_cell_id(cell_size: Column | float) -> Column:
    return F.concat_ws(
        ",", *(F.floor(F.col(f"site_{axis}") / cell_size) for axis in _AXES)
    )


def _choose_cell_sizes(
    sites_df: DataFrame, max_cell_size: float, crowded: int
) -> list[float]:
    """Return cell sizes from `max_cell_size` down to the first at which no cell has more than `crowded` sites."""
    cell_sizes = [
        max_cell_size / _SUBDIVISIONS**depth for depth in range(_MAX_DEPTH + 1)
    ]
    levels_df = sites_df.withColumn("edge", F.explode(F.lit(cell_sizes)))
    cell_counts_df = levels_df.groupBy("edge", _get_site_cell_id(F.col("edge"))).count()
    return cell_sizes[
        : cell_counts_df.filter(F.col("count") > crowded)
        .select("edge")
        .distinct()
        .count()
        + 1
    ]


def _explode_overlapping_cells(
    origins_df: DataFrame, search_radius_km: float, cell_size: float
) -> DataFrame:
    for axis in _AXES:
        min_index, max_index = (
            F.floor((F.col(axis) + offset) / cell_size)
            for offset in (-search_radius_km, search_radius_km)
        )
        origins_df = origins_df.withColumn(
            f"cube_{axis}", F.explode(F.sequence(min_index, max_index))
        )
    cell_id = F.concat_ws(",", *(f"cube_{axis}" for axis in _AXES))
    return origins_df.select(
        "lat", "lng", *_AXES, F.lit(False).alias("counted"), cell_id.alias("cube")
    )


def _summarize_cells(
    sites_df: DataFrame, cell_size: float, subcell_size: float
) -> DataFrame:
    """Return the total weight and bounding box of the sites in each subcell (`part`) of each cell (`cube`)."""
    return sites_df.groupBy(
        _get_site_cell_id(cell_size).alias("cube"),
        _get_site_cell_id(subcell_size).alias("part"),
    ).agg(
        F.sum("weight").alias("weight"),
        *(F.min(f"site_{axis}").alias(f"low_{axis}") for axis in _AXES),
        *(F.max(f"site_{axis}").alias(f"high_{axis}") for axis in _AXES),
    )


def _with_distance_bounds(subcells_df: DataFrame) -> DataFrame:
    """Replace each bounding box with its minimum (`least`) and maximum (`most`) distance from the origin."""

    def build_norm_sql(axis_template: str) -> str:
        return f"sqrt({' + '.join(f'pow({axis_template.format(axis)}, 2)' for axis in _AXES)})"

    min_distance_sql = build_norm_sql("greatest(low_{0} - {0}, {0} - high_{0}, 0)")
    max_distance_sql = build_norm_sql("greatest({0} - low_{0}, high_{0} - {0})")
    passthrough_columns = ["lat", "lng", *_AXES, "counted", "part", "weight"]
    return subcells_df.selectExpr(
        *passthrough_columns,
        f"{min_distance_sql} AS least",
        f"{max_distance_sql} AS most",
    )
