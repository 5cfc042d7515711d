"""Jobs that build the cleaned geolocation table and run geospatial analyses."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketyard.jobs.defaults import RUN_TIME
from marketyard.plans import geography
from marketyard.sources.core_tables import (
    GEOLOCATION_CLEAN,
    has_surrogate_keys,
    store_places,
)
from marketyard.sources.extract import open_tables
from marketyard.sources.warehouse import Warehouse


def clean_geolocation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Aggregate raw address points into `geolocation_clean`, with one row per zip prefix and place.

    Surrogate keys assigned by a previous load are preserved.
    """
    points = open_tables(spark, data_dir)["geolocation"]
    warehouse = Warehouse(spark, output_dir)
    cleaned = geography.clean_geolocation(points)
    if not has_surrogate_keys(warehouse, GEOLOCATION_CLEAN):
        return warehouse.publish(GEOLOCATION_CLEAN.name, cleaned)
    with warehouse.release() as release:
        store_places(release, points, run_time)
    return warehouse.read(GEOLOCATION_CLEAN.name).select(cleaned.columns)


def attach_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode each customer and seller by zip prefix."""
    return geography.attach_geolocation(open_tables(spark, data_dir))


def zip_median_points(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Compute the geometric median of each zip prefix, which is robust to outliers."""
    return geography.compute_zip_geometric_medians(
        open_tables(spark, data_dir)["geolocation"], tolerance
    )


def shipping_distance_by_lane(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shipping distance and cost for each pair of states."""
    return geography.summarize_shipping_lanes(open_tables(spark, data_dir))


def sellers_within_radius(
    spark: SparkSession, data_dir: str, radius_km: float = 50.0
) -> DataFrame:
    """Count the sellers within `radius_km` of each customer zip prefix."""
    return geography.compute_seller_coverage(open_tables(spark, data_dir), radius_km)


def match_city_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Fuzzy-match manually entered city names to known places."""
    return geography.match_city_names(open_tables(spark, data_dir), threshold)


def group_linked_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster city spellings that are transitively linked by shared zip prefixes and may refer to the same place."""
    return geography.cluster_place_names(open_tables(spark, data_dir)["geolocation"])
