"""Aggregate geolocation points and use them to geocode customers and sellers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketyard.functions.measures import sum_money, coalesce_zero, safe_divide
from marketyard.functions.places import normalize_city, haversine_km
from marketyard.operators.components import connected_components
from marketyard.operators.geometric_median import compute_geometric_medians
from marketyard.operators.joins import apply_bloom_filter, skew_join
from marketyard.operators.proximity import sum_weights_within_radius
from marketyard.operators.quantiles import compute_exact_quantiles
from marketyard.operators.rows import Tables, union_all
from marketyard.operators.similarity import find_best_matches
from marketyard.plans.activity import with_customer_columns
from marketyard.scratch import checkpoint, materialize

ZIP_COLUMN = "zip_code_prefix"
PLACE_COLUMNS = ["state", "city"]
CLEAN_GEOLOCATION_KEY = (
    "geolocation_zip_code_prefix",
    "geolocation_city",
    "geolocation_state",
)


def address(prefix: str) -> list[Column]:
    """Return the zip prefix, normalized city and state columns of a 'customer', 'seller' or 'geolocation' row."""
    return [
        F.col(f"{prefix}_zip_code_prefix").alias(ZIP_COLUMN),
        normalize_city(f"{prefix}_city").alias("city"),
        F.col(f"{prefix}_state").alias("state"),
    ]


def geo_key(place_cols: Sequence[Column | str]) -> Column:
    """Build a place's document key by joining its columns with ':', using '?' for nulls."""
    return F.array_join(F.array(*place_cols).cast("array<string>"), ":", "?")


def select_geolocation_points(geolocation: DataFrame) -> DataFrame:
    """Select the normalized address, `lat` and `lng` of each geolocation row."""
    coordinate_cols = [
        F.col(f"geolocation_{axis}").alias(axis) for axis in ("lat", "lng")
    ]
    return geolocation.select(*address("geolocation"), *coordinate_cols)


def get_party_addresses(tables: Tables) -> DataFrame:
    """Return the address of every customer and seller, identified by `party` and `party_id`."""
    return union_all(
        tables[f"{party}s"].select(
            F.lit(party).alias("party"),
            F.col(f"{party}_id").alias("party_id"),
            *address(party),
        )
        for party in ("customer", "seller")
    )


def compute_centroids(geolocation: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the centroid of each group's distinct non-null points, with `points_count` and `source_rows`."""
    return _aggregate_centroids(
        select_geolocation_points(geolocation).groupBy(*by, "lat", "lng").count(), by
    )


def _aggregate_centroids(distinct_points: DataFrame, by: Sequence[str]) -> DataFrame:
    has_coordinates = F.expr("lat IS NOT NULL AND lng IS NOT NULL")
    points_count = F.count_if(has_coordinates)
    means = [
        safe_divide(F.sum(F.when(has_coordinates, F.col(axis))), points_count).alias(
            axis
        )
        for axis in ("lat", "lng")
    ]
    return distinct_points.groupBy(*by).agg(
        *means, points_count.alias("points_count"), F.sum("count").alias("source_rows")
    )


def _count_cleaned_points(geolocation: DataFrame) -> DataFrame:
    """Return distinct normalized points with their `count`. Input is distinct, so only city cleanup adds duplicates."""
    unnormalized = geolocation.filter(
        F.col("geolocation_city") != normalize_city("geolocation_city")
    )
    point_key = ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng")
    possible_duplicates = select_geolocation_points(
        apply_bloom_filter(geolocation, unnormalized, *point_key)
    )
    unique_points = select_geolocation_points(
        apply_bloom_filter(geolocation, unnormalized, *point_key, how="left_anti")
    )
    return union_all(
        [
            possible_duplicates.groupBy(*possible_duplicates.columns).count(),
            unique_points.withColumn("count", F.lit(1)),
        ]
    )


def clean_geolocation(geolocation: DataFrame, has_copies: bool = True) -> DataFrame:
    """Return one centroid per zip prefix, normalized city and state.

    Pass `has_copies=False` for already deduplicated input to save a shuffle.
    """
    by = [ZIP_COLUMN, "city", "state"]
    centroids = (
        compute_centroids(geolocation, by)
        if has_copies
        else _aggregate_centroids(_count_cleaned_points(geolocation), by)
    )
    return centroids.toDF(
        *CLEAN_GEOLOCATION_KEY,
        "geolocation_lat",
        "geolocation_lng",
        "points_count",
        "source_rows",
    )


def attach_geolocation(tables: Tables) -> DataFrame:
    """Geocode every customer and seller to the place with the most points in its zip prefix, using its centroid."""
    places = compute_centroids(
        tables["geolocation"], [ZIP_COLUMN, "city", "state"]
    ).filter("points_count > 0")
    place = F.expr("struct(city AS geo_city, state AS geo_state, lat, lng)")
    sort_key = F.expr("struct(-points_count, city IS NULL, city, state IS NULL, state)")
    zip_lookup = places.groupBy(ZIP_COLUMN).agg(
        F.min_by(place, sort_key).alias("place")
    )
    return skew_join(get_party_addresses(tables), zip_lookup, ZIP_COLUMN).select(
        "party", "party_id", ZIP_COLUMN, "place.*"
    )


def get_distinct_points(geolocation: DataFrame) -> DataFrame:
    """Return the distinct non-null points of each zip prefix."""
    points = (
        select_geolocation_points(geolocation)
        .select(ZIP_COLUMN, "lat", "lng")
        .dropna()
        .distinct()
    )
    return points.selectExpr(ZIP_COLUMN, "double(lat) AS lat", "double(lng) AS lng")


def compute_zip_positions(geolocation: DataFrame) -> DataFrame:
    """Compute the median latitude and longitude of each zip prefix's distinct points."""
    points = materialize(get_distinct_points(geolocation))
    coordinates = points.selectExpr(
        ZIP_COLUMN, "posexplode(array(lat, lng)) AS (axis, degrees)"
    )
    medians = compute_exact_quantiles(
        coordinates, [ZIP_COLUMN, "axis"], "degrees", {"median": 0.5}
    )
    coordinate_cols = [
        F.min_by("median", "axis").alias("lat"),
        F.max_by("median", "axis").alias("lng"),
    ]
    return materialize(medians.groupBy(ZIP_COLUMN).agg(*coordinate_cols))


def compute_zip_geometric_medians(
    geolocation: DataFrame, tolerance: float
) -> DataFrame:
    """Compute the geometric median of each zip prefix's distinct points, measuring distances in degrees."""
    points = get_distinct_points(geolocation).toDF(ZIP_COLUMN, "x", "y")
    return compute_geometric_medians(points, ZIP_COLUMN, tolerance).withColumnsRenamed(
        {"x": "lat", "y": "lng"}
    )


def with_shipping_km(df: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Add the haversine distance `km` between the seller and customer zip prefixes, if both have coordinates."""
    positions = compute_zip_positions(geolocation)
    for party in ("seller", "customer"):
        df = skew_join(
            df,
            positions.toDF(f"{party}_{ZIP_COLUMN}", f"{party}_lat", f"{party}_lng"),
            f"{party}_{ZIP_COLUMN}",
        )
    return df.withColumn(
        "km", haversine_km("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    )


def summarize_shipping_lanes(tables: Tables) -> DataFrame:
    """Aggregate item counts, distance and freight by seller state and customer state."""
    orders = with_customer_columns(
        tables["order_headers"],
        tables,
        "customer_state",
        f"customer_{ZIP_COLUMN}",
        how="inner",
    )
    items = skew_join(tables["order_items"], tables["sellers"], "seller_id", "inner")
    shipments = with_shipping_km(
        skew_join(items, orders, "order_id", "inner"), tables["geolocation"]
    )
    return shipments.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("items_count"),
        F.count("km").alias("located_items"),
        F.avg("km").alias("avg_km"),
        F.max("km").alias("max_km"),
        coalesce_zero(sum_money("freight_value")).alias("freight_total"),
    )


def compute_seller_coverage(tables: Tables, radius_km: float) -> DataFrame:
    """Count sellers within `radius_km` of each geocoded customer zip prefix, with the distance to the nearest."""
    positions = compute_zip_positions(tables["geolocation"])

    def count_by_zip(party: str, count_col: str) -> DataFrame:
        counts = tables[f"{party}s"].groupBy(f"{party}_{ZIP_COLUMN}").count()
        return counts.toDF(ZIP_COLUMN, count_col).join(positions, ZIP_COLUMN)

    customer_zips = count_by_zip("customer", "customers_count")
    nearby_sellers = sum_weights_within_radius(
        customer_zips, count_by_zip("seller", "weight"), radius_km
    )
    return customer_zips.join(nearby_sellers, ["lat", "lng"], "left").select(
        ZIP_COLUMN,
        "customers_count",
        coalesce_zero("weight").alias("sellers_nearby"),
        "nearest_km",
    )


def match_city_names(tables: Tables, threshold: float) -> DataFrame:
    """Fuzzy-match customer and seller cities against the most frequent city of each zip prefix in the same state."""
    most_frequent_place = F.min(F.struct(-F.col("count"), *PLACE_COLUMNS)).alias(
        "place"
    )
    reference_cities = (
        _count_places_by_zip(tables["geolocation"])
        .groupBy(ZIP_COLUMN)
        .agg(most_frequent_place)
        .select("place.state", "place.city")
    )
    party_cities = (
        _filter_named_places(get_party_addresses(tables))
        .groupBy(*PLACE_COLUMNS)
        .count()
        .toDF("scope", "name", "party_count")
    )
    matches = find_best_matches(
        party_cities, reference_cities.toDF("scope", "name"), threshold
    )
    joined = party_cities.join(matches, ["scope", "name"], "left")
    return joined.toDF(*PLACE_COLUMNS, "party_count", "matched_city", "similarity")


def cluster_place_names(geolocation: DataFrame) -> DataFrame:
    """Cluster places in a state by shared zip prefixes, adding each cluster's size and most frequent city."""
    place_counts = _count_places_by_zip(geolocation).select(
        ZIP_COLUMN, F.struct(*PLACE_COLUMNS).alias("node"), "count"
    )
    # Linking each place to one hub per zip prefix gives the same connected components as linking all pairs.
    nodes = place_counts.selectExpr(ZIP_COLUMN, "node.state", "node AS a")
    hubs = nodes.groupBy(ZIP_COLUMN, "state").agg(F.min("a").alias("b"))
    components = connected_components(skew_join(nodes, hubs, [ZIP_COLUMN, "state"]))

    places = (
        place_counts.groupBy("node")
        .agg(F.sum("count").alias("row_count"))
        .join(components, "node", "left")
    )
    places = checkpoint(
        places.selectExpr(
            "node.*", "row_count", "coalesce(component, node).city AS label"
        )
    )
    clusters = places.groupBy("state", "label").agg(
        F.min_by("city", F.struct(-F.col("row_count"), "city")).alias("group_city"),
        F.count("*").alias("group_size"),
    )
    return skew_join(places, clusters, ["state", "label"]).drop("label")


def _filter_named_places(addresses: DataFrame) -> DataFrame:
    return addresses.filter("state IS NOT NULL AND city != ''")


def _count_places_by_zip(geolocation: DataFrame) -> DataFrame:
    """Count rows per zip prefix and named place, pre-aggregating so each spelling is normalized only once."""
    spelling_counts = checkpoint(
        geolocation.groupBy(*CLEAN_GEOLOCATION_KEY).count()
    ).select(*address("geolocation"), "count")
    return (
        _filter_named_places(spelling_counts)
        .groupBy(ZIP_COLUMN, *PLACE_COLUMNS)
        .agg(F.sum("count").alias("count"))
    )
