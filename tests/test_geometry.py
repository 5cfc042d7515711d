"""Test the spatial, similarity and graph operators against brute-force reference implementations."""

import itertools
import random

import numpy as np
import pytest
from pyspark.errors import PythonException

from marketyard.jobs.geography import zip_median_points
from marketyard.operators import ellipsoid
from marketyard.operators.components import connected_components
from marketyard.operators.geometric_median import compute_geometric_medians
from marketyard.operators.proximity import sum_weights_within_radius
from marketyard.operators.similarity import find_best_matches
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql


def haversine_distances_km(origin, sites):
    (lat, lng), (site_lat, site_lng) = np.radians(origin), np.radians(sites).T
    haversine = (
        np.sin((site_lat - lat) / 2) ** 2
        + np.cos(lat) * np.cos(site_lat) * np.sin((site_lng - lng) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine))


@pytest.mark.parametrize("crowded", [10_000, 8])
def test_sum_weights_within_radius_matches_brute_force(spark, crowded):
    rng = np.random.default_rng(2)

    def generate_points(count):
        city = rng.normal((-23.5, -46.6), 0.3, (count, 2))
        pole = rng.uniform((89.3, -180), (90, 180), (count // 10, 2))
        date_line = rng.uniform((-0.4, 179.6), (0.4, 180), (count // 10, 2))
        return np.vstack([city, pole, date_line, -date_line])

    sites = np.vstack([generate_points(600), [[10.0, 10.0]] * 3])
    origins = np.vstack([generate_points(200), [[10.0, 10.0], [60.0, 60.0]]])
    weights = rng.integers(1, 9, len(sites))
    expected = []
    for origin in origins:
        distances_km = haversine_distances_km(origin, sites)
        if distances_km.min() <= 50:
            expected.append(
                (
                    *origin.tolist(),
                    int(weights[distances_km <= 50].sum()),
                    float(distances_km.min()),
                )
            )

    weighted_sites = [
        (*site, weight) for site, weight in zip(sites.tolist(), weights.tolist())
    ]
    result_df = sum_weights_within_radius(
        spark.createDataFrame(origins.tolist(), "lat double, lng double"),
        spark.createDataFrame(weighted_sites, "lat double, lng double, weight long"),
        radius_km=50,
        crowded=crowded,
    )
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.parametrize("threshold", [0.3, 0.75])
def test_find_best_matches_agrees_with_brute_force(spark, threshold):
    rng = random.Random(3)

    def generate_names(count):
        lengths = [rng.randint(1, 12) for _ in range(count)]
        return {
            (rng.choice("AB"), "".join(rng.choices("abcã ", k=length)))
            for length in lengths
        }

    def jaccard_similarity(*pair):
        left, right = (
            {f"  {name} "[start : start + 3] for start in range(len(name) + 1)}
            for name in pair
        )
        return len(left & right) / len(left | right)

    # The two extra reference names have the same trigrams, so the one that sorts first wins even over an exact match.
    reference_names = generate_names(250) | {("A", "xxxx"), ("A", "xxx")}
    names = generate_names(300) | {("A", "xxxx"), ("C", "a")}
    expected = []
    for scope, name in names:
        neg_score, match = min(
            (
                (-jaccard_similarity(name, ref_name), ref_name)
                for ref_scope, ref_name in reference_names
                if ref_scope == scope
            ),
            default=(0, ""),
        )
        if -neg_score >= threshold:
            expected.append((scope, name, match, -neg_score))
    dfs = [
        spark.createDataFrame(sorted(rows), "scope string, name string")
        for rows in (names, reference_names)
    ]
    assert_same_rows(collect_sorted_rows(find_best_matches(*dfs, threshold)), expected)


def test_connected_components_handles_long_chains_and_hubs(spark):
    chain = list(range(20_000))
    star = list(range(30_000, 35_000))
    pair = [40_000, 40_001]
    edges = list(itertools.pairwise(random.Random(4).sample(chain, len(chain))))
    edges += [(star[0], leaf) for leaf in star] + [pair, pair[::-1], (50_000, 50_000)]
    nodes_by_component = {}
    for node, component in connected_components(
        spark.createDataFrame(edges, "a int, b int")
    ).collect():
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [chain, star, pair]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def mean_distance(points, centres):
    return np.linalg.norm(points[None] - np.atleast_2d(centres)[:, None], axis=2).mean(
        axis=1
    )


def grid_search_min_mean_distance(points):
    """Approximate the minimum mean distance by searching progressively finer grids around the current best point."""
    centre = np.median(points, axis=0)
    span = np.ptp(points, axis=0).max()
    grid = np.array(list(itertools.product(np.linspace(-1, 1, 7), repeat=2)))
    for _ in range(50):
        centre = (centre + grid * span)[
            mean_distance(points, centre + grid * span).argmin()
        ]
        span *= 0.7
    return mean_distance(points, centre)[0]


def assert_is_geometric_median(points, count, x, y, distance):
    assert count == len(points)
    assert distance == pytest.approx(mean_distance(points, (x, y))[0], rel=1e-6, abs=0)
    assert distance <= grid_search_min_mean_distance(points) * 1.001


@pytest.mark.parametrize("shard_size", [100_000, 100])
def test_geometric_medians_handle_edge_case_shapes(spark, shard_size):
    rng = np.random.default_rng(5)
    point_cloud = rng.normal(0, 0.01, (400, 2))
    shapes = {
        "single": np.array([[-23.1234567, -46.7654321]]),
        "pair": np.array([[0.0, 0.0], [0.0, 1e-7]]),
        "on_a_point": np.array([[0.0, 0.0], [1.0, 0.1], [-1.0, 0.1]]),
        "line": np.outer(rng.exponential(1, 301), (1, 2)),
        "outliers": np.vstack([point_cloud, [[60, 120], [-50, 100]]]),
        "two_towns": np.vstack([point_cloud[:203], point_cloud[203:] + 5]),
    }
    rows = [
        (name, *point) for name, points in shapes.items() for point in points.tolist()
    ]
    points_df = spark.createDataFrame(rows, "shape string, x double, y double")
    medians = compute_geometric_medians(
        points_df, "shape", shard_size=shard_size
    ).collect()
    assert sorted(row.shape for row in medians) == sorted(shapes)
    for name, *median in medians:
        assert_is_geometric_median(shapes[name], *median)


@pytest.mark.parametrize("data", ["odd_dir", "sample_dir"])
def test_computes_geometric_median_for_every_zip_prefix(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = """
        SELECT geolocation_zip_code_prefix AS zip, list(DISTINCT [geolocation_lat, geolocation_lng]::DOUBLE[]) AS points
        FROM geolocation WHERE geolocation_lat + geolocation_lng IS NOT NULL GROUP BY ALL"""
    points_by_prefix = {
        row["zip"]: np.array(row["points"])
        for row in run_sql(sql, data_dir).to_pylist()
    }
    medians = zip_median_points(spark, data_dir).collect()
    assert sorted(row.zip_code_prefix for row in medians) == sorted(points_by_prefix)
    for prefix, *median in medians:
        assert_is_geometric_median(points_by_prefix[prefix], *median)


@pytest.mark.parametrize("shard_size", [100_000, 2])
def test_both_solvers_converge_within_tolerance_or_raise(
    spark, shard_size, monkeypatch
):
    triangle = np.array([[0.0, 0.0], [1.0, 0.1], [-3.0, 0.1]])
    points_df = spark.createDataFrame(
        [(1, *point) for point in triangle.tolist()], "key int, x double, y double"
    )
    monkeypatch.setattr(ellipsoid, "MAX_STEPS", 4)
    approx_distance = (
        compute_geometric_medians(points_df, "key", tolerance=5, shard_size=shard_size)
        .first()
        .mean_distance
    )
    assert 1.001 < approx_distance / grid_search_min_mean_distance(triangle) <= 6
    with pytest.raises((ArithmeticError, PythonException), match="could not be proven"):
        compute_geometric_medians(
            points_df, "key", tolerance=1e-6, shard_size=shard_size
        )
