"""Test radius search and density clustering against brute-force all-pairs implementations."""

import random

import numpy as np
import pytest

from highstreet.functions.geo import EARTH_RADIUS_METRES
from highstreet.operators.density import DensityClustering
from highstreet.operators.proximity import find_nearby_matches
from tests.support import graphs
from tests.support.comparing import assert_rows

POINT_SCHEMA = "id string, latitude double, longitude double"


def generate_points(seed, count, spread):
    """Generate grid points with ties and duplicates near a town, the antimeridian and a pole."""
    rng, points = random.Random(seed), []
    for point_id in rng.sample(range(10 * count), count):
        latitude, longitude = rng.choice(
            [(48, 11), (48, 11), (48, 11), (-17, 180), (90, 0)]
        )
        dlat, dlon = (int(rng.gauss(0, spread)) / 2048 for _ in range(2))
        dlon *= 20_000 if latitude == 90 else 1
        points.append(
            (
                f"p{point_id}",
                min(latitude + dlat, 90.0),
                (longitude + dlon + 180) % 360 - 180,
            )
        )
    return points


def compute_pairwise_distances(points):
    coords = np.array([point[1:3] for point in points])
    hav_lat, hav_lon = (
        np.sin(np.radians(coords[None] - coords[:, None]) / 2).transpose(2, 0, 1) ** 2
    )
    cos_lat = np.cos(np.radians(coords[:, 0]))
    haversine = np.minimum(hav_lat + np.outer(cos_lat, cos_lat) * hav_lon, 1)
    return 2 * EARTH_RADIUS_METRES * np.arcsin(np.sqrt(haversine))


def reference_dbscan(points, radius, min_neighbours):
    ids = [point[0] for point in points]
    neighbours = {
        id_: {ids[index] for index in np.flatnonzero(distances <= radius)}
        for id_, distances in zip(ids, compute_pairwise_distances(points))
    }
    cores = {id_ for id_ in ids if len(neighbours[id_]) > min_neighbours}
    cluster = graphs.find_connected_components(
        {core: neighbours[core] & cores for core in cores}
    )
    return [
        (
            id_,
            id_ in cores,
            min((cluster[core] for core in neighbours[id_] & cores), default=None),
        )
        for id_ in ids
    ]


@pytest.mark.parametrize("sites_per_tile, spread", [(4, 3), (16, 12), (1024, 60)])
def test_nearby_matches(spark, sites_per_tile, spread):
    rng = random.Random(4)
    points = [
        (*point, sorted(rng.sample("abcde", rng.randint(0, 2))))
        for point in generate_points(seed=5, count=900, spread=spread)
    ]
    expected = []
    for (point_id, _, _, labels), distances in zip(
        points, compute_pairwise_distances(points)
    ):
        matches = [
            (float(metres), other_id)
            for (other_id, _, _, other_labels), metres in zip(points, distances)
            if other_id != point_id
            and metres <= 500
            and set(labels) & set(other_labels)
        ]
        metres, nearest_id = min(matches, default=(None, None))
        expected.append((point_id, len(matches), nearest_id, metres))

    df = spark.createDataFrame(points, f"{POINT_SCHEMA}, labels array<string>")
    assert_rows(find_nearby_matches(df, 500, sites_per_tile), expected)


@pytest.mark.parametrize("min_neighbours, spread", [(4, 8), (4, 40), (1, 60)])
def test_density_clustering(spark, min_neighbours, spread):
    points = generate_points(seed=6, count=900, spread=spread)
    actual = DensityClustering(300, min_neighbours).run(
        spark.createDataFrame(points, POINT_SCHEMA)
    )
    assert_rows(actual, reference_dbscan(points, 300, min_neighbours))


def test_dense_cells_connected_by_single_pair_are_merged(spark):
    """Dense groups are 305 m apart, each with one point 3 m nearer the other (2 m in odd cases)."""
    degrees_per_metre = np.degrees(1 / EARTH_RADIUS_METRES).item()
    points = []
    for case_id in range(6):
        offset = 2 if case_id % 2 else 3
        for index, metres in enumerate([0] * 60 + [offset, 305 - offset] + [305] * 60):
            points.append(
                (f"s{case_id}-{index}", 40 + metres * degrees_per_metre, float(case_id))
            )
    expected = reference_dbscan(points, 300, 4)
    assert len({cluster for _, _, cluster in expected}) == 9

    assert_rows(
        DensityClustering(300, 4).run(spark.createDataFrame(points, POINT_SCHEMA)),
        expected,
    )


def test_colocated_points_avoid_all_pairs_join(spark):
    """An all-pairs join would produce 40 billion rows."""
    points = spark.range(200_000).selectExpr(
        "string(id) AS id",
        "48D AS latitude",
        "11D AS longitude",
        "array('a') AS labels",
    )
    matches = (
        find_nearby_matches(points, 500).groupBy("match_count", "nearest_id").count()
    )
    assert_rows(matches, [(199_999, "0", 199_999), (199_999, "1", 1)])
    clusters = (
        DensityClustering(300, 4).run(points).groupBy("is_core", "cluster_id").count()
    )
    assert_rows(clusters, [(True, "0", 200_000)])
