"""Test connected components, fuzzy matching, nearest neighbours and clustering against brute force."""

from __future__ import annotations

import math
from collections import Counter
from functools import cache
from random import Random

import numpy as np
import pytest

from cupel.analytics.geography import (
    cluster_territories,
    find_nearest_neighbours,
    find_dense_regions,
)
from cupel.operators.components import connected_components
from cupel.operators.edit_distance import find_closest_earlier_texts
from tests.support import to_multiset, frame, records, read_stored_rows

POSITIONS_SCHEMA = "customer_tracker long, latitude double, longitude double"


def test_connected_components_on_long_chain_star_and_random_edges(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(3)
    chain = rng.sample(range(-500, 500), 1000)
    edges = [*zip(chain, chain[1:]), *((2000, leaf) for leaf in range(1500, 2001))]
    edges += [
        (rng.randrange(3000, 3300), rng.randrange(3000, 3300)) for _ in range(150)
    ]

    components = {}
    for a, b in edges:
        if a != b:
            merged = components.get(a, {a}) | components.get(b, {b})
            components.update(dict.fromkeys(merged, merged))
    result_df = connected_components(
        frame(spark, edges, "a long, b long").repartition(5)
    )
    assert to_multiset(result_df) == Counter(
        (node, min(members), len(members)) for node, members in components.items()
    )


def test_dense_regions_wrap_across_antimeridian_but_not_poles(spark):
    coordinates = [
        (10.1, 179.9),
        (10.3, 180.0),
        (10.6, -179.7),
        (89.9, 0.1),
        (89.9, -179.9),
    ]
    rows = [
        (tracker, *point)
        for tracker, point in enumerate([*coordinates, *coordinates, (10.9, -179.7)])
    ]
    regions_df = find_dense_regions(frame(spark, rows, POSITIONS_SCHEMA))
    assert to_multiset(regions_df.select("region_y", "region_x", "region_cells")) == {
        (40, 719, 3): 3,
        (359, 0, 1): 1,
        (359, -720, 1): 1,
    }


@cache
def edits(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize("crowd", [2, 1000])
def test_closest_earlier_texts_match_brute_force_in_large_blocks(spark, crowd):
    rng = Random(4)

    def make_random_text(prefix: str, alphabet: str) -> str:
        return prefix + "".join(rng.choices(alphabet, k=rng.randint(1, 6)))

    texts = [("x", make_random_text("", "abcdefgh")) for _ in range(120)]
    texts += [("y", make_random_text("anna ", "abé😀 ")) for _ in range(150)]
    rows = [(*item, rank) for rank, item in enumerate(rng.sample(texts, len(texts)))]

    expected = Counter()
    for block, text, rank in rows:
        candidates = [
            (edits(text, other_text), r)
            for b, other_text, r in rows[:rank]
            if b == block
        ]
        distance, match_rank = min(candidates, default=(math.inf, None))
        if distance <= 2:
            expected[rank, match_rank, distance] += 1
    df = frame(spark, rows, "block string, text string, rank long")
    assert to_multiset(find_closest_earlier_texts(df, crowd)) == expected


def to_unit_vectors(coordinates) -> np.ndarray:
    latitude, longitude = np.radians(
        np.array(coordinates, dtype=float).reshape(-1, 2)
    ).T
    cos_latitude = np.cos(latitude)
    return np.column_stack(
        [
            cos_latitude * np.cos(longitude),
            cos_latitude * np.sin(longitude),
            np.sin(latitude),
        ]
    )


def make_edge_case_coordinates() -> list[tuple[float, float]]:
    rng = Random(5)
    coordinates = [(0.0, 0.0)] * 30 + [
        (-0.0, 0.0),
        (90.0, 10.0),
        (90.0, -70.0),
        (5.0, 180.0),
    ]
    coordinates += [(5.0, -180.0), (-33.0, 20.0)]
    for stddev in (1e-7, 1e-3, 0.2):
        coordinates += [
            (rng.gauss(48, stddev), rng.gauss(0, stddev)) for _ in range(100)
        ]
    coordinates += [
        (rng.uniform(-90, -89.95), rng.uniform(-180, 180)) for _ in range(40)
    ]
    for sign in (-1, 1):
        coordinates += [
            (rng.gauss(-8, 0.03), sign * rng.uniform(179.97, 180)) for _ in range(20)
        ]
    return coordinates


@pytest.fixture(params=["awkward", "given", "one", "none"])
def places(request, large_dir):
    coordinates = [
        (row["latitude"], row["longitude"])
        for row in read_stored_rows(large_dir, "gold_profiles")
    ]
    valid_coordinates = [
        (lat, lon)
        for lat, lon in coordinates
        if None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180
    ]
    cases = {
        "awkward": make_edge_case_coordinates(),
        "given": valid_coordinates,
        "one": [(1.0, 2.0)],
        "none": [],
    }
    return cases[request.param]


def create_gold_df(spark, coordinates):
    invalid_coordinates = [(None, 1.0), (91.0, 0.0), (0.0, math.nan)]
    return frame(
        spark,
        ((n, *point) for n, point in enumerate(coordinates + invalid_coordinates)),
        POSITIONS_SCHEMA,
    )


def test_nearest_neighbours_match_brute_force(spark, places):
    points = to_unit_vectors(places)
    actual = records(
        find_nearest_neighbours(create_gold_df(spark, places)).orderBy(
            "customer_tracker"
        )
    )
    assert [row["customer_tracker"] for row in actual] == list(range(len(places)))
    for tracker, row in enumerate(actual):
        distances_km = (
            2
            * 6371
            * np.arcsin(np.linalg.norm(points - points[tracker], axis=1).clip(0, 2) / 2)
        )
        distances_km[tracker] = math.inf
        if distances_km.min() > 2:
            assert row["nearest_tracker"] is None and row["distance_km"] is None
        else:
            assert row["distance_km"] == pytest.approx(distances_km.min(), abs=1e-7)
            assert distances_km[row["nearest_tracker"]] == pytest.approx(
                distances_km.min(), abs=1e-7
            )


def test_territory_clusters_are_converged_compact_and_deterministic(spark, places):
    gold_df = create_gold_df(spark, places)
    points = to_unit_vectors(places)
    territories_df = cluster_territories(gold_df)
    assert to_multiset(territories_df) == to_multiset(
        cluster_territories(gold_df.repartition(7))
    )

    actual = territories_df.orderBy("customer_tracker").toPandas()
    assert len(actual) == len(places) and actual.territory.between(1, 12).all()
    assigned_centroids = actual[["centre_x", "centre_y", "centre_z"]].to_numpy()
    for member_indices in actual.groupby("territory").indices.values():
        assert np.allclose(
            assigned_centroids[member_indices],
            points[member_indices].mean(axis=0),
            atol=1e-9,
        )
    distances = np.linalg.norm(points - assigned_centroids, axis=1)
    for centroid in np.unique(assigned_centroids, axis=0):
        assert (np.linalg.norm(points - centroid, axis=1) >= distances - 0.001).all()

    bands = np.array([min((longitude + 180) // 30, 11) for _, longitude in places])
    baseline_inertia = sum(
        points[bands == b].var(axis=0).sum() * (bands == b).sum() for b in set(bands)
    )
    assert np.square(distances).sum() <= baseline_inertia + 1e-9
