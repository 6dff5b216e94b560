"""Tests for geospatial, graph and vector searches, validated against brute-force results."""

import numpy as np
import pytest

from aerostrata.analytics import geography
from aerostrata.frames import literal_frame
from aerostrata.operators import similarity
from aerostrata.operators.components import connected_components
from aerostrata.operators.similarity import MatchQualityError, approx_nearest_neighbours
from aerostrata.schemas import REGISTRY_SCHEMA
from tests.builders import registry, rows


@pytest.fixture(scope="module")
def world(spark):
    """Build synthetic cities: a dense cluster, duplicate coordinates, an antimeridian chain, and polar and isolated points."""
    rng = np.random.default_rng(3)
    coordinates = np.concatenate(
        [
            rng.normal((48, 2), 0.3, (120, 2)),
            np.tile((48.0, 2.0), (60, 1)),
            [(-10, (n * 0.4 + 350) % 360 - 180) for n in range(50)],
            [(89.9, longitude) for longitude in range(-180, 180, 60)],
            rng.uniform((-80, -180), (80, 180), (40, 2)),
        ]
    )
    codes = [f"C{n:03}" for n in range(len(coordinates))]
    lat, lon = np.radians(coordinates).T[:, :, None]
    haversine = (
        np.sin((lat - lat.T) / 2) ** 2
        + np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    )
    cities = [
        (code, code, *lat_lon, "XA")
        for code, lat_lon in zip(codes, coordinates.tolist(), strict=True)
    ]
    return (
        literal_frame(spark, cities, REGISTRY_SCHEMA),
        codes,
        2 * 6371 * np.arcsin(np.sqrt(haversine)),
    )


def test_nearest_cities_match_brute_force(world):
    cities_df, codes, distances_km = world
    expected = []
    for code, distances_m in zip(
        codes, np.floor(distances_km * 1000 + 0.5), strict=True
    ):
        neighbours = sorted(
            (distance, other)
            for distance, other in zip(distances_m, codes, strict=True)
            if other != code
        )
        expected += [
            (code, rank, other, distance)
            for rank, (distance, other) in enumerate(neighbours[:3], start=1)
        ]
    assert rows(geography.nearest_cities(cities_df)) == expected


def test_small_registry_returns_all_available_neighbours(spark):
    assert rows(geography.nearest_cities(registry(spark, "A"))) == []
    assert rows(geography.nearest_cities(registry(spark, "A", "B"))) == [
        ("A", 1, "B", 111195),
        ("B", 1, "A", 111195),
    ]


@pytest.mark.parametrize("cell_limit", [4, 1000])
def test_regions_match_brute_force_regardless_of_cell_limit(world, cell_limit):
    cities_df, codes, distances_km = world
    adjacency, labels = distances_km <= 50, np.arange(len(codes))
    for _ in codes:
        labels = np.where(adjacency, labels, len(codes)).min(axis=1)
    expected = [
        (code, codes[labels[n]], (labels == labels[n]).sum(), adjacency[n].sum() - 1)
        for n, code in enumerate(codes)
    ]
    assert rows(geography.city_regions(cities_df, cell_limit=cell_limit)) == expected


def test_connected_components_merges_long_chains_across_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    chains = (
        np.random.default_rng(1).permutation(900).astype(str).reshape(3, -1).tolist()
    )
    edges_df = literal_frame(
        spark,
        [pair for chain in chains for pair in zip(chain, chain[1:])],
        "a string, b string",
    )
    labels = dict(rows(connected_components(edges_df)))
    assert [len({labels[node] for node in chain}) for chain in chains] == [1, 1, 1]
    assert len(set(labels.values())) == 3


VECTOR_SCHEMA = "owner string, item int, vector array<double>"


def test_90_percent_of_approximate_matches_are_within_distance_tolerance(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 4)) @ rng.normal(size=(4, 24)) + rng.normal(
        0, 0.1, (3000, 24)
    )
    vectors[:1000] = vectors[0]
    owners = np.where(rng.random(3000) < 1 / 3, 0, rng.integers(1, 50, 3000))
    points_df = literal_frame(
        spark,
        zip(map(str, owners), range(3000), vectors.tolist(), strict=True),
        VECTOR_SCHEMA,
    )
    actual = rows(
        approx_nearest_neighbours(points_df, block_size=128),
        "item",
        "match_item",
        "distance",
    )
    items, matches, distances = map(np.array, zip(*actual, strict=True))
    min_distances = [
        np.linalg.norm(vectors[owners != owners[n]] - vectors[n], axis=1).min()
        for n in items
    ]
    assert items.tolist() == list(range(3000)) and (owners[matches] != owners).all()
    assert distances == pytest.approx(
        np.linalg.norm(vectors - vectors[matches], axis=1)
    )
    assert np.mean(distances <= 1.25 * np.array(min_distances)) >= 0.9


def test_search_widens_window_until_quality_check_passes_or_raises(spark, monkeypatch):
    vectors = np.random.default_rng(4).normal(size=(400, 24)).tolist()
    points_df = literal_frame(
        spark, [(str(n), n, vector) for n, vector in enumerate(vectors)], VECTOR_SCHEMA
    )
    monkeypatch.setattr(similarity, "MAX_PASSES", 4)
    with pytest.raises(MatchQualityError):
        approx_nearest_neighbours(points_df, slack=1.0001, confidence=1, block_size=50)
    monkeypatch.setattr(similarity, "_PASSES_PER_WIDTH", 1)
    assert (
        approx_nearest_neighbours(
            points_df, slack=1.0001, confidence=1, block_size=50
        ).count()
        == 400
    )


def test_single_owner_has_no_matches(spark):
    assert (
        rows(
            approx_nearest_neighbours(
                literal_frame(spark, [("A", 1, [0.0]), ("A", 2, [1.0])], VECTOR_SCHEMA)
            )
        )
        == []
    )
