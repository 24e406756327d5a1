"""Test spatial, substring and tiled joins against brute-force reference implementations."""

import math
import random
from itertools import combinations

import pytest

from airshed.functions import geo
from airshed.plans.components import with_connected_components
from airshed.plans.frames import project
from airshed.plans.spatial import (
    compute_tree_depth,
    nearest_join,
    radius_join,
    sum_within_radius,
    with_clusters,
)
from airshed.plans.substrings import substring_join
from airshed.plans.tiles import tiled_join
from tests.support import collect_tuples

Position = tuple[float, float]


def distance_km(a: Position, b: Position) -> float:
    lat_term, lon_term = (
        math.sin(math.radians(b[axis] - a[axis]) / 2) ** 2 for axis in (0, 1)
    )
    haversine = (
        lat_term
        + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * lon_term
    )
    return 2 * 6371 * math.asin(min(1, math.sqrt(haversine)))


def generate_positions(seed: int, count: int) -> list[Position]:
    """Generate positions near the antimeridian, near the North Pole, in a dense cluster and across the globe."""
    rng = random.Random(seed)
    samplers = [
        lambda: (rng.gauss(17, 0.8), (rng.gauss(0, 0.8) + 360) % 360 - 180),
        lambda: (rng.uniform(89, 90), rng.uniform(-180, 180)),
        lambda: (rng.gauss(-33, 0.01), rng.gauss(18, 0.01)),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    ]
    return [rng.choice(samplers)() for _ in range(count)]


@pytest.fixture
def located(frame):
    def make_points_df(id_column: str, positions: list[Position]):
        rows = [(index, *position) for index, position in enumerate(positions)]
        positions_df = frame(
            {id_column: "bigint", "latitude": "double", "longitude": "double"}, rows
        )
        return project(positions_df, id_column, point=geo.POINT)

    return make_points_df


def group_by_label(labels: list[tuple]) -> set[frozenset]:
    return {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }


def reference_connected_components(
    positions: list[Position], steps: list[int]
) -> set[frozenset]:
    labels = list(range(len(positions)))
    for i, j in combinations(range(len(positions)), 2):
        if (
            labels[i] != labels[j]
            and abs(steps[i] - steps[j]) <= 1
            and distance_km(positions[i], positions[j]) <= 50
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    return group_by_label(list(enumerate(labels)))


def test_nearest_join_matches_brute_force_at_any_distance(located):
    sites = generate_positions(5, 500)
    sites += sites[:20]
    probes = generate_positions(6, 200) + sites[:5] + [(0.0, 0.0), (33.0, -162.0)]
    joined_df = nearest_join(
        located("probe", probes), located("site_id", sites), "probe", "site_id"
    )
    expected = [
        min((distance_km(probe, site), index) for index, site in enumerate(sites))
        for probe in probes
    ]
    assert collect_tuples(joined_df, "probe", "site_id", "distance_km") == [
        (probe, site, pytest.approx(km, abs=1e-6))
        for probe, (km, site) in enumerate(expected)
    ]


def test_radius_join_finds_every_pair_once(located):
    left = generate_positions(7, 150)
    right = generate_positions(8, 150)
    expected = [
        (i, j)
        for i, a in enumerate(left)
        for j, b in enumerate(right)
        if distance_km(a, b) <= 50
    ]
    assert (
        collect_tuples(
            radius_join(located("a", left), located("b", right), 50), "a", "b"
        )
        == expected
    )


def test_sum_within_radius_matches_brute_force(located):
    rng = random.Random(16)
    cluster = [(rng.gauss(-33, 0.2), rng.gauss(18, 0.2)) for _ in range(900)]
    probes = generate_positions(17, 100) + cluster[:100]
    sources = generate_positions(18, 500) + cluster[50:] + cluster[-9:]
    sources_df = located("ids", sources).selectExpr("*", "1 AS members")
    sums_df = sum_within_radius(
        located("probe", probes), sources_df, 50, compute_tree_depth(sources_df)
    )
    neighbours = {
        probe: [
            n for n, source in enumerate(sources) if distance_km(probe, source) <= 50
        ]
        for probe in probes
    }
    expected = sorted(
        (*probe, sum(ids), len(ids)) for probe, ids in neighbours.items() if ids
    )
    assert (
        collect_tuples(sums_df, "point.latitude", "point.longitude", "ids", "members")
        == expected
    )


def test_clusters_link_transitively_across_space_and_adjacent_steps(located):
    positions = generate_positions(9, 160)
    steps = [index % 3 + 2 * (index % 7 == 0) for index in range(len(positions))]
    clustered_df = with_clusters(
        located("id", positions), 50, step="id % 3 + IF(id % 7 = 0, 2, 0)"
    )
    assert group_by_label(
        collect_tuples(clustered_df, "id", "component")
    ) == reference_connected_components(positions, steps)


def test_cells_link_through_points_not_nearest_to_bounding_box(located):
    """Two cells hold two points each. Those nearest the other's bounding box are out of range, but one pair is in range."""
    positions = [(0.04, 0.1), (0.24, 0.14), (0.15, 0.6), (0.01, 0.54)]
    assert group_by_label(
        collect_tuples(with_clusters(located("id", positions), 50), "id", "component")
    ) == {frozenset(range(4))}


def test_sparse_clusters_match_single_linkage_reference(located):
    rng = random.Random(15)
    centres = [(rng.uniform(0, 12), rng.uniform(0, 12)) for _ in range(170)]
    positions = [
        (rng.gauss(lat, 0.05), rng.gauss(lon, 0.05))
        for lat, lon in centres
        for _ in range(5)
    ]
    clustered_df = with_clusters(located("id", positions), 50)
    assert group_by_label(
        collect_tuples(clustered_df, "id", "component")
    ) == reference_connected_components(positions, [0] * len(positions))


def test_dense_cells_link_without_pairwise_comparison(spark):
    dense_df = spark.range(90_000).selectExpr(
        "id", "id % 300 / 500 AS latitude", "id DIV 300 / 500 AS longitude"
    )
    assert (
        with_clusters(project(dense_df, "id", point=geo.POINT), 50)
        .select("component")
        .distinct()
        .count()
        == 1
    )


def test_connected_components_of_long_chains(spark):
    edges_df = spark.range(119).where("id != 99").selectExpr("id AS a", "id + 1 AS b")
    components_df = with_connected_components(spark.range(121).toDF("node"), edges_df)
    assert group_by_label(collect_tuples(components_df, "node", "component")) == {
        frozenset(r) for r in (range(100), range(100, 120), [120])
    }


def test_tiled_join_does_not_drop_or_duplicate_rows(spark):
    left_df = spark.range(40).selectExpr("id AS a", "IF(id < 30, 0, id) AS key")
    right_df = spark.range(35).selectExpr("id AS b", "IF(id < 25, 0, id) AS key")
    expected = [(a, b) for a in range(30) for b in range(25)] + [
        (n, n) for n in range(30, 35)
    ]
    assert (
        collect_tuples(tiled_join(left_df, right_df, ["key"], tile_rows=7), "a", "b")
        == expected
    )


def test_substring_join_matches_full_search_text_literally(frame):
    rng = random.Random(10)
    names = {
        "".join(rng.choices("ab %_é𝄞", k=rng.choice([1, 3, 9, 40]))) for _ in range(80)
    } | {"ab" * 300 + "c"}
    texts = {
        name[start : start + size]
        for name in names
        for start, size in [(0, 2), (2, 5), (1, 8), (7, 30)]
    }
    texts |= {"ab" * 200 + "c", "ab" * 200 + "d", "zzz", ""}
    joined_df = substring_join(
        frame({"text": "string"}, zip(texts)), frame({"name": "string"}, zip(names))
    )
    assert collect_tuples(joined_df) == sorted(
        (text, name) for text in texts for name in names if text and text in name
    )
