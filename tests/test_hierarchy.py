from random import Random

import pytest

from plantroom.operators.hierarchy import Hierarchy
from plantroom.scratch import materialize
from tests.rows import asset, make_registry, collect_rows, collect_values


@pytest.fixture(scope="module")
def plant(spark):
    south_location = {"site_id": "SITE_S", "building_id": "BLDG_2"}
    return Hierarchy(
        make_registry(
            spark,
            asset("chiller"),
            asset("east air", "chiller"),
            asset("west air", "chiller"),
            asset("pump"),
            asset("meter", "pump"),
            asset("boiler", **south_location),
            asset("radiator", "boiler", **south_location),
            asset("spare", "scrapped", **south_location),
            asset("fan", site_id=None, building_id=None),
            asset("generator"),
        )
    )


def test_queries_by_site_or_asset_id(plant):
    assert collect_values(plant.under_site("SITE_S"), "asset_id") == [
        "boiler",
        "radiator",
        "spare",
    ]
    assert collect_rows(
        plant.parent_and_children("east air"), "relation", "related_id"
    ) == [("parent", "chiller")]
    assert collect_values(plant.downstream("chiller"), "asset_id") == [
        "east air",
        "west air",
    ]
    assert plant.downstream("scrapped").isEmpty()


def test_downstream_accepts_dataframe_of_assets(spark, plant):
    selection = make_registry(
        spark, asset("pump"), asset("boiler"), asset("unheard of")
    )
    assert collect_rows(plant.downstream(selection), "source_id", "asset_id") == [
        ("boiler", "radiator"),
        ("pump", "meter"),
    ]


def test_orphans_have_no_location_and_disconnected_assets_have_no_edges(plant):
    assert collect_values(plant.orphans(), "asset_id") == ["fan"]
    assert collect_values(plant.disconnected(), "asset_id") == ["generator", "spare"]


@pytest.fixture(scope="module")
def parents():
    """Map shuffled asset IDs to parents, forming a 130-level chain, cycles of various lengths with tails, and a random graph."""
    rng = Random(3)
    parent_indices = [None, *range(129)]
    for length in (1, 2, 3, 8, 37):
        cycle_start = len(parent_indices)
        parent_indices += [cycle_start + (step + 1) % length for step in range(length)]
        parent_indices += range(len(parent_indices) - 1, len(parent_indices) + 8)
    parent_indices += [rng.randrange(len(parent_indices) + 150) for _ in range(150)]
    nodes = [f"n{number}" for number in rng.sample(range(1000), len(parent_indices))]
    return {
        node: None if index is None else nodes[index]
        for node, index in zip(nodes, parent_indices)
    }


@pytest.fixture(scope="module")
def tangle(spark, parents):
    return Hierarchy(
        materialize(
            make_registry(
                spark, *(asset(node, parent) for node, parent in parents.items())
            )
        )
    )


@pytest.fixture(scope="module")
def trails(parents):
    """Map each asset to a list of itself and its ancestors, built by naive parent traversal."""
    ancestor_paths = {node: [node] for node in parents}
    for path in ancestor_paths.values():
        while parents[path[-1]] not in (None, *path):
            path.append(parents[path[-1]])
    return ancestor_paths


def test_downstream_and_upstream_match_naive_traversal(tangle, trails):
    expected = sorted(
        (source, node, depth)
        for node in trails
        for depth, source in enumerate(trails[node])
        if depth
    )
    assert (
        collect_rows(tangle.downstream(), "source_id", "asset_id", "depth") == expected
    )
    assert collect_rows(tangle.upstream(), "source_id", "asset_id", "depth") == expected


def test_downstream_counts_match_naive_traversal(tangle, trails):
    expected = {
        node: sum(node in path[1:] for path in trails.values()) for node in trails
    }
    assert (
        dict(collect_rows(tangle.diagnostics(), "asset_id", "downstream_count"))
        == expected
    )


def test_cycles_and_paths_match_naive_traversal(tangle, parents, trails):
    cycles = [
        (node, min(path), len(path))
        for node, path in trails.items()
        if parents[path[-1]] == node
    ]
    paths = {
        node: None if parents[path[-1]] else ">".join(path[::-1])
        for node, path in trails.items()
    }
    assert collect_rows(tangle.cycles()) == sorted(cycles)
    assert dict(collect_rows(tangle.paths(), "asset_id", "path")) == paths


def test_systems_are_connected_components(tangle, trails):
    systems = {
        node: [other for other in trails if trails[node][-1] in trails[other]]
        for node in trails
    }
    assert collect_rows(tangle.systems()) == sorted(
        (node, min(system), len(system), 1) for node, system in systems.items()
    )
