"""Exact spatial joins implemented as equi-joins on grid cells.

Inputs need a `point` column as built by `functions.geo.POINT`. Grids partition the unit sphere's bounding cube,
so cells have a uniform size and there are no discontinuities at the poles or the antimeridian.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from airshed.functions import geo
from airshed.plans.checkpoints import checkpoint
from airshed.plans.components import with_connected_components
from airshed.plans.frames import with_columns, project, union_by_name, aggregate_by
from airshed.plans.tiles import tiled_join

# Added to a search radius so that floating-point error never prunes a true match; about 6 mm.
_TOLERANCE = 1e-9

# The search tree divides each axis by four per level. Its finest cells are about a centimetre wide.
_TREE_DEPTH = 15
_TREE_WIDTH = 64

_AXES = tuple(geo.UNIT_VECTOR)


def nearest_join(
    probes: DataFrame, sites: DataFrame, probe_id: str, site_id: str
) -> DataFrame:
    """Join each probe to its nearest site and add `distance_km`. Ties are broken by the smallest `site_id`.

    The search descends a tree of progressively finer cells. At each level it prunes cells that cannot contain a
    site closer than the best found so far, so a probe visits only a few cells per level regardless of distance.
    """
    site_columns = list(dict.fromkeys([site_id, *sites.drop("point").columns]))
    site_points = checkpoint(
        aggregate_by(
            sites, ["point AS place"], site=f"min(struct({', '.join(site_columns)}))"
        )
    )
    top_level, sparse_level = _choose_tree_levels(site_points)
    leaf_level = max(top_level, sparse_level)

    # The top level is chosen to have at most `_TREE_WIDTH` cells.
    top_cells = project(
        _build_tree_cells(site_points, top_level),
        cells="collect_list(struct(cell, box, sample))",
    )
    candidates = _prune_candidate_cells(
        probes.repartition(probe_id).select("*", inline(top_cells.scalar())), probe_id
    )
    for level in range(top_level + 1, leaf_level + 1):
        children = candidates.withColumnRenamed("cell", "parent").join(
            _build_tree_cells(site_points, level), "parent"
        )
        cells_in_range = children.where(
            f"{geo.min_chord_to_box('point', 'box')} <= reach"
        ).drop("parent")
        candidates = _prune_candidate_cells(cells_in_range, probe_id)

    pairs = candidates.join(
        with_columns(site_points, cell=_tree_cell("place", leaf_level)), "cell"
    )
    nearest = aggregate_by(
        pairs.where(f"{geo.chord_distance('point', 'place')} <= reach"),
        probes.drop("point").columns,
        nearest=f"min(struct({geo.great_circle_km('point', 'place')} AS km, site))",
    )
    return nearest.selectExpr("*", "nearest.site.*", "nearest.km AS distance_km").drop(
        "nearest"
    )


def _tree_index(coordinate: str, level: int | str) -> str:
    return f"shiftright(bigint(({coordinate} + 1) / 2 * {4**_TREE_DEPTH - 1}), 2 * ({_TREE_DEPTH} - ({level})))"


def _tree_cell(point: str, level: int | str) -> str:
    return (
        "struct("
        + ", ".join(
            f"{_tree_index(f'{point}.{axis}', level)} AS {axis}" for axis in _AXES
        )
        + ")"
    )


def _build_tree_cells(points: DataFrame, level: int, /, **aggregates: str) -> DataFrame:
    """Return the non-empty cells at `level`, each with its points' bounding box, a sample point and `aggregates`."""
    cell_keys = [
        f"{_tree_cell('place', level - 1)} AS parent",
        f"{_tree_cell('place', level)} AS cell",
    ]
    return aggregate_by(
        points,
        cell_keys,
        box=geo.bounding_box("place"),
        sample="min(place)",
        **aggregates,
    )


def _choose_tree_levels(points: DataFrame) -> tuple[int, int]:
    """Return the last level with at most `_TREE_WIDTH` cells and the first with at most that many points per cell."""
    levels = with_columns(points, level=f"explode(sequence(0, {_TREE_DEPTH}))")
    cell_counts = aggregate_by(
        levels, ["level", _tree_cell("place", "level")], sites="count(*)"
    )
    top_level, sparse_level = aggregate_by(
        aggregate_by(cell_counts, ["level"], cells="count(*)", fullest="max(sites)"),
        top=f"coalesce(max(IF(cells <= {_TREE_WIDTH}, level, NULL)), {_TREE_DEPTH})",
        bottom=f"coalesce(min(IF(fullest <= {_TREE_WIDTH}, level, NULL)), {_TREE_DEPTH})",
    ).first()
    return top_level, sparse_level


def _prune_candidate_cells(candidates: DataFrame, probe_id: str) -> DataFrame:
    """Set `reach` to each probe's distance to its nearest sample point, and drop cells entirely beyond it."""
    upper_bound = f"min({geo.chord_distance('point', 'sample')}) OVER (PARTITION BY {probe_id}) + {_TOLERANCE}"
    return (
        with_columns(candidates, reach=upper_bound)
        .where(f"{geo.min_chord_to_box('point', 'box')} <= reach")
        .drop("box", "sample")
    )


def compute_tree_depth(rows: DataFrame) -> int:
    """Return the search tree depth needed for no cell to hold more than `_TREE_WIDTH` distinct points."""
    return _choose_tree_levels(project(rows, place="point").distinct())[1]


def sum_within_radius(
    probes: DataFrame, sources: DataFrame, radius_km: float, depth: int
) -> DataFrame:
    """For each probe `point` with sources within `radius_km`, sum those sources' columns other than `point`.

    Cells entirely inside the search circle contribute pre-aggregated totals, so only boundary cells are expanded.
    `depth` is the result of `compute_tree_depth` on the sources or any superset of them.
    """
    chord_radius = geo.chord_length(radius_km)
    sum_exprs = {column: f"sum({column})" for column in sources.drop("point").columns}
    source_points = aggregate_by(sources, ["point AS place"], **sum_exprs)

    # Start at the finest level whose cells are as wide as the search circle, so it overlaps at most eight cells.
    top_level = max(0, math.floor(-math.log(chord_radius + _TOLERANCE, 4)))
    frontier = probes.select("point").distinct()
    for axis in _AXES:
        low, high = (
            _tree_index(f"point.{axis} {sign} {chord_radius + _TOLERANCE}D", top_level)
            for sign in "-+"
        )
        frontier = with_columns(frontier, **{axis: f"explode(sequence({low}, {high}))"})
    frontier = project(frontier, "point", parent=f"struct({', '.join(_AXES)})")

    partial_sums = []
    for level in range(top_level + 1, depth + 1):
        cells = frontier.join(
            _build_tree_cells(source_points, level, **sum_exprs), "parent"
        )
        is_inside = (
            f"{geo.max_chord_to_box('point', 'box')} <= {chord_radius - _TOLERANCE}D"
        )
        partial_sums.append(cells.where(is_inside).select("point", *sum_exprs))
        boundary_cells = cells.where(
            f"NOT ({is_inside}) AND {geo.min_chord_to_box('point', 'box')} <= {chord_radius + _TOLERANCE}D"
        )
        frontier = project(boundary_cells, "point", parent="cell")

    pairs = frontier.join(
        with_columns(source_points, parent=_tree_cell("place", max(top_level, depth))),
        "parent",
    )
    partial_sums.append(
        pairs.where(f"{geo.great_circle_km('point', 'place')} <= {radius_km}").select(
            "point", *sum_exprs
        )
    )
    return aggregate_by(union_by_name(*partial_sums), ["point"], **sum_exprs)


def radius_join(left: DataFrame, right: DataFrame, radius_km: float) -> DataFrame:
    """Join each left row to the right rows at most `radius_km` away, keeping the left `point`.

    Cells are as wide as the search circle, so each left row is replicated to at most eight cells.
    """
    left, cell_exprs = _explode_to_overlapping_cells(left, radius_km)
    right = with_columns(right, **cell_exprs).withColumnRenamed("point", "_other")
    pairs = tiled_join(left, right, list(cell_exprs))
    return pairs.where(f"{geo.great_circle_km('point', '_other')} <= {radius_km}").drop(
        "_other", *cell_exprs
    )


def prefilter_by_radius(
    rows: DataFrame, centres: DataFrame, radius_km: float
) -> DataFrame:
    """Keep rows in grid cells near `centres`: all rows within `radius_km` of a centre, plus some false positives."""
    centre_cells, cell_exprs = _explode_to_overlapping_cells(centres, radius_km)
    return (
        with_columns(rows, **cell_exprs)
        .join(centre_cells.select(*cell_exprs).distinct(), list(cell_exprs), "semi")
        .drop(*cell_exprs)
    )


def _explode_to_overlapping_cells(
    rows: DataFrame, radius_km: float
) -> tuple[DataFrame, dict[str, str]]:
    """Explode each row to the cells its search circle overlaps. Also return the expressions for a point's own cell."""
    chord_radius = geo.chord_length(radius_km) + _TOLERANCE
    for axis in _AXES:
        low, high = (
            f"floor((point.{axis} {sign} {chord_radius}D) / {2 * chord_radius}D)"
            for sign in "-+"
        )
        rows = with_columns(rows, **{f"_{axis}": f"explode(sequence({low}, {high}))"})
    return rows, {
        f"_{axis}": f"floor(point.{axis} / {2 * chord_radius}D)" for axis in _AXES
    }


def with_clusters(rows: DataFrame, radius_km: float, step: str = "0") -> DataFrame:
    """Add a `component` label using single-linkage clustering.

    Two rows are linked if they are at most `radius_km` apart and the integer expression `step`, such as a day
    number, differs by at most one. Linked row pairs are never materialised. Cells are small enough that all rows in
    one are linked, so the graph has one node per cell and step, and a single link is enough to connect two nodes.
    """
    cell_size = (geo.chord_length(radius_km) - _TOLERANCE) / math.sqrt(len(_AXES))
    cell_expr = (
        "array("
        + ", ".join(f"floor(point.{axis} / {cell_size}D)" for axis in _AXES)
        + f", bigint({step}))"
    )
    with_nodes = checkpoint(with_columns(rows, node=cell_expr))
    return with_connected_components(
        with_nodes,
        _find_linked_cells(with_nodes.select("point", "node").distinct(), radius_km),
    ).drop("node")


def _find_boundary_points(points: DataFrame, radius_km: float) -> DataFrame:
    """Pair each point with every `other` cell whose points' bounding box is within the radius, at distance `gap`."""
    cells = aggregate_by(points, ["node AS other"], box=geo.bounding_box("point"))
    # A link spans less than two cell widths on each axis.
    max_offsets = {"x": 2, "y": 2, "z": 2, "step": 1}
    for index, (axis, max_offset) in enumerate(max_offsets.items()):
        cells = with_columns(
            cells,
            **{
                axis: f"explode(sequence(other[{index}] - {max_offset}, other[{index}] + {max_offset}))"
            },
        )
    neighbours = project(
        cells, "other", "box", node=f"array({', '.join(max_offsets)})"
    ).where("node != other")
    distances = project(
        points.join(neighbours, "node"),
        "point",
        "node",
        "other",
        gap=geo.min_chord_to_box("point", "box"),
    )
    return distances.where(f"gap <= {geo.chord_length(radius_km) + _TOLERANCE}D")


def _find_linked_cells(points: DataFrame, radius_km: float) -> DataFrame:
    """Return the cell pairs (`a`, `b`) where a point in one is within the radius of a point in the other.

    Checking each cell's closest point to the other cell is almost always enough, especially for dense cells.
    Boundary points are compared pairwise only when that check finds no link.
    """
    edge_keys = ["a", "b"]
    boundary_points = checkpoint(
        with_columns(
            _find_boundary_points(points, radius_km),
            a="least(node, other)",
            b="greatest(node, other)",
        )
    )
    is_linked = f"{geo.great_circle_km('in_a', 'in_b')} <= {radius_km}"
    nearest = aggregate_by(
        boundary_points,
        edge_keys,
        **{
            f"in_{endpoint}": f"min_by(point, IF(node = {endpoint}, gap, NULL))"
            for endpoint in edge_keys
        },
    )
    candidate_edges = checkpoint(project(nearest, *edge_keys, linked=is_linked))
    confirmed_edges = candidate_edges.where("linked").select(*edge_keys)
    if (unresolved_edges := candidate_edges.where("NOT linked")).isEmpty():
        return confirmed_edges
    candidate_points = boundary_points.join(unresolved_edges, edge_keys, "semi")
    join_sides = (
        project(
            candidate_points.where(f"node = {endpoint}"),
            f"point AS in_{endpoint}",
            *edge_keys,
        )
        for endpoint in edge_keys
    )
    return union_by_name(
        confirmed_edges,
        tiled_join(*join_sides, edge_keys)
        .where(is_linked)
        .select(*edge_keys)
        .distinct(),
    )
