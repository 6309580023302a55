"""Nearest-neighbor and radius joins on the sphere, implemented as equi-joins on a hierarchical grid.

Sites are projected onto the unit sphere and bucketed into cubic cells. Each level subdivides its parent
cells into 8 x 8 x 8. A cell stores the bounding box of its sites and one representative site. A search
descends the levels and prunes cells by bounding box, so each point is compared with only a few
candidate sites, whether it is in a dense city or a thousand kilometres from the nearest site.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from latewatch.functions.geo import (
    chord_to_km,
    great_circle_km,
    km_to_chord,
    unit_vector,
)
from latewatch.functions.numbers import constant_array
from latewatch.operators.joins import join_lookup
from latewatch.session import run_concurrently, is_broadcastable
from latewatch.sources.scratch import materialize

AXES = "xyz"
BITS_PER_LEVEL = 3

# Cells are about 1,600 km wide on the first level and 6 m on the last.
LEVELS = 7
BITS_PER_AXIS = BITS_PER_LEVEL * LEVELS
STEPS = 1 << BITS_PER_AXIS

# The grid is refined until no cell contains more sites than this, or the last level is reached.
CELL_SITES = 128

# Floating-point tolerance used when pruning cells: about 6 mm.
DISTANCE_EPSILON = 1e-9

# Key columns of a query point. Rows stay partitioned by `point`, a hash of `lat` and `lng`.
POINT_COLUMNS = ("point", "lat", "lng")

# Key of the finest-level cell: the quantized x, y and z coordinates packed into one integer.
_GRID_KEY_EXPR = " + ".join(
    f"shiftleft(least(floor(({axis} + 1) / 2 * {STEPS}), {STEPS - 1}), {BITS_PER_AXIS * index})"
    for index, axis in enumerate(AXES)
)


def _euclidean_distance_expr(delta: str) -> str:
    """Build a SQL expression for Euclidean (chord) distance from a template for the per-axis difference."""
    return (
        "sqrt("
        + " + ".join(f"{delta} * {delta}".format(axis=axis) for axis in AXES)
        + ")"
    )


# Distance from a point to a site, and its minimum and maximum distance to a cell's bounding box.
_SITE_DISTANCE_EXPR = _euclidean_distance_expr("({axis} - site_{axis})")
_MIN_DISTANCE_EXPR = _euclidean_distance_expr(
    "least({axis} - min_{axis}, max_{axis} - {axis}, 0)"
)
_MAX_DISTANCE_EXPR = _euclidean_distance_expr(
    "greatest({axis} - min_{axis}, max_{axis} - {axis})"
)

# Whether a point's search radius (`reach`, a chord length) fully contains a cell, or intersects it.
_CELL_CONTAINED_EXPR = f"{_MAX_DISTANCE_EXPR} < reach - {DISTANCE_EPSILON}"
_CELL_INTERSECTS_EXPR = f"{_MIN_DISTANCE_EXPR} <= reach + {DISTANCE_EPSILON}"


@dataclass(frozen=True)
class Tolerance:
    """Error bound for approximate search: a match is within `factor` times the nearest distance, plus `extra_km`."""

    factor: float = 1.0
    extra_km: float = 0.0


EXACT = Tolerance()


@dataclass(frozen=True)
class SiteGrid:
    """Spatial index of sites, with cells from the coarsest level to the finest one required.

    Sites and query points must have finite `lat` and `lng` columns, with one row per coordinate pair.
    """

    sites: DataFrame
    levels: dict[int, DataFrame]
    top_cells: list[int]

    @classmethod
    def build(cls, sites: DataFrame, weight: str) -> SiteGrid:
        """Build the index. `weight` is the SQL expression for each site's contribution to counts."""
        indexed_sites = sites.withColumns(unit_vector("lat", "lng")).selectExpr(
            f"struct({', '.join(sites.columns)}) AS site",
            f"{weight} AS weight",
            f"{_GRID_KEY_EXPR} AS address",
            *[f"{name} AS site_{name}" for name in ("lat", "lng", *AXES)],
        )
        indexed_sites = materialize(indexed_sites, "grid-sites")
        levels, top_cells = _plan_grid_levels(indexed_sites)
        level_cells = run_concurrently(
            sites.sparkSession,
            *[partial(_cells, indexed_sites, level) for level in levels],
        )
        sites_with_cell = indexed_sites.selectExpr(
            "*", f"{_cell_id_expr(levels[-1])} AS cell"
        )
        return cls(
            sites_with_cell, dict(zip(levels, level_cells, strict=True)), top_cells
        )

    def nearest(self, points: DataFrame, tolerance: Tolerance = EXACT) -> DataFrame:
        """Return each point's nearest `site`, as a struct, and the `distance_km` to it.

        Ties are broken by the sort order of the site's columns. The result is empty if there are no sites.
        """
        point_window = Window.partitionBy(*POINT_COLUMNS)
        # The nearest representative site sets the upper `bound`. Prune other cells that cannot improve on it.
        prune_threshold = F.col("bound")
        if tolerance != EXACT:
            prune_threshold = km_to_chord(
                (chord_to_km(prune_threshold) - tolerance.extra_km) / tolerance.factor
            )
        is_candidate = (F.col("least") <= prune_threshold + DISTANCE_EPSILON) | F.expr(
            "example = bound"
        )

        frontier = self._enter(points).withColumn("bound", F.lit(math.inf))
        for cells in self.levels.values():
            frontier = (
                _expand_frontier(frontier, cells)
                .withColumns(
                    {
                        "least": F.expr(_MIN_DISTANCE_EXPR),
                        "example": F.expr(_SITE_DISTANCE_EXPR),
                    }
                )
                .filter(f"least <= bound + {DISTANCE_EPSILON}")
                .selectExpr(*POINT_COLUMNS, *AXES, "child AS cell", "least", "example")
                .withColumn("bound", F.min("example").over(point_window))
                .filter(is_candidate)
            )
        candidates = _expand_frontier(frontier, self.sites).filter(
            f"{_SITE_DISTANCE_EXPR} <= bound + {DISTANCE_EPSILON}"
        )
        nearest_site = F.min(F.struct(_site_distance_km().alias("distance_km"), "site"))
        return (
            candidates.groupBy(*POINT_COLUMNS)
            .agg(nearest_site.alias("best"))
            .select("lat", "lng", "best.*")
        )

    def count_within(self, points: DataFrame, radii_km: Sequence[float]) -> DataFrame:
        """Return a `within` array for each point, with the total site weight inside each radius.

        A fully contained cell contributes its pre-aggregated weight and is carried forward with a null `cell`.
        Only boundary cells are expanded. Points with no site inside any radius are omitted.
        """
        frontier = self._enter(points).withColumn(
            "radius", F.explode(F.lit(sorted(set(map(float, radii_km)))))
        )
        frontier = frontier.withColumns(
            {"reach": km_to_chord(F.col("radius")), "lump": F.lit(None).cast("long")}
        )
        for cells in self.levels.values():
            expanded = _expand_frontier(frontier, cells, "left").filter(
                f"cell IS NULL OR {_CELL_INTERSECTS_EXPR}"
            )
            frontier = expanded.selectExpr(
                *POINT_COLUMNS,
                *AXES,
                "radius",
                "reach",
                f"if({_CELL_CONTAINED_EXPR}, weight, lump) AS lump",
                f"if({_CELL_CONTAINED_EXPR}, null, child) AS cell",
            )
        matches = _expand_frontier(frontier, self.sites, "left").filter(
            F.col("cell").isNull() | _is_site_within_radius()
        )
        totals = [
            F.expr(f"sum(if(radius = {float(km)}D, coalesce(lump, weight), 0))")
            for km in radii_km
        ]
        return (
            matches.groupBy(*POINT_COLUMNS)
            .agg(F.array(*totals).alias("within"))
            .drop("point")
        )

    def links_within(self, radius_km: float, site_id: str) -> DataFrame:
        """Return edges between site ids that yield the same connected components as all pairs within the radius.

        If a cell is fully inside a site's radius, that site and the cell's sites each get a single edge to
        the cell's minimum site id. Only sites in boundary cells are linked pairwise.
        """
        vertices = self.sites.selectExpr(
            f"site.{site_id} AS id", "site_lat AS lat", "site_lng AS lng", "address"
        )
        radius_columns = {
            "radius": F.lit(float(radius_km)),
            "reach": km_to_chord(F.lit(float(radius_km))),
        }
        frontier = self._enter(vertices).withColumns(radius_columns)
        edges = []
        for level, cells in self.levels.items():
            intersecting = _expand_frontier(frontier, cells).filter(
                _CELL_INTERSECTS_EXPR
            )
            intersecting = intersecting.selectExpr(
                *POINT_COLUMNS,
                *AXES,
                *radius_columns,
                "child AS cell",
                f"{_CELL_CONTAINED_EXPR} AS inside",
            )
            intersecting = materialize(intersecting, "grid-frontier")
            frontier = intersecting.filter("NOT inside")
            contained = intersecting.filter("inside").select("lat", "lng", "cell")
            members = vertices.withColumn("cell", F.expr(_cell_id_expr(level))).join(
                contained.select("cell").distinct(), "cell"
            )
            min_ids = materialize(
                members.groupBy("cell").agg(F.min("id").alias("other")), "cell-firsts"
            )
            joined = join_lookup(
                contained.union(members.select(contained.columns)),
                min_ids,
                ["cell"],
                spread_by="lat",
            )
            edges.append(joined.drop("cell"))
        edges.append(
            _expand_frontier(frontier, self.sites)
            .filter(_is_site_within_radius())
            .select("lat", "lng", f"site.{site_id}")
        )
        return (
            reduce(DataFrame.union, edges)
            .join(vertices, ["lat", "lng"])
            .select("id", "other")
        )

    def _enter(self, points: DataFrame) -> DataFrame:
        """Build the initial frontier by pairing each point with every non-empty first-level cell (at most 512).

        Points are small but expensive to process, so they are repartitioned across all cores regardless of size.
        """
        keyed_points = points.selectExpr("hash(lat, lng) AS point", "lat", "lng")
        keyed_points = keyed_points.repartition(
            points.sparkSession.sparkContext.defaultParallelism, "point"
        )
        cells = F.explode(constant_array(self.top_cells, "bigint"))
        return keyed_points.withColumns(unit_vector("lat", "lng")).withColumn(
            "cell", cells
        )


def _cell_id_expr(level: int) -> str:
    """Build a SQL expression for the cell id at a level by masking out the low bits of each axis in `address`."""
    axis_mask = STEPS - (STEPS >> (BITS_PER_LEVEL * level))
    return f"address & {sum(axis_mask << (BITS_PER_AXIS * index) for index in range(len(AXES)))}"


def _plan_grid_levels(placed: DataFrame) -> tuple[range, list[int]]:
    """Return the levels to search, down to the depth the densest area requires, and the first-level cell ids.

    The first level is skipped if the second has so few cells that pruning would not be worth the cost.
    """
    stack_args = ", ".join(
        f"{level}, {_cell_id_expr(level)}" for level in range(1, LEVELS + 1)
    )
    occupancy = (
        placed.selectExpr(f"stack({LEVELS}, {stack_args}) AS (level, cell)")
        .groupBy("level", "cell")
        .count()
    )
    last_dense_level, second_level_cell_count, top_cells = occupancy.selectExpr(
        f"max(level) FILTER (WHERE count > {CELL_SITES})",
        "count_if(level = 2)",
        "collect_list(cell) FILTER (WHERE level = 1)",
    ).first()
    last_level = min((last_dense_level or 0) + 1, LEVELS)
    first_level = min(2, last_level) if second_level_cell_count <= CELL_SITES else 1
    return range(first_level, last_level + 1), sorted(top_cells)


def _cells(placed: DataFrame, level: int) -> DataFrame:
    """Aggregate sites into the cells of a level, keyed by parent id (`cell`) and their own id (`child`)."""
    bounding_box = [
        F.expr(f"{agg}(site_{axis}) AS {agg}_{axis}")
        for agg in ("min", "max")
        for axis in AXES
    ]
    # All levels use the same ordering, so a cell's representative also represents one of its children.
    representative = [
        F.expr(f"min_by(site_{axis}, xxhash64(site_lat, site_lng)) AS site_{axis}")
        for axis in AXES
    ]
    keyed_sites = placed.selectExpr(
        "*",
        f"{_cell_id_expr(max(level - 1, 1))} AS cell",
        f"{_cell_id_expr(level)} AS child",
    )
    cells = keyed_sites.groupBy("cell", "child").agg(
        F.sum("weight").alias("weight"), *bounding_box, *representative
    )
    return cells if is_broadcastable(cells) else materialize(cells, "grid-cells")


def _expand_frontier(
    frontier: DataFrame, children: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each point's candidate cells to their child cells or sites."""
    if is_broadcastable(children):
        return frontier.join(F.broadcast(children), "cell", how)
    return join_lookup(
        materialize(frontier, "grid-frontier"),
        children,
        ["cell"],
        spread_by="point",
        how=how,
    )


def _is_site_within_radius() -> Column:
    """Check whether a site is within `radius`, using the slower great-circle distance only at the boundary."""
    excess = F.expr(f"{_SITE_DISTANCE_EXPR} - reach")
    return F.when(F.abs(excess) > DISTANCE_EPSILON, excess < 0).otherwise(
        _site_distance_km() <= F.col("radius")
    )


def _site_distance_km() -> Column:
    return great_circle_km("lat", "lng", "site_lat", "site_lng")
