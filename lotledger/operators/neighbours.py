"""Exact k-nearest-neighbour search in three dimensions, using grids that adapt to point density."""

from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.numbers import clamp
from lotledger.operators.ranking import top_per_key
from lotledger.operators.skew import LookupTable, lookup_join, salted_join
from lotledger.sources.scratch import materialize

AXES = ("x", "y", "z")

_BITS_PER_WORD = 21
_ROUNDING_TOLERANCE = 1e-12
_CELL_GROWTH_FACTOR = 4.0
_CELL_KEYS = ("group", "cell")
# Stop subdividing a cell once joining it needs at most this many comparisons per row (probes plus targets).
_COMPARISONS_PER_ROW = 32


def straight_distance(site: Column, other: Column) -> Column:
    """Return the Euclidean distance between two sites."""
    return F.sqrt(
        sum((site[axis] - other[axis]) * (site[axis] - other[axis]) for axis in AXES)
    )


def find_nearest_neighbours(
    probes: DataFrame,
    targets: DataFrame,
    id_col: str,
    count: int,
    extent: float,
    max_distance: float | None = None,
    distance_fn: Callable[[Column, Column], Column] = straight_distance,
) -> DataFrame:
    """Return the `count` nearest targets in each probe's group, excluding those with the probe's own ID.

    Both inputs need a `site` struct with a long `group` and `x`, `y` and `z` coordinates in
    [-`extent`, `extent`]. `distance_fn` must increase with the Euclidean distance and never be less than it.
    Only neighbours within `max_distance` are returned. The output adds `rank`, `distance` and a
    `neighbour` struct of the target's columns. Ties are broken by ascending `id_col`.

    Rows that share a site are first pruned to those that can affect the result. Each probe site then gets
    a search radius guaranteed to contain enough targets, and searches only grid cells of about that size.
    Dense cells that are searched by many distant sites are subdivided.
    """
    max_distance = 4 * extent if max_distance is None else max_distance
    num_candidates = count + 1
    eligible_targets = materialize(
        top_per_key(targets, ["site"], [id_col], num_candidates, "_rank").drop("_rank")
    )
    search_spheres = materialize(
        _compute_search_radii(
            probes.select("site").distinct(),
            eligible_targets,
            num_candidates,
            extent,
            max_distance,
        )
    )

    target_struct = F.struct(
        id_col, *(name for name in targets.columns if name not in (id_col, "site"))
    )
    pairs = _candidates(
        *_assign_grid_cells(search_spheres, eligible_targets, extent),
        num_candidates,
        extent,
    )
    matches = pairs.filter(
        straight_distance(F.col("centre"), F.col("site")) <= F.col("radius")
    ).select(
        F.col("centre").alias("site"),
        distance_fn(F.col("centre"), F.col("site")).alias("distance"),
        target_struct.alias("neighbour"),
    )
    nearest = top_per_key(
        matches.filter(F.col("distance") <= max_distance),
        ["site"],
        ["distance", f"neighbour.{id_col}"],
        num_candidates,
        "_rank",
    )
    neighbours_by_site = nearest.groupBy("site").agg(
        F.sort_array(F.collect_list(F.struct("distance", "neighbour"))).alias("_near")
    )

    without_self = F.filter(
        "_near", lambda candidate: candidate["neighbour"][id_col] != F.col(id_col)
    )
    ranked = salted_join(probes, neighbours_by_site, ["site"]).select(
        *probes.columns,
        F.posexplode(F.slice(without_self, 1, count)).alias("_index", "_near"),
    )
    return ranked.select(
        *probes.columns, (F.col("_index") + 1).alias("rank"), "_near.*"
    )


def _compute_search_radii(
    sites: DataFrame,
    targets: DataFrame,
    wanted: int,
    extent: float,
    max_distance: float,
) -> DataFrame:
    """Compute each site's search radius as the `wanted`-th smallest distance to nearby targets on a Z-order curve.

    Any subset of targets gives a valid upper bound, and Z-ordering only tightens it, so partition and
    batch boundaries do not affect correctness.
    """
    probes = sites.withColumn("is_probe", F.lit(True))
    points = probes.unionByName(targets.select("site", F.lit(False).alias("is_probe")))
    points = points.withColumn("curve", _z_order_key(F.col("site"), extent))
    z_ordered = (
        points.repartitionByRange("curve").sortWithinPartitions("curve").drop("curve")
    )

    def compute_radius_bounds(batches):
        offsets = np.arange(-2 * wanted, 2 * wanted)
        target_groups = np.zeros(1, np.int64)
        target_points = np.full((1, len(AXES)), np.inf)
        for batch in batches:
            site, is_probe = batch["site"], batch["is_probe"].to_numpy(
                zero_copy_only=False
            )
            groups = site.field("group").to_numpy()
            coordinates = np.column_stack(
                [site.field(axis).to_numpy() for axis in AXES]
            )
            overlap = min(len(target_groups), 2 * wanted)
            target_groups = np.concatenate(
                [target_groups[-overlap:], groups[~is_probe]]
            )
            target_points = np.concatenate(
                [target_points[-overlap:], coordinates[~is_probe]]
            )

            indices = (overlap + np.cumsum(~is_probe))[is_probe, None] + offsets
            clipped_indices = indices.clip(0, len(target_groups) - 1)
            distances = np.linalg.norm(
                target_points[clipped_indices] - coordinates[is_probe, None], axis=2
            )
            distances[
                (clipped_indices != indices)
                | (target_groups[clipped_indices] != groups[is_probe, None])
            ] = np.inf
            yield pa.record_batch(
                {
                    "centre": site.filter(is_probe),
                    "radius": np.sort(distances, axis=1)[:, wanted - 1],
                }
            )

    output_schema = sites.select(
        F.col("site").alias("centre"), F.lit(0.0).alias("radius")
    ).schema.toNullable()
    radius = F.least("radius", F.lit(max_distance)) + extent * _ROUNDING_TOLERANCE
    return z_ordered.mapInArrow(compute_radius_bounds, output_schema).withColumn(
        "radius", radius
    )


def _z_order_key(site: Column, extent: float) -> Column:
    """Build a sort key from the group and two words of coordinate bits, interleaved by parsing binary digits as octal."""
    quantized = [
        F.floor((site[axis] / extent + 1) * (2.0 ** (2 * _BITS_PER_WORD - 1) - 1))
        for axis in AXES
    ]
    words = []
    for shift in (_BITS_PER_WORD, 0):
        bit_strings = (
            F.bin(F.shiftright(coordinate, shift).bitwiseAND((1 << _BITS_PER_WORD) - 1))
            for coordinate in quantized
        )
        words.append(
            sum(
                F.shiftleft(F.conv(bits, 8, 10).cast("long"), axis_index)
                for axis_index, bits in enumerate(bit_strings)
            )
        )
    return F.struct(site["group"], *words)


def _assign_grid_cells(
    search_spheres: DataFrame, targets: DataFrame, extent: float
) -> tuple[DataFrame, DataFrame]:
    """Map search spheres and targets to grid cells. Each sphere uses the finest grid with cell size >= its radius."""
    site = F.col("site")
    centre = F.col("centre")
    radius = F.col("radius")

    def get_cell_index(coordinate: Column) -> Column:
        return F.floor((clamp(coordinate, -extent, extent) + extent) / F.col("side"))

    cell_size = F.pow(_CELL_GROWTH_FACTOR, F.ceil(F.log(_CELL_GROWTH_FACTOR, radius)))
    probe_cells = search_spheres.withColumns(
        {"group": centre["group"], "side": cell_size}
    )
    grids = probe_cells.select("group", "side").distinct()
    for axis in AXES:
        cell_range = F.sequence(
            get_cell_index(centre[axis] - radius), get_cell_index(centre[axis] + radius)
        )
        probe_cells = probe_cells.withColumn(axis, F.explode(cell_range))
    target_cells = lookup_join(
        targets.withColumn("group", site["group"]), grids, ["group"]
    )
    return (
        probe_cells.select(
            "centre", "radius", "group", F.xxhash64("side", *AXES).alias("cell")
        ),
        target_cells.withColumn(
            "cell", F.xxhash64("side", *(get_cell_index(site[axis]) for axis in AXES))
        ).drop("side"),
    )


def _candidates(
    visits: DataFrame, filed: DataFrame, wanted: int, extent: float
) -> DataFrame:
    """Join search spheres (`visits`) to targets (`filed`) by cell, subdividing cells that need too many comparisons."""

    def join_on_cell(search_spheres: DataFrame, targets: DataFrame) -> DataFrame:
        # Both sides have fanned out beyond the optimizer's size estimate, so neither is safe to broadcast.
        return salted_join(targets, search_spheres.hint("merge"), _CELL_KEYS)

    pairs = []
    num_probes = F.col("count").cast("double")
    num_targets = F.col("targets")
    limit = max(_COMPARISONS_PER_ROW, wanted)
    while True:
        hot_cells = visits.groupBy(*_CELL_KEYS).count().filter(num_probes > limit)
        cell_stats = _compute_bounding_boxes(
            lookup_join(filed, hot_cells, _CELL_KEYS), *_CELL_KEYS, "count"
        )
        oversized_cells = materialize(
            cell_stats.filter(
                num_probes * num_targets > limit * (num_probes + num_targets)
            ).select(*_CELL_KEYS, "low", "high")
        )
        if oversized_cells.isEmpty():
            return reduce(DataFrame.unionByName, pairs, join_on_cell(visits, filed))
        lookup = LookupTable.measure(oversized_cells)
        pairs.append(
            join_on_cell(
                lookup.join(visits, _CELL_KEYS, "left_anti"),
                lookup.join(filed, _CELL_KEYS, "left_anti"),
            )
        )
        to_subdivide = lookup.join(visits, _CELL_KEYS, "left_semi"), lookup.join(
            filed, _CELL_KEYS
        )
        visits, filed = _subdivide_cells(*to_subdivide, wanted, extent)


def _compute_bounding_boxes(filed: DataFrame, *keys: str) -> DataFrame:
    """Return each cell's target count and the `low` and `high` corners of its targets' minimum bounding box."""
    low, high = (
        F.struct(*(agg_fn(F.col("site")[axis]).alias(axis) for axis in AXES))
        for agg_fn in (F.min, F.max)
    )
    return filed.groupBy(*keys).agg(
        F.count("*").alias("targets"), low.alias("low"), high.alias("high")
    )


def _subdivide_cells(
    visits: DataFrame, filed: DataFrame, wanted: int, extent: float
) -> tuple[DataFrame, DataFrame]:
    """Split each cell's bounding box into subcells and, per probe, prune those that cannot contain a nearest target.

    Every face of a minimum bounding box touches a target, so each subcell has a target no farther away than the far
    corner of a near face (MINMAXDIST). The `wanted`-th smallest of these upper bounds tightens the search radius.
    """
    site, centre, low, high = map(F.col, ("site", "centre", "low", "high"))
    longest_side = F.greatest(*(high[axis] - low[axis] for axis in AXES))
    subcell_indices = (
        F.least(
            F.floor((site[axis] - low[axis]) / longest_side * _CELL_GROWTH_FACTOR),
            F.lit(_CELL_GROWTH_FACTOR - 1),
        )
        for axis in AXES
    )
    target_subcells = materialize(
        filed.withColumn("part", F.xxhash64("cell", *subcell_indices)).drop(
            "low", "high"
        )
    )

    face_distances = {
        axis: (F.abs(centre[axis] - low[axis]), F.abs(centre[axis] - high[axis]))
        for axis in AXES
    }
    corner_distances_sq = (
        sum(
            (F.least if axis == face_axis else F.greatest)(*face_distances[axis]) ** 2
            for axis in AXES
        )
        for face_axis in AXES
    )
    min_distance_sq = sum(
        F.greatest(low[axis] - centre[axis], centre[axis] - high[axis], F.lit(0.0)) ** 2
        for axis in AXES
    )
    within_radius = F.sqrt(min_distance_sq) <= F.col("radius")
    probe_subcells = salted_join(
        visits,
        _compute_bounding_boxes(target_subcells, *_CELL_KEYS, "part"),
        _CELL_KEYS,
    ).filter(within_radius)

    probe_window = Window.partitionBy("centre").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    radius = F.least(
        "radius",
        F.nth_value("sure", wanted).over(probe_window.orderBy("sure"))
        + extent * _ROUNDING_TOLERANCE,
    )
    pruned = (
        probe_subcells.withColumn("sure", F.sqrt(F.least(*corner_distances_sq)))
        .withColumn("radius", radius)
        .filter(within_radius)
    )
    return (
        materialize(
            pruned.select("centre", "radius", "group", F.col("part").alias("cell"))
        ),
        target_subcells.withColumn("cell", F.col("part")).drop("part"),
    )
