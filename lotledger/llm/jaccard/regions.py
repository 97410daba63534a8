"""Distributed similarity join that iteratively partitions regions by pivot until each fits in a single task."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.jaccard.shingles import SimilarityConfig
from lotledger.llm.jaccard.voronoi import (
    Sets,
    find_all_edges,
    label_components,
    merge,
    assign_voronoi_cells,
)
from lotledger.operators.skew import LookupTable
from lotledger.sources.scratch import materialize

# Fixed cost per set, measured in shingles. This also caps the number of tiny sets in a task.
_SET_OVERHEAD = 256
# Another pass is only worthwhile if the cells contain at most this fraction of the unresolved pairs.
_MAX_SPLIT_RATIO = 0.7


def join_regions(
    members: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    every_link: bool = False,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the matching pairs within the regions.

    `members` has `region`, `node` and `size`; `sets` has each node's `shingles`. By default there is about one edge
    per membership. With `every_link`, the edges are the matching pairs themselves, each returned at least once.
    """
    edges, ready_regions = [], []
    while True:
        members = materialize(members)
        task_counts = members.groupBy("region").agg(
            _required_task_count(similarity).alias("parts"), F.count("*").alias("count")
        )
        task_counts = LookupTable.measure(
            materialize(task_counts.filter(F.col("count") > 1).drop("count"))
        )
        members = task_counts.join(members, ["region"])
        ready_regions.append(
            members.filter(F.col("parts") == 1).select("region", "node")
        )
        if task_counts.rows.filter(F.col("parts") > 1).isEmpty():
            break
        assignments = materialize(
            _assign_cells(
                members.filter(F.col("parts") > 1), sets, similarity, every_link
            )
        )
        edges.append(
            assignments.select(
                F.col("node").alias("a"), F.explode("anchors").alias("b")
            )
        )
        members, tiles = _divide(assignments.filter(F.size("cells") > 0), similarity)
        ready_regions.append(tiles)

    def join_region(region: pa.Table) -> pa.Table:
        region = region.sort_by("node")
        nodes = region["node"].to_numpy()
        region_sets = Sets.of(region["shingles"])
        a, b = (
            nodes[find_all_edges(region_sets, similarity)]
            if every_link
            else (nodes[label_components(region_sets, similarity)], nodes)
        )
        return pa.table({"a": a[a != b], "b": b[a != b]})

    regions = LookupTable.measure(
        materialize(reduce(DataFrame.unionByName, ready_regions))
    )
    region_edges = (
        _with_shingles(regions, sets)
        .groupBy("region")
        .applyInArrow(join_region, "a long, b long")
    )
    return reduce(DataFrame.unionByName, edges, region_edges)


def _with_shingles(members: LookupTable, sets: DataFrame) -> DataFrame:
    return sets.join(
        F.broadcast(members.rows) if members.is_small else members.rows, "node"
    )


def _required_task_count(
    similarity: SimilarityConfig, condition: Column | None = None, share: float = 1.0
) -> Column:
    """Return the number of partitions a group needs for each to use at most `share` of a task's capacity."""
    load = F.col("size") + _SET_OVERHEAD
    filtered_load = load if condition is None else F.when(condition, load).otherwise(0)
    return F.ceil(F.sum(filtered_load) / (share * similarity.region_shingles))


def _assign_cells(
    members: DataFrame, sets: DataFrame, similarity: SimilarityConfig, every_link: bool
) -> DataFrame:
    """Assign members of oversized regions to Voronoi cells by comparing each partition with the region's pivots.

    Adds `cells` (empty for pivots, which need no further comparisons), `anchors` (one pivot from each component the
    member matches) and `in_core` (whether it matches the largest component of pivots). With `every_link`, pivots
    are not merged into components and there is no core.
    """
    pivot_rank = F.row_number().over(
        Window.partitionBy("region").orderBy(F.xxhash64("region", "node"), "node")
    )
    pivots = members.withColumn("turn", pivot_rank).filter(
        F.col("turn") <= similarity.pivots
    )
    pivots = pivots.withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    partitioned_members = members.withColumn(
        "part", F.pmod(F.xxhash64("node"), "parts")
    )
    partitions = LookupTable.measure(
        materialize(pivots.unionByName(partitioned_members, allowMissingColumns=True))
    )

    def assign_partition_cells(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("turn")
        num_pivots = partition.num_rows - partition["turn"].null_count
        nodes = partition["node"].to_numpy()
        partition_sets = Sets.of(partition["shingles"])
        distances, matches = map(
            np.array,
            zip(
                *(
                    partition_sets.compare(pivot, similarity.percent)
                    for pivot in range(num_pivots)
                )
            ),
        )
        labels = np.arange(num_pivots)
        for is_match in () if every_link else matches[:, :num_pivots]:
            merge(labels, is_match)
        cells = assign_voronoi_cells(distances, similarity.radius) & ~np.isin(
            nodes, nodes[:num_pivots]
        )
        new_columns = {
            "cells": pa.array(map(np.flatnonzero, cells.T), pa.list_(pa.int64())),
            "anchors": pa.array(
                [nodes[list(set(labels[is_match]))] for is_match in matches.T],
                pa.list_(pa.int64()),
            ),
            "in_core": matches[labels == np.bincount(labels).argmax()].any(axis=0)
            & (not every_link),
        }
        return pa.table(
            {name: partition[name] for name in ("region", "node", "size")} | new_columns
        ).slice(num_pivots)

    schema = "region long, node long, size int, cells array<long>, anchors array<long>, in_core boolean"
    return (
        _with_shingles(partitions, sets)
        .groupBy("region", "part")
        .applyInArrow(assign_partition_cells, schema)
    )


def _divide(
    placed: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return cell memberships for the next pass, and tiles (block pairs) for regions that cells cannot split.

    In a dense cluster the cells overlap almost completely. Its core is already connected, so tiles only pair
    non-core blocks with each other and with core blocks. A region with only core sets needs no further work.
    """
    outside_core = ~F.col("in_core")
    cell_members = placed.select(
        "region", F.explode("cells").alias("cell"), "node", "size"
    )
    cell_sizes = cell_members.groupBy("region", "cell").agg(
        F.count("*").cast("double").alias("count")
    )
    cell_pairs = cell_sizes.groupBy("region").agg(
        F.sum(F.col("count") ** 2).alias("cell_pairs")
    )
    region_stats = placed.groupBy("region").agg(
        (
            F.count_if(outside_core).cast("double")
            * (F.count("*") + F.count_if("in_core"))
        ).alias("open_pairs"),
        F.least(
            _required_task_count(similarity, outside_core, 0.5),
            F.count_if(outside_core),
        ).alias("outer_blocks"),
        F.least(
            _required_task_count(similarity, ~outside_core, 0.5),
            F.count_if(~outside_core),
        ).alias("core_blocks"),
    )
    split_plans = LookupTable.measure(
        materialize(region_stats.join(cell_pairs, "region"))
    )
    should_split = F.col("cell_pairs") <= _MAX_SPLIT_RATIO * F.col("open_pairs")
    cells = split_plans.join(cell_members, ["region"]).filter(should_split)

    member_hash = F.xxhash64("node", "region")
    outer_blocks = F.col("outer_blocks")
    core_blocks = F.col("core_blocks")
    block_pairs = (
        split_plans.join(placed, ["region"])
        .filter(~should_split & (outer_blocks > 0))
        .select(
            "region",
            "node",
            F.when(outside_core, F.pmod(member_hash, outer_blocks))
            .otherwise(outer_blocks + F.pmod(member_hash, core_blocks))
            .alias("own"),
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(outside_core, outer_blocks + core_blocks).otherwise(
                        outer_blocks
                    )
                    - 1,
                )
            ).alias("other"),
        )
    )
    tile_id = F.xxhash64("region", F.least("own", "other"), F.greatest("own", "other"))
    return (
        cells.select(F.xxhash64("region", "cell").alias("region"), "node", "size"),
        block_pairs.select(tile_id.alias("region"), "node"),
    )
