import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lotledger.llm import queries
from lotledger.llm.jaccard import regions
from lotledger.llm.jaccard.join import (
    drop_near_duplicates,
    find_similar_groups,
    find_similar_pairs,
)
from lotledger.llm.jaccard.shingles import SimilarityConfig
from lotledger.llm.jaccard.voronoi import (
    Sets,
    find_all_edges,
    label_components,
    assign_voronoi_cells,
)
from tests.llm.support import assert_matches_reference_sql, make_corpus_df, make_text
from tests.support import collect_sorted_tuples


def links(sets, percent=75):
    pairs = combinations(range(len(sets)), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


def brute_force_clusters(sets, percent=75):
    labels = list(range(len(sets)))
    for a, b in links(sets, percent):
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low != high
            else labels
        )
    return labels


def make_mutated_sets(seed, count, size=16):
    """Generate sets by mutating earlier ones, producing chains, dense clusters and pairs just below the threshold."""
    rng = random.Random(seed)
    sets = [set(range(size))]
    while len(sets) < count:
        parent = sorted(rng.choice(sets[-rng.choice([1, 3, count]) :]))
        inherited = rng.sample(
            parent, min(len(parent), size - rng.choice([0, 1, 2, 3, 8]))
        )
        sets.append(
            {
                *inherited,
                *rng.sample(range(6 * size), size - len(inherited) + rng.randint(0, 1)),
            }
        )
    return sets


def pack_sets(sets):
    return Sets.of(pa.chunked_array([[sorted(items) for items in sets]]))


@pytest.mark.parametrize("percent", [40, 75, 90])
@pytest.mark.parametrize("seed", range(8))
def test_voronoi_partitioning_preserves_edges_and_matches_brute_force(seed, percent):
    sets = make_mutated_sets(seed, 150)
    config = SimilarityConfig(percent=percent, pivots=1 + seed)
    distances = np.array(
        [pack_sets(sets).compare(pivot, percent)[0] for pivot in range(0, 150, 20)]
    )
    cells = assign_voronoi_cells(distances, config.radius)
    assert all((cells[:, a] & cells[:, b]).any() for a, b in links(sets, percent))
    assert label_components(pack_sets(sets), config).tolist() == brute_force_clusters(
        sets, percent
    )
    edges = {
        (min(pair), max(pair))
        for pair in find_all_edges(pack_sets(sets), config).T
        if pair[0] != pair[1]
    }
    assert edges == set(links(sets, percent))


def test_near_duplicate_cluster_needs_only_one_pivot(monkeypatch):
    calls, original_compare = [], Sets.compare
    monkeypatch.setattr(
        Sets, "compare", lambda *args: calls.append(1) or original_compare(*args)
    )
    assert not label_components(
        pack_sets([{*range(20), 100 + n} for n in range(2000)]), SimilarityConfig()
    ).any()
    assert len(calls) == 1


def test_large_regions_are_partitioned_into_cells_and_tiles(
    spark, monkeypatch, written_plans
):
    dense_clusters = [
        {*range(1000 * (1 + n % 4), 1000 * (1 + n % 4) + 20), 9000 + n}
        for n in range(120)
    ]
    loose_cluster = [
        {*range(20), *range(100 * n, 100 * n + 1 + n % 5)} for n in range(1, 120)
    ]
    sets = (
        dense_clusters
        + loose_cluster
        + [{item + 50_000 for item in items} for items in make_mutated_sets(0, 90)]
    )
    shingles_df = spark.createDataFrame(
        enumerate(map(sorted, sets)), "node long, shingles array<long>"
    )
    region = (
        F.when(F.col("node") < 120, 0)
        .when(F.col("node") < 239, 1)
        .otherwise(2)
        .cast("long")
    )

    splits, original_divide = [], regions._divide
    monkeypatch.setattr(
        regions,
        "_divide",
        lambda *args: splits.append(original_divide(*args)) or splits[-1],
    )
    members_df = shingles_df.select(
        region.alias("region"), "node", F.size("shingles").alias("size")
    )
    edges = regions.join_regions(
        members_df, shingles_df, SimilarityConfig(pivots=6, region_shingles=20_000)
    ).collect()

    labels = list(range(len(sets)))
    for a, b in edges:
        labels = [
            min(labels[a], labels[b]) if label in (labels[a], labels[b]) else label
            for label in labels
        ]
    assert labels == brute_force_clusters(sets)
    assert not any(df.isEmpty() for df in splits[0])
    assert not re.search("Cartesian|NestedLoop", "".join(written_plans))


def test_prefiltering_preserves_edges_at_threshold(spark):
    sets = [
        {item + 1000 * size for item in items}
        for size in (9, 12, 40)
        for items in make_mutated_sets(size, 80, size)
    ]
    for size in range(1, 40):
        base_items = range(100_000 * size, 100_000 * size + 4 * size)
        sets += [
            set(base_items),
            set(base_items[size:]),
            set(base_items[: 3 * size - 1]),
        ]
    docs = make_corpus_df(
        spark, [(n, " ".join(map(str, items))) for n, items in enumerate(sets)]
    )
    groups_df = find_similar_groups(docs, SimilarityConfig(words=1, sieve_shingles=300))
    expected = [
        (n, len(sets[n]), label) for n, label in enumerate(brute_force_clusters(sets))
    ]
    assert (
        sorted(collect_sorted_tuples(groups_df, "doc_id", "n_shingles", "component_id"))
        == expected
    )


def test_pairs_link_representatives_and_exact_duplicates_map_to_them(spark):
    sets = make_mutated_sets(1, 100)
    docs = make_corpus_df(
        spark,
        [
            *((n, " ".join(map(str, items))) for n, items in enumerate(sets)),
            (100, None),
        ],
    )
    pairs_df, members_df = find_similar_pairs(
        docs, SimilarityConfig(words=1, pivots=12, region_shingles=4000)
    )
    representatives = [sets.index(items) for items in sets]
    assert sorted(map(sorted, pairs_df.collect())) == [
        [a, b] for a, b in links(sets) if {a, b} <= set(representatives)
    ]
    assert dict(collect_sorted_tuples(members_df, "doc_id", "representative")) == dict(
        enumerate([*representatives, 100])
    )


def test_edge_case_rows_deduplicate_to_one_per_group(spark):
    long_text = make_text(60_000, 0)
    short_text = make_text(40, 1)
    expected = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Two\tWORDS"),
        (4, long_text),
        (7, short_text),
    ]
    expected += [(8, "É"), (9, "é"), (None, "alone")]
    duplicates = [
        (5, "two words"),
        (6, long_text + " end"),
        (7, short_text),
        (None, short_text + " more"),
        (None, "alone"),
    ]
    docs = make_corpus_df(spark, duplicates + expected).withColumns(
        {name: F.lit("kept") for name in ("node", "wanted", "first", "set")}
    )
    result = drop_near_duplicates(docs)
    assert result.columns == docs.columns
    assert sorted(collect_sorted_tuples(result, "doc_id", "text"), key=repr) == sorted(
        expected, key=repr
    )


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_reference_sql(spark, queries.near_duplicate_groups, sample_dir)
