"""Tests comparing the generic operators with brute-force results, with and without splitting skewed groups."""

import itertools
import math
import random
import statistics
from collections import defaultdict

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from lotledger.operators import neighbours, ordered
from lotledger.operators.asof import asof_join
from lotledger.operators.graphs import connected_components, find_roots
from lotledger.operators.misspellings import (
    generate_candidate_pairs,
    find_fuzzy_matches,
)
from lotledger.operators.neighbours import find_nearest_neighbours
from lotledger.operators.skew import Groups, lookup_join, salted_join
from lotledger.operators.summaries import summarize
from lotledger.schema import DOUBLE, LONG, TEXT, build_schema
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_dataframe,
    get_executed_plan,
    settings,
    low_size_thresholds,
    collect_sorted_tuples,
)

SKEWED_KEYS = ["hot"] * 6 + [None] * 3 + list("abcdefgh")


def table(spark, rows, **column_types):
    return make_dataframe(
        spark,
        build_schema(**column_types),
        (dict(zip(column_types, row)) for row in rows),
    )


def max_partition_fraction(df):
    partition_sizes = [
        size
        for _, size in df.groupBy(F.spark_partition_id())
        .agg(F.count("total"))
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_window_measures_match_brute_force(spark, any_group_size):
    rng = random.Random(1)
    rows = [
        (rng.choice(SKEWED_KEYS), sort_key, rng.choice([None] * 20 + [1, 2, 3]))
        for sort_key in [None, *range(300)]
    ]
    value_col = F.col("value")
    result = ordered.with_window_measures_by_key(
        table(spark, rng.sample(rows, len(rows)), key=TEXT, place=LONG, value=LONG),
        ["key"],
        ["place"],
        before=ordered.lag_struct("value"),
        after=ordered.lead_struct("value"),
        last=ordered.forward_fill(value_col),
        next=ordered.backward_fill(value_col),
        so_far=ordered.running_sum(value_col),
        number=ordered.position(),
        total=ordered.group_sum(value_col),
    )
    expected = {}
    for key in set(SKEWED_KEYS):
        group = [row for row in rows if row[0] == key]
        values = [row[2] for row in group]
        padded_structs = [None, *((value,) for value in values), None]
        for index, row in enumerate(group):
            prefix_values = list(filter(None, values[: index + 1]))
            suffix_values = list(filter(None, values[index:]))
            expected[row] = (
                padded_structs[index],
                padded_structs[index + 2],
                prefix_values[-1] if prefix_values else None,
                suffix_values[0] if suffix_values else None,
                sum(prefix_values) or None,
                index + 1,
                sum(filter(None, values)) or None,
            )
    assert {row[:3]: row[3:] for row in result.collect()} == expected


def test_skewed_group_is_spread_across_partitions(spark):
    df = spark.range(200_000).withColumn(
        "key", F.when(F.col("id") < 150_000, 0).otherwise(F.col("id"))
    )
    static_shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with low_size_thresholds(spark, 2000), settings(spark, static_shuffle_conf):
        groups = Groups.measure(df, ["key"])
        assert len(groups.heavy) == 1
        assert (
            max_partition_fraction(
                ordered.with_window_measures(
                    df, groups, ["id"], total=ordered.running_sum(F.col("id"))
                )
            )
            < 0.25
        )
        assert (
            max_partition_fraction(
                groups.join(
                    df, spark.range(5).toDF("key").withColumn("total", F.lit(1))
                )
            )
            < 0.25
        )


def test_thousands_of_skewed_groups_are_all_split(spark):
    df = spark.range(2000 * 20).withColumn("key", F.col("id") % 2000)
    with low_size_thresholds(spark):
        groups = Groups.measure(df, ["key"])
        assert groups.with_pieces(df).filter("_pieces >= 2").count() == df.count()
        assert (
            ordered.with_window_measures(df, groups, ["id"], place=ordered.position())
            .filter("place <> id div 2000 + 1")
            .isEmpty()
        )


@pytest.mark.parametrize("join", [salted_join, lookup_join])
@pytest.mark.parametrize("null_safe", [False, True])
def test_joins(spark, any_group_size, join, null_safe):
    left = list(zip(itertools.cycle(SKEWED_KEYS), range(200)))
    right = [("hot", 1), ("hot", 2), (None, 3), ("a", 4), ("absent", 5)]
    matches = {
        row: [extra for key, extra in right if key == row[0] and (null_safe or key)]
        for row in left
    }
    expected = {
        "inner": [(*row, extra) for row in left for extra in matches[row]],
        "left": [(*row, extra) for row in left for extra in matches[row] or [None]],
        "left_anti": [row for row in left if not matches[row]],
    }
    for how, expected_rows in expected.items():
        input_dfs = table(spark, left, key=TEXT, id=LONG), table(
            spark, right, key=TEXT, extra=LONG
        )
        assert_same_rows(
            join(*input_dfs, ["key"], how, null_safe).collect(), expected_rows
        )


def test_lookup_join_broadcasts_only_within_size_threshold(spark):
    df, lookup_df = spark.range(100), spark.range(50)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_executed_plan(lookup_join(df, lookup_df, ["id"]))
        with low_size_thresholds(spark):
            assert "Broadcast" not in get_executed_plan(
                lookup_join(df, lookup_df, ["id"])
            )


def test_summarize(spark, any_group_size):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(SKEWED_KEYS),
            rng.choice([None, 5.0, rng.random()]),
            rng.randint(-9, 9),
        )
        for _ in range(400)
    ]
    rows += [
        ("empty", None, 1),
        *(("even", price, 1) for price in (1.0, 2.0, 3.0, 10.0)),
    ]
    result = summarize(
        table(spark, rows, key=TEXT, price=DOUBLE, days=LONG),
        ["key"],
        counts={"n": "*", "priced": "price"},
        means={"mean": "price"},
        minima={"least": "price"},
        medians={"middle": "price", "middle_days": "days"},
    )
    expected = []
    for key in {row[0] for row in rows}:
        prices = [
            price for row_key, price, _ in rows if row_key == key and price is not None
        ]
        days = [days for row_key, _, days in rows if row_key == key]
        price_stats = [
            agg_func(prices) if prices else None
            for agg_func in (statistics.mean, min, statistics.median)
        ]
        expected.append(
            (key, len(days), len(prices), *price_stats, float(statistics.median(days)))
        )
    assert_same_rows(result.collect(), expected)


def test_asof_join(spark, any_group_size):
    rng = random.Random(3)
    events = [
        (event_id, rng.choice(SKEWED_KEYS), rng.randrange(30))
        for event_id in range(200)
    ]
    versions = {
        (rng.choice(["hot", "hot", "a", "b"]), rng.randrange(5, 25)) for _ in range(30)
    }
    input_dfs = table(spark, events, id=LONG, key=TEXT, at=LONG), table(
        spark, versions, key=TEXT, since=LONG
    )
    joined_df = asof_join(*input_dfs, ["key"], "at", "since")
    expected = [
        (
            event_id,
            max(
                (
                    valid_from
                    for version_key, valid_from in versions
                    if version_key == key and valid_from <= event_time
                ),
                default=None,
            ),
            min(
                (
                    valid_from
                    for version_key, valid_from in versions
                    if version_key == key and valid_from > event_time
                ),
                default=None,
            ),
        )
        for event_id, key, event_time in events
    ]
    assert_same_rows(
        joined_df.select("id", "current.since", "next.since").collect(), expected
    )


def test_find_roots_on_long_chain_and_star_graph(spark, any_group_size):
    edges = [(node, node - 1) for node in range(1, 200)] + [
        (node, 7) for node in range(1000, 1100)
    ]
    expected = [(node, 0, node) for node in range(1, 200)] + [
        (node, 0, 8) for node in range(1000, 1100)
    ]
    assert_same_rows(
        find_roots(table(spark, edges, node=LONG, parent=LONG)).collect(), expected
    )


def test_connected_components(spark, any_group_size):
    rng = random.Random(4)
    nodes = rng.sample(range(600), 600)
    path_nodes = nodes[:200]
    star_nodes = nodes[200:400]
    other_nodes = nodes[400:]
    edges = [
        *itertools.pairwise(path_nodes),
        *((max(star_nodes), node) for node in star_nodes),
    ]
    edges += [(rng.choice(other_nodes), rng.choice(other_nodes)) for _ in range(120)]
    components = defaultdict(set)
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    assert_same_rows(
        connected_components(table(spark, edges, a=LONG, b=LONG)).collect(), expected
    )


def test_fuzzy_matches_in_sparse_and_dense_buckets(spark, any_group_size):
    rng = random.Random(5)
    dense_rows = {
        ("crowded", "".join(rng.choices("abç ", k=rng.randint(1, 8))))
        for _ in range(900)
    }
    sparse_rows = {
        ("sparse", "rua das flores " + "".join(rng.choices("ab", k=rng.randint(0, 5))))
        for _ in range(30)
    }
    common_prefix_rows = {
        ("in shares", "avenida " * 6 + "".join(rng.choices("abcdef", k=6)))
        for _ in range(700)
    }
    schema = build_schema(key=TEXT, name=TEXT)
    rows = [
        dict(zip(schema.names, row))
        for row in dense_rows | sparse_rows | common_prefix_rows
    ]
    expected = duckdb.from_arrow(make_arrow_table(schema, rows)).query(
        "texts",
        """SELECT key, a.name, b.name, levenshtein(replace(a.name, 'ç', 'c'), replace(b.name, 'ç', 'c')) AS edits
        FROM texts a JOIN texts b USING (key) WHERE a.name < b.name AND edits <= 2""",
    )
    pairs = find_fuzzy_matches(make_dataframe(spark, schema, rows), ["key"], "name")
    sorted_pair_cols = F.least("text_a", "text_b"), F.greatest("text_a", "text_b")
    assert_same_rows(
        collect_sorted_tuples(pairs, "key", *sorted_pair_cols, "edit_distance"),
        expected.fetchall(),
    )


@pytest.mark.parametrize("reach", [None, 0.5])
def test_nearest_neighbours_across_varying_densities(spark, any_group_size, reach):
    rng = random.Random(6)
    cluster_specs = [
        (0, 1.0, 3.0, 80),
        (0, 0.0, 1e-7, 80),
        (0, 2.0, 0.0, 30),
        (0, 0.1, 0.01, 80),
        (1, 0.0, 1.0, 3),
    ]
    points = [
        (group, *(centre + rng.uniform(-half_width, half_width) for _ in range(3)))
        for group, centre, half_width, size in cluster_specs
        for _ in range(size)
    ]
    points += [(2, x / 4, y / 4, 0.0) for x in range(6) for y in range(6)]
    rows = [
        (point_id, *point)
        for point_id, point in enumerate(rng.sample(points, len(points)))
    ]
    df = table(spark, rows, id=LONG, group=LONG, x=DOUBLE, y=DOUBLE, z=DOUBLE)
    df = df.select("id", F.struct("group", "x", "y", "z").alias("site"))
    expected = []
    for point_id, group, *coords in rows:
        candidates = sorted(
            (math.dist(coords, row[2:]), row[0])
            for row in rows
            if row[1] == group and row[0] != point_id
        )
        nearest = [
            candidate
            for candidate in candidates[:4]
            if candidate[0] <= (reach or math.inf)
        ]
        expected += [
            (point_id, rank, neighbour_id, distance)
            for rank, (distance, neighbour_id) in enumerate(nearest, 1)
        ]
    result = find_nearest_neighbours(df, df, "id", 4, 8.0, reach)
    assert_same_rows(
        collect_sorted_tuples(result, "id", "rank", "neighbour.id", "distance"),
        expected,
    )


def test_long_common_prefix_does_not_cause_all_pairs_comparison(spark):
    suffix = F.left(F.md5(F.col("id").cast("string")), F.lit(20))
    name = F.concat(F.lit("avenida presidente juscelino kubitschek "), suffix)
    assert (
        generate_candidate_pairs(
            spark.range(4000).select(name.alias("text")), []
        ).count()
        < 4000**2 / 100
    )


def test_distant_query_points_avoid_full_scan_of_dense_cluster(spark, monkeypatch):
    rng, num_points = np.random.default_rng(7), 2000
    cluster_points = rng.uniform(-0.1, 0.1, (num_points, 3))
    query_points = rng.uniform(-0.1, 0.1, (num_points, 3)) + (7, 0, 0)

    def make_points_df(points, first_id):
        rows = [
            (first_id + index, 0, *point) for index, point in enumerate(points.tolist())
        ]
        df = table(spark, rows, id=LONG, group=LONG, x=DOUBLE, y=DOUBLE, z=DOUBLE)
        return df.select("id", F.struct("group", "x", "y", "z").alias("site"))

    captured_candidates = []
    original_candidates = neighbours._candidates
    monkeypatch.setattr(
        neighbours,
        "_candidates",
        lambda *args: captured_candidates.append(original_candidates(*args))
        or captured_candidates[0],
    )
    result = find_nearest_neighbours(
        make_points_df(query_points, num_points),
        make_points_df(cluster_points, 0),
        "id",
        5,
        32.0,
    )
    expected = np.linalg.norm(query_points[:, None] - cluster_points, axis=2).argsort(
        axis=1
    )[:, :5]
    assert [
        row[2]
        for row in sorted(collect_sorted_tuples(result, "id", "rank", "neighbour.id"))
    ] == expected.ravel().tolist()
    assert captured_candidates[0].count() < 100 * num_points
