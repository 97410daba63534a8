"""Check that the task count scales with table size while task size stays bounded."""

import itertools
import math

import pytest
from pyspark.sql import functions as F

from lotledger.catalog import get_reference_sql
from lotledger.history import queries as history
from lotledger.history import rebuild
from lotledger.history.timeline import with_timeline_measures
from lotledger.operators import ordered
from lotledger.operators.skew import TASK_ROWS_SETTING, Groups
from lotledger.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    make_listing,
    make_timestamp,
    get_executed_plan,
    run_sql,
    settings,
    low_size_thresholds,
    collect_sorted_tuples,
    write_tables,
)

TASK_ROWS = 200


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with settings(
        spark, {TASK_ROWS_SETTING: str(TASK_ROWS), "spark.sql.shuffle.partitions": "2"}
    ):
        yield


def write_assets(data_dir, asset_count):
    """Write a legacy observation, two history rows and four snapshot rows for each asset.

    The snapshots include a late row, a duplicate, and a row whose timestamp is already in the history.
    """
    asset_ids = [str(asset_id) for asset_id in range(asset_count)]
    legacy_fields = {
        "observed_at": "2024-01-01T08:00:00+00:00",
        "observed_date": "2024-01-01",
        "preco": 100.0,
    }
    history_prices = [(2, 90.0), (5, 80.0)]
    snapshot_prices = [(2, 1.0), (3, 80.0), (3, 80.0), (6, 70.0)]
    return write_tables(
        data_dir,
        legacy_snapshots=[
            {"numero_imovel": asset_id, **legacy_fields} for asset_id in asset_ids
        ],
        price_history=[
            make_listing(asset_id, day, preco=price)
            for asset_id in asset_ids
            for day, price in history_prices
        ],
        listing_snapshots=[
            make_listing(asset_id, day, preco=price)
            for asset_id in asset_ids
            for day, price in snapshot_prices
        ],
    )


def max_assets_per_file(df):
    file_counts_df = (
        df.select("numero_imovel", F.input_file_name().alias("file"))
        .distinct()
        .groupBy("file")
        .count()
    )
    return file_counts_df.agg(F.max("count")).first()[0]


def max_partition_rows(df):
    return max(df.rdd.glom().map(len).collect())


def get_peak_task_memory(df):
    """Execute `df` and return the peak memory of its sorts and hash tables, in bytes per task.

    Adaptive query execution must be disabled because it hides these operators.
    """
    df.collect()
    total_bytes = 0
    operators = [df._jdf.queryExecution().executedPlan()]
    while operators:
        operator = operators.pop()
        if operator.metrics().contains("peakMemory"):
            total_bytes += operator.metrics().apply("peakMemory").value()
        operators += [
            operator.children().apply(index)
            for index in range(operator.children().size())
        ]
    return total_bytes / df.rdd.getNumPartitions()


@pytest.mark.parametrize("assets", [150, 600])
def test_backfill_task_size_is_bounded(spark, tmp_path, assets):
    data_dir = write_assets(tmp_path, assets)
    backfilled_df = history.backfill_full_history(spark, data_dir)
    assert 7 * max_assets_per_file(backfilled_df) <= 2 * TASK_ROWS
    assert backfilled_df.count() == 4 * assets
    assert_same_rows(
        backfilled_df.collect(),
        run_sql(data_dir, get_reference_sql(history.backfill_full_history))[1],
    )


@pytest.mark.parametrize("assets", [150, 600])
def test_late_snapshot_merge_task_size_is_bounded(spark, tmp_path, assets):
    merged_df = history.merge_late_snapshots(spark, write_assets(tmp_path, assets))
    assert 6 * max_assets_per_file(merged_df) <= 2 * TASK_ROWS
    expected_per_asset = [
        (make_timestamp(2), 90.0, "history"),
        (make_timestamp(3), 80.0, "snapshot"),
        (make_timestamp(6), 70.0, "snapshot"),
    ]
    expected = [
        (str(asset_id), *row)
        for asset_id in range(assets)
        for row in expected_per_asset
    ]
    assert_same_rows(
        collect_sorted_tuples(
            merged_df, "numero_imovel", "observed_at", "preco", "origin"
        ),
        expected,
    )


def test_repartitioned_merge_uses_single_shuffle(spark, tmp_path):
    catalog = Tables(spark, write_assets(tmp_path, 150))
    plan = get_executed_plan(
        rebuild.merge_late_snapshots(catalog.history, catalog.snapshots)
    )
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 1


@pytest.mark.parametrize("task_rows", [TASK_ROWS, 1_000_000])
def test_merge_peak_memory_does_not_exceed_single_sort(spark, tmp_path, task_rows):
    catalog = Tables(spark, write_assets(tmp_path, 150))
    observations_df = catalog.history.union(
        catalog.snapshots.select(catalog.history.columns)
    )
    with settings(
        spark,
        {TASK_ROWS_SETTING: str(task_rows), "spark.sql.adaptive.enabled": "false"},
    ):
        sort_peak_bytes = get_peak_task_memory(
            with_timeline_measures(observations_df, place=ordered.position())
        )
        assert (
            0
            < get_peak_task_memory(
                rebuild.merge_late_snapshots(catalog.history, catalog.snapshots)
            )
            <= sort_peak_bytes
        )


@pytest.mark.parametrize("order", [[], ["text"]])
def test_group_deduplication_matches_spark_distinct(spark, any_group_size, order):
    values = itertools.product([None, 0.0, -0.0, math.nan, 1.5], [None, "", "a"])
    base_rows = [(key, *pair) for pair in values for key in (None, 0)] + [
        (key, -0.0, None) for key in range(1, 300)
    ]
    duplicated_df = spark.createDataFrame(
        3 * base_rows, "key long, number double, text string"
    )
    distinct_df = Groups.measure(duplicated_df, ["key"]).distinct(duplicated_df, order)
    assert distinct_df.schema == duplicated_df.schema
    assert sorted(map(repr, distinct_df.collect())) == sorted(
        map(repr, duplicated_df.distinct().collect())
    )


def test_task_size_is_bounded_with_skewed_group(spark):
    base_df = spark.range(2000).selectExpr("IF(id < 100, NULL, id div 4) AS key", "id")
    duplicated_df = base_df.union(base_df)
    with low_size_thresholds(spark, max_rows=32):
        groups = Groups.measure(duplicated_df, ["key"])
        distinct_df = groups.distinct(duplicated_df)
        numbered_df = ordered.with_window_measures(
            distinct_df, groups, ["id"], place=ordered.position()
        )
        assert len(groups.heavy) == 1
        assert max_partition_rows(distinct_df) <= 2 * TASK_ROWS
        assert max_partition_rows(numbered_df) <= 2 * TASK_ROWS
        assert collect_sorted_tuples(numbered_df) == collect_sorted_tuples(
            base_df.selectExpr("*", "IF(id < 100, id, id % 4) + 1")
        )


@pytest.mark.parametrize("heavy", [0, 1024, 1025, 1100])
def test_partition_count_excludes_skewed_groups(spark, heavy):
    df = spark.range(-1000, 3 * heavy).selectExpr("IF(id < 0, id, id div 3) AS key")
    with low_size_thresholds(spark, max_rows=2):
        groups = Groups.measure(df, ["key"])
        assert groups.partitions == 1000 / TASK_ROWS
        assert (len(groups.heavy) if heavy <= 1024 else groups.heavy.row_count) == heavy
