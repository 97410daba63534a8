"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from lotledger.explore import details
from lotledger.explore import queries as explore
from lotledger.history import queries as history
from lotledger.history.changes import get_latest_state
from lotledger.ingest import queries as ingest
from lotledger.market import queries as market
from lotledger.operators.skew import BROADCAST_BYTES_SETTING, build_key_prefilter
from lotledger.schema import ASSET_KEY, build_schema
from lotledger.sources.store import Table
from lotledger.sources.tables import Tables
from lotledger.streaming import queries as streaming
from tests.support import get_executed_plan, settings, collect_sorted_tuples


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "200",
        },
    ):
        yield


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    scan = get_executed_plan(explore.listing_table(spark, sample_dir)).partition(
        "PushedFilters"
    )[2]
    assert all(
        predicate in scan
        for predicate in (
            "EqualTo(observed_date,",
            "In(uf,",
            "EqualTo(cidade,",
            "IsNull(preco)",
        )
    )
    assert "descricao" not in scan


def test_timeline_pushes_down_asset_filter(spark, sample_dir):
    assert "EqualTo(numero_imovel,007)" in get_executed_plan(
        details.get_asset_timeline(Tables(spark, sample_dir).history, "007")
    )


@pytest.mark.parametrize("query", [history.last_known_state, market.top_deals_per_city])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query", [market.price_drops, history.descriptive_changes, market.listing_spells]
)
def test_timeline_windows_share_one_shuffle(spark, sample_dir, query):
    assert (
        get_executed_plan(query(spark, sample_dir)).count("Exchange hashpartitioning")
        == 1
    )


def test_large_key_set_prefilters_history_before_shuffle(spark, sample_dir):
    catalog = Tables(spark, sample_dir)
    latest_state_df = get_latest_state(
        catalog.history.transform(build_key_prefilter(catalog.assets.select(ASSET_KEY)))
    )
    assert (
        "BroadcastHashJoin"
        in get_executed_plan(latest_state_df).partition("Exchange hashpartitioning")[2]
    )


def test_large_key_set_prefilters_upserted_table_before_shuffle(spark, store):
    table = Table("prices", build_schema(ASSET_KEY, "preco"), keys=(ASSET_KEY,))
    for price, row_count in [(1, 1000), (2, 100)]:
        with store.step() as step:
            step.add(
                table,
                spark.range(row_count).selectExpr(
                    f"id AS {ASSET_KEY}", f"{price} AS preco"
                ),
            )
    filtered_df = store.narrowed(
        build_key_prefilter(spark.range(300).selectExpr(f"string(id) AS {ASSET_KEY}"))
    ).read(table)
    assert (
        "BroadcastHashJoin"
        in get_executed_plan(filtered_df).partition("Exchange hashpartitioning")[2]
    )
    assert collect_sorted_tuples(filtered_df) == sorted(
        (str(asset_id), 2.0 if asset_id < 100 else 1.0) for asset_id in range(300)
    )


def test_stream_changes_pushes_down_change_kind_filter(spark, messy_dir):
    assert "PushedFilters: [IsNotNull(change_kind)]" in get_executed_plan(
        streaming.stream_changes(spark, messy_dir)
    )


@pytest.mark.parametrize(
    "limit, passing", [(1_000_000, 300), (5000, 300), (1000, 1000)]
)
def test_prefilter_applies_only_when_distinct_keys_fit_broadcast_limit(
    spark, limit, passing
):
    keys_df = spark.range(30_000).selectExpr("id % 300 AS id")
    with settings(spark, {BROADCAST_BYTES_SETTING: str(limit)}):
        assert (
            spark.range(1000).transform(build_key_prefilter(keys_df)).count() == passing
        )


def test_small_key_set_prunes_row_groups_of_stored_table(spark, store):
    table = Table("numbers", build_schema(ASSET_KEY), keys=(ASSET_KEY,))
    for _ in range(2):
        with store.step() as step:
            step.add(table, spark.range(80_000).repartition(8).toDF(ASSET_KEY))
    filtered_df = store.read(table).transform(
        build_key_prefilter(spark.createDataFrame([("40000",)], [ASSET_KEY]))
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert len(filtered_df.collect()) == 1
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2 * 11_000


def test_files_are_decoded_and_split_once(spark, sample_dir):
    operators = get_executed_plan(ingest.parse_list_files(spark, sample_dir)).split(
        "+- "
    )
    assert sum("ISO-8859-1" in operator for operator in operators) == 1
    assert sum("split(_record#" in operator for operator in operators) == 1
