import pytest

from lotledger import schema
from lotledger.explore import alerts, figures, saved_filters
from lotledger.explore.filters import ListingFilter, filter_listings
from lotledger.schema import ASSET_KEY, SNAPSHOT_SCHEMA
from tests.support import (
    make_dataframe,
    make_listing,
    make_timestamp,
    collect_sorted_tuples,
)

FIELDS = ("uf", "cidade", "bairro", "endereco", "preco", "desconto", "modalidade")
LISTINGS = {
    "1": ("SP", "SANTOS", "CENTRO", "RUA A", 100.0, 40.0, "L1"),
    "2": ("SP", "CAMPINAS", "SÃO JOÃO", "AV. B", 200.0, None, "L2"),
    "3": ("RJ", "NITERÓI", None, "AVENIDA C", None, 50.0, "VD"),
    "4": ("RJ", "NITERÓI", "CENTRO", "RUA D", 300.0, -10.0, "L1"),
    "5": (None, None, None, None, 1000.0, 0.0, None),
    "6": ("MG", "UBERABA", "CENTRO", "RUA F", -5.0, 10.0, "L1"),
}


@pytest.fixture
def snapshot(spark):
    return make_dataframe(
        spark,
        SNAPSHOT_SCHEMA,
        [
            make_listing(asset_id, 2, **dict(zip(FIELDS, row)))
            for asset_id, row in LISTINGS.items()
        ],
    )


@pytest.mark.parametrize(
    ("choice", "numbers"),
    [
        (ListingFilter(), "12345"),
        (ListingFilter(states=["SP"]), "12"),
        (ListingFilter(cities=["NITERÓI"], stages=["L1", "L2"]), "4"),
        (ListingFilter(min_price=100, max_price=200), "123"),
        (ListingFilter(min_discount=40), "13"),
        (ListingFilter(search=" CENTRO RUA "), "14"),
        (ListingFilter(search="av."), "23"),
        (ListingFilter(search="av.", literal_search=True), "2"),
        (ListingFilter(search="sao"), ""),
    ],
)
def test_filters(snapshot, choice, numbers):
    projected_df = snapshot.select(ASSET_KEY, *choice.columns)
    assert collect_sorted_tuples(filter_listings(projected_df, choice), ASSET_KEY) == [
        (asset_id,) for asset_id in numbers
    ]


def test_overview(snapshot):
    assert collect_sorted_tuples(figures.overview(snapshot, ListingFilter())) == [
        (make_timestamp(2), 6, 3, 1000.0, 5, 400.0, 250.0, 20.0)
    ]


def test_overview_text(snapshot):
    formatted_df = figures.overview_text(
        figures.overview(snapshot, ListingFilter(min_discount=50))
    )
    assert collect_sorted_tuples(formatted_df) == [
        ("02/01/2024 08:00", "6", "3", "R$ 1,000", "1", None, None, "50%", None)
    ]


def test_price_filter_is_skipped_without_positive_prices(spark, snapshot):
    unpriced_df = snapshot.filter("preco IS NULL OR preco < 0")
    assert collect_sorted_tuples(
        filter_listings(unpriced_df, ListingFilter(min_price=10)), ASSET_KEY
    ) == [("3",), ("6",)]
    filters_df = make_dataframe(
        spark, schema.SAVED_FILTERS_SCHEMA, [{"filter_id": 1, "preco_min": 10.0}]
    )
    assert collect_sorted_tuples(
        saved_filters.match_saved_filters(unpriced_df, filters_df), ASSET_KEY
    ) == [("3",), ("6",)]


def test_saved_searches_use_java_regex_and_isolate_invalid_patterns(spark, snapshot):
    patterns = ["centro(?! rua a)", "a++v", r"\p{L}", "*"]
    filters_df = make_dataframe(
        spark,
        schema.SAVED_FILTERS_SCHEMA,
        [{"filter_id": i, "busca": pattern} for i, pattern in enumerate(patterns)],
    )
    result_df = saved_filters.compute_saved_filter_kpis(snapshot, filters_df)
    expected = [(0, True, 1), (1, True, 2), (2, False, 0), (3, False, 0)]
    assert (
        collect_sorted_tuples(result_df, "filter_id", "search_valid", "listings")
        == expected
    )


def test_queue_alerts_is_idempotent(spark, snapshot, store):
    history_df = make_dataframe(
        spark,
        schema.HISTORY_SCHEMA,
        [make_listing(asset_id, 1, preco=250.0) for asset_id in LISTINGS],
    )
    filters_df = make_dataframe(spark, schema.SAVED_FILTERS_SCHEMA, [{"filter_id": 7}])
    for _ in range(2):
        alerts.queue_alerts(store, snapshot, history_df, filters_df)
    assert collect_sorted_tuples(
        store.read(alerts.OUTBOX), ASSET_KEY, "drop_brl", "alert_rank"
    ) == [("1", 150.0, 1), ("2", 50.0, 2)]
