"""Tests for market queries on a small synthetic dataset with hand-computed expected results."""

import pytest
from pyspark.sql import functions as F

from lotledger.market import queries
from lotledger.schema import ASSET_KEY
from tests.support import (
    assert_same_rows,
    asset,
    day,
    make_listing,
    make_timestamp,
    write_tables,
)

FIRST = "1º Leilão"
SECOND = "2º Leilão"
DIRECT = "Venda Direta"
MISSPELT = "2º leilão"

# (day, stage, price) history records, keyed by asset ID.
TIMELINES = {
    "usual": [
        (1, FIRST, 200.0),
        (3, FIRST, 180.0),
        (11, SECOND, 90.0),
        (41, DIRECT, 45.0),
    ],
    "restarted": [
        (1, SECOND, 100.0),
        (2, FIRST, 100.0),
        (6, SECOND, None),
        (8, DIRECT, 50.0),
    ],
    "unknown": [(1, FIRST, 0.0), (5, MISSPELT, 10.0), (7, None, 20.0)],
    "wavering": [
        (day_number, None, price)
        for day_number, price in zip((1, 2, 9, 17, 18, 19), (100.0, 80.0) * 3)
    ],
}
ASSETS = [
    asset("usual", 1, 60, uf="SP"),
    asset("restarted", 1, 31, uf="SP"),
    asset("no history", 32, 60, uf="SP"),
    asset("wavering", 31, 31),
    asset("reversed dates", 61, 2, uf="RJ"),
]
LOOKUPS = [
    (1, "usual", make_timestamp(3)),
    (1, "usual", make_timestamp(3)),
    (2, "restarted", make_timestamp(7)),
    (3, "usual", make_timestamp(1, 7)),
    (4, "usual", make_timestamp(300)),
    (5, " usual", make_timestamp(3)),
    (6, None, make_timestamp(3)),
]
# State (UF) of each listed asset, keyed by day. The RJ source fails on days 2 and 5, and day 3 has no run.
EARLIER_RUNS = {
    1: {"a": "SP", "b": "SP", "c": "RJ", "d": None},
    2: {"a": "SP"},
    4: {"a": "sp", "b": "SP", "c": "RJ", "d": None},
}
IN_SANTOS = {"uf": "SP", "cidade": "Santos", "valor_avaliacao": 100.0}
LATEST = [
    make_listing(
        "a",
        5,
        **IN_SANTOS,
        preco=50.0,
        desconto=50.5,
        modalidade=FIRST,
        descricao="CASA, 62,5 m², 2 quartos",
    ),
    make_listing(
        "b",
        5,
        **IN_SANTOS,
        preco=150.0,
        desconto=0.0,
        modalidade=DIRECT,
        descricao="Galpão 100m² ou 300 M2",
    ),
    make_listing(
        "e",
        5,
        **IN_SANTOS,
        preco=40.0,
        desconto=50.5,
        modalidade=MISSPELT,
        descricao=" lote 0 m2, 100 quartos",
    ),
    make_listing("f", 5, **IN_SANTOS, preco=75.0),
]

EXPECTED = {
    queries.stage_funnel: (
        (
            "uf",
            "first_auction",
            "second_auction",
            "direct_sale",
            "median_days_to_second",
            "median_days_to_direct",
        ),
        ("SP", 2, 2, 2, 7.0, 16.0),
        (None, 1, 0, 0, None, None),
    ),
    queries.stage_transition_matrix: (
        (
            "from_stage",
            "to_stage",
            "moves",
            "move_share",
            "median_days",
            "median_price_ratio",
        ),
        (FIRST, SECOND, 2, 2 / 3, 7.0, 0.5),
        (FIRST, MISSPELT, 1, 1 / 3, 4.0, None),
        (SECOND, DIRECT, 2, 2 / 3, 16.0, 0.5),
        (SECOND, FIRST, 1, 1 / 3, 1.0, 1.0),
        (MISSPELT, None, 1, 1.0, 2.0, 2.0),
    ),
    queries.price_by_stage: (
        (
            ASSET_KEY,
            "first_auction_preco",
            "second_auction_preco",
            "direct_sale_preco",
            "total_drop_percent",
        ),
        ("usual", 200.0, 90.0, 45.0, 77.5),
        ("restarted", 100.0, 100.0, 50.0, 50.0),
        ("unknown", 0.0, None, None, None),
        ("wavering", None, None, None, 20.0),
    ),
    queries.price_reversals: (
        (
            ASSET_KEY,
            "changed_at",
            "reverted_at",
            "usual_preco",
            "interim_preco",
            "direction",
        ),
        ("wavering", make_timestamp(2), make_timestamp(9), 100.0, 80.0, "down"),
        ("wavering", make_timestamp(17), make_timestamp(18), 100.0, 80.0, "down"),
        ("wavering", make_timestamp(18), make_timestamp(19), 80.0, 100.0, "up"),
    ),
    queries.price_at_lookup: (
        ("lookup_id", "valid_from", "preco", "next_change_at"),
        (1, make_timestamp(3), 180.0, make_timestamp(11)),
        (2, make_timestamp(6), None, make_timestamp(8)),
        (3, None, None, make_timestamp(1)),
        (4, make_timestamp(41), 45.0, None),
        (5, None, None, None),
        (6, None, None, None),
    ),
    queries.month_end_market: (
        (
            "month_end",
            "uf",
            "listings",
            "priced",
            "mean_price",
            "median_price",
            "mean_discount",
        ),
        (day(31), "SP", 2, 2, 70.0, 70.0, None),
        (day(31), None, 1, 1, 80.0, 80.0, None),
        (day(60), "SP", 2, 1, 45.0, 45.0, None),
    ),
    queries.time_on_market_survival: (
        ("uf", "days_listed", "at_risk", "delisted", "still_listed", "survival"),
        ("SP", 28, 3, 0, 1, 1.0),
        ("SP", 30, 2, 1, 0, 0.5),
        ("SP", 59, 1, 0, 1, 0.5),
        (None, 0, 1, 0, 1, 1.0),
    ),
    queries.listing_spells: (
        (ASSET_KEY, "spell_no", "first_at", "last_at", "sightings"),
        ("a", 1, make_timestamp(1), make_timestamp(5), 4),
        ("b", 1, make_timestamp(1), make_timestamp(1), 1),
        ("b", 2, make_timestamp(4), make_timestamp(5), 2),
        ("c", 1, make_timestamp(1), make_timestamp(4), 2),
        ("d", 1, make_timestamp(1), make_timestamp(1), 1),
        ("d", 2, make_timestamp(4), make_timestamp(4), 1),
        ("e", 1, make_timestamp(5), make_timestamp(5), 1),
        ("f", 1, make_timestamp(5), make_timestamp(5), 1),
    ),
    queries.inventory_flow: (
        ("observed_at", "uf", "listed", "stayed", "returned", "entered", "departed"),
        (make_timestamp(1), "SP", 2, 0, 0, 2, 0),
        *((make_timestamp(1), uf, 1, 0, 0, 1, 0) for uf in ("RJ", None)),
        (make_timestamp(2), "SP", 1, 1, 0, 0, 1),
        *((make_timestamp(2), uf, 0, 0, 0, 0, 1) for uf in ("RJ", None)),
        (make_timestamp(4), "sp", 1, 1, 0, 0, 0),
        *((make_timestamp(4), uf, 1, 0, 1, 0, 0) for uf in ("SP", "RJ", None)),
        (make_timestamp(5), "SP", 4, 2, 0, 2, 0),
        *((make_timestamp(5), uf, 0, 0, 0, 0, 1) for uf in ("RJ", None)),
    ),
    queries.source_outages: (
        (
            "uf",
            "first_missing_at",
            "last_missing_at",
            "missed_runs",
            "listings_before",
            "listings_after",
        ),
        ("RJ", make_timestamp(2), make_timestamp(2), 1, 1, 1),
        ("RJ", make_timestamp(5), make_timestamp(5), 1, 1, None),
        ("AC", make_timestamp(1), make_timestamp(5), 4, None, None),
    ),
    queries.stage_mix_by_state: (
        (
            "observed_at",
            "uf",
            "listings",
            "first_auction",
            "second_auction",
            "direct_sale",
            "other_stage",
        ),
        (make_timestamp(1), "SP", 2, 0, 0, 0, 2),
        *((make_timestamp(1), uf, 1, 0, 0, 0, 1) for uf in ("RJ", None)),
        (make_timestamp(2), "SP", 1, 0, 0, 0, 1),
        *((make_timestamp(4), uf, 1, 0, 0, 0, 1) for uf in ("sp", "SP", "RJ", None)),
        (make_timestamp(5), "SP", 4, 1, 0, 1, 2),
    ),
    queries.discount_consistency: (
        (ASSET_KEY, "implied_desconto", "finding"),
        ("b", -50.0, "overstated"),
        ("e", 60.0, "understated"),
        ("f", 25.0, "missing"),
    ),
    queries.top_deals_per_city: (
        ("cidade", "deal_rank", ASSET_KEY),
        ("Santos", 1, "e"),
        ("Santos", 2, "a"),
    ),
    queries.description_attributes: (
        (ASSET_KEY, "property_kind", "area_m2", "bedrooms", "price_per_m2"),
        ("a", "casa", 62.5, 2, 0.8),
        ("b", "galpão", 300.0, None, 0.5),
        ("e", None, 0.0, None, None),
        ("f", None, None, None, None),
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    earlier_listings = [
        make_listing(asset_id, day_number, uf=uf)
        for day_number, uf_by_asset in EARLIER_RUNS.items()
        for asset_id, uf in uf_by_asset.items()
    ]
    return write_tables(
        tmp_path_factory.mktemp("market"),
        price_history=[
            make_listing(asset_id, day_number, modalidade=stage, preco=price)
            for asset_id, timeline in TIMELINES.items()
            for day_number, stage, price in timeline
        ],
        asset_meta=ASSETS,
        listing_snapshots=(earlier_listings + LATEST) * 2,
        state_sources=[
            {"uf": uf, "source_rank": rank}
            for rank, uf in enumerate(["SP", "RJ", "AC"], 1)
        ],
        asset_lookups=[
            dict(zip(("lookup_id", ASSET_KEY, "picked_at"), lookup))
            for lookup in LOOKUPS
        ],
    )


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(spark, folder, query):
    columns, *expected_rows = EXPECTED[query]
    assert_same_rows(query(spark, folder).select(*columns).collect(), expected_rows)


def test_daily_inventory_covers_all_days_with_28_day_rolling_additions(spark, folder):
    inventory = queries.daily_inventory(spark, folder)
    assert inventory.count() == 2 * 60
    assert_same_rows(
        inventory.filter(
            F.col("calendar_day").isin(day(28), day(29), day(32))
        ).collect(),
        [
            ("SP", day(28), 2, 0, 0, 2),
            ("SP", day(29), 2, 0, 0, 0),
            ("SP", day(32), 2, 1, 1, 1),
            (None, day(28), 0, 0, 0, 0),
            (None, day(29), 0, 0, 0, 0),
            (None, day(32), 0, 0, 1, 1),
        ],
    )


def test_outlier_detection_requires_ten_prices_and_nonzero_spread(spark, tmp_path):
    varied_exponents = [3, 3, 4, 4, 4, 4, 5, 5, 5, 20]
    exponents_by_city = {
        "varied": varied_exponents,
        "small": varied_exponents[1:],
        "flat": [4] * 9 + [20],
    }
    rows = [
        make_listing(f"{city} {index}", uf="SP", cidade=city, preco=2.0**exponent)
        for city in exponents_by_city
        for index, exponent in enumerate(exponents_by_city[city])
    ]
    outliers = queries.price_outliers(
        spark, write_tables(tmp_path, listing_snapshots=rows)
    )
    assert_same_rows(
        outliers.select(ASSET_KEY, "typical_preco", "robust_score").collect(),
        [("varied 9", 16.0, 0.6745 * 16)],
    )
