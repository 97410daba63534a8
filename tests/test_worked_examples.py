"""Check queries against hand-computed results on a small synthetic dataset."""

import pytest

from lotledger.catalog import all_queries
from lotledger.schema import ASSET_KEY
from tests.support import (
    assert_same_rows,
    asset,
    day,
    make_listing,
    make_timestamp,
    write_tables,
)

HISTORY = [
    make_listing("cut", 1, preco=200.0, modalidade="First"),
    make_listing("cut", 2, preco=150.0, modalidade="Second"),
    make_listing("cut", 2, hour=20, preco=150.0, modalidade="second"),
    make_listing("gap", 1, preco=90.0, modalidade="First"),
    make_listing("gap", 2),
    make_listing("gap", 3, preco=0.0, modalidade=""),
    make_listing("gap", 4, preco=-5.0, modalidade=""),
    make_listing("blank", 1),
    make_listing("gone", 3, preco=70.0, modalidade="First"),
]
ASSETS = [
    asset("cut", 1, 8, uf="SP"),
    asset("gap", 1, 3, uf="RJ"),
    asset("gone", 3, 6, uf="SP"),
    asset("in a failed state", 1, 8, uf="AC"),
    asset("stateless", 2, 2),
    asset("abroad", 1, 2, uf="XX"),
]
LATEST = [
    make_listing(
        "cut",
        9,
        uf="SP",
        cidade="Santos",
        preco=150.0,
        desconto=40.0,
        modalidade="second",
        link="",
    ),
    make_listing("gap", 9, uf="RJ", cidade="Santos", preco=-5.0, modalidade=""),
    make_listing("blank", 9, cidade="Águas"),
    make_listing("fresh", 9, uf="RJ", cidade="", desconto=80.0, modalidade="Última"),
]
SNAPSHOTS = [
    *LATEST,
    *LATEST,
    make_listing("gone", 5, uf="AC"),
    make_listing("cut", 5, uf="SP", cidade="SANTOS"),
]

EXPECTED = {
    "compare_snapshot": (
        (ASSET_KEY, "status", "preco_prev", "observed_at_prev"),
        ("cut", "changed", 150.0, make_timestamp(2, 20)),
        ("gap", "unchanged", -5.0, make_timestamp(4)),
        ("blank", "unchanged", None, make_timestamp(1)),
        ("fresh", "new", None, None),
    ),
    "facet_values": (
        ("facet", "facet_value", "listings", "sort_position"),
        ("uf", "RJ", 2, 1),
        ("uf", "SP", 1, 2),
        ("modalidade", "", 1, 1),
        ("modalidade", "second", 1, 2),
        ("modalidade", "Última", 1, 3),
    ),
    "city_facet": (
        ("filter_id", "cidade", "listings", "sort_position"),
        (0, "", 1, 1),
        (0, "Santos", 2, 2),
        (0, "Águas", 1, 3),
        (1, "Santos", 1, 1),
    ),
    "asset_drilldown": (
        (
            ASSET_KEY,
            "step_no",
            "observed_date",
            "modalidade",
            "cidade",
            "current_desconto",
        ),
        ("cut", 1, day(1), "First", "Santos", 40.0),
        ("cut", 2, day(2), "Second", "Santos", 40.0),
        ("cut", 3, day(2), "second", "Santos", 40.0),
        ("fresh", 0, None, None, "", 80.0),
    ),
    "price_series": (
        (ASSET_KEY, "point_no", "observed_date", "preco"),
        ("cut", 1, day(1), 200.0),
        ("cut", 2, day(2), 150.0),
        ("cut", 3, day(2), 150.0),
    ),
    "stage_transitions": (
        (
            ASSET_KEY,
            "observed_at",
            "from_stage",
            "to_stage",
            "preco_before",
            "preco_after",
        ),
        ("cut", make_timestamp(2), "First", "Second", 200.0, 150.0),
        ("cut", make_timestamp(2, 20), "Second", "second", 150.0, 150.0),
        ("gap", make_timestamp(2), "First", None, 90.0, None),
        ("gap", make_timestamp(3), None, "", None, 0.0),
    ),
    "price_drops": (
        (ASSET_KEY, "observed_at", "previous_preco", "drop_brl", "drop_percent"),
        ("cut", make_timestamp(2), 200.0, 50.0, 25.0),
        ("gap", make_timestamp(4), 0.0, 5.0, None),
    ),
    "delisted_assets": (
        (ASSET_KEY, "days_listed", "last_preco", "last_modalidade"),
        ("gone", 3, 70.0, "First"),
        ("stateless", 0, None, None),
        ("abroad", 1, None, None),
    ),
    "history_intervals": (
        (ASSET_KEY, "version_no", "valid_to", "is_current", "days_valid"),
        ("cut", 1, make_timestamp(2), False, 1),
        ("cut", 2, make_timestamp(2, 20), False, 0),
        ("cut", 3, None, True, 6),
        ("gap", 1, make_timestamp(2), False, 1),
        ("gap", 2, make_timestamp(3), False, 1),
        ("gap", 3, make_timestamp(4), False, 1),
        ("gap", 4, None, True, 0),
        ("blank", 1, None, True, None),
        ("gone", 1, None, True, 3),
    ),
    "field_change_log": (
        (
            ASSET_KEY,
            "field_name",
            "change_kind",
            "old_number",
            "new_number",
            "old_text",
            "new_text",
        ),
        ("cut", "preco", "changed", 200.0, 150.0, None, None),
        ("cut", "modalidade", "changed", None, None, "First", "Second"),
        ("cut", "modalidade", "changed", None, None, "Second", "second"),
        ("gap", "preco", "cleared", 90.0, None, None, None),
        ("gap", "modalidade", "cleared", None, None, "First", None),
        ("gap", "preco", "filled", None, 0.0, None, None),
        ("gap", "modalidade", "filled", None, None, None, ""),
        ("gap", "preco", "changed", 0.0, -5.0, None, None),
    ),
    "descriptive_changes": (
        (ASSET_KEY, "field_name", "previous_at", "old_value", "new_value"),
        ("cut", "cidade", make_timestamp(5), "SANTOS", "Santos"),
        ("cut", "link", make_timestamp(5), None, ""),
    ),
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        price_history=HISTORY,
        asset_meta=ASSETS,
        listing_snapshots=SNAPSHOTS,
        state_sources=[
            {"uf": uf, "source_rank": rank}
            for rank, uf in enumerate(["SP", "RJ", "AC"], 1)
        ],
        saved_filters=[
            {"filter_id": filter_id, "ufs": ufs}
            for filter_id, ufs in enumerate([[], ["SP", "SP", None], ["sp", "AC"]])
        ],
        asset_lookups=[
            {ASSET_KEY: asset_id}
            for asset_id in ("cut", "cut", "fresh", " gap", "gone", None)
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, folder, name):
    columns, *expected_rows = EXPECTED[name]
    assert_same_rows(
        all_queries()[name](spark, folder).select(*columns).collect(), expected_rows
    )
