from lotledger import schema
from lotledger.places import geocoding, queries
from lotledger.places.addresses import standardize_addresses
from lotledger.schema import build_schema
from tests.support import (
    make_dataframe,
    make_listing,
    make_timestamp,
    collect_sorted_tuples,
)

# Synthetic addresses mapped to their standardized forms.
ADDRESSES = {
    "R. São João, N. 025, APTO 101 BL 1": "RUA SAO JOAO, 25, BLOCO 1, APTO 101",
    "rua sao joao nº 25 bloco 01 ap. 101": "RUA SAO JOAO, 25, BLOCO 1, APTO 101",
    "RUA SÃO JOÃO, N. 25, APTTO 101 BL 1": "RUA SAO JOAO, 25, BLOCO 1, APTO 101",
    "AAVENIDA BRASIL, Z. 1.200 FUNDOS": "AVENIDA BRASIL, 1200, FUNDOS",
    "Av. Brasil, 1200 - Fundos": "AVENIDA BRASIL, 1200, FUNDOS",
    "PRAÇA DA SÉ, S/N; QD 3 LT 52": "PRACA DA SE, S/N, QUADRA 3, LOTE 52",
    "Rua 7 de Setembro, 15A": "RUA 7 DE SETEMBRO, 15A",
    "Travessa 15 de Novembro": "TRAVESSA 15 DE NOVEMBRO, S/N",
    "RUA 10, N. 4": "RUA 10, 4",
    "Rua Pedro II, 40": "RUA PEDRO II, 40",
    "Rua Casa Verde 9 casa 2": "RUA CASA VERDE, 9, CASA 2",
    'RUA B, N. 17, APTO 203 BL C COND. "BELA ROCHA"': "RUA B, 17, BLOCO C, APTO 203, COND BELA ROCHA",
    "Quadra 5 Lote 2": "QUADRA 5, LOTE 2",
    "": None,
    None: None,
}
# Synthetic addresses mapped to (street type, street name, house number, kilometre, status).
ADDRESS_COMPONENTS = {
    "RUA PROJETADA 3, 45": ("RUA", "PROJETADA 3", "45", None, "complete"),
    "RUA JOAO PAULO 2, 350": ("RUA", "JOAO PAULO 2", "350", None, "complete"),
    "Rua Projetada 3 45": ("RUA", "PROJETADA 3", "45", None, "complete"),
    "RRUA Alta 45, 2º andar": ("RUA", "ALTA", "45", None, "complete"),
    "RODOVIA BR 116 KM 20": ("RODOVIA", "BR-116", None, "20", "street_only"),
    "Rod. SP-55, 1200, km 7": ("RODOVIA", "SP-55", "1200", "7", "complete"),
    "VIA ANHANGUERA": ("VIA", "ANHANGUERA", None, None, "street_only"),
    "LAGO AZUL": (None, "LAGO AZUL", None, None, "street_only"),
    "ENTRADA NORTE, 8": (None, "ENTRADA NORTE", "8", None, "complete"),
}


def collect_standardized_addresses(spark, addresses):
    standardized_df = standardize_addresses(
        make_dataframe(
            spark,
            build_schema("endereco"),
            ({"endereco": address} for address in addresses),
        )
    )
    return dict(collect_sorted_tuples(standardized_df, "endereco", "standard_address"))


def test_address_variants_standardize_to_same_form(spark):
    assert collect_standardized_addresses(spark, ADDRESSES) == ADDRESSES


def test_parsing_preserves_numbers_and_valid_words_in_street_names(spark):
    standardized_df = standardize_addresses(
        make_dataframe(
            spark,
            build_schema("endereco"),
            ({"endereco": address} for address in ADDRESS_COMPONENTS),
        )
    )
    actual = collect_sorted_tuples(
        standardized_df,
        "endereco",
        "street_type",
        "street_name",
        "house_number",
        "kilometre",
        "address_status",
    )
    assert {row[0]: row[1:] for row in actual} == ADDRESS_COMPONENTS


def test_standardization_is_idempotent(spark):
    assert collect_standardized_addresses(spark, ADDRESSES.values()) == {
        address: address for address in ADDRESSES.values()
    }


def test_at_least_99_percent_of_sample_addresses_parse_completely(spark, sample_dir):
    status_counts = dict(
        queries.standardize_addresses(spark, sample_dir)
        .groupBy("address_status")
        .count()
        .collect()
    )
    assert status_counts["complete"] >= 0.99 * (
        sum(status_counts.values()) - status_counts["missing"]
    )


def test_finds_distinct_addresses_missing_from_geocode_cache(spark):
    location = {"uf": "SP", "cidade": "SANTOS"}
    streets = ["found", "failed", "new", "new", "", None]
    rows = [
        make_listing(str(asset_id), endereco=street, **location)
        for asset_id, street in enumerate(streets)
    ]
    listings_df = make_dataframe(spark, schema.SNAPSHOT_SCHEMA, rows)
    cache_rows = [
        {
            "entry_id": 1,
            "endereco": "found",
            "lat": 1.0,
            "lon": 2.0,
            "geocoded_at": make_timestamp(1),
            **location,
        },
        {
            "entry_id": 2,
            "endereco": "failed",
            "geocoded_at": make_timestamp(1),
            **location,
        },
    ]
    geocoded_df = geocoding.geocode(
        listings_df, make_dataframe(spark, schema.GEOCODES_SCHEMA, cache_rows)
    )
    assert collect_sorted_tuples(geocoding.find_uncached_addresses(geocoded_df)) == [
        ("SP", "SANTOS", "new")
    ]
