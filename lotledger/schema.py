"""Column groups and table schemas shared by all jobs."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ASSET_KEY = "numero_imovel"
ADDRESS_COLUMNS = ("uf", "cidade", "endereco")
DESCRIPTIVE_COLUMNS = ("uf", "cidade", "bairro", "endereco", "descricao", "link")
NUMERIC_COLUMNS = ("preco", "valor_avaliacao", "desconto")
TRACKED_COLUMNS = (*NUMERIC_COLUMNS, "modalidade")
OBSERVED_COLUMNS = ("observed_at", "observed_date")

LISTING_COLUMNS = (
    ASSET_KEY,
    "uf",
    "cidade",
    "bairro",
    "endereco",
    *TRACKED_COLUMNS,
    "descricao",
    "link",
)
SNAPSHOT_COLUMNS = (*LISTING_COLUMNS, *OBSERVED_COLUMNS)
HISTORY_COLUMNS = (ASSET_KEY, *OBSERVED_COLUMNS, *TRACKED_COLUMNS)
ASSET_COLUMNS = (ASSET_KEY, *DESCRIPTIVE_COLUMNS, "first_seen", "last_seen")

# Standard sale stages in their typical order, keyed by the names used in reports.
STAGES = {
    "first_auction": "1º Leilão",
    "second_auction": "2º Leilão",
    "open_tender": "Licitação Aberta",
    "online_sale": "Venda Online",
    "direct_sale": "Venda Direta",
}

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

_LISTING_TYPES = {
    **dict.fromkeys(LISTING_COLUMNS, TEXT),
    **dict.fromkeys(NUMERIC_COLUMNS, DOUBLE),
    **dict.fromkeys(("observed_date", "first_seen", "last_seen"), DATE),
    "observed_at": TIMESTAMP,
}


def build_schema(*listing_columns: str, **extra_columns: DataType) -> StructType:
    """Build a schema from listing columns with predefined types, followed by explicitly typed extra columns."""
    column_types = {
        name: _LISTING_TYPES[name] for name in listing_columns
    } | extra_columns
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SNAPSHOT_SCHEMA = build_schema(*SNAPSHOT_COLUMNS)
LEGACY_SNAPSHOT_SCHEMA = build_schema(
    *LISTING_COLUMNS, observed_at=TEXT, observed_date=TEXT
)
HISTORY_SCHEMA = build_schema(*HISTORY_COLUMNS)
ASSETS_SCHEMA = build_schema(*ASSET_COLUMNS)
FETCHES_SCHEMA = build_schema(
    file_id=LONG,
    run_id=LONG,
    source_uf=TEXT,
    file_path=TEXT,
    http_status=INT,
    payload=BinaryType(),
)
LOOKUPS_SCHEMA = build_schema(lookup_id=LONG, numero_imovel=TEXT, picked_at=TIMESTAMP)
GEOCODES_SCHEMA = build_schema(
    entry_id=LONG,
    uf=TEXT,
    cidade=TEXT,
    endereco=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    geocoded_at=TIMESTAMP,
)
SAVED_FILTERS_SCHEMA = build_schema(
    filter_id=LONG,
    ufs=ArrayType(TEXT),
    cidades=ArrayType(TEXT),
    modalidades=ArrayType(TEXT),
    preco_min=DOUBLE,
    preco_max=DOUBLE,
    desconto_min=INT,
    busca=TEXT,
)
RUNS_SCHEMA = build_schema(run_id=LONG, started_utc=TIMESTAMP, started_by=TEXT)
STATES_SCHEMA = build_schema(uf=TEXT, source_rank=INT)
