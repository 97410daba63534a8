"""Explorer queries over the latest snapshot in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lotledger.explore import (
    alerts,
    details,
    extract,
    facets,
    figures,
    filters,
    saved_filters,
)
from lotledger.explore.filters import FILTERED_COLUMNS, ListingFilter
from lotledger.schema import (
    ASSET_KEY,
    NUMERIC_COLUMNS,
    OBSERVED_COLUMNS,
    TRACKED_COLUMNS,
)
from lotledger.sources.csv_export import export_csv, read_export
from lotledger.sources.handover import hand_over
from lotledger.sources.scratch import new_scratch_path
from lotledger.sources.store import Store
from lotledger.sources.tables import Tables

# Default filters and search patterns for the queries below.
AFFORDABLE_BARGAINS = ListingFilter(max_price=200_000, min_discount=30)
SOUTHEAST_DISCOUNTS = ListingFilter(states=("SP", "RJ", "MG"), min_discount=20)
DEEP_DISCOUNTS = ListingFilter(states=("RJ", "SP"), min_discount=40)
LATE_STAGES_IN_ONE_CITY = ListingFilter(
    states=("RJ", "SP"),
    cities=("PORTO DE JURAMBÉ",),
    stages=("2º Leilão", "Venda Online", "Venda Direta"),
    min_price=50_000,
    max_price=300_000,
)
COMMON_SEARCHES = ("CENTRO RUA", "av.", " São ", "jardim|parque", "apto [1-3]0")

_LOCATION_COLUMNS = ("uf", "cidade", "bairro", "endereco")


def dashboard_overview(
    spark: SparkSession,
    data_dir: str,
    listing_filter: ListingFilter = AFFORDABLE_BARGAINS,
) -> DataFrame:
    """Return the snapshot summary and maximum price, with KPIs for the filtered listings."""
    snapshot = Tables(spark, data_dir).latest(
        "observed_at", "uf", "preco", "desconto", *listing_filter.columns
    )
    return figures.overview(snapshot, listing_filter)


def overview_text(
    spark: SparkSession,
    data_dir: str,
    listing_filter: ListingFilter = AFFORDABLE_BARGAINS,
) -> DataFrame:
    """Return the dashboard overview formatted for display."""
    return figures.overview_text(dashboard_overview(spark, data_dir, listing_filter))


def filter_listings(
    spark: SparkSession,
    data_dir: str,
    listing_filter: ListingFilter = AFFORDABLE_BARGAINS,
) -> DataFrame:
    """Return the current listings that match the filter, with all columns."""
    return filters.filter_listings(Tables(spark, data_dir).latest(), listing_filter)


def export_filtered_csv(
    spark: SparkSession,
    data_dir: str,
    listing_filter: ListingFilter = SOUTHEAST_DISCOUNTS,
) -> DataFrame:
    """Export the filtered listings as semicolon-delimited CSV and read the files back."""
    export_dir = new_scratch_path(spark, "export")
    export_csv(
        filters.filter_listings(Tables(spark, data_dir).latest(), listing_filter),
        export_dir,
    )
    return read_export(spark, export_dir)


def asset_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current details and full timeline of each asset that users looked up."""
    tables = Tables(spark, data_dir)
    return details.asset_drilldown(tables.latest(), tables.history, tables.lookups)


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the states and sale stages available as filter values."""
    return facets.facet_values(Tables(spark, data_dir).latest(*facets.FACETS))


def city_facet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city facet values for each saved filter's states."""
    tables = Tables(spark, data_dir)
    return facets.city_facet(tables.latest("uf", "cidade"), tables.saved_filters)


def slider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching listings at each setting of the price and discount sliders."""
    return facets.compute_slider_counts(
        Tables(spark, data_dir).latest("preco", "desconto")
    )


def listing_table(
    spark: SparkSession,
    data_dir: str,
    listing_filter: ListingFilter = LATE_STAGES_IN_ONE_CITY,
) -> DataFrame:
    """Build the explorer's result table for the filtered listings."""
    snapshot = Tables(spark, data_dir).latest(
        *FILTERED_COLUMNS, "valor_avaliacao", "link"
    )
    return details.build_listing_table(
        filters.filter_listings(snapshot, listing_filter)
    )


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a detail card for each current listing."""
    return details.build_listing_cards(
        Tables(spark, data_dir).latest(
            *_LOCATION_COLUMNS, *NUMERIC_COLUMNS, "observed_at"
        )
    )


def search_address(
    spark: SparkSession, data_dir: str, patterns: Sequence[str] = COMMON_SEARCHES
) -> DataFrame:
    """Return the current listings whose neighbourhood and address match, per search pattern."""
    return filters.search_addresses(
        Tables(spark, data_dir).latest(*_LOCATION_COLUMNS, "preco"), patterns
    )


def saved_filter_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching current listings for each saved filter."""
    tables = Tables(spark, data_dir)
    matches = saved_filters.match_saved_filters(
        tables.latest(*FILTERED_COLUMNS), tables.saved_filters
    )
    return matches.select("filter_id", ASSET_KEY, "preco", "desconto")


def saved_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute listing KPIs for each saved filter."""
    tables = Tables(spark, data_dir)
    return saved_filters.compute_saved_filter_kpis(
        tables.latest(*FILTERED_COLUMNS), tables.saved_filters
    )


def kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs at the country, state, city and neighbourhood levels."""
    return figures.compute_kpi_rollup(
        Tables(spark, data_dir).latest(*figures.AREA_COLUMNS, "preco", "desconto")
    )


def price_series(
    spark: SparkSession, data_dir: str, listing_filter: ListingFilter = DEEP_DISCOUNTS
) -> DataFrame:
    """Return price time series for the filtered listings, ignoring the filter's price range."""
    tables = Tables(spark, data_dir)
    listings = tables.latest(*listing_filter.columns).filter(
        listing_filter.condition(test_price=False)
    )
    return details.price_series(listings, tables.history)


def bi_extract(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish a wide table of current listings with age and price statistics, replacing the previous version."""
    tables = Tables(spark, data_dir)
    extract_df = extract.bi_extract(
        tables.latest("uf", "cidade", *TRACKED_COLUMNS, *OBSERVED_COLUMNS),
        tables.history,
        tables.assets,
    )
    return hand_over(extract_df, target or new_scratch_path(spark, "extract"))


def price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a price drop alert per saved filter and matching listing, and return the outbox."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark)
    snapshot = tables.latest(*FILTERED_COLUMNS, "link", "observed_at")
    alerts.queue_alerts(store, snapshot, tables.history, tables.saved_filters)
    outbox = store.read(alerts.OUTBOX)
    return outbox.select(
        "filter_id",
        ASSET_KEY,
        "previous_preco",
        "preco",
        "drop_brl",
        "alert_rank",
        "link",
    )
