"""Entry points that run the market analyses on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.market import (
    inventory,
    odds,
    presence,
    price_index,
    prices,
    quality,
    sketches,
    stages,
)
from lotledger.schema import NUMERIC_COLUMNS, TRACKED_COLUMNS
from lotledger.sources.handover import hand_over
from lotledger.sources.scratch import new_scratch_path
from lotledger.sources.tables import Tables


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's transitions between sale stages."""
    return stages.stage_transitions(Tables(spark, data_dir).history)


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel counts and durations per state, from first auction to second auction to direct sale."""
    catalog = Tables(spark, data_dir)
    return stages.compute_stage_funnel(catalog.history, catalog.assets)


def stage_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency, median duration and median price ratio of transitions between stages."""
    return stages.compute_transition_matrix(Tables(spark, data_dir).history)


def price_by_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each asset's prices into one column per stage."""
    return stages.pivot_prices_by_stage(Tables(spark, data_dir).history)


def stage_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings in each stage per run and state."""
    return stages.count_listings_by_stage(Tables(spark, data_dir).snapshots)


def stage_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling of a sale stage to its canonical name."""
    return stages.find_stage_name_variants(Tables(spark, data_dir).history)


def direct_sale_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that an asset reaches direct sale, per state and stage."""
    catalog = Tables(spark, data_dir)
    return odds.compute_direct_sale_probabilities(catalog.history, catalog.assets)


def price_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price drop in the history, in BRL and as a percentage."""
    return prices.price_drops(Tables(spark, data_dir).history)


def price_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find short-lived price changes that reverted to the previous value."""
    return prices.find_price_reversals(Tables(spark, data_dir).history)


def price_at_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price and stage in effect at the time of each asset lookup."""
    catalog = Tables(spark, data_dir)
    return prices.get_price_at_lookup(catalog.lookups, catalog.history)


def top_deals_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most discounted current listings per city."""
    return prices.get_top_deals(
        Tables(spark, data_dir).latest("uf", "cidade", *TRACKED_COLUMNS, "link")
    )


def description_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract property type, area, bedrooms and price per square metre for every current listing."""
    return prices.extract_description_attributes(
        Tables(spark, data_dir).latest("descricao", "preco")
    )


def repeat_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly index of asking prices per state."""
    catalog = Tables(spark, data_dir)
    return price_index.compute_repeat_price_index(catalog.history, catalog.assets)


def delisted_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delisted assets, excluding those missing because of a failed state download."""
    catalog = Tables(spark, data_dir)
    return inventory.delisted_assets(
        catalog.assets, catalog.latest("uf"), catalog.states, catalog.history
    )


def daily_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed assets per state and calendar day."""
    return inventory.compute_daily_inventory(Tables(spark, data_dir).assets)


def time_on_market_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-on-market survival curves per state, treating active listings as right-censored."""
    return inventory.compute_survival_curves(Tables(spark, data_dir).assets)


def month_end_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute market KPIs per state at every past month end."""
    catalog = Tables(spark, data_dir)
    return inventory.compute_month_end_kpis(catalog.history, catalog.assets)


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's continuous listing periods, ignoring gaps from failed state downloads."""
    return presence.compute_listing_periods(Tables(spark, data_dir).snapshots)


def inventory_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assets that stayed, entered, returned and departed, per run and state."""
    return presence.compute_inventory_flow(Tables(spark, data_dir).snapshots)


def source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of consecutive runs in which a state is missing."""
    catalog = Tables(spark, data_dir)
    return presence.find_source_outages(catalog.snapshots, catalog.states)


def source_volume_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's listing count per run with its rolling mean to detect partial loads."""
    return presence.compute_source_volume_trend(Tables(spark, data_dir).snapshots)


def snapshot_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the listing columns of every snapshot."""
    return quality.profile_columns(Tables(spark, data_dir).snapshots)


def discount_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current listings whose discount is inconsistent with their price and appraisal."""
    return quality.find_inconsistent_discounts(
        Tables(spark, data_dir).latest("uf", *NUMERIC_COLUMNS)
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current price outliers per city, often caused by misparsed decimal or thousands separators."""
    return quality.find_price_outliers(
        Tables(spark, data_dir).latest("uf", "cidade", "preco")
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p10, median and p90 prices of every snapshot."""
    return sketches.estimate_price_quantiles(Tables(spark, data_dir).snapshots)


def approx_distinct_assets(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write a sketch per day and state, then merge them to estimate distinct assets per week and month."""
    daily_sketches = sketches.build_daily_asset_sketches(
        Tables(spark, data_dir).snapshots
    )
    return sketches.estimate_assets_per_period(
        hand_over(daily_sketches, output_path or new_scratch_path(spark, "sketches"))
    )


def approx_top_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the neighbourhoods with the largest share of all observations."""
    return sketches.find_top_neighbourhoods(Tables(spark, data_dir).snapshots)
