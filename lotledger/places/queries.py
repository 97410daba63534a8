"""Location queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.places import addresses, cities, geocoding
from lotledger.schema import ADDRESS_COLUMNS, ASSET_KEY
from lotledger.sources.handover import hand_over
from lotledger.sources.scratch import new_scratch_path
from lotledger.sources.tables import Tables


def city_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each city name variant to its most common spelling."""
    return cities.find_city_name_variants(Tables(spark, data_dir).assets)


def standardize_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each asset's address into standardized street, number, block and unit components."""
    return addresses.standardize_addresses(
        Tables(spark, data_dir).assets.select(ASSET_KEY, *ADDRESS_COLUMNS)
    )


def geocode_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add cached coordinates to the current listings, then write the result and the addresses still to geocode."""
    catalog = Tables(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark, "geocoding")
    geocoded = hand_over(
        geocoding.geocode(catalog.latest(*ADDRESS_COLUMNS), catalog.geocodes),
        f"{output_dir}/listings",
    )
    hand_over(geocoding.find_uncached_addresses(geocoded), f"{output_dir}/work_list")
    return geocoded.drop(*ADDRESS_COLUMNS)


def map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate geocoded listings by grid cell at three zoom levels."""
    catalog = Tables(spark, data_dir)
    return geocoding.aggregate_by_grid_cell(
        geocoding.geocode(
            catalog.latest(*ADDRESS_COLUMNS, "preco", "desconto"), catalog.geocodes
        )
    )


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours within two kilometres of each geocoded listing."""
    catalog = Tables(spark, data_dir)
    return geocoding.find_nearest_comparables(
        geocoding.geocode(catalog.latest(*ADDRESS_COLUMNS, "preco"), catalog.geocodes)
    )
