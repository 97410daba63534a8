"""Entity resolution queries over the asset table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.identity import duplicates, relistings
from lotledger.sources.tables import Tables


def near_duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return asset pairs whose addresses differ only by a misspelling."""
    return duplicates.find_near_duplicate_addresses(Tables(spark, data_dir).assets)


def same_property_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group asset IDs by property using shared addresses and links."""
    return duplicates.group_assets_by_property(Tables(spark, data_dir).assets)


def relisting_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each asset back through its previous listings."""
    return relistings.build_relisting_chains(Tables(spark, data_dir).assets)
