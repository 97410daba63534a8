"""Entry points that train and apply the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lotledger.models import appraisal, delisting, price_cuts, recommendations, segments
from lotledger.schema import NUMERIC_COLUMNS
from lotledger.sources.store import Store
from lotledger.sources.tables import Tables


def appraisal_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every current listing's value, for imputing missing appraisals and checking suspect ones."""
    snapshot = Tables(spark, data_dir).latest(
        "uf", "cidade", "bairro", "endereco", "descricao", "valor_avaliacao"
    )
    return appraisal.estimate_appraisals(snapshot).publish(
        Store.scratch(spark), "appraisals"
    )


def price_drop_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a price drop within 30 days for each recent offer."""
    return price_cuts.predict_price_drops(Tables(spark, data_dir).history).publish(
        Store.scratch(spark), "drop_chances"
    )


def delisting_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each listed asset is delisted within 60 days."""
    catalog = Tables(spark, data_dir)
    result = delisting.predict_delistings(catalog.assets, catalog.history)
    return result.publish(Store.scratch(spark), "delisting_chances")


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster current listings into eight segments by price, appraisal and discount."""
    return segments.segment_listings(Tables(spark, data_dir).latest(*NUMERIC_COLUMNS))


def similar_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five similar current listings for each asset that a user looked up."""
    catalog = Tables(spark, data_dir)
    snapshot = catalog.latest("uf", "cidade", "bairro", "descricao", "preco")
    return recommendations.find_similar_listings(
        catalog.lookups, snapshot, catalog.assets, catalog.history
    )
