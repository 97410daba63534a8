"""Map city name variants to a canonical spelling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import fold
from lotledger.operators.skew import salted_join
from lotledger.sources.scratch import materialize


def find_city_name_variants(assets: DataFrame) -> DataFrame:
    """Map each city name variant to the most common spelling among assets with the same state and normalized name."""
    counts = (
        assets.dropna(subset=["uf", "cidade"])
        .groupBy("uf", "cidade")
        .agg(F.count("*").alias("assets"))
    )
    variants = materialize(
        counts.withColumn("folded_name", fold(F.col("cidade")))
    ).filter(F.col("folded_name") != "")
    city_keys = ["uf", "folded_name"]
    canonical_names = variants.groupBy(*city_keys).agg(
        F.min_by("cidade", F.struct(-F.col("assets"), "cidade")).alias("usual_name"),
        F.sum("assets").alias("city_assets"),
    )
    joined_df = salted_join(variants, canonical_names, city_keys)
    return joined_df.select(
        "uf", "cidade", "folded_name", "usual_name", "assets", "city_assets"
    )
