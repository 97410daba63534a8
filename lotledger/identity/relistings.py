"""Detection of properties relisted under a new asset ID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.identity.duplicates import property_match_keys
from lotledger.market.inventory import filter_valid_assets
from lotledger.operators.asof import asof_join
from lotledger.operators.graphs import find_roots
from lotledger.operators.ranking import first_per_key
from lotledger.operators.skew import Groups, salted_join
from lotledger.schema import ASSET_KEY
from lotledger.sources.scratch import materialize


def find_previous_listings(assets: DataFrame, max_gap_days: int = 90) -> DataFrame:
    """Find each relisted asset's `previous_imovel`: the last listing with the same link or address to end before it began."""
    match_keys = assets.select(
        ASSET_KEY,
        "first_seen",
        "last_seen",
        F.explode(property_match_keys()).alias("mark"),
    ).dropna()
    delistings = match_keys.groupBy(
        "mark", F.date_add("last_seen", 1).alias("free_from")
    ).agg(F.min(ASSET_KEY).alias("number"))
    groups = Groups.measure(match_keys, ["mark"])
    candidates = asof_join(
        match_keys.drop("last_seen"),
        delistings,
        ["mark"],
        "first_seen",
        "free_from",
        groups,
    )
    recent_candidates = candidates.filter(
        F.datediff("first_seen", "current.free_from") < max_gap_days
    )
    best_matches = first_per_key(
        recent_candidates.select(ASSET_KEY, "current.*"),
        [ASSET_KEY],
        [F.desc("free_from"), "number"],
    )
    return best_matches.select(ASSET_KEY, F.col("number").alias("previous_imovel"))


def build_relisting_chains(assets: DataFrame, max_gap_days: int = 90) -> DataFrame:
    """Trace each asset back to its property's first listing and compute the total days on market."""
    assets = filter_valid_assets(assets)
    edges = materialize(find_previous_listings(assets, max_gap_days))
    origins = assets.select(
        F.col(ASSET_KEY).alias("root"), F.col("first_seen").alias("origin_first_seen")
    )
    roots = salted_join(
        find_roots(edges.toDF("node", "parent")), origins, ["root"]
    ).withColumnRenamed("node", ASSET_KEY)
    return assets.join(edges.join(roots, ASSET_KEY), ASSET_KEY, "left").select(
        ASSET_KEY,
        "previous_imovel",
        F.coalesce("root", ASSET_KEY).alias("origin_imovel"),
        F.coalesce("steps", F.lit(0)).alias("relistings"),
        F.datediff("last_seen", F.coalesce("origin_first_seen", "first_seen")).alias(
            "total_days"
        ),
    )
