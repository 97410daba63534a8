"""Duplicate asset detection by exact or fuzzy address match, or by shared link."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.text import all_non_empty, fold
from lotledger.operators.graphs import connected_components
from lotledger.operators.misspellings import find_fuzzy_matches
from lotledger.operators.skew import Groups, salted_join
from lotledger.schema import ADDRESS_COLUMNS, ASSET_KEY
from lotledger.sources.scratch import materialize

_CITY_KEY = ("uf", "cidade")


def property_match_keys() -> Column:
    """Return an array of an asset's match keys: its full address and its link, each null if missing or incomplete."""
    address = F.when(
        all_non_empty(*ADDRESS_COLUMNS), F.to_json(F.array(*ADDRESS_COLUMNS))
    )
    link = F.when(all_non_empty("link"), F.to_json(F.array("link")))
    return F.array(address, link)


def find_near_duplicate_addresses(assets: DataFrame) -> DataFrame:
    """Find all asset pairs in the same city whose addresses have the same numbers and an edit distance of 1 or 2."""
    normalized = assets.dropna(subset=ADDRESS_COLUMNS).select(
        ASSET_KEY, *_CITY_KEY, fold(F.col("endereco")).alias("text")
    )
    asset_addresses = materialize(normalized).filter(F.col("text") != "")
    address_counts = asset_addresses.groupBy(*_CITY_KEY, "text").agg(
        F.count("*").alias("assets")
    )
    address_counts = materialize(
        address_counts.withColumn(
            "numbers", F.trim(F.regexp_replace("text", "[^0-9]+", " "))
        )
    )
    pairs = _order_pairs_by_frequency(
        find_fuzzy_matches(address_counts, [*_CITY_KEY, "numbers"], "text"),
        address_counts,
    )

    # Either address may be a hot key. Join the less frequent one first, so the more frequent one is
    # handled by a join salted by asset.
    groups = Groups.measure(asset_addresses, [*_CITY_KEY, "text"])
    partial_pairs = (
        groups.join(asset_addresses, pairs)
        .drop("text")
        .withColumnsRenamed({ASSET_KEY: "partner", "commoner": "text"})
    )
    id_columns = F.least(ASSET_KEY, "partner").alias("imovel_a"), F.greatest(
        ASSET_KEY, "partner"
    ).alias("imovel_b")
    return groups.join(asset_addresses, partial_pairs).select(
        *id_columns, *_CITY_KEY, "edit_distance"
    )


def group_assets_by_property(assets: DataFrame) -> DataFrame:
    """Assign each asset to its connected component in the graph of shared addresses and links.

    Assets that share a match key are each connected to the smallest asset ID among them, so a key
    with n assets produces n - 1 edges.
    """
    normalized = materialize(
        assets.select(
            ASSET_KEY,
            "link",
            *(fold(F.col(name)).alias(name) for name in ADDRESS_COLUMNS),
        )
    )
    match_keys = normalized.select(
        F.col(ASSET_KEY).alias("b"), F.explode(property_match_keys()).alias("mark")
    ).dropna()
    shared_keys = (
        match_keys.groupBy("mark")
        .agg(F.min("b").alias("a"), F.count("*").alias("assets"))
        .filter(F.col("assets") > 1)
    )
    components = connected_components(
        salted_join(match_keys, shared_keys, ["mark"])
    ).withColumnRenamed("node", ASSET_KEY)

    labelled = assets.join(components, ASSET_KEY, "left").withColumn(
        "group_imovel", F.coalesce("root", ASSET_KEY)
    )
    members = materialize(
        labelled.select(ASSET_KEY, "group_imovel", "first_seen", "last_seen")
    )
    group_stats = members.groupBy("group_imovel").agg(
        F.count("*").alias("group_size"),
        F.min("first_seen").alias("group_first_seen"),
        F.max("last_seen").alias("group_last_seen"),
    )
    return salted_join(
        members.select(ASSET_KEY, "group_imovel"), group_stats, ["group_imovel"]
    ).select(ASSET_KEY, *group_stats.columns)


def _order_pairs_by_frequency(pairs: DataFrame, address_counts: DataFrame) -> DataFrame:
    """Order each pair so that `text` is the address with fewer assets and `commoner` is the other."""
    for side in ("a", "b"):
        side_counts = address_counts.select(
            *_CITY_KEY,
            F.col("text").alias(f"text_{side}"),
            F.col("assets").alias(f"assets_{side}"),
        )
        pairs = pairs.join(side_counts, [*_CITY_KEY, f"text_{side}"])
    a = F.col("text_a")
    b = F.col("text_b")
    a_is_rarer = F.col("assets_a") <= F.col("assets_b")
    return pairs.select(
        *_CITY_KEY,
        F.when(a_is_rarer, a).otherwise(b).alias("text"),
        F.when(a_is_rarer, b).otherwise(a).alias("commoner"),
        "edit_distance",
    )
