"""Geocode listings from cached geocoder results. No external service is called."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.geo import EARTH_RADIUS_M, to_ecef, great_circle_m
from lotledger.functions.text import all_non_empty
from lotledger.operators.neighbours import find_nearest_neighbours
from lotledger.operators.skew import salted_join
from lotledger.operators.summaries import summarize
from lotledger.schema import ADDRESS_COLUMNS, ASSET_KEY
from lotledger.sources.scratch import materialize

CELLS_PER_DEGREE = (1, 10, 100)


def geocode(listings: DataFrame, cache: DataFrame) -> DataFrame:
    """Add `geocode_status`, plus `entry_id`, `lat` and `lon` from the latest successful lookup for each address."""
    recency = F.when(
        F.col("lat").isNotNull() & F.col("lon").isNotNull(),
        F.struct("geocoded_at", "entry_id"),
    )
    latest_geocodes = cache.groupBy(*ADDRESS_COLUMNS).agg(
        F.max_by(F.struct("entry_id", "lat", "lon"), recency).alias("position"),
        F.count("*").alias("entries"),
    )
    status = (
        F.when(F.col("position").isNotNull(), "located")
        .when(~all_non_empty(*ADDRESS_COLUMNS), "no_address")
        .when(F.col("entries") > 0, "failed")
        .otherwise("unknown")
    )
    joined_df = salted_join(listings, latest_geocodes, ADDRESS_COLUMNS, "left")
    return joined_df.select(
        *listings.columns, status.alias("geocode_status"), "position.*"
    )


def find_uncached_addresses(geocoded: DataFrame) -> DataFrame:
    """Return the distinct addresses that have no entry in the geocode cache."""
    return (
        geocoded.filter(F.col("geocode_status") == "unknown")
        .select(*ADDRESS_COLUMNS)
        .distinct()
    )


def aggregate_by_grid_cell(geocoded: DataFrame) -> DataFrame:
    """Aggregate geocoded listings by grid cell at each zoom level."""
    resolution = F.col("cells_per_degree")
    listing_cells = (
        geocoded.dropna(subset="lat")
        .withColumn("cells_per_degree", F.explode(F.lit(list(CELLS_PER_DEGREE))))
        .withColumns(
            {
                "cell_y": F.floor(F.col("lat") * resolution),
                "cell_x": F.floor(F.col("lon") * resolution),
            }
        )
    )
    keys = ["cells_per_degree", "cell_y", "cell_x"]
    cell_stats = summarize(
        listing_cells,
        keys,
        counts={"listings": "*"},
        minima={"min_price": "preco"},
        medians={"median_price": "preco"},
        means={"mean_discount": "desconto"},
    )
    return cell_stats.select(
        *keys, "listings", "min_price", "median_price", "mean_discount"
    )


def find_nearest_comparables(
    geocoded: DataFrame, k: int = 5, max_distance_m: float = 2000
) -> DataFrame:
    """Find each listing's `k` nearest neighbours and price ratios, using only geocoded listings with a positive price."""
    location = F.struct(
        F.lit(0).cast("long").alias("group"),
        *to_ecef(F.col("lat"), F.col("lon")),
        "lat",
        "lon"
    )
    valid_df = geocoded.dropna(subset="lat").filter(F.col("preco") > 0)
    listings = materialize(valid_df.select(ASSET_KEY, "preco", location.alias("site")))
    return find_nearest_neighbours(
        listings, listings, ASSET_KEY, k, EARTH_RADIUS_M, max_distance_m, great_circle_m
    ).select(
        ASSET_KEY,
        F.col("rank").alias("neighbour_rank"),
        F.col("neighbour")[ASSET_KEY].alias("neighbour_imovel"),
        F.col("distance").alias("distance_m"),
        (F.col("preco") / F.col("neighbour.preco")).alias("price_ratio"),
    )
