"""Incremental updates to the asset table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.schema import DESCRIPTIVE_COLUMNS, ASSET_KEY


def build_assets_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """Aggregate snapshots per asset: latest descriptive fields and timestamp, and first and last seen dates.

    `sightings` is the asset's row count, including duplicates.
    """
    observed_assets = snapshots.groupBy(ASSET_KEY).agg(
        F.max_by(F.struct(*DESCRIPTIVE_COLUMNS), "observed_at").alias("newest"),
        F.max("observed_at").alias("observed_at"),
        F.min("observed_date").alias("first_seen"),
        F.max("observed_date").alias("last_seen"),
        F.count("*").alias("sightings"),
    )
    return observed_assets.select(
        ASSET_KEY, "newest.*", "observed_at", "first_seen", "last_seen", "sightings"
    )


def build_asset_upserts(observed_assets: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the rows to upsert into `assets`.

    An existing asset keeps its `first_seen`, and all its descriptive fields are overwritten, even
    with nulls. It is skipped if its stored `last_seen` is later than the incoming one.
    """
    stored = assets.select(
        ASSET_KEY, F.struct("first_seen", "last_seen").alias("stored")
    )
    is_current = F.col("stored").isNull() | (
        F.col("last_seen") >= F.col("stored.last_seen")
    )
    return (
        observed_assets.join(stored, ASSET_KEY, "left")
        .filter(is_current)
        .select(
            ASSET_KEY,
            *DESCRIPTIVE_COLUMNS,
            F.coalesce("stored.first_seen", "first_seen").alias("first_seen"),
            "last_seen",
        )
    )


def build_out_of_order_upserts(
    observed_assets: DataFrame, assets: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Like `build_asset_upserts`, but for out-of-order observations. The result includes the `watermarks` columns.

    For each asset previously updated this way, `watermarks` holds the `observed_at` of its stored descriptive fields
    and whether such an update first inserted it (`discovered`), in which case `first_seen` can still move earlier.
    """
    new = F.col("new")
    stored = F.col("stored")
    watermark = F.col("clock")
    asset_struct = F.struct(*DESCRIPTIVE_COLUMNS, "first_seen", "last_seen")
    joined = (
        observed_assets.select(ASSET_KEY, "observed_at", asset_struct.alias("new"))
        .join(assets.select(ASSET_KEY, asset_struct.alias("stored")), ASSET_KEY, "left")
        .join(
            watermarks.select(
                ASSET_KEY, F.struct("observed_at", "discovered").alias("clock")
            ),
            ASSET_KEY,
            "left",
        )
    )
    is_stale = (new["last_seen"] < stored["last_seen"]) | (
        F.col("observed_at") <= watermark["observed_at"]
    )
    is_newer = ~F.coalesce(is_stale, F.lit(False))
    discovered = F.coalesce(watermark["discovered"], stored.isNull())
    latest = F.when(is_newer, new).otherwise(stored)
    first_seen = F.least(stored["first_seen"], F.when(discovered, new["first_seen"]))
    return joined.filter(is_newer | (first_seen < stored["first_seen"])).select(
        ASSET_KEY,
        *(latest[name].alias(name) for name in (*DESCRIPTIVE_COLUMNS, "last_seen")),
        first_seen.alias("first_seen"),
        F.greatest("observed_at", watermark["observed_at"]).alias("observed_at"),
        discovered.alias("discovered"),
    )
