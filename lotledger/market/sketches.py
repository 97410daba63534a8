"""Approximate aggregates over the full snapshot archive using small, mergeable sketches."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.schema import ASSET_KEY
from lotledger.sources.scratch import materialize
from lotledger.sources.snapshots import sightings

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# 2^14 registers keep a sketch near 8 KB and its standard error under 1%.
_HLL_LG_CONFIG_K = 14


def estimate_price_quantiles(
    snapshots: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate price quantiles per snapshot at country and state level."""
    estimates = F.percentile_approx(
        "preco", list(QUANTILES.values()), round(1 / rank_error)
    )
    area_level = F.when(F.grouping("uf") == 1, "country").otherwise("state")
    price_stats = (
        sightings(snapshots.dropna(subset="preco"), "uf", "preco")
        .groupingSets([["observed_at"], ["observed_at", "uf"]], "observed_at", "uf")
        .agg(
            area_level.alias("area_level"),
            F.count("*").alias("priced"),
            estimates.alias("estimates"),
        )
    )
    quantiles = (
        F.col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return price_stats.select("observed_at", "area_level", "uf", "priced", *quantiles)


def build_daily_asset_sketches(snapshots: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of asset keys per day and state. Duplicates do not affect a sketch."""
    # Prefix the key because sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.concat(F.lit("#"), ASSET_KEY), _HLL_LG_CONFIG_K)
    return snapshots.groupBy("observed_date", "uf").agg(sketch.alias("sketch"))


def estimate_assets_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct asset count per state for each week and month."""
    periods = (
        F.struct(
            F.lit(grain).alias("period_kind"),
            F.trunc("observed_date", grain).alias("period_start"),
        )
        for grain in ("week", "month")
    )
    with_periods = sketches.select("*", F.inline(F.array(*periods)))
    return with_periods.groupBy("period_kind", "period_start", "uf").agg(
        *_sketch_union_aggregates()
    )


def estimate_assets_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the distinct asset count per state over an inclusive date range."""
    return (
        sketches.filter(F.col("observed_date").between(start_date, end_date))
        .groupBy("uf")
        .agg(*_sketch_union_aggregates())
    )


def find_top_neighbourhoods(
    snapshots: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Return the neighbourhoods that account for at least `min_share` of all observations.

    Deduplication is the only large shuffle. Counts are partially aggregated before the next shuffle,
    so exact counts cost no more than a frequent-items sketch would.
    """
    location_keys = ["uf", "cidade", "bairro"]
    with_location = snapshots.filter(
        (F.col("uf") != "") & (F.col("cidade") != "") & (F.col("bairro") != "")
    )
    counts = materialize(
        sightings(with_location, *location_keys)
        .groupBy(*location_keys)
        .agg(F.count("*").alias("sightings_estimate"))
    )
    total = counts.agg(F.sum("sightings_estimate")).scalar()
    return counts.filter(F.col("sightings_estimate") >= min_share * total)


def _sketch_union_aggregates() -> list[Column]:
    return [
        F.count("*").alias("days_seen"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("assets_estimate"),
    ]
