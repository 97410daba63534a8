"""KPI aggregations for the listing explorer."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.explore.filters import ListingFilter, price_ceiling
from lotledger.functions.display import (
    money_text,
    percent_text,
    time_text,
    whole_number_text,
)
from lotledger.operators.summaries import summarize
from lotledger.schema import ASSET_KEY

AREA_COLUMNS = ("uf", "cidade", "bairro")
AREA_LEVELS = ("country", "state", "city", "neighbourhood")
KPIS = ("listings", "mean_price", "median_price", "mean_discount")


def summarize_snapshot(snapshot: DataFrame) -> DataFrame:
    """Return one row with the snapshot's timestamp, listing count, distinct state count and maximum price."""
    return snapshot.agg(
        F.max("observed_at").alias("updated_at"),
        F.count("*").alias("total_listings"),
        F.count_distinct("uf").alias("states"),
        price_ceiling().alias("price_max"),
    )


def compute_listing_kpis(
    listings: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Compute listing count, mean price, exact median price and mean discount, overall or per group."""
    kpis = summarize(
        listings,
        group_keys,
        counts={"listings": ASSET_KEY},
        means={"mean_price": "preco", "mean_discount": "desconto"},
        medians={"median_price": "preco"},
    )
    return kpis.select(*group_keys, *KPIS)


def overview(snapshot: DataFrame, listing_filter: ListingFilter) -> DataFrame:
    """Return one row combining the full snapshot's summary with KPIs for the filtered listings."""
    summary = summarize_snapshot(snapshot)
    summary_row = summary.withColumn(
        "updated_at", F.col("updated_at").cast("string")
    ).first()
    summary_columns = (
        F.lit(summary_row[field.name]).cast(field.dataType).alias(field.name)
        for field in summary.schema
    )
    return compute_listing_kpis(
        snapshot.filter(listing_filter.condition(test_price=summary_row.price_max > 0))
    ).select(*summary_columns, *KPIS)


def overview_text(overview_df: DataFrame) -> DataFrame:
    """Format the overview for display, setting `notice` when there are no listings to show."""
    formatters = {
        "updated_at": time_text,
        "total_listings": whole_number_text,
        "states": whole_number_text,
        "price_max": money_text,
        "listings": whole_number_text,
        "mean_price": money_text,
        "median_price": money_text,
        "mean_discount": percent_text,
    }
    notice = F.when(
        F.col("total_listings") == 0,
        "There is no snapshot yet. Ingest the lists first.",
    ).when(F.col("listings") == 0, "No listing passes the filter.")
    return overview_df.select(
        *(formatter(F.col(name)).alias(name) for name, formatter in formatters.items()),
        notice.alias("notice"),
    )


def compute_kpi_rollup(snapshot: DataFrame) -> DataFrame:
    """Compute KPIs at the country, state, city and neighbourhood levels."""
    null_string = F.lit(None).cast("string")
    area_structs = (
        F.struct(
            F.lit(level).alias("area_level"),
            *(
                (F.col(name) if name in AREA_COLUMNS[:depth] else null_string).alias(
                    name
                )
                for name in AREA_COLUMNS
            ),
        )
        for depth, level in enumerate(AREA_LEVELS)
    )
    exploded = snapshot.select(
        F.inline(F.array(*area_structs)), ASSET_KEY, "preco", "desconto"
    )
    # The placeholder guarantees a country total for an empty snapshot. Its asset key is null, so it is not counted.
    placeholder = snapshot.sparkSession.range(1, numPartitions=1).select(
        F.lit("country").alias("area_level")
    )
    return compute_listing_kpis(
        exploded.unionByName(placeholder, allowMissingColumns=True),
        ["area_level", *AREA_COLUMNS],
    )
