"""Denormalized extract of current listings for BI tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.numbers import percent_of, positive_or_null
from lotledger.history.timeline import with_timeline_measures
from lotledger.operators.ordered import lag_struct
from lotledger.schema import ASSET_KEY, TRACKED_COLUMNS
from lotledger.sources.snapshots import get_latest_observed_at


def bi_extract(snapshot: DataFrame, history: DataFrame, assets: DataFrame) -> DataFrame:
    """Enrich each listing with its days listed and statistics over its historical and current prices."""
    price = F.col("preco")
    prior_history = history.filter(
        price.isNotNull() & (F.col("observed_at") < get_latest_observed_at(snapshot))
    )
    stats_struct = F.struct(
        F.min_by(price, "observed_at").alias("first"),
        F.max_by(price, "observed_at").alias("last"),
        F.min(price).alias("least"),
        F.max(price).alias("greatest"),
        F.count_if(price < F.col("before.preco")).alias("cuts"),
    )
    price_stats = (
        with_timeline_measures(prior_history, before=lag_struct("preco"))
        .groupBy(ASSET_KEY)
        .agg(stats_struct.alias("past"))
    )

    first_seen = F.coalesce("first_seen", "observed_date")
    current_drop_flag = F.when(price < F.col("past.last"), 1).otherwise(0)
    listings = snapshot.join(price_stats, ASSET_KEY, "left").join(
        assets.select(ASSET_KEY, "first_seen"), ASSET_KEY, "left"
    )
    return listings.select(
        ASSET_KEY,
        "uf",
        "cidade",
        *TRACKED_COLUMNS,
        first_seen.alias("first_seen"),
        F.datediff("observed_date", first_seen).alias("days_listed"),
        F.coalesce("past.first", price).alias("first_preco"),
        F.least("past.least", price).alias("min_preco"),
        F.greatest("past.greatest", price).alias("max_preco"),
        (F.coalesce("past.cuts", F.lit(0)) + current_drop_flag).alias("price_cuts"),
    ).withColumn(
        "change_percent",
        percent_of(price - F.col("first_preco"), positive_or_null("first_preco")),
    )
