"""Incremental aggregates that handle late and duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotledger.schema import (
    DATE,
    DOUBLE,
    ASSET_KEY,
    LONG,
    OBSERVED_COLUMNS,
    TEXT,
    TIMESTAMP,
    build_schema,
)
from lotledger.sources.store import Step, Store, Table
from lotledger.streaming.sink import (
    merge_partial_aggregates,
    deduplicate_across_batches,
    start_idempotent_sink,
)

PERIOD_DAYS = 7
DAILY_INPUT_COLUMNS = (ASSET_KEY, *OBSERVED_COLUMNS, "uf", "preco", "desconto")

COUNTED_SIGHTINGS = Table(
    "counted_sightings",
    build_schema(ASSET_KEY, *OBSERVED_COLUMNS),
    part=lambda: F.col("observed_date"),
)
DAILY_TOTALS = Table(
    "daily_totals",
    build_schema(
        "observed_date",
        "uf",
        **dict.fromkeys(("sightings", "priced", "discounted"), LONG),
        **dict.fromkeys(
            ("price_sum", "discount_sum", "min_price", "max_price"), DOUBLE
        ),
    ),
    keys=("observed_date", "uf"),
    part=lambda: F.trunc("observed_date", "month"),
)
COUNTED_LOOKUPS = Table(
    "counted_lookups",
    build_schema(lookup_id=LONG, picked_date=DATE),
    part=lambda: F.col("picked_date"),
)
TRENDING_CITIES = Table(
    "trending_cities",
    build_schema(
        period_start=DATE, uf=TEXT, cidade=TEXT, lookups=LONG, last_picked_at=TIMESTAMP
    ),
    keys=("period_start", "uf", "cidade"),
    part=lambda: F.trunc("period_start", "month"),
)


def start_daily_kpis_stream(
    snapshots: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain totals per day and state; late rows update their event date. Read them with `read_daily_kpis`."""

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        partial_aggs = (
            deduplicate_across_batches(step, COUNTED_SIGHTINGS, batch_df)
            .groupBy(*DAILY_TOTALS.keys)
            .agg(
                F.count("*").alias("sightings"),
                F.count("preco").alias("priced"),
                F.count("desconto").alias("discounted"),
                F.sum("preco").alias("price_sum"),
                F.sum("desconto").alias("discount_sum"),
                F.min("preco").alias("min_price"),
                F.max("preco").alias("max_price"),
            )
        )
        sum_funcs = dict.fromkeys(
            ("sightings", "priced", "discounted", "price_sum", "discount_sum"), F.sum
        )
        merge_partial_aggregates(
            step,
            DAILY_TOTALS,
            partial_aggs,
            {**sum_funcs, "min_price": F.min, "max_price": F.max},
        )

    return start_idempotent_sink(
        snapshots.select(*DAILY_INPUT_COLUMNS), store, "daily", process_batch, every
    )


def read_daily_kpis(store: Store) -> DataFrame:
    """Compute the KPIs per day and state from the stored totals."""
    return store.read(DAILY_TOTALS).select(
        *DAILY_TOTALS.keys,
        "sightings",
        "priced",
        F.try_divide("price_sum", "priced").alias("mean_price"),
        "min_price",
        "max_price",
        F.try_divide("discount_sum", "discounted").alias("mean_discount"),
    )


def start_trending_cities_stream(
    lookups: DataFrame, assets: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Count lookups per city in seven-day sliding windows, one starting each midnight."""
    asset_cities = assets.select(ASSET_KEY, "uf", "cidade").dropna()
    merge_funcs = {"lookups": F.sum, "last_picked_at": F.max}

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        dated_df = batch_df.withColumn("picked_date", F.col("picked_at").cast("date"))
        # Pre-aggregate per asset and day so that popular assets do not skew the join.
        daily_counts = (
            deduplicate_across_batches(step, COUNTED_LOOKUPS, dated_df)
            .groupBy(ASSET_KEY, "picked_date")
            .agg(
                F.count("*").alias("lookups"),
                F.max("picked_at").alias("last_picked_at"),
            )
        )
        partial_aggs = (
            daily_counts.join(asset_cities, ASSET_KEY)
            .withColumn("days_back", F.explode(F.lit(list(range(PERIOD_DAYS)))))
            .groupBy(
                F.date_sub("picked_date", "days_back").alias("period_start"),
                "uf",
                "cidade",
            )
            .agg(
                *(
                    merge_func(name).alias(name)
                    for name, merge_func in merge_funcs.items()
                )
            )
        )
        merge_partial_aggregates(step, TRENDING_CITIES, partial_aggs, merge_funcs)

    return start_idempotent_sink(lookups, store, "trending", process_batch, every)
