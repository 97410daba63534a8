"""Price drop alerts for incoming snapshots. Alerts are written to an outbox table; nothing is sent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotledger.explore.filters import FILTERED_COLUMNS
from lotledger.explore.saved_filters import FilterIndex
from lotledger.history.timeline import with_timeline_measures, profile_asset_groups
from lotledger.operators.ordered import lag_struct
from lotledger.operators.skew import build_key_prefilter
from lotledger.schema import DOUBLE, ASSET_KEY, LONG, TEXT, TIMESTAMP, build_schema
from lotledger.sources.scratch import materialize
from lotledger.sources.store import Step, Store, Table
from lotledger.streaming.sink import start_idempotent_sink

ALERT_INPUT_COLUMNS = (ASSET_KEY, "observed_at", *FILTERED_COLUMNS)

LAST_PRICES = Table(
    "last_prices", build_schema(ASSET_KEY, "observed_at", "preco"), keys=(ASSET_KEY,)
)
LIVE_OUTBOX = Table(
    "live_outbox",
    build_schema(
        filter_id=LONG,
        numero_imovel=TEXT,
        observed_at=TIMESTAMP,
        previous_preco=DOUBLE,
        preco=DOUBLE,
        drop_brl=DOUBLE,
    ),
)


def start_price_alerts_stream(
    snapshots: DataFrame,
    filter_index: FilterIndex,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Queue an alert per matching filter whenever an asset's price drops. Snapshots must arrive oldest first."""

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        asset_groups = profile_asset_groups(batch_df)
        stored_df = step.store.read(LAST_PRICES).transform(
            build_key_prefilter(batch_df.select(ASSET_KEY))
        )
        stored_prices = stored_df.select(
            ASSET_KEY, F.struct("observed_at", "preco").alias("known")
        )
        new_df = asset_groups.join(
            asset_groups.distinct(batch_df), stored_prices, "left"
        ).filter(
            F.col("known").isNull()
            | (F.col("observed_at") > F.col("known.observed_at"))
        )
        lagged_df = with_timeline_measures(
            new_df, asset_groups, before=lag_struct("observed_at", "preco")
        )
        previous_price = F.coalesce("before", "known")["preco"]
        observations = materialize(
            lagged_df.select(*batch_df.columns, previous_price.alias("previous_preco"))
        )

        drop_amount = F.col("previous_preco") - F.col("preco")
        price_drops = observations.filter(
            (F.col("preco") > 0) & (drop_amount > 0)
        ).withColumn("drop_brl", drop_amount)
        step.add(LIVE_OUTBOX, filter_index.match(price_drops))
        latest_prices = observations.groupBy(ASSET_KEY).agg(
            F.max("observed_at").alias("observed_at"),
            F.max_by("preco", "observed_at").alias("preco"),
        )
        step.add(LAST_PRICES, latest_prices)

    return start_idempotent_sink(
        snapshots.select(*ALERT_INPUT_COLUMNS), store, "alerts", process_batch, every
    )
