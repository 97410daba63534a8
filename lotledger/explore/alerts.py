"""Price drop alerts for saved filters. Alerts are written to an outbox table; nothing is sent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.explore.filters import has_prices
from lotledger.explore.saved_filters import FilterIndex
from lotledger.history.changes import get_latest_state
from lotledger.operators.ordered import with_row_number
from lotledger.schema import DOUBLE, INT, ASSET_KEY, LONG, build_schema
from lotledger.sources.snapshots import get_latest_observed_at
from lotledger.sources.store import Store, Table

OUTBOX = Table(
    "outbox",
    build_schema(
        ASSET_KEY,
        "observed_at",
        "preco",
        "link",
        filter_id=LONG,
        previous_preco=DOUBLE,
        drop_brl=DOUBLE,
        alert_rank=INT,
    ),
)


def find_price_drop_alerts(
    snapshot: DataFrame, history: DataFrame, saved_filters: DataFrame
) -> DataFrame:
    """Return each saved filter's matching listings whose price dropped in this snapshot, ranked by largest drop."""
    previous_state = get_latest_state(
        history.filter(F.col("observed_at") < get_latest_observed_at(snapshot))
    )
    price_drop = F.col("previous_preco") - F.col("preco")
    reduced_listings = snapshot.join(
        previous_state.select(ASSET_KEY, F.col("preco").alias("previous_preco")),
        ASSET_KEY,
    ).filter(price_drop > 0)
    matches = FilterIndex.build(saved_filters).match(
        reduced_listings, has_prices(snapshot)
    )
    alerts = matches.select(
        "filter_id",
        ASSET_KEY,
        "observed_at",
        "previous_preco",
        "preco",
        price_drop.alias("drop_brl"),
        "link",
    )
    return with_row_number(
        alerts.withColumn("rise", -price_drop),
        ["filter_id"],
        ["rise", ASSET_KEY],
        "alert_rank",
    ).drop("rise")


def queue_alerts(
    store: Store, snapshot: DataFrame, history: DataFrame, saved_filters: DataFrame
) -> None:
    """Append the snapshot's alerts to the outbox, skipping any that are already queued."""
    queued = store.read(OUTBOX).filter(
        F.col("observed_at") == get_latest_observed_at(snapshot)
    )
    alerts = find_price_drop_alerts(snapshot, history, saved_filters)
    with store.step() as step:
        step.add(OUTBOX, alerts.join(queued, ["filter_id", ASSET_KEY], "left_anti"))
