"""A single table of asset lifecycle events: stage transitions, price drops and delistings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.history.timeline import with_timeline_measures, profile_asset_groups
from lotledger.market.inventory import delisted_assets
from lotledger.operators.ordered import lag_struct
from lotledger.schema import DATE, DOUBLE, ASSET_KEY, TEXT, TIMESTAMP, build_schema
from lotledger.sources.folders import create_empty_df

EVENT_KINDS = ("stage_move", "price_drop", "delisted")
EVENTS_SCHEMA = build_schema(
    ASSET_KEY,
    event_kind=TEXT,
    observed_at=TIMESTAMP,
    event_date=DATE,
    uf=TEXT,
    previous_preco=DOUBLE,
    preco=DOUBLE,
    previous_modalidade=TEXT,
    modalidade=TEXT,
)


def build_lifecycle_events(
    snapshot: DataFrame,
    history: DataFrame,
    assets: DataFrame,
    state: DataFrame,
    states: DataFrame,
    kinds: Sequence[str] = EVENT_KINDS,
) -> DataFrame:
    """Return one row per asset and event of the given `kinds`, with previous and new values and `uf` from `assets`.

    A history row can be both a stage transition and a price drop; both are detected in a single pass. Delistings are
    dated by `last_seen` and only have previous values, taken from `state` (the latest history row per asset). Assets
    in `states` that have no snapshot rows at all are not treated as delisted.
    """
    if unknown := set(kinds) - set(EVENT_KINDS):
        raise ValueError(
            f"Unknown kinds of event: {sorted(unknown)}. Choose from {EVENT_KINDS}."
        )
    events = create_empty_df(history.sparkSession, EVENTS_SCHEMA)
    if set(kinds) - {"delisted"}:
        events = events.unionByName(_build_change_events(history, assets, kinds))
    if "delisted" in kinds:
        events = events.unionByName(
            _build_delisting_events(assets, snapshot, states, state),
            allowMissingColumns=True,
        )
    return events


def _build_change_events(
    history: DataFrame, assets: DataFrame, kinds: Sequence[str]
) -> DataFrame:
    previous = F.col("before")
    groups = profile_asset_groups(history)
    conditions = {
        "stage_move": previous.isNotNull()
        & ~previous["modalidade"].eqNullSafe(F.col("modalidade")),
        "price_drop": F.col("preco") < previous["preco"],
    }
    matched_kinds = F.array_compact(
        F.array(
            *(
                F.when(condition, kind)
                for kind, condition in conditions.items()
                if kind in kinds
            )
        )
    )
    events = with_timeline_measures(
        history, groups, before=lag_struct("preco", "modalidade")
    ).select(
        ASSET_KEY,
        F.explode(matched_kinds).alias("event_kind"),
        "observed_at",
        F.col("observed_date").alias("event_date"),
        previous["preco"].alias("previous_preco"),
        "preco",
        previous["modalidade"].alias("previous_modalidade"),
        "modalidade",
    )
    return groups.join(events, assets.select(ASSET_KEY, "uf"), "left").select(
        EVENTS_SCHEMA.names
    )


def _build_delisting_events(
    assets: DataFrame, snapshot: DataFrame, states: DataFrame, state: DataFrame
) -> DataFrame:
    return delisted_assets(assets, snapshot, states, state).select(
        ASSET_KEY,
        F.lit("delisted").alias("event_kind"),
        F.col("last_seen").alias("event_date"),
        "uf",
        F.col("last_preco").alias("previous_preco"),
        F.col("last_modalidade").alias("previous_modalidade"),
    )
