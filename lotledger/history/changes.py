"""Change detection between snapshots and the latest stored state."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lotledger.history.timeline import (
    with_timeline_measures,
    profile_asset_groups,
    offer,
)
from lotledger.operators.ordered import lag_struct
from lotledger.operators.ranking import first_per_key
from lotledger.operators.skew import Groups
from lotledger.schema import (
    HISTORY_COLUMNS,
    ASSET_KEY,
    LISTING_COLUMNS,
    OBSERVED_COLUMNS,
    TRACKED_COLUMNS,
)

_COUNTED_OUTCOMES = {
    "skipped_late": "late",
    "new_assets": "new",
    "changed_assets": "changed",
}
REPORT_COUNTS = ("assets_seen", *_COUNTED_OUTCOMES)


def get_latest_state(history: DataFrame) -> DataFrame:
    """Return the timestamp and tracked fields of each asset's latest history row."""
    return first_per_key(
        history.select(ASSET_KEY, "observed_at", *TRACKED_COLUMNS),
        [ASSET_KEY],
        [F.desc("observed_at")],
    )


def compare_snapshot(snapshot: DataFrame, history: DataFrame) -> DataFrame:
    """Join each listing to its latest stored state and label it `new`, `changed` or `unchanged`."""
    stored_state = get_latest_state(history).select(
        ASSET_KEY, offer().alias("known"), F.col("observed_at").alias("known_at")
    )
    status = (
        F.when(F.col("known").isNull(), "new")
        .when(F.col("known") == offer(), "unchanged")
        .otherwise("changed")
    )
    return snapshot.join(stored_state, ASSET_KEY, "left").select(
        ASSET_KEY,
        status.alias("status"),
        *TRACKED_COLUMNS,
        *(F.col("known")[name].alias(f"{name}_prev") for name in TRACKED_COLUMNS),
        F.col("known_at").alias("observed_at_prev"),
    )


def diff_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the assets `added`, `removed` or `edited` between two snapshots, with the fields that differ."""
    old, new = F.col("old"), F.col("new")
    listing_struct = F.struct(*LISTING_COLUMNS)
    edited_fields = F.concat_ws(
        ",",
        *(F.when(~old[name].eqNullSafe(new[name]), name) for name in LISTING_COLUMNS),
    )
    return (
        old_snapshot.select(ASSET_KEY, listing_struct.alias("old"))
        .join(
            new_snapshot.select(ASSET_KEY, listing_struct.alias("new")),
            ASSET_KEY,
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .select(
            ASSET_KEY,
            F.when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("edited")
            .alias("difference"),
            F.when(old != new, edited_fields).alias("edited_fields"),
            F.coalesce(new, old)["uf"].alias("uf"),
            old["preco"].alias("preco_before"),
            new["preco"].alias("preco_after"),
        )
    )


def classify_observations(
    snapshots: DataFrame,
    state: DataFrame,
    assets: DataFrame,
    groups: Groups | None = None,
) -> DataFrame:
    """Classify each distinct row of any number of snapshots against the `state` from `get_latest_state`.

    The `outcome` is `late` for a row dated before its asset's `last_seen`, `tracked` for one that is
    no newer than the asset's history, and otherwise `new`, `changed` or `unchanged`. This is equivalent
    to applying the snapshots sequentially: an unchanged row repeats the latest history row, so the
    previous observation can serve as the baseline. `is_unknown` flags assets missing from `assets`.
    """
    observations = snapshots.select(*HISTORY_COLUMNS)
    groups = groups or profile_asset_groups(observations)
    stored_state = state.select(
        ASSET_KEY, offer().alias("known"), F.col("observed_at").alias("known_at")
    )
    observations = groups.join(groups.distinct(observations), stored_state, "left")
    observations = groups.join(
        observations,
        assets.select(ASSET_KEY, "last_seen", F.lit(True).alias("is_stored")),
        "left",
    )

    skip_reason = F.when(F.col("observed_date") < F.col("last_seen"), "late").when(
        F.col("observed_at") <= F.col("known_at"), "tracked"
    )
    observations = with_timeline_measures(
        observations,
        groups,
        before=lag_struct(F.when(skip_reason.isNull(), offer()).alias("offer")),
    )
    baseline = F.coalesce("before.offer", "known")
    change_status = (
        F.when(baseline.isNull(), "new")
        .when(baseline == offer(), "unchanged")
        .otherwise("changed")
    )
    outcome = F.coalesce(skip_reason, change_status).alias("outcome")
    return observations.select(
        *HISTORY_COLUMNS, outcome, F.isnull("is_stored").alias("is_unknown")
    )


def get_rows_to_append(classified: DataFrame) -> DataFrame:
    """Return the observations to append to the history, with their `change_kind`."""
    return classified.filter(_is_appended()).select(
        *HISTORY_COLUMNS, F.col("outcome").alias("change_kind")
    )


def aggregate_skipped_rows(classified: DataFrame) -> DataFrame:
    """Keep the rows to append and aggregate the rest into a `sightings` count per timestamp and outcome."""
    detail_columns = (
        F.when(_is_appended(), F.col(name)).alias(name)
        for name in (ASSET_KEY, *TRACKED_COLUMNS)
    )
    return classified.groupBy(
        *OBSERVED_COLUMNS, "outcome", "is_unknown", *detail_columns
    ).agg(F.count("*").alias("sightings"))


def build_change_report(aggregated: DataFrame) -> DataFrame:
    """Count the total, late, new and changed assets in each snapshot."""
    return aggregated.groupBy("observed_at").agg(*_report_counts())


def compute_change_totals(aggregated: DataFrame) -> Row:
    """Return the report counts across all snapshots, plus `unknown_sightings` for assets not yet stored."""
    return aggregated.agg(
        *_report_counts(),
        _count_observations(F.col("is_unknown")).alias("unknown_sightings"),
    ).first()


def _report_counts() -> list[Column]:
    outcome_counts = (
        _count_observations(F.col("outcome") == outcome).alias(name)
        for name, outcome in _COUNTED_OUTCOMES.items()
    )
    return [_count_observations(F.lit(True)).alias("assets_seen"), *outcome_counts]


def _count_observations(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("sightings"))), F.lit(0))


def _is_appended() -> Column:
    return F.col("outcome").isin("new", "changed")
