"""Asset and state presence across consecutive snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.history.timeline import with_timeline_measures, profile_asset_groups
from lotledger.operators.ordered import (
    lead_struct,
    position,
    lag_struct,
    running_count,
    with_window_measures_by_key,
)
from lotledger.operators.skew import lookup_join
from lotledger.schema import ASSET_KEY
from lotledger.sources.scratch import materialize
from lotledger.sources.snapshots import sightings


def build_run_calendar(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot timestamp, with its `run_no`, `previous_at` and `next_at`."""
    runs = with_window_measures_by_key(
        snapshots.select("observed_at").distinct(),
        [],
        ["observed_at"],
        run_no=position(),
        before=lag_struct("observed_at"),
        after=lead_struct("observed_at"),
    )
    adjacent_timestamps = {
        "previous_at": F.col("before.observed_at"),
        "next_at": F.col("after.observed_at"),
    }
    return runs.withColumns(adjacent_timestamps).drop("before", "after")


def compute_listing_periods(snapshots: DataFrame) -> DataFrame:
    """Return each asset's continuous listing periods (gaps and islands).

    A period ends when the asset is missing from the next snapshot that contains its state, so a failed
    state download does not end it. An asset with a null state is expected in every snapshot.
    """
    observations = snapshots.select(ASSET_KEY, "observed_at", "uf")
    state_runs = observations.select(
        "observed_at", F.explode(F.array("uf", F.lit(None))).alias("uf")
    ).distinct()
    state_calendar = with_window_measures_by_key(
        state_runs, ["uf"], ["observed_at"], due=lead_struct("observed_at")
    )

    asset_groups = profile_asset_groups(observations)
    observations = lookup_join(
        asset_groups.distinct(observations),
        state_calendar,
        ["uf", "observed_at"],
        null_safe=True,
    )
    observations = with_timeline_measures(
        observations, asset_groups, before=lag_struct("due")
    )
    is_period_start = F.col("before").isNull() | (
        F.col("before.due.observed_at") < F.col("observed_at")
    )
    observations = with_timeline_measures(
        observations, asset_groups, spell_no=running_count(is_period_start)
    )
    periods = observations.groupBy(ASSET_KEY, "spell_no").agg(
        F.min("observed_at").alias("first_at"),
        F.max("observed_at").alias("last_at"),
        F.count("*").alias("sightings"),
    )
    return periods.withColumn("spell_no", F.col("spell_no").cast("int"))


def compute_inventory_flow(snapshots: DataFrame) -> DataFrame:
    """Count the assets that stayed, returned, entered and departed, per snapshot and state."""
    observations = snapshots.select(ASSET_KEY, "observed_at", "uf")
    asset_groups = profile_asset_groups(observations)
    window_measures = {
        "before": lag_struct("observed_at"),
        "after": lead_struct("observed_at"),
    }
    timeline = with_timeline_measures(
        asset_groups.distinct(observations), asset_groups, **window_measures
    )
    event_type = (
        F.when(F.col("before").isNull(), "entered")
        .when(F.col("before.observed_at") == F.col("previous_at"), "stayed")
        .otherwise("returned")
    )
    departed_at = F.when(
        ~F.col("next_at").eqNullSafe(F.col("after.observed_at")), F.col("next_at")
    )
    events = F.array(
        F.struct(F.col("observed_at"), event_type.alias("event")),
        F.struct(departed_at.alias("observed_at"), F.lit("departed").alias("event")),
    )
    flows = lookup_join(
        timeline, build_run_calendar(observations), ["observed_at"]
    ).select(F.inline(events), "uf")
    return (
        flows.dropna(subset="observed_at")
        .groupBy("observed_at", "uf")
        .agg(
            F.count_if(F.col("event") != "departed").alias("listed"),
            *(
                F.count_if(F.col("event") == name).alias(name)
                for name in ("stayed", "returned", "entered", "departed")
            ),
        )
    )


def find_source_outages(snapshots: DataFrame, states: DataFrame) -> DataFrame:
    """Return the ranges of consecutive snapshots in which a state is missing."""
    counts = materialize(_count_listings_by_state(snapshots))
    calendar = build_run_calendar(counts)
    state_runs = counts.join(states.select("uf"), "uf").join(calendar, "observed_at")

    # Add sentinel rows before the first run and after the last to detect leading and trailing gaps.
    calendar_bounds = calendar.agg(
        F.struct(
            F.min("observed_at").alias("first"),
            F.max("observed_at").alias("last"),
            F.count("*").alias("runs"),
        )
    )
    state_bounds = states.select("uf", calendar_bounds.scalar().alias("span"))
    start_sentinels = state_bounds.select(
        "uf", F.lit(0).alias("run_no"), F.col("span.first").alias("next_at")
    )
    end_sentinels = state_bounds.select(
        "uf",
        (F.col("span.runs") + 1).alias("run_no"),
        F.col("span.last").alias("previous_at"),
    )
    padded_runs = state_runs.unionByName(
        start_sentinels, allowMissingColumns=True
    ).unionByName(end_sentinels, allowMissingColumns=True)

    gaps = with_window_measures_by_key(
        padded_runs,
        ["uf"],
        ["run_no"],
        after=lead_struct("run_no", "previous_at", "listings"),
    ).select(
        "uf",
        F.col("next_at").alias("first_missing_at"),
        F.col("after.previous_at").alias("last_missing_at"),
        (F.col("after.run_no") - F.col("run_no") - 1).alias("missed_runs"),
        F.col("listings").alias("listings_before"),
        F.col("after.listings").alias("listings_after"),
    )
    return gaps.filter(F.col("missed_runs") > 0)


def compute_source_volume_trend(
    snapshots: DataFrame, lookback_days: int = 7, tolerance: float = 0.25
) -> DataFrame:
    """Compare each state's listing count per snapshot with its rolling mean over the preceding days.

    `finding` is `shrunk` or `swollen` if the relative difference exceeds `tolerance`.
    """
    volumes = materialize(_count_listings_by_state(snapshots)).withColumn(
        "day", F.unix_date(F.col("observed_at").cast("date"))
    )
    daily_totals = volumes.groupBy("uf", "day").agg(
        F.sum("listings").alias("total"), F.count("*").alias("runs")
    )
    lookback_window = (
        Window.partitionBy("uf").orderBy("day").rangeBetween(-lookback_days, -1)
    )
    rolling_mean = F.sum("total").over(lookback_window) / F.sum("runs").over(
        lookback_window
    )
    baselines = daily_totals.select("uf", "day", rolling_mean.alias("usual_listings"))
    ratio = F.col("listings") / F.col("usual_listings")
    finding = F.when(ratio < 1 - tolerance, "shrunk").when(
        ratio > 1 + tolerance, "swollen"
    )
    with_baselines = lookup_join(volumes, baselines, ["uf", "day"], null_safe=True)
    return with_baselines.select(
        "observed_at", "uf", "listings", "usual_listings", finding.alias("finding")
    )


def _count_listings_by_state(snapshots: DataFrame) -> DataFrame:
    return (
        sightings(snapshots, "uf")
        .groupBy("observed_at", "uf")
        .agg(F.count("*").alias("listings"))
    )
