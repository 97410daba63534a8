"""Change log rebuilds and compaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.history.timeline import (
    with_timeline_measures,
    profile_asset_groups,
    filter_changed_rows,
)
from lotledger.operators.ordered import (
    lead_struct,
    group_sum,
    position,
    lag_struct,
    with_window_measures,
)
from lotledger.schema import HISTORY_COLUMNS


def replay_history(snapshots: DataFrame) -> DataFrame:
    """Rebuild the change log from scratch, as if the snapshots were processed sequentially."""
    observations = snapshots.select(*HISTORY_COLUMNS)
    groups = profile_asset_groups(observations)
    return filter_changed_rows(groups.distinct(observations), groups)


def merge_late_snapshots(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Merge snapshots of any age into the change log in event-time order. `origin` is each row's source table."""
    observations = (
        history.select(*HISTORY_COLUMNS)
        .withColumn("origin", F.lit("history"))
        .unionByName(
            snapshots.select(*HISTORY_COLUMNS).withColumn("origin", F.lit("snapshot"))
        )
    )
    groups = profile_asset_groups(observations)
    # On a timestamp tie, the history row sorts first and the snapshot row is dropped.
    order_by = ["observed_at", "origin"]
    with_previous = with_window_measures(
        groups.distinct(observations, order_by),
        groups,
        order_by,
        before=lag_struct("observed_at"),
    )
    deduplicated = with_previous.filter(
        ~F.col("observed_at").eqNullSafe(F.col("before.observed_at"))
    ).drop("before")
    return filter_changed_rows(deduplicated, groups)


def compact_history(history: DataFrame) -> DataFrame:
    """Keep only rows that record a change, each with the number of consecutive duplicates removed after it."""
    groups = profile_asset_groups(history)
    changed_rows = filter_changed_rows(
        history, groups, place=position(), last_place=group_sum(F.lit(1))
    )
    with_next = with_timeline_measures(changed_rows, groups, after=lead_struct("place"))
    removed_count = F.coalesce(F.col("after.place") - 1, "last_place") - F.col("place")
    return with_next.select(*HISTORY_COLUMNS, removed_count.alias("removed_rows"))
