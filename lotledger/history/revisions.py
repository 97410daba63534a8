"""Reports comparing the store before and after a correction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.history.timeline import profile_asset_groups, offer
from lotledger.schema import ASSET_KEY, TRACKED_COLUMNS


def diff_history_versions(
    old_history: DataFrame, new_history: DataFrame, assets: DataFrame
) -> DataFrame:
    """Compare two history versions and label each row `added`, `withdrawn`, `replaced` or `kept`.

    Tracked fields come from the new row if it exists, otherwise the old one. `first_seen` comes from `assets`.
    """
    old = F.col("old")
    new = F.col("new")
    join_keys = [ASSET_KEY, "observed_at"]
    joined = old_history.select(*join_keys, offer().alias("old")).join(
        new_history.select(*join_keys, offer().alias("new")), join_keys, "full"
    )
    revision = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "withdrawn")
        .when(old != new, "replaced")
    )
    diff = joined.select(
        *join_keys,
        revision.otherwise("kept").alias("revision"),
        *(F.coalesce(new, old)[name].alias(name) for name in TRACKED_COLUMNS),
    )
    with_first_seen = profile_asset_groups(new_history).join(
        diff, assets.select(ASSET_KEY, "first_seen"), "left"
    )
    return with_first_seen.select(*diff.columns, "first_seen")


def summarize_assets_after_withdrawal(
    snapshot: DataFrame, history: DataFrame, assets: DataFrame, old_history: DataFrame
) -> DataFrame:
    """Return each asset with counts of its remaining `history_rows` and its `withdrawn_rows`, and an `is_listed` flag."""
    tagged = (
        history.select(ASSET_KEY, F.lit("now").alias("found_in"))
        .union(old_history.select(ASSET_KEY, F.lit("earlier")))
        .union(snapshot.select(ASSET_KEY, F.lit("snapshot")))
    )
    new_count, old_count, snapshot_count = (
        F.count_if(F.col("found_in") == source)
        for source in ("now", "earlier", "snapshot")
    )
    counts = tagged.groupBy(ASSET_KEY).agg(
        new_count.alias("history_rows"),
        (old_count - new_count).alias("withdrawn_rows"),
        (snapshot_count > 0).alias("is_listed"),
    )
    return assets.join(counts, ASSET_KEY, "left").fillna(
        {"history_rows": 0, "withdrawn_rows": 0, "is_listed": False}
    )
