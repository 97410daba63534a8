"""Point-in-time join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.ordered import (
    forward_fill,
    backward_fill,
    with_window_measures,
)
from lotledger.operators.skew import Groups


def asof_join(
    events: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    event_time_col: str,
    version_time_col: str,
    groups: Groups | None = None,
) -> DataFrame:
    """Join each event to the version in effect at the event time and to the following version.

    The `current` struct is the key's latest version at or before the event, and `next` is the first
    version after it; either may be null. Versions must have non-null keys and be unique per key and time.
    The inputs are unioned and sorted, so the cost per key scales with events + versions, rather than
    events * versions as in a range join. Pass `groups` to skip measuring key skew.
    """
    value_columns = [name for name in versions.columns if name not in keys]
    timeline = events.withColumns(
        {"_time": F.col(event_time_col), "_is_event": F.lit(True)}
    ).unionByName(
        versions.select(
            *keys,
            F.col(version_time_col).alias("_time"),
            F.lit(False).alias("_is_event"),
            F.struct(*value_columns).alias("_version"),
        ),
        allowMissingColumns=True,
    )
    # Add a hash tiebreaker so that a skewed key can be split between events with the same timestamp.
    timeline = timeline.withColumn("_tie", F.xxhash64(*events.columns))
    matched = with_window_measures(
        timeline,
        groups or Groups.measure(timeline, keys),
        ["_time", "_is_event", "_tie"],
        current=forward_fill(F.col("_version")),
        next=backward_fill(F.col("_version")),
    )
    return matched.filter("_is_event").select(*events.columns, "current", "next")
