"""Window operations partitioned by asset and ordered by observation time."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.ordered import WindowMeasure, lag_struct, with_window_measures
from lotledger.operators.skew import Groups
from lotledger.schema import ASSET_KEY, TRACKED_COLUMNS


def offer() -> Column:
    """Return the tracked fields as a struct. Struct comparison is exact and treats null fields as equal."""
    return F.struct(*TRACKED_COLUMNS)


def profile_asset_groups(rows: DataFrame, at_most: float = math.inf) -> Groups:
    """Profile asset key skew for reuse across steps. `at_most` is a known upper bound on rows per asset."""
    return Groups.measure(rows, [ASSET_KEY], at_most)


def with_timeline_measures(
    rows: DataFrame, assets: Groups | None = None, **measures: WindowMeasure
) -> DataFrame:
    """Add `measures` over a window partitioned by asset and ordered by `observed_at`."""
    return with_window_measures(
        rows, assets or profile_asset_groups(rows), ["observed_at"], **measures
    )


def filter_changed_rows(
    rows: DataFrame, assets: Groups | None = None, **measures: WindowMeasure
) -> DataFrame:
    """Keep each asset's first row and any row whose tracked fields differ from the previous row.

    `measures` are computed over all rows, before filtering.
    """
    with_previous = with_timeline_measures(
        rows, assets, _before=lag_struct(*TRACKED_COLUMNS), **measures
    )
    return with_previous.filter(~offer().eqNullSafe(F.col("_before"))).drop("_before")
