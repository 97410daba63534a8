"""Integrity checks between the change log and the asset table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.history.timeline import (
    with_timeline_measures,
    profile_asset_groups,
    offer,
)
from lotledger.operators.ordered import lag_struct
from lotledger.schema import ASSET_KEY, TRACKED_COLUMNS


def find_integrity_violations(history: DataFrame, assets: DataFrame) -> DataFrame:
    """Return one row per asset and violation type, with the number of affected history rows."""
    groups = profile_asset_groups(history)
    asset_dates = assets.select(ASSET_KEY, "first_seen", "last_seen")
    joined = groups.join(
        with_timeline_measures(history, groups, before=lag_struct(*TRACKED_COLUMNS)),
        asset_dates,
        "left",
    )
    row_checks = {
        "no_asset_row": F.col("first_seen").isNull(),
        "before_first_seen": F.col("observed_date") < F.col("first_seen"),
        "after_last_seen": F.col("observed_date") > F.col("last_seen"),
        "no_change": F.col("before") == offer(),
    }
    counts = joined.groupBy(ASSET_KEY).agg(
        *(F.count_if(condition).alias(name) for name, condition in row_checks.items())
    )

    zero = F.lit(0).cast("long")
    violations = {
        **{name: F.nullif(F.col(name), zero) for name in row_checks},
        "no_history": F.when(F.col("no_change").isNull(), zero),
        "dates_reversed": F.when(F.col("last_seen") < F.col("first_seen"), zero),
    }
    per_asset = counts.join(asset_dates, ASSET_KEY, "full").withColumns(violations)
    return per_asset.unpivot(
        ASSET_KEY, list(violations), "problem", "history_rows"
    ).dropna(subset="history_rows")
