"""Select snapshots from a table that contains multiple runs and exact duplicate rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.times import time_literal
from lotledger.schema import ASSET_KEY


def get_latest_observed_at(snapshots: DataFrame) -> Column:
    """Return the maximum `observed_at` as a literal, which enables data skipping. Null if the input is empty."""
    return time_literal(snapshots.agg(F.max("observed_at").cast("string")).first()[0])


def get_latest_run_rows(snapshots: DataFrame) -> DataFrame:
    """Return the latest run's rows, including duplicates. Also filters on the date for partition pruning."""
    latest_at = get_latest_observed_at(snapshots)
    return snapshots.filter(
        (F.col("observed_date") == latest_at.cast("date"))
        & (F.col("observed_at") == latest_at)
    )


def get_latest_snapshot(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return one row per asset in the latest run. Pass `columns` to drop all other columns before the shuffle."""
    latest_df = get_latest_run_rows(snapshots)
    return (
        latest_df.select(*dict.fromkeys((ASSET_KEY, *columns)))
        if columns
        else latest_df
    ).distinct()


def sightings(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return one row per asset and run, with `columns`. Partial aggregation drops duplicates before the shuffle."""
    return snapshots.select(ASSET_KEY, "observed_at", *columns).distinct()
