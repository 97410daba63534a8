"""Build one typed, deduplicated snapshot per run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.times import observation_time
from lotledger.ingest.records import has_valid_key
from lotledger.operators.ranking import first_per_key
from lotledger.operators.skew import LookupTable
from lotledger.schema import (
    ASSET_KEY,
    LISTING_COLUMNS,
    OBSERVED_COLUMNS,
    SNAPSHOT_COLUMNS,
    TRACKED_COLUMNS,
)

READ_ORDER = ("source_rank", "file_id", "record_no")


def with_run_timestamps(runs: DataFrame) -> DataFrame:
    """Add the `observed_at` and `observed_date` shared by all listings in a run."""
    observed_at = observation_time(F.col("started_utc"))
    return runs.withColumns(
        {"observed_at": observed_at, "observed_date": observed_at.cast("date")}
    )


def get_ranked_listings(records: DataFrame, states: DataFrame) -> DataFrame:
    """Return records with a valid key from known states, including the `READ_ORDER` columns."""
    state_ranks = LookupTable.measure(
        states.select(F.col("uf").alias("source_uf"), "source_rank")
    )
    return state_ranks.join(records.filter(has_valid_key()), ["source_uf"])


def deduplicate_listings(
    records: DataFrame, runs: DataFrame, states: DataFrame
) -> DataFrame:
    """Keep the first record in read order for each known run and asset, and add the run's timestamps."""
    listings = get_ranked_listings(records, states).select(
        "run_id", "source_uf", *READ_ORDER, *LISTING_COLUMNS
    )
    run_timestamps = LookupTable.measure(
        with_run_timestamps(runs).select("run_id", "started_utc", *OBSERVED_COLUMNS)
    )
    return run_timestamps.join(
        first_per_key(listings, ["run_id", ASSET_KEY], READ_ORDER), ["run_id"]
    )


def build_snapshots(
    records: DataFrame, runs: DataFrame, states: DataFrame
) -> DataFrame:
    """Build snapshots for all parsed runs, with `run_id`, `started_utc` and the 13 snapshot columns."""
    return deduplicate_listings(records, runs, states).select(
        "run_id", "started_utc", *SNAPSHOT_COLUMNS
    )


def deduplicate_by_best_discount(listings: DataFrame) -> DataFrame:
    """Keep the record with the highest discount per run and asset, breaking ties by read order."""
    read_position = F.struct(*READ_ORDER)
    sort_key = F.struct(F.col("desconto").isNull(), -F.col("desconto"), *READ_ORDER)
    best_listings = listings.groupBy("run_id", ASSET_KEY).agg(
        F.min_by(
            F.struct(read_position.alias("place"), *TRACKED_COLUMNS), sort_key
        ).alias("best"),
        F.min(read_position).alias("first_place"),
    )
    return best_listings.select(
        "run_id",
        ASSET_KEY,
        "best.place.file_id",
        "best.place.record_no",
        *(f"best.{name}" for name in TRACKED_COLUMNS),
        (F.col("best.place") == F.col("first_place")).alias("is_first"),
    )
