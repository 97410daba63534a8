"""Sessionize observations to track how long each asset stays continuously listed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from lotledger.functions.times import hours
from lotledger.schema import (
    DOUBLE,
    ASSET_KEY,
    LONG,
    OBSERVED_COLUMNS,
    TIMESTAMP,
    build_schema,
)
from lotledger.sources.store import Step, Store, Table
from lotledger.streaming.sink import deduplicate_across_batches, start_idempotent_sink

SESSION_GAP_HOURS = 96
SESSION_INPUT_COLUMNS = (ASSET_KEY, *OBSERVED_COLUMNS, "preco")

_PERIOD_SCHEMA = build_schema(
    first_at=TIMESTAMP, last_at=TIMESTAMP, sightings=LONG, min_preco=DOUBLE
)

SESSION_SIGHTINGS = Table(
    "session_sightings",
    build_schema(ASSET_KEY, *OBSERVED_COLUMNS),
    part=lambda: F.col("observed_date"),
)
ASSET_PERIODS = Table(
    "asset_periods",
    build_schema(ASSET_KEY, periods=ArrayType(_PERIOD_SCHEMA)),
    keys=(ASSET_KEY,),
)


def start_listing_sessions_stream(
    snapshots: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain each asset's listing sessions; a late row may extend a session or merge two.

    Spark's session windows require a watermark and drop late data. Instead, each batch is aggregated to
    one interval per asset and day, then merged with the asset's stored sessions. The work per asset is
    therefore bounded by the number of days, regardless of its row count.
    """

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        new_df = deduplicate_across_batches(step, SESSION_SIGHTINGS, batch_df)
        daily_intervals = new_df.groupBy(ASSET_KEY, "observed_date").agg(
            F.min("observed_at").alias("first_at"),
            F.max("observed_at").alias("last_at"),
            F.count("*").alias("sightings"),
            F.min("preco").alias("min_preco"),
        )
        affected_df = step.store.read(ASSET_PERIODS).join(
            new_df.select(ASSET_KEY).distinct(), ASSET_KEY, "left_semi"
        )
        stored_sessions = affected_df.select(ASSET_KEY, F.inline("periods"))
        sessions = _merge_sessions(
            daily_intervals.drop("observed_date").unionByName(stored_sessions)
        )
        sorted_sessions = F.sort_array(F.collect_list(F.struct(*_PERIOD_SCHEMA.names)))
        step.add(
            ASSET_PERIODS,
            sessions.groupBy(ASSET_KEY).agg(sorted_sessions.alias("periods")),
        )

    return start_idempotent_sink(
        snapshots.select(*SESSION_INPUT_COLUMNS),
        store,
        "sessions",
        process_batch,
        every,
    )


def read_listing_sessions(store: Store) -> DataFrame:
    """Read the stored sessions. A session is open if an observation at the latest event time would extend it."""
    sessions = store.read(ASSET_PERIODS).select(ASSET_KEY, F.inline("periods"))
    return sessions.withColumn(
        "is_open",
        _is_within_session_gap(
            F.col("last_at"), sessions.agg(F.max("last_at")).scalar()
        ),
    )


def _is_within_session_gap(last_at: Column, next_at: Column) -> Column:
    return next_at < last_at + hours(SESSION_GAP_HOURS)


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    asset_window = Window.partitionBy(ASSET_KEY).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        asset_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "opens",
            F.when(
                _is_within_session_gap(max_previous_end, F.col("first_at")), 0
            ).otherwise(1),
        )
        .withColumn("period_no", F.sum("opens").over(asset_window))
        .groupBy(ASSET_KEY, "period_no")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("sightings").alias("sightings"),
            F.min("min_preco").alias("min_preco"),
        )
    )
