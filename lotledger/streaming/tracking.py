"""Incrementally update the listing, history and asset tables from streaming inputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from lotledger.history.assets import (
    build_assets_from_snapshots,
    build_out_of_order_upserts,
)
from lotledger.history.timeline import profile_asset_groups
from lotledger.ingest.records import read_records
from lotledger.ingest.snapshots import READ_ORDER, deduplicate_listings
from lotledger.operators.skew import Groups, build_key_prefilter
from lotledger.plans.concurrency import run_concurrently
from lotledger.plans.tracking import ASSETS, apply_snapshots, read_tracking_tables
from lotledger.schema import INT, ASSET_KEY, LONG, SNAPSHOT_COLUMNS, TEXT, build_schema
from lotledger.sources.scratch import materialize
from lotledger.sources.store import Step, Store, Table
from lotledger.streaming.sink import read_matching_partitions, start_idempotent_sink

RUN_LISTINGS = Table(
    "run_listings",
    build_schema(
        *SNAPSHOT_COLUMNS,
        run_id=LONG,
        source_uf=TEXT,
        source_rank=INT,
        file_id=LONG,
        record_no=INT
    ),
    keys=("run_id", ASSET_KEY),
    part=lambda: F.col("run_id"),
)
ASSET_CLOCKS = Table(
    "asset_clocks",
    build_schema(ASSET_KEY, "observed_at", discovered=BooleanType()),
    keys=(ASSET_KEY,),
)


def track_changes(
    snapshots: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Track changes in snapshots that arrive oldest first; a batch may hold several snapshots or part of one.

    State lives in the stored tables, so it never expires. Late rows are skipped and counted
    in the tracking log.
    """

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        # Spark does no column pruning on a micro-batch, so even a key-only scan would reread the whole batch.
        batch_assets = materialize(build_assets_from_snapshots(batch_df))
        key_filter, groups = run_concurrently(
            store.spark,
            lambda: build_key_prefilter(
                batch_assets.select(ASSET_KEY), are_distinct=True
            ),
            lambda: _build_groups_from_counts(batch_df, batch_assets),
        )
        state, assets = read_tracking_tables(step.store.narrowed(key_filter))
        seen_dates = materialize(assets.select(ASSET_KEY, "first_seen", "last_seen"))
        apply_snapshots(step, batch_df, state, seen_dates, groups, batch_assets)

    return start_idempotent_sink(snapshots, store, "changes", process_batch, every)


def upsert_assets(
    snapshots: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Upsert snapshot rows into the asset table. Rows may arrive out of order.

    A narrow table tracks the event time of each asset's stored attributes, so older rows never overwrite them.
    Spark's state store is not used.
    """

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        batch_assets = materialize(build_assets_from_snapshots(batch_df))
        store_view = step.store.narrowed(
            build_key_prefilter(batch_assets.select(ASSET_KEY), are_distinct=True)
        )
        updates = materialize(
            build_out_of_order_upserts(
                batch_assets, store_view.read(ASSETS), store_view.read(ASSET_CLOCKS)
            )
        )
        run_concurrently(
            store.spark,
            lambda: step.add(ASSETS, updates),
            lambda: step.add(ASSET_CLOCKS, updates),
        )

    return start_idempotent_sink(snapshots, store, "assets", process_batch, every)


def start_file_ingestion_stream(
    fetches: DataFrame,
    runs: DataFrame,
    states: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Parse listing files into the `run_listings` table as they land, in any order.

    A record is written only if it precedes any stored record for the same run and asset in read order.
    """

    def process_batch(step: Step, batch_df: DataFrame) -> None:
        incoming_df = materialize(
            deduplicate_listings(read_records(batch_df), runs, states)
        )
        sort_key = F.struct(*READ_ORDER)
        stored_df = read_matching_partitions(step.store, RUN_LISTINGS, incoming_df)
        joined_df = incoming_df.join(
            stored_df.select("run_id", ASSET_KEY, sort_key.alias("kept")),
            ["run_id", ASSET_KEY],
            "left",
        )
        step.add(
            RUN_LISTINGS,
            joined_df.filter(F.col("kept").isNull() | (sort_key < F.col("kept"))),
        )

    return start_idempotent_sink(fetches, store, "files", process_batch, every)


def _build_groups_from_counts(batch_df: DataFrame, batch_assets: DataFrame) -> Groups:
    """Profile the batch's asset groups using the counts in `batch_assets`. Samples only if there is a hot key."""
    max_count, total_count = batch_assets.agg(
        F.max("sightings"), F.sum("sightings")
    ).first()
    return profile_asset_groups(batch_df, at_most=max_count or 0).sized_for(
        batch_df.sparkSession, total_count or 0
    )
