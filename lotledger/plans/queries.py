"""Entry points that run each job on a data directory, using a separate store, and read back the result."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.explore.filters import ListingFilter
from lotledger.history.revisions import summarize_assets_after_withdrawal
from lotledger.plans import ingestion, refresh, tracking, withdrawal
from lotledger.plans.publishing import CurrentData
from lotledger.plans.reading import PublishedStore
from lotledger.plans.tracking import ASSETS, HISTORY
from lotledger.schema import (
    HISTORY_COLUMNS,
    INT,
    ASSET_KEY,
    LONG,
    SNAPSHOT_COLUMNS,
    TRACKED_COLUMNS,
    build_schema,
)
from lotledger.sources.archive import NoSnapshotError
from lotledger.sources.folders import create_empty_df, exists
from lotledger.sources.scratch import new_scratch_path
from lotledger.sources.snapshots import (
    get_latest_run_rows,
    get_latest_snapshot,
    get_latest_observed_at,
)
from lotledger.sources.store import Step, Store
from lotledger.sources.tables import Tables

AFFORDABLE_DISCOUNTS = ListingFilter(
    states=("GO", "MG", "RJ", "SP"), max_price=500_000, min_discount=10
)


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's listing files into a typed, deduplicated snapshot and archive it."""
    catalog = Tables(spark, data_dir)
    return ingestion.ingest(
        catalog.fetches, catalog.runs, catalog.states, Store.scratch(spark)
    ).snapshots


def archive_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the snapshots to a daily archive and read it back with the latest day flagged."""
    archive = tracking.get_archive(Store.scratch(spark))
    with suppress(NoSnapshotError):
        archive.store(Tables(spark, data_dir).snapshots)
    return archive.read().withColumn(
        "is_latest", F.col("observed_date") == max(archive.days(), default=None)
    )


def import_legacy_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import legacy-format snapshots into the typed archive."""
    return ingestion.import_legacy(
        Tables(spark, data_dir).legacy_snapshots, Store.scratch(spark)
    )


def track_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest snapshot and return the full history with the appended rows flagged."""
    catalog = Tables(spark, data_dir)
    store = tracking.import_tables(
        Store.scratch(spark), catalog.history, catalog.assets
    )
    tracking.track(store, get_latest_run_rows(catalog.snapshots))
    return store.read(HISTORY).select(
        *HISTORY_COLUMNS, F.col("change_kind").isNotNull().alias("appended")
    )


def upsert_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest snapshot into the asset table."""
    catalog = Tables(spark, data_dir)
    store = tracking.import_tables(Store.scratch(spark), assets=catalog.assets)
    with store.step() as step:
        tracking.merge_assets(
            step, get_latest_run_rows(catalog.snapshots), store.read(ASSETS)
        )
    return store.read(ASSETS)


def catch_up_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the snapshot backlog to the stored tables and return a change report with one row per snapshot."""
    catalog = Tables(spark, data_dir)
    store = tracking.import_tables(
        Store.scratch(spark), catalog.history, catalog.assets
    )
    return tracking.catch_up(store, catalog.snapshots)


def resume_interrupted_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery by interrupting a tracking run after its first write and rerunning it.

    Returns each stored asset with its history row count and last change timestamp.
    """
    catalog = Tables(spark, data_dir)
    interrupted_store = tracking.import_tables(
        Store.scratch(spark), catalog.history, catalog.assets
    )
    snapshot = get_latest_run_rows(catalog.snapshots)
    tracking.append_changes(
        Step(interrupted_store),
        snapshot,
        *tracking.read_tracking_tables(interrupted_store),
    )

    store = Store(spark, interrupted_store.root)
    tracking.track(store, snapshot)
    history_stats = (
        store.read(HISTORY)
        .groupBy(ASSET_KEY)
        .agg(
            F.count("*").alias("history_rows"),
            F.max("observed_at").alias("last_change_at"),
        )
    )
    assets = store.read(ASSETS).select(ASSET_KEY, "link", "first_seen", "last_seen")
    return assets.join(history_stats, ASSET_KEY, "left").fillna({"history_rows": 0})


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest, archive, track and publish every pending run. Returns one row per run."""
    return _build_refreshed_store(spark, data_dir).read(refresh.RUN_LOG).drop("files")


def store_lifecycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and return the stage transitions, price drops and delistings from its store."""
    return PublishedStore(spark, _build_refreshed_store(spark, data_dir).root).events()


def explore_published_store(
    spark: SparkSession, data_dir: str, choice: ListingFilter = AFFORDABLE_DISCOUNTS
) -> DataFrame:
    """Run the daily job and return the timelines of user-selected assets that match the filter."""
    published_store = PublishedStore(
        spark, _build_refreshed_store(spark, data_dir).root
    )
    timelines = published_store.drilldown(Tables(spark, data_dir).lookups, choice)
    current_columns = (
        f"current_{name}" for name in ("preco", "desconto", "modalidade")
    )
    return timelines.select(
        ASSET_KEY,
        "step_no",
        "observed_date",
        *TRACKED_COLUMNS,
        "uf",
        "cidade",
        *current_columns,
    )


def roll_back_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job and withdraw its last published run. Returns the restored asset table."""
    store = _build_refreshed_store(spark, data_dir)
    published_history = store.read(HISTORY)
    if (run_id := withdrawal.get_last_published_run_id(store)) is not None:
        withdrawal.withdraw_run(store, run_id)
    return summarize_assets_after_withdrawal(
        *tracking.get_current_release(store), published_history
    )


def publish_current_data(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish the last two snapshots to fixed paths, replay the older one, and read back the published data."""
    catalog = Tables(spark, data_dir)
    publisher = CurrentData(spark, target or new_scratch_path(spark, "current"))
    previous = get_latest_snapshot(
        catalog.snapshots.filter(
            F.col("observed_at") < get_latest_observed_at(catalog.snapshots)
        )
    )
    for snapshot in (previous, catalog.latest(), previous):
        with suppress(NoSnapshotError):
            publisher.publish(snapshot, catalog.history, catalog.assets)
    if not exists(spark, publisher.snapshot_path):
        return create_empty_df(
            spark, build_schema(*SNAPSHOT_COLUMNS, days_listed=INT, price_cuts=LONG)
        )
    listing_stats = spark.read.parquet(publisher.extract_path).select(
        ASSET_KEY, "days_listed", "price_cuts"
    )
    return spark.read.parquet(publisher.snapshot_path).join(listing_stats, ASSET_KEY)


def _build_refreshed_store(spark: SparkSession, data_dir: str) -> Store:
    catalog = Tables(spark, data_dir)
    store = tracking.import_tables(
        Store.scratch(spark), catalog.history, catalog.assets
    )
    refresh.refresh(catalog.fetches, catalog.runs, catalog.states, store)
    return store
