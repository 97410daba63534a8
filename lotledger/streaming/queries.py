"""Backfill the streaming jobs from the tables in a data directory.

Each table is replayed through the job's input directory in several deliveries. The job stops and restarts
from its checkpoint between deliveries. Results are read from the stored tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.explore.saved_filters import FilterIndex
from lotledger.plans.tracking import ASSETS, HISTORY, import_tables
from lotledger.schema import ASSET_KEY, TRACKED_COLUMNS
from lotledger.sources.store import Store
from lotledger.sources.tables import Tables
from lotledger.streaming import alerts, figures, sessions, tracking
from lotledger.streaming.arrivals import split_randomly, split_chronologically, replay


def stream_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay snapshots chronologically and return the rows appended to the history table."""
    catalog = Tables(spark, data_dir)
    store = import_tables(Store.scratch(spark), catalog.history, catalog.assets)
    replay(
        split_chronologically(catalog.snapshots),
        lambda stream: tracking.track_changes(stream, store),
    )
    # Unlike `dropna`, this predicate is pushed down to Parquet, so the scan skips the imported rows.
    return store.read(HISTORY).filter(F.isnotnull("change_kind"))


def stream_asset_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay snapshot rows out of order and return the upserted asset table."""
    catalog = Tables(spark, data_dir)
    store = import_tables(Store.scratch(spark), assets=catalog.assets)
    replay(
        split_randomly(catalog.snapshots),
        lambda stream: tracking.upsert_assets(stream, store),
    )
    return store.read(ASSETS)


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay fetched files out of order and return each run's deduplicated listings."""
    catalog = Tables(spark, data_dir)
    store = Store.scratch(spark)
    fetches = split_randomly(catalog.fetches)
    replay(
        fetches,
        lambda stream: tracking.start_file_ingestion_stream(
            stream, catalog.runs, catalog.states, store
        ),
    )
    listings = store.read(tracking.RUN_LISTINGS)
    return listings.select(
        "run_id",
        ASSET_KEY,
        "file_id",
        "source_uf",
        "cidade",
        *TRACKED_COLUMNS,
        "observed_at"
    )


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay snapshots with late and duplicate rows and return the daily KPIs per state."""
    store = Store.scratch(spark)
    snapshots = split_randomly(
        Tables(spark, data_dir).snapshots.select(*figures.DAILY_INPUT_COLUMNS)
    )
    replay(snapshots, lambda stream: figures.start_daily_kpis_stream(stream, store))
    return figures.read_daily_kpis(store)


def stream_price_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay snapshots chronologically and return alerts for price drops that match a saved filter."""
    catalog = Tables(spark, data_dir)
    store = Store.scratch(spark)
    filter_index = FilterIndex.build(catalog.saved_filters)
    snapshots = split_chronologically(
        catalog.snapshots.select(*alerts.ALERT_INPUT_COLUMNS)
    )
    replay(
        snapshots,
        lambda stream: alerts.start_price_alerts_stream(stream, filter_index, store),
    )
    return store.read(alerts.LIVE_OUTBOX)


def stream_listing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's listing sessions, using a four-day inactivity gap."""
    store = Store.scratch(spark)
    snapshots = split_randomly(
        Tables(spark, data_dir).snapshots.select(*sessions.SESSION_INPUT_COLUMNS)
    )
    replay(
        snapshots, lambda stream: sessions.start_listing_sessions_stream(stream, store)
    )
    return sessions.read_listing_sessions(store)


def stream_trending_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lookup counts per city over seven-day sliding windows."""
    catalog = Tables(spark, data_dir)
    store = Store.scratch(spark)
    replay(
        split_randomly(catalog.lookups),
        lambda stream: figures.start_trending_cities_stream(
            stream, catalog.assets, store
        ),
    )
    return store.read(figures.TRENDING_CITIES)
