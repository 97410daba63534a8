"""History queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.history import changes, integrity, rebuild, versions
from lotledger.ingest.legacy import convert_legacy_snapshots
from lotledger.schema import TRACKED_COLUMNS
from lotledger.sources.snapshots import get_latest_snapshot, get_latest_observed_at
from lotledger.sources.store import Store
from lotledger.sources.tables import Tables


def last_known_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored price, appraisal, discount and stage of every asset ever tracked."""
    return changes.get_latest_state(Tables(spark, data_dir).history)


def compare_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a tracking run by comparing each current listing with its latest stored state."""
    catalog = Tables(spark, data_dir)
    return changes.compare_snapshot(catalog.latest(*TRACKED_COLUMNS), catalog.history)


def detect_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that unprocessed snapshots would append to the history (dry run)."""
    catalog = Tables(spark, data_dir)
    state = changes.get_latest_state(catalog.history)
    return changes.get_rows_to_append(
        changes.classify_observations(catalog.snapshots, state, catalog.assets)
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings added, removed or edited between the last two snapshots."""
    snapshots = Tables(spark, data_dir).snapshots
    earlier_snapshots = snapshots.filter(
        F.col("observed_at") < get_latest_observed_at(snapshots)
    )
    return changes.diff_snapshots(
        get_latest_snapshot(earlier_snapshots), get_latest_snapshot(snapshots)
    )


def backfill_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full change log that merges the legacy snapshots, stored history and new snapshots."""
    catalog = Tables(spark, data_dir)
    snapshots = convert_legacy_snapshots(catalog.legacy_snapshots).unionByName(
        catalog.snapshots
    )
    return Store.scratch(spark).publish_table(
        "price_history", rebuild.merge_late_snapshots(catalog.history, snapshots)
    )


def replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a change log rebuilt from the snapshots alone."""
    rebuilt = rebuild.replay_history(Tables(spark, data_dir).snapshots)
    return Store.scratch(spark).publish_table("price_history", rebuilt)


def merge_late_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a change log with late-arriving snapshots merged in event-time order."""
    catalog = Tables(spark, data_dir)
    rebuilt = rebuild.merge_late_snapshots(catalog.history, catalog.snapshots)
    return Store.scratch(spark).publish_table("price_history", rebuilt)


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the change log with unchanged rows removed."""
    compacted = rebuild.compact_history(Tables(spark, data_dir).history)
    return Store.scratch(spark).publish_table("price_history", compacted)


def history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log as SCD Type 2 versions with validity intervals."""
    catalog = Tables(spark, data_dir)
    return versions.history_intervals(catalog.history, catalog.assets)


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per change to a tracked field, with old and new values."""
    return versions.field_change_log(Tables(spark, data_dir).history)


def descriptive_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes to location, description and link, for which the asset table keeps no history."""
    return versions.descriptive_changes(Tables(spark, data_dir).snapshots)


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets with inconsistencies between the change log and the asset table."""
    catalog = Tables(spark, data_dir)
    return integrity.find_integrity_violations(catalog.history, catalog.assets)
