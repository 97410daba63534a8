"""The tracking job: append changes to the stored history and upsert the stored asset table."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lotledger import schema
from lotledger.history.assets import build_asset_upserts, build_assets_from_snapshots
from lotledger.history.changes import (
    REPORT_COUNTS,
    get_rows_to_append,
    build_change_report,
    compute_change_totals,
    classify_observations,
    aggregate_skipped_rows,
    get_latest_state,
)
from lotledger.history.timeline import profile_asset_groups
from lotledger.operators.ordered import running_sum, with_window_measures_by_key
from lotledger.operators.skew import Groups
from lotledger.plans.concurrency import run_concurrently
from lotledger.schema import (
    HISTORY_COLUMNS,
    ASSET_KEY,
    LONG,
    TEXT,
    TRACKED_COLUMNS,
    build_schema,
)
from lotledger.sources.archive import NoSnapshotError, SnapshotArchive
from lotledger.sources.scratch import materialize
from lotledger.sources.store import Step, Store, Table

log = logging.getLogger(__name__)

# `change_kind` is "new" or "changed" for rows appended by tracking, and null for imported rows. Few assets
# change on any given day, so the table is partitioned by month.
HISTORY = Table(
    "price_history",
    build_schema(*HISTORY_COLUMNS, change_kind=TEXT),
    part=lambda: F.trunc("observed_date", "month"),
)
# The latest history row per asset. Tracking compares against this table and never scans the history.
CURRENT_STATE = Table(
    "current_state",
    build_schema(ASSET_KEY, "observed_at", *TRACKED_COLUMNS),
    keys=(ASSET_KEY,),
)
ASSETS = Table("asset_meta", schema.ASSETS_SCHEMA, keys=(ASSET_KEY,))
TRACKING_LOG = Table(
    "tracking_log",
    build_schema("observed_at", **dict.fromkeys(REPORT_COUNTS, LONG), step=LONG),
)

# Keys of the metadata committed with the tables.
RELEASED_SNAPSHOT_KEY = "released_snapshot"
WITHDRAWN_RUNS_KEY = "withdrawn_runs"


class TrackingResult(NamedTuple):
    """The change report, with one row per snapshot, and the totals from `compute_change_totals`."""

    report: DataFrame
    totals: Row


class Release(NamedTuple):
    """The three tables exposed to readers, all as of the same committed step."""

    snapshot: DataFrame
    history: DataFrame
    assets: DataFrame


def get_archive(store: Store) -> SnapshotArchive:
    """Return the snapshot archive under the store's root, excluding withdrawn runs."""
    return SnapshotArchive(
        store.spark, f"{store.root}/snapshots", tuple(withdrawn_runs(store).values())
    )


def withdrawn_runs(store: Store) -> dict[int, str]:
    """Map each withdrawn run ID to its archive folder."""
    return dict(store.marker().notes.get(WITHDRAWN_RUNS_KEY, ()))


def get_current_release(store: Store) -> Release:
    """Return the latest tracked snapshot with its history and asset table. These change only when a step commits."""
    store = store.pinned()
    folder, external_root = store.marker().notes.get(
        RELEASED_SNAPSHOT_KEY, (None, None)
    )
    archive = (
        SnapshotArchive(store.spark, external_root)
        if external_root
        else get_archive(store)
    )
    return Release(
        archive.read_folders([folder] if folder else []),
        store.read(HISTORY),
        store.read(ASSETS),
    )


def release_snapshot(step: Step, archive: SnapshotArchive, folder: str) -> None:
    """Release an archived snapshot together with the step's tables, unless a newer one is already released."""
    if folder > step.marker.notes.get(RELEASED_SNAPSHOT_KEY, [""])[0]:
        is_store_archive = archive.root == get_archive(step.store).root
        step.marker.notes[RELEASED_SNAPSHOT_KEY] = folder, (
            None if is_store_archive else archive.root
        )


def import_tables(
    store: Store, history: DataFrame | None = None, assets: DataFrame | None = None
) -> Store:
    """Initialize the store with copies of existing tables. Skips the import if it already has either table."""
    if store.paths(HISTORY.name) or store.paths(ASSETS.name):
        log.warning(
            "%s has a history or an asset table already; nothing was imported.",
            store.root,
        )
        return store
    with store.step() as step:
        run_concurrently(
            store.spark,
            lambda: history is None or replace_history(step, history),
            lambda: assets is None or step.replace(ASSETS, assets),
        )
    return store


def replace_history(step: Step, history: DataFrame) -> None:
    """Overwrite the history with an imported or rebuilt change log and derive the current state from it."""
    run_concurrently(
        step.store.spark,
        lambda: step.replace(HISTORY, history.withColumn("change_kind", F.lit(None))),
        lambda: step.replace(CURRENT_STATE, get_latest_state(history)),
    )


def read_tracking_tables(store: Store) -> tuple[DataFrame, DataFrame]:
    """Read the current state and asset tables, the baseline for change detection."""
    return store.read(CURRENT_STATE), store.read(ASSETS)


def append_changes(
    step: Step,
    snapshots: DataFrame,
    state: DataFrame,
    assets: DataFrame,
    groups: Groups | None = None,
) -> TrackingResult:
    """Append new and changed rows to the history, and upsert the latest one per asset into the current state."""
    classified_df = materialize(
        aggregate_skipped_rows(classify_observations(snapshots, state, assets, groups))
    )
    report = build_change_report(classified_df)
    totals = compute_change_totals(classified_df)
    changes = get_rows_to_append(classified_df)
    log.info("Tracking step %d: %s", step.marker.number, totals.asDict())
    writes = [
        lambda: step.add(
            TRACKING_LOG, report.withColumn("step", F.lit(step.marker.number))
        )
    ]
    if totals.new_assets or totals.changed_assets:
        writes += [
            lambda: step.add(HISTORY, changes),
            lambda: step.add(CURRENT_STATE, get_latest_state(changes)),
        ]
    run_concurrently(step.store.spark, *writes)
    return TrackingResult(report, totals)


def merge_assets(
    step: Step,
    snapshots: DataFrame,
    assets: DataFrame,
    observed_assets: DataFrame | None = None,
) -> None:
    """Upsert the snapshots' assets. Pass `observed_assets` to reuse a `build_assets_from_snapshots` result.

    Only the key, `first_seen` and `last_seen` are read from the stored `assets`.
    """
    step.add(
        ASSETS,
        build_asset_upserts(
            (
                build_assets_from_snapshots(snapshots)
                if observed_assets is None
                else observed_assets
            ),
            assets,
        ),
    )


def apply_snapshots(
    step: Step,
    snapshots: DataFrame,
    state: DataFrame,
    assets: DataFrame,
    groups: Groups | None = None,
    observed_assets: DataFrame | None = None,
) -> TrackingResult:
    """Append changes and upsert assets concurrently, since neither reads the other's output."""
    result, _ = run_concurrently(
        step.store.spark,
        lambda: append_changes(step, snapshots, state, assets, groups),
        lambda: merge_assets(step, snapshots, assets, observed_assets),
    )
    return result


def apply_archived_snapshots(
    step: Step, archive: SnapshotArchive, folders: list[str]
) -> TrackingResult:
    """Apply archived snapshots on top of the step's staged tables and release the last snapshot.

    Each snapshot has one row per asset, so there is no need to sample for skewed keys.
    """
    release_snapshot(step, archive, folders[-1])
    snapshots = archive.read_folders(folders)
    return apply_snapshots(
        step,
        snapshots,
        *read_tracking_tables(step.draft()),
        profile_asset_groups(snapshots, len(folders)),
    )


def track(store: Store, snapshots: DataFrame) -> DataFrame:
    """Apply one or more snapshots, commit the tables atomically, and return the change report.

    The state is read once and each table is written once, regardless of backlog size. The first run creates the
    tables, and reapplying the same snapshots is idempotent.
    """
    with store.step() as step:
        return apply_snapshots(
            step, snapshots, *read_tracking_tables(step.store)
        ).report


def track_latest(archive: SnapshotArchive, store: Store) -> DataFrame:
    """Apply the archive's latest snapshot, release it to readers, and return the change report."""
    return _track_archived(archive, archive.folders()[-1:], store)


def catch_up(store: Store, backlog: DataFrame | SnapshotArchive) -> DataFrame:
    """Apply a snapshot DataFrame or archive and return the change report with a running history row count."""
    initial_row_count = store.size(HISTORY)
    is_archive = isinstance(backlog, SnapshotArchive)
    report = (
        _track_archived(backlog, backlog.folders(), store)
        if is_archive
        else track(store, backlog)
    )
    cumulative_appended = running_sum(F.col("new_assets") + F.col("changed_assets"))
    cumulative_report = with_window_measures_by_key(
        report, [], ["observed_at"], history_rows=cumulative_appended
    )
    return cumulative_report.withColumn(
        "history_rows", F.col("history_rows") + initial_row_count
    )


def _track_archived(
    archive: SnapshotArchive, folders: list[str], store: Store
) -> DataFrame:
    if not folders:
        raise NoSnapshotError(
            f"There is no snapshot in {archive.root}. Ingest the lists first."
        )
    with store.step() as step:
        return apply_archived_snapshots(step, archive, folders).report
