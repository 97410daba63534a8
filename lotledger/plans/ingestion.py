"""Ingestion jobs that load the snapshot archive."""

import logging
import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.ingest.audits import (
    REPORT_COUNTS,
    build_ingest_report,
    get_rejected_records,
)
from lotledger.ingest.legacy import convert_legacy_snapshots, find_invalid_timestamps
from lotledger.ingest.records import read_records
from lotledger.ingest.snapshots import build_snapshots
from lotledger.plans.concurrency import run_concurrently
from lotledger.plans.tracking import get_archive
from lotledger.schema import INT, LEGACY_SNAPSHOT_SCHEMA, LONG, TEXT, build_schema
from lotledger.sources.archive import SnapshotArchive, format_sortable_timestamp
from lotledger.sources.scratch import materialize
from lotledger.sources.store import Step, Store, Table

log = logging.getLogger(__name__)

INGEST_LOG = Table(
    "ingest_log",
    build_schema(
        run_id=LONG, uf=TEXT, status=TEXT, **dict.fromkeys(REPORT_COUNTS, LONG)
    ),
    keys=("run_id", "uf"),
)
QUARANTINE = Table(
    "quarantine",
    build_schema(
        run_id=LONG,
        file_id=LONG,
        record_no=INT,
        source_uf=TEXT,
        reason=TEXT,
        field_count=INT,
        record_text=TEXT,
    ),
    keys=("run_id", "file_id", "record_no"),
)
LEGACY_REJECTS = Table("legacy_rejects", LEGACY_SNAPSHOT_SCHEMA)

_FOLDER_RUN_ID_PATTERN = r"\dn(-?\d+)_"


class ArchivedRuns(NamedTuple):
    """Ingestion results: each non-empty run's archive folder, a report by run and state, and the rejected records."""

    archive: SnapshotArchive
    folders: dict[int, str]
    report: DataFrame
    rejected: DataFrame

    @property
    def snapshots(self) -> DataFrame:
        """The archived listings, with `run_id` and the 13 snapshot columns."""
        run_id = (
            F.regexp_extract("run", _FOLDER_RUN_ID_PATTERN, 1)
            .cast("long")
            .alias("run_id")
        )
        return self.archive.read_folders(list(self.folders.values()), run_id)

    def of_runs(self, *run_ids: int) -> "ArchivedRuns":
        """Return a copy filtered to the given run IDs."""
        folders = {
            run_id: folder
            for run_id, folder in self.folders.items()
            if run_id in run_ids
        }
        run_filter = F.col("run_id").isin(*run_ids)
        return ArchivedRuns(
            self.archive,
            folders,
            self.report.filter(run_filter),
            self.rejected.filter(run_filter),
        )

    def save_reports(self, step: Step) -> None:
        """Write the report to the ingest log and the rejected records to the quarantine table."""
        writes = partial(step.add, INGEST_LOG, self.report), partial(
            step.add, QUARANTINE, self.rejected
        )
        run_concurrently(step.store.spark, *writes)


def archive_runs(
    fetches: DataFrame,
    runs: DataFrame,
    states: DataFrame,
    store: Store,
    run_ids: Sequence[int] | None = None,
) -> ArchivedRuns:
    """Parse the files for `run_ids` (default: all runs) once and write each run's snapshot directly to the archive.

    Per-state failures are logged without failing the job. Runs that start within the same second are ordered by
    start time, then by run ID.
    """
    if run_ids is not None:
        fetches = fetches.filter(F.col("run_id").isin(list(run_ids)))
    archive = get_archive(store)
    records = materialize(read_records(fetches).drop("raw"))
    sort_key = F.format_string(
        "%sn%020d", format_sortable_timestamp(F.col("started_utc")), "run_id"
    )
    report, written_folders = run_concurrently(
        store.spark,
        lambda: materialize(build_ingest_report(records, runs, states)),
        lambda: archive.add(build_snapshots(records, runs, states), sort_key),
    )
    failures = (
        report.filter(F.col("status") != "ok")
        .groupBy("run_id", "status")
        .agg(F.collect_list("uf"))
    )
    for run_id, status, failed_states in sorted(failures.collect()):
        log.warning(
            "Run %s: %s for %s", run_id, status, ", ".join(sorted(failed_states))
        )
    if not written_folders:
        log.warning("The snapshot has no rows; %s stays as it is.", archive.root)
    folders = {
        int(re.search(_FOLDER_RUN_ID_PATTERN, folder)[1]): folder
        for folder in written_folders
    }
    return ArchivedRuns(archive, folders, report, get_rejected_records(records))


def ingest(
    fetches: DataFrame,
    runs: DataFrame,
    states: DataFrame,
    store: Store,
    run_ids: Sequence[int] | None = None,
) -> ArchivedRuns:
    """Archive snapshots of the listing files from the fetch table or a landing folder, and publish the reports."""
    archived_runs = archive_runs(fetches, runs, states, store, run_ids)
    with store.step() as step:
        archived_runs.save_reports(step)
    return archived_runs


def import_legacy(legacy_df: DataFrame, store: Store) -> DataFrame:
    """Archive all legacy snapshots and return them as stored. Rows with invalid timestamps go to `legacy_rejects`."""
    archive = get_archive(store)
    rejected_count, folders = run_concurrently(
        store.spark,
        lambda: store.publish_table(
            LEGACY_REJECTS.name, find_invalid_timestamps(legacy_df)
        ).count(),
        lambda: archive.add(convert_legacy_snapshots(legacy_df)),
    )
    if rejected_count:
        log.warning(
            "%d rows have an unreadable time; see %s/%s",
            rejected_count,
            store.root,
            LEGACY_REJECTS.name,
        )
    for folder in sorted(set(folders) - set(archive.folders())):
        log.warning(
            "%s/%s is stored, but a later snapshot stands for its day.",
            archive.root,
            folder,
        )
    return archive.read_folders(folders)
