"""Journal of the runs that the daily job has applied to a store, with rollback support.

Each run writes a journal entry that references a savepoint of the tables just before the run. That savepoint contains
the previous run's entry, so a rollback reads one small file per run, regardless of table size or history length.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator
from typing import NamedTuple

from lotledger.plans.concurrency import run_concurrently
from lotledger.plans.tracking import (
    ASSETS,
    CURRENT_STATE,
    HISTORY,
    RELEASED_SNAPSHOT_KEY,
    TRACKING_LOG,
    apply_archived_snapshots,
    get_archive,
)
from lotledger.schema import LONG, TEXT, TIMESTAMP, build_schema
from lotledger.sources import folders
from lotledger.sources.store import Step, Store, Table

_CHANGE_COUNTS = ("assets_seen", "new_assets", "changed_assets")

RUN_LOG = Table(
    "run_log",
    build_schema(
        run_id=LONG,
        observed_at=TIMESTAMP,
        status=TEXT,
        **dict.fromkeys(
            (*_CHANGE_COUNTS, "history_rows", "known_assets", "files"), LONG
        ),
    ),
)

_RUN_OUTPUT_TABLES = (HISTORY, CURRENT_STATE, ASSETS, TRACKING_LOG, RUN_LOG)
_LAST_RUN_KEY = "last_run"


class CannotUndoError(ValueError):
    """Raised when a run is not in the store, or rolling it back would discard other writes."""


class Run(NamedTuple):
    """A daily job run, with timestamps as strings. `folder` is its snapshot's archive folder, or None if it has no rows."""

    started_utc: str
    run_id: int
    observed_at: str
    files: int
    folder: str | None = None

    @property
    def turn(self) -> tuple[str, int]:
        """The sort key that orders runs by start time, then by run ID."""
        return self.started_utc, self.run_id


def apply_run(step: Step, run: Run) -> None:
    """Apply a run's archived snapshot on top of the step's staged state, publish it and log the run."""
    pre_run_store = step.draft()

    def track_changes() -> dict[str, int]:
        if not run.folder:
            return dict.fromkeys((*_CHANGE_COUNTS, "unknown_sightings"), 0)
        return apply_archived_snapshots(
            step, get_archive(pre_run_store), [run.folder]
        ).totals.asDict()

    change_counts, row_counts = run_concurrently(
        pre_run_store.spark,
        track_changes,
        lambda: {table.name: pre_run_store.size(table) for table in (HISTORY, ASSETS)},
    )
    history_rows = (
        row_counts[HISTORY.name]
        + change_counts["new_assets"]
        + change_counts["changed_assets"]
    )
    known_assets = row_counts[ASSETS.name] + change_counts["unknown_sightings"]
    pre_run_store.marker().sizes |= row_counts
    step.marker.sizes |= {HISTORY.name: history_rows, ASSETS.name: known_assets}

    status = "published" if run.folder else "aborted"
    run_summary = {
        "status": status,
        "history_rows": history_rows,
        "known_assets": known_assets,
    }
    step.add_row(RUN_LOG, run._asdict() | change_counts | run_summary)
    step.marker.notes[_LAST_RUN_KEY] = {
        "run": run._asdict(),
        "before": pre_run_store.save_point(),
        "after": _compute_digest(step.draft()),
    }


def iter_applied_runs(store: Store) -> Iterator[Run]:
    """Yield the runs applied to the store, newest first, reading the journal lazily."""
    while entry := store.marker().notes.get(_LAST_RUN_KEY):
        yield Run(**entry["run"])
        store = store.at(entry["before"])


def roll_back_runs(step: Step, first_run: Run, including: Iterable[int]) -> list[Run]:
    """Roll back `first_run` and all later runs, and return the rolled-back runs, oldest first.

    Raises `CannotUndoError` without modifying the step if another job has since written to the tables, if the
    folders to restore have expired, or if the rollback would not cover every run ID in `including`.
    """
    view, rolled_back = step.draft(), []
    while (entry := view.marker().notes.get(_LAST_RUN_KEY)) and (
        run := Run(**entry["run"])
    ).turn >= first_run.turn:
        if entry["after"] != _compute_digest(view):
            raise CannotUndoError(
                f"Another job has written to the tables since run {run.run_id}."
            )
        view, rolled_back = view.at(entry["before"]), [run, *rolled_back]
    if unreachable_ids := set(including) - {run.run_id for run in rolled_back}:
        raise CannotUndoError(
            f"Run {min(unreachable_ids)} has no save point, or an older run was tracked on top of it."
        )
    for path in sorted(
        set(_list_output_paths(view)) - set(_list_output_paths(step.draft()))
    ):
        if not folders.exists(view.spark, path):
            raise CannotUndoError(
                f"The tables from before run {first_run.run_id} need {path}, which has expired."
            )
    step.restore(view, _RUN_OUTPUT_TABLES, [_LAST_RUN_KEY, RELEASED_SNAPSHOT_KEY])
    return rolled_back


def _list_output_paths(store: Store) -> list[str]:
    return [path for table in _RUN_OUTPUT_TABLES for path in store.paths(table.name)]


def _compute_digest(store: Store) -> str:
    writes = [
        store.marker().writes.get(table.name)
        for table in (HISTORY, CURRENT_STATE, ASSETS)
    ]
    return hashlib.sha256(json.dumps(writes, sort_keys=True).encode()).hexdigest()
