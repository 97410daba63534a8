"""Withdraw a bad run from a store by rolling it back."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.plans.journal import (
    CannotUndoError,
    iter_applied_runs,
    apply_run,
    roll_back_runs,
)
from lotledger.plans.tracking import ASSETS, HISTORY, WITHDRAWN_RUNS_KEY, withdrawn_runs
from lotledger.schema import LONG, TIMESTAMP, build_schema
from lotledger.sources.store import Step, Store, Table

log = logging.getLogger(__name__)

WITHDRAWALS = Table(
    "withdrawals",
    build_schema(
        run_id=LONG,
        observed_at=TIMESTAMP,
        history_rows_removed=LONG,
        assets_removed=LONG,
    ),
)


def get_last_published_run_id(store: Store) -> int | None:
    """Return the ID of the latest published run, ignoring aborted and withdrawn runs."""
    return next((run.run_id for run in iter_applied_runs(store) if run.folder), None)


def withdraw_run(store: Store, run_id: int) -> DataFrame:
    """Roll back a published run in the archive, history and asset table, and return the removed row counts.

    All three are restored atomically. Withdrawing the latest run reads and writes no data rows, since the earlier
    folders are simply republished; otherwise, later runs are replayed from the archive. The daily job skips
    withdrawn runs, and withdrawing the same run again is a no-op.
    """
    if run_id not in withdrawn_runs(store):
        with store.step() as step:
            _withdraw(step, run_id)
    return store.read(WITHDRAWALS).filter(F.col("run_id") == run_id)


def _withdraw(step: Step, run_id: int) -> None:
    target_run = next(
        (
            run
            for run in iter_applied_runs(step.store)
            if run.run_id == run_id and run.folder
        ),
        None,
    )
    if target_run is None:
        raise CannotUndoError(f"Run {run_id} is not published in {step.store.root}.")
    for run in roll_back_runs(step, target_run, including=[run_id]):
        if run.run_id != run_id:
            apply_run(step, run)
    step.marker.notes.setdefault(WITHDRAWN_RUNS_KEY, []).append(
        (run_id, target_run.folder)
    )

    history_rows_removed, assets_removed = (
        step.store.size(table) - step.draft().size(table) for table in (HISTORY, ASSETS)
    )
    step.add_row(
        WITHDRAWALS,
        target_run._asdict()
        | {
            "history_rows_removed": history_rows_removed,
            "assets_removed": assets_removed,
        },
    )
    log.warning(
        "Withdrawing run %s removes %d history rows and %d assets.",
        run_id,
        history_rows_removed,
        assets_removed,
    )
