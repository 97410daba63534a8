"""The end-to-end daily job: ingest, archive, track and publish."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.ingest.snapshots import with_run_timestamps
from lotledger.plans.concurrency import run_concurrently
from lotledger.plans.ingestion import archive_runs
from lotledger.plans.journal import (
    RUN_LOG,
    CannotUndoError,
    Run,
    iter_applied_runs,
    apply_run,
    roll_back_runs,
)
from lotledger.plans.tracking import withdrawn_runs
from lotledger.schema import LONG, TIMESTAMP, build_schema
from lotledger.sources.archive import format_sortable_timestamp
from lotledger.sources.landing import STATE_ORDER, build_default_states
from lotledger.sources.store import Step, Store, Table

log = logging.getLogger(__name__)

# One row each time a run's files are ingested after that run, or a later one, was already published.
LATE_FILES = Table(
    "late_files",
    build_schema(run_id=LONG, observed_at=TIMESTAMP, files_before=LONG, files=LONG),
)

_STATES_KEY = "states"


def refresh(
    fetches: DataFrame, runs: DataFrame, states: DataFrame, store: Store
) -> DataFrame:
    """Process every fetched run that the store has not published yet, oldest first; return the run log.

    Scheduled and manual runs are treated alike. Each run is one step of the store, so after a stop the job goes on
    with the first unfinished run and leaves the same tables. Withdrawn runs are left out.

    Files that landed late are taken in first, in one step: the tables go back to before the earliest run that gained
    files, and that run and all later ones are applied again. Only the runs that gained files are parsed anew.
    """
    pending_runs = find_pending_runs(fetches, runs, store)
    if not pending_runs:
        return store.read(RUN_LOG)

    archived, state_codes = run_concurrently(
        store.spark,
        lambda: archive_runs(
            fetches, runs, states, store, [run.run_id for run in pending_runs]
        ),
        lambda: [uf for _, uf in sorted(states.select("source_rank", "uf").collect())],
    )
    runs_to_apply = {
        run._replace(folder=archived.folders.get(run.run_id)): files_before
        for run, files_before in pending_runs.items()
    }
    latest_run = next(iter_applied_runs(store), None)
    late_runs = {
        run: files_before
        for run, files_before in runs_to_apply.items()
        if files_before or (latest_run and run.turn < latest_run.turn)
    }

    batches = (
        [(list(late_runs), partial(_reprocess_late_files, late=late_runs))]
        if late_runs
        else []
    )
    batches += [
        ([run], partial(apply_run, run=run))
        for run in runs_to_apply
        if run not in late_runs
    ]
    for batch_runs, apply_batch in batches:
        with store.step() as step:
            step.marker.notes[_STATES_KEY] = state_codes
            parsed = archived.of_runs(*(run.run_id for run in batch_runs))
            run_concurrently(
                store.spark,
                partial(apply_batch, step),
                partial(parsed.save_reports, step),
            )
    return store.read(RUN_LOG)


def find_pending_runs(
    fetches: DataFrame, runs: DataFrame, store: Store
) -> dict[Run, int]:
    """Map each run with unprocessed files to its previously logged file count, oldest first."""
    active_runs = with_run_timestamps(runs).filter(
        ~F.col("run_id").isin(list(withdrawn_runs(store)))
    )
    fetched_runs = active_runs.join(
        fetches.groupBy("run_id").agg(F.count("*").alias("files")), "run_id"
    )
    logged_counts = (
        store.read(RUN_LOG).groupBy("run_id").agg(F.max("files").alias("files_before"))
    )
    files_before = F.coalesce("files_before", F.lit(0))
    pending_runs = fetched_runs.join(logged_counts, "run_id", "left").filter(
        F.col("files") > files_before
    )
    run_struct = F.struct(
        format_sortable_timestamp(F.col("started_utc")),
        "run_id",
        F.col("observed_at").cast("string"),
        "files",
    )
    return {
        Run(*fields): file_count
        for fields, file_count in sorted(
            pending_runs.select(run_struct, files_before).collect()
        )
    }


def get_fetched_states(store: Store) -> DataFrame:
    """Return the states last ingested by the daily job, or all states if it has never run."""
    return build_default_states(
        store.spark, store.marker().notes.get(_STATES_KEY, STATE_ORDER)
    )


def _reprocess_late_files(step: Step, late: dict[Run, int]) -> None:
    try:
        rolled_back_runs = roll_back_runs(
            step,
            min(late),
            including=[
                run.run_id for run, files_before in late.items() if files_before
            ],
        )
    except CannotUndoError as error:
        rolled_back_runs = []
        log.warning(
            "%s The late files are tracked on top; merge late snapshots to put them in their place.",
            error,
        )
    for run, files_before in late.items():
        log.warning(
            "Run %s had %d files when the store was published, now %d.",
            run.run_id,
            files_before,
            run.files,
        )
        step.add_row(LATE_FILES, run._asdict() | {"files_before": files_before})
    for _, run in sorted({run.turn: run for run in (*rolled_back_runs, *late)}.items()):
        apply_run(step, run)
