"""The command line: `python -m lotledger <command>`."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger import schema
from lotledger.catalog import all_queries
from lotledger.explore import alerts, details, extract, figures
from lotledger.explore.filters import ListingFilter
from lotledger.explore.saved_filters import FilterIndex, is_valid_pattern
from lotledger.history import rebuild
from lotledger.market.inventory import delisted_assets
from lotledger.market.lifecycle import EVENT_KINDS
from lotledger.market.prices import price_drops
from lotledger.market.stages import stage_transitions
from lotledger.plans import ingestion, refresh, tracking, withdrawal
from lotledger.plans.journal import CannotUndoError
from lotledger.plans.publishing import CurrentData
from lotledger.plans.reading import PublishedStore
from lotledger.session import build_session
from lotledger.sources.archive import NoSnapshotError, SnapshotArchive
from lotledger.sources.csv_export import export_csv
from lotledger.sources.handover import hand_over
from lotledger.sources.landing import (
    build_default_states,
    infer_landed_runs,
    scan_landed_files,
)
from lotledger.sources.scratch import materialize, temporary_tables
from lotledger.sources.store import Store
from lotledger.sources.tables import Tables
from lotledger.streaming import alerts as live_alerts
from lotledger.streaming import figures as live_figures
from lotledger.streaming import sessions as live_sessions
from lotledger.streaming import tracking as live_tracking
from lotledger.streaming.arrivals import read_file_stream

_STREAM_INPUTS = {
    "files": schema.FETCHES_SCHEMA,
    **dict.fromkeys(
        ("changes", "assets", "daily", "sessions", "alerts"), schema.SNAPSHOT_SCHEMA
    ),
    "trending": schema.LOOKUPS_SCHEMA,
}


@dataclass(frozen=True)
class Commands:
    """One method per command. What a method returns is shown, or written to `--output`."""

    spark: SparkSession
    options: argparse.Namespace

    def import_tables(self) -> None:
        """Start a store from an existing history and asset table."""
        tracking.import_tables(self._store, self._tables.history, self._tables.assets)

    def import_legacy(self) -> None:
        """Bring snapshots of the old stored form into the archive."""
        ingestion.import_legacy(self._tables.legacy_snapshots, self._store)

    def archive(self) -> None:
        """Store a table of snapshots in the daily archive."""
        self._archive.store(self._tables.snapshots)

    def ingest(self) -> DataFrame:
        """Parse list files and archive their snapshots."""
        parsed = ingestion.ingest(*self._deliveries, self._store, self.options.runs)
        if parsed.snapshots.isEmpty():
            raise NoSnapshotError("No list gave any rows.")
        return parsed.report.orderBy("run_id", "uf")

    def track(self) -> DataFrame:
        """Apply the latest archived snapshot to the history and the asset table."""
        return tracking.track_latest(self._archive, self._store)

    def catch_up(self) -> DataFrame:
        """Apply every snapshot of the archive, or of --data, in time order."""
        backlog = self._tables.snapshots if self.options.data else self._archive
        return tracking.catch_up(self._store, backlog).orderBy("observed_at")

    def refresh(self) -> DataFrame:
        """The daily job: take in late files, then ingest, archive, track and publish every pending run."""
        run_log = refresh.refresh(*self._deliveries, self._store)
        return run_log.orderBy("observed_at", ascending=False)

    def withdraw(self) -> DataFrame:
        """Take a published run out of the archive, the history and the asset table."""
        return withdrawal.withdraw_run(self._store, self.options.run)

    def rebuild_history(self) -> None:
        """Replace the history: compacted, merged with late snapshots, or replayed from snapshots alone."""
        history = self._store.read(tracking.HISTORY)
        methods = {
            "compact": lambda: rebuild.compact_history(history),
            "merge-late": lambda: rebuild.merge_late_snapshots(
                history, self._snapshots
            ),
            "replay": lambda: rebuild.replay_history(self._snapshots),
        }
        if self.options.method != "compact" and self._snapshots.isEmpty():
            raise NoSnapshotError("There are no snapshots to rebuild the history from.")
        with self._store.step() as step:
            tracking.replace_history(step, materialize(methods[self.options.method]()))

    def overview(self) -> DataFrame:
        """Show the header and the key figures under a filter."""
        return figures.overview_text(figures.overview(self._snapshot, self._filter))

    def facets(self) -> DataFrame:
        """Show the states, sale stages and cities that a filter can choose from."""
        return self._published.filter_choices(self.options.states)

    def listings(self) -> DataFrame:
        """Show the result table under a filter."""
        return details.build_listing_table(
            self._published.listings(self._filter), labelled=True
        )

    def export(self) -> None:
        """Write the filtered listings to a new folder of CSV files."""
        export_csv(self._published.listings(self._filter), self.options.folder)

    def card(self) -> DataFrame:
        """Show one asset's current details."""
        listing = self._snapshot.filter(F.col(schema.ASSET_KEY) == self.options.asset)
        return details.build_listing_cards(listing, "modalidade", "descricao", "link")

    def timeline(self) -> DataFrame:
        """Show one asset's changes."""
        return self._published.timeline(self.options.asset)

    def drilldown(self) -> DataFrame:
        """Show details and changes of the listings under a filter, or of the named ones among them."""
        steps = self._published.drilldown(
            self.options.assets or None, self._filter
        ).orderBy(schema.ASSET_KEY, "step_no")
        return (
            steps.withColumnsRenamed(details.TIMELINE_LABELS)
            if self.options.labelled
            else steps
        )

    def events(self) -> DataFrame:
        """Show when assets changed stage, fell in price or left the list, newest first."""
        return self._published.events(self.options.kinds).orderBy(
            F.desc("event_date"), schema.ASSET_KEY, "event_kind"
        )

    def price_drops(self) -> DataFrame:
        """Show the price cuts in the tracked history, newest first."""
        return price_drops(self._release.history).orderBy(
            F.desc("observed_at"), schema.ASSET_KEY
        )

    def stage_moves(self) -> DataFrame:
        """Show the moves between sale stages in the tracked history, newest first."""
        return stage_transitions(self._release.history).orderBy(
            F.desc("observed_at"), schema.ASSET_KEY
        )

    def delisted(self) -> DataFrame:
        """Show the assets that have left the list, except those of states whose whole list is missing."""
        store = self._published.store
        states = refresh.get_fetched_states(store)
        state = store.read(tracking.CURRENT_STATE)
        gone = delisted_assets(
            self._release.assets, self._release.snapshot, states, state
        )
        return gone.orderBy(F.desc("last_seen"), schema.ASSET_KEY)

    def hand_over(self) -> None:
        """Put a published table into a fixed folder of plain Parquet, in place of its last version."""
        tables = self._release._asdict()
        name = self.options.table
        hand_over(
            extract.bi_extract(**tables) if name == "extract" else tables[name],
            self.options.target,
        )

    def publish_current(self) -> None:
        """Put the published snapshot and its extract at fixed paths, unless a newer snapshot is there."""
        CurrentData(self.spark, self.options.target).publish(
            *self._release, self.options.allow_older
        )

    def alerts(self) -> None:
        """Queue notices about the current snapshot's price cuts in the store's outbox."""
        alerts.queue_alerts(
            self._store,
            self._snapshot,
            self._release.history,
            self._tables.saved_filters,
        )

    def stream(self) -> None:
        """Run a streaming job on an inbox of Parquet files."""
        store = self._store
        job = self.options.job
        every = self.options.every
        rows = read_file_stream(
            self.spark,
            self.options.inbox,
            _STREAM_INPUTS[job],
            self.options.files_per_batch,
        )
        jobs = {
            "files": lambda: live_tracking.start_file_ingestion_stream(
                rows, self._tables.runs, self._tables.states, store, every
            ),
            "changes": lambda: live_tracking.track_changes(rows, store, every),
            "assets": lambda: live_tracking.upsert_assets(rows, store, every),
            "daily": lambda: live_figures.start_daily_kpis_stream(rows, store, every),
            "sessions": lambda: live_sessions.start_listing_sessions_stream(
                rows, store, every
            ),
            "alerts": lambda: live_alerts.start_price_alerts_stream(
                rows, FilterIndex.build(self._tables.saved_filters), store, every
            ),
            "trending": lambda: live_figures.start_trending_cities_stream(
                rows, self._tables.assets, store, every
            ),
        }
        jobs[job]().awaitTermination()

    def query(self) -> DataFrame:
        """Run a ready-made query over a data folder."""
        query = all_queries()[self.options.name]
        target = self.options.target
        if target and "target" not in inspect.signature(query).parameters:
            raise argparse.ArgumentError(
                None, f"{self.options.name} keeps no table, so it takes no --target"
            )
        return query(
            self.spark, self.options.data, **({"target": target} if target else {})
        )

    @property
    def _store(self) -> Store:
        return Store(self.spark, self.options.store)

    @cached_property
    def _published(self) -> PublishedStore:
        return PublishedStore(
            self.spark, self.options.store, getattr(self.options, "untracked", False)
        )

    @property
    def _release(self) -> tracking.Release:
        return self._published.release

    @property
    def _tables(self) -> Tables:
        if not self.options.data:
            raise argparse.ArgumentError(None, "this command needs --data")
        return Tables(self.spark, self.options.data)

    @property
    def _archive(self) -> SnapshotArchive:
        elsewhere = getattr(self.options, "archive", None)
        return (
            SnapshotArchive(self.spark, elsewhere)
            if elsewhere
            else tracking.get_archive(self._store)
        )

    @property
    def _deliveries(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The fetches, runs and states."""
        landed = self.options.landed
        fetches = (
            scan_landed_files(self.spark, landed) if landed else self._tables.fetches
        )
        if self.options.data:
            return fetches, self._tables.runs, self._tables.states
        return (
            fetches,
            infer_landed_runs(self.spark, landed),
            build_default_states(self.spark),
        )

    @property
    def _snapshots(self) -> DataFrame:
        return self._tables.snapshots if self.options.data else self._archive.read()

    @property
    def _snapshot(self) -> DataFrame:
        return self._published.snapshot

    @property
    def _filter(self) -> ListingFilter:
        given = {
            field.name: getattr(self.options, field.name)
            for field in fields(ListingFilter)
        }
        return ListingFilter(
            **{name: value for name, value in given.items() if value is not None}
        )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    store, data, files, backlog, release, choice, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    store.add_argument(
        "--store",
        required=True,
        help="folder of the stored tables and the snapshot archive",
    )
    data.add_argument("--data", required=True, help="folder of the input tables")
    files.add_argument(
        "--data",
        help="folder of the input tables; with --landed, only runs and states are taken",
    )
    files.add_argument(
        "--landed",
        help="read the list files from this landing folder instead of raw_files",
    )
    backlog.add_argument(
        "--data",
        help="take the snapshots from this folder's listing_snapshots, not the archive",
    )
    release.add_argument(
        "--untracked",
        action="store_true",
        help="use the latest snapshot even if it is not tracked",
    )
    for name in ("--states", "--cities", "--stages"):
        choice.add_argument(name, nargs="+")
    for name in ("--min-price", "--max-price", "--min-discount"):
        choice.add_argument(name, type=float)
    choice.add_argument(
        "--search", help="regular expression to find in neighbourhood and address"
    )
    choice.add_argument(
        "--literal-search", action="store_true", help="take --search as plain text"
    )
    result.add_argument(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    result.add_argument("--rows", type=int, default=30, help="how many rows to show")

    parser = argparse.ArgumentParser(
        prog="lotledger", description="Ingest, track and analyse auction listings."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        method: Callable, *parents: argparse.ArgumentParser, epilog: str | None = None
    ):
        sub = commands.add_parser(
            method.__name__.replace("_", "-"),
            parents=parents,
            help=method.__doc__,
            description=method.__doc__,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        sub.set_defaults(method_to_run=method)
        return sub

    command(Commands.refresh, store, files, result)
    command(Commands.ingest, store, files, result).add_argument(
        "--runs", type=int, nargs="+", help="run ids"
    )
    command(Commands.track, store, result).add_argument(
        "--archive", help="an archive other than the store's own"
    )
    command(Commands.catch_up, store, backlog, result)
    command(Commands.withdraw, store, result).add_argument(
        "run", type=int, help="the run id"
    )
    command(Commands.archive, data, store)
    command(Commands.import_tables, data, store)
    command(Commands.import_legacy, data, store)
    rebuilding = command(Commands.rebuild_history, store, backlog)
    rebuilding.add_argument("method", choices=["compact", "merge-late", "replay"])
    command(Commands.overview, store, release, choice, result)
    command(Commands.facets, store, release, result).add_argument(
        "--states", nargs="+", default=()
    )
    command(Commands.listings, store, release, choice, result)
    command(Commands.export, store, release, choice).add_argument("folder")
    command(Commands.card, store, release, result).add_argument(
        "asset", help="the asset number"
    )
    command(Commands.timeline, store, result).add_argument(
        "asset", help="the asset number"
    )
    drilling = command(Commands.drilldown, store, release, choice, result)
    drilling.add_argument("assets", nargs="*", help="asset numbers")
    drilling.add_argument(
        "--labelled",
        action="store_true",
        help="show the timeline under its display labels",
    )
    command(Commands.events, store, result).add_argument(
        "--kinds", nargs="+", choices=EVENT_KINDS, default=EVENT_KINDS
    )
    for analysis in (Commands.price_drops, Commands.stage_moves, Commands.delisted):
        command(analysis, store, result)
    handing = command(Commands.hand_over, store)
    handing.add_argument("table", choices=[*tracking.Release._fields, "extract"])
    handing.add_argument("target", help="the folder that other tools read")
    publishing = command(Commands.publish_current, store)
    publishing.add_argument(
        "target",
        help="other tools read current/snapshot and current/extract in this folder",
    )
    publishing.add_argument(
        "--allow-older",
        action="store_true",
        help="replace a newer snapshot, as after withdraw",
    )
    command(Commands.alerts, data, store, release)
    stream = command(Commands.stream, store)
    stream.add_argument(
        "--data",
        help="folder of the input tables, for the jobs files, alerts and trending",
    )
    stream.add_argument("job", choices=_STREAM_INPUTS)
    stream.add_argument("--inbox", required=True)
    stream.add_argument(
        "--every", help="keep running with this interval, such as '5 minutes'"
    )
    stream.add_argument("--files-per-batch", type=int)
    queries = all_queries()
    listing = "queries:\n" + "\n".join(
        f"  {name:30}{query.__doc__.splitlines()[0]}" for name, query in queries.items()
    )
    query = command(Commands.query, data, result, epilog=listing)
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument(
        "--target",
        help="the fixed folder of a query that keeps a table for other tools",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = build_parser()
    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("lotledger").setLevel(logging.INFO)
    spark = build_session()
    search = getattr(options, "search", None)
    if (
        search
        and not options.literal_search
        and not is_valid_pattern(spark, search.strip().lower())
    ):
        parser.error(
            f"{search!r} is not a regular expression; add --literal-search to find it as plain text"
        )
    try:
        with temporary_tables(spark):
            result = options.method_to_run(Commands(spark, options))
            if result is not None and options.output:
                result.write.parquet(options.output)
            elif result is not None:
                result.show(options.rows, truncate=False)
    except argparse.ArgumentError as error:
        parser.error(str(error))
    except (NoSnapshotError, CannotUndoError, FileExistsError) as error:
        print(f"lotledger: {error}", file=sys.stderr)
        return 1
    return 0
