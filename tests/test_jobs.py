import pytest

from lotledger import schema
from lotledger.history.rebuild import replay_history
from lotledger.plans import ingestion, refresh, tracking
from lotledger.plans.tracking import ASSETS, HISTORY, merge_assets
from lotledger.schema import HISTORY_COLUMNS, ASSET_KEY, SNAPSHOT_SCHEMA
from lotledger.sources.archive import NoSnapshotError
from lotledger.sources.store import Store
from lotledger.sources.tables import Tables
from tests.scenario import CHANGE_DAYS, snapshot_rows
from tests.support import (
    day,
    make_dataframe,
    make_listing,
    make_timestamp,
    collect_sorted_tuples,
)


def snapshots(spark, *days):
    return make_dataframe(spark, SNAPSHOT_SCHEMA, snapshot_rows(*days))


def deliveries(spark, *files):
    """Build the fetches, runs and states DataFrames from synthetic (run id, state, record) listing files."""
    header = " " * 200 + "\nNumero do imovel;Preco;UF\n"
    fetches = [
        {
            "file_id": file_id,
            "run_id": run_id,
            "source_uf": uf,
            "http_status": 200,
            "payload": (header + record).encode(),
        }
        for file_id, (run_id, uf, record) in enumerate(files)
    ]
    return (
        make_dataframe(spark, schema.FETCHES_SCHEMA, fetches),
        make_dataframe(
            spark,
            schema.RUNS_SCHEMA,
            [{"run_id": 1, "started_utc": make_timestamp(1, 11)}],
        ),
        make_dataframe(
            spark,
            schema.STATES_SCHEMA,
            [{"uf": "SP", "source_rank": 1}, {"uf": "RJ", "source_rank": 2}],
        ),
    )


def read_table_contents(store, *tables):
    return [
        collect_sorted_tuples(store.read(table))
        for table in tables or (HISTORY, ASSETS)
    ]


def test_incremental_runs_match_backfill_and_replay(spark, store, tmp_path):
    reports = [
        collect_sorted_tuples(tracking.track(store, snapshots(spark, day_number)))[0]
        for day_number in (1, 2, 3)
    ]
    assert reports == [
        (make_timestamp(1), 7, 0, 7, 0),
        (make_timestamp(2), 6, 0, 1, 2),
        (make_timestamp(3), 7, 0, 0, 4),
    ]
    assert set(
        collect_sorted_tuples(store.read(HISTORY), ASSET_KEY, "observed_date")
    ) == {
        (asset_id, day(change_day))
        for asset_id, days in CHANGE_DAYS.items()
        for change_day in days
    }
    assets = {
        row[0]: row[1:]
        for row in collect_sorted_tuples(
            store.read(ASSETS), ASSET_KEY, "link", "first_seen", "last_seen"
        )
    }
    assert assets["steady"] == assets["returning"] == (None, day(1), day(3))
    assert assets["delisted"] == ("link 1", day(1), day(1))
    assert assets["reappraised"] == (None, day(2), day(3))

    backfill_store = Store(spark, str(tmp_path / "backlog"))
    assert collect_sorted_tuples(
        tracking.catch_up(backfill_store, snapshots(spark, 3, 1, 2, 2))
    ) == [
        (*report, history_count) for report, history_count in zip(reports, (7, 10, 14))
    ]
    assert read_table_contents(backfill_store) == read_table_contents(store)
    tracking.catch_up(backfill_store, snapshots(spark, 1, 2, 3))
    assert read_table_contents(backfill_store) == read_table_contents(store)
    assert collect_sorted_tuples(
        replay_history(snapshots(spark, 3, 1, 2, 2))
    ) == collect_sorted_tuples(store.read(HISTORY), *HISTORY_COLUMNS)


def test_tables_are_imported_once_even_after_other_jobs(spark, store, caplog):
    store.publish_table("other", spark.range(1))
    tracking.import_tables(store, history=snapshots(spark, 1))
    tracking.import_tables(store, history=snapshots(spark, 2))
    assert set(collect_sorted_tuples(store.read(HISTORY), "observed_date")) == {
        (day(1),)
    }
    assert "nothing was imported" in caplog.text


def test_duplicate_and_late_snapshots_leave_tables_unchanged(spark, store):
    tracking.track(store, snapshots(spark, 1, 3))
    contents_before = read_table_contents(store)
    paths_before = store.paths(HISTORY.name)
    assert collect_sorted_tuples(tracking.track(store, snapshots(spark, 2, 3))) == [
        (make_timestamp(2), 6, 6, 0, 0),
        (make_timestamp(3), 7, 0, 0, 0),
    ]
    assert read_table_contents(store) == contents_before
    assert store.paths(HISTORY.name) == paths_before


def test_second_run_on_same_day_appends_changes(spark, store):
    archive = tracking.get_archive(store)
    with pytest.raises(NoSnapshotError, match="Ingest the lists first"):
        tracking.track_latest(archive, store)
    for hour, price in [(8, 100.0), (15, 90.0)]:
        archive.store(
            make_dataframe(
                spark, SNAPSHOT_SCHEMA, [make_listing("a", hour=hour, preco=price)]
            )
        )
        tracking.track_latest(archive, store)
    assert collect_sorted_tuples(store.read(HISTORY), "change_kind", "preco") == [
        ("changed", 90.0),
        ("new", 100.0),
    ]
    assert collect_sorted_tuples(archive.read(), "preco") == [(90.0,)]


def test_restart_does_not_publish_output_of_failed_run(spark, store, monkeypatch):
    archive = tracking.get_archive(store)
    archive.add(make_dataframe(spark, SNAPSHOT_SCHEMA, [make_listing("mistaken")]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(tracking, "merge_assets", lambda *args: 1 / 0)
        tracking.track_latest(archive, store)
    assert read_table_contents(store) == [[], []]

    archive.add(make_dataframe(spark, SNAPSHOT_SCHEMA, [make_listing("corrected")]))
    assert collect_sorted_tuples(
        tracking.track_latest(archive, Store(spark, store.root))
    ) == [(make_timestamp(1), 1, 0, 1, 0)]
    archive.add(
        make_dataframe(spark, SNAPSHOT_SCHEMA, [make_listing("not tracked yet")])
    )
    assert [
        collect_sorted_tuples(df, ASSET_KEY)
        for df in tracking.get_current_release(store)
    ] == [[("corrected",)]] * 3


def test_late_arriving_files_are_processed_without_reading_history(
    spark, store, monkeypatch
):
    refresh.refresh(*deliveries(spark, (1, "SP", "1;10")), store)
    tables_read, original_read = [], Store.read
    with monkeypatch.context() as patch:
        patch.setattr(
            Store,
            "read",
            lambda self, table: tables_read.append(table) or original_read(self, table),
        )
        run_log = refresh.refresh(
            *deliveries(spark, (1, "SP", "1;10"), (1, "RJ", "2;20")), store
        )
    assert tracking.CURRENT_STATE in tables_read and HISTORY not in tables_read
    assert collect_sorted_tuples(
        run_log, "files", "new_assets", "history_rows", "known_assets"
    ) == [(2, 2, 2, 2)]
    assert collect_sorted_tuples(
        store.read(refresh.LATE_FILES), "run_id", "files_before", "files"
    ) == [(1, 1, 2)]
    assert [
        collect_sorted_tuples(df, ASSET_KEY)
        for df in tracking.get_current_release(store)
    ] == [[("1",), ("2",)]] * 3


def test_ingest_keeps_latest_run_within_same_second(spark, store):
    fetches, _, states = deliveries(spark, (1, "SP", "1;10"), (2, "SP", "1;20"))
    run_rows = [
        {
            "run_id": run_id,
            "started_utc": make_timestamp(1).replace(microsecond=9 - run_id),
        }
        for run_id in (1, 2)
    ]
    ingestion.ingest(
        fetches, make_dataframe(spark, schema.RUNS_SCHEMA, run_rows), states, store
    )
    assert collect_sorted_tuples(
        tracking.get_archive(store).read(), ASSET_KEY, "preco"
    ) == [("1", 10.0)]


def test_replace_history_partitions_by_month_and_rebuilds_current_state(spark, store):
    tracking.import_tables(
        store, history=make_dataframe(spark, SNAPSHOT_SCHEMA, [make_listing("dropped")])
    )
    rebuilt_df = make_dataframe(
        spark,
        SNAPSHOT_SCHEMA,
        [make_listing("a", 31, preco=2.0), make_listing("a", 32, preco=1.0)],
    )
    with store.step() as step:
        tracking.replace_history(step, rebuilt_df)
    for df in (store.read(tracking.CURRENT_STATE), store.read(HISTORY, [day(32)])):
        assert collect_sorted_tuples(df, ASSET_KEY, "preco") == [("a", 1.0)]


def test_interrupted_refresh_resumes_from_first_unfinished_run(
    spark, messy_dir, store, tmp_path, monkeypatch
):
    catalog = Tables(spark, messy_dir)
    inputs = catalog.fetches, catalog.runs, catalog.states
    reference_store = Store(spark, str(tmp_path / "unbroken"))
    refresh.refresh(*inputs, reference_store)

    def fail_on_second_run(step, *args):
        if step.marker.number == 2:
            raise InterruptedError
        merge_assets(step, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tracking, "merge_assets", fail_on_second_run)
        refresh.refresh(*inputs, store)
    (first_run,) = store.read(refresh.RUN_LOG).collect()
    release = tracking.get_current_release(store)
    for df in (release.snapshot, release.history):
        assert set(collect_sorted_tuples(df, "observed_at")) == {
            (first_run.observed_at,)
        }

    refresh.refresh(*inputs, store)
    step_count = store.marker().number
    refresh.refresh(*inputs, store)
    assert store.marker().number == step_count == reference_store.marker().number
    output_tables = (
        HISTORY,
        ASSETS,
        refresh.RUN_LOG,
        tracking.TRACKING_LOG,
        ingestion.INGEST_LOG,
    )
    assert read_table_contents(store, *output_tables) == read_table_contents(
        reference_store, *output_tables
    )
    assert collect_sorted_tuples(
        tracking.get_archive(store).read()
    ) == collect_sorted_tuples(tracking.get_archive(reference_store).read())


def test_ingest_logs_failed_states_and_rejects_empty_run(
    spark, messy_dir, store, caplog
):
    catalog = Tables(spark, messy_dir)
    archive = tracking.get_archive(store)
    valid_result = ingestion.ingest(
        catalog.fetches, catalog.runs, catalog.states, store, run_ids=[1]
    )
    ingestion.ingest(catalog.fetches, catalog.runs, catalog.states, store, run_ids=[4])
    assert collect_sorted_tuples(archive.latest()) == collect_sorted_tuples(
        valid_result.snapshots.drop("run_id")
    )
    assert "Run 1: failed for AC" in caplog.text
    assert "has no rows" in caplog.text
    assert set(
        collect_sorted_tuples(
            store.read(ingestion.INGEST_LOG).filter("run_id = 4"), "status"
        )
    ) == {("failed",)}


def test_reingesting_run_includes_late_arriving_files(spark, messy_dir, store):
    catalog = Tables(spark, messy_dir)
    partial_result = ingestion.ingest(
        catalog.fetches.filter("source_uf <> 'SP'"),
        catalog.runs,
        catalog.states,
        store,
        run_ids=[1],
    )
    full_result = ingestion.ingest(
        catalog.fetches, catalog.runs, catalog.states, store, run_ids=[1]
    )
    assert collect_sorted_tuples(partial_result.snapshots) != collect_sorted_tuples(
        full_result.snapshots
    )
    assert collect_sorted_tuples(
        tracking.get_archive(store).latest()
    ) == collect_sorted_tuples(full_result.snapshots.drop("run_id"))
    assert store.read(ingestion.QUARANTINE).count() == full_result.rejected.count()


def test_legacy_import_quarantines_unparseable_rows(spark, messy_dir, store):
    imported_df = ingestion.import_legacy(
        Tables(spark, messy_dir).legacy_snapshots, store
    )
    rejected_timestamps = {
        timestamp
        for (timestamp,) in collect_sorted_tuples(
            store.read(ingestion.LEGACY_REJECTS), "observed_at"
        )
    }
    assert rejected_timestamps == {
        "2022-02-30T08:00:00",
        "2022-12-30T24:00:00",
        "2022-12-30 08:13:08",
        "ontem",
        "",
    }
    assert tracking.get_archive(store).days() == sorted(
        {row.observed_date for row in imported_df.collect()}
    )


def test_legacy_import_stores_all_same_day_snapshots(spark, store, caplog):
    rows = [
        {ASSET_KEY: f"seen at {hour}", "observed_at": f"2024-01-01T{hour}:00:00+00:00"}
        for hour in ("08", "15")
    ]
    assert (
        ingestion.import_legacy(
            make_dataframe(spark, schema.LEGACY_SNAPSHOT_SCHEMA, rows), store
        ).count()
        == 2
    )
    archive = tracking.get_archive(store)
    assert collect_sorted_tuples(
        archive.as_of(make_timestamp(1, 9)), ASSET_KEY
    ) + collect_sorted_tuples(archive.read(), ASSET_KEY) == [
        ("seen at 08",),
        ("seen at 15",),
    ]
    assert "a later snapshot stands for its day" in caplog.text
