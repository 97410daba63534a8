"""Tests for correcting, withdrawing, reading and exporting data published by the daily job."""

import pytest

from lotledger import schema
from lotledger.cli import main
from lotledger.explore.filters import ListingFilter
from lotledger.history.revisions import (
    summarize_assets_after_withdrawal,
    diff_history_versions,
)
from lotledger.plans import journal, publishing, queries, refresh, tracking
from lotledger.plans.journal import CannotUndoError
from lotledger.plans.publishing import CurrentData
from lotledger.plans.reading import NO_HISTORY_MESSAGE, PublishedStore
from lotledger.plans.withdrawal import get_last_published_run_id, withdraw_run
from lotledger.schema import ASSET_KEY
from lotledger.sources import folders
from lotledger.sources.archive import NoSnapshotError
from lotledger.sources.store import Store
from tests import plain_store
from tests.support import (
    assert_same_rows,
    asset,
    day,
    make_dataframe,
    make_listing,
    make_timestamp,
    low_size_thresholds,
    collect_sorted_tuples,
)

# Synthetic listing files as (run id, state, records). Runs 2 and 3 fall on the same day, and run 4 has no rows.
FILES = [
    (1, "RJ", "moved;70;A;RJ;\nleft;5;A;RJ;"),
    (2, "SP", "cut;100;A;SP;\nsteady;10;A;SP;ITU\nmoved;80;A;SP;ITU"),
    (3, "SP", "cut;60;B;SP;SANTOS\nmoved;80;A;SP;ITU\nnewest;1;A;SP;ITU"),
    (4, "SP", ""),
]
LATE_FILE = (1, "SP", "steady;10;A;SP;ITU\nmoved;80;A;SP;ITU")
RUN_START_TIMES = {
    1: make_timestamp(1, 11),
    2: make_timestamp(2, 11),
    3: make_timestamp(2, 18),
    4: make_timestamp(3, 11),
}


def run_daily_job(store, files):
    header = " " * 200 + "\nNumero do imovel;Preco;Modalidade;UF;Cidade\n"
    fetches = [
        {
            "file_id": file_id,
            "run_id": run_id,
            "source_uf": uf,
            "http_status": 200,
            "payload": (header + records).encode(),
        }
        for file_id, (run_id, uf, records) in enumerate(files)
    ]
    runs = [
        {"run_id": run_id, "started_utc": start_time}
        for run_id, start_time in RUN_START_TIMES.items()
    ]
    states = [{"uf": "SP", "source_rank": 1}, {"uf": "RJ", "source_rank": 2}]
    tables = zip(
        (schema.FETCHES_SCHEMA, schema.RUNS_SCHEMA, schema.STATES_SCHEMA),
        (fetches, runs, states),
    )
    refresh.refresh(*(make_dataframe(store.spark, *table) for table in tables), store)
    return store


def read_published_tables(store):
    return [
        collect_sorted_tuples(df)
        for df in (
            *tracking.get_current_release(store),
            tracking.get_archive(store).read(),
        )
    ]


def test_late_files_reprocess_their_run_and_later_runs_atomically(
    spark, store, tmp_path, monkeypatch
):
    previous_release = tracking.get_current_release(run_daily_job(store, FILES))
    previous_marker = store.marker()

    def fail_on_second_run(step, run):
        if run.run_id == 2:
            raise InterruptedError
        journal.apply_run(step, run)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "apply_run", fail_on_second_run)
        run_daily_job(store, [*FILES, LATE_FILE])
    assert store.marker() == previous_marker

    for _ in range(2):
        assert (
            run_daily_job(store, [*FILES, LATE_FILE]).marker().number
            == previous_marker.number + 1
        )
    on_time_store = run_daily_job(
        Store(spark, str(tmp_path / "in time")), [*FILES, LATE_FILE]
    )
    assert read_published_tables(store) == read_published_tables(on_time_store)
    assert collect_sorted_tuples(store.read(journal.RUN_LOG)) == collect_sorted_tuples(
        on_time_store.read(journal.RUN_LOG)
    )

    revisions_df = diff_history_versions(
        previous_release.history, *tracking.get_current_release(store)[1:]
    ).filter("revision <> 'kept'")
    assert collect_sorted_tuples(
        revisions_df, ASSET_KEY, "observed_at", "revision", "preco", "first_seen"
    ) == [
        ("moved", make_timestamp(1), "replaced", 80.0, day(1)),
        ("moved", make_timestamp(2), "withdrawn", 80.0, day(1)),
        ("steady", make_timestamp(1), "added", 10.0, day(1)),
        ("steady", make_timestamp(2), "withdrawn", 10.0, day(1)),
    ]
    assert collect_sorted_tuples(withdraw_run(store, 3)) == [
        (3, make_timestamp(2, 15), 2, 1)
    ]


def test_late_arriving_run_is_applied_in_order_and_can_be_withdrawn(store):
    baseline_tables = read_published_tables(run_daily_job(store, FILES[1:2]))
    run_daily_job(store, FILES[:2])
    asset_history_df = store.read(tracking.HISTORY).filter(f"{ASSET_KEY} = 'moved'")
    assert collect_sorted_tuples(asset_history_df, "observed_at", "preco") == [
        (make_timestamp(1), 70.0),
        (make_timestamp(2), 80.0),
    ]
    withdraw_run(store, 1)
    assert read_published_tables(store) == baseline_tables


def test_withdrawing_runs_restores_previously_published_tables(spark, store):
    imported_tables = read_published_tables(
        tracking.import_tables(
            store,
            assets=make_dataframe(spark, schema.ASSETS_SCHEMA, [asset("cut", 0, 0)]),
        )
    )
    morning_tables = read_published_tables(run_daily_job(store, FILES[1:2]))
    evening_release = tracking.get_current_release(run_daily_job(store, FILES[1:]))
    assert get_last_published_run_id(store) == 3
    with pytest.raises(CannotUndoError, match="not published"):
        withdraw_run(store, 4)

    assert main(["withdraw", "3", "--store", store.root]) == 0
    withdrawal_marker = store.marker()
    assert collect_sorted_tuples(withdraw_run(store, 3)) == [
        (3, make_timestamp(2, 15), 2, 1)
    ]
    assert run_daily_job(store, FILES[1:]).marker() == withdrawal_marker
    assert read_published_tables(store) == morning_tables
    remaining_assets_df = summarize_assets_after_withdrawal(
        *tracking.get_current_release(store), evening_release.history
    )
    assert collect_sorted_tuples(
        remaining_assets_df,
        ASSET_KEY,
        "cidade",
        "history_rows",
        "withdrawn_rows",
        "is_listed",
    ) == [
        ("cut", None, 1, 1, True),
        ("moved", "ITU", 1, 0, True),
        ("steady", "ITU", 1, 0, True),
    ]
    withdraw_run(store, 2)
    assert (
        read_published_tables(store) == imported_tables
        and get_last_published_run_id(store) is None
    )


def test_writes_from_other_jobs_are_never_rolled_back(spark, store, caplog):
    tracking.track(
        run_daily_job(store, FILES[:2]),
        make_dataframe(spark, schema.SNAPSHOT_SCHEMA, [make_listing("by hand", 3)]),
    )
    with pytest.raises(CannotUndoError, match="Another job"):
        withdraw_run(store, 2)
    run_daily_job(store, [*FILES[:2], (1, "SP", "late;1;A;SP;")])
    assert "tracked on top" in caplog.text
    assert {("by hand",), ("late",)} <= set(
        collect_sorted_tuples(store.read(tracking.ASSETS), ASSET_KEY)
    )
    with pytest.raises(CannotUndoError, match="an older run"):
        withdraw_run(store, 2)


def test_published_store_serves_read_only_queries_and_reports(spark, store, caplog):
    unfetched_assets_df = make_dataframe(
        spark, schema.ASSETS_SCHEMA, [asset("elsewhere", 0, 0, uf="AC")]
    )
    published_store = PublishedStore(
        spark,
        run_daily_job(
            tracking.import_tables(store, assets=unfetched_assets_df), FILES
        ).root,
    )
    withdraw_run(store, 3)
    marker = store.marker()

    expected_events = [
        (
            "cut",
            "price_drop",
            make_timestamp(2, 15),
            day(2),
            "SP",
            100.0,
            60.0,
            "A",
            "B",
        ),
        (
            "cut",
            "stage_move",
            make_timestamp(2, 15),
            day(2),
            "SP",
            100.0,
            60.0,
            "A",
            "B",
        ),
        ("elsewhere", "delisted", None, day(0), "AC", None, None, None, None),
        ("steady", "delisted", None, day(2), "SP", 10.0, None, "A", None),
    ]
    assert collect_sorted_tuples(published_store.events()) == expected_events
    with low_size_thresholds(spark, max_rows=1):
        assert (
            collect_sorted_tuples(published_store.events(["stage_move"]))
            == expected_events[1:2]
        )

    assert collect_sorted_tuples(
        published_store.filter_choices(["RJ"]), "facet_value"
    ) == [("A",), ("B",), ("SP",)]
    drilldown_df = published_store.drilldown(
        ["cut", "cut", "moved", "steady"], ListingFilter(max_price=60)
    )
    assert collect_sorted_tuples(
        drilldown_df, ASSET_KEY, "step_no", "preco", "current_preco"
    ) == [("cut", 1, 100.0, 60.0), ("cut", 2, 60.0, 60.0)]
    assert (
        published_store.listings(ListingFilter(states=["RJ"])).isEmpty()
        and "No listing passes" in caplog.text
    )
    assert published_store.timeline("unknown").columns == [
        "Data",
        "Preço",
        "Avaliação",
        "Desconto",
        "Modalidade",
    ]
    assert NO_HISTORY_MESSAGE in caplog.text
    assert store.marker() == marker


def test_cli_reports_store_with_no_published_runs(store, tmp_path, caplog):
    assert main(["events", "--store", store.root]) == 0
    assert "No run has been published" in caplog.text
    assert (
        main(["publish-current", str(tmp_path / "outside"), "--store", store.root]) == 1
    )


def test_current_data_paths_expose_one_consistent_version(spark, tmp_path, monkeypatch):
    current_data = CurrentData(spark, str(tmp_path))
    original_move = folders.move
    history_and_assets = make_dataframe(
        spark, schema.HISTORY_SCHEMA, []
    ), make_dataframe(spark, schema.ASSETS_SCHEMA, [])

    def publish(*rows, **options):
        return current_data.publish(
            make_dataframe(spark, schema.SNAPSHOT_SCHEMA, rows),
            *history_and_assets,
            **options,
        )

    def read_published_keys():
        return [
            collect_sorted_tuples(spark.read.parquet(path), ASSET_KEY)
            for path in (current_data.snapshot_path, current_data.extract_path)
        ]

    assert (
        publish(make_listing("01", 1))
        and publish(make_listing("02", 2))
        and not publish(make_listing("01", 1))
    )
    with pytest.raises(NoSnapshotError):
        publish()
    failure_patches = [
        (publishing, "bi_extract", lambda *tables: 1 / 0),
        (
            folders,
            "move",
            lambda *args: 1 / 0 if args[1].endswith("-new") else original_move(*args),
        ),
    ]
    for failure_patch in failure_patches:
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(*failure_patch)
            publish(make_listing("03", 3))
    assert read_published_keys() == [[("02",)]] * 2
    assert (
        publish(make_listing("01", 1), allow_older=True)
        and read_published_keys() == [[("01",)]] * 2
    )


@pytest.fixture(scope="module")
def publications(spark, sample_dir):
    return plain_store.build_publications(
        sample_dir, queries.ingest_snapshots(spark, sample_dir).toArrow().to_pylist()
    )


@pytest.mark.parametrize(
    "name", ["store_lifecycle_report", "explore_published_store", "roll_back_run"]
)
def test_store_queries_match_reference_implementations(
    spark, sample_dir, publications, name
):
    expected = list(getattr(plain_store, name)(sample_dir, publications))
    assert expected
    assert_same_rows(getattr(queries, name)(spark, sample_dir).collect(), expected)
