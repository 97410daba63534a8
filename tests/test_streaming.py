"""Check that streaming jobs produce the same tables regardless of micro-batch boundaries and restarts."""

from pathlib import Path

import pytest

from lotledger import schema
from lotledger.operators.skew import TASK_ROWS_SETTING
from lotledger.plans.tracking import (
    ASSETS,
    HISTORY,
    TRACKING_LOG,
    apply_snapshots,
    import_tables,
)
from lotledger.schema import ASSET_KEY, SNAPSHOT_SCHEMA
from lotledger.streaming import queries, sessions, tracking
from lotledger.streaming.arrivals import read_file_stream, replay
from lotledger.streaming.sink import (
    deduplicate_across_batches,
    read_matching_partitions,
)
from tests.scenario import CHANGE_DAYS, snapshot_rows
from tests.support import (
    assert_same_rows,
    asset,
    day,
    make_dataframe,
    make_listing,
    make_timestamp,
    settings,
    low_size_thresholds,
    collect_sorted_tuples,
)


def deliveries(spark, *batches):
    rows = [
        row | {"delivery": batch_id}
        for batch_id, batch in enumerate(batches)
        for row in batch
    ]
    return make_dataframe(
        spark, schema.build_schema(*SNAPSHOT_SCHEMA.names, delivery=schema.INT), rows
    )


def run_job_on_batch(job, store, input_dir, rows):
    """Append a batch to the input directory, run the streaming job, and return its input row count."""
    make_dataframe(store.spark, SNAPSHOT_SCHEMA, rows).write.parquet(
        str(input_dir), mode="append"
    )
    query = job(read_file_stream(store.spark, str(input_dir), SNAPSHOT_SCHEMA), store)
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


def make_edge_case_batches():
    """Build batches covering null keys, timestamps and strings, duplicates, a hot key, and an empty batch."""
    undated_row = {ASSET_KEY: "undated", "link": "lost"}
    hot_key_rows = [
        make_listing(
            "busy", day_number, preco=float(day_number > 20), link=str(day_number)
        )
        for day_number in range(1, 31)
    ]
    return [
        [
            make_listing(None, 1, preco=1.0),
            make_listing("known", 4, link="late"),
            undated_row,
            *hot_key_rows,
            *hot_key_rows,
        ],
        [],
        [
            make_listing(None, 2, preco=1.0),
            make_listing("known", 6),
            make_listing("known", 6),
            make_listing("", 6, link=""),
            hot_key_rows[0],
        ],
    ]


EXPECTED_EDGE_CASE_ASSETS = [
    (None, None, day(2), day(2)),
    ("", "", day(6), day(6)),
    ("absent", "stored", day(1), day(1)),
    ("busy", "30", day(1), day(30)),
    ("known", None, day(3), day(6)),
    ("undated", None, None, None),
]


def run_edge_case_batches(job, store, input_dir):
    existing_assets = [
        asset("known", 3, 5, link="stored"),
        asset("absent", link="stored"),
    ]
    import_tables(
        store, assets=make_dataframe(store.spark, schema.ASSETS_SCHEMA, existing_assets)
    )
    for rows in make_edge_case_batches():
        run_job_on_batch(job, store, input_dir, rows)
    return collect_sorted_tuples(
        store.read(ASSETS), ASSET_KEY, "link", "first_seen", "last_seen"
    )


def test_tracking_handles_split_and_late_snapshots_in_one_run(spark, store, tmp_path):
    rows = snapshot_rows(1, 2, 3)
    input_dir = str(tmp_path / "inbox")
    for batch in (rows[:3], rows[2:16], rows[14:], snapshot_rows(2)):
        make_dataframe(spark, SNAPSHOT_SCHEMA, batch).coalesce(1).write.parquet(
            input_dir, mode="append"
        )
    tracking.track_changes(
        read_file_stream(spark, input_dir, SNAPSHOT_SCHEMA, files_per_batch=1), store
    ).awaitTermination()
    assert store.marker().number == 4
    assert sorted(
        collect_sorted_tuples(store.read(HISTORY), ASSET_KEY, "observed_date")
    ) == sorted(
        (asset_id, day(change_day))
        for asset_id, days in CHANGE_DAYS.items()
        for change_day in days
    )
    assert collect_sorted_tuples(
        store.read(TRACKING_LOG).filter("skipped_late > 0"),
        "observed_at",
        "skipped_late",
    ) == [(make_timestamp(2), 6)]


@pytest.mark.parametrize("assets", [3, 300])
def test_each_tracking_branch_reads_batch_once(store, tmp_path, assets, any_group_size):
    for days in ([1, 2], [3, 4]):
        rows = [
            make_listing(str(asset_id), day_number, preco=float(day_number))
            for asset_id in range(assets)
            for day_number in days
        ]
        assert run_job_on_batch(
            tracking.track_changes, store, tmp_path / "inbox", rows
        ) == 2 * len(rows)
    assert store.read(HISTORY).count() == 4 * assets


@pytest.mark.parametrize("days_of_busy_asset, heavy_assets", [(0, 0), (30, 1)])
def test_partition_count_scales_with_batch_size(
    spark, store, tmp_path, monkeypatch, days_of_busy_asset, heavy_assets
):
    group_stats = []

    def record_stats_and_apply(step, batch, state, assets, groups, *args):
        group_stats.append((groups.partitions, len(groups.heavy)))
        apply_snapshots(step, batch, state, assets, groups, *args)

    monkeypatch.setattr(tracking, "apply_snapshots", record_stats_and_apply)
    rows = [
        make_listing(str(asset_id), day_number)
        for asset_id in range(100)
        for day_number in (1, 2, 3)
    ]
    rows += [
        make_listing("busy", day_number) for day_number in range(days_of_busy_asset)
    ]
    with low_size_thresholds(spark), settings(spark, {TASK_ROWS_SETTING: "25"}):
        run_job_on_batch(tracking.track_changes, store, tmp_path / "inbox", rows)
    assert group_stats == [(12, heavy_assets)]


def test_tracking_handles_edge_cases(store, tmp_path, any_group_size):
    assets = run_edge_case_batches(tracking.track_changes, store, tmp_path / "inbox")
    assert_same_rows(assets, EXPECTED_EDGE_CASE_ASSETS)
    assert collect_sorted_tuples(
        store.read(HISTORY), ASSET_KEY, "observed_date", "change_kind"
    ) == [
        ("", day(6), "new"),
        ("busy", day(1), "new"),
        ("busy", day(21), "changed"),
        ("known", day(6), "new"),
        ("undated", None, "new"),
        (None, day(1), "new"),
        (None, day(2), "new"),
    ]


@pytest.mark.parametrize("assets", [3, 300])
def test_upsert_reads_batch_once(store, tmp_path, assets, any_group_size):
    for days in ([2, 4], [1, 3]):
        rows = [
            make_listing(str(asset_id), day_number, link=str(day_number))
            for asset_id in range(assets)
            for day_number in days
        ]
        assert run_job_on_batch(
            tracking.upsert_assets, store, tmp_path / "inbox", rows
        ) == len(rows)
    assert (
        collect_sorted_tuples(store.read(ASSETS), "link", "first_seen", "last_seen")
        == [("4", day(1), day(4))] * assets
    )


def test_upsert_handles_edge_cases(store, tmp_path, any_group_size):
    assets = run_edge_case_batches(tracking.upsert_assets, store, tmp_path / "inbox")
    assert_same_rows(assets, EXPECTED_EDGE_CASE_ASSETS)


def test_older_row_never_overwrites_newer_row(spark, store):
    import_tables(
        store,
        assets=make_dataframe(
            spark, schema.ASSETS_SCHEMA, [asset("known", 3, 5, link="stored")]
        ),
    )
    batches_df = deliveries(
        spark,
        [make_listing("new", 4, hour=20, link=None)],
        [
            make_listing("new", 4, hour=8, link="morning"),
            make_listing("known", 4, link="late"),
        ],
        [make_listing("new", 2, link="earliest")],
    )
    replay(batches_df, lambda stream: tracking.upsert_assets(stream, store))
    assert collect_sorted_tuples(
        store.read(ASSETS), ASSET_KEY, "link", "first_seen", "last_seen"
    ) == [
        ("known", "stored", day(3), day(5)),
        ("new", None, day(2), day(4)),
    ]
    assert not list(Path(store.root).glob("_checkpoints/*/state"))


def test_batch_reads_only_matching_date_partitions_of_deduplication_table(spark, store):
    with store.step() as step:
        deduplicate_across_batches(
            step,
            sessions.SESSION_SIGHTINGS,
            make_dataframe(spark, SNAPSHOT_SCHEMA, snapshot_rows(1, 2, 3)),
        )
    files = read_matching_partitions(
        store,
        sessions.SESSION_SIGHTINGS,
        make_dataframe(spark, SNAPSHOT_SCHEMA, snapshot_rows(2)),
    ).inputFiles()
    assert files and all(f"/part={day(2)}/" in file for file in files)


def test_late_row_merges_two_sessions(spark, store):
    first_batch = [
        make_listing(asset_id, day_number)
        for asset_id in ("united", "apart")
        for day_number in (1, 5)
    ]
    replay(
        deliveries(
            spark,
            first_batch,
            [make_listing("united", 3, preco=9.0), make_listing("apart", 5)],
        ),
        lambda stream: sessions.start_listing_sessions_stream(stream, store),
    )
    assert collect_sorted_tuples(sessions.read_listing_sessions(store)) == [
        ("apart", make_timestamp(1), make_timestamp(1), 1, None, False),
        ("apart", make_timestamp(5), make_timestamp(5), 1, None, True),
        ("united", make_timestamp(1), make_timestamp(5), 3, 9.0, True),
    ]
