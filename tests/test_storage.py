import json
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from lotledger.schema import (
    ASSET_KEY,
    LONG,
    SNAPSHOT_SCHEMA,
    SNAPSHOT_COLUMNS,
    TEXT,
    build_schema,
)
from lotledger.sources import folders
from lotledger.sources import store as store_module
from lotledger.sources.archive import NoSnapshotError, SnapshotArchive
from lotledger.sources.csv_export import export_csv, read_export
from lotledger.sources.handover import hand_over
from lotledger.sources.scratch import materialize, new_scratch_path, temporary_tables
from lotledger.sources.store import Step, Table
from tests.support import (
    day,
    make_dataframe,
    make_listing,
    make_timestamp,
    settings,
    collect_sorted_tuples,
)

EVENTS = Table("events", build_schema(key=TEXT, value=LONG))
VALUES = Table("values", EVENTS.schema, keys=("key",))


def pairs(spark, *rows):
    return make_dataframe(
        spark, EVENTS.schema, ({"key": key, "value": value} for key, value in rows)
    )


def with_failing_column(df, column):
    return df.withColumn(
        column, F.raise_error("disk full").cast(df.schema[column].dataType)
    )


@pytest.fixture
def archive(spark, tmp_path):
    return SnapshotArchive(spark, str(tmp_path / "archive"))


def test_step_commits_tables_atomically(spark, store):
    with store.step() as step:
        step.replace(VALUES, pairs(spark, ("a", 1)))
    pinned_store = store.pinned()
    with pytest.raises(Exception, match="disk full"), store.step() as step:
        step.add(EVENTS, pairs(spark, ("stale", 2)))
        step.replace(VALUES, with_failing_column(pairs(spark, ("a", 2)), "value"))
    assert (
        collect_sorted_tuples(store.read(EVENTS)),
        collect_sorted_tuples(store.read(VALUES)),
    ) == ([], [("a", 1)])

    with store.step() as step:
        step.add(EVENTS, pairs(spark, ("a", 2)))
        step.replace(VALUES, pairs(spark, ("a", 2)))
    assert (
        collect_sorted_tuples(store.read(EVENTS))
        == collect_sorted_tuples(store.read(VALUES))
        == [("a", 2)]
    )
    assert collect_sorted_tuples(pinned_store.read(VALUES)) == [("a", 1)]
    assert set(pinned_store.paths(VALUES.name)) <= set(store.superseded(VALUES.name))
    assert len(store.superseded(EVENTS.name)) == 1


def test_abandoned_step_is_never_visible_to_readers(spark, store):
    abandoned_step = Step(store)
    abandoned_step.add(EVENTS, pairs(spark, ("a", 1)))
    with store.step() as step:
        step.add(EVENTS, pairs(spark, ("b", 2)))
    with pytest.raises(RuntimeError, match="Another job"):
        abandoned_step.publish()
    assert collect_sorted_tuples(store.read(EVENTS)) == [("b", 2)]


def test_upserts_keep_latest_row_per_key_and_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "WRITES_PER_MERGE", 2)
    expected = {}
    for value, keys in enumerate([["a", None], ["b"], ["a"], [None, "c"], ["b"]]):
        expected |= dict.fromkeys(keys, value)
        with store.step() as step:
            step.add(VALUES, pairs(spark, *((key, value) for key in keys)))
        assert sorted(collect_sorted_tuples(store.read(VALUES)), key=repr) == sorted(
            expected.items(), key=repr
        )
    assert len(store.paths(VALUES.name)) == 2


def test_reads_and_compaction_skip_unrelated_partitions(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "WRITES_PER_MERGE", 2)
    table = EVENTS._replace(part=lambda: F.col("key"))
    unchanged_partition_paths = []
    for rows in (
        [("quiet", 0), ("busy", 1), (None, 9)],
        [("busy", 2)],
        [("busy", 3)],
        [("busy", 4)],
    ):
        with store.step() as step:
            step.add(table, pairs(spark, *rows))
        unchanged_partition_paths += store.paths(table.name, ["quiet"])
    assert (
        len(set(unchanged_partition_paths))
        == len(store.paths(table.name, ["busy"]))
        == 1
    )
    assert all(
        "/part=busy/" in file
        for file in store.read(table, ["busy", "absent"]).inputFiles()
    )
    assert collect_sorted_tuples(store.read(table), "value") == [
        (0,),
        (1,),
        (2,),
        (3,),
        (4,),
        (9,),
    ]


def test_finds_latest_of_many_markers_without_directory_listing(store, monkeypatch):
    Path(store.root, "_published").mkdir(parents=True)
    for step_number in range(1, 3001):
        Path(store.marker_path(step_number)).write_text(
            json.dumps({"number": step_number})
        )
    exists_calls, original_exists = [], folders.exists
    monkeypatch.setattr(
        folders,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    monkeypatch.delattr(folders, "find")
    assert store.marker().number == 3000 and len(exists_calls) < 25


def test_external_readers_see_one_version_of_exported_table(spark, tmp_path):
    target_path = str(tmp_path / "extract")
    for value in (1, 2):
        hand_over(pairs(spark, ("a", value)), target_path)
    with pytest.raises(Exception, match="disk full"):
        hand_over(with_failing_column(pairs(spark, ("a", 3)), "value"), target_path)
    assert collect_sorted_tuples(spark.read.parquet(target_path)) == [("a", 2)]
    with pytest.raises(FileExistsError):
        hand_over(pairs(spark), str(tmp_path))


def test_scratch_tables_use_configured_directory_without_changing_config(
    spark, tmp_path, monkeypatch
):
    materialize(spark.range(3))
    assert spark.sparkContext.getCheckpointDir() is None or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    monkeypatch.setattr(
        type(spark.conf), "get", lambda self, name, default=None: str(tmp_path)
    )
    assert new_scratch_path(spark, "table").startswith(f"{tmp_path}/")


def test_temporary_tables_removes_only_tables_created_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_tables(spark):
        temp_files = materialize(outer_df).inputFiles()
    assert not any(Path(urlparse(path).path).exists() for path in temp_files)
    assert outer_df.count() == 3


def test_rerun_replaces_only_its_date_partition(spark, archive):
    assert archive.latest().collect() == []
    morning_df = make_dataframe(
        spark,
        SNAPSHOT_SCHEMA,
        [make_listing("a", 2), make_listing("a", 3), make_listing("b", 3)],
    )
    assert archive.store(morning_df) == [day(2), day(3)]
    evening_df = make_dataframe(
        spark, SNAPSHOT_SCHEMA, [make_listing("c", 3, hour=20, cidade="")] * 2
    )
    assert archive.store(evening_df) == [day(3)]
    assert archive.store(evening_df) == []
    assert archive.store(
        make_dataframe(
            spark,
            SNAPSHOT_SCHEMA,
            [make_listing("d", 3, hour=12), make_listing("e", 1)],
        )
    ) == [day(1)]

    assert collect_sorted_tuples(archive.read(), ASSET_KEY, "observed_date") == [
        ("a", day(2)),
        ("c", day(3)),
        ("e", day(1)),
    ]
    assert collect_sorted_tuples(archive.read(day(2), day(2)), ASSET_KEY) == [("a",)]
    assert collect_sorted_tuples(archive.latest()) == collect_sorted_tuples(
        evening_df.distinct()
    )
    assert all(
        f"observed_date={day(3)}" in path for path in archive.latest().inputFiles()
    )
    assert collect_sorted_tuples(
        archive.as_of(make_timestamp(3, hour=19)), ASSET_KEY
    ) == [("a",), ("b",)]
    assert len(archive.superseded()) == 1


def test_empty_or_failed_write_preserves_previous_snapshot(spark, archive):
    archive.store(make_dataframe(spark, SNAPSHOT_SCHEMA, [make_listing("a")]))
    with pytest.raises(NoSnapshotError):
        archive.store(make_dataframe(spark, SNAPSHOT_SCHEMA, []))
    with pytest.raises(Exception, match="disk full"):
        archive.store(
            with_failing_column(
                materialize(
                    make_dataframe(spark, SNAPSHOT_SCHEMA, [make_listing("b", hour=9)])
                ),
                "link",
            )
        )
    assert collect_sorted_tuples(archive.latest(), ASSET_KEY) == [("a",)]


def test_csv_export_writes_expected_bytes_and_round_trips(spark, tmp_path):
    row = make_listing(
        "007",
        uf=" SP ",
        cidade="",
        endereco='RUA "A"; 1',
        descricao="São\r\nJoão",
        preco=12345678.9,
    )
    export_dir = tmp_path / "export"
    export_csv(make_dataframe(spark, SNAPSHOT_SCHEMA, [row]), str(export_dir))
    (csv_file,) = Path(export_dir).glob("*.csv")
    assert csv_file.read_bytes().decode() == (
        f"\ufeff{';'.join(SNAPSHOT_COLUMNS)}\n"
        '007; SP ;;;"RUA ""A""; 1";12345678.9;;;;"São\r\nJoão";;2024-01-01 08:00:00;2024-01-01\n'
    )
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert collect_sorted_tuples(
            read_export(spark, str(export_dir))
        ) == collect_sorted_tuples(
            make_dataframe(spark, SNAPSHOT_SCHEMA, [row | {"cidade": None}])
        )
