"""Parquet storage for output tables, with atomic multi-table commits.

A job writes in a transaction (a `Step`). Every write goes to a new directory, and on commit a single manifest
file lists the directories that make up each table:

    <root>/<table>/write=<step number>.<write number>.<attempt>/[part=<value>/]
    <root>/_published/<step number>.json
    <root>/_savepoints/<name>.json

Readers see only committed steps. A job that fails midway does not affect them, and its uncommitted writes
never become visible. Nothing is overwritten or deleted. A store supports one writer job at a time.
"""

import copy
import itertools
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotledger.operators.ranking import first_per_key
from lotledger.sources import folders
from lotledger.sources.scratch import new_scratch_path

# Tiered compaction: this many same-level writes to a partition are merged into one write at the next level.
WRITES_PER_MERGE = 8

_UNPARTITIONED = ""


class Table(NamedTuple):
    """A table definition. With `keys`, reads return the latest row per key. `part` builds the partition expression."""

    name: str
    schema: StructType
    keys: tuple[str, ...] = ()
    part: Callable[[], Column] | None = None


@dataclass
class CommitManifest:
    """The metadata committed by a step.

    `writes` lists the active directories and their compaction levels per table and partition, oldest first.
    `sizes` holds the known row counts, and `notes` holds any other metadata a job must commit with its tables.
    """

    number: int = 0
    writes: dict[str, dict[str, list[tuple[str, int]]]] = field(default_factory=dict)
    sizes: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class Store:
    """The committed tables under a root directory."""

    spark: SparkSession
    root: str
    pinned_marker: CommitManifest | None = None
    key_filter: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the shared checkpoint directory."""
        return cls(spark, new_scratch_path(spark, "store"))

    def marker(self) -> CommitManifest:
        """Return the pinned or latest manifest. Step numbers are contiguous, so binary search avoids a listing."""
        if self.pinned_marker:
            return self.pinned_marker
        latest, stride = 0, 1
        while folders.exists(self.spark, self.marker_path(latest + stride)):
            latest, stride = latest + stride, 2 * stride
        while stride := stride // 2:
            latest += stride * folders.exists(
                self.spark, self.marker_path(latest + stride)
            )
        return self._load(self.marker_path(latest)) if latest else CommitManifest()

    def marker_path(self, number: int) -> str:
        """Return the path of a step's manifest file."""
        return f"{self.root}/_published/{number:09d}.json"

    def pinned(self) -> "Store":
        """Return a view that ignores later commits, for consistent reads across tables."""
        return Store(self.spark, self.root, self.marker())

    def narrowed(self, key_filter: Callable[[DataFrame], DataFrame]) -> "Store":
        """Return a view that applies `key_filter` on read. The filter must depend only on a table's key columns.

        It runs before the shuffle that selects the latest row per key. Spark would not push a join down that far.
        """
        return Store(self.spark, self.root, self.pinned_marker, key_filter)

    def save_point(self) -> str:
        """Save this view's manifest as a savepoint and return its name for use with `at`. No data is copied."""
        name = uuid.uuid4().hex
        folders.write_text_atomically(
            self.spark,
            f"{self.root}/_savepoints/{name}.json",
            json.dumps(asdict(self.marker())),
        )
        return name

    def at(self, save_point: str) -> "Store":
        """Return a view of the tables as of `save_point`."""
        return Store(
            self.spark,
            self.root,
            self._load(f"{self.root}/_savepoints/{save_point}.json"),
        )

    def read(
        self, table: Table, partition_values: Iterable[Any] | None = None
    ) -> DataFrame:
        """Read the committed table, or only the given partitions. The result is empty if it was never written."""
        return _read_folders(self, table, self.paths(table.name, partition_values))

    def paths(
        self, name: str, partition_values: Iterable[Any] | None = None
    ) -> list[str]:
        """Return the active directories of a table, optionally limited to the given partitions."""
        writes = self.marker().writes.get(name, {})
        partitions = (
            writes
            if partition_values is None
            else sorted({f"/part={value}" for value in partition_values})
        )
        return [
            f"{self.root}/{name}/{folder}{part}"
            for part in partitions
            for folder, _ in writes.get(part, ())
        ]

    def size(self, table: Table) -> int:
        """Return the row count recorded in the manifest, falling back to counting the table."""
        recorded_count = self.marker().sizes.get(table.name)
        return self.read(table).count() if recorded_count is None else recorded_count

    def superseded(self, name: str) -> list[str]:
        """List directories of replaced, compacted or aborted writes. Retention may expire them while no job runs."""
        active_folders = {
            folder
            for writes in self.marker().writes.get(name, {}).values()
            for folder, _ in writes
        }
        all_folders = folders.find(self.spark, f"{self.root}/{name}", "write=*")
        return [
            f"{self.root}/{name}/{folder}"
            for folder in all_folders
            if folder not in active_folders
        ]

    @contextmanager
    def step(self) -> Iterator["Step"]:
        """Open a step and commit it if the block exits without an error."""
        step = Step(self)
        yield step
        step.publish()

    def publish_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace one table with `rows` in its own commit, and read it back."""
        table = Table(name, rows.schema)
        with self.step() as step:
            step.replace(table, rows)
        return self.read(table)

    def _load(self, path: str) -> CommitManifest:
        return CommitManifest(**json.loads(folders.read_text(self.spark, path)))


class Step:
    """A transaction on top of `store` whose writes commit atomically. Different tables may be written concurrently."""

    def __init__(self, store: Store) -> None:
        self.store = store.pinned()
        self.marker = copy.deepcopy(self.store.marker())
        self.marker.number += 1
        self._write_numbers = itertools.count()

    def draft(self) -> Store:
        """Return a view that includes this step's uncommitted writes so far."""
        return Store(self.store.spark, self.store.root, copy.deepcopy(self.marker))

    def restore(
        self, source_view: Store, tables: Iterable[Table], note_keys: Iterable[str] = ()
    ) -> None:
        """Roll tables and notes back to an earlier view of the store. This is a metadata-only operation."""
        manifest = copy.deepcopy(source_view.marker())
        table_names = [table.name for table in tables]
        _restore_entries(self.marker.writes, manifest.writes, table_names)
        _restore_entries(self.marker.sizes, manifest.sizes, table_names)
        _restore_entries(self.marker.notes, manifest.notes, note_keys)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Replace the table's contents with `rows`."""
        self.marker.writes.pop(table.name, None)
        self.add(table, rows)

    def add(self, table: Table, rows: DataFrame) -> None:
        """Append rows, or upsert one row per key into a keyed table. Only partitions that receive rows are changed."""
        folder, partitions = self._write(table, rows)
        self.marker.sizes.pop(table.name, None)
        writes = self.marker.writes.setdefault(table.name, {})
        for part in partitions:
            writes.setdefault(part, []).append((folder, 0))

        to_compact = {
            part: start
            for part in partitions
            if (start := _find_compaction_start(writes[part])) < len(writes[part]) - 1
        }
        if to_compact:
            table_path = f"{self.store.root}/{table.name}"
            input_paths = [
                f"{table_path}/{old}{part}"
                for part, start in to_compact.items()
                for old, _ in writes[part][start:]
            ]
            folder, _ = self._write(
                table, _read_folders(self.store, table, input_paths)
            )
            for part, start in to_compact.items():
                writes[part][start:] = [(folder, writes[part][start][1] + 1)]

    def add_row(self, table: Table, values: Mapping[str, Any]) -> None:
        """Add a single row of literal values, such as a log entry."""
        single_row_df = self.store.spark.range(0, 1, numPartitions=1)
        self.add(
            table,
            single_row_df.select(
                [F.lit(values[name]).alias(name) for name in table.schema.names]
            ),
        )

    def publish(self) -> None:
        """Commit the step, making its writes visible to readers."""
        path = self.store.marker_path(self.marker.number)
        if folders.exists(self.store.spark, path):
            raise RuntimeError(
                f"Another job published to {self.store.root} during step {self.marker.number}."
            )
        folders.write_text_atomically(
            self.store.spark, path, json.dumps(asdict(self.marker))
        )

    def _write(self, table: Table, rows: DataFrame) -> tuple[str, list[str]]:
        """Write `rows` to a new directory, and return its name and the partitions it contains."""
        folder = f"write={self.marker.number:09d}.{next(self._write_numbers):04d}.{uuid.uuid4().hex[:12]}"
        path = f"{self.store.root}/{table.name}/{folder}"
        typed_df = rows.select(
            [
                F.col(column.name).cast(column.dataType)
                for column in table.schema.toNullable()
            ]
        )
        if table.part is None:
            # Bloom filters let selective key lookups skip non-matching row groups.
            bloom_options = {
                f"parquet.bloom.filter.enabled#{key}": True for key in table.keys
            }
            typed_df.write.options(
                **bloom_options, **{"parquet.bloom.filter.adaptive.enabled": True}
            ).parquet(path)
            return folder, [_UNPARTITIONED]
        sorted_df = typed_df.withColumn("part", table.part()).sortWithinPartitions(
            "part", table.schema.names[0]
        )
        sorted_df.write.parquet(path, partitionBy="part")
        return folder, [
            f"/{part}" for part in folders.find(self.store.spark, path, "part=*")
        ]


def _restore_entries(target: dict, source: dict, names: Iterable[str]) -> None:
    for name in names:
        target.pop(name, None)
        if name in source:
            target[name] = source[name]


def _find_compaction_start(writes: list[tuple[str, int]]) -> int:
    """Return the index from which to compact, cascading through full levels, or the last index if none is full."""
    start = len(writes) - 1
    levels = [write_level for _, write_level in writes]
    for level in itertools.count():
        if levels[:start][1 - WRITES_PER_MERGE :] != [level] * (WRITES_PER_MERGE - 1):
            return start
        start -= WRITES_PER_MERGE - 1


def _read_folders(store: Store, table: Table, paths: list[str]) -> DataFrame:
    if not paths:
        return folders.create_empty_df(store.spark, table.schema)
    df = (
        store.spark.read.schema(table.schema)
        .option("basePath", f"{store.root}/{table.name}")
        .parquet(*paths)
    )
    if store.key_filter:
        df = store.key_filter(df)
    if table.keys and len(paths) > 1:
        df = first_per_key(df, table.keys, [F.desc("write")])
    return df.select(table.schema.names)
