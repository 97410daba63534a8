"""Publish the current snapshot and its reporting extract to stable paths."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.explore.extract import bi_extract
from lotledger.schema import SNAPSHOT_SCHEMA, SNAPSHOT_COLUMNS
from lotledger.sources import folders
from lotledger.sources.archive import NoSnapshotError, format_sortable_timestamp
from lotledger.sources.handover import next_version

log = logging.getLogger(__name__)

_OBSERVED_AT_FILE = "_OBSERVED_AT"


@dataclass(frozen=True)
class CurrentData:
    """Plain Parquet tables at `<target>/current/snapshot` and `<target>/current/extract`, replaced in a single rename."""

    spark: SparkSession
    target: str

    @property
    def snapshot_path(self) -> str:
        """The path where downstream consumers read the 13-column snapshot."""
        return f"{self._folder}/snapshot"

    @property
    def extract_path(self) -> str:
        """The path where downstream consumers read the snapshot's reporting extract."""
        return f"{self._folder}/extract"

    def publish(
        self,
        snapshot: DataFrame,
        history: DataFrame,
        assets: DataFrame,
        allow_older: bool = False,
    ) -> bool:
        """Overwrite both tables from `snapshot` (one row per asset) and return whether it was published.

        A snapshot older than the published one is skipped unless `allow_older` is set, e.g. after rolling back a run.
        An empty snapshot raises `NoSnapshotError`. If either write fails, both paths are left unchanged.
        """
        observed_at = snapshot.agg(
            format_sortable_timestamp(F.max("observed_at"))
        ).first()[0]
        if observed_at is None:
            raise NoSnapshotError(
                f"The snapshot has no rows; {self.target} stays as it is."
            )
        if observed_at < self._time_published() and not allow_older:
            log.warning("%s holds a newer snapshot and stays as it is.", self.target)
            return False
        with next_version(self.spark, self._folder) as staging_dir:
            snapshot.select(*SNAPSHOT_COLUMNS).write.parquet(f"{staging_dir}/snapshot")
            staged_snapshot = self.spark.read.schema(SNAPSHOT_SCHEMA).parquet(
                f"{staging_dir}/snapshot"
            )
            bi_extract(staged_snapshot, history, assets).write.parquet(
                f"{staging_dir}/extract"
            )
            folders.write_text_atomically(
                self.spark, f"{staging_dir}/{_OBSERVED_AT_FILE}", observed_at
            )
        return True

    @property
    def _folder(self) -> str:
        return f"{self.target.rstrip('/')}/current"

    def _time_published(self) -> str:
        path = f"{self._folder}/{_OBSERVED_AT_FILE}"
        return (
            folders.read_text(self.spark, path)
            if folders.exists(self.spark, path)
            else ""
        )
