"""Read the input tables in a data directory, each with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lotledger import schema
from lotledger.sources.snapshots import get_latest_snapshot


@dataclass(frozen=True)
class Tables:
    """A directory in which each table is a Parquet file or subdirectory named `<name>.parquet`."""

    spark: SparkSession
    folder: str

    @property
    def fetches(self) -> DataFrame:
        """One row per fetch of a listing file, with the raw response bytes."""
        return self._read("raw_files", schema.FETCHES_SCHEMA)

    @property
    def runs(self) -> DataFrame:
        """One row per run of the daily job."""
        return self._read("scrape_runs", schema.RUNS_SCHEMA)

    @property
    def states(self) -> DataFrame:
        """The states, ranked by the read order of their listing files."""
        return self._read("state_sources", schema.STATES_SCHEMA)

    @property
    def snapshots(self) -> DataFrame:
        """One row per listed asset and run. May contain exact duplicates."""
        return self._read("listing_snapshots", schema.SNAPSHOT_SCHEMA)

    @property
    def legacy_snapshots(self) -> DataFrame:
        """Legacy snapshots, with timestamps stored as strings."""
        return self._read("legacy_snapshots", schema.LEGACY_SNAPSHOT_SCHEMA)

    @property
    def history(self) -> DataFrame:
        """The change log: one row whenever an asset was first observed or a tracked field changed."""
        return self._read("price_history", schema.HISTORY_SCHEMA)

    @property
    def assets(self) -> DataFrame:
        """One row per asset ever tracked."""
        return self._read("asset_meta", schema.ASSETS_SCHEMA)

    @property
    def lookups(self) -> DataFrame:
        """One row per asset lookup in the explorer. May contain exact duplicates."""
        return self._read("asset_lookups", schema.LOOKUPS_SCHEMA)

    @property
    def geocodes(self) -> DataFrame:
        """Cached geocoder responses."""
        return self._read("geocode_cache", schema.GEOCODES_SCHEMA)

    @property
    def saved_filters(self) -> DataFrame:
        """Filter settings saved in the explorer."""
        return self._read("saved_filters", schema.SAVED_FILTERS_SCHEMA)

    def latest(self, *columns: str) -> DataFrame:
        """Return the latest snapshot with the asset key and `columns`, or all columns if none are given."""
        return get_latest_snapshot(self.snapshots, *columns)

    def _read(self, name: str, table_schema: StructType) -> DataFrame:
        return self.spark.read.schema(table_schema).parquet(
            f"{self.folder}/{name}.parquet"
        )
