"""The daily snapshot archive."""

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.schema import ASSET_KEY, SNAPSHOT_COLUMNS, TEXT, build_schema
from lotledger.sources.folders import create_empty_df, find, touch


class NoSnapshotError(ValueError):
    """Raised when a job requires a non-empty snapshot and none is available."""


@dataclass(frozen=True)
class SnapshotArchive:
    """One snapshot per day, in `observed_date=<day>/run=<time observed>_<precedence>_<time written>/`.

    A rerun replaces its day by adding a run folder with a greater name, and readers take only the greatest
    complete folder of each day. A failed write therefore never damages a stored day, and a query that is
    reading the replaced run can finish. The runs of the `withdrawn` folders count as never written.
    """

    spark: SparkSession
    root: str
    withdrawn: tuple[str, ...] = ()

    def store(self, snapshots: DataFrame) -> list[date]:
        """Deduplicate and write each day's latest snapshot, unless the archived one is at least as recent.

        Returns the days written.
        """
        df = snapshots.select(*SNAPSHOT_COLUMNS)
        sortable_time = format_sortable_timestamp(F.col("observed_at"))
        latest_per_day = df.groupBy("observed_date").agg(
            F.max("observed_at").alias("observed_at")
        )
        incoming_times = dict(
            latest_per_day.select("observed_date", sortable_time).collect()
        )
        if not incoming_times:
            raise NoSnapshotError(
                f"The snapshot has no rows; {self.root} stays as it is."
            )

        stored_times = {
            _parse_partition_date(folder): _parse_observed_time(folder)
            for folder in self.folders()
        }
        to_write = {
            day: timestamp
            for day, timestamp in incoming_times.items()
            if timestamp > stored_times.get(day, "")
        }
        if to_write:
            df = df.filter(
                F.col("observed_date").isin(*to_write)
                & sortable_time.isin(*to_write.values())
            )
            self.add(
                (
                    df.repartitionByRange("observed_date", ASSET_KEY)
                    if len(to_write) > 1
                    else df
                ).distinct()
            )
        return sorted(to_write)

    def add(self, snapshots: DataFrame, precedence: Column | None = None) -> list[str]:
        """Append all snapshots as is, including those superseded on the same day, and return their folders.

        `precedence` is a fixed-length string that distinguishes and orders runs with the same timestamp.
        """
        attempt_id = f"{datetime.now(timezone.utc):%Y%m%d%H%M%S%f}"
        tiebreaker = F.lit("-") if precedence is None else precedence
        run_partition = F.concat_ws(
            "_",
            format_sortable_timestamp(F.col("observed_at")),
            tiebreaker,
            F.lit(attempt_id),
        ).alias("run")
        df = snapshots.select(*SNAPSHOT_COLUMNS, run_partition).sortWithinPartitions(
            "observed_date", "run", ASSET_KEY
        )
        df.write.parquet(self.root, mode="append", partitionBy=["observed_date", "run"])
        written_folders = find(
            self.spark, self.root, f"observed_date=*/run=*_{attempt_id}"
        )
        for folder in written_folders:
            touch(self.spark, f"{self.root}/{folder}/_SUCCESS")
        return written_folders

    def folders(self) -> list[str]:
        """Return the latest complete run folder for each day, oldest day first."""
        return list(
            {
                _parse_partition_date(folder): folder for folder in self._complete()
            }.values()
        )

    def days(self) -> list[date]:
        """Return the days that have a snapshot, oldest first."""
        return list(map(_parse_partition_date, self.folders()))

    def read(self, start_date: date = date.min, end_date: date = date.max) -> DataFrame:
        """Read the snapshots in an inclusive date range (default: all dates)."""
        return self.read_folders(
            [
                folder
                for folder in self.folders()
                if start_date <= _parse_partition_date(folder) <= end_date
            ]
        )

    def latest(self) -> DataFrame:
        """Return the latest snapshot, or an empty DataFrame if there is none."""
        return self.read_folders(self._complete()[-1:])

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the latest snapshot as of a wall-clock time, even if a later rerun superseded it."""
        cutoff = "".join(
            filter(str.isdigit, timestamp.isoformat(timespec="microseconds"))
        )
        return self.read_folders(
            [
                folder
                for folder in self._complete()
                if _parse_observed_time(folder) <= cutoff
            ][-1:]
        )

    def read_folders(self, folders: list[str], *leading_columns: Column) -> DataFrame:
        """Read snapshots from immutable run folders. `leading_columns` may reference the `run` partition column."""
        schema = build_schema(*SNAPSHOT_COLUMNS, run=TEXT)
        paths = [f"{self.root}/{folder}" for folder in folders]
        reader = self.spark.read.schema(schema).option("basePath", self.root)
        df = reader.parquet(*paths) if paths else create_empty_df(self.spark, schema)
        return df.select(*leading_columns, *SNAPSHOT_COLUMNS)

    def superseded(self) -> list[str]:
        """Return superseded run folders, which a retention policy may expire once a later run has been tracked."""
        return [
            f"{self.root}/{folder}"
            for folder in sorted(set(self._complete()) - set(self.folders()))
        ]

    def _complete(self) -> list[str]:
        markers = find(self.spark, self.root, "observed_date=*/run=*/_SUCCESS")
        complete_folders = (marker.removesuffix("/_SUCCESS") for marker in markers)
        withdrawn_prefixes = set(map(_parse_run_prefix, self.withdrawn))
        return [
            folder
            for folder in complete_folders
            if _parse_run_prefix(folder) not in withdrawn_prefixes
        ]


def format_sortable_timestamp(timestamp: Column) -> Column:
    """Format a timestamp with microsecond precision as a 20-digit string that sorts chronologically."""
    return F.rpad(F.regexp_replace(timestamp.cast("string"), r"\D", ""), 20, "0")


def _parse_partition_date(path: str) -> date:
    return date.fromisoformat(path.removeprefix("observed_date=").partition("/")[0])


def _parse_run_prefix(path: str) -> str:
    return path.rpartition("_")[0]


def _parse_observed_time(path: str) -> str:
    return path.partition("/run=")[2].partition("_")[0]
