"""Read and write listing files in a landing folder: `run_<run>/<any name>_<state>[_<file number>].csv`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotledger.functions.times import time_literal
from lotledger.schema import FETCHES_SCHEMA
from lotledger.sources import folders

# The codes of Brazil's 27 federative units, sorted alphabetically by full name.
STATE_ORDER = (
    "AC",
    "AL",
    "AP",
    "AM",
    "BA",
    "CE",
    "DF",
    "ES",
    "GO",
    "MA",
    "MT",
    "MS",
    "MG",
    "PA",
    "PB",
    "PR",
    "PE",
    "PI",
    "RJ",
    "RN",
    "RS",
    "RO",
    "RR",
    "SC",
    "SP",
    "SE",
    "TO",
)

_LANDED_PATH_PATTERN = r"/run_-?\d+/[^/]*?_([^_/]*)(?:_(-?\d+))?\.csv$"


def land_files(fetches: DataFrame, folder: str) -> int:
    """Write each HTTP 200 payload to its own file and return the number of files written.

    Executors write directly to `folder`, so it must be accessible to all of them. File names depend
    only on the row, which makes task retries idempotent.
    """
    target_uri = folders.qualify_path(fetches.sparkSession, folder).replace(
        "s3a://", "s3://"
    )

    def write_files(batches):
        import pyarrow as pa
        from pyarrow.fs import FileSystem

        file_system, root = FileSystem.from_uri(target_uri)
        for batch in batches:
            paths = [f"{root}/{name}" for name in batch["name"].to_pylist()]
            for parent in {path.rpartition("/")[0] for path in paths}:
                file_system.create_dir(parent)
            for path, payload in zip(paths, batch["payload"]):
                with file_system.open_output_stream(path) as stream:
                    stream.write(payload.as_py())
            yield pa.record_batch({"files": pa.array([len(paths)], pa.int64())})

    encoded_state = F.regexp_replace(F.url_encode("source_uf"), "_", "%5F")
    relative_path = F.format_string(
        "run_%s/lista_%s_%s.csv", "run_id", encoded_state, "file_id"
    )
    successful_fetches = fetches.filter(
        (F.col("http_status") == 200) & F.col("payload").isNotNull()
    )
    file_counts = successful_fetches.select(
        relative_path.alias("name"), "payload"
    ).mapInArrow(write_files, "files long")
    return file_counts.agg(F.sum("files")).first()[0] or 0


def scan_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a landing folder with the fetch table's schema, parsing the run ID and state from each path.

    A file without a number in its name uses a hash of its path as its ID.
    """
    return _scan_landing_folder(spark, folder).drop("landed_utc")


def infer_landed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Infer a run table from a landing folder, using each run's earliest file modification time as its start."""
    return (
        _scan_landing_folder(spark, folder)
        .groupBy("run_id")
        .agg(F.min("landed_utc").alias("started_utc"))
    )


def build_default_states(
    spark: SparkSession, state_order: Sequence[str] = STATE_ORDER
) -> DataFrame:
    """Build a state table ranked by position in `state_order`."""
    state_codes = F.lit(list(state_order)).cast("array<string>")
    states = spark.range(1, numPartitions=1).select(
        F.posexplode(state_codes).alias("index", "uf")
    )
    return states.select("uf", (F.col("index") + 1).alias("source_rank"))


def _scan_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    if not folders.find(spark, folder, "run_*"):
        return folders.create_empty_df(spark, FETCHES_SCHEMA).withColumn(
            "landed_utc", time_literal(None)
        )
    files = spark.read.load(
        folder, format="binaryFile", recursiveFileLookup=True, pathGlobFilter="*.csv"
    )
    # Filters on this metadata column prune entire files, so the contents of other runs are never read.
    file_path = F.col("_metadata.file_path")
    relative_path, encoded_state, file_number = (
        F.regexp_extract("path", _LANDED_PATH_PATTERN, group) for group in (0, 1, 2)
    )
    return files.filter(F.col("path").rlike(_LANDED_PATH_PATTERN)).select(
        F.coalesce(file_number.try_cast("long"), F.xxhash64(relative_path)).alias(
            "file_id"
        ),
        F.regexp_extract(file_path, r"/run_(-?\d+)/[^/]*$", 1)
        .try_cast("long")
        .alias("run_id"),
        F.try_url_decode(encoded_state).alias("source_uf"),
        F.col("path").alias("file_path"),
        F.lit(200).alias("http_status"),
        F.col("content").alias("payload"),
        F.timestamp_add(
            "SECOND", F.unix_seconds("modificationTime"), time_literal("1970-01-01")
        ).alias("landed_utc"),
    )
