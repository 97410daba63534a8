"""Stream Parquet files from an input directory, and replay stored tables through such a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lotledger.functions.times import time_literal
from lotledger.schema import ASSET_KEY
from lotledger.sources import folders
from lotledger.sources.scratch import new_scratch_path

NUM_DELIVERIES = 3


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in `input_dir`, in order of modification time."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(input_dir)


def replay(df: DataFrame, start_query: Callable[[DataFrame], StreamingQuery]) -> None:
    """Backfill a streaming job from rows batched by their `delivery` number.

    The rows are staged in a single write. Each delivery is then moved into the input directory, and the job
    resumes from its checkpoint, processes the available data and stops.
    """
    spark = df.sparkSession
    replay_dir = new_scratch_path(df.sparkSession, "replay")
    staging_dir = f"{replay_dir}/staging"
    input_dir = f"{replay_dir}/inbox"
    df.write.parquet(staging_dir, partitionBy="delivery")
    for delivery_id in sorted(
        int(name.partition("=")[2])
        for name in folders.find(spark, staging_dir, "delivery=*")
    ):
        folders.move(
            spark, f"{staging_dir}/delivery={delivery_id}", f"{input_dir}/{delivery_id}"
        )
        start_query(
            read_file_stream(spark, input_dir, df.drop("delivery").schema)
        ).awaitTermination()


def split_randomly(df: DataFrame, num_deliveries: int = NUM_DELIVERIES) -> DataFrame:
    """Randomly assign rows to deliveries of roughly equal size."""
    return df.withColumn("delivery", F.floor(F.rand(seed=0) * num_deliveries))


def split_chronologically(
    snapshots: DataFrame, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Assign rows to deliveries by event time. A snapshot on a boundary is split by asset key hash."""
    quantiles = [index / num_deliveries for index in range(num_deliveries)]
    start_times = (
        snapshots.agg(
            F.percentile_approx("observed_at", quantiles).cast("array<string>")
        ).first()[0]
        or []
    )
    sort_key = F.struct(
        F.col("observed_at").alias("time"), F.hash(ASSET_KEY).alias("lot")
    )
    boundaries = (
        F.struct(time_literal(time).alias("time"), F.lit(0).alias("lot"))
        for time in start_times[1:]
    )
    return snapshots.withColumn(
        "delivery",
        sum(((sort_key >= boundary).cast("int") for boundary in boundaries), F.lit(0)),
    )
