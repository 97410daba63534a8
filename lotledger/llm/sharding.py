"""Shuffling a corpus into shards in two passes, with DataFrame functions only.

The first pass scatters the rows by a seeded hash into buckets that fit in memory. The second shuffles each
bucket by Fisher-Yates and writes it. End to end the buckets are a uniform permutation of the corpus, which is
cut into shards of equal row counts.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.expressions import indices, let
from lotledger.llm.rows import (
    ROW_KEY,
    non_text_columns,
    explode_repeats,
    row_hash,
    unique_column_name,
)
from lotledger.llm.texts import utf8
from lotledger.operators.ordered import running_sum, with_window_measures_by_key
from lotledger.sources.scratch import materialize

_ROW_OVERHEAD_BYTES = 256


@dataclass(frozen=True)
class ShardingConfig:
    """The number of buckets follows the corpus, so that each holds about `bucket_bytes`."""

    shards: int = 16
    seed: int = 0
    bucket_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if self.shards < 1 or self.bucket_bytes < 1:
            raise ValueError("shards and bucket_bytes must be positive.")


def shuffle_into_shards(
    docs: DataFrame, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add each row's `shard`, its `slot` there (gapless from 0) and its `bucket`, replacing columns so named.

    Row counts of the shards are at most one apart, so with fewer rows than shards some stay empty. Every row is
    placed whole, whatever it holds; equal texts and exact repeats of a row scatter independently. The rows and
    the settings decide the result, while partitioning and retried tasks do not.
    """
    keys = materialize(
        docs.select(
            "doc_id", row_hash(docs).alias("row_hash"), _row_bytes(docs).alias("bytes")
        )
    )
    tallies = keys.groupBy(*ROW_KEY).agg(
        F.count("*").alias("count"), F.sum("bytes").alias("bytes")
    )
    most, rows, size = (
        total or 0
        for total in tallies.agg(F.max("count"), F.sum("count"), F.sum("bytes")).first()
    )

    draw = F.xxhash64(F.lit(sharding.seed), "row_hash", "repeat")
    bucket = F.pmod(draw, F.lit(max(1, math.ceil(size / sharding.bucket_bytes)))).alias(
        "bucket"
    )
    counts = explode_repeats(tallies, most).groupBy(bucket).count()
    ends = with_window_measures_by_key(
        counts, [], ["bucket"], end=running_sum(F.col("count"))
    )

    records = docs.select(
        "doc_id", row_hash(docs).alias("row_hash"), F.struct("*").alias("row")
    )
    if most > 1:
        records = records.groupBy(*ROW_KEY).agg(
            F.first("row").alias("row"), F.count("*").alias("count")
        )
    else:
        records = records.withColumn("count", F.lit(1).cast("long"))
    scattered = (
        explode_repeats(records, most)
        .select(bucket, draw.alias("draw"), "row")
        .repartition("bucket")
    )
    buckets = scattered.groupBy("bucket").agg(
        F.collect_list(F.struct("draw", "row")).alias("records")
    )

    shuffled = buckets.join(ends.hint("shuffle_hash"), "bucket").select(
        "bucket",
        (F.col("end") - F.col("count")).alias("first"),
        F.posexplode(
            _shuffled_rows(F.col("records"), F.xxhash64(F.lit(sharding.seed), "bucket"))
        ).alias("pos", "row"),
    )
    place = unique_column_name(docs, "place")
    placed = shuffled.select(
        "row.*",
        _shard_assignment(F.col("first") + F.col("pos"), rows, sharding.shards).alias(
            place
        ),
    )
    return placed.withColumns(
        {name: F.col(place)[name] for name in ("shard", "slot", "bucket")}
    ).drop(place)


def write_shards(
    docs: DataFrame, folder: str, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Write `shard=<n>/bucket=<m>` Parquet folders below a new `folder`, and return what was written.

    A shard's buckets, read in ascending order, give its rows in the order of their slots.
    """
    shards = shuffle_into_shards(docs, sharding)
    shards.sortWithinPartitions("shard", "bucket", "slot").write.parquet(
        folder, partitionBy=["shard", "bucket"]
    )
    return docs.sparkSession.read.schema(shards.schema).parquet(folder)


def fisher_yates(picks: Column) -> Column:
    """The order in which swapping place i with place `picks[i]` <= i, from the last i down, leaves 0, 1, 2, ...

    Arrays cannot be changed in place, so the swaps are traced backwards instead, in n log n steps. Place i gets
    what lay at `picks[i]`: the first holder, unless the nearest higher swap with that place brought another.
    That swap brought what lay at its own place, and so on, along a chain that pointer jumping follows.
    """
    return let(picks, _trace_swaps)


def _trace_swaps(picks: Column) -> Column:
    count = F.size(picks).cast("long")
    doublings = F.sequence(F.ceil(F.log2(count)).cast("int"), F.lit(0))

    def trace(swaps: Column) -> Column:
        def brought_by(place: Column, after: Column) -> Column:
            """The lowest swap above `after` that picks `place`, by binary search; null if there is none."""

            def advance(at: Column, bit: Column) -> Column:
                ahead = at + F.call_function("shiftleft", F.lit(1), bit)
                return F.when(
                    F.get(swaps, ahead - 1) <= place * count + after, ahead
                ).otherwise(at)

            found = (
                F.get(swaps, F.aggregate(doublings, F.lit(0), advance)) - place * count
            )
            return let(found, lambda swap: F.when(swap < count, swap.cast("int")))

        links = F.transform(
            indices(F.size(picks)),
            lambda place: F.coalesce(brought_by(place, place), place),
        )
        ends = F.aggregate(
            doublings,
            links,
            lambda known, _: F.transform(known, lambda link: known[link]),
        )
        return let(
            ends,
            lambda end: F.transform(
                picks, lambda pick, at: F.coalesce(end[brought_by(pick, at)], pick)
            ),
        )

    return let(
        F.sort_array(F.transform(picks, lambda pick, at: pick * count + at)), trace
    )


def _shuffled_rows(records: Column, seed: Column) -> Column:
    """A bucket's rows, first put in the order of their draws so that the order of arrival does not count."""
    picks = F.transform(
        indices(F.size(records)),
        lambda at: F.pmod(F.xxhash64(seed, at), at + 1).cast("int"),
    )
    arrivals = F.sort_array(
        F.transform(
            records, lambda record, at: F.struct(record["draw"], at.alias("at"))
        )
    )
    return let(
        arrivals,
        lambda order: F.transform(
            fisher_yates(picks), lambda at: records[order[at]["at"]]["row"]
        ),
    )


def _shard_assignment(position: Column, rows: int, shards: int) -> Column:
    shard = F.call_function("div", position * shards, F.lit(max(rows, 1)))
    slot = position - F.call_function("div", shard * rows + (shards - 1), F.lit(shards))
    return F.struct(shard.cast("int").alias("shard"), slot.alias("slot"), "bucket")


def _row_bytes(docs: DataFrame) -> Column:
    sizes = (
        F.octet_length(utf8(column.cast("string")))
        for column in (F.col("text"), *non_text_columns(docs))
    )
    return sum(sizes, F.lit(_ROW_OVERHEAD_BYTES).cast("long"))
