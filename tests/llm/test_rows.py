from pyspark.sql import functions as F

from lotledger.llm.rows import REPEATS_PER_RUN, explode_repeats
from tests.support import collect_sorted_tuples


def test_repeat_numbers_are_contiguous_across_run_boundaries(spark):
    counts = [1, REPEATS_PER_RUN, REPEATS_PER_RUN + 1, 3 * REPEATS_PER_RUN]
    repeats_df = explode_repeats(
        spark.createDataFrame(zip(counts, counts), "row_hash long, count long"),
        max(counts),
    )
    stats_df = repeats_df.groupBy("row_hash").agg(
        F.count("*"), F.count_distinct("repeat"), F.max("repeat")
    )
    assert sorted(collect_sorted_tuples(stats_df)) == [(count,) * 4 for count in counts]


def test_heavily_repeated_row_does_not_skew_partitions(spark):
    count = 40 * REPEATS_PER_RUN
    repeats_df = explode_repeats(
        spark.createDataFrame([(0, count)], "row_hash long, count long"), count
    )
    partition_sizes = [
        size for _, size in repeats_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == count
    assert max(partition_sizes) <= count * max(
        0.25, 2 / spark.sparkContext.defaultParallelism
    )
