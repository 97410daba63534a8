import random
import re
import zlib
from collections import Counter
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lotledger.llm import queries
from lotledger.llm.sharding import (
    ShardingConfig,
    fisher_yates,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_corpus_df
from tests.support import read_table, collect_sorted_tuples


def apply_swaps(swap_indices):
    order = list(range(len(swap_indices)))
    for i in reversed(range(len(swap_indices))):
        order[i], order[swap_indices[i]] = order[swap_indices[i]], order[i]
    return order


def assert_balanced_and_contiguous(rows, num_shards):
    counts = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert max(counts) - min(counts) <= 1
    expected_positions = [
        (shard, slot) for shard, count in enumerate(counts) for slot in range(count)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_positions


def test_fisher_yates_matches_in_place_swaps(spark):
    rng = random.Random(0)
    cases = [
        list(swap_indices)
        for count in range(1, 6)
        for swap_indices in product(*(range(i + 1) for i in range(count)))
    ]
    cases += [[rng.randint(0, i) for i in range(count)] for count in (64, 65, 20_000)]
    cases += [[0] * 300, [max(0, i - 1) for i in range(300)]]
    permutations_df = spark.createDataFrame(zip(cases), "picks array<int>").select(
        fisher_yates(F.col("picks"))
    )
    assert [row[0] for row in permutations_df.collect()] == [
        apply_swaps(swap_indices) for swap_indices in cases
    ]


def test_order_is_shuffled_and_depends_only_on_seed(spark):
    docs = make_corpus_df(spark, [(n, "text") for n in range(3000)])
    config = ShardingConfig(shards=7, bucket_bytes=50_000)
    sharded_rows = shuffle_into_shards(docs, config).collect()
    assert_balanced_and_contiguous(sharded_rows, 7)
    order = [
        row.doc_id
        for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    ]
    assert (
        1400
        < sum(prev_id < next_id for prev_id, next_id in zip(order, order[1:]))
        < 1600
    )
    assert set(shuffle_into_shards(docs.repartition(5), config).collect()) == set(
        sharded_rows
    )
    assert (
        len(
            set(shuffle_into_shards(docs, ShardingConfig(7, 1, 50_000)).collect())
            & set(sharded_rows)
        )
        < 20
    )


def test_edge_case_rows_are_written_in_slot_order_and_duplicates_spread_across_buckets(
    spark, tmp_path
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (50, "long " * 20_000),
        *[(9, "again")] * 600,
    ]
    docs = make_corpus_df(spark, rows).withColumns(
        {name: F.lit("kept") for name in ("shard", "bucket", "place", "row", "pos")}
    )
    sharded_rows = write_shards(
        docs, str(tmp_path / "shards"), ShardingConfig(shards=3, bucket_bytes=20_000)
    ).collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert {(row.place, row.row, row.pos) for row in sharded_rows} == {("kept",) * 3}
    assert_balanced_and_contiguous(sharded_rows, 3)
    assert max(Counter(row.bucket for row in sharded_rows).values()) < 100

    files = sorted(
        tmp_path.glob("shards/shard=1/*/*.parquet"),
        key=lambda file: int(file.parent.name.split("=")[1]),
    )
    slots = [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ]
    assert slots == list(range(sum(row.shard == 1 for row in sharded_rows)))


def test_fewer_rows_than_shards(spark):
    assert_balanced_and_contiguous(
        shuffle_into_shards(make_corpus_df(spark, enumerate("abc"))).collect(), 16
    )


def test_shards_sample_data_without_python_udfs(spark, sample_dir, written_plans):
    result = queries.shuffled_shards(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", "".join(written_plans))
    assert_balanced_and_contiguous(result.collect(), 16)
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_table(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert sorted(
        collect_sorted_tuples(
            result, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
    ) == sorted(expected)
