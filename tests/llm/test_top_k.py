import math
import random

import pytest
from pyspark.sql import functions as F

from lotledger.llm import queries
from lotledger.llm.top_k import MAX_SCORE, SearchConfig, quantize, top_k
from tests.llm.support import assert_matches_reference_sql, write_corpus
from tests.support import get_executed_plan, collect_sorted_tuples


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def inner_product(left, right):
    return max(-MAX_SCORE, min(MAX_SCORE, sum(x * y for x, y in zip(left, right))))


def brute_force_top_k(query_rows, candidate_rows, k):
    neighbors = []
    for query_id, query in query_rows:
        scores = [
            (-inner_product(query, candidate), vec_id)
            for vec_id, candidate in candidate_rows
            if vec_id != query_id
        ]
        neighbors += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(neighbors)


@pytest.mark.parametrize(
    "spread, search",
    [
        (1, SearchConfig(7, bin_bits=1, block_values=100)),
        (900_000_000, SearchConfig(3, bin_bits=13)),
    ],
)
def test_matches_brute_force_with_ties_and_large_scores(spark, spread, search):
    rng = random.Random(spread)
    rows = [
        (n, [rng.randint(-spread, spread) if n % 3 else spread for _ in range(4)])
        for n in range(300)
    ]
    result = top_k(
        make_vectors_df(spark, rows[::7]), make_vectors_df(spark, rows), search
    )
    assert sorted(map(tuple, result.collect())) == brute_force_top_k(
        rows[::7], rows, search.k
    )
    assert "ReusedExchange" in get_executed_plan(
        result
    ) and "Cartesian" not in get_executed_plan(result)


def test_handles_edge_case_rows_and_fewer_candidates_than_k(spark):
    valid_rows = [
        (7, [2**62, 0]),
        (1, [1, 2]),
        (2, [-3]),
        (3, []),
        (4, [5, 5, 5]),
        (4, [5, 5, 5]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, (None, [1, 1]), (5, None), (6, [1, None])]
    )
    vectors_df = vectors_df.withColumns(
        {name: F.lit("x") for name in ("score", "rank", "query", "low", "squared_norm")}
    )
    assert sorted(
        collect_sorted_tuples(top_k(vectors_df, vectors_df, SearchConfig(10)))
    ) == brute_force_top_k(valid_rows[:5], valid_rows, 10)


def test_scores_are_exact_for_mixed_magnitude_vectors(spark):
    rng = random.Random(0)
    magnitudes = [1 << bits for bits in (0, 20, 27, 31, 40, 62)] * 5
    rows = [
        (n, [magnitude + rng.randint(0, 3), rng.choice((-1, 1)) * magnitude])
        for n, magnitude in enumerate(magnitudes)
    ]
    vectors_df = make_vectors_df(spark, rows)
    assert sorted(
        collect_sorted_tuples(top_k(vectors_df, vectors_df, SearchConfig(20)))
    ) == brute_force_top_k(rows, rows, 20)


def test_quantize_clamps_to_int64_range(spark):
    quantized = (
        spark.range(1)
        .select(quantize(F.lit([3e38, -3e38, 1e10, -math.inf, math.nan])))
        .first()[0]
    )
    assert quantized == [2**63 - 1, -(2**63), 256 * 10**10, None, None]


def test_matches_reference_sql_on_sample_data(spark, sample_dir):
    assert_matches_reference_sql(spark, queries.nearest_vectors, sample_dir)


def test_non_finite_vectors_are_excluded(spark, tmp_path):
    rows = [
        (0, [0.5, -0.001]),
        (1, [math.nan, 1]),
        (2, [1, 1]),
        (50, [math.inf, 0]),
        (100, None),
        (3, [None, 1]),
    ]
    data_dir = write_corpus(tmp_path, embeddings=rows)
    assert collect_sorted_tuples(queries.nearest_vectors(spark, data_dir)) == [
        (0, 1, 2, 128 * 256 - 256)
    ]
