"""Exact top-k inner product search using distributed histogram selection.

Queries and candidates are hash-partitioned into blocks, and each task scores one pair of blocks. The score matrix
is never shuffled. Each pass merges the tasks' histograms to find the bin containing a query's k-th score, and the
next pass subdivides that bin until it covers a single value. A final pass selects the scores at or above that value.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.texts import flatten_lists
from lotledger.sources.scratch import materialize

MAX_SCORE = (1 << 63) - 1

_SELF_MATCH_SCORE = -MAX_SCORE - 1
_SCORES_PER_BATCH = 1 << 20
# Thresholds on the product of two vector norms at which float64, then int64, may no longer be exact.
_FALLBACK_DTYPES = ((2.0**52, np.int64), (2.0**62, object))

# Maps (query-by-candidate scores, per-query lower bounds, candidate ids) to query indices and two value arrays.
_Reader = Callable[
    [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]
]


@dataclass(frozen=True)
class SearchConfig:
    """Search with `2**bin_bits` bins and about `block_values` components per block; neither affects the results."""

    k: int = 5
    bin_bits: int = 10
    block_values: int = 1 << 21

    def __post_init__(self) -> None:
        if min(self.k, self.bin_bits, self.block_values) < 1:
            raise ValueError("k, bin_bits and block_values must be positive.")


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x), clamped to int64. Null and non-finite values become null."""
    return F.transform(
        vector, lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame, candidates: DataFrame, search: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return up to `k` highest-scoring candidates per query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties are broken by ascending
    `vec_id`, and candidates with the query's own id are excluded. Rows with a null id, vector or vector component
    are dropped. Scores are exact within +/-`MAX_SCORE` and clamped to that range. Shorter vectors are zero-padded.
    Duplicate candidates are ranked separately, while queries are deduplicated.
    """
    query_df = materialize(
        _filter_valid_vectors(queries)
        .distinct()
        .withColumn("query", F.monotonically_increasing_id())
    )
    candidate_df = materialize(
        _filter_valid_vectors(candidates).withColumn(
            "candidate", F.monotonically_increasing_id()
        )
    )
    tiles = _Tiles.measure(query_df, candidate_df, search.block_values)

    lows = tiles.queries.select("query", F.lit(-tiles.bound).cast("long").alias("low"))
    for shift in reversed(range(0, (2 * tiles.bound).bit_length(), search.bin_bits)):
        bins = tiles.read(
            lows,
            partial(_top_histogram_bins, shift=shift, search=search),
            "edge",
            "count",
        )
        lows = _find_kth_bin(bins, search.k)

    hits = tiles.read(lows, partial(_select_top_scores, k=search.k), "vec_id", "score")
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= search.k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    with_norms = vectors.select(
        F.col("vec_id").cast("long"),
        F.col("vector").cast("array<long>"),
        squared_norm.alias("squared_norm"),
    )
    return with_norms.dropna(subset=["vec_id", "squared_norm"])


@dataclass(frozen=True)
class _Tiles:
    """The Cartesian product of query blocks and candidate blocks. No score exceeds `bound` in absolute value."""

    queries: DataFrame
    candidates: DataFrame
    query_blocks: int
    candidate_blocks: int
    bound: int

    @classmethod
    def measure(
        cls, queries: DataFrame, candidates: DataFrame, block_values: int
    ) -> "_Tiles":
        def get_block_count_and_max_norm(vectors: DataFrame) -> tuple[int, float]:
            num_values, max_squared_norm = vectors.agg(
                F.count("*") * (F.max(F.size("vector")) + 1), F.max("squared_norm")
            ).first()
            return math.ceil((num_values or 1) / block_values), math.sqrt(
                max_squared_norm or 0
            )

        (query_blocks, query_norm), (candidate_blocks, candidate_norm) = (
            get_block_count_and_max_norm(queries),
            get_block_count_and_max_norm(candidates),
        )
        min_candidate_blocks = math.ceil(
            queries.sparkSession.sparkContext.defaultParallelism / query_blocks
        )
        bound = min(int(query_norm * candidate_norm * (1 + 1e-9)) + 1, MAX_SCORE)
        return cls(
            queries,
            candidates,
            query_blocks,
            max(candidate_blocks, min_candidate_blocks),
            bound,
        )

    def read(self, lows: DataFrame, reader: _Reader, *value_columns: str) -> DataFrame:
        """Score every tile and apply `reader` to the scores. All passes reuse one shuffle of the candidates."""
        columns = ["query", "query_id", *value_columns]

        def score_tile(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            results = [np.empty((len(columns), 0), np.int64)]
            for batch, scores, ids in _iter_score_batches(queries, candidates):
                rows, *values = reader(scores, batch["low"].to_numpy(), ids)
                results.append(
                    np.stack(
                        [
                            batch["query"].to_numpy()[rows],
                            batch["vec_id"].to_numpy()[rows],
                            *values,
                        ]
                    )
                )
            return pa.table(list(np.concatenate(results, axis=1)), columns)

        def explode_block_ids(num_blocks: int) -> Column:
            return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_blocks - 1)))

        def hash_to_block(id_column: str, num_blocks: int) -> Column:
            return F.pmod(F.xxhash64(id_column), F.lit(num_blocks))

        tiled_queries = self.queries.join(lows, "query").withColumns(
            {
                "query_block": hash_to_block("query", self.query_blocks),
                "candidate_block": explode_block_ids(self.candidate_blocks),
            }
        )
        tiled_candidates = self.candidates.withColumns(
            {
                "query_block": explode_block_ids(self.query_blocks),
                "candidate_block": hash_to_block("candidate", self.candidate_blocks),
            }
        )
        tile_keys = ("query_block", "candidate_block")
        schema = ", ".join(f"{column} long" for column in columns)
        return (
            tiled_queries.groupBy(*tile_keys)
            .cogroup(tiled_candidates.groupBy(*tile_keys))
            .applyInArrow(score_tile, schema)
        )


def _iter_score_batches(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield each query batch with its score matrix and the ascending candidate ids of the matrix columns."""
    if not (queries.num_rows and candidates.num_rows):
        return
    candidates = candidates.sort_by("vec_id")
    ids = candidates["vec_id"].to_numpy()
    candidate_matrix = _Matrix.of(candidates["vector"])
    batch_size = max(1, _SCORES_PER_BATCH // max(len(ids), 1024))
    for start in range(0, queries.num_rows, batch_size):
        batch = queries.slice(start, batch_size)
        scores = _inner_products(_Matrix.of(batch["vector"]), candidate_matrix)
        scores[batch["vec_id"].to_numpy()[:, None] == ids] = _SELF_MATCH_SCORE
        yield batch, scores, ids


class _Matrix(NamedTuple):
    """Zero-padded row vectors as both int64 and float64, with their L2 norms."""

    integers: np.ndarray
    doubles: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, vectors: pa.ChunkedArray) -> "_Matrix":
        values, widths = flatten_lists(vectors)
        integers = np.zeros((len(widths), widths.max()), np.int64)
        integers[np.arange(widths.max()) < widths[:, None]] = values
        doubles = integers.astype(float)
        return cls(integers, doubles, np.linalg.norm(doubles, axis=1))


def _inner_products(left: _Matrix, right: _Matrix) -> np.ndarray:
    """Compute exact inner products in float64, recomputing large-norm pairs with slower integer arithmetic."""
    width = min(left.doubles.shape[1], right.doubles.shape[1])
    with np.errstate(invalid="ignore"):
        scores = (left.doubles[:, :width] @ right.doubles[:, :width].T).astype(np.int64)
    for threshold, dtype in _FALLBACK_DTYPES:
        for row in np.flatnonzero(left.norms * right.norms.max() >= threshold):
            needs_fallback = left.norms[row] * right.norms >= threshold
            exact_scores = np.matmul(
                right.integers[needs_fallback, :width],
                left.integers[row, :width],
                dtype=dtype,
            )
            scores[row, needs_fallback] = exact_scores.clip(-MAX_SCORE, MAX_SCORE)
    return scores


def _top_histogram_bins(
    scores: np.ndarray,
    lows: np.ndarray,
    ids: np.ndarray,
    shift: int,
    search: SearchConfig,
):
    """Return lower edges and counts for bins of width `2**shift` starting at each `low`, plus an overflow bin.

    Bins below the tile's local k-th score are pruned, since they cannot contain the global k-th score.
    """
    num_bins = (1 << search.bin_bits) + 1
    rows, columns = np.nonzero(scores >= lows[:, None])
    offsets = (scores[rows, columns] - lows[rows]).view(np.uint64)
    bin_indices = np.minimum(offsets >> np.uint64(shift), np.uint64(num_bins - 1)).view(
        np.int64
    )
    counts = np.bincount(
        rows * num_bins + bin_indices, minlength=len(scores) * num_bins
    ).reshape(-1, num_bins)
    count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    rows, bin_indices = np.nonzero((counts > 0) & (count_above < search.k))
    return rows, lows[rows] + (bin_indices << shift), counts[rows, bin_indices]


def _find_kth_bin(bins: DataFrame, k: int) -> DataFrame:
    """Return as `low` the lower edge of the bin with each query's k-th score, or its lowest if it has fewer than k."""
    histogram = bins.groupBy("query", "edge").agg(F.sum("count").alias("count"))
    count_above = F.sum("count").over(
        Window.partitionBy("query").orderBy(F.desc("edge"))
    ) - F.col("count")
    return (
        histogram.withColumn("above", count_above)
        .filter(F.col("above") < k)
        .groupBy("query")
        .agg(F.min("edge").alias("low"))
    )


def _select_top_scores(scores: np.ndarray, kth: np.ndarray, ids: np.ndarray, k: int):
    """Select all scores above the k-th score, plus up to k ties with the smallest ids."""
    is_tied = scores == kth[:, None]
    rows, columns = np.nonzero(
        (scores > kth[:, None]) | (is_tied & (is_tied.cumsum(axis=1) <= k))
    )
    return rows, ids[columns], scores[rows, columns]
