"""Lossless prefix filtering and blocking, applied before pivot-based partitioning.

Unrelated documents share no shingles, so almost the entire corpus is at distance 1 from any pivot and Voronoi
partitioning alone cannot split it. Shingle frequencies are used first to prune sets that cannot have a match
and to group the remaining sets into regions of candidate matches.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.llm.jaccard.shingles import SimilarityConfig, set_key, shingle_set
from lotledger.llm.texts import flatten_lists, run_starts, utf8
from lotledger.operators.skew import salted_join

_EXTRA_PROBE_ONE_IN = 8
_MULTIPLE_OWNERS = 0


def filter_candidate_sets(
    docs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the rows of `sets` (`set_hash`, `n_shingles`) that could match another set in `docs`.

    A set's probes are a prefix of its sorted hashes: as many as a matching set may be missing, plus an extra eighth
    of the set. The probes of two matching sets therefore both contain their smallest common hashes, which make up
    at least an eighth of the minimum overlap.
    """
    size = F.col("n_shingles")
    min_overlap = similarity.least_overlap(size)
    num_probes = F.least(size, size - min_overlap + F.ceil(size / _EXTRA_PROBE_ONE_IN))
    num_buckets = math.ceil(
        (sets.agg(F.sum(num_probes)).first()[0] or 1) / similarity.sieve_shingles
    )
    with_counts = sets.join(
        _count_private_probes(docs, similarity, num_buckets), "set_hash", "left"
    )
    return with_counts.filter(
        num_probes - F.coalesce("private", F.lit(0))
        >= F.ceil(min_overlap / _EXTRA_PROBE_ONE_IN)
    ).drop("private")


def assign_regions(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map (`node`, `shingles`) rows to (`region`, `node`, `size`) rows so every matching pair shares a region.

    With shingles ordered rarest first, the first shingle two matching sets share is followed in both by the rest
    of their overlap. A set is assigned to the region of every shingle that could be that first one. The region ID
    is the smallest node containing the shingle, so the shingles of one passage collapse into a single region, and
    boilerplate only groups the sets that consist of it.
    """
    postings = sets.select(
        "node", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle")
    )
    shingle_stats = postings.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("node").alias("region")
    )
    shared_postings = salted_join(
        postings, shingle_stats.filter(F.col("holders") > 1), ["shingle"]
    )
    frequency_window = Window.partitionBy("node").orderBy(
        F.desc("holders"), F.desc("region")
    )
    return (
        shared_postings.groupBy("node", "size", "holders", "region")
        .count()
        .withColumn("reached", F.sum("count").over(frequency_window))
        .filter(F.col("reached") >= similarity.least_overlap(F.col("size")))
        .select("region", "node", "size")
        .distinct()
    )


def _count_private_probes(
    docs: DataFrame, similarity: SimilarityConfig, num_buckets: int
) -> DataFrame:
    """For each `set_hash`, count the probes that occur in no other set's probes, as the `private` column.

    Probes are shuffled in packed arrays, truncated to 32 bits within their bucket; a collision can only produce an
    extra candidate. Probes are deduplicated within each batch before the shuffle.
    """

    def emit_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, owners in _iter_probe_batches(batches, similarity):
            keys, owners = _resolve_key_owners(
                (hashes >> 32) % num_buckets << 32 | hashes & 0xFFFFFFFF, owners
            )
            yield _pack_by_bucket(keys >> 32, keys.astype(np.int32), owners)

    def count_private_in_bucket(bucket: pa.Table) -> pa.Table:
        owners = _resolve_key_owners(
            flatten_lists(bucket["numbers"])[0], flatten_lists(bucket["owners"])[0]
        )[1]
        owners, counts = np.unique(
            owners[owners != _MULTIPLE_OWNERS], return_counts=True
        )
        order = (owners % num_buckets).argsort()
        return pa.table(
            _pack_by_bucket(
                owners[order] % num_buckets,
                counts[order].astype(np.int32),
                owners[order],
            )
        )

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        counts = pa.table(
            {
                "set_hash": flatten_lists(bucket["owners"])[0],
                "count": flatten_lists(bucket["numbers"])[0],
            }
        )
        totals = counts.group_by("set_hash", use_threads=False).aggregate(
            [("count", "sum")]
        )
        return pa.table(
            {"set_hash": totals["set_hash"], "private": totals["count_sum"]}
        )

    packed_schema = "bucket long, numbers array<int>, owners array<long>"
    probes = docs.select(utf8("text")).mapInArrow(emit_probes, packed_schema)
    partial_counts = probes.groupBy("bucket").applyInArrow(
        count_private_in_bucket, packed_schema
    )
    return partial_counts.groupBy("bucket").applyInArrow(
        sum_partial_counts, "set_hash long, private long"
    )


def _iter_probe_batches(
    texts: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield parallel arrays of probes and their set hashes, in batches of about `sieve_shingles` probes."""
    probes, owners, buffer_size = [], [], 0
    for text in (text for batch in texts for text in batch.column(0)):
        shingles = shingle_set(text.as_py(), similarity.words)
        max_missing = len(shingles) * (100 - similarity.percent) // 100
        probes.append(
            shingles[
                : max_missing + math.ceil(len(shingles) / _EXTRA_PROBE_ONE_IN)
            ].copy()
        )
        owners.append(set_key(shingles)[0])
        buffer_size += len(probes[-1]) + 1
        if buffer_size >= similarity.sieve_shingles:
            yield np.concatenate(probes), np.repeat(owners, list(map(len, probes)))
            probes, owners, buffer_size = [], [], 0
    if probes:
        yield np.concatenate(probes), np.repeat(owners, list(map(len, probes)))


def _resolve_key_owners(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and each key's owner, or `_MULTIPLE_OWNERS` if it has more than one."""
    order = keys.argsort()
    keys, owners = keys[order], owners[order]
    starts = run_starts(keys)
    min_owners = np.minimum.reduceat(owners, starts)
    return keys[starts], np.where(
        min_owners == np.maximum.reduceat(owners, starts), min_owners, _MULTIPLE_OWNERS
    )


def _pack_by_bucket(
    buckets: np.ndarray, numbers: np.ndarray, owners: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per bucket. The input must be sorted by bucket."""
    starts = run_starts(buckets)
    offsets = np.append(starts, len(buckets)).astype(np.int32)
    list_arrays = [
        pa.ListArray.from_arrays(offsets, pa.array(values))
        for values in (numbers, owners)
    ]
    return pa.record_batch(
        [pa.array(buckets[starts]), *list_arrays], ["bucket", "numbers", "owners"]
    )
