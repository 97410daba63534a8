"""Fuzzy self-join that finds all string pairs with a Levenshtein distance of 1 or 2."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.skew import salted_join
from lotledger.sources.scratch import materialize

MAX_EDIT_DISTANCE = 2

# Stop splitting a bucket once pairwise matching needs at most this many comparisons per member.
_COMPARISONS_PER_MEMBER = 32
# (index of the unedited segment, its possible position shift in the other string)
_SEGMENT_SHIFTS = ((0, 0), (1, -1), (1, 0), (1, 1), (2, -2), (2, -1), (2, 0))


def find_fuzzy_matches(
    texts: DataFrame, keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return (`text_a`, `text_b`, `edit_distance`) for distinct strings that share `keys` and are within two edits."""
    text_a, text_b = F.col("text_a"), F.col("text_b")
    return (
        generate_candidate_pairs(
            texts.select(*keys, F.col(text_col).alias("text")), keys
        )
        .filter((F.length(text_a) < F.length(text_b)) | (text_a < text_b))
        .select(
            *keys,
            text_a,
            text_b,
            F.levenshtein(text_a, text_b, MAX_EDIT_DISTANCE).alias("edit_distance"),
        )
        .filter(F.col("edit_distance") > 0)
        .distinct()
    )


def generate_candidate_pairs(texts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a superset of the `text` pairs within two edits, with `text_a` no longer than `text_b`.

    Each string is indexed (`is_host`) in the bucket for its length, and probes that bucket and the next two. Two edits
    leave at least one of an indexed string's three segments intact, so oversized buckets are split by segment. Matches
    remain within two edits after the shared segment is removed, so the split repeats on buckets that are still oversized.
    """
    text_length = F.length("text")
    num_indexed = F.col("hosts")
    num_probes = F.col("guests")
    roles = [(True, 0), *((False, offset) for offset in range(MAX_EDIT_DISTANCE + 1))]
    bucket_entries = (
        F.struct(
            F.lit(is_indexed).alias("is_host"), (text_length + offset).alias("length")
        )
        for is_indexed, offset in roles
    )
    members = materialize(texts).select(
        "*", F.col("text").alias("rest"), F.inline(F.array(*bucket_entries))
    )
    members = members.withColumn("bucket", F.xxhash64(*keys, "length"))

    final_buckets = []
    while True:
        bucket_sizes = members.groupBy("bucket", "length").agg(
            F.count_if("is_host").alias("hosts"),
            F.count_if(~F.col("is_host")).cast("double").alias("guests"),
        )
        is_oversized = (
            num_indexed * num_probes
            > _COMPARISONS_PER_MEMBER * (num_indexed + num_probes)
        ) & (F.col("length") > MAX_EDIT_DISTANCE)
        candidate_buckets = bucket_sizes.filter(
            (num_indexed > 0) & (num_probes > 1)
        ).select("bucket", "length", is_oversized.alias("is_crowded"))
        flagged = materialize(
            salted_join(members, candidate_buckets, ["bucket", "length"])
        )
        final_buckets.append(
            flagged.filter(~F.col("is_crowded")).select(
                "bucket", *keys, "is_host", "text"
            )
        )
        if (oversized := flagged.filter("is_crowded")).isEmpty():
            break
        members = _bucket_by_segment(oversized, keys)

    all_members = reduce(DataFrame.unionByName, final_buckets)
    probe_side = all_members.filter(~F.col("is_host")).select(
        "bucket", *keys, F.col("text").alias("text_a")
    )
    index_side = all_members.filter("is_host").select(
        "bucket", *keys, F.col("text").alias("text_b")
    )
    return salted_join(probe_side, index_side, ["bucket", *keys])


def _bucket_by_segment(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Bucket indexed strings by each of their three segments, and probes by each substring that could match one."""
    remainder, length, segment, shift = map(
        F.col, ("rest", "length", "segment", "shift")
    )

    def get_segment_start(index: Column) -> Column:
        return F.floor(length * index / (MAX_EDIT_DISTANCE + 1)).cast("int")

    alignments = (
        F.struct(F.lit(index).alias("segment"), F.lit(offset).alias("shift"))
        for index, offset in _SEGMENT_SHIFTS
    )
    start = get_segment_start(segment) + shift
    size = get_segment_start(segment + 1) - get_segment_start(segment)
    within_edit_limit = (
        F.abs(F.length(remainder) - length - shift) <= MAX_EDIT_DISTANCE - segment
    )
    is_valid = (
        (start >= 0)
        & (start + size <= F.length(remainder))
        & F.when(F.col("is_host"), shift == 0).otherwise(within_edit_limit)
    )
    return (
        members.select("*", F.inline(F.array(*alignments)))
        .filter(is_valid)
        .select(
            *keys,
            "text",
            "is_host",
            F.xxhash64("bucket", segment, F.substr(remainder, start + 1, size)).alias(
                "bucket"
            ),
            F.concat(
                F.left(remainder, start), F.substr(remainder, start + size + 1)
            ).alias("rest"),
            (length - size).alias("length"),
        )
    )
