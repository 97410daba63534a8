"""Convert documents to sets of hashed word shingles."""

from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.rows import ROW_KEY, row_hash
from lotledger.llm.texts import hash_words, map_texts, run_starts, mix64

# Columns holding the two halves of the 128-bit digest that identifies a shingle set.
SET_KEY = ("set_hash", "set_check")

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for the Jaccard similarity join.

    Two documents match if their shingles of `words` words have a Jaccard similarity of at least `percent` percent.

    The other settings only affect performance: `pivots` is the number of pivots used to partition a region,
    `region_shingles` is the maximum number of shingles in a region joined by one task, and `sieve_shingles` is the
    approximate number of shingles a task processes at a time during prefix filtering.
    """

    words: int = 5
    percent: int = 75
    pivots: int = 16
    region_shingles: int = 1 << 19
    sieve_shingles: int = 1 << 20

    def __post_init__(self) -> None:
        if self.percent > 100 or min(astuple(self)) < 1:
            raise ValueError("All settings must be positive, and percent at most 100.")

    @property
    def radius(self) -> float:
        """Maximum Jaccard distance between matching sets, plus a floating-point tolerance."""
        return 1 - self.percent / 100 + 1e-9

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum number of shingles a set of this size must share with any matching set."""
        return F.ceil(size.cast("long") * self.percent / 100)


def shingle_set(data: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's shingles.

    A text with fewer than `shingle_size` words produces one shingle, and a blank text produces none.
    Words are split on ASCII whitespace, and only the letters A to Z are lowercased.
    """
    hashes = hash_words(data.lower().split())
    width = min(shingle_size, len(hashes)) or 1
    shingles = hashes[: len(hashes) - width + 1]
    for offset in range(1, width):
        shingles = shingles * _MULTIPLIER + hashes[offset : offset + len(shingles)]
    sorted_hashes = np.sort(mix64(shingles).view(np.int64))
    return sorted_hashes[run_starts(sorted_hashes)]


def set_key(shingles: np.ndarray) -> list[int]:
    """Compute the `SET_KEY` values for a shingle set."""
    return np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), np.int64).tolist()


def shingle_set_column(text_col: str, shingle_size: int) -> Column:
    """Return a column expression that applies `shingle_set` to `text_col`."""
    return map_texts(
        text_col, lambda data: shingle_set(data, shingle_size), pa.list_(pa.int64())
    )


def summarize_sets(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Return `ROW_KEY`, `n_shingles` and `SET_KEY` for each row."""

    def summarize(data: bytes) -> tuple[int, int, int]:
        shingles = shingle_set(data, shingle_size)
        return len(shingles), *set_key(shingles)

    summary = map_texts(
        "text",
        summarize,
        pa.struct([(name, pa.int64()) for name in ("n_shingles", *SET_KEY)]),
    )
    return docs.select(
        "doc_id", row_hash(docs).alias("row_hash"), summary.alias("set")
    ).select(*ROW_KEY, "set.*")
