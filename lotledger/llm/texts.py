"""Helpers for processing text columns with NumPy in Arrow batches."""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SLICE_ROWS = 256
_SECTION = re.compile(rb".{1,262144}\S*", re.DOTALL)


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def map_texts(
    text: Column | str,
    func: Callable[[Any], Any],
    return_type: pa.DataType,
    together: bool = False,
) -> Column:
    """Apply `func` to the UTF-8 bytes of each whole text using an Arrow UDF.

    If `together` is true, `func` takes an iterator of texts and yields one result per text, in order.
    """
    mapper = func if together else partial(map, func)

    def apply(texts: pa.Array) -> pa.Array:
        slices = (
            texts.slice(start, _SLICE_ROWS)
            for start in range(0, len(texts) or 1, _SLICE_ROWS)
        )
        return pa.concat_arrays(
            [
                pa.array(list(mapper(item.as_py() for item in part)), return_type)
                for part in slices
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter and projection that uses it.
    return F.arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(
        utf8(text)
    )


def tally_texts(
    rows: DataFrame, size: int, add: Callable[..., None], *columns: str
) -> np.ndarray:
    """Aggregate rows into an array of `size` sums, updated in place by `add(sums, text_bytes, *columns)` per row."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for batch in batches:
            for row in zip(*batch.columns):
                add(sums, *(value.as_py() for value in row))
        nonzero = np.flatnonzero(sums)
        yield pa.record_batch({"slot": nonzero, "amount": sums[nonzero]})

    partials = rows.select(utf8("text").alias("text"), *columns).mapInArrow(
        aggregate_partition, "slot long, amount double"
    )
    totals = partials.groupBy("slot").agg(F.sum("amount").alias("amount")).toArrow()
    return np.bincount(totals["slot"].to_numpy(), totals["amount"].to_numpy(), size)


def split_sections(data: bytes) -> Iterator[bytes]:
    """Split a text at word boundaries into one or more sections, to keep intermediate arrays small."""
    return (match[0] for match in _SECTION.finditer(data.rstrip() or b" "))


def code_points(text: str) -> np.ndarray:
    """Convert a text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def hash_words(words: Sequence[bytes | str]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function, so that every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_start)


def flatten_lists(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    combined = lists.combine_chunks()
    return combined.flatten().to_numpy(), combined.value_lengths().to_numpy().astype(
        np.int64
    )
