"""Deduplicate runs of lines across a corpus using only built-in DataFrame functions.

Texts are split by content-defined chunking: a rolling hash over neighbouring line hashes assigns a value to each
line break, and local minima become chunk boundaries. Boundaries depend only on nearby lines, so the interior of a
passage is chunked identically wherever it occurs, regardless of lines inserted before it.

The ends of a passage, or all of a short one, share chunks with the surrounding text. Two-line sliding windows are
therefore compared as well, since duplicate windows cover a passage from its first line to its last.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.llm.expressions import indices, let
from lotledger.llm.rows import (
    ROW_KEY,
    join_as_struct,
    row_hash,
    row_sort_key,
    unique_column_name,
)
from lotledger.llm.texts import WORD_PATTERN
from lotledger.sources.scratch import materialize

# A run of duplicate windows is removed if it has more words than this.
PASSAGE_WORDS = 50


@dataclass(frozen=True)
class Chunking:
    """Settings for content-defined chunking. Line counts exclude blank lines.

    The rolling hash covers `window` lines. A chunk has at least `min_lines` lines, and about twice as many on
    average. A span with no boundary, such as a single repeated line, is split every `max_lines` lines.
    """

    window: int = 2
    min_lines: int = 2
    max_lines: int = 16

    def __post_init__(self) -> None:
        if not (1 <= self.window <= 64 and 2 <= self.min_lines <= self.max_lines):
            raise ValueError(
                "Chunking needs 1 <= window <= 64 and 2 <= min_lines <= max_lines."
            )


def line_chunks(docs: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """Return one row per chunk: `ROW_KEY`, `start` (zero-based), `n_lines`, `chunk_hash`.

    The chunks fully cover every text with at least two non-blank lines. Blank lines belong to the preceding chunk,
    except leading blank lines, which belong to the first chunk.
    """

    def build_chunks(lines: Column, nonblank_indices: Column) -> Column:
        def to_line_offset(idx: Column) -> Column:
            return F.when(idx == 0, 0).otherwise(
                F.coalesce(F.get(nonblank_indices, idx), F.size(lines))
            )

        def build_chunk(nonblank_span: Column) -> Column:
            start = nonblank_span["start"]
            span = _span(
                to_line_offset(start), to_line_offset(start + nonblank_span["n_lines"])
            )
            return span.withField("chunk_hash", F.xxhash64(_slice_lines(lines, span)))

        spans = let(
            F.transform(nonblank_indices, lambda idx: F.xxhash64(lines[idx])),
            lambda hashes: _chunk_spans(hashes, chunking),
        )
        return F.transform(spans, build_chunk)

    return _explode_spans(docs, build_chunks)


def line_windows(docs: DataFrame) -> DataFrame:
    """Return one row per pair of consecutive non-blank lines, with the same schema as `line_chunks`.

    Each span includes any blank lines between the pair.
    """

    def build_windows(lines: Column, nonblank_indices: Column) -> Column:
        def build_window(last_line_idx: Column, idx: Column) -> Column:
            window_hash = _rotate_left(
                F.xxhash64(lines[nonblank_indices[idx]])
            ).bitwiseXOR(F.xxhash64(lines[last_line_idx]))
            return _span(nonblank_indices[idx], last_line_idx + 1).withField(
                "chunk_hash", window_hash
            )

        return F.transform(
            F.slice(nonblank_indices, 2, F.size(nonblank_indices)), build_window
        )

    return _explode_spans(docs, build_windows)


def remove_repeated_chunks(
    docs: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Remove from `text` every chunk and passage that is a byte-for-byte duplicate of an earlier one in the corpus.

    A passage is a run of overlapping windows that each occur earlier, with more than `PASSAGE_WORDS` words in total.
    It is removed in full, regardless of chunk boundaries. The first occurrence of a non-blank line is always kept.

    Occurrences are ordered by `doc_id` (nulls last), then by line; different rows with the same ID are ordered
    by row hash. Adds or overwrites `removed_spans` (zero-based `start`, `n_lines`) and `removed_lines`.
    All rows are returned. Lines are split on line feeds. Null, empty and single-line texts are left unchanged,
    regardless of length; a text becomes empty if all its chunks are removed. Exact duplicate rows are treated as
    one document and get the same result.

    Only chunks and windows with a duplicate hash are compared byte for byte. Both steps use partial aggregation
    before the shuffle, so a chunk found in most documents costs one row per task. The texts are shuffled once.
    """
    spans_col = unique_column_name(docs, "spans")
    removed_lines = F.aggregate(
        spans_col, F.lit(0), lambda total, span: total + span["n_lines"]
    )
    deduplicated = _remove_duplicate_spans(docs, chunking, spans_col)
    return deduplicated.withColumns(
        {"removed_spans": F.col(spans_col), "removed_lines": removed_lines}
    ).drop(spans_col)


def drop_repeated_chunks(docs: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """Deduplicate like `remove_repeated_chunks`, but add no columns and drop rows that become blank."""
    spans_col = unique_column_name(docs, "spans")
    return (
        _remove_duplicate_spans(docs, chunking, spans_col)
        .filter((F.size(spans_col) == 0) | F.col("text").rlike(r"\S"))
        .drop(spans_col)
    )


def _remove_duplicate_spans(
    docs: DataFrame, chunking: Chunking, name: str
) -> DataFrame:
    """Remove duplicate chunks and passages, and record the removed spans in the column `name`."""
    chunks = line_chunks(docs, chunking).withColumn("is_window", F.lit(False))
    windows = line_windows(docs).withColumn("is_window", F.lit(True))
    candidates = materialize(
        _find_duplicate_candidates(materialize(chunks.unionByName(windows)))
    )
    first_occurrences = _find_first_occurrences(
        join_as_struct(
            docs, _collect_spans_by_document(candidates), name, "inner"
        ).select("text", f"{name}.*")
    )
    docs_with_spans = join_as_struct(
        docs,
        _collect_spans_by_document(_exclude_occurrences(candidates, first_occurrences)),
        name,
    )
    spans = F.when(F.isnotnull(name), _removable_spans(F.col(name)["spans"])).otherwise(
        F.array()
    )
    text = F.when(F.size(name) > 0, _text_without_spans(F.col(name))).otherwise(
        F.col("text")
    )
    return docs_with_spans.withColumn(name, spans).withColumn("text", text)


def _explode_spans(
    docs: DataFrame, spans: Callable[[Column, Column], Column]
) -> DataFrame:
    """Call `spans` with each text's lines and non-blank line indices, and explode the result alongside `ROW_KEY`."""

    def build_spans(lines: Column) -> Column:
        nonblank_expr = F.filter(
            indices(F.size(lines)),
            lambda idx: F.btrim(F.get(lines, idx), F.lit(" \t\r")) != "",
        )
        return let(
            nonblank_expr,
            lambda nonblank_indices: F.when(
                F.size(nonblank_indices) >= 2, spans(lines, nonblank_indices)
            ),
        )

    keyed_docs = docs.select("doc_id", row_hash(docs).alias("row_hash"), "text")
    return keyed_docs.select(*ROW_KEY, F.inline(let(_lines(), build_spans)))


def _lines() -> Column:
    return F.split("text", "\n")


def _slice_lines(lines: Column, span: Column) -> Column:
    return F.slice(lines, span["start"] + 1, span["n_lines"])


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), (end - start).alias("n_lines"))


def _chunk_spans(hashes: Column, chunking: Chunking) -> Column:
    """Compute a text's chunk spans from its line hashes."""
    num_lines = F.size(hashes)
    min_lines = chunking.min_lines

    def compute_rolling_hash(idx: Column) -> Column:
        """Compute a cyclic polynomial hash (buzhash) of the lines around the break before line `idx`."""
        line_hashes = (
            F.coalesce(F.get(hashes, idx + offset - chunking.window // 2), F.lit(0))
            for offset in range(chunking.window)
        )
        return reduce(
            lambda acc, line_hash: _rotate_left(acc).bitwiseXOR(line_hash), line_hashes
        )

    def find_boundaries(rolling_hashes: Column) -> Column:
        def is_boundary(idx: Column) -> Column:
            local_min_checks = (
                F.get(rolling_hashes, idx) < F.get(rolling_hashes, idx + offset)
                for offset in range(1 - min_lines, min_lines)
                if offset
            )
            return (idx == 0) | (
                idx.between(min_lines, num_lines - min_lines)
                & reduce(and_, local_min_checks)
            )

        return F.filter(indices(num_lines), is_boundary)

    def split_range(start: Column, end: Column) -> Column:
        def build_span(idx: Column) -> Column:
            length = F.when(
                end - idx < chunking.max_lines + min_lines, end - idx
            ).otherwise(chunking.max_lines)
            return F.struct(idx.alias("start"), length.alias("n_lines"))

        return F.transform(
            F.sequence(
                start, F.greatest(start, end - min_lines), F.lit(chunking.max_lines)
            ),
            build_span,
        )

    def split_at_boundaries(boundaries: Column) -> Column:
        return F.flatten(
            F.transform(
                boundaries,
                lambda start, idx: split_range(
                    start, F.coalesce(F.get(boundaries, idx + 1), num_lines)
                ),
            )
        )

    return let(
        let(F.transform(indices(num_lines), compute_rolling_hash), find_boundaries),
        split_at_boundaries,
    )


def _rotate_left(value: Column) -> Column:
    return let(
        value,
        lambda bits: F.shiftleft(bits, 1).bitwiseOR(F.shiftrightunsigned(bits, 63)),
    )


def _occurrence_key() -> Column:
    return row_sort_key("start", "is_window")


def _find_duplicate_candidates(chunks: DataFrame) -> DataFrame:
    """Return the chunks and windows whose hash occurs at more than one position."""
    occurrence_key = _occurrence_key()
    occurrence_bounds = chunks.groupBy("is_window", "chunk_hash").agg(
        F.min(occurrence_key).alias("place"), F.max(occurrence_key).alias("last")
    )
    return _exclude_occurrences(
        chunks.drop("chunk_hash"),
        occurrence_bounds.filter(F.col("place") == F.col("last")),
    )


def _find_first_occurrences(candidates: DataFrame) -> DataFrame:
    """Group the `spans` of every `text` by exact bytes and return each group's first occurrence key as `place`."""

    def add_span_bytes(lines: Column) -> Column:
        return F.transform(
            "spans",
            lambda span: span.withField(
                "bytes", F.array_join(_slice_lines(lines, span), "\n")
            ),
        )

    chunks = candidates.select(*ROW_KEY, F.inline(let(_lines(), add_span_bytes)))
    return chunks.groupBy("is_window", F.col("bytes").cast("binary")).agg(
        F.min(_occurrence_key()).alias("place")
    )


def _exclude_occurrences(chunks: DataFrame, occurrences: DataFrame) -> DataFrame:
    return chunks.join(
        occurrences.select("place"), _occurrence_key() == F.col("place"), "left_anti"
    )


def _collect_spans_by_document(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy(*ROW_KEY).agg(
        F.collect_set(F.struct("start", "n_lines", "is_window")).alias("spans")
    )


def _removable_spans(duplicate_spans: Column) -> Column:
    """Return the sorted, disjoint spans covered by duplicate chunks and long runs of duplicate windows."""
    chunks = _merge_overlapping_spans(
        F.filter(duplicate_spans, lambda span: ~span["is_window"])
    )
    window_runs = _merge_overlapping_spans(
        F.filter(duplicate_spans, lambda span: span["is_window"])
    )

    def find_passages(lines: Column) -> Column:
        def exceeds_word_threshold(run: Column) -> Column:
            return (
                F.regexp_count(
                    F.array_join(_slice_lines(lines, run), "\n"), F.lit(WORD_PATTERN)
                )
                > PASSAGE_WORDS
            )

        return F.filter(window_runs, exceeds_word_threshold)

    return _merge_overlapping_spans(F.concat(chunks, let(_lines(), find_passages)))


def _merge_overlapping_spans(spans: Column) -> Column:
    """Sort `spans` and merge those that share at least one line."""

    def sort_bounds(input_spans: Column) -> Column:
        ends = F.transform(input_spans, lambda span: span["start"] + span["n_lines"])
        return F.struct(
            F.sort_array(input_spans["start"]).alias("starts"),
            F.sort_array(ends).alias("ends"),
        )

    def merge_bounds(sorted_bounds: Column) -> Column:
        # A merged span ends where the number of ended spans equals the number of started spans.
        starts = sorted_bounds["starts"]
        ends = sorted_bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, idx: (idx == 0) | (F.get(ends, idx - 1) <= start)
        )
        merged_ends = F.filter(
            ends,
            lambda end, idx: (idx == F.size(ends) - 1)
            | (end <= F.get(starts, idx + 1)),
        )
        return F.zip_with(merged_starts, merged_ends, _span)

    return let(let(spans, sort_bounds), merge_bounds)


def _text_without_spans(spans: Column) -> Column:
    """Return the text without the lines covered by `spans`, which must be sorted."""

    def get_remaining_lines(lines: Column) -> Column:
        starts = F.concat(
            F.array(F.lit(0)),
            F.transform(spans, lambda span: span["start"] + span["n_lines"]),
        )
        ends = F.concat(spans["start"], F.array(F.size(lines)))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
            )
        )

    return F.array_join(let(_lines(), get_remaining_lines), "\n")
