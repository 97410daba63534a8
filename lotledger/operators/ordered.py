"""Window functions that avoid processing an entire skewed group in a single task.

Non-skewed groups use a standard window. Skewed groups are range-partitioned into slices by sort order.
Each slice is windowed separately, and one summary row per slice carries state across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lotledger.operators.skew import DEFAULT_MAX_GROUP_ROWS, Groups
from lotledger.sources.scratch import materialize

_SAMPLED_ROWS_PER_SLICE = 16
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


class WindowSpecs(NamedTuple):
    """Unordered, ascending and descending window specs over the same partition keys."""

    whole: WindowSpec
    forward: WindowSpec
    backward: WindowSpec


class WindowMeasure(NamedTuple):
    """A window function decomposed into four stages so that it can be computed per slice."""

    within: Callable[[WindowSpecs], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpecs], Column]
    merge: Callable[[Column, Column], Column]


def lag_struct(*columns: str | Column) -> WindowMeasure:
    """Return the previous row's `columns` as a struct, which is null only for a group's first row."""
    row = F.struct(*columns)
    return forward_fill(row)._replace(within=lambda w: F.lag(row).over(w.forward))


def lead_struct(*columns: str | Column) -> WindowMeasure:
    """Return the next row's `columns` as a struct, which is null only for a group's last row."""
    row = F.struct(*columns)
    return backward_fill(row)._replace(within=lambda w: F.lead(row).over(w.forward))


def forward_fill(value: Column) -> WindowMeasure:
    """Return the last non-null value at or before the current row."""
    return WindowMeasure(
        within=lambda w: F.last(value, ignorenulls=True).over(
            _cumulative_frame(w.forward, 0)
        ),
        summary=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda summary, w: F.last(summary, ignorenulls=True).over(
            _cumulative_frame(w.forward, -1)
        ),
        merge=F.coalesce,
    )


def backward_fill(value: Column) -> WindowMeasure:
    """Return the first non-null value at or after the current row."""
    return WindowMeasure(
        within=lambda w: F.last(value, ignorenulls=True).over(
            _cumulative_frame(w.backward, 0)
        ),
        summary=lambda sort_key: F.min_by(value, F.when(value.isNotNull(), sort_key)),
        across=lambda summary, w: F.last(summary, ignorenulls=True).over(
            _cumulative_frame(w.backward, -1)
        ),
        merge=F.coalesce,
    )


def running_sum(value: Column) -> WindowMeasure:
    """Sum `value` up to and including the current row."""
    return WindowMeasure(
        within=lambda w: F.sum(value).over(_cumulative_frame(w.forward, 0)),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, w: F.sum(summary).over(_cumulative_frame(w.forward, -1)),
        merge=lambda slice_sum, prefix_sum: F.coalesce(
            slice_sum + prefix_sum, slice_sum, prefix_sum
        ),
    )


def running_count(condition: Column) -> WindowMeasure:
    """Count the rows that satisfy `condition`, up to and including the current row."""
    return running_sum(F.when(condition, 1).otherwise(0))


def position() -> WindowMeasure:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def group_sum(value: Column) -> WindowMeasure:
    """Sum `value` over the entire group."""
    return WindowMeasure(
        within=lambda w: F.sum(value).over(
            _cumulative_frame(w.forward, Window.unboundedFollowing)
        ),
        summary=lambda sort_key: F.sum(value),
        across=lambda summary, w: F.sum(summary).over(w.whole),
        merge=lambda slice_sum, total: total,
    )


def with_window_measures(
    rows: DataFrame, groups: Groups, order_by: Sequence[str], **measures: WindowMeasure
) -> DataFrame:
    """Add a column for each of `measures`, computed per group in ascending `order_by` order."""
    if not groups.heavy:
        return _apply_measures(groups.distribute(rows), groups.keys, order_by, measures)
    non_skewed, skewed = groups.split(rows)
    non_skewed = _apply_measures(
        groups.distribute(non_skewed), groups.keys, order_by, measures
    )
    skewed = materialize(
        skewed, rows_per_file=max(DEFAULT_MAX_GROUP_ROWS, int(groups.piece_rows))
    )
    return non_skewed.unionByName(
        _apply_measures_in_slices(skewed, groups, order_by, measures)
    )


def with_window_measures_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: WindowMeasure,
) -> DataFrame:
    """Materialize `rows` to avoid recomputation, then measure key skew and apply `with_window_measures`."""
    rows = materialize(rows)
    return with_window_measures(rows, Groups.measure(rows, keys), order_by, **measures)


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, in ascending `order_by` order."""
    return with_window_measures_by_key(
        rows, keys, order_by, **{output_col: position()}
    ).withColumn(output_col, F.col(output_col).cast("int"))


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _build_window_specs(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpecs:
    window = Window.partitionBy(*keys)
    return WindowSpecs(
        window, window.orderBy(*order_by), window.orderBy(*map(F.desc, order_by))
    )


def _apply_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    windows = _build_window_specs(keys, order_by)
    return rows.withColumns(
        {name: measure.within(windows) for name, measure in measures.items()}
    )


def _apply_measures_in_slices(
    rows: DataFrame,
    groups: Groups,
    order_by: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    group_key = F.struct(F.lit(0), *groups.keys).alias("group")
    sliced = rows.withColumn(
        "_slice",
        F.struct(group_key, _slice_number(rows, groups, order_by).alias("number")),
    )
    cross_slice_measures = {
        f"_beyond_{name}": measure for name, measure in measures.items()
    }

    summaries = sliced.groupBy("_slice").agg(
        *(
            measure.summary(F.struct(*order_by)).alias(name)
            for name, measure in cross_slice_measures.items()
        )
    )
    summary_windows = _build_window_specs(["_slice.group"], ["_slice.number"])
    cross_slice_values = summaries.withColumns(
        {
            name: measure.across(F.col(name), summary_windows)
            for name, measure in cross_slice_measures.items()
        }
    )

    # The window has already partitioned the rows by slice, so this join only shuffles the summaries.
    joined = _apply_measures(sliced, ["_slice"], order_by, measures).join(
        cross_slice_values, "_slice"
    )
    merged = {
        name: measure.merge(F.col(name), F.col(f"_beyond_{name}"))
        for name, measure in measures.items()
    }
    return joined.withColumns(merged).drop("_slice", *cross_slice_measures)


def _slice_number(rows: DataFrame, groups: Groups, order_by: Sequence[str]) -> Column:
    """Return the number of sampled range boundaries at or before each row, using binary search.

    The boundaries are embedded in the query plan as a literal, so slicing is deterministic across tasks and
    retries. There is one boundary per slice, so the slice size (`groups.piece_rows`) limits their number.
    """
    sort_key = F.struct(groups.fingerprint.alias("_group"), *order_by)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SLICE / groups.piece_rows)
    stride = max(1, round(fraction * groups.piece_rows))
    sample = rows.sample(fraction, seed=0).select(sort_key.alias("point"))
    row_number = F.row_number().over(
        Window.partitionBy("point._group").orderBy("point")
    )
    boundary_rows = sample.withColumn("place", row_number).filter(
        F.col("place") % stride == 0
    )
    boundaries_json, num_boundaries = boundary_rows.agg(
        F.to_json(F.sort_array(F.collect_list("point")), _JSON_OPTIONS), F.count("*")
    ).first()
    boundaries = F.from_json(
        F.lit(boundaries_json),
        ArrayType(sample.schema["point"].dataType),
        _JSON_OPTIONS,
    )

    search_steps = F.array(
        *(F.lit(1 << bit) for bit in range(num_boundaries.bit_length(), -1, -1))
    )
    return F.aggregate(
        search_steps,
        F.lit(0),
        lambda index, step: F.when(
            F.get(boundaries, index + step - 1) <= sort_key, index + step
        ).otherwise(index),
    )
