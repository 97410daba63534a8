"""Grouped aggregations with exact medians that scale to groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.ordered import group_sum, running_sum, with_window_measures
from lotledger.operators.skew import Groups
from lotledger.sources.scratch import materialize


def summarize(
    df: DataFrame,
    keys: Sequence[str],
    *,
    medians: Mapping[str, str],
    counts: Mapping[str, str] | None = None,
    means: Mapping[str, str] | None = None,
    minima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate `df` by `keys`. Each mapping is from output column name to input column name.

    All aggregates ignore nulls; a count of `"*"` counts rows. Spark's built-in `median` buffers a group's
    distinct values in a single task's memory. This function instead builds a frequency table and locates
    the median by cumulative count. The other metrics are carried through as partial aggregates, so
    `df` is evaluated only once.
    """
    partial_aggs = {"_rows": F.count("*")}
    final_aggs = {}
    for name, column in (counts or {}).items():
        partial_aggs[f"_{name}"] = F.count(column)
        final_aggs[name] = F.coalesce(F.sum(f"_{name}"), F.lit(0))
    for name, column in (means or {}).items():
        partial_aggs |= {
            f"_{name}_sum": F.sum(column),
            f"_{name}_count": F.count(column),
        }
        final_aggs[name] = F.try_divide(F.sum(f"_{name}_sum"), F.sum(f"_{name}_count"))
    for name, column in (minima or {}).items():
        partial_aggs[f"_{name}"] = F.min(column)
        final_aggs[name] = F.min(f"_{name}")

    median_cols = list(medians.values())
    freq_df = materialize(
        df.groupBy(*keys, *median_cols).agg(
            *(expr.alias(name) for name, expr in partial_aggs.items())
        )
    )
    groups = Groups.measure(freq_df, keys)
    for name, column in medians.items():
        order_by = [column, *(other for other in median_cols if other != column)]
        freq_df = _mark_median_rows(freq_df, groups, order_by, f"_{name}")
        final_aggs[name] = (F.min(f"_{name}") + F.max(f"_{name}")) / 2
    return freq_df.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in final_aggs.items())
    )


def _mark_median_rows(
    freq_df: DataFrame, groups: Groups, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Copy the first `order_by` column to `output_col` for the one or two rows at each group's median position."""
    value = F.col(order_by[0])
    weight = F.when(value.isNotNull(), F.col("_rows")).otherwise(0)
    freq_df = with_window_measures(
        freq_df, groups, order_by, _through=running_sum(weight), _all=group_sum(weight)
    )
    cumulative_count = F.col("_through")
    total_count = F.col("_all")
    is_median_row = (2 * cumulative_count >= total_count) & (
        2 * (cumulative_count - weight) <= total_count
    )
    return freq_df.withColumn(
        output_col, F.when(is_median_row, value.cast("double"))
    ).drop("_through", "_all")
