"""Derived history views: validity intervals and field-level changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.history.timeline import with_timeline_measures, profile_asset_groups
from lotledger.operators.ordered import lead_struct, position, lag_struct
from lotledger.schema import (
    DESCRIPTIVE_COLUMNS,
    ASSET_KEY,
    NUMERIC_COLUMNS,
    OBSERVED_COLUMNS,
    TRACKED_COLUMNS,
)


def history_intervals(history: DataFrame, assets: DataFrame) -> DataFrame:
    """Convert history rows to SCD Type 2 versions. The current version's `days_valid` is counted up to `last_seen`."""
    groups = profile_asset_groups(history)
    versions = with_timeline_measures(
        history, groups, version_no=position(), after=lead_struct(*OBSERVED_COLUMNS)
    )
    end_date = F.coalesce("after.observed_date", "last_seen")
    days_valid = F.datediff(end_date, "observed_date")
    return groups.join(versions, assets.select(ASSET_KEY, "last_seen"), "left").select(
        ASSET_KEY,
        F.col("version_no").cast("int"),
        F.col("observed_at").alias("valid_from"),
        F.col("after.observed_at").alias("valid_to"),
        F.col("after").isNull().alias("is_current"),
        F.when(days_valid < 0, 0).otherwise(days_valid).alias("days_valid"),
        *TRACKED_COLUMNS,
    )


def field_change_log(history: DataFrame) -> DataFrame:
    """Return one row per tracked field that a history row `filled`, `cleared` or `changed`."""
    changed_rows = _filter_changed_rows(
        with_timeline_measures(history, before=lag_struct(*TRACKED_COLUMNS)),
        TRACKED_COLUMNS,
    )
    changes = F.array(*map(_field_change_struct, TRACKED_COLUMNS))
    return changed_rows.select(ASSET_KEY, "observed_at", F.inline(changes)).filter(
        F.col("change_kind").isNotNull()
    )


def descriptive_changes(snapshots: DataFrame) -> DataFrame:
    """Return one row per descriptive field that differs from the asset's previous observation."""
    observations = snapshots.select(ASSET_KEY, "observed_at", *DESCRIPTIVE_COLUMNS)
    groups = profile_asset_groups(observations)
    with_previous = with_timeline_measures(
        groups.distinct(observations),
        groups,
        before=lag_struct("observed_at", *DESCRIPTIVE_COLUMNS),
    )
    changes = (
        F.struct(
            F.lit(name).alias("field_name"),
            F.col("before.observed_at").alias("previous_at"),
            F.col("before")[name].alias("old_value"),
            F.col(name).alias("new_value"),
        )
        for name in DESCRIPTIVE_COLUMNS
    )
    field_rows = _filter_changed_rows(with_previous, DESCRIPTIVE_COLUMNS).select(
        ASSET_KEY, "observed_at", F.inline(F.array(*changes))
    )
    return field_rows.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def _filter_changed_rows(
    with_previous: DataFrame, fields: tuple[str, ...]
) -> DataFrame:
    """Keep rows that have a previous row and differ from it, so only those are exploded into fields."""
    previous = F.struct(*(F.col("before")[name].alias(name) for name in fields))
    return with_previous.filter(
        F.col("before").isNotNull() & (previous != F.struct(*fields))
    )


def _field_change_struct(name: str) -> Column:
    old, new = F.col("before")[name], F.col(name)
    change_kind = (
        F.when(old.isNull(), "filled")
        .when(new.isNull(), "cleared")
        .otherwise("changed")
    )
    null_double = F.lit(None).cast("double")
    null_string = F.lit(None).cast("string")
    values = (
        (old, new, null_string, null_string)
        if name in NUMERIC_COLUMNS
        else (null_double, null_double, old, new)
    )
    return F.struct(
        F.lit(name).alias("field_name"),
        F.when(~old.eqNullSafe(new), change_kind).alias("change_kind"),
        *(
            value.alias(label)
            for label, value in zip(
                ("old_number", "new_number", "old_text", "new_text"), values
            )
        ),
    )
