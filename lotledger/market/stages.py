"""Sale stage transitions, funnels and per-stage aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.functions.numbers import percent_of, positive_or_null
from lotledger.functions.text import fold
from lotledger.history.timeline import with_timeline_measures, profile_asset_groups
from lotledger.operators.ordered import (
    group_sum,
    lag_struct,
    running_count,
    with_window_measures_by_key,
)
from lotledger.operators.summaries import summarize
from lotledger.schema import ASSET_KEY, STAGES
from lotledger.sources.snapshots import sightings

FUNNEL_STAGES = ("first_auction", "second_auction", "direct_sale")


def stage_transitions(history: DataFrame) -> DataFrame:
    """Return the history rows in which an asset changed stage, with the price before and after."""
    timeline = with_timeline_measures(history, before=lag_struct("modalidade", "preco"))
    return timeline.filter(F.col("before").isNotNull() & _has_stage_changed()).select(
        ASSET_KEY,
        "observed_at",
        F.col("before.modalidade").alias("from_stage"),
        F.col("modalidade").alias("to_stage"),
        F.col("before.preco").alias("preco_before"),
        F.col("preco").alias("preco_after"),
    )


def compute_stage_funnel(history: DataFrame, assets: DataFrame) -> DataFrame:
    """Count the assets per state that reach each funnel stage in order, with the median days between stages."""
    first_auction, second_auction, direct_sale = FUNNEL_STAGES
    events = history.filter(
        F.col("modalidade").isin(*(STAGES[stage] for stage in FUNNEL_STAGES))
    )
    asset_groups = profile_asset_groups(events)
    events = with_timeline_measures(
        events, asset_groups, firsts=running_count(_is_in_stage(first_auction))
    ).filter(F.col("firsts") > 0)
    events = with_timeline_measures(
        events, asset_groups, seconds=running_count(_is_in_stage(second_auction))
    )
    in_order_events = events.filter(~_is_in_stage(direct_sale) | (F.col("seconds") > 0))
    entry_dates = in_order_events.groupBy(ASSET_KEY).agg(
        *(
            F.min(F.when(_is_in_stage(stage), F.col("observed_date"))).alias(stage)
            for stage in FUNNEL_STAGES
        )
    )
    asset_funnels = entry_dates.join(
        assets.select(ASSET_KEY, "uf"), ASSET_KEY, "left"
    ).withColumns(
        {
            "to_second": F.datediff(second_auction, first_auction),
            "to_direct": F.datediff(direct_sale, second_auction),
        }
    )
    return summarize(
        asset_funnels,
        ["uf"],
        counts={stage: stage for stage in FUNNEL_STAGES},
        medians={
            "median_days_to_second": "to_second",
            "median_days_to_direct": "to_direct",
        },
    )


def compute_transition_matrix(history: DataFrame) -> DataFrame:
    """Compute the transition count, share, median days in the source stage and median price ratio per stage pair."""
    asset_groups = profile_asset_groups(history)
    timeline = with_timeline_measures(
        history, asset_groups, before=lag_struct("modalidade", "preco")
    )
    stage_entries = timeline.filter(F.col("before").isNull() | _has_stage_changed())
    transitions = (
        with_timeline_measures(
            stage_entries, asset_groups, last_stay=lag_struct("observed_date")
        )
        .filter(F.col("last_stay").isNotNull())
        .select(
            F.col("before.modalidade").alias("from_stage"),
            F.col("modalidade").alias("to_stage"),
            F.datediff("observed_date", "last_stay.observed_date").alias("days"),
            (positive_or_null("preco") / positive_or_null("before.preco")).alias(
                "ratio"
            ),
        )
    )
    medians = {"median_days": "days", "median_price_ratio": "ratio"}
    matrix = summarize(
        transitions, ["from_stage", "to_stage"], counts={"moves": "*"}, medians=medians
    )
    matrix = with_window_measures_by_key(
        matrix, ["from_stage"], ["to_stage"], moves_out=group_sum(F.col("moves"))
    )
    share = F.col("moves") / F.col("moves_out")
    return matrix.select(
        "from_stage", "to_stage", "moves", share.alias("move_share"), *medians
    )


def pivot_prices_by_stage(history: DataFrame) -> DataFrame:
    """Return each asset's first price in each stage and the percentage drop from its first to its latest price."""
    priced_at = F.when(F.col("preco").isNotNull(), F.col("observed_at"))
    prices = history.groupBy(ASSET_KEY).agg(
        *(
            F.min_by("preco", F.when(_is_in_stage(stage), priced_at)).alias(
                f"{stage}_preco"
            )
            for stage in STAGES
        ),
        F.min_by("preco", priced_at).alias("first"),
        F.max_by("preco", priced_at).alias("last"),
    )
    drop_percent = percent_of(F.col("first") - F.col("last"), positive_or_null("first"))
    return prices.withColumn("total_drop_percent", drop_percent).drop("first", "last")


def count_listings_by_stage(snapshots: DataFrame) -> DataFrame:
    """Count listings in each canonical stage per snapshot and state, with the remainder in `other_stage`."""
    counts = (
        sightings(snapshots, "uf", "modalidade")
        .groupBy("observed_at", "uf")
        .agg(
            F.count("*").alias("listings"),
            *(F.count_if(_is_in_stage(stage)).alias(stage) for stage in STAGES),
        )
    )
    return counts.withColumn("other_stage", F.col("listings") - sum(map(F.col, STAGES)))


def find_stage_name_variants(history: DataFrame) -> DataFrame:
    """Return each stage spelling with its row count, date range and matching canonical stage, if any.

    Names are normalized before matching. The other stage reports use exact string matching, so this
    shows how many rows they count as a different stage.
    """
    variants = (
        history.dropna(subset="modalidade")
        .groupBy("modalidade")
        .agg(
            F.count("*").alias("history_rows"),
            F.min("observed_date").alias("first_used"),
            F.max("observed_date").alias("last_used"),
        )
    )
    normalized_name = fold(F.col("modalidade"))
    canonical_stage = F.coalesce(
        *(
            F.when(normalized_name == fold(F.lit(stage)), stage)
            for stage in STAGES.values()
        )
    )
    return variants.withColumn("usual_stage", canonical_stage)


def _is_in_stage(stage: str) -> Column:
    return F.col("modalidade") == STAGES[stage]


def _has_stage_changed() -> Column:
    return ~F.col("modalidade").eqNullSafe(F.col("before.modalidade"))
