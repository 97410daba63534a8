"""Inventory of listed assets over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotledger.functions.times import end_of_day
from lotledger.history.changes import get_latest_state
from lotledger.operators.asof import asof_join
from lotledger.operators.skew import lookup_join
from lotledger.operators.summaries import summarize
from lotledger.schema import ASSET_KEY

RECENT_DAYS = 28


def filter_valid_assets(assets: DataFrame) -> DataFrame:
    """Return the assets whose `first_seen` is on or before their `last_seen`."""
    return assets.filter(F.col("first_seen") <= F.col("last_seen"))


def with_delisting_flag(assets: DataFrame) -> DataFrame:
    """Add `has_left`, which is true if the asset's `last_seen` is before the latest `last_seen` in its state."""
    last_seen_by_state = assets.groupBy("uf").agg(
        F.max("last_seen").alias("state_last_seen")
    )
    joined = lookup_join(assets, last_seen_by_state, ["uf"], null_safe=True)
    return joined.withColumn(
        "has_left", F.col("last_seen") < F.col("state_last_seen")
    ).drop("state_last_seen")


def delisted_assets(
    assets: DataFrame, snapshot: DataFrame, states: DataFrame, history: DataFrame
) -> DataFrame:
    """Return the assets missing from the snapshot, excluding states that have no snapshot rows at all."""
    missing_states = states.select("uf").join(
        snapshot.select("uf").distinct(), "uf", "left_anti"
    )
    expected = (
        assets.limit(0)
        if snapshot.isEmpty()
        else lookup_join(assets, missing_states, ["uf"], "left_anti")
    )
    delisted = expected.join(snapshot, ASSET_KEY, "left_anti")
    return delisted.join(get_latest_state(history), ASSET_KEY, "left").select(
        ASSET_KEY,
        "uf",
        "cidade",
        "first_seen",
        "last_seen",
        F.datediff("last_seen", "first_seen").alias("days_listed"),
        F.col("preco").alias("last_preco"),
        F.col("modalidade").alias("last_modalidade"),
    )


def compute_daily_inventory(assets: DataFrame) -> DataFrame:
    """Compute inventory per state and calendar day as a running total of additions minus removals."""
    assets = filter_valid_assets(assets)
    events = F.array(
        F.struct(
            F.col("first_seen").alias("calendar_day"), F.lit(True).alias("is_addition")
        ),
        F.struct(
            F.date_add("last_seen", 1).alias("calendar_day"),
            F.lit(False).alias("is_addition"),
        ),
    )
    daily_changes = (
        assets.select("uf", F.inline(events))
        .groupBy("uf", "calendar_day")
        .agg(
            F.count_if("is_addition").alias("added"),
            F.count_if(~F.col("is_addition")).alias("removed"),
        )
    )
    start_date, end_date = (
        F.lit(day).cast("date")
        for day in assets.agg(F.min("first_seen"), F.max("last_seen")).first()
    )
    offset = F.explode(F.sequence(F.lit(0), F.datediff(end_date, start_date)))
    offsets = assets.select("uf").distinct().withColumn("offset", offset)
    date_spine = offsets.select(
        "uf", F.date_add(start_date, "offset").alias("calendar_day")
    )

    # Each window partition has one row per calendar day, regardless of the state's asset count.
    daily_window = Window.partitionBy("uf").orderBy("calendar_day")
    return (
        date_spine.unionByName(daily_changes, allowMissingColumns=True)
        .filter(F.col("calendar_day") <= end_date)
        .groupBy("uf", "calendar_day")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("added", "removed")
            )
        )
        .select(
            "uf",
            "calendar_day",
            F.sum(F.col("added") - F.col("removed")).over(daily_window).alias("listed"),
            "added",
            "removed",
            F.sum("added")
            .over(daily_window.rowsBetween(1 - RECENT_DAYS, 0))
            .alias(f"added_{RECENT_DAYS}d"),
        )
    )


def compute_survival_curves(assets: DataFrame) -> DataFrame:
    """Compute each state's Kaplan-Meier estimate of the fraction of assets still listed after each duration."""
    durations = (
        with_delisting_flag(filter_valid_assets(assets))
        .groupBy("uf", F.datediff("last_seen", "first_seen").alias("days_listed"))
        .agg(
            F.count_if("has_left").alias("delisted"),
            F.count_if(~F.col("has_left")).alias("still_listed"),
        )
    )
    # Each window partition has at most one row per `days_listed` value.
    state_window = Window.partitionBy("uf")
    at_risk = F.sum(F.col("delisted") + F.col("still_listed")).over(
        state_window.orderBy(F.desc("days_listed"))
    )
    survival = F.product(1 - F.col("delisted") / F.col("at_risk")).over(
        state_window.orderBy("days_listed")
    )
    curves = durations.select(
        "uf", "days_listed", at_risk.alias("at_risk"), "delisted", "still_listed"
    )
    return curves.withColumn("survival", survival)


def compute_month_end_kpis(history: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute month-end KPIs per state, using prices as of the last day of each month."""
    month_span = (
        (F.year("last_seen") - F.year("first_seen")) * 12
        + F.month("last_seen")
        - F.month("first_seen")
    )
    listings = (
        filter_valid_assets(assets)
        .withColumn("month", F.explode(F.sequence(F.lit(0), month_span)))
        .withColumn("month_end", F.last_day(F.add_months("first_seen", "month")))
        .filter(F.col("month_end") <= F.col("last_seen"))
        .select(ASSET_KEY, "uf", end_of_day(F.col("month_end")).alias("closing_time"))
    )
    price_history = history.select(ASSET_KEY, "observed_at", "preco", "desconto")
    prices = asof_join(
        listings, price_history, [ASSET_KEY], "closing_time", "observed_at"
    )
    kpis = summarize(
        prices.select(
            F.col("closing_time").cast("date").alias("month_end"),
            "uf",
            "current.preco",
            "current.desconto",
        ),
        ["month_end", "uf"],
        counts={"listings": "*", "priced": "preco"},
        means={"mean_price": "preco", "mean_discount": "desconto"},
        medians={"median_price": "preco"},
    )
    return kpis.select(
        "month_end",
        "uf",
        "listings",
        "priced",
        "mean_price",
        "median_price",
        "mean_discount",
    )
