"""Price changes, point-in-time prices and top deals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.functions.descriptions import area_m2, bedrooms, property_kind
from lotledger.functions.numbers import percent_of, positive_or_null
from lotledger.history.timeline import with_timeline_measures
from lotledger.operators.asof import asof_join
from lotledger.operators.ordered import lead_struct, lag_struct
from lotledger.operators.ranking import top_per_key
from lotledger.schema import ASSET_KEY, OBSERVED_COLUMNS, TRACKED_COLUMNS


def price_drops(history: DataFrame) -> DataFrame:
    """Return history rows priced below the asset's previous row, skipping pairs where either price is null."""
    previous_price = F.col("before.preco")
    drop_amount = previous_price - F.col("preco")
    return (
        with_timeline_measures(history, before=lag_struct("preco"))
        .filter(F.col("preco") < previous_price)
        .select(
            ASSET_KEY,
            "observed_at",
            "modalidade",
            previous_price.alias("previous_preco"),
            "preco",
            drop_amount.alias("drop_brl"),
            percent_of(drop_amount, previous_price).alias("drop_percent"),
        )
    )


def find_price_reversals(history: DataFrame, within_days: int = 7) -> DataFrame:
    """Return price changes that the asset's next history row reverts within `within_days` days."""
    previous_price = F.col("before.preco")
    interim_price = F.col("preco")
    is_within_window = F.datediff("after.observed_date", "observed_date") <= within_days
    return (
        with_timeline_measures(
            history,
            before=lag_struct("preco"),
            after=lead_struct("preco", *OBSERVED_COLUMNS),
        )
        .filter(
            (previous_price == F.col("after.preco"))
            & (interim_price != previous_price)
            & is_within_window
        )
        .select(
            ASSET_KEY,
            F.col("observed_at").alias("changed_at"),
            F.col("after.observed_at").alias("reverted_at"),
            previous_price.alias("usual_preco"),
            interim_price.alias("interim_preco"),
            F.when(interim_price < previous_price, "down")
            .otherwise("up")
            .alias("direction"),
        )
    )


def get_price_at_lookup(lookups: DataFrame, history: DataFrame) -> DataFrame:
    """As-of join each lookup to the offer in effect at `picked_at`, adding the next change's timestamp."""
    offer_columns = ("preco", "desconto", "modalidade")
    versions = history.select(ASSET_KEY, "observed_at", *offer_columns)
    return asof_join(
        lookups.distinct(), versions, [ASSET_KEY], "picked_at", "observed_at"
    ).select(
        *lookups.columns,
        F.col("current.observed_at").alias("valid_from"),
        *(f"current.{name}" for name in offer_columns),
        F.col("next.observed_at").alias("next_change_at"),
    )


def get_top_deals(snapshot: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` most discounted listings per city, breaking ties by lowest price."""
    deals = snapshot.dropna(subset=["uf", "cidade"]).filter(
        (F.col("preco") > 0) & (F.col("desconto") > 0)
    )
    top_deals = top_per_key(
        deals,
        ["uf", "cidade"],
        [F.desc("desconto"), "preco", ASSET_KEY],
        top_n,
        "deal_rank",
    )
    return top_deals.select(
        "uf", "cidade", "deal_rank", ASSET_KEY, *TRACKED_COLUMNS, "link"
    )


def extract_description_attributes(snapshot: DataFrame) -> DataFrame:
    """Parse property type, area and bedrooms from the description, and derive the price per square metre."""
    description = F.col("descricao")
    attributes = {
        "property_kind": property_kind(description),
        "area_m2": area_m2(description),
        "bedrooms": bedrooms(description),
    }
    unit_price = positive_or_null("preco") / positive_or_null("area_m2")
    return snapshot.withColumns(attributes).select(
        ASSET_KEY, *attributes, unit_price.alias("price_per_m2")
    )
