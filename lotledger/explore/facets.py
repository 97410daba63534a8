"""Facet values and listing counts for the explorer's filter controls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.ordered import (
    with_row_number,
    running_sum,
    with_window_measures_by_key,
)
from lotledger.operators.skew import lookup_join

FACETS = ("uf", "modalidade")
PRICE_STEP = 10_000
DISCOUNT_FLOORS = range(0, 91, 5)


def facet_values(snapshot: DataFrame) -> DataFrame:
    """Count listings per state and per sale stage, numbering each facet's values in code point order."""
    values = snapshot.unpivot([], list(FACETS), "facet", "facet_value").dropna()
    counts = values.groupBy("facet", "facet_value").agg(F.count("*").alias("listings"))
    return with_row_number(counts, ["facet"], ["facet_value"], "sort_position")


def filter_choices(snapshot: DataFrame, states: Sequence[str] = ()) -> DataFrame:
    """Return sorted state, sale stage and city values with counts. Cities are limited to `states`, if given."""
    city = (
        F.when(F.col("uf").isin(*states), F.col("cidade"))
        if states
        else F.col("cidade")
    )
    values = (
        snapshot.withColumn("cidade", city)
        .unpivot([], [*FACETS, "cidade"], "facet", "facet_value")
        .dropna()
    )
    return (
        values.groupBy("facet", "facet_value")
        .agg(F.count("*").alias("listings"))
        .orderBy("facet", "facet_value")
    )


def city_facet(snapshot: DataFrame, saved_filters: DataFrame) -> DataFrame:
    """Count listings per city in each saved filter's selected states, or in all states if none are selected."""
    cities = (
        snapshot.dropna(subset="cidade")
        .groupBy("uf", "cidade")
        .agg(F.count("*").alias("listings"))
    )
    wildcard = F.lit("*")
    city_scopes = cities.withColumn(
        "scope", F.explode(F.array(wildcard, F.concat(F.lit("="), "uf")))
    )
    state_keys = F.transform(
        F.array_distinct("ufs"), lambda uf: F.concat(F.lit("="), uf)
    )
    scopes = F.when(F.size("ufs") > 0, state_keys).otherwise(F.array(wildcard))
    filter_scopes = saved_filters.select("filter_id", F.explode(scopes).alias("scope"))
    matches = lookup_join(city_scopes, filter_scopes, ["scope"])
    counts = matches.groupBy("filter_id", "cidade").agg(
        F.sum("listings").alias("listings")
    )
    return with_row_number(counts, ["filter_id"], ["cidade"], "sort_position")


def compute_slider_counts(snapshot: DataFrame) -> DataFrame:
    """Count matching listings for each combination of price limit and minimum discount.

    Listings are bucketed by the lowest price limit they satisfy, then counted with a cumulative sum. Null
    and zero prices satisfy every limit, so they go in bucket 0, which is not itself a slider setting.
    """
    rounded_price = F.ceil(F.coalesce("preco", F.lit(0.0)))
    price_bucket = rounded_price + F.pmod(-rounded_price, F.lit(PRICE_STEP))
    count_exprs = {
        str(threshold): (
            F.count_if(F.col("desconto") >= threshold) if threshold else F.count("*")
        )
        for threshold in DISCOUNT_FLOORS
    }
    bucket_counts = (
        snapshot.filter(F.col("preco").isNull() | (F.col("preco") >= 0))
        .groupBy(price_bucket.alias("price_limit"))
        .agg(*(count.alias(threshold) for threshold, count in count_exprs.items()))
    )
    running_totals = {
        f"up_to_{threshold}": running_sum(F.col(threshold)) for threshold in count_exprs
    }
    discount_structs = (
        F.struct(
            F.lit(threshold).alias("min_discount"),
            F.col(f"up_to_{threshold}").alias("listings"),
        )
        for threshold in DISCOUNT_FLOORS
    )
    cumulative_counts = with_window_measures_by_key(
        bucket_counts, [], ["price_limit"], **running_totals
    ).filter(F.col("price_limit") > 0)
    return cumulative_counts.select("price_limit", F.inline(F.array(*discount_structs)))
